"""Structured Streaming jobs that keep the batch results current as input arrives.

Every job reads its table through a file stream, keeps progress in a checkpoint
folder, and writes results through an idempotent sink into a versioned store or an
append-only batch store, so a stopped stream resumes without loss or double counting.
"""
