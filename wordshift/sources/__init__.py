"""Readers and writers: input tables with declared schemas, and the file formats jobs exchange."""
