"""Whole jobs. Each public function takes ``(spark, data_dir, ...)``, reads the input
tables of ``data_dir`` and returns a lazy DataFrame (writing files where the job's
purpose is an export)."""
