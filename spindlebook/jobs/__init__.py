"""Idempotent batch jobs that write tables. Rerunning a job, even after a failure, does not duplicate rows.

Functions that take `(spark, data_dir, out_dir)` run a job and return its result, read back from the written output.
If `out_dir` is omitted, they write to a new directory under `spark.checkpoint.dir`.
"""
