"""Structured Streaming jobs that process new files in an input table.

Cycles can arrive days late and must not be dropped, so these jobs use no watermarks. Unbounded state is therefore
kept in Parquet tables, and each micro-batch reads only the affected partitions. Spark's state store is used only
for state that stays small. Every job resumes from its checkpoint in the output directory, and micro-batch replays
are idempotent.
"""
