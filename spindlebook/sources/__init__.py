"""Readers for the input tables: Parquet (batch or streaming) and the operational database."""
