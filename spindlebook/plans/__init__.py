"""Read-only queries.

Each query has one function that takes DataFrames or `Tables`, and one that takes `(spark, data_dir)` and reads its
inputs from a directory. The `sql` directories hold equivalent plain DuckDB SQL, which the tests use as a reference.
"""
