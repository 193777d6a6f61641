"""Predefined queries that run the library on a directory of Parquet tables.

Each takes `(spark, data_dir)` and returns a DataFrame. Export queries write to a new directory
under `spark.checkpoint.dir` and return the data read back. The `*_SQL` constant next to each query
defines its expected result in DuckDB SQL, excluding nondeterministic columns such as file names.
"""
