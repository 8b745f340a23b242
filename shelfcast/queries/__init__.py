"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write data use a new
directory under ``spark.checkpoint.dir``. Each module has a matching ``*_sql`` module with
equivalent DuckDB SQL, which the tests use as a reference.
"""
