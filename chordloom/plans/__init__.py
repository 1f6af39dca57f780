"""Runnable jobs. Each is a function that takes ``(spark, input_dir)`` and returns a DataFrame.

Jobs that write tables, rejected records or reports also take an ``output_dir``, which defaults to a
new directory under ``spark.checkpoint.dir``. Each module has a companion ``_sql`` module with
reference queries in plain DuckDB SQL, which define the exact results that the tests expect.
"""
