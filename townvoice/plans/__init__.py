"""Predefined queries over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan connects the directory's tables to operators and jobs. Anything it persists is written to a
new directory under ``spark.checkpoint.dir``. Each module has a ``*_sql`` counterpart with equivalent
DuckDB SQL, which the tests use as a reference implementation.
"""
