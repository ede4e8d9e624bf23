"""Predefined queries over a directory of input tables (see `sources.tables.InputTables`).

Each query takes `(spark, tables_dir)` and returns a DataFrame. Queries that write data use a new
directory under `spark.checkpoint.dir`; the jobs in `plans` and `streaming` take explicit paths.

Most queries have a matching `*_SQL` constant: a DuckDB reference implementation over views named
after the tables. It is written for clarity rather than scale, and the tests compare the results.
"""
