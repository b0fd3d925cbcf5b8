"""Predefined jobs that run on a directory of landing tables.

Each job is a function `(spark, data_dir)` that returns a DataFrame. Jobs that write tables also
take an `output_dir`; without one, the tables are temporary and last until the application exits.

Each module's `*_sql` companion provides reference queries for the same results in plain DuckDB
SQL. They are written for clarity rather than scale, and the tests compare job output against them.
"""
