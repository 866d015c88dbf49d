"""Exam jobs and reports, composed from the operators.

Functions taking ``(spark, data_dir)`` are predefined queries over a directory of Parquet tables. Functions
named ``run_*`` are jobs: they take DataFrames and an output directory, and write their tables and reports there.
The ``*_sql`` modules hold the equivalent DuckDB SQL queries, which the tests use as a reference.
"""
