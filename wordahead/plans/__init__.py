"""Predefined jobs over a directory of Parquet tables.

Every job is a function of ``(spark, tables_dir)`` that returns a DataFrame. Where a job can be
expressed in SQL, the matching ``*_sql`` module holds the equivalent DuckDB query.
"""
