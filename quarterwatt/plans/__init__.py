"""Predefined queries that take a SparkSession and a landing folder and return a DataFrame.

Queries that write tables use a scratch workspace; to persist the tables, call the job with your
own workspace. Each module has a matching ``*_sql`` module with DuckDB reference queries that the
tests compare results against.
"""
