"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Most have an equivalent DuckDB SQL file alongside them, which the tests use as a reference.
Queries that write data do so in a new lake in the shared folder and never modify their inputs.
"""
