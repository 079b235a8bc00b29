"""Predefined reports and jobs, each taking a SparkSession and a directory of input tables.

Jobs that write data use a temporary lake. Where a result can be expressed in plain SQL, a constant
next to the function holds a DuckDB reference query, which the tests compare the function against.
"""
