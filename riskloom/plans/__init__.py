"""Credit risk jobs, composed from the operators and models.

Each job takes a SparkSession and the source data directory and returns a DataFrame. Where a job can be
expressed in SQL, the adjacent ``*_sql`` module provides a DuckDB reference query, and the tests check
that the results match.
"""
