"""Predefined analytical queries for the freight marketplace.

Each query takes a SparkSession and the directory containing the Parquet tables, and returns a
DataFrame. Queries that depend on a reporting date also take ``as_of``. Queries that run a job do so
in a new scratch directory and return the job's stored output.

Where a result can be expressed in plain DuckDB SQL, a sibling module ending in ``_sql`` provides a
reference query for the default dates. The tests compare the two results.
"""
