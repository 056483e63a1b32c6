"""Warehouse jobs, organized into one package per subject area.

In each package, `jobs` contains the entry points, all with the signature
`job(spark, data_dir) -> DataFrame`. The other modules implement the logic on DataFrames or on a
`Warehouse`, and `sql/` holds each job's equivalent DuckDB query for the tests.
"""
