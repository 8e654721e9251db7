"""Named queries over a data directory. Each is a function ``(spark, data_dir) -> DataFrame``.

A query that wraps a job runs it end to end and writes its output to the cluster's shared scratch directory.
If a query is expressible in SQL, ``sql/<module>/<query>.sql`` is an independent DuckDB reference implementation.
"""
