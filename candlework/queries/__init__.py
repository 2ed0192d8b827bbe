"""Predefined queries over a folder of landed tables.

Each query takes ``(spark, data_dir)``, applies the library's operators or jobs with their default settings,
and returns a DataFrame. Queries that write outputs use a new folder under the session's
``spark.checkpoint.dir``; call the job in :mod:`candlework.plans` directly to choose the paths.

Queries that can be expressed in SQL have an equivalent DuckDB statement named ``<NAME>_SQL``. It is a
simple, single-node reference implementation that the tests compare the query's result against.
"""
