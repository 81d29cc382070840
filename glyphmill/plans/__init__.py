"""Predefined queries. Each takes a SparkSession and a data directory (see ``sources.tables``) and returns a DataFrame.

Queries that write data take an ``output`` directory, which defaults to a new directory under the session's
``spark.checkpoint.dir``. Where a query has a SQL equivalent, it is defined in the matching ``_sql`` module.
"""
