"""Predefined jobs. Each takes a SparkSession and a directory of source tables, and returns a DataFrame.

Configurable jobs also take ``settings``. Jobs that write data take an ``output`` directory, which defaults
to a new one under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with independent DuckDB SQL reference queries for the default
settings. The tests compare the results of the two.
"""
