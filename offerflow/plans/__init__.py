"""Predefined queries that take a SparkSession and a directory of input tables and return a DataFrame.

They connect the input tables to the library's jobs and reports. Queries that persist data write to a new directory
under ``spark.checkpoint.dir`` and return the data read back. Dates are keyword arguments with defaults from
``period``. Each module has a companion ``<module>_sql`` with independent reference implementations in DuckDB SQL.
"""
