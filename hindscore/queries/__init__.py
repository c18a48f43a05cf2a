"""Predefined analyses and jobs over a folder of tables. Each is a function that takes ``(spark, folder)``.

The input folder is never modified. Each job runs in a temporary warehouse seeded from the folder's tables
and returns the data it wrote. To persist the result, call ``hindscore.plans`` with your own warehouse.

Queries that can be expressed in SQL have an independent reference implementation in an adjacent ``*_SQL``
constant. It is DuckDB SQL for a UTC session with the tables as views, and tests compare its output with Spark's.
"""
