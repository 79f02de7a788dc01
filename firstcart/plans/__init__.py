"""Batch jobs and reports.

A report is a function ``(spark, source, ...)`` that returns a DataFrame. ``source`` is a folder of
Parquet tables or a mapping from table names to DataFrames.
"""
