"""Predefined queries over the shop's tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output also accept ``out_dir``. If it is omitted, they write to a new shared scratch
folder that exists for the lifetime of the Spark application.
"""
