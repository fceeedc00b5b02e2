"""Batch jobs, grouped by domain.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``out_dir``. Each job is composed of DataFrame transformations that can be used independently.
"""
