"""Batch jobs.

A job is a function that takes a SparkSession and a lake and returns a DataFrame. Jobs that write tables also
take an ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``. Each
subpackage lists its jobs in ``__all__``.
"""
