"""Batch jobs, grouped by domain.

Each job takes a SparkSession and the source table directory, and returns a DataFrame. Jobs that
also write files accept an ``output_dir``, which defaults to a temporary directory that exists for
the lifetime of the application.
"""
