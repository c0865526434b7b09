"""Hourly electricity tariff structures, component mapping and meter banding on Spark.

Jobs are defined in ``plans`` and ``streaming``. They are built from ``operators`` (DataFrame
transformations), ``functions`` (Column expressions) and ``sources`` (readers and writers).
"""
