"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that publish tables write to their own
scratch warehouse; call the job in ``ridegauge.plans`` or ``ridegauge.streaming`` to persist the tables.
"""
