"""Runnable jobs. Each public job takes ``(spark, data_dir)`` plus optional
parameters, reads the tables it needs from ``data_dir`` and returns a DataFrame."""
