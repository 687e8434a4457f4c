"""Audit jobs over a data set folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""
