"""Preconfigured entry points that run each job against a data directory.

Each plan takes ``(spark, data_dir)`` and returns its result as a DataFrame. Plans that write tables
store them in a new directory under ``spark.checkpoint.dir`` and read the result back.
"""
