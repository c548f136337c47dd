"""Batch jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write files also take an
``output_dir`` and overwrite their previous output on rerun. If it is omitted, they write to a new folder
under ``spark.checkpoint.dir``.
"""
