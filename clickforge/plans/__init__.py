"""Batch jobs over the ad tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
