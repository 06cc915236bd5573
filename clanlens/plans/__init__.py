"""Batch jobs for the clan tables. Each is a function that takes a SparkSession and an input path.

Jobs that write output also accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
