"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take ``out_dir``, and configurable jobs take ``settings``.
"""
