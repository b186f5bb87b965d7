"""Predefined pipelines over a recording. Each takes a SparkSession and the data directory and returns a DataFrame.

Plans that write tables accept an ``out_dir``, which defaults to a new subdirectory of the shared directory.
"""
