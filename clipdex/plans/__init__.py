"""Named queries. Each takes a SparkSession and the directory containing the input tables.

Queries that write output also take an ``output_dir``, which defaults to a new shared scratch
directory.
"""
