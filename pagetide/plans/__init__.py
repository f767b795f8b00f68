"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that persist tables, files or a model also accept an output directory, `keep_in`. It
defaults to the shared scratch directory.
"""
