"""Predefined queries and jobs over a directory of input tables.

Each plan takes a SparkSession and that directory, and returns its result as a DataFrame. Plans that
write output take an `output_dir`, which defaults to a new directory under the shared
checkpoint directory.
"""
