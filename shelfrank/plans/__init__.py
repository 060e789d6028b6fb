"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that run a full job write to a new output directory under `spark.checkpoint.dir`. To set the
output directory or other parameters, call the job directly.
"""
