"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write data use a new directory under `spark.checkpoint.dir`. To keep their output, call the job
in `holdfast.plans` or `holdfast.streaming` with your own store.
"""
