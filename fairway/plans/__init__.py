"""Batch jobs, each defined end to end from its reads to its writes.

A job takes a SparkSession and a data directory and returns a DataFrame. Jobs that also write files accept ``output``;
if it is omitted, they write to a unique path under ``spark.checkpoint.dir`` and log that path.
"""
