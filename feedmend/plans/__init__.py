"""Batch jobs.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Most also take ``warehouse``:
the output directory, whose tables take precedence over input tables of the same name. If it is omitted,
results are written to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
