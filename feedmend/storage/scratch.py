"""Intermediate tables materialized in the cluster's shared directory.

A materialized table has truncated lineage, survives executor loss, and gives the optimizer accurate size statistics.
A checkpoint lacks accurate statistics, so an iterative job's size estimates compound with each iteration.
"""

import uuid
from collections.abc import Sequence
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from feedmend.storage.files import TempFolder


class Scratch:
    """Temporary storage for intermediate tables. When used as a context manager, it deletes them on exit."""

    def __init__(self, spark: SparkSession, label: str = "scratch"):
        self._folder = TempFolder.shared(spark, label)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.discard()

    def keep(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads the result."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(path)
        return self._folder.spark.read.schema(rows.schema).parquet(path)

    def keep_and_measure(
        self, rows: DataFrame, partition_by: Sequence[str] = (), /, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` like ``keep``, and collect table-level aggregates in the same Spark job."""
        observation = Observation()
        observed_df = rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
        return self.keep(observed_df, partition_by), observation.get


def persist_result(rows: DataFrame) -> DataFrame:
    """Write a job's result to its own directory so that upstream intermediate tables can be deleted."""
    return Scratch(rows.sparkSession, "result").keep(rows)
