"""Activity timeline summaries, updated incrementally from a stream of tasks."""

from pyspark.sql import DataFrame, SparkSession

from feedmend.operators.timeline import (
    merge_summaries,
    to_timeline_summaries,
    timeline_items,
)
from feedmend.sources.tables import Tables
from feedmend.streaming.runner import maintain_aggregate


def stream_timeline_heads(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each record's latest activity and open item count as tasks are logged."""
    tables = Tables(spark, data_dir, warehouse)
    return maintain_aggregate(
        timeline_items(tables.stream("tasks", files_per_batch)).drop(
            "subject", "description"
        ),
        tables.warehouse,
        "timeline_heads",
        key=["parent_id"],
        contributions=lambda items, _: to_timeline_summaries(items),
        merge=merge_summaries,
    )
