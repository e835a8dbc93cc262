"""Lapse alerts for active policies reported as ended, raised while there may still be time to call the client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from feedmend.functions.numbers import is_real_number
from feedmend.functions.statuses import (
    ACTIVE,
    DECEASED,
    TERMINATED,
    WITHDRAWN,
    is_early_tenure,
)
from feedmend.operators.codes import translate_statuses
from feedmend.operators.policies import with_feed
from feedmend.operators.skew import lookup
from feedmend.sources.tables import Tables
from feedmend.storage.scratch import Scratch
from feedmend.streaming.runner import maintain_aggregate

ENDED = [WITHDRAWN, TERMINATED, DECEASED]
POLICY = ["policy_id", "feed", "policy_number"]


def stream_lapse_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain one alert per active policy that staged rows report as ended, with the first match and a row count."""
    tables = Tables(spark, data_dir, warehouse)
    policies_df = with_feed(tables.read("policies"), tables.read("carriers"))
    return maintain_aggregate(
        tables.stream("staged_rows", files_per_batch),
        tables.warehouse,
        "lapse_alerts",
        key=["policy_id"],
        contributions=lambda rows, scratch: lapse_alerts(
            rows, policies_df, tables.read("code_maps"), scratch
        ),
        merge=lambda alerts_df: _merge_hits(alerts_df, POLICY),
    )


def lapse_alerts(
    rows: DataFrame, policies: DataFrame, code_maps: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the lapse alerts for a batch of staged rows.

    Rows are pre-aggregated by feed, policy number and tenure before the join to policies. The aggregate is materialized
    so that Spark knows its size and can avoid shuffling the policy table for a small batch.
    """
    statuses_df = translate_statuses(
        rows.filter(is_real_number()), code_maps
    ).selectExpr(
        "*",
        "1L AS hits",
        "stack(2, true, early_status, false, late_status) AS (early, reported_status)",
    )
    join_keys = ["feed", "policy_number", "early"]
    ended_df = scratch.keep(
        _merge_hits(statuses_df.filter(col("reported_status").isin(ENDED)), join_keys)
    )
    active_df = policies.filter(col("status") == ACTIVE).withColumn(
        "early", is_early_tenure().eqNullSafe(True)
    )
    return lookup(active_df, ended_df, join_keys, "inner").select(
        *POLICY, "reported_status", "line_no", "hits"
    )


def _merge_hits(hits_df: DataFrame, group_keys: list[str]) -> DataFrame:
    return hits_df.groupBy(*group_keys).agg(
        min_by("reported_status", "line_no").alias("reported_status"),
        F.min("line_no").alias("line_no"),
        F.sum("hits").alias("hits"),
    )
