"""Test that results stay correct and partitions stay balanced when a hot key has at least a third of the rows."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number, spark_partition_id, xxhash64

from feedmend.jobs import JOBS
from feedmend.operators.changes import list_exceptions, with_proposals
from feedmend.operators.graphs import resolve_roots
from feedmend.operators.matching import match
from feedmend.operators.skew import (
    lookup_with_counts,
    lookup,
    salted_join,
    with_group_aggregates,
)
from feedmend.operators.timeline import number_items
from feedmend.plans import reconcile
from feedmend.sources.tables import Tables
from feedmend.storage.scratch import Scratch
from tests import samples
from tests.support import override_spark_conf, collect_sorted_tuples

ROW_COUNT = 30_000
# Simulate a cluster workload, where neither side of a join is small enough to broadcast.
NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame in which two thirds of the rows have key 0."""
    with override_spark_conf(spark, NO_BROADCAST_OR_COALESCE_CONF):
        yield spark.range(ROW_COUNT, numPartitions=16).selectExpr(
            "id", "if(id % 3 = 0, id, 0) AS key"
        )


def max_partition_fraction(df) -> float:
    partition_ids = [
        row.partition
        for row in df.withColumn("partition", spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("limit", [2, ROW_COUNT + 1])
def test_lookup_with_counts_does_not_shuffle_hot_keys(rows, limit):
    lookup_df = (
        rows.groupBy("key")
        .count()
        .filter("key != 3")
        .selectExpr("*", "key + 1 AS value")
    )
    joined_df = lookup_with_counts(rows, lookup_df, "key", ROW_COUNT, limit)
    assert sorted(collect_sorted_tuples(joined_df, "id", "value")) == [
        (i, 1 if i % 3 else i + 1) for i in range(ROW_COUNT) if i != 3
    ]
    assert max_partition_fraction(joined_df) < 0.1


def test_group_aggregates_match_window_without_partition_skew(rows):
    totals_df = with_group_aggregates(rows, ["key"], salt_by="id", total=F.sum("id"))
    expected_df = rows.select("key", "id", F.sum("id").over(Window.partitionBy("key")))
    assert collect_sorted_tuples(totals_df) == sorted(
        map(tuple, expected_df.collect()), key=repr
    )
    assert max_partition_fraction(totals_df) < 0.2


def test_lookup_on_aggregate_splits_skewed_partition_unlike_plain_join(spark, rows):
    counts_df = rows.groupBy("key").count()
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with override_spark_conf(spark, low_threshold_conf):
        assert max_partition_fraction(rows.join(counts_df, "key", "left")) > 0.6
        assert max_partition_fraction(lookup(rows, counts_df, ["key"])) < 0.2
        assert collect_sorted_tuples(
            lookup(rows, counts_df, ["key"])
        ) == collect_sorted_tuples(rows.join(counts_df, "key", "left"))


def test_lookup_distributes_null_keys_across_partitions(rows):
    nullable_keys_df = rows.selectExpr("id", "nullif(key, 0) AS key")
    joined_df = lookup(
        nullable_keys_df,
        nullable_keys_df.groupBy("key").count(),
        ["key"],
        scatter_by="id",
    )
    assert joined_df.filter("count IS NULL").count() == rows.filter("key = 0").count()
    assert max_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_without_partition_skew(rows, how):
    right_df = rows.filter("id < 5").selectExpr("key", "id AS partner")
    joined_df = salted_join(rows, right_df, ["key"], salt_by="id", how=how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        rows.join(right_df, "key", how)
    )
    assert max_partition_fraction(joined_df) < 0.2


def test_exception_with_many_source_rows_is_distributed_across_partitions(spark, given):
    identity_key = "Sample_1950_3_7_1234_Hazel_2021_2_1_DVH"
    policies = [
        samples.policy(1, "Hazel", "TBD", identity_key, None),
        samples.policy(2, "Other", "TBD", None, None),
    ]
    staged_rows = samples.make_staged_rows(
        "Hazel",
        [("TBD", identity_key, samples.IN_FORCE_RAW_STATUSES["Hazel"])] * ROW_COUNT,
    )
    tables = Tables(
        spark, given(**samples.make_crm_tables(policies), staged_rows=staged_rows)
    )
    with Scratch(spark) as scratch:
        staged_df = scratch.keep(reconcile.prepare_staged_rows(tables))
        proposals_df = scratch.keep(
            with_proposals(match(staged_df, reconcile.policies_with_feed(tables)))
        )
        with override_spark_conf(
            spark,
            NO_BROADCAST_OR_COALESCE_CONF | {"spark.sql.shuffle.partitions": "32"},
        ):
            report_df = list_exceptions(proposals_df, staged_df)
            assert sorted(row.line_no for row in report_df.collect()) == list(
                range(1, ROW_COUNT + 1)
            )
            assert max_partition_fraction(report_df) < 0.1


def test_resolve_roots_avoids_skew_on_shared_ancestor_at_every_step(spark, monkeypatch):
    """A third of the rows are children of row 0, and another third are its grandchildren."""
    parent_expr = (
        "CASE id % 3 WHEN 0 THEN -id - 1 WHEN 1 THEN 0 ELSE id - 1 END AS parent"
    )
    original_keep_and_measure = Scratch.keep_and_measure
    partition_fractions = []

    def record_skew(scratch, step_df, **aggregates):
        partition_fractions.append(max_partition_fraction(step_df))
        return original_keep_and_measure(scratch, step_df, **aggregates)

    monkeypatch.setattr(Scratch, "keep_and_measure", record_skew)
    with override_spark_conf(
        spark, NO_BROADCAST_OR_COALESCE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ), Scratch(spark) as scratch:
        roots_df = resolve_roots(
            spark.range(ROW_COUNT, numPartitions=2).selectExpr("id", parent_expr),
            scratch,
        )
        assert collect_sorted_tuples(
            roots_df.filter("top = -1").groupBy("steps").count()
        ) == [(1, 1), (2, ROW_COUNT // 3), (3, ROW_COUNT // 3)]
    assert len(partition_fractions) > 1 and max(partition_fractions) < 0.1


def test_number_items_avoids_skew_when_items_share_parent_and_date(rows):
    items_df = rows.select(
        xxhash64("id").alias("task_id"),
        lit(date(2024, 1, 1)).alias("activity_date"),
        "key",
    )
    items_df = items_df.withColumnRenamed("key", "parent_id")
    numbered_df = number_items(items_df)
    expected_df = items_df.withColumn(
        "item_no", row_number().over(Window.partitionBy("parent_id").orderBy("task_id"))
    )
    assert collect_sorted_tuples(
        numbered_df, "task_id", "item_no"
    ) == collect_sorted_tuples(expected_df, "task_id", "item_no")
    assert max_partition_fraction(numbered_df) < 0.35


@pytest.mark.parametrize(
    ("job", "size"),
    [
        ("status_patches", 2 * ROW_COUNT),
        ("reconcile_to_fixpoint", 2 * ROW_COUNT),
        ("status_drift_matrix", 2),
        ("match_coverage_by_carrier", 2),
        ("unmatched_feed_rows", 0),
        ("policies_missing_from_feed", 0),
        ("learned_identity_linker", 2 * ROW_COUNT),
        ("duplicate_policy_clusters", 2 * ROW_COUNT),
        ("merge_duplicate_policies", 2),
        ("stream_lapse_alerts", ROW_COUNT),
    ],
)
def test_hot_key_on_both_sides_does_not_cause_join_explosion(spark, given, job, size):
    """Materializing every matching pair would produce 1.8 billion rows."""
    identity_key = "Sample_1950_3_7_1234_Alder_2021_2_1_DVH"
    policy_specs = [("Alder", "TBD"), ("Upland", "Unknown")] * ROW_COUNT
    policies = [
        samples.policy(i, feed, number, identity_key, samples.ACTIVE)
        for i, (feed, number) in enumerate(policy_specs)
    ]
    staged_rows = [
        row
        for feed, _ in policy_specs[:2]
        for row in samples.make_staged_rows(
            feed,
            [("TBD", identity_key, samples.TERMINATED_RAW_STATUSES[feed])] * ROW_COUNT,
        )
    ]
    assert (
        JOBS[job](
            spark, given(**samples.make_crm_tables(policies), staged_rows=staged_rows)
        ).count()
        == size
    )
