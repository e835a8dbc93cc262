"""Reports over the whole archive of delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    min_by,
)

from feedmend.functions.numbers import is_real_number, placeholder_as_null
from feedmend.operators.codes import filter_unmapped_codes, explode_codes
from feedmend.operators.deliveries import mark_superseded, sort_key
from feedmend.operators.history import (
    NUMBER_KEY,
    diff_consecutive_files,
    latest_status_per_file,
    status_runs,
)
from feedmend.sources.archive import Archive
from feedmend.sources.tables import Tables
from feedmend.storage.scratch import Scratch, persist_result

# A HyperLogLog sketch of 2 ** 14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def unmapped_feed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered status and plan codes missing from the code maps, with usage counts and the first file seen."""
    tables = Tables(spark, data_dir)
    code_keys = ["feed", "kind", "code"]
    counts_by_file = (
        explode_codes(Archive(tables).canonical_rows())
        .groupBy(*code_keys, "file_path")
        .count()
    )
    unmapped = filter_unmapped_codes(counts_by_file, tables.read("code_maps"))
    return unmapped.groupBy(*code_keys).agg(
        F.sum("count").alias("record_count"),
        count("*").alias("file_count"),
        min_by("file_path", sort_key(col("file_path"))).alias("first_file"),
    )


def delivery_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's staged lines, missing policy numbers and identity keys, and duplicate numbers."""
    archive = Archive(Tables(spark, data_dir))
    by_number = archive.staged_rows().groupBy(
        "file_path", placeholder_as_null().alias("number")
    )
    number_counts = by_number.agg(
        count("*").alias("row_count"), count("identity_key").alias("keyed")
    )
    profiles = number_counts.groupBy("file_path").agg(
        expr("sum(row_count) AS staged"),
        expr("sum(row_count) FILTER (WHERE number IS NULL) AS without_number"),
        expr("sum(row_count - keyed) AS without_key"),
        expr("count(number) AS distinct_numbers"),
        expr("count(number) FILTER (WHERE row_count > 1) AS repeated_numbers"),
    )
    deliveries = archive.deliveries().select("file_path", "feed")
    return (
        deliveries.join(archive.line_counts(), "file_path", "left")
        .join(profiles, "file_path", "left")
        .fillna(0)
    )


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy numbers that were added, were removed or changed status between consecutive deliveries."""
    with Scratch(spark) as scratch:
        latest_statuses = scratch.keep(
            latest_status_per_file(Archive(Tables(spark, data_dir)).staged_rows())
        )
        return persist_result(diff_consecutive_files(latest_statuses, scratch))


def overtaken_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving files that a stream skips because a newer file arrived first.

    ``lost_numbers`` counts the non-placeholder numbers that appear in no newer file, so their latest update was missed.
    """
    archive = Archive(Tables(spark, data_dir))
    by_number = archive.staged_rows().filter(is_real_number()).groupBy(*NUMBER_KEY)
    latest_files = by_number.agg(
        max_by("file_path", sort_key(col("file_path"))).alias("file_path")
    )
    lost_counts = latest_files.groupBy("file_path").agg(
        count("*").alias("lost_numbers")
    )
    superseded = mark_superseded(archive.deliveries()).filter(
        "overtaken_by IS NOT NULL"
    )
    return (
        superseded.select("file_path", "feed", "overtaken_by")
        .join(lost_counts, "file_path", "left")
        .fillna(0)
    )


def policy_status_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the carrier-reported status history of each policy number, with one row per run of the same status."""
    tables = Tables(spark, data_dir, warehouse)
    runs = status_runs(latest_status_per_file(Archive(tables).staged_rows()))
    return tables.warehouse.publish("policy_status_history", runs)


def approx_reported_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and approximate distinct numbers per feed, by arrival month and overall (by merging HLL sketches)."""
    archive = Archive(Tables(spark, data_dir))
    arrival_months = archive.deliveries().selectExpr(
        "file_path", "date_format(arrived_at, 'yyyy-MM') AS month"
    )
    rows = (
        archive.staged_rows().filter(is_real_number()).join(arrival_months, "file_path")
    )
    monthly = rows.groupBy("feed", "month").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("policy_number", SKETCH_BITS).alias("sketch"),
    )
    periods = monthly.withColumn("period", explode(array("month", lit("all"))))
    return periods.groupBy("feed", "period").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_numbers"),
    )
