"""Reports on match quality between the staging table and the policy table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    when,
)

from feedmend.feeds import FEEDS, feed_has
from feedmend.functions.numbers import (
    is_placeholder,
    is_real_number,
    placeholder_as_null,
)
from feedmend.functions.statuses import ACTIVE, PENDING, status_by_tenure
from feedmend.operators.matching import EXACT, IDENTITY, JOIN_KEYS, PREFIX
from feedmend.operators.policies import match_key
from feedmend.operators.skew import lookup
from feedmend.plans.reconcile import match_staged, policies_with_feed
from feedmend.sources.tables import Tables

NO_STATUS = "(none)"


def unmatched_feed_rows(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the staged rows that match no policy, each with the first applicable reason."""
    tables = Tables(spark, data_dir, warehouse)
    by_number = policies_with_feed(tables).groupBy(
        placeholder_as_null().alias("number")
    )
    feeds_by_number = by_number.agg(collect_set("feed").alias("holding_feeds"))
    unmatched = (
        match_staged(tables)
        .unmatched_rows()
        .withColumn("number", placeholder_as_null())
    )
    reason = (
        when(isnull("number"), "no_number")
        .when(array_contains("holding_feeds", col("feed")), "held_in_feed")
        .when(isnotnull("holding_feeds"), "other_carrier")
        .when(
            col("repeated") & ~feed_has(FEEDS, lambda feed: feed.keeps_repeats),
            "repeated",
        )
        .when(isnull("identity_key"), "no_key")
        .otherwise("not_found")
    )
    enriched = lookup(unmatched, feeds_by_number, ["number"], scatter_by="line_no")
    return enriched.select("feed", "line_no", "policy_number", reason.alias("reason"))


def conflicting_status_reports(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return policy numbers with conflicting statuses in a staged file. Such conflicts silently cancel a match."""
    rows = (
        Tables(spark, data_dir, warehouse)
        .read("staged_rows")
        .filter(feed_has(FEEDS) & is_real_number())
    )
    status_counts = rows.groupBy("feed", "policy_number", "raw_status").agg(
        count("*").alias("row_count"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )
    number_stats = status_counts.groupBy("feed", "policy_number").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("variants"),
        min_by("raw_status", "first_line").alias("first_status"),
        max_by("raw_status", "last_line").alias("last_status"),
    )
    return number_stats.filter("variants > 1")


def status_drift_matrix(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count matched policies by CRM status and carrier status, with each pair's share of its CRM status total."""
    matching = match_staged(Tables(spark, data_dir, warehouse))
    status_columns = ["early_status", "late_status"]
    # Set sizes are bounded by the number of distinct CRM statuses.
    status_sets = [collect_set(column).alias(column) for column in status_columns]
    feed_statuses = (
        matching.rows.fillna(NO_STATUS, status_columns)
        .groupBy(*JOIN_KEYS)
        .agg(*status_sets)
    )
    status_pairs = lookup(matching.policies, feed_statuses, JOIN_KEYS, "inner").select(
        "feed",
        coalesce("status", lit(NO_STATUS)).alias("crm_status"),
        explode(status_by_tenure()).alias("feed_status"),
    )
    pair_counts = status_pairs.groupBy("feed", "crm_status", "feed_status").agg(
        count("*").alias("policy_count")
    )
    total = F.sum("policy_count").over(Window.partitionBy("feed", "crm_status"))
    return pair_counts.withColumn("share", col("policy_count") / total)


def policies_missing_from_feed(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return active or pending policies that match no staged row.

    A staged row with the same identity key suggests a mistyped policy number.
    """
    tables = Tables(spark, data_dir, warehouse)
    missing = (
        match_staged(tables)
        .unmatched_policies()
        .filter(col("status").isin(ACTIVE, PENDING))
    )
    by_key = (
        tables.read("staged_rows")
        .filter(is_real_number())
        .groupBy("feed", "identity_key")
    )
    suggestions = by_key.agg(F.min("policy_number").alias("suggested_number"))
    keyed = missing.withColumn("identity_key", match_key())
    with_suggestions = lookup(
        keyed, suggestions, ["feed", "identity_key"], scatter_by="policy_id"
    )
    return with_suggestions.select(
        "policy_id", "feed", "policy_number", "status", "suggested_number"
    )


def match_coverage_by_carrier(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report match coverage per issuing carrier, counting each matched policy under its best match tier."""
    matching = match_staged(Tables(spark, data_dir, warehouse))
    tiers = [EXACT, PREFIX, IDENTITY]
    best_tiers = matching.rows.groupBy(*JOIN_KEYS).agg(
        F.min(array_position(lit(tiers), col("tier"))).alias("best")
    )
    with_tier = lookup(
        matching.policies.filter("feed IS NOT NULL"),
        best_tiers,
        JOIN_KEYS,
        scatter_by="policy_id",
    )
    return with_tier.groupBy("carrier_id", "feed").agg(
        count("*").alias("policy_count"),
        count_if(is_placeholder()).alias("placeholders"),
        *(
            count_if(col("best") == rank).alias(f"by_{tier}")
            for rank, tier in enumerate(tiers, start=1)
        ),
        (count("best") / count("*")).alias("match_rate"),
    )
