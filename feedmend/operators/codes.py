"""Translate carrier codes using the ``code_maps`` lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, explode, lit, lower, when

from feedmend.feeds import FEEDS, Feeds, feed_has

STATUS, COVERAGE = "status", "coverage"
# Wildcard status code that matches any unlisted or null code.
ANY_CODE = "*"


def status_code(feeds: Feeds = FEEDS) -> Column:
    """Normalize ``raw_status`` to its lookup key, lowercasing it for case-insensitive feeds."""
    ignores_case = feed_has(feeds, lambda feed: feed.ignores_status_case)
    return when(ignores_case, lower("raw_status")).otherwise(col("raw_status"))


def translate_statuses(
    rows: DataFrame, code_maps: DataFrame, feeds: Feeds = FEEDS
) -> DataFrame:
    """Map ``raw_status`` to ``early_status`` for early-tenure policies and ``late_status`` for all others.

    Both are null if the status is unmapped. Keeping both lets rows be translated and aggregated before they are joined
    to policies; ``status_by_tenure`` then selects one.
    """
    status_map = code_maps.filter(col("kind") == STATUS).selectExpr(
        "feed",
        "code",
        "struct(coalesce(mapped_early, mapped) AS early_status, mapped AS late_status) AS listed",
    )
    fallbacks = status_map.filter(col("code") == ANY_CODE).selectExpr(
        "feed", "listed AS fallback"
    )
    return (
        rows.withColumn("code", status_code(feeds))
        .join(status_map, ["feed", "code"], "left")
        .join(fallbacks, "feed", "left")
        .withColumn("reading", coalesce("listed", "fallback"))
        .selectExpr(*rows.columns, "reading.*")
    )


def with_coverage(rows: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Add the ``coverage`` family for each row's ``feed`` and ``plan``, or null if unmapped."""
    coverage_map = code_maps.filter(col("kind") == COVERAGE).selectExpr(
        "feed", "code AS plan", "mapped AS coverage"
    )
    return rows.join(coverage_map, ["feed", "plan"], "left")


def explode_codes(rows: DataFrame, feeds: Feeds = FEEDS) -> DataFrame:
    """Explode each canonical row's status and plan into ``kind`` and ``code`` columns, dropping null codes."""
    codes = create_map(lit(STATUS), status_code(feeds), lit(COVERAGE), col("plan"))
    return rows.select("*", explode(codes).alias("kind", "code")).filter(
        "code IS NOT NULL"
    )


def filter_unmapped_codes(codes: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Return the rows whose ``(feed, kind, code)`` has neither an explicit nor a wildcard mapping."""
    wildcards = code_maps.filter((col("kind") == STATUS) & (col("code") == ANY_CODE))
    unmatched = codes.join(code_maps, ["feed", "kind", "code"], "left_anti")
    return unmatched.join(wildcards, ["feed", "kind"], "left_anti")
