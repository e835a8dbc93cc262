"""Normalize feed-specific records to the canonical schema used for matching."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedmend.feeds import Feed
from feedmend.operators.codes import with_coverage
from feedmend.sources.layout import POSITION

STAGED_VALUES = (
    "policy_number",
    "raw_status",
    "identity_key",
    "issued_date",
    "term_date",
)


def canonical_rows(feed: Feed, records: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Return one row per record with ``feed``, its position, the ``STAGED_VALUES``, ``plan`` and ``is_staged``.

    Records that the feed does not stage are kept and flagged, since they can still supply dates and be looked up by
    number. A record whose identity key cannot be built gets a null key and can still match by number.
    """
    with_plan = records.select(
        "*", lit(feed.name).alias("feed"), feed.plan().alias("plan")
    )
    return with_coverage(with_plan, code_maps).select(
        "feed",
        *POSITION,
        feed.policy_number().alias("policy_number"),
        feed.raw_status().alias("raw_status"),
        feed.identity_key(col("coverage")).alias("identity_key"),
        feed.issued_date().alias("issued_date"),
        feed.term_date().alias("term_date"),
        "plan",
        feed.is_staged().alias("is_staged"),
    )


def malformed_lines(feed: Feed, parsed: DataFrame) -> DataFrame:
    """Return the raw lines that do not fit the feed's layout, in the quarantine schema."""
    return feed.layout.faults(parsed).select(
        *POSITION, lit(feed.name).alias("feed"), "reason", "line"
    )
