"""Manual review cases for policies that a carrier reports but that are missing from the CRM."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    struct,
    to_json,
    when,
)

from feedmend.feeds import FEEDS, Feed, Feeds
from feedmend.functions.numbers import is_real_number
from feedmend.functions.text import extract_tokens
from feedmend.operators.matching import (
    JOIN_KEYS,
    unprefixed_number,
    match,
    prepare_rows,
)
from feedmend.operators.skew import semi_join, anti_join, lookup

# CRM routing and labels for review cases.
OWNER_GROUP = "Carrier Case Review"
RECORD_TYPE = "Policy Case"
MISSING_POLICY = "Policy not found"
CASE_DEFAULTS = {
    "status": "New",
    "origin": "Carrier Policy Integration",
    "reason": MISSING_POLICY,
    "subject": "Policy Found w/ Carrier – Not in CRM",
}
CLOSED = "Closed"
NOT_SPECIFIED = "Not specified"

CASE_TEXT_FIELDS = ("status", "origin", "reason", "subject", "description")


def common_case_columns(crm_records: DataFrame) -> dict[str, Column]:
    """Build the columns shared by all new cases. Owner and record type IDs are looked up by name; null if missing."""
    id_lookups = {
        "owner_id": ("Group", OWNER_GROUP),
        "record_type_id": ("RecordType", RECORD_TYPE),
    }
    min_ids = [
        F.min(
            when((col("kind") == kind) & (col("record_name") == name), col("record_id"))
        ).alias(column)
        for column, (kind, name) in id_lookups.items()
    ]
    routing = (
        crm_records.filter(col("record_name").isin(OWNER_GROUP, RECORD_TYPE))
        .agg(*min_ids)
        .first()
    )
    ids = {column: lit(routing[column]).cast("bigint") for column in id_lookups}
    return ids | {column: lit(text) for column, text in CASE_DEFAULTS.items()}


def build_description(feed: Feed, details: Column | str) -> Column:
    preamble = f"{feed.name} reports a policy that the CRM does not hold. Confirm it with the carrier, then enter it.\n"
    return concat(lit(preamble), details)


def json_details(fields: Sequence[str]) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def labelled_details(labels: Mapping[str, str]) -> Column:
    """Format each field as a ``Label: value`` line."""
    lines = [
        concat(lit(f"{label}: "), coalesce(field, lit(NOT_SPECIFIED)))
        for label, field in labels.items()
    ]
    return concat_ws("\n", *lines)


def unmatched_in_file(
    feed: Feed,
    rows: DataFrame,
    policies: DataFrame,
    code_maps: DataFrame,
    extra_join_keys: Sequence[str] = (),
) -> DataFrame:
    """Return canonical rows whose policy number has no matched staged row in the same file.

    ``rows`` may span multiple files. As in ``filter_unknown_numbers``, matches must also agree on ``extra_join_keys``.
    """
    if feed.resolves_ambiguity and "file_path" not in extra_join_keys:
        raise ValueError(
            f"{feed.name}'s files must be matched one at a time: each makes other numbers ambiguous."
        )
    matching = match(
        prepare_rows(rows, code_maps, (feed,), file=["file_path"]),
        policies,
        (feed,),
        extra_join_keys,
    )
    matched = semi_join(
        matching.rows, matching.policies, [*extra_join_keys, *JOIN_KEYS]
    )
    return anti_join(
        rows, matched, ["file_path", "policy_number"], scatter_by="line_no"
    )


def drop_all_duplicates(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Keep only records that are unique on ``fields`` within their file. Every copy of a duplicate is dropped."""
    groups = records.groupBy("file_path", struct(*fields).alias("record"))
    counts = groups.agg(count("*").alias("copies"), F.min("line_no").alias("line_no"))
    return counts.filter("copies = 1").select("file_path", "line_no", "record.*")


def filter_unknown_numbers(
    rows: DataFrame,
    policies: DataFrame,
    feeds: Feeds = FEEDS,
    extra_join_keys: Sequence[str] = (),
) -> DataFrame:
    """Keep rows whose non-placeholder number matches no carrier's policies, with or without prefix, ignoring case."""
    known_numbers = policies.select(
        *extra_join_keys, lower("policy_number").alias("number")
    )
    rows = rows.filter(is_real_number())
    for number in (col("policy_number"), unprefixed_number(feeds)):
        rows = anti_join(
            rows.withColumn("number", lower(number)),
            known_numbers,
            known_numbers.columns,
            scatter_by="policy_number",
        )
    return rows.drop("number")


def build_mention_index(
    cases: DataFrame, text_cols: Sequence[str] = CASE_TEXT_FIELDS
) -> DataFrame:
    """Build an inverted index of distinct ``(case_id, token)`` pairs, so finding numbers in text is an equi-join."""
    return cases.select("case_id", explode(extract_tokens(*text_cols)).alias("token"))


def with_mentions(rows: DataFrame, cases: DataFrame) -> DataFrame:
    """Add ``case_count`` and ``first_case_id`` for the cases that mention each row's policy number."""
    by_token = build_mention_index(cases).groupBy("token")
    counts = by_token.agg(
        count("*").alias("case_count"), F.min("case_id").alias("first_case_id")
    )
    joined = lookup(rows.withColumn("token", lower("policy_number")), counts, ["token"])
    return joined.drop("token").fillna(0, ["case_count"])
