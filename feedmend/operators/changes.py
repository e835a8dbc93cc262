"""Derive changes from matches, convert them to patches, and apply the patches to policies.

Rows that share a join key are first aggregated into a single *proposal* (the ``offer`` column). Once each policy is
joined to its proposal, every decision is a row-level expression and needs no further shuffle.
"""

from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    isnotnull,
    lit,
    max_by,
    min_by,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)

from feedmend.feeds import FEEDS, Evidence, Feed, Feeds, feed_has
from feedmend.functions import statuses
from feedmend.functions.numbers import is_real_number
from feedmend.functions.statuses import status_by_tenure, is_pending, is_replaced
from feedmend.operators.evaluation import transform_non_null
from feedmend.operators.matching import (
    IDENTITY,
    JOIN_KEYS,
    PREFIX,
    Matching,
    unprefixed_number,
    number_join_key,
)
from feedmend.operators.policies import comparable_status
from feedmend.operators.skew import (
    grid_join,
    semi_join,
    anti_join,
    lookup,
    apply_bloom_filter,
)
from feedmend.sources.layout import POSITION

# The policy columns that a feed may write.
PATCHED_FIELDS = (
    "policy_number",
    "status",
    "approval_date",
    "withdrawn_date",
    "termination_date",
    "synced",
)


def with_proposals(matching: Matching) -> DataFrame:
    """Add each policy's proposal (``offer``) from its matching rows, or null. Rows with unmapped statuses are ignored."""
    valid_rows = matching.rows.filter("link IS NOT NULL AND late_status IS NOT NULL")
    proposals = valid_rows.groupBy(*JOIN_KEYS).agg(_proposal_expr(matching.feeds))
    return lookup(matching.policies, proposals, JOIN_KEYS, scatter_by="policy_id").drop(
        "link", "doubted_in"
    )


def with_proposals_by_file(matching: Matching) -> DataFrame:
    """Add ``offers`` to each policy: one ``(file_no, offer)`` struct per file with a proposal, in file order.

    A policy with an ambiguous number is matched by identity key only in the files that contain that number.
    """
    valid_rows = matching.rows.filter("link IS NOT NULL AND late_status IS NOT NULL")
    by_file = (
        valid_rows.groupBy(*JOIN_KEYS, "file_no")
        .agg(_proposal_expr(matching.feeds))
        .groupBy(*JOIN_KEYS)
    )
    proposals = by_file.agg(
        sort_array(collect_list(struct("file_no", "offer"))).alias("offers")
    )
    policy_proposals = lookup(
        matching.policies, proposals, JOIN_KEYS, scatter_by="policy_id"
    )
    applicable_proposals = expr(
        "filter(offers, made -> coalesce(array_contains(doubted_in, made.file_no), true))"
    )
    policy_proposals = policy_proposals.withColumn("offers", applicable_proposals)
    if any(feed.number_prefix and feed.resolves_ambiguity for feed in matching.feeds):
        # Other files can still match such a policy by its prefixed number.
        rekeyed = policy_proposals.withColumn(
            "link", when(isnotnull("doubted_in"), number_join_key("policy_number"))
        )
        policy_proposals = lookup(
            rekeyed,
            proposals.withColumnRenamed("offers", "more"),
            JOIN_KEYS,
            scatter_by="policy_id",
        )
        prefix_proposals = expr(
            "filter(more, made -> NOT array_contains(doubted_in, made.file_no))"
        )
        policy_proposals = policy_proposals.withColumn(
            "offers",
            sort_array(flatten(array_compact(array("offers", prefix_proposals)))),
        )
    return policy_proposals.drop("link", "doubted_in", "more")


def evaluate_proposal(
    proposal: Column,
    values: Column,
    can_apply: Column,
    today: date,
    feeds: Feeds,
    build_result: Callable[[Column, Column], Column],
) -> Column:
    """Evaluate ``apply_proposals`` as one expression, given a policy's ``PATCHED_FIELDS`` in the struct ``values``.

    Returns an empty array if the proposal changes nothing, otherwise ``[build_result(patch, new_values)]``.
    """

    def apply_patch(patch: Column) -> Column:
        return build_result(
            patch,
            struct(
                *(
                    coalesce(patch[name], values[name]).alias(name)
                    for name in PATCHED_FIELDS
                )
            ),
        )

    def build_patch_if_allowed(change: Column) -> Column:
        return when(
            can_apply, _build_patch(change, proposal, values["status"], today, feeds)
        )

    change = _build_change(proposal, values["policy_number"], values["status"], feeds)
    return transform(transform_non_null(change, build_patch_if_allowed), apply_patch)


def list_changes(policy_proposals: DataFrame, feeds: Feeds = FEEDS) -> DataFrame:
    """Return at most one change per policy, with its ``feed``, ``old_status``, and new number and status.

    A match by number yields a change if its rows agree on one raw status and the mapped status differs from the
    policy's. A match by identity yields one regardless, from its first row, because the number must be backfilled.
    """
    changed = policy_proposals.withColumn("change", _change_expr(feeds)).filter(
        "change IS NOT NULL"
    )
    return changed.selectExpr("policy_id", "feed", "status AS old_status", "change.*")


def list_patches(
    policy_proposals: DataFrame, today: date, feeds: Feeds = FEEDS
) -> DataFrame:
    """Return the changes as sparse patches of the ``PATCHED_FIELDS``, where null means "unchanged"."""
    return (
        _with_patch(policy_proposals, today, feeds)
        .filter("patch IS NOT NULL")
        .select("policy_id", "feed", "patch.*")
    )


def apply_proposals(
    policy_proposals: DataFrame, today: date, feeds: Feeds = FEEDS
) -> DataFrame:
    """Apply each policy's proposal, keeping the ``patch`` and storing the old values in the struct ``previous``."""
    return _merge_patch(
        _with_patch(
            policy_proposals.withColumn("previous", patched_values()), today, feeds
        )
    )


def apply_patches(
    policies: DataFrame, patches: DataFrame, order_by: str | None = None
) -> DataFrame:
    """Update policies from a table of patches, without inserting or deleting rows.

    Without ``order_by`` there must be at most one patch per policy; with it, only the latest patch is applied.
    """
    if order_by:
        by_policy = patches.groupBy("policy_id").agg(
            max_by(patched_values(), order_by).alias("patch")
        )
    else:
        by_policy = patches.select("policy_id", patched_values().alias("patch"))
    return _merge_patch(policies.join(by_policy, "policy_id", "left")).select(
        *policies.columns
    )


def patches_between(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two policy snapshots and return the minimal patches to send to the CRM."""
    joined = new.join(
        old.select("policy_id", patched_values().alias("previous")), "policy_id"
    )
    changed = joined.filter(col("previous") != patched_values())
    return changed.select(
        "policy_id",
        *(nullif(field, f"previous.{field}").alias(field) for field in PATCHED_FIELDS),
    )


def field_changes(patched_policies: DataFrame) -> DataFrame:
    """Return one row per policy field that differs from ``previous``, with the old and new values as strings."""
    entries = ", ".join(
        f"struct('{field}' AS field, string(previous.{field}) AS old_value, string({field}) AS new_value)"
        for field in PATCHED_FIELDS
    )
    changed = patched_policies.filter(col("previous") != patched_values())
    fields = changed.selectExpr("policy_id", "feed", f"inline(array({entries}))")
    changed_fields = fields.filter("old_value IS DISTINCT FROM new_value")
    return changed_fields.select("policy_id", "field", "feed", "old_value", "new_value")


def list_exceptions(
    policy_proposals: DataFrame, rows: DataFrame, feeds: Feeds = FEEDS
) -> DataFrame:
    """Return the changes that need manual review, each joined to all of its evidence rows.

    Every change comes from a row with its number, so evidence is missing only for feeds with ``Evidence.NONE``.
    """
    changes = list_changes(policy_proposals.filter(is_exception(feeds)), feeds)
    with_evidence = grid_join(
        changes,
        _evidence_rows(rows, feeds),
        ["feed", "feed_number"],
        salt_by=("policy_id", "line_no"),
    )
    without_evidence = changes.filter(
        feed_has(feeds, lambda feed: feed.evidence is Evidence.NONE)
    )
    exceptions = with_evidence.unionByName(without_evidence, allowMissingColumns=True)
    return exceptions.select(
        "feed",
        "policy_id",
        "policy_number",
        "status",
        "line_no",
        "raw_status",
        "identity_key",
    )


def exceptions_with_records(
    policy_proposals: DataFrame, rows: DataFrame, records: DataFrame, feed: Feed
) -> DataFrame:
    """Return each file's exceptions joined to the full records that caused them, plus the remaining evidence records.

    The remaining records appear once each, without a policy. Repeating them for every change with the same number
    would multiply the report size for placeholder numbers. All three DataFrames must have a ``file_path`` column.
    """
    changes = policy_proposals.filter(is_exception((feed,))).withColumn(
        "change", _change_expr((feed,))
    )
    changes = changes.select("file_path", "policy_id", "change.*").withColumnRenamed(
        "deciding_line_no", "line_no"
    )
    report = changes.selectExpr(
        *POSITION, "policy_id", "policy_number AS new_number", "status AS new_status"
    )
    if feed.evidence is Evidence.NONE:
        return report
    join_keys = ["file_path", "feed_number"]
    evidence = apply_bloom_filter(
        _evidence_rows(rows, (feed,), "file_path"), changes, join_keys
    )
    records = apply_bloom_filter(
        records, evidence.select(*POSITION).union(report.select(*POSITION)), POSITION
    )
    matched_evidence = semi_join(evidence, changes, join_keys)
    remaining_records = records.join(
        anti_join(matched_evidence, report, POSITION), list(POSITION), "left_semi"
    )
    return lookup(report, records, POSITION, "inner").unionByName(
        remaining_records, allowMissingColumns=True
    )


@cache
def patched_values() -> Column:
    """Return the ``PATCHED_FIELDS`` as one struct. Struct fields use null-safe equality when compared."""
    return struct(*PATCHED_FIELDS)


@cache
def is_exception(feeds: Feeds = FEEDS) -> Column:
    """Check whether a policy has a change to a non-pending status. Changes to pending are expected to remain."""
    return _change_expr(feeds)["status"] != statuses.PENDING


def _evidence_rows(rows: DataFrame, feeds: Feeds, *extra_cols: str) -> DataFrame:
    uses_all_rows = feed_has(feeds, lambda feed: feed.evidence is Evidence.EVERY_ROW)
    uses_last_row = feed_has(feeds, lambda feed: feed.evidence is Evidence.LAST_ROW)
    evidence = rows.filter(
        uses_all_rows | (uses_last_row & expr("line_no = last_line_no"))
    )
    return evidence.selectExpr(
        "feed",
        "policy_number AS feed_number",
        "line_no",
        "raw_status",
        "identity_key",
        *extra_cols,
    )


def _with_patch(policy_proposals: DataFrame, today: date, feeds: Feeds) -> DataFrame:
    return (
        policy_proposals.withColumn("change", _change_expr(feeds))
        .withColumn("patch", _patch_expr(today, feeds))
        .drop("change")
    )


def _merge_patch(policies: DataFrame) -> DataFrame:
    merged = {
        field: expr(f"coalesce(patch.{field}, {field})") for field in PATCHED_FIELDS
    }
    return policies.withColumns(merged)


@cache
def _proposal_expr(feeds: Feeds) -> Column:
    first_row = struct(
        "line_no", "policy_number", "tier", "early_status", "late_status", "dates"
    )
    raw_status = struct("raw_status")
    aggs = [
        min_by(first_row, "line_no").alias("first"),
        (F.min(raw_status) == F.max(raw_status)).alias("unanimous"),
    ]
    if any(feed.skips_settled for feed in feeds):
        # The size of these sets is bounded by the number of distinct CRM statuses.
        aggs += [
            collect_set(status).alias(f"{status}es")
            for status in ("early_status", "late_status")
        ]
    return struct(*aggs).alias("offer")


@cache
def _change_expr(feeds: Feeds) -> Column:
    return _build_change(col("offer"), col("policy_number"), col("status"), feeds)


def _build_change(
    proposal: Column, current_number: Column, current_status: Column, feeds: Feeds
) -> Column:
    first_row = proposal["first"]
    normalized_status = comparable_status(feeds, current_status)
    tier = first_row["tier"]
    feed_number = first_row["policy_number"]
    new_status = status_by_tenure(first_row["early_status"], first_row["late_status"])

    is_settled = lit(False)
    if any(feed.skips_settled for feed in feeds):
        status_confirmed = array_contains(
            status_by_tenure(proposal["early_statuses"], proposal["late_statuses"]),
            normalized_status,
        )
        skips_settled = feed_has(feeds, lambda feed: feed.skips_settled)
        is_settled = coalesce(
            skips_settled & is_real_number(current_number) & status_confirmed,
            is_settled,
        )
    needs_update = when(tier == IDENTITY, ~is_settled).otherwise(
        proposal["unanimous"] & ~new_status.eqNullSafe(normalized_status)
    )

    new_number = when(tier == PREFIX, unprefixed_number(feeds, feed_number)).otherwise(
        feed_number
    )
    change = struct(
        new_number.alias("policy_number"),
        feed_number.alias("feed_number"),
        new_status.alias("status"),
        tier.alias("tier"),
        first_row["line_no"].alias("deciding_line_no"),
    )
    return when(needs_update & ~is_replaced(current_status), change)


@cache
def _patch_expr(today: date, feeds: Feeds) -> Column:
    return _build_patch(col("change"), col("offer"), col("status"), today, feeds)


def _build_patch(
    change: Column, proposal: Column, current_status: Column, today: date, feeds: Feeds
) -> Column:
    new_status = change["status"]
    to_pending = is_pending(change["status"])

    def build_date_field(
        field: str, trigger_statuses: list[str], source_field: str
    ) -> Column:
        is_reported = feed_has(feeds, lambda feed: field in feed.reported_dates)
        event_date = coalesce(
            when(is_reported, proposal["first"]["dates"][source_field]), lit(today)
        )
        return when(new_status.isin(trigger_statuses), event_date).alias(field)

    patch = struct(
        change["policy_number"].alias("policy_number"),
        when(~to_pending, new_status).alias("status"),
        build_date_field("approval_date", [statuses.ACTIVE], "issued_date"),
        build_date_field("withdrawn_date", [statuses.WITHDRAWN], "term_date"),
        build_date_field(
            "termination_date", [statuses.TERMINATED, statuses.DECEASED], "term_date"
        ),
        lit(True).alias("synced"),
    )
    # Carrier files lag behind the CRM, so "pending" must never overwrite a decision that is already recorded.
    return when(change.isNotNull() & (~to_pending | is_pending(current_status)), patch)
