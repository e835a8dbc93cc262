"""Three-way merge of a CRM policy export with the stored policies, using their common base export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    expr,
    isnotnull,
    isnull,
    when,
)

from feedmend.functions.statuses import is_replaced
from feedmend.operators.changes import PATCHED_FIELDS, patched_values


def merge_export(export: DataFrame, base: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the exported policies, keeping the stored value of each field that the CRM has not changed since ``base``.

    Policies that the CRM has replaced keep no stored values. ``kept_fields`` lists the fields taken from ``stored``,
    ``is_new`` flags policies missing from ``base``, and ``conflicts`` counts the fields that both sides changed
    to different values. All comparisons are null-safe.
    """
    joined = export
    for name, policies in (("base", base), ("ours", stored)):
        joined = joined.join(
            policies.select("policy_id", patched_values().alias(name)),
            "policy_id",
            "left",
        )
    is_mergeable = isnotnull("base") & isnotnull("ours") & ~is_replaced()
    use_stored = {
        field: is_mergeable & expr(f"{field} <=> base.{field}")
        for field in PATCHED_FIELDS
    }
    conflict_count_sql = " + ".join(
        f"bigint(NOT ({field} <=> base.{field} OR ours.{field} <=> base.{field} OR ours.{field} <=> {field}))"
        for field in PATCHED_FIELDS
    )
    merged_cols = {
        field: when(use_stored[field], col(f"ours.{field}")).otherwise(col(field))
        for field in PATCHED_FIELDS
    }
    metadata_cols = {
        "kept_fields": array_compact(
            array(*(when(use_stored[field], field) for field in PATCHED_FIELDS))
        ),
        "is_new": isnull("base"),
        "conflicts": expr(conflict_count_sql),
    }
    return joined.withColumns(merged_cols | metadata_cols).drop("base", "ours")


def surviving_patches(patches: DataFrame, merged: DataFrame) -> DataFrame:
    """Null out patch fields superseded by the export so they cannot overwrite CRM edits, and drop empty patches."""
    joined = patches.join(merged.select("policy_id", "kept_fields"), "policy_id")
    masked_cols = {
        field: when(array_contains("kept_fields", field), col(field))
        for field in PATCHED_FIELDS
    }
    return (
        joined.withColumns(masked_cols)
        .dropna(how="all", subset=list(PATCHED_FIELDS))
        .select(*patches.columns)
    )
