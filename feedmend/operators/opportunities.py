"""Sales opportunity hierarchies: one child per insurance line requested by a parent, and cascading deletes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
)

from feedmend.operators.graphs import resolve_roots
from feedmend.operators.skew import salted_lookup, with_group_aggregates
from feedmend.storage.scratch import Scratch

# The lines of insurance that get a child opportunity.
INSURANCE_LINES = ["Life", "Health", "Dental", "Vision"]


def select_inserts(events: DataFrame) -> DataFrame:
    return events.filter("event_type = 'insert'").select(
        "opportunity_id", "event_id", "parent_id", "insurance_lines"
    )


def select_deleted_ids(events: DataFrame) -> DataFrame:
    """Return the distinct ``opportunity_id`` values of delete events."""
    return events.filter("event_type = 'delete'").select("opportunity_id").distinct()


def deduplicate_inserts(inserts: DataFrame) -> DataFrame:
    """Keep one insert per opportunity: the one with the lowest ``event_id``."""
    first_insert = min_by(
        struct("event_id", "parent_id", "insurance_lines"), "event_id"
    ).alias("first")
    return (
        inserts.groupBy("opportunity_id")
        .agg(first_insert)
        .select("opportunity_id", "first.*")
    )


def expected_children(parents: DataFrame) -> DataFrame:
    """Return ``(parent_id, insurance_line)`` for each line in a parent's list, regardless of the delimiter."""
    candidates = parents.withColumn("line", explode(lit(INSURANCE_LINES)))
    requested = candidates.filter("contains(insurance_lines, line)")
    return requested.selectExpr("opportunity_id AS parent_id", "line AS insurance_line")


def child_discrepancies(opportunities: DataFrame) -> DataFrame:
    """Return mismatches between expected (``wanted``) and actual (``present``) child counts per opportunity and line."""
    expected = expected_children(opportunities).withColumn("is_wish", lit(True))
    children = opportunities.filter(col("insurance_line").isin(INSURANCE_LINES))
    actual = children.selectExpr("parent_id", "insurance_line", "false AS is_wish")
    counts = (
        expected.unionByName(actual)
        .groupBy(col("parent_id").alias("opportunity_id"), "insurance_line")
        .agg(
            expr("int(count_if(is_wish)) AS wanted"),
            expr("count_if(NOT is_wish) AS present"),
        )
    )
    return counts.filter("wanted != present").join(
        opportunities, "opportunity_id", "left_semi"
    )


def cascade_delete(
    opportunities: DataFrame, deleted: DataFrame, scratch: Scratch
) -> DataFrame:
    """Remove the deleted ids and their descendants. A deleted id need not exist in ``opportunities``.

    Deleted rows are removed first, so each upward traversal stops at the nearest deleted ancestor, if any. A row is
    dropped only if its traversal ends at a deleted id. A cycle with no deleted member has no root and is retained.
    """
    remaining = opportunities.join(deleted, "opportunity_id", "left_anti")
    roots = resolve_roots(_parent_links(remaining), scratch).filter("top IS NOT NULL")
    descendants = salted_lookup(
        roots, deleted.selectExpr("opportunity_id AS top"), "top", "id", "left_semi"
    )
    return remaining.join(
        descendants.selectExpr("id AS opportunity_id"), "opportunity_id", "left_anti"
    )


def find_roots(opportunities: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each opportunity's root, depth, tree size and link state (rooted, dangling or cyclic)."""
    existing_ids = opportunities.selectExpr("opportunity_id AS parent")
    valid_edges = scratch.keep(
        salted_lookup(
            _parent_links(opportunities), existing_ids, "parent", "id", "left_semi"
        )
    )
    roots = resolve_roots(valid_edges, scratch).selectExpr(
        "id AS opportunity_id", "struct(top, steps) AS walk"
    )
    with_roots = opportunities.join(roots, "opportunity_id", "left").selectExpr(
        "opportunity_id",
        "if(walk IS NULL, opportunity_id, walk.top) AS root_id",
        "if(walk IS NULL, 0L, walk.steps) AS steps_up",
        "walk IS NULL AND parent_id IS NOT NULL AS lost_parent",
    )
    with_tree_stats = with_group_aggregates(
        with_roots,
        ["root_id"],
        salt_by="opportunity_id",
        family_size=count("*"),
        dangling=bool_or("lost_parent"),
    )
    link_state = "CASE WHEN root_id IS NULL THEN 'cyclic' WHEN dangling THEN 'dangling' ELSE 'rooted' END AS link_state"
    return with_tree_stats.selectExpr(
        "opportunity_id", "root_id", "steps_up", "family_size", link_state
    )


def _parent_links(opportunities: DataFrame) -> DataFrame:
    return opportunities.filter("parent_id IS NOT NULL").selectExpr(
        "opportunity_id AS id", "parent_id AS parent"
    )
