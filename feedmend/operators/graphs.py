"""Graph traversals whose iteration count is logarithmic in the length of the longest path."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from feedmend.operators.skew import (
    NUM_SALTS,
    lookup,
    salted_lookup,
    with_group_aggregates,
)
from feedmend.storage.scratch import Scratch


def resolve_roots(
    links: DataFrame, scratch: Scratch, may_be_heavy: bool = True
) -> DataFrame:
    """Follow ``(id, parent)`` links, one per id, to the root: the first id that has no parent.

    Returns ``(id, top, steps)`` for every link, with the root and the distance to it. Both are null if the path reaches
    a cycle.

    Uses pointer jumping: each iteration replaces a row's pointer with that of the row it points to. While any acyclic
    path is unresolved, every iteration resolves the shortest one, so once an iteration resolves none, only cycles
    remain. Each iteration salts the ids that have become hot keys, unless too few rows remain to cause skew.
    """
    active = links.selectExpr("id", "parent AS top", "1L AS steps", "false AS finished")
    finished: list[DataFrame] = []
    while True:
        pointers = reduce(DataFrame.unionByName, finished, active)
        next_hops = pointers.selectExpr(
            "id AS top", "struct(top, steps, finished) AS next"
        )
        joined = (
            salted_lookup(active, next_hops, "top", "id")
            if may_be_heavy
            else lookup(active, next_hops, ["top"])
        )
        active = joined.selectExpr(
            "id",
            "coalesce(next.top, top) AS top",
            "steps + coalesce(next.steps, 0) AS steps",
            "coalesce(next.finished, true) AS finished",
        )
        checkpoint, counts = scratch.keep_and_measure(
            active, finished=count_if("finished"), all=count("*")
        )
        if counts["finished"] in (0, counts["all"]):
            paths = reduce(DataFrame.unionByName, finished, checkpoint)
            return paths.selectExpr(
                "id",
                "if(finished, top, null) AS top",
                "if(finished, steps, null) AS steps",
            )
        finished.append(checkpoint.filter("finished"))
        active = checkpoint.filter("NOT finished")
        may_be_heavy = counts["all"] - counts["finished"] > NUM_SALTS


def connected_groups(memberships: DataFrame, scratch: Scratch) -> DataFrame:
    """Group ids that are transitively connected by shared keys, given as ``(id, handle)`` pairs.

    Returns ``(id, group_id)`` for the members of groups of two or more; ``group_id`` is the group's minimum id.

    Each id is linked only to the minimum id for its key, so a key with n ids produces n - 1 edges.
    """
    with_min_id = with_group_aggregates(
        memberships.filter("handle IS NOT NULL"),
        ["handle"],
        salt_by="id",
        low=F.min("id"),
    )
    return connected_components(
        with_min_id.filter("id > low").selectExpr("id AS high", "low"), scratch
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute connected components from ``(high, low)`` edges with ``high > low``.

    Returns ``(id, group_id)``, where ``group_id`` is the minimum id in the component.

    Each iteration links every id to its smallest neighbour and contracts the resulting trees to their roots, then
    repeats on the edges between trees.
    """
    labels = edges.selectExpr("high AS id", "low AS group_id").limit(0)
    while True:
        edges, counts = scratch.keep_and_measure(edges, edges=count("*"))
        if not counts["edges"]:
            return labels.unionByName(
                labels.selectExpr("group_id AS id", "group_id").distinct()
            )
        parent_links = edges.groupBy(col("high").alias("id")).agg(
            F.min("low").alias("parent")
        )
        roots = resolve_roots(
            parent_links, scratch, may_be_heavy=counts["edges"] > NUM_SALTS
        )
        labels = _replace_with_roots(labels, "group_id", roots).unionByName(
            roots.selectExpr("id", "top AS group_id")
        )
        cross_tree_edges = _replace_with_roots(
            _replace_with_roots(edges, "high", roots), "low", roots
        ).filter("high != low")
        edges = cross_tree_edges.selectExpr(
            "greatest(high, low) AS high", "least(high, low) AS low"
        ).distinct()


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its root, leaving ids that are not in ``roots`` unchanged."""
    joined = lookup(df, roots.selectExpr(f"id AS {column}", "top"), [column])
    return joined.withColumn(column, coalesce("top", column)).select(*df.columns)
