"""Maintain the opportunity table from a stream of inserts and deletes, which may be duplicated or out of order.

One *state* row is stored for every id seen so far: its ``entry`` (the initial row, or else the insert with the lowest
event id), whether it was ``deleted``, and whether it is ``removed``, either directly or by a cascading delete. The
first two are independent of event order, and the third is recomputed wherever a batch may have changed it. Removed rows
are retained, because a late insert with a lower event id can still reparent a row whose parent was deleted.

Each state also stores the root of its tree (``top``) and its ``depth`` below that root. A single join therefore finds
all candidate descendants of a batch's ids at any depth, and a batch scans the state table three times in total. Rows
whose ancestry leads into a cycle have no root or depth and are treated as one tree. A tree is traversed only if the
batch changes one of its non-leaf rows, so duplicate events and leaf events are cheap even in a tree of millions of rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    expr,
    posexplode,
    struct,
)

from feedmend.concurrency import run_concurrently
from feedmend.operators.graphs import resolve_roots
from feedmend.operators.opportunities import cascade_delete, expected_children
from feedmend.operators.skew import semi_join, lookup
from feedmend.sources.tables import Tables
from feedmend.storage.scratch import Scratch
from feedmend.storage.warehouse import Transaction
from feedmend.streaming.runner import commit_batches

STATES = "opportunity_states"
ID = "opportunity_id"

_STATE = ("entry", "deleted", "top", "depth", "removed")


def stream_maintain_children(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply streamed inserts and deletes to the opportunity table, generating children and cascading deletes.

    A delete is permanent and also applies to descendants inserted later. Children have no id until the CRM assigns one.
    """
    tables = Tables(spark, data_dir, warehouse)

    def upsert_batch(
        events: DataFrame, transaction: Transaction, scratch: Scratch
    ) -> None:
        updates = _event_states(events)
        if STATES in tables.warehouse:
            states = _changed_states(
                tables.warehouse.read(STATES), scratch.keep(_merged(updates)), scratch
            )
        else:
            all_states = scratch.keep(
                _merged(updates.union(_initial_states(tables.read("opportunities"))))
            )
            empty_parents = all_states.selectExpr(
                ID, f"{ID} AS top", "0L AS depth", "false AS removed"
            ).limit(0)
            states = _with_ancestry(all_states, empty_parents, scratch)
        transaction.upsert(STATES, states, key=[ID])

    commit_batches(
        tables.stream("opportunity_events", files_per_batch),
        tables.warehouse,
        STATES,
        upsert_batch,
    )
    return live_opportunities(tables.warehouse.read(STATES))


def live_opportunities(states: DataFrame) -> DataFrame:
    """Build the opportunity table from stored states: non-removed rows, plus the children of the inserted ones."""
    remaining = states.filter("NOT removed").select(ID, "entry.*")
    children = expected_children(remaining.filter("event_id IS NOT NULL"))
    return remaining.drop("event_id").unionByName(children, allowMissingColumns=True)


def _initial_states(opportunities: DataFrame) -> DataFrame:
    """Convert the initial rows to states. Their null event id sorts first, so inserts never overwrite them."""
    entry = (
        "struct(bigint(null) AS event_id, parent_id, insurance_lines, insurance_line)"
    )
    return opportunities.selectExpr(ID, f"{entry} AS entry", "false AS deleted")


def _event_states(events: DataFrame) -> DataFrame:
    entry = (
        "struct(event_id, parent_id, insurance_lines, string(null) AS insurance_line)"
    )
    valid = events.filter("event_type IN ('insert', 'delete')").withColumn(
        "deleted", col("event_type") == "delete"
    )
    return valid.selectExpr(ID, f"if(deleted, null, {entry}) AS entry", "deleted")


def _merged(states: DataFrame) -> DataFrame:
    return states.groupBy(ID).agg(
        F.min("entry").alias("entry"), bool_or("deleted").alias("deleted")
    )


def _changed_states(
    stored: DataFrame, updates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the states changed by a batch. Only its own ids and deeper rows in the same trees can be affected."""
    known = stored.select(ID, "entry", "deleted", struct(*_STATE).alias("old"))
    merged, metrics = scratch.keep_and_measure(
        _merge_batch_states(known, updates), spreading=count_if("spreads")
    )
    affected = merged.drop("spreads")
    if metrics["spreading"]:
        descendants = _candidate_descendants(known, merged.filter("spreads")).join(
            merged, ID, "left_anti"
        )
        affected = affected.unionByName(
            scratch.keep(descendants.select(*affected.columns))
        )

    parent_ids = affected.selectExpr(f"entry.parent_id AS {ID}")
    parents = scratch.keep(
        semi_join(stored, parent_ids, [ID])
        .join(affected, ID, "left_anti")
        .drop("entry", "deleted")
    )
    return (
        _with_ancestry(affected, parents, scratch)
        .filter(~col("old").eqNullSafe(struct(*_STATE)))
        .drop("old")
    )


def _merge_batch_states(known: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a batch's updates with their ``old`` states. ``spreads`` flags changed rows that have stored children."""
    id_refs = known.select(
        "old", posexplode(array(ID, "entry.parent_id")).alias("as_parent", ID)
    )
    by_id = lookup(
        id_refs.dropna(subset=ID), updates.select(ID), [ID], "left_semi"
    ).groupBy(ID)
    existing = by_id.agg(
        expr("max(old) FILTER (WHERE as_parent = 0) AS old"),
        F.max("as_parent").alias("as_parent"),
    )
    merge_exprs = (
        "least(entry, old.entry) AS entry",
        "deleted OR coalesce(old.deleted, false) AS deleted",
    )
    merged = updates.join(existing, ID, "left").selectExpr(
        ID, *merge_exprs, "old", "as_parent"
    )
    should_propagate = expr(
        "as_parent <=> 1 AND NOT (entry <=> old.entry AND deleted <=> old.deleted)"
    )
    return merged.withColumn("spreads", should_propagate).drop("as_parent")


def _candidate_descendants(known: DataFrame, altered: DataFrame) -> DataFrame:
    """Return rows that are deeper than a changed row in the same tree and may therefore be its descendants."""
    # A previously unseen id is the root of any orphaned rows already stored below it.
    by_tree = altered.groupBy(
        expr(f"struct(nvl2(old, old.top, {ID}) AS top) AS family")
    )
    min_depths = by_tree.agg(expr("min(nvl2(old, old.depth, 0)) AS shallowest"))
    tree_nodes = lookup(
        known.withColumn("family", struct("old.top")), min_depths, ["family"], "inner"
    )
    return tree_nodes.filter("old.top IS NULL OR old.depth > shallowest")


def _with_ancestry(
    states: DataFrame, parents: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``top``, ``depth`` and ``removed`` to ``states``, given those values for the ``parents`` outside that set.

    Both traversals use pointer jumping, so the number of iterations is logarithmic in the depth.
    """
    nodes = states.select(ID, "entry.parent_id")
    removed_ids = (
        states.filter("deleted").select(ID).union(parents.filter("removed").select(ID))
    )
    edges = nodes.filter("parent_id IS NOT NULL").toDF("id", "parent")
    traversals = partial(resolve_roots, edges, scratch), partial(
        cascade_delete, nodes, removed_ids, scratch
    )
    roots, remaining = run_concurrently(states.sparkSession, traversals)

    parent_roots = parents.selectExpr(f"{ID} AS top", "struct(top, depth) AS further")
    position = "struct(nvl2(further, further.top, top) AS top, steps + nvl2(further, further.depth, 0) AS depth)"
    positions = lookup(roots, parent_roots, ["top"], scatter_by="id").selectExpr(
        f"id AS {ID}", f"{position} AS place"
    )
    joined = states.join(positions, ID, "left").join(
        remaining.selectExpr(ID, "true AS remains"), ID, "left"
    )
    exprs = (
        f"nvl2(place, place.top, {ID}) AS top",
        "nvl2(place, place.depth, 0) AS depth",
        "remains IS NULL AS removed",
    )
    return joined.selectExpr(*states.columns, *exprs)
