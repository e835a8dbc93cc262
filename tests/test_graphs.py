"""Compare root resolution and connected components with naive edge-by-edge reference implementations."""

from itertools import pairwise
from random import Random

import pytest

from feedmend.operators.contraction import contract_edges
from feedmend.operators.graphs import (
    resolve_roots,
    connected_components,
    connected_groups,
)
from feedmend.plans import opportunities
from feedmend.storage.scratch import Scratch
from tests.support import override_spark_conf, collect_sorted_tuples


def walk(parents, start):
    node, depth = start, 0
    while node in parents:
        node, depth = parents[node], depth + 1
        if depth > len(parents):
            return start, None, None
    return start, node, depth


@pytest.mark.parametrize(
    "parents",
    [
        {},
        {1: 1},
        {i: i - 1 for i in range(1, 700)}
        | {1000 + i: 1000 + (i + 1) % 64 for i in range(64)}
        | {2000: 1000},
        {i: Random(i).randrange(520) for i in range(500)},
    ],
    ids=["empty", "own parent", "long chain and cycle", "random"],
)
def test_resolves_roots_and_detects_cycles(spark, parents):
    edges_df = spark.createDataFrame(list(parents.items()), "id bigint, parent bigint")
    assert collect_sorted_tuples(resolve_roots(edges_df, Scratch(spark))) == sorted(
        (walk(parents, node) for node in parents), key=repr
    )


@pytest.mark.parametrize("shape", ["chain", "random"])
def test_groups_match_connected_components(spark, shape):
    rng = Random(2)
    ids = rng.sample(range(-300, 300), 400)
    if shape == "chain":
        memberships = [
            (node, str(position + offset))
            for position, node in enumerate(ids)
            for offset in (0, 1)
        ]
    else:
        memberships = [
            (node, rng.choice([str(rng.randrange(500)), None]))
            for node in ids
            for _ in range(3)
        ]

    groups = {node: {node} for node in ids}
    first_node_by_key = {}
    for node, key in memberships:
        if key is not None:
            merged = groups[node] | groups[first_node_by_key.setdefault(key, node)]
            groups |= dict.fromkeys(merged, merged)

    actual_df = connected_groups(
        spark.createDataFrame(memberships, "id bigint, handle string"), Scratch(spark)
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        ((node, min(group)) for node, group in groups.items() if len(group) > 1),
        key=repr,
    )


def reference_connected_components(edges) -> set[frozenset]:
    components = {}
    for src, dst in edges:
        merged = components.get(src, frozenset([src])) | components.get(
            dst, frozenset([dst])
        )
        components |= dict.fromkeys(merged, merged)
    return {component for component in components.values() if len(component) > 1}


@pytest.mark.parametrize(("count", "block_edges"), [(0, 10), (600, 10), (600, 1_000)])
def test_contraction_preserves_components_regardless_of_partitioning(
    spark, count, block_edges
):
    rng = Random(3)
    edges = [
        sorted(rng.choices(range(-500, 500), k=2), reverse=True) for _ in range(count)
    ]
    edges += edges[:50] + [(high, high) for high, _ in edges[:5]]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with override_spark_conf(
        spark, no_coalesce_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        contracted_edges = collect_sorted_tuples(
            contract_edges(
                spark.createDataFrame(edges, "high bigint, low bigint"), block_edges
            )
        )
    assert reference_connected_components(
        contracted_edges
    ) == reference_connected_components(edges)
    assert len(contracted_edges) <= len(edges) and all(
        high > low for high, low in contracted_edges
    )


def test_long_chain_within_one_block_converges_in_one_step(spark, scanned):
    ids = Random(4).sample(range(10_000), 900)
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairwise(ids)], "high bigint, low bigint"
    )
    actual = collect_sorted_tuples(
        connected_components(contract_edges(edges_df), Scratch(spark))
    )
    assert actual == sorted(((node, min(ids)) for node in ids), key=repr)
    assert len(scanned) == 3


def test_rerun_does_not_duplicate_child_opportunities(spark, given, warehouse):
    def make_insert_event(event_id, opportunity_id, insurance_lines):
        event = {"event_id": event_id, "event_type": "insert"}
        return event | {
            "opportunity_id": opportunity_id,
            "insurance_lines": insurance_lines,
        }

    folder = given(
        opportunity_events=[
            make_insert_event(2, 1, "Dental"),
            make_insert_event(1, 1, "Life;Life"),
            make_insert_event(3, 2, "life"),
        ]
    )
    assert collect_sorted_tuples(
        opportunities.create_opportunity_children(spark, folder, warehouse)
    ) == [(1, "Life")]
    given(opportunity_events=[make_insert_event(4, 3, "Healthcare")])
    assert collect_sorted_tuples(
        opportunities.create_opportunity_children(spark, folder, warehouse)
    ) == [(1, "Life"), (3, "Health")]
