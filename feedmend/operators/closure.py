"""Connected components of rows and policies that can affect each other.

A match depends only on which policies and rows share a policy number, with or without its prefix, and a proposal only
on the rows with one number or one match key. A policy can only be assigned a number that some row lists with its key.
So the effects of any patch stay within one component (the ``circle`` column): all records connected through shared
numbers and keys before the first patch.

Rows and policies map to their component by vertex id (the ``anchor`` column), a hash of the match key, which no patch
changes. A hash collision only merges two components.
"""

import re
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_replace, xxhash64

from feedmend.feeds import Feeds
from feedmend.functions.numbers import placeholder_as_null
from feedmend.operators.contraction import contract_edges
from feedmend.operators.graphs import connected_components
from feedmend.operators.policies import match_key
from feedmend.operators.skew import lookup, apply_bloom_filter
from feedmend.storage.scratch import Scratch


def row_vertex_id(feeds: Feeds) -> Column:
    return xxhash64(coalesce("identity_key", number_stem(feeds))).alias("anchor")


def policy_vertex_id(feeds: Feeds) -> Column:
    """Hash the match key, falling back to the policy number, which never changes for a policy without a key."""
    return xxhash64(coalesce(match_key(feeds), number_stem(feeds))).alias("anchor")


def find_components(
    rows: DataFrame, policies: DataFrame, feeds: Feeds, scratch: Scratch
) -> DataFrame:
    """Return ``(anchor, circle)``, mapping each vertex id to the minimum vertex id in its component.

    Most vertices are isolated and are omitted.
    """

    def vertex_number_pairs(df: DataFrame, vertex_id: Column) -> DataFrame:
        return df.filter(placeholder_as_null().isNotNull()).select(
            vertex_id, xxhash64(number_stem(feeds)).alias("number")
        )

    pairs = vertex_number_pairs(rows, row_vertex_id(feeds)).union(
        vertex_number_pairs(policies, policy_vertex_id(feeds))
    )
    id_ranges = pairs.groupBy("number").agg(
        F.min("anchor").alias("low"), F.max("anchor").alias("last")
    )
    id_ranges = id_ranges.filter("last > low")
    edges = lookup(
        apply_bloom_filter(pairs, id_ranges, ["number"]), id_ranges, ["number"], "inner"
    ).filter("anchor > low")
    components = connected_components(
        contract_edges(edges.selectExpr("anchor AS high", "low")), scratch
    )
    return scratch.keep(components.toDF("anchor", "circle"))


def min_per_component(
    vertex_values: DataFrame, components: DataFrame, column: str
) -> DataFrame:
    """Compute the minimum of ``column`` for each component that has a row in ``vertex_values``.

    Returns ``(anchor, circle, column)`` for every vertex of those components.
    """
    components = components.select("anchor", "circle").filter("anchor != circle")
    labeled = lookup(vertex_values, components, ["anchor"]).withColumn(
        "circle", coalesce("circle", "anchor")
    )
    minimums = labeled.groupBy("circle").agg(F.min(column).alias(column))
    return lookup(components, minimums, ["circle"], "inner").unionByName(
        minimums.withColumn("anchor", col("circle"))
    )


@cache
def number_stem(feeds: Feeds) -> Column:
    """Return the policy number with all feed prefixes stripped, or null for a placeholder."""
    prefixes = "|".join(
        re.escape(feed.number_prefix) for feed in feeds if feed.number_prefix
    )
    return (
        regexp_replace(placeholder_as_null(), f"^(?:{prefixes})++", "")
        if prefixes
        else placeholder_as_null()
    )
