"""Split a document family, such as pages from one template, into small buckets without losing near-duplicate pairs.

These pages are all similar to a common template that is not itself one of them, so MinHash keeps producing candidate
pairs even though few match. They are distinguished by how they *differ* from the family's consensus, the shingles that
most members contain. A document's *excess* is its number of differences beyond its share of what the similarity
threshold allows. Two documents match if and only if they share at least as many differences as their mean excess.

Pairs whose excesses sum to zero or less therefore match on counts alone. All other pairs must share several
differences. Changing one word removes a run of shingles, so the consensus is split by text position into short
*regions*, and a document's differences are weighted by region. The family is then bucketed by the first region in which
both documents of a pair could differ, then by the second, and so on while splitting reduces the number of comparisons.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    row_number,
    struct,
)

from feedmend.operators.skew import lookup, salted_join
from feedmend.storage.scratch import Scratch

REGION_WORDS = 8

_MEMBER_COLUMNS = ("member", "id", "n_shingles", "group_id", "excess")
# A member's weight in the regions that define its bucket, and the weight and count of its remaining regions.
_PROGRESS_COLUMNS = ("gained", "ahead", "steps")


def prune_family_candidates(
    documents: DataFrame, min_percent: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Reduce each family to guaranteed matches and buckets of remaining candidates.

    ``documents`` holds persisted rows ``(member, id, family, group_id, n_shingles, shingles, places)``, where each
    group is already connected. Returns the pairs ``(high, low)`` that match on counts alone, and rows ``(bucket, id,
    n_shingles, group_id, leads, leaders, size)``. For any other match between two groups of a family, both documents
    share a bucket in which at least one of them has ``leads`` set.
    """
    members, diffs = _diff_against_consensus(documents, min_percent, scratch)
    hubs = members.groupBy("family").agg(
        F.min(struct("excess", "id", "group_id")).alias("hub")
    )
    matches = lookup(members, hubs, ["family"], "inner").filter(
        "excess + hub.excess <= 0 AND group_id != hub.group_id"
    )
    hub_edges = scratch.keep(
        matches.groupBy("family", "group_id", "hub").agg(F.min("id").alias("spoke"))
    )
    joined = lookup(members, hub_edges, ["family", "group_id"])
    regrouped = joined.withColumn("group_id", coalesce("hub.group_id", "group_id"))
    roots = regrouped.selectExpr(
        *_MEMBER_COLUMNS,
        "0L AS gained",
        "ahead",
        "steps",
        "family AS bucket",
        "family AS parent",
    )

    is_oversized = expr("forks > 0 AND leaders * size > 2 * forks")
    leaves = []
    level, metrics = scratch.keep_and_measure(
        _estimate_bucket_costs(roots), crowded=count_if(is_oversized)
    )
    while metrics["crowded"]:
        children = scratch.keep(
            _estimate_bucket_costs(_assign_buckets(level.filter(is_oversized), diffs))
        )
        costs = level.selectExpr("bucket AS parent", "leaders").union(
            children.selectExpr("parent", "-leaders - 1")
        )
        to_split = (
            costs.groupBy("parent")
            .agg(F.sum("leaders").alias("saved"))
            .filter("saved > 0")
            .select("parent")
        )
        flagged = lookup(
            level, to_split.selectExpr("parent AS bucket", "true AS saves"), ["bucket"]
        )
        leaves.append(
            flagged.filter(~is_oversized | isnull("saves")).select(*level.columns)
        )
        next_level = lookup(children, to_split, ["parent"], "left_semi")
        level, metrics = scratch.keep_and_measure(
            next_level, crowded=count_if(is_oversized)
        )
    buckets = reduce(DataFrame.unionByName, leaves, level)
    return (
        hub_edges.selectExpr(
            "greatest(spoke, hub.id) AS high", "least(spoke, hub.id) AS low"
        ),
        scratch.keep(
            buckets.select(
                "bucket", "id", "n_shingles", "group_id", "leads", "leaders", "size"
            )
        ),
    )


def _diff_against_consensus(
    documents: DataFrame, min_percent: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the members with their ``excess``, and their differences from the consensus by region.

    Only regions in which other members differ too are needed, ranked rarest first. A shingle outside the consensus is
    its own region. Weights are scaled so that ``excess`` is an integer.
    """
    exploded = documents.selectExpr(
        "family", "member", "inline(arrays_zip(shingles, places)) AS (shingle, place)"
    )
    counts = exploded.groupBy("family", "shingle").agg(
        count("*").alias("holders"), F.sum("place").alias("places")
    )
    with_family_size = lookup(
        counts.filter("holders > 1"),
        documents.groupBy("family").count(),
        ["family"],
        "inner",
    )
    shared_shingles = scratch.keep(
        with_family_size.withColumn("agreed", expr("2 * holders > count")).selectExpr(
            *(
                "family",
                "shingle",
                "agreed",
                "least(holders, count - holders) AS differing",
            ),
            f"if(agreed, places DIV (holders * {REGION_WORDS}), shingle) AS region",
        )
    )
    by_region = shared_shingles.filter("agreed").groupBy("family", "region")
    regions = by_region.agg(
        count("*").alias("full"), F.max("differing").alias("differing")
    )
    expected = salted_join(
        documents.select("family", "member"), regions, ["family"], salt_by="member"
    )
    actual = lookup(exploded, shared_shingles, ["family", "shingle"], "inner")
    # A difference is a consensus shingle that the member lacks, or a non-consensus shingle that it contains.
    deltas = actual.selectExpr(
        "member", "region", "if(agreed, -1L, 1L) AS weight", "differing", "agreed"
    ).union(expected.selectExpr("member", "region", "full", "differing", "true"))
    scale = 100 + min_percent
    region_weights = deltas.groupBy("member", "region", "agreed").agg(
        (F.sum("weight") * scale).alias("weight"), F.max("differing").alias("differing")
    )
    frequency_window = Window.partitionBy("member").orderBy(
        desc("differing"), "region", "agreed"
    )
    window_columns = {
        "steps": row_number().over(frequency_window) - 1,
        "ahead": F.sum("weight").over(frequency_window) - col("weight"),
    }
    diffs = scratch.keep(
        region_weights.filter("weight > 0").withColumns(window_columns)
    )

    totals = diffs.groupBy("member").agg(
        F.sum("weight").alias("ahead"),
        count("*").alias("steps"),
        expr("sum(if(agreed, weight, 0)) AS missing"),
    )
    joined = documents.select("member", "id", "family", "group_id", "n_shingles").join(
        totals, "member", "left"
    )
    members = lookup(
        joined,
        regions.groupBy("family").agg(F.sum("full").alias("consensus")),
        ["family"],
    ).fillna(0)
    excess_sql = f"2 * missing + {scale} * (n_shingles - consensus) - {100 - min_percent} * n_shingles"
    return scratch.keep(members.withColumn("excess", expr(excess_sql))), diffs.drop(
        "agreed", "differing"
    )


def _assign_buckets(members: DataFrame, diffs: DataFrame) -> DataFrame:
    """Assign members to a child bucket per region a pair could share next, plus one for pairs that share no more."""
    joined = members.join(
        diffs.selectExpr("member", "struct(region, weight, ahead, steps) AS next"),
        "member",
    )
    candidates = joined.filter(
        "next.steps < steps AND 2 * (gained + next.weight + next.ahead) >= excess + least_excess"
    )
    leaves = members.selectExpr(
        *_MEMBER_COLUMNS,
        "gained",
        "0L AS ahead",
        "0L AS steps",
        "xxhash64(bucket)",
        "bucket",
    )
    branches = candidates.selectExpr(
        *_MEMBER_COLUMNS,
        "gained + next.weight",
        "next.ahead",
        "next.steps",
        "xxhash64(bucket, next.region)",
        "bucket",
    )
    return leaves.union(branches).toDF(
        *_MEMBER_COLUMNS, *_PROGRESS_COLUMNS, "bucket", "parent"
    )


def _estimate_bucket_costs(members: DataFrame) -> DataFrame:
    """Return the members that can still match within their bucket, with the bucket's comparison and split costs.

    In a matching pair, the member with the smaller excess must share at least that much weight with the other, and at
    least one member is outside the bucket's largest group. Members that meet the more selective of these two conditions
    are marked ``leads`` and are compared with all the others.
    """
    flagged = members.withColumn("may_be_lesser", expr("gained + ahead >= excess"))
    min_excess = (
        flagged.filter("may_be_lesser")
        .groupBy("bucket")
        .agg(F.min("excess").alias("least_excess"))
    )
    candidates = lookup(flagged, min_excess, ["bucket"], "inner").filter(
        "excess >= least_excess AND 2 * (gained + ahead) >= excess + least_excess"
    )
    group_stats = candidates.groupBy("bucket", "group_id").agg(
        count("*").alias("size"),
        count_if("may_be_lesser").alias("lesser"),
        F.sum("steps").alias("forks"),
    )
    sums = (F.sum(name).alias(name) for name in ("size", "lesser", "forks"))
    largest_group = F.max(struct("size", "group_id")).alias("top")
    multi_group_buckets = (
        group_stats.groupBy("bucket")
        .agg(largest_group, *sums)
        .filter("size > top.size")
    )
    return lookup(candidates, multi_group_buckets, ["bucket"], "inner").selectExpr(
        *(*members.columns, "least_excess", "size", "forks"),
        "least(lesser, size - top.size) AS leaders",
        "if(lesser < size - top.size, may_be_lesser, group_id != top.group_id) AS leads",
    )
