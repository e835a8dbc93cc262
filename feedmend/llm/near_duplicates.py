"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Representatives are bucketed in tensored MinHash LSH tables. Only shared half keys are used to build table keys.
3. Each bucket's members are compared only with its hub, the most typical member. This connects a family of near
   duplicates in a linear number of comparisons.
4. Buckets that still span several groups are resolved exactly: members outside the largest group are paired with those
   of other groups, in tiles of bounded size. A bound with no false negatives prunes most pairs before text is shuffled.
5. If many members are outside the largest group, as with pages from one template, the members are first rebucketed by
   how they differ from their family's consensus (``families``). This step adds no false negatives either.

Every edge from steps 3 to 5 is verified against the full shingle sets. Bucket sizes are not capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    least,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedmend.llm.corpus import (
    SizedScratch,
    map_chunks,
    eager_shuffle_cleanup,
    select_texts,
)
from feedmend.llm.families import prune_family_candidates
from feedmend.llm.minhash import (
    PARITY_WORDS,
    SKETCHES_SCHEMA,
    TensoredBands,
    shingle_lists,
    shingle_set,
    compute_sketches,
)
from feedmend.operators.graphs import connected_components, connected_groups
from feedmend.operators.skew import lookup
from feedmend.storage.scratch import Scratch, persist_result

TILE_ROWS = 512
# Above this many members outside a bucket's largest group, pairwise comparison costs more than pruning by family.
FEW_OUTSIDERS = 64

_BUCKET = ["first_key", "second_key"]
_TABLE_KEYS = """
    inline(flatten(transform(half_keys, (first_key, place) ->
        transform(slice(half_keys, place + 2, size(half_keys)), second_key -> struct(first_key, second_key))
    ))) AS (first_key, second_key)
"""


@dataclass(frozen=True)
class Similarity:
    """Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent."""

    shingle_words: int = 5
    min_percent: int = 80


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest connected id) and ``kept`` for each input row.

    Words are split on ASCII whitespace, and A-Z is lowercased. There are no false positives. A match is missed with
    ``bands.miss_probability``, which by default is 0.0002 at a similarity of 0.8 and 0.000006 at 0.85.

    A text without words has no shingles and never matches. A row with a null id never matches either; it is kept and
    has a null component. Rows that share an id are treated as one document, which can match on any of their texts.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    with SizedScratch(spark, documents.count()) as scratch, eager_shuffle_cleanup(
        spark
    ):
        sketch_chunk = partial(
            compute_sketches, width=similarity.shingle_words, bands=bands
        )
        sketches = scratch.keep(map_chunks(texts, sketch_chunk, SKETCHES_SCHEMA))
        eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        id_ranges = eligible.groupBy("digest").agg(
            F.min("doc_id").alias("low"), F.max("doc_id").alias("last")
        )
        exact_matches = lookup(
            eligible.select("doc_id", "digest"),
            id_ranges.filter("last > low"),
            ["digest"],
            "inner",
        )
        duplicates = scratch.keep(
            exact_matches.filter("doc_id > low").select("doc_id", "digest", "low")
        )

        candidates = scratch.keep(
            _filter_by_shared_half_keys(
                eligible.join(duplicates, ["doc_id", "digest"], "left_anti")
            )
        )
        candidate_texts = scratch.keep(
            texts.join(candidates.selectExpr("id AS doc_id"), "doc_id", "left_semi")
        )
        groups = scratch.keep(
            connected_components(
                _confirm(_hub_pairs(candidates), candidate_texts, similarity), scratch
            )
        )
        grouped = candidates.join(groups, "id", "left").withColumn(
            "group_id", coalesce("group_id", "id")
        )
        cross_group_edges = _confirm(
            _remaining_candidate_pairs(grouped, candidate_texts, similarity, scratch),
            candidate_texts,
            similarity,
        )

        edges = cross_group_edges.union(groups.filter("id > group_id")).union(
            duplicates.select("doc_id", "low")
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "id", "doc_id"
        )
        clustered = lookup(sketches, components, ["doc_id"], scatter_by="digest")
        return persist_result(
            clustered.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(group_id, doc_id) AS component_id",
                "coalesce(group_id = doc_id, true) AS kept",
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns.

    Among rows that share an id, the one whose text sorts first is kept. Rows with a null id and texts without words
    are never dropped as near duplicates.
    """
    by_id = (
        find_near_duplicates(documents, similarity, bands)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
    )
    flagged = by_id.count().filter("count > 1 OR NOT kept")
    flagged, counts = Scratch(documents.sparkSession, "result").keep_and_measure(
        flagged, repeated=count_if("kept")
    )
    unique_rows = documents.join(
        flagged, documents["doc_id"] == flagged["doc_id"], "left_anti"
    )
    if not counts["repeated"]:
        return unique_rows
    duplicate_id_rows = documents.join(
        flagged.filter("kept"), documents["doc_id"] == flagged["doc_id"], "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    )
    deduplicated = duplicate_id_rows.select(
        struct("*").alias("row"), row_number.alias("place")
    ).filter("place = 1")
    return deduplicated.select("row.*").union(unique_rows)


def _filter_by_shared_half_keys(sketches: DataFrame) -> DataFrame:
    """Keep sketches that share at least two half keys with others, and drop their unshared keys.

    ``rarity`` is low when a document's half keys are common, as they are at the centre of a near-duplicate family.
    """
    exploded = sketches.select(
        "doc_id",
        F.hash("digest").alias("version"),
        explode("half_keys").alias("half_key"),
    )
    key_counts = exploded.groupBy("half_key").count().filter("count > 1")
    shared = lookup(exploded, key_counts, ["half_key"], "inner").groupBy(
        "doc_id", "version"
    )
    keys = shared.agg(
        sort_array(collect_set("half_key")).alias("half_keys"),
        (-F.sum("count")).alias("rarity"),
    )
    details = sketches.select(
        "doc_id", F.hash("digest").alias("version"), "n_shingles", "parity"
    )
    joined = keys.filter("size(half_keys) > 1").join(details, ["doc_id", "version"])
    return joined.selectExpr(
        "doc_id AS id", "n_shingles", "parity", "half_keys", "rarity"
    )


def _hub_pairs(candidates: DataFrame) -> DataFrame:
    """Pair each bucket member with the bucket's hub, the member with the lowest ``rarity``."""
    members = candidates.selectExpr("id", "rarity", _TABLE_KEYS)
    hubs = members.groupBy(*_BUCKET).agg(
        F.min(struct("rarity", "id")).alias("hub"), F.count("*").alias("size")
    )
    pairs = lookup(members, hubs.filter("size > 1"), _BUCKET, "inner").filter(
        "id != hub.id"
    )
    return pairs.selectExpr(
        "greatest(id, hub.id) AS high", "least(id, hub.id) AS low"
    ).distinct()


def _remaining_candidate_pairs(
    grouped: DataFrame, texts: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Return a superset of the pairs that share a bucket, are not yet connected and meet the similarity threshold."""
    members = grouped.selectExpr("*", _TABLE_KEYS)
    is_large = col("leaders") > FEW_OUTSIDERS
    buckets, counts = scratch.keep_and_measure(
        _multi_group_buckets(members), crowded=count_if(is_large)
    )
    small_buckets = buckets.filter(~is_large)
    outside_largest = expr("group_id != largest")
    if not counts["crowded"]:
        return _pairs_from_first_table(
            lookup(members, small_buckets, _BUCKET, "inner").withColumn(
                "leads", outside_largest
            ),
            similarity,
        )

    large_bucket_members = lookup(
        members, buckets.filter(is_large), _BUCKET, "left_semi"
    )
    families = connected_groups(
        large_bucket_members.select("id", xxhash64(*_BUCKET).alias("handle")), scratch
    )
    families = scratch.keep(families.toDF("id", "family"))
    # Pairs within a family are handled separately, so only members outside a bucket's largest family need ``leads``.
    # Join the family per document, before exploding to one row per LSH table.
    with_family = grouped.join(families, "id", "left").withColumn(
        "family", coalesce("family", "id")
    )
    members = with_family.selectExpr("*", _TABLE_KEYS)
    multi_family = _multi_group_buckets(
        members.withColumn("group_id", col("family"))
    ).toDF(*_BUCKET, "size", "main_family", "strangers")
    is_probe = when(
        expr("strangers < leaders"), expr("family != main_family")
    ).otherwise(outside_largest)
    joined = lookup(
        members,
        scratch.keep(small_buckets.join(multi_family.drop("size"), _BUCKET)),
        _BUCKET,
        "inner",
    )
    small_bucket_members = joined.withColumns(
        {"leads": is_probe, "leaders": least("strangers", "leaders")}
    )
    family_pairs = _pairs_from_families(families, grouped, texts, similarity, scratch)
    return (
        _pairs_from_first_table(small_bucket_members, similarity)
        .union(family_pairs)
        .distinct()
    )


def _pairs_from_first_table(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Generate candidate pairs, emitting each only from the first LSH table in which it collides."""
    columns = (
        *_BUCKET,
        "id",
        "n_shingles",
        "parity",
        "half_keys",
        "group_id",
        "leads",
        "leaders",
        "size",
    )
    pairs = _across_groups(members.select(*columns), _BUCKET, similarity)
    is_first = "slice(array_intersect(a.half_keys, b.half_keys), 1, 2) = array(first_key, second_key)"
    return pairs.filter(is_first).select("high", "low")


def _pairs_from_families(
    families: DataFrame,
    grouped: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    scratch: Scratch,
) -> DataFrame:
    family_texts = families.join(
        grouped.select("id", "group_id").distinct(), "id"
    ).join(texts.toDF("id", "text"), "id")
    schema = "id long, family long, group_id long, n_shingles long, shingles array<long>, places array<int>"
    shingles = map_chunks(
        family_texts, partial(shingle_lists, width=similarity.shingle_words), schema
    )
    members = scratch.keep(shingles.withColumn("member", monotonically_increasing_id()))
    pairs_by_size, buckets = prune_family_candidates(
        members, similarity.min_percent, scratch
    )
    rebucketed = buckets.join(
        grouped.select("id", "n_shingles", "parity"), ["id", "n_shingles"]
    )
    return pairs_by_size.union(
        _across_groups(rebucketed, ["bucket"], similarity).select("high", "low")
    )


def _multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return each multi-group bucket's ``size``, ``largest`` group and count of members outside it (``leaders``)."""
    group_counts = members.groupBy(*_BUCKET, "group_id").count().groupBy(*_BUCKET)
    aggregated = group_counts.agg(
        F.max(struct("count", "group_id")).alias("top"), F.sum("count").alias("size")
    )
    bucket_stats = aggregated.selectExpr(
        *_BUCKET, "size", "top.group_id AS largest", "size - top.count AS leaders"
    )
    return bucket_stats.filter("leaders > 0")


def _across_groups(
    members: DataFrame, bucket: list[str], similarity: Similarity
) -> DataFrame:
    """Pair each probe row (flagged by ``leads``) with every member of its bucket, using a tiled self-join.

    ``leaders`` and ``size`` hold the bucket's probe and member counts. Returns the pairs ``(a, b)`` from different
    groups whose shingle counts and parity bits do not rule out a match.
    """
    member = struct(*members.drop(*bucket, "leaders", "size").columns)
    num_rows = f"ceil(leaders / {TILE_ROWS})"
    num_cols = f"ceil(size / {TILE_ROWS})"

    def assign_tile(count: str, name: str) -> Column:
        return expr(f"pmod(xxhash64(id), {count}) AS {name}")

    def explode_tiles(count: str, name: str) -> Column:
        return expr(f"explode(sequence(0, {count} - 1)) AS {name}")

    probes = members.filter("leads")
    left = probes.select(
        *bucket,
        assign_tile(num_rows, "tile_row"),
        explode_tiles(num_cols, "tile_column"),
        member.alias("a"),
    )
    right = members.select(
        *bucket,
        explode_tiles(num_rows, "tile_row"),
        assign_tile(num_cols, "tile_column"),
        member.alias("b"),
    )
    hamming_distance = " + ".join(
        f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
        for word in range(PARITY_WORDS)
    )
    is_candidate = f"""
        a.group_id != b.group_id AND (NOT b.leads OR a.id < b.id)
        AND greatest(abs(a.n_shingles - b.n_shingles), {hamming_distance}) * {100 + similarity.min_percent}
            <= (a.n_shingles + b.n_shingles) * {100 - similarity.min_percent}
    """
    pairs = left.join(right, [*bucket, "tile_row", "tile_column"]).filter(is_candidate)
    return pairs.selectExpr(
        "*", "greatest(a.id, b.id) AS high", "least(a.id, b.id) AS low"
    )


def _confirm(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep the ``(high, low)`` pairs whose exact Jaccard similarity meets the threshold."""

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(
            partial(shingle_set, width=similarity.shingle_words)
        )

        def is_similar(left_text: pa.Scalar, right_text: pa.Scalar) -> bool:
            left = get_shingles(left_text.as_py())
            right = get_shingles(right_text.as_py())
            overlap = len(left & right)
            return overlap > 0 and 100 * overlap >= similarity.min_percent * (
                len(left) + len(right) - overlap
            )

        for batch in batches:
            mask = pa.array(
                map(is_similar, batch["high_text"], batch["low_text"]), pa.bool_()
            )
            yield batch.select(["high", "low"]).filter(mask)

    for side in ("high", "low"):
        pairs = lookup(
            pairs,
            texts.selectExpr(f"doc_id AS {side}", f"binary(text) AS {side}_text"),
            [side],
            "inner",
        )
    return pairs.mapInArrow(filter_similar, "high long, low long")
