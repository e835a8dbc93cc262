"""Probabilistic record linkage on identity keys, using agreement patterns (Fellegi and Sunter, 1969).

Rows that match exactly one policy by number show which key fields carriers and clerks get wrong together. Each such
set of fields is a *mismatch mask* (the ``slip`` column), a bit mask over ``KEY_FIELDS``. The same rows give each mask's
reliability: a policy that differs only in surname is nearly always the true match, while one that differs only in
birth date often belongs to a spouse.

All policies that agree with a key on the same fields are equally likely, so they are aggregated to a count and one
representative before the join. This accounts for every candidate without materializing pairs. Individual policies are
looked up only when the selected mask's representative turns out to belong to a submask.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_max,
    bit_count,
    bit_xor,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    inline,
    isnull,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from feedmend.functions.keys import KEY_FIELDS
from feedmend.functions.numbers import is_real_number
from feedmend.models.holdout import is_held_out
from feedmend.operators.evaluation import evaluate_once
from feedmend.operators.policies import key_fields
from feedmend.operators.skew import grid_join, lookup, apply_bloom_filter

KEY = ["feed", "identity_key"]
NO_SLIP = 0
# Mismatch masks that find the true policy at a lower rate than this produce no link.
MIN_RELIABILITY = 0.2

_ENTRY_SCHEMA = "struct<slip: int, rivals: long, mixed: long, lowest: long, highest: long, id: long>"


@dataclass(frozen=True)
class IdentityLinker:
    """A linkage model that stores, for each mismatch mask, how often its candidates include the true policy."""

    reliability: dict[int, float]

    @classmethod
    def calibrate(
        cls, masks: list[int], examples: DataFrame, candidates: DataFrame
    ) -> Self:
        """Estimate mask reliability from labelled examples and the ``generate_candidates`` output for their keys."""
        labelled_candidates = lookup(examples, candidates, KEY, "inner").select(
            "true_slip", inline("found")
        )
        rates = labelled_candidates.groupBy("slip").agg(
            expr("count_if(true_slip = slip) / (count(*) + 1)")
        )
        return cls(dict.fromkeys(masks, 0.0) | {NO_SLIP: 0.5} | dict(rates.collect()))

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        return cls(dict(table.select("slip", "reliability").collect()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per mismatch mask."""
        rows = [
            (mask, _mismatched_fields(mask), reliability)
            for mask, reliability in self.reliability.items()
        ]
        return spark.createDataFrame(
            rows, "slip int, fields array<string>, reliability double"
        )

    def link(self, rows: DataFrame, policies: DataFrame) -> DataFrame:
        """Return the rows that have a parseable key, with ``policy_id`` and ``score`` added."""
        return join_links(
            rows,
            self.choose(
                generate_candidates(rows, policies, list(self.reliability)), policies
            ),
        )

    def choose(self, candidates: DataFrame, policies: DataFrame) -> DataFrame:
        """Select a ``policy_id`` and ``score`` for every key with a plausible candidate, regardless of ID values.

        Equally good matches split the probability. Ties between masks go to the lowest mask.
        """
        reliability = map_from_arrays(
            lit(list(self.reliability)), lit(list(self.reliability.values()))
        )

        def is_plausible(candidate: Column) -> Column:
            return (candidate.slip == NO_SLIP) | (
                reliability[candidate.slip] >= MIN_RELIABILITY
            )

        def score_candidate(candidate: Column) -> Column:
            return struct(
                (reliability[candidate.slip] / candidate.rivals).alias("score"),
                -candidate.slip,
                candidate.alias("entry"),
            )

        best = array_max(transform(F.filter("found", is_plausible), score_candidate))
        selected = evaluate_once(candidates, best=best).filter("best IS NOT NULL")
        selected = selected.select(*KEY, "best.score", "best.entry.*")
        resolved = selected.filter("id IS NOT NULL").select(
            *KEY, "score", col("id").alias("policy_id")
        )
        unresolved = selected.filter("id IS NULL")
        return (
            resolved
            if unresolved.isEmpty()
            else resolved.union(
                _representative_policies(unresolved, policies, list(self.reliability))
            )
        )


def join_links(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Filter to rows with a parseable key and left join their links."""
    return lookup(
        rows.filter(key_fields("identity_key").isNotNull()),
        links.select(*KEY, "policy_id", "score"),
        KEY,
    )


def labelled_examples(rows: DataFrame, policies: DataFrame) -> DataFrame:
    """Label rows whose non-placeholder number matches exactly one policy in their feed with its ID and mismatch mask."""
    join_keys = ["feed", "policy_number"]
    policy_stats = policies.groupBy(*join_keys).agg(
        count("*").alias("holders"),
        F.min("policy_id").alias("true_id"),
        F.min("identity_key").alias("true_key"),
    )
    labelled = lookup(
        rows.filter(is_real_number()),
        policy_stats.filter("holders = 1"),
        join_keys,
        "inner",
    )
    return _with_true_mismatch_mask(labelled).select(
        *KEY, "true_id", "true_slip", is_held_out(*KEY).alias("held_out")
    )


def observed_mismatch_masks(examples: DataFrame) -> list[int]:
    """Return every mismatch mask in the examples, regardless of field count, plus all their intersections."""
    masks = {NO_SLIP}
    for (observed,) in examples.select("true_slip").dropna().distinct().collect():
        masks |= {observed, *(observed & mask for mask in masks)}
    return sorted(masks)


def generate_candidates(
    rows: DataFrame, policies: DataFrame, masks: list[int]
) -> DataFrame:
    """Build a ``found`` array per distinct key, with an entry for each mask that is the smallest to match some policy.

    Each entry has the mask (``slip``), the number of such policies (``rivals``) and nearly always the ``id`` of one.
    Keys that match a policy exactly are not probed with any other mask.
    """
    combined = rows.selectExpr(*KEY, "false AS held").union(
        policies.selectExpr(*KEY, "true")
    )
    keys = combined.groupBy(*KEY).agg(
        expr("bool_or(held) AS held"), expr("bool_or(NOT held) AS listed")
    )
    probes = _blocking_signatures(keys.filter("listed"), masks).filter(
        ~col("held") | (col("slip") == NO_SLIP)
    )

    blocks = _aggregate_probed_blocks(
        _blocking_signatures(policies.select(*KEY, "policy_id"), masks), probes
    )
    block = struct("slip", "rivals", "mixed", "lowest", "highest")
    matched = (
        lookup(probes, blocks, ["signature"], "inner")
        .groupBy(*KEY)
        .agg(collect_list(block).alias("blocks"))
    )
    empty_array = array().cast(f"array<{_ENTRY_SCHEMA}>")
    disjoint_blocks = aggregate(
        sort_array("blocks"), empty_array, _exclude_submask_matches
    )
    return matched.select(
        *KEY, F.filter(disjoint_blocks, lambda entry: entry.rivals > 0).alias("found")
    )


def _aggregate_probed_blocks(
    policy_signatures: DataFrame, probes: DataFrame
) -> DataFrame:
    """Aggregate policies by signature. Most blocks are never probed and are dropped before the next shuffle."""
    combined = policy_signatures.select("signature", "policy_id").unionByName(
        probes.select("signature"), allowMissingColumns=True
    )
    id_aggs = (
        F.min("policy_id").alias("lowest"),
        F.max("policy_id").alias("highest"),
        bit_xor("policy_id").alias("mixed"),
    )
    count_aggs = count("policy_id").alias("rivals"), bool_or(isnull("policy_id")).alias(
        "probed"
    )
    return (
        combined.groupBy("signature")
        .agg(*count_aggs, *id_aggs)
        .filter("probed AND rivals > 0")
        .drop("probed")
    )


def _exclude_submask_matches(done: Column, block: Column) -> Column:
    """Append ``block`` to the accumulator ``done``, excluding policies counted under its submasks, which sort earlier.

    If one policy remains, the XOR of the IDs identifies it. If several remain, the block's minimum or maximum ID
    represents them. In the rare case that both belong to submasks, ``_representative_policies`` resolves the ID later.
    """
    submask_entries = F.filter(
        done, lambda entry: entry.slip.bitwiseAND(block.slip) == entry.slip
    )
    policy_count = aggregate(
        submask_entries, block.rivals, lambda acc, entry: acc - entry.rivals
    )
    id_xor = aggregate(
        submask_entries, block.mixed, lambda acc, entry: acc.bitwiseXOR(entry.mixed)
    )
    remaining_bounds = array_except(
        array(block.lowest, block.highest),
        concat(submask_entries["lowest"], submask_entries["highest"]),
    )
    representative_id = when(policy_count == 1, id_xor).when(
        policy_count > 1, get(remaining_bounds, 0)
    )
    return array_append(
        done,
        block.withField("rivals", policy_count)
        .withField("mixed", id_xor)
        .withField("id", representative_id),
    )


def _representative_policies(
    unresolved: DataFrame, policies: DataFrame, masks: list[int]
) -> DataFrame:
    """For each key and its ``score``, find the lowest ID among policies whose mismatch mask equals its ``slip``."""
    targets = unresolved.select(*KEY, "score", col("slip").alias("wanted"))
    probes = _blocking_signatures(targets, masks).filter("slip = wanted")
    policy_signatures = apply_bloom_filter(
        _blocking_signatures(policies.select(*KEY, "policy_id"), masks),
        probes,
        ["signature"],
    )
    by_key = policy_signatures.groupBy(
        "signature", col("identity_key").alias("true_key")
    )
    deduplicated = by_key.agg(F.min("policy_id").alias("policy_id"))
    pairs = grid_join(
        probes, deduplicated, ["signature"], salt_by=("identity_key", "policy_id")
    )
    return (
        _with_true_mismatch_mask(pairs)
        .filter("true_slip = wanted")
        .groupBy(*KEY, "score")
        .agg(F.min("policy_id"))
    )


def _with_true_mismatch_mask(pairs: DataFrame) -> DataFrame:
    """Add ``true_slip``, the mask of fields that differ between ``true_key`` and ``identity_key``."""
    parsed = pairs.withColumns(
        {"ours": key_fields("true_key"), "theirs": key_fields("identity_key")}
    )
    mask_sql = " + ".join(
        f"int(ours[{i}] != theirs[{i}]) * {1 << i}" for i in range(len(KEY_FIELDS))
    )
    return parsed.withColumn("true_slip", expr(mask_sql))


def accuracy_report(linked_examples: DataFrame) -> DataFrame:
    """Report link accuracy by the number of key fields that differ between a row and its true policy."""
    by_distance = linked_examples.groupBy(
        bit_count("true_slip").alias("differing_fields")
    )
    return by_distance.agg(
        count("*").alias("row_count"),
        expr("avg(int(policy_id <=> true_id)) AS accuracy"),
    )


def _blocking_signatures(df: DataFrame, masks: list[int]) -> DataFrame:
    """Return one row per parseable key and mask, with a blocking ``signature`` hashed from the unmasked fields."""
    parsed = evaluate_once(df, fields=key_fields("identity_key")).filter(
        "fields IS NOT NULL"
    )
    hashes = {
        field: xxhash64("feed", get("fields", i)) for i, field in enumerate(KEY_FIELDS)
    }
    unmasked_hashes = [
        expr(f"if(bit_get(slip, {i}) = 0, {field}, 0L)")
        for i, field in enumerate(KEY_FIELDS)
    ]
    exploded = evaluate_once(parsed, **hashes).withColumn("slip", explode(lit(masks)))
    return exploded.select(
        *df.columns, "slip", xxhash64("slip", *unmasked_hashes).alias("signature")
    )


def _mismatched_fields(mask: int) -> list[str]:
    return [field for i, field in enumerate(KEY_FIELDS) if mask >> i & 1]
