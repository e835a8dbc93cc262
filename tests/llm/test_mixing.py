"""Test source mixing against exact fractional targets and the guarantees of the cube sampling method."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedmend.llm import cube, mixing
from feedmend.llm.arrays import mix64
from feedmend.llm.corpus import CHUNK_BYTES, map_groups
from feedmend.llm.jobs import source_mix
from feedmend.llm.mixing import cyclic_weights, apply_mix_plan, plan_mix
from tests.llm.corpora import to_multiset, edge_case_rows, generate_text, split
from tests.support import override_spark_conf


def compute_expected_targets(rows) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            s: Fraction(
                (sizes.total() - sum(capped.values())) * w, sum(uncapped.values())
            )
            for s, w in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: (sizes[source], float(target))
                for source, target in (capped | shares).items()
            }
        capped |= newly_capped


def documents(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return df.withColumns(
        dict.fromkeys(
            ["size", "weight", "target", "key", "row", "copies"], lit("other")
        )
    )


def build_mix_plan(df, **options):
    return plan_mix(df, cyclic_weights(df, [5, 2, 1]), **options)


def skewed_rows(count: int = 1_500):
    """Generate rows where one source has half the documents and some sources are too small for their target share."""
    sources = (
        ["hot"] * 50 + ["Z"] * 20 + ["😀"] * 15 + ["￿"] * 8 + [None] * 4 + ["", "", "é"]
    )
    return [
        (i, generate_text(i, 1 + i * i % 97 + 900 * (i % 211 == 0)), sources[i % 100])
        for i in range(count)
    ]


def assert_balanced(plan, rows):
    by_source = defaultdict(list)
    targets = compute_expected_targets(rows)
    for row in plan:
        by_source[row.source].append(row)
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in plan
    ) == to_multiset((i, len(split(t)), s) for i, t, s in rows)
    for source, source_rows in by_source.items():
        size, target = targets[source]
        rate = target / size if size else 0
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target, rel=1e-14))
            for row in source_rows
        )
        assert all(
            int(rate) * row.size <= row.taken <= min(int(rate) + 1, 3) * row.size
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5001
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 2
        assert sum(row.taken != row.copies * row.size for row in source_rows) <= 1


def test_source_mix_job_meets_every_target(spark, sample_dir):
    records = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    ).to_pylist()
    assert_balanced(
        source_mix(spark, sample_dir).collect(),
        [tuple(row.values()) for row in records],
    )


def test_multilevel_block_plan_is_balanced_and_independent_of_partitioning(spark):
    rows = skewed_rows()
    plan = build_mix_plan(documents(spark, rows), block_documents=12).collect()
    assert_balanced(plan, rows)
    assert (
        sum(
            target == 3 * size
            for size, target in compute_expected_targets(rows).values()
        )
        > 1
    )
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert to_multiset(
            build_mix_plan(
                documents(spark, rows[::-1]).repartition(5), block_documents=12
            ).collect()
        ) == to_multiset(plan)
    assert to_multiset(
        build_mix_plan(documents(spark, rows), block_documents=12, seed=1).collect()
    ) != to_multiset(plan)


def test_duplicate_rows_are_distributed_across_blocks_regardless_of_partitioning(
    spark, monkeypatch
):
    max_group_sizes = []

    def map_groups_spy(df, keys, *args):
        max_group_sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return map_groups(df, keys, *args)

    rows = skewed_rows(1_000) + [(None, generate_text(0, 30), "hot")] * 500
    plan = build_mix_plan(documents(spark, rows), block_documents=64).collect()
    assert_balanced(plan, rows)
    monkeypatch.setattr(mixing, "map_groups", map_groups_spy)
    assert to_multiset(
        build_mix_plan(
            documents(spark, rows[::-1]).repartition(5), block_documents=64
        ).collect()
    ) == to_multiset(plan)
    assert max(max_group_sizes) < 2 * 64


def test_balance_by_preserves_language_distribution_per_source(spark):
    rows = skewed_rows(3_000)
    languages = ["en", "en", "en", "en", "fr", "de", None]
    input_df = documents(spark, rows).withColumn(
        "lang", lit(languages)[(col("doc_id") % 7).cast("int")]
    )

    def max_deviation(plan) -> float:
        """Return the largest per-stratum error in copies, or in words normalised by the stratum's longest document."""
        strata, deviations = defaultdict(list), []
        for row in plan:
            strata[
                row.source, row.target / row.source_size, languages[row.doc_id % 7]
            ].append(row)
        for (_, rate, _), stratum in strata.items():
            deviations.append(sum(row.copies - rate for row in stratum))
            deviations.append(
                sum(row.taken - rate * row.size for row in stratum)
                / max(row.size for row in stratum)
            )
        return max(map(abs, deviations))

    plan = build_mix_plan(input_df, block_documents=64, balance_by=["lang"]).collect()
    assert_balanced(plan, rows)
    assert max_deviation(plan) < 2 < max_deviation(build_mix_plan(input_df).collect())


def test_mix_matches_plan_for_edge_case_rows(spark):
    rows = [
        (*row, source)
        for row, source in zip(edge_case_rows() * 2, cycle(["a", None, "b", "b"]))
    ]
    rows += [
        (20, "", "wordless"),
        (21, None, "wordless"),
        (22, "long\ttext " * (CHUNK_BYTES // 9), "c"),
    ]
    input_df = documents(spark, rows)
    plan_df = build_mix_plan(input_df)
    assert_balanced(plan_df.collect(), rows)

    mixed_df = apply_mix_plan(input_df, plan_df)
    word_counts = Counter()
    expected_counts = Counter()
    for row in mixed_df.collect():
        word_counts[row.doc_id, row.source] += len(split(row.text))
        assert any(
            i == row.doc_id and (text or "").startswith(row.text or "")
            for i, text, _ in rows
        )
    for row in plan_df.collect():
        expected_counts[row.doc_id, row.source] += row.taken
    assert (mixed_df.columns, word_counts) == (input_df.columns, expected_counts)


def test_whole_document_plan_is_within_one_document_of_target_and_excludes_unweighted_sources(
    spark,
):
    source_weights = {"hot": 1.0, "Z": 3.0, "é": None, "absent": 9.0}
    weights_df = spark.createDataFrame(
        list(source_weights.items()), "source string, weight double"
    )
    plan = plan_mix(
        documents(spark, skewed_rows()), weights_df, share=0.5, whole_documents=True
    ).collect()
    total_words = sum(row.size for row in plan)
    assert all(row.taken == row.copies * row.size for row in plan)
    assert {row.source for row in plan if row.copies} == {"hot", "Z"}
    for source, share in (("hot", 1 / 8), ("Z", 3 / 8)):
        source_rows = [row for row in plan if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - share * total_words) < max(
            row.size for row in source_rows
        )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    input_df = documents(spark, rows)
    plan_df = build_mix_plan(input_df)
    assert [(row.target, row.taken) for row in plan_df.collect()] == [(0.0, 0)] * len(
        rows
    )
    assert apply_mix_plan(input_df, plan_df).collect() == []


def test_flight_and_landing_phases_preserve_totals_and_inclusion_probabilities():
    sizes = np.array([0, 0, 5, 5, 5, 9, 40, 41, 300, 2_000])
    probabilities = np.linspace(0.05, 0.95, 10)
    trials = 20_000
    groups = np.repeat(np.arange(trials), 10)
    draws = mix64(np.arange(10 * trials))
    after_flight = cube.run_flight_phase(
        groups, np.tile(sizes, trials), np.tile(probabilities, trials), draws
    )
    after_landing = cube.run_landing_phase(
        groups, np.tile(sizes, trials), after_flight, draws
    ).reshape(trials, 10)
    after_flight = after_flight.reshape(trials, 10)

    assert np.allclose(after_flight.sum(axis=1), probabilities.sum()) and np.allclose(
        after_flight @ sizes, probabilities @ sizes
    )
    assert np.allclose(after_landing @ sizes, probabilities @ sizes)
    assert (
        cube.is_undecided(after_flight).sum(axis=1).max(),
        cube.is_undecided(after_landing).sum(axis=1).max(),
    ) == (2, 1)
    assert np.abs(after_landing.mean(axis=0) - probabilities).max() < 0.012
