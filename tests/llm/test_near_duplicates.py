import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedmend.llm import jobs, near_duplicates
from feedmend.llm.minhash import TensoredBands, compute_sketches
from feedmend.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    Rows,
    to_multiset,
    edge_case_rows,
    generate_text,
    split,
    table,
    words,
)


def shingles(text):
    tokens = [word.encode().lower() for word in split(text)]
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_near_duplicates(rows: Rows, min_percent: int):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    postings = defaultdict(list)
    for row_index, (doc_id, doc_shingles) in enumerate(shingle_sets):
        for shingle in doc_shingles if doc_id is not None else ():
            postings[shingle].append(row_index)
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for i, j in {
        pair
        for row_indices in set(map(tuple, postings.values()))
        for pair in combinations(row_indices, 2)
    }:
        (left_id, left), (right_id, right) = shingle_sets[i], shingle_sets[j]
        if 100 * len(left & right) >= min_percent * (
            len(left) + len(right) - len(left & right)
        ):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return to_multiset(
        (
            doc_id,
            len(doc_shingles),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id, doc_shingles in shingle_sets
    )


def mutate_words(base_words: list[str], positions) -> str:
    return " ".join(
        f"{word}{i}x" if i in positions else word for i, word in enumerate(base_words)
    )


def near_duplicate_texts() -> list[str]:
    """Generate copies with varying numbers of edits, plus a chain in which only adjacent texts are similar."""
    rng = random.Random(1)
    base_words = words(100, 300)
    chain_words = words(101, 500)
    variants = [
        mutate_words(base_words, rng.sample(range(300), rng.randint(1, 7)))
        for _ in range(120)
    ]
    chain = [" ".join(chain_words[start : start + 200]) for start in range(0, 300, 12)]
    texts = (
        variants + chain + ["Two Words", "two  WORDS", "two words more", "É a", "é a"]
    )
    rng.shuffle(texts)
    return texts


def test_sample_groups_match_brute_force(spark, sample_dir, sample_rows):
    assert to_multiset(
        jobs.near_duplicate_groups(spark, sample_dir).collect()
    ) == brute_force_near_duplicates(sample_rows, 85)


@pytest.mark.parametrize("few_outsiders", [0, 1_000])
def test_clusters_chains_threshold_ties_and_edge_cases_match_brute_force(
    spark, monkeypatch, few_outsiders
):
    """Drop most hub edges so that the exact comparison steps have to recover them."""
    hub_pairs = near_duplicates._hub_pairs
    monkeypatch.setattr(
        near_duplicates,
        "_hub_pairs",
        lambda candidates: hub_pairs(candidates).filter("high % 5 = 0"),
    )
    monkeypatch.setattr(near_duplicates, "FEW_OUTSIDERS", few_outsiders)
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 8)
    base_words = words(102, 104)
    boundary_rows = [
        (901, " ".join(base_words)),
        (902, " ".join(base_words[:89])),
        (903, " ".join(base_words[16:])),
    ]
    rows = [
        *enumerate(near_duplicate_texts(), 100),
        *boundary_rows,
        *edge_case_rows(),
        (904, generate_text(11)),
        (905, generate_text(10) + " end"),
    ]
    actual = find_near_duplicates(
        table(spark, rows), Similarity(min_percent=85)
    ).collect()
    assert to_multiset(actual) == brute_force_near_duplicates(rows, 85)
    components = {row.doc_id: row.component_id for row in actual}
    assert [components[doc_id] for doc_id in (902, 903, 904, 905, 2, None)] == [
        901,
        903,
        10,
        10,
        2,
        None,
    ]


def test_comparisons_scale_linearly_with_cluster_size(spark, monkeypatch):
    confirm = near_duplicates._confirm
    pair_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_confirm",
        lambda pairs, *args: pair_counts.append(pairs.count()) or confirm(pairs, *args),
    )
    base_words = words(103, 300)
    rows = [
        (doc_id, f"{mutate_words(base_words, [doc_id % 300])} {doc_id}")
        for doc_id in range(1_500)
    ]
    rows += [(doc_id, generate_text(104)) for doc_id in range(1_500, 3_000)]
    assert sorted(
        row.doc_id for row in drop_near_duplicates(table(spark, rows)).collect()
    ) == [0, 1_500]
    assert sum(pair_counts) < 5 * 1_500


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each exact comparison step."""
    across_groups = near_duplicates._across_groups
    counts = []

    def count_comparisons(members_df, *args):
        counts.append(members_df.selectExpr("sum(leaders)").first()[0] or 0)
        return across_groups(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_across_groups", count_comparisons)
    return counts


def templated_pages(count: int) -> Rows:
    """Generate pages by replacing four words of a shared template with page-specific words.

    The template itself is not included. Some pages use nearly the same replacement positions.
    """
    rng = random.Random(2)
    template = words(106, 300)
    rows = []
    for doc_id in range(count):
        positions = (
            rng.sample(range(300), 4)
            if doc_id % 25 != 1
            else [*positions[:3], positions[3] + doc_id % 7]
        )
        page = (
            f"own{doc_id}x{i}" if i in positions else word
            for i, word in enumerate(template)
        )
        rows.append((doc_id, " ".join(page)))
    return rows


def test_templated_page_comparisons_scale_near_linearly_without_losing_matches(
    spark, compared
):
    costs = []
    for count in (400, 1_600):
        rows = templated_pages(count)
        actual = find_near_duplicates(
            table(spark, rows), Similarity(min_percent=85)
        ).collect()
        costs.append(sum(compared) - sum(costs))

        template, pages = shingles(generate_text(106, 300)), (
            shingles(text) for _, text in rows
        )
        incidence = np.array(
            [[shingle in page for shingle in template] for page in pages], float
        )
        overlap = incidence @ incidence.T
        components = np.arange(count)
        for i, j in np.argwhere(100 * overlap >= 85 * (2 * 296 - overlap)):
            components[components == max(components[i], components[j])] = min(
                components[i], components[j]
            )
        assert (
            [row.component_id for row in sorted(actual)]
            == components.tolist()
            != list(range(count))
        )
    assert costs[1] <= 5 * costs[0] and costs[1] < 20 * 1_600


def test_long_shared_passage_does_not_trigger_all_pairs_comparison(spark, compared):
    rows = [
        (doc_id, f"{generate_text(105, 200)} {generate_text(1_000 + doc_id, 30)}")
        for doc_id in range(1_000)
    ]
    rows.append((1_000, f"{rows[7][1]} and more"))
    assert [
        row.doc_id
        for row in find_near_duplicates(table(spark, rows)).filter("NOT kept").collect()
    ] == [1_000]
    assert sum(compared) < 5 * len(rows)


def test_drop_near_duplicates_preserves_columns_and_deduplicates_ids(spark):
    input_df = table(spark, edge_case_rows())
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected_ids = [*range(1, 11), None, None, -(2**63)]
    assert to_multiset(
        deduplicated_df.select("doc_id", "row", "place").collect()
    ) == to_multiset((doc_id, "other", "other") for doc_id in expected_ids)


def test_empty_table(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_lsh_miss_rate_matches_predicted_probability():
    bands, num_pairs = TensoredBands(), 2_000
    texts = [
        " ".join(f"{pair}-{i}" for i in range(start, start + 64))
        for pair in range(num_pairs)
        for start in (0, 20)
    ]
    keys = compute_sketches(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts}), 5, bands
    )["half_keys"].to_pylist()
    miss_rate = np.mean(
        [len(set(left) & set(right)) < 2 for left, right in zip(keys[::2], keys[1::2])]
    )
    assert miss_rate == pytest.approx(bands.miss_probability(0.5), abs=0.04)
    assert bands.miss_probability(0.85) < 1e-5
