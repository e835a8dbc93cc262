import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedmend.llm import jobs, qgrams
from feedmend.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from feedmend.llm.qgrams import MatchRule, QGramIndex, normalise
from tests.llm.corpora import to_multiset, edge_case_rows, generate_text, table


def min_edit_distance(window: str, text: str) -> int:
    """Return the minimum edit distance from the window to any substring of the text, computing the full DP table."""
    offsets = np.arange(len(text) + 1)
    code_points = np.array(list(map(ord, text)), int)
    costs = np.zeros(len(text) + 1, int)
    for prefix_len, char in enumerate(window, 1):
        next_costs = np.append(
            prefix_len,
            np.minimum(costs[:-1] + (code_points != ord(char)), costs[1:] + 1),
        )
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def brute_force_alignments(texts, passages, rule):
    for text_idx, text in enumerate(texts):
        for passage_idx, passage in enumerate(passages):
            width = min(len(passage), rule.window)
            edits = min(
                min_edit_distance(passage[i : i + width], text)
                for i in range(len(passage) - width + 1)
            )
            if edits <= width * rule.max_edits // rule.window:
                yield text_idx, passage_idx, edits


def corrupt_text(rng: random.Random, text: str, max_edits: int, alphabet: str) -> str:
    """Apply up to ``max_edits`` random character insertions, deletions or substitutions to the text."""
    for _ in range(max_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("seed", range(6))
def test_qgram_search_matches_brute_force(seed, monkeypatch):
    if seed % 2:
        for limit_name in ("_MAX_CHARS", "_MAX_HITS", "_MAX_WINDOWS"):
            monkeypatch.setattr(qgrams, limit_name, 20)
    rng = random.Random(seed)
    alphabet = ["ab", "abcd", "abcdé😀fgh"][seed % 3]
    rule = MatchRule(window=24, max_edits=3, min_length=16, q=4)

    def generate_noise(min_len, max_len):
        return "".join(rng.choices(alphabet, k=rng.randint(min_len, max_len)))

    passages = [generate_noise(16, 36) for _ in range(5)] + ["a" * 30]
    excerpts = [rng.choice(passages)[rng.randint(0, 6) :] for _ in range(40)]
    copies = [
        corrupt_text(rng, excerpt, rng.randint(0, 6), alphabet) for excerpt in excerpts
    ]
    texts = [
        "",
        *(generate_noise(0, 9) + copy + generate_noise(0, 9) for copy in copies),
    ]
    expected = list(brute_force_alignments(texts, passages, rule))
    assert len(expected) > 10
    assert list(map(tuple, QGramIndex(passages, rule).search(texts).T)) == expected


def test_flags_only_contaminated_sample_documents(spark, sample_dir, sample_rows):
    items = [
        normalise(text)
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    chunks = [item[i : i + 25] for item in items for i in range(0, len(item) - 25, 25)]
    texts = {doc_id: normalise(text) for doc_id, text in sample_rows}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    candidate_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(chunk in text for chunk in chunks)
    }
    flags = jobs.benchmark_contamination(spark, sample_dir).collect()
    assert len(flags) == len(texts)
    assert (
        set()
        < exact_match_ids
        <= {row.doc_id for row in flags if row.contaminated}
        <= candidate_ids
    )


def test_detects_reformatted_edited_and_partial_copies_among_edge_cases(spark):
    item = generate_text(50, 40)
    benchmark = table(
        spark,
        [
            (1, item),
            (1, item),
            (None, generate_text(51, 9)),
            (3, None),
            (4, ""),
            (5, "one"),
        ],
        "item_id",
    )
    leaks = [
        (20, f"{generate_text(52, 9_000)} {item}"),
        (21, item.upper().replace(" ", "\n  ")),
        (22, f"see {item[100:140]}#{item[141:180]}"),
        (None, generate_text(51, 9)),
        (10, item),
    ]
    clean = [*edge_case_rows(), (23, item[:50] + generate_text(53))]
    documents = table(spark, clean + leaks)
    flagged = [
        (row.doc_id, *row.item_ids, row.edits)
        for row in flag_contaminated(documents, benchmark).collect()
    ]
    expected = [(20, 1, 0), (21, 1, 0), (22, 1, 1), (None, None, 0), (10, 1, 0)]
    assert to_multiset(flagged) == to_multiset(
        expected
        + [(4, 5, 0) if text == "one" else (doc_id, None) for doc_id, text in clean]
    )
    assert to_multiset(
        drop_contaminated(documents, benchmark).collect()
    ) == to_multiset(table(spark, clean).collect())


def test_short_items_match_whole_words_and_min_item_chars_controls_contamination(spark):
    question = "What is the capital of Tuvalu?"
    benchmark = table(
        spark, [(1, question), (2, "cap"), (3, "CAP"), (4, "首都")], "item_id"
    )
    texts = [
        question,
        f"Q:{question.upper()}A",
        f"Some{question}",
        "a cap.",
        "的首都是",
    ]
    documents = table(spark, list(enumerate(texts, start=1)))
    assert sorted(flag_contaminated(documents, benchmark).drop("edits").collect()) == [
        (1, True, [1]),
        (2, True, [1]),
        (3, False, []),
        (4, False, [2, 3]),
        (5, False, [4]),
    ]
    assert [
        row.doc_id
        for row in drop_contaminated(documents, benchmark, min_item_chars=1).collect()
    ] == [3]


def test_scans_corpus_once_for_multiple_blocks(spark, tmp_path, scanned):
    items = [(i, generate_text(60 + i, 20)) for i in range(10)]
    table(spark, items).write.parquet(str(tmp_path / "corpus"))
    leaks = find_leaks(
        spark.read.parquet(str(tmp_path / "corpus")),
        table(spark, items, "item_id"),
        block_chars=200,
    )
    assert to_multiset(leaks.select("row.doc_id", "item_id").collect()) == to_multiset(
        (i, i) for i in range(10)
    )
    assert sum(scans.total() for scans in scanned) == 10


def test_splitting_items_across_blocks_preserves_all_windows(spark):
    item = generate_text(54, 50)
    documents = table(spark, [(i, item[i : i + 82]) for i in range(len(item) - 81)])
    leaks = find_leaks(
        documents,
        table(spark, [(1, item), (2, generate_text(55, 15))], "item_id"),
        block_chars=200,
    )
    expected = to_multiset((i, 1, 0) for i in range(len(item) - 81))
    assert (
        to_multiset(leaks.select("row.doc_id", "item_id", "edits").collect())
        == expected
    )


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            table(spark, []), table(spark, [(1, generate_text(1))], "item_id")
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            table(spark, [(1, generate_text(1))]), table(spark, [], "item_id")
        ).count()
        == 1
    )


def test_rejects_rule_that_allows_false_negatives():
    with pytest.raises(ValueError):
        MatchRule(window=40, max_edits=6, q=8)
