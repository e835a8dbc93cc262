import os
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmend.llm import jobs
from feedmend.llm.repetition import RepetitionRules, evaluate_repetition
from feedmend.llm.suffix_arrays import suffix_array
from tests.llm.corpora import to_multiset, edge_case_rows, generate_text, split, table


def ngrams(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def longest_repeat_length(words) -> int:
    """Extend repeated n-grams one word at a time and return the longest length, or 0 if it is under 5 words."""
    ngram_ids, length = dict.fromkeys(range(len(words)), 0), 0
    while True:
        keys = {
            i: (prefix_id, words[i + length])
            for i, prefix_id in ngram_ids.items()
            if i + length < len(words)
        }
        counts, id_by_key = Counter(keys.values()), {key: i for i, key in keys.items()}
        ngram_ids = {i: id_by_key[key] for i, key in keys.items() if counts[key] > 1}
        if not ngram_ids:
            return length if length >= 5 else 0
        length += 1


def reference_repetition_metrics(doc_id, text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngram_counts = Counter(ngrams(words, 5))
    covered = {
        i + offset
        for i, ngram in enumerate(ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    total_chars = sum(map(len, words))
    covered_chars = sum(len(words[i]) for i in covered)
    longest_repeat = longest_repeat_length(words)
    base_failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    is_kept = (
        not base_failed
        and 100 * covered_chars <= 20 * total_chars
        and longest_repeat <= 100
    )
    symbol_count, repeated_lines = sum(map((text or "").count, "#*$%&|<>")), len(
        lines
    ) - len(set(lines))
    return (
        doc_id,
        len(words),
        total_chars,
        symbol_count,
        repeated_lines,
        len(covered),
        base_failed,
        is_kept,
        covered_chars,
        longest_repeat,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=70))
def test_suffix_array_matches_naive_suffix_sort(symbols):
    symbols = [*symbols, 0]
    order, lcp = suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in order]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_sample_metrics_match_reference(spark, sample_dir, sample_rows):
    assert to_multiset(
        jobs.repetition_verdicts(spark, sample_dir).collect()
    ) == to_multiset(reference_repetition_metrics(*row) for row in sample_rows)


def test_edge_case_rows_and_small_vocabulary_texts_match_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é# ", "\n", " \n", "a\r\n"]
    rows = edge_case_rows() + [
        (size, "".join(rng.choices(fragments, k=size))) for size in range(120)
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(
        jobs.repetition_verdicts(spark, str(tmp_path)).collect()
    ) == to_multiset(reference_repetition_metrics(*row) for row in rows)


def test_each_rule_rejects_only_documents_above_its_threshold(spark):
    def repeat_around_filler(phrase, filler_count):
        return f"{phrase} {' '.join(f'w{i:03d}' for i in range(filler_count))} {phrase}"

    rows = [
        (1, repeat_around_filler("a b c d e", 40)),
        (2, repeat_around_filler("a b c d e", 39)),
        (3, repeat_around_filler(" ".join(letter * 9 for letter in "abcde"), 60)),
        (4, repeat_around_filler(generate_text(1, 8), 500)),
        (5, repeat_around_filler(generate_text(1, 9), 500)),
    ]
    actual = sorted(
        evaluate_repetition(
            table(spark, rows), RepetitionRules(max_repeat_words=8)
        ).collect()
    )
    expected = [
        (False, True),
        (True, False),
        (False, False),
        (False, True),
        (False, False),
    ]
    assert [(row.base_failed, row.kept) for row in actual] == expected
    assert actual[0].repeats == [(0, 5), (45, 50)]


def test_empty_table(spark):
    assert evaluate_repetition(table(spark, [])).collect() == []
