"""Test fill-in-the-middle (FIM) against a reference implementation that uses Python string slicing."""

import hashlib
from collections import Counter

import pytest

from feedmend.llm.corpus import CHUNK_BYTES
from feedmend.llm.infilling import Sentinels, apply_fim, invert_fim
from tests.llm.corpora import to_multiset, edge_case_rows, generate_text, table
from tests.support import get_executed_plan


def reference_infill(
    doc_id, text, seed=1, percent=90, spm_percent=20, sentinels=("<P>", "<M>", "<S>")
) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or any(sentinel in text for sentinel in sentinels)
        or draws[2] % 100 >= percent
    ):
        return doc_id, len(text), "plain", None, None, text
    middle_start, middle_end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        str.__add__,
        sentinels,
        (text[:middle_start], text[middle_start:middle_end], text[middle_end:]),
    )
    if draws[3] % 100 < spm_percent:
        return (
            doc_id,
            len(text),
            "spm",
            middle_start,
            middle_end - middle_start,
            suffix + prefix + middle,
        )
    return (
        doc_id,
        len(text),
        "psm",
        middle_start,
        middle_end - middle_start,
        prefix + suffix + middle,
    )


def infilling_edge_case_rows():
    """Add FIM edge cases: short texts that often have empty segments, partial or full sentinels, a multi-chunk text."""
    texts = [
        "a",
        "é😀",
        "<S",
        "P>",
        "<<M<S>",
        "<P><S><M>",
        "><P<M<",
        "S><M",
        "😀́\x00€ß",
        "<p> <M >",
    ]
    short_rows = [(100 + i, texts[i % len(texts)]) for i in range(600)]
    return [*edge_case_rows(), *short_rows, (11, "é😀 word" * (CHUNK_BYTES // 10))]


def test_fim_matches_reference_and_round_trips(spark):
    rows = infilling_edge_case_rows()
    fim_df = apply_fim(table(spark, rows))
    assert to_multiset(fim_df.collect()) == to_multiset(
        reference_infill(*row) for row in rows
    )
    restored_df = invert_fim(fim_df.select("doc_id", "form", "text")).drop("form")
    assert to_multiset(restored_df.collect()) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert "Exchange" not in get_executed_plan(restored_df)


def test_supports_custom_seed_rates_and_variable_length_sentinels(spark):
    rows = [(i, generate_text(i, 9)) for i in range(2_000)]
    sentinels = ("«pre»", "[middle]", "§")
    fim_df = apply_fim(
        table(spark, rows),
        seed=7,
        percent=50,
        spm_percent=60,
        marks=Sentinels(*sentinels),
    )
    actual = fim_df.collect()
    assert to_multiset(actual) == to_multiset(
        reference_infill(*row, 7, 50, 60, sentinels) for row in rows
    )
    assert Counter(row.form for row in actual) == pytest.approx(
        {"plain": 1000, "spm": 600, "psm": 400}, rel=0.15
    )
    assert to_multiset(
        invert_fim(fim_df, Sentinels(*sentinels)).select("doc_id", "text").collect()
    ) == to_multiset(rows)


def test_invert_fim_skips_text_not_matching_declared_form(spark):
    rows = [
        ("psm", "<S>c<P>a<M>b"),
        ("spm", "<S>c<P>a"),
        ("plain", "<P>a<S>c<M>b"),
        (None, "x"),
        ("psm", ""),
    ]
    input_df = spark.createDataFrame(
        [*rows, ("psm", None), ("spm", "<S>c<P>a<M>b")], "form string, text string"
    )
    assert to_multiset(invert_fim(input_df.coalesce(1)).collect()) == to_multiset(
        [*rows, ("psm", ""), ("spm", "abc")]
    )


def test_empty_input_returns_no_rows(spark):
    assert invert_fim(apply_fim(table(spark, []))).collect() == []


@pytest.mark.parametrize(
    "marks",
    [("<P>", "<P>", "<S>"), ("ab", "bc", "d"), ("||", "m", "s"), ("", "m", "s")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks)
