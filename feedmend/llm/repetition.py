"""Quality rules that reject short or repetitive documents."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedmend.llm.arrays import (
    list_array,
    merge_spans,
    lengths_to_offsets,
    segment_sums,
)
from feedmend.llm.corpus import map_chunks, select_texts
from feedmend.llm.suffix_arrays import maximal_repeats
from feedmend.llm.words import Words

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_chars long, longest_repeat long, repeats array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter.

    A repeat is a sequence of at least ``min_repeat_words`` words that occurs more than once in a text.
    """

    min_words: int = 10
    min_repeat_words: int = 5
    max_word_percent: int = 20
    max_char_percent: int = 20
    max_repeat_words: int = 100


def evaluate_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics and apply ``rules`` per row, without a shuffle. Words are split on ASCII whitespace.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``).
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    * ``repeats``: the union of all occurrences of maximal repeats, found with a suffix array, as word-offset spans.
      They cover ``n_repeat_words`` words and ``repeat_chars`` code points; ``longest_repeat`` is measured in words.
    * ``base_failed``: the text has too few words, or too high a percentage of its words are in repeats.
    * ``kept``: the base checks pass, and the repeated-character percentage and longest repeat are within limits.

    Null or empty text scores 0 on every metric and fails. A value equal to its threshold passes. Null ids stay null,
    and duplicate input rows produce duplicate output rows.
    """
    metrics = map_chunks(
        select_texts(documents),
        partial(_compute_metrics, min_length=rules.min_repeat_words),
        _METRICS_SCHEMA,
    )
    too_short = col("n_words") < rules.min_words
    exceeds_word_percent = 100 * col("n_repeat_words") > rules.max_word_percent * col(
        "n_words"
    )
    exceeds_char_percent = 100 * col("repeat_chars") > rules.max_char_percent * col(
        "word_chars"
    )
    repeat_too_long = col("longest_repeat") > rules.max_repeat_words
    base_failed = too_short | exceeds_word_percent
    return metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | exceeds_char_percent | repeat_too_long),
        }
    )


def _compute_metrics(chunk: pa.RecordBatch, min_length: int) -> dict:
    words = Words(chunk["text"])
    row_indexes = np.arange(chunk.num_rows)
    # Give each text a disjoint alphabet and an end sentinel so that the whole chunk can share one suffix array.
    symbols = np.insert(
        words.text_numbers << 32 | words.ids + 1, words.offsets[1:], row_indexes << 32
    )
    starts, lengths = maximal_repeats(symbols)
    starts = starts[lengths >= min_length]
    lengths = lengths[lengths >= min_length]
    longest_repeat = np.zeros(chunk.num_rows, np.int64)
    np.maximum.at(longest_repeat, symbols[starts] >> 32, lengths)

    starts, ends = merge_spans(starts, starts + lengths)
    span_rows = symbols[starts] >> 32
    starts = starts - span_rows
    ends = ends - span_rows
    text_offsets = words.offsets[span_rows]
    spans_per_text = np.bincount(span_rows, minlength=chunk.num_rows)
    char_offsets = lengths_to_offsets(words.char_lengths)
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    texts = chunk["text"].cast(pa.large_binary()).to_pylist()
    return {
        "doc_id": chunk["doc_id"],
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[words.offsets]),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": list(map(_count_duplicate_lines, texts)),
        "n_repeat_words": segment_sums(
            ends - starts, lengths_to_offsets(spans_per_text)
        ),
        "repeat_chars": segment_sums(
            char_offsets[ends] - char_offsets[starts],
            lengths_to_offsets(spans_per_text),
        ),
        "longest_repeat": longest_repeat,
        "repeats": list_array(spans_per_text, spans),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))
