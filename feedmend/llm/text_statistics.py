"""Language-agnostic, document-level text quality statistics, transformed to be approximately normally distributed."""

import numpy as np
import pyarrow as pa

from feedmend.llm.arrays import key_change_mask
from feedmend.llm.words import Words

STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "shouted_words",
    "symbol_words",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
)

_SHORT_WORD_CHARS = 3
_PHRASE_WORDS = 3
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>~^{}\\"))

# Smoothing terms added to ratio denominators, so that one outlier does not dominate a very short text.
_EXTRA_WORDS = 20
_EXTRA_LINES = 5


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text.

    Counts and lengths are log-transformed, and ratios use the arcsine square root transform.
    """
    words = Words(texts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_numbers, values, len(texts))

    def count_words_containing(byte_mask: np.ndarray) -> np.ndarray:
        word_indexes = np.searchsorted(words.ends, np.flatnonzero(byte_mask), "right")
        return np.bincount(
            words.text_numbers[word_indexes[key_change_mask(word_indexes)]],
            minlength=len(texts),
        )

    def to_arcsine_ratio(counts: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(counts / (words.counts + _EXTRA_WORDS)))

    is_uppercase = np.append(words.data - np.uint8(65) < 26, False)
    has_uppercase_prefix = (
        is_uppercase[words.starts]
        & is_uppercase[words.starts + 1]
        & (words.char_lengths > 1)
    )
    starts, _ = words.window_starts(_PHRASE_WORDS)
    phrase_hashes = words.window_hashes(_PHRASE_WORDS)[starts]
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(sum_per_text(words.char_lengths) / np.maximum(words.counts, 1)),
            to_arcsine_ratio(sum_per_text(words.char_lengths <= _SHORT_WORD_CHARS)),
            to_arcsine_ratio(sum_per_text(has_uppercase_prefix)),
            to_arcsine_ratio(count_words_containing(_IS_SYMBOL.take(words.data))),
            to_arcsine_ratio(
                _count_duplicates(words.hashes, words.text_numbers, len(texts))
            ),
            to_arcsine_ratio(
                _count_duplicates(phrase_hashes, words.text_numbers[starts], len(texts))
            ),
            np.arcsin(
                np.sqrt(
                    list(
                        map(
                            _duplicate_line_ratio,
                            texts.cast(pa.large_binary()).to_pylist(),
                        )
                    )
                )
            ),
        ]
    )


def _count_duplicates(
    hashes: np.ndarray, text_indexes: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    index_bits = num_texts.bit_length()
    keys = np.sort(hashes << index_bits | text_indexes.view(np.uint64))
    return np.bincount(
        (keys[~key_change_mask(keys)] & (1 << index_bits) - 1).view(np.int64),
        minlength=num_texts,
    )


def _duplicate_line_ratio(text: bytes) -> float:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return (len(lines) - len(set(lines))) / (len(lines) + _EXTRA_LINES)
