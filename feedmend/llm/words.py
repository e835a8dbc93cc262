"""Vectorized tokenization and word hashing for a batch of texts, without creating a Python object per word."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from feedmend.llm.arrays import (
    binary_array,
    mix64,
    odd_constants,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)

# Byte translation tables to apply before tokenizing.
LOWER_CASE = bytes(range(256)).lower()
LOWER_CASE_WITHOUT_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
).lower()

# Words up to this length are hashed in vectorized 8-byte blocks. Longer words are rare and are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LENGTH_HASHES = mix64(np.arange(_SHORT_WORD_BYTES + 1))


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def span_hashes(padded: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. ``padded`` must end with eight bytes that belong to no span."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        _LENGTH_HASHES.take(sizes, mode="clip")
        ^ (uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        block = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(padded[starts[i] : ends[i]])
    return hashes


class Words:
    """A batch of texts tokenized on ASCII whitespace (space and U+0009 to U+000D).

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``offsets[t]`` to ``offsets[t + 1] - 1``.
    """

    def __init__(self, texts: pa.Array, translation: bytes | None = None):
        data, self.byte_offsets = utf8_buffers(texts)
        self._padded = data.tobytes().translate(translation) + bytes(8)
        self.data = np.frombuffer(self._padded, np.uint8, len(data))
        self.in_word = (self.data != 32) & (self.data - np.uint8(9) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self.in_word > continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return segment_ids(self.counts)

    @cached_property
    def char_lengths(self) -> np.ndarray:
        """The number of code points in each word."""
        continuation_bytes = np.flatnonzero(self.data >> 6 == 2)
        word_indices = np.searchsorted(self.ends, continuation_bytes, "right")
        return (
            self.ends
            - self.starts
            - np.bincount(word_indices, minlength=len(self.starts))
        )

    @cached_property
    def ids(self) -> np.ndarray:
        """Dictionary-encoded word IDs, valid only within this batch."""
        tokens = binary_array(
            lengths_to_offsets(self.ends - self.starts), self.data[self.in_word]
        )
        return tokens.dictionary_encode().indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, stable across batches."""
        return span_hashes(self._padded, self.starts, self.ends)

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``width``-word window within a text, and the window count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each ``width``-word sliding window. Only those at ``window_starts`` are valid."""
        totals = np.zeros(max(len(self.hashes) - width + 1, 0), np.uint64)
        for offset, weight in enumerate(odd_constants(width, seed)):
            totals += self.hashes[offset : offset + len(totals)] * weight
        return mix64(totals)
