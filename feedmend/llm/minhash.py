"""MinHash sketches of word shingles, with tensored LSH banding.

Standard banding computes separate minhashes for every hash table. Here each text gets ``m`` half keys, each from a
small collection of minhashes, and every pair of half keys is the key of one table (Andoni and Indyk, 2006). So
``m * (m - 1) / 2`` tables cost as many minhashes as ``m / 2`` standard bands: by default, 120 tables of six hashes
cost 48 instead of 720.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from feedmend.llm.arrays import (
    key_change_mask,
    list_array,
    mix64,
    odd_constants,
    lengths_to_offsets,
    segment_ids,
)
from feedmend.llm.words import LOWER_CASE, Words

SKETCHES_SCHEMA = "doc_id long, n_shingles long, digest binary, half_keys array<long>, parity array<long>"

# Each shingle flips one of 64 * PARITY_WORDS bits. Hamming distance is a lower bound on how many shingles differ.
PARITY_WORDS = 16

_HASH_BITS = 56


@dataclass(frozen=True)
class TensoredBands:
    collections: int = 16
    hashes_per_collection: int = 3

    def __post_init__(self):
        if not 2 <= self.collections <= 1 << 63 - _HASH_BITS:
            raise ValueError("Tensored banding needs 2 to 128 collections.")

    def miss_probability(self, similarity: float) -> float:
        """Return the false negative rate at this similarity: the probability that fewer than two half keys match."""
        p_match = similarity**self.hashes_per_collection
        n_keys = self.collections
        return (1 - p_match) ** n_keys + n_keys * p_match * (1 - p_match) ** (
            n_keys - 1
        )

    def half_keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a row of ascending keys per non-empty segment of shingle hashes. High bits encode the collection."""
        keys = np.zeros((len(starts), self.collections), np.uint64)
        multipliers = odd_constants(
            self.collections * self.hashes_per_collection, seed=1
        )
        for index, multiplier in enumerate(multipliers):
            collection = index % self.collections
            keys[:, collection] = mix64(
                keys[:, collection] ^ np.minimum.reduceat(shingles * multiplier, starts)
            )
        return (keys >> 64 - _HASH_BITS).view(np.int64) | np.arange(
            self.collections
        ) << _HASH_BITS


def compute_sketches(chunk: pa.RecordBatch, width: int, bands: TensoredBands) -> dict:
    """Compute the ``SKETCHES_SCHEMA`` columns. Equal shingle sets have equal digests; empty sets have no half keys."""
    shingles, sizes = _shingle_hashes(Words(chunk["text"], LOWER_CASE), width)
    offsets = lengths_to_offsets(sizes)
    bits = 64 * PARITY_WORDS
    flips = np.bincount(
        segment_ids(sizes) * bits + (shingles % bits).view(np.int64),
        minlength=len(sizes) * bits,
    )
    half_keys = bands.half_keys(shingles, offsets[:-1][sizes > 0])
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ],
        "half_keys": list_array((sizes > 0) * bands.collections, half_keys.ravel()),
        "parity": list_array(
            np.full(len(sizes), PARITY_WORDS),
            np.packbits(flips % 2 == 1).view(np.int64),
        ),
    }


def shingle_lists(chunk: pa.RecordBatch, width: int) -> dict:
    """Add each text's distinct full-width shingle hashes (``shingles``) and their first positions (``places``)."""
    words = Words(chunk["text"], LOWER_CASE)
    starts, counts = words.window_starts(width)
    hashes_by_text = np.split(
        words.window_hashes(width)[starts].view(np.int64),
        lengths_to_offsets(counts)[1:-1],
    )
    shingles, positions = zip(
        *(np.unique(hashes, return_index=True) for hashes in hashes_by_text)
    )
    sizes = np.array(list(map(len, shingles)))
    return dict(zip(chunk.column_names, chunk.columns)) | {
        "n_shingles": sizes,
        "shingles": list_array(sizes, np.concatenate(shingles)),
        "places": list_array(sizes, np.concatenate(positions).astype(np.int32)),
    }


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return unhashed shingles for exact comparison. A text with fewer than ``width`` words forms a single shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, and the number of hashes per text."""
    starts, counts = words.window_starts(width)
    short_rows = np.flatnonzero((words.counts > 0) & (counts == 0))
    short_hashes = [
        xxhash.xxh3_64_intdigest(words.hashes[words.offsets[i] : words.offsets[i + 1]])
        for i in short_rows
    ]
    hashes = np.insert(
        words.window_hashes(width)[starts],
        lengths_to_offsets(counts)[short_rows],
        np.array(short_hashes, np.uint64),
    )
    counts[short_rows] = 1
    for start, end in pairwise(lengths_to_offsets(counts)):
        hashes[start:end].sort()
    text_ids = segment_ids(counts)
    distinct_mask = key_change_mask(text_ids, hashes)
    return hashes[distinct_mask], np.bincount(
        text_ids[distinct_mask], minlength=len(counts)
    )
