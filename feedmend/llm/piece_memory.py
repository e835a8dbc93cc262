"""Per-worker cache of encoded text pieces that avoids allocating a Python object per piece."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmend.llm.words import span_hashes, utf8_buffers

_SLOTS = 1 << 22
_MOST_ENTRIES = _SLOTS // 2
# Linear probing limit. A piece is not cached if no free slot is found within this many probes.
_TRIES = 24
_PIECE_BYTES = 24 << 20
_ID_BYTES = 48 << 20


class PieceCache:
    """A hash table from text pieces to token ids, both stored as bytes, with batched lookups and inserts.

    Uses at most 120 MB. Entries may be evicted, but hash collisions never cause false hits: key bytes are compared.
    """

    def __init__(self):
        # Entry indices start at 1; 0 marks a free slot.
        self._slots = np.zeros(_SLOTS, np.int32)
        self._count = 0
        self._hashes = np.zeros(_MOST_ENTRIES + 1, np.uint64)
        self._pieces = _ByteColumn(_PIECE_BYTES)
        self._ids = _ByteColumn(_ID_BYTES)

    def recall(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, or null on a cache miss."""
        hashes = _hashes_of(pieces)
        entries = np.zeros(len(pieces), np.int32)
        pending = np.arange(len(pieces))
        for probe in range(_TRIES):
            entries[pending] = candidates = self._slots.take((hashes + probe) % _SLOTS)
            is_collision = (candidates > 0) & (self._hashes.take(candidates) != hashes)
            pending = pending[is_collision]
            hashes = hashes[is_collision]
        is_mismatch = pc.not_equal(self._pieces.take(entries), pieces).to_numpy(
            zero_copy_only=False
        )
        return self._ids.take(pa.array(entries, mask=is_mismatch | (entries == 0)))

    def add(self, pieces: pa.Array, ids: pa.Array, limit: int) -> None:
        """Insert pieces, keeping at most ``limit`` entries in the cache.

        A full cache evicts its newest entries, because frequent pieces tend to appear early.
        """
        limit = min(limit, _MOST_ENTRIES)

        def count_insertable() -> int:
            return min(
                limit - self._count,
                self._pieces.room(self._count, pieces),
                self._ids.room(self._count, ids),
            )

        if count_insertable() < len(pieces):
            self._count = min(self._count, limit) * 3 // 4
            self._slots[self._slots > self._count] = 0
        count = count_insertable()
        self._pieces.write(self._count, pieces[:count])
        self._ids.write(self._count, ids[:count])
        entries = np.arange(count) + self._count + 1
        self._hashes[entries] = _hashes_of(pieces[:count])
        self._count += count
        for probe in range(_TRIES):
            slots = (self._hashes[entries] + probe) % _SLOTS
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            entries = entries[self._slots[slots] != entries]


class _ByteColumn:
    """Variable-length binary values stored contiguously in a fixed-size buffer."""

    def __init__(self, size: int):
        self._data = np.zeros(size, np.uint8)
        self._offsets = np.zeros(_MOST_ENTRIES + 2, np.int32)
        self._last = 0

    def room(self, after: int, values: pa.Array) -> int:
        """Return how many of ``values`` fit in the buffer following entry ``after``."""
        return int(
            np.searchsorted(
                utf8_buffers(values)[1][1:],
                len(self._data) - self._offsets[after + 1],
                "right",
            )
        )

    def write(self, after: int, values: pa.Array) -> None:
        """Replace all entries following entry ``after`` with ``values``."""
        data, offsets = utf8_buffers(values)
        start, self._last = self._offsets[after + 1], after + len(values)
        self._data[start : start + len(data)] = data
        self._offsets[after + 1 : self._last + 2] = start + offsets

    def take(self, entries: np.ndarray | pa.Array) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self._last + 1, buffers).take(entries)


def _hashes_of(pieces: pa.Array) -> np.ndarray:
    data, offsets = utf8_buffers(pieces)
    return span_hashes(data.tobytes() + bytes(8), offsets[:-1], offsets[1:])
