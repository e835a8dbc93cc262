"""NumPy helpers for ragged arrays: many short segments stored contiguously, as tasks use for tokenised texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + length - 1`` of all segments."""
    offsets = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - offsets[:-1], lengths)
    indexes += np.arange(offsets[-1])
    return indexes


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment; an empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from the previous element."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def find_equal_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indexes and lengths of runs of consecutive elements that are equal in all keys."""
    starts = np.flatnonzero(key_change_mask(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return their starts and ends in ascending order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > running_max_end[:-1]
    return starts[is_span_start], running_max_end[np.roll(is_span_start, -1)]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def odd_constants(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd multipliers that are deterministic across machines and task retries."""
    return mix64(np.arange(1, count + 1) + (seed << 32)) | np.uint64(1)


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy Arrow binary array with one entry per segment of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
