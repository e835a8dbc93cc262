"""Nearest-centroid search over blocks of points with integer coordinates.

Each block stores the bounding box and sum of its points. A centroid whose minimum distance to the box exceeds another
centroid's maximum distance cannot be nearest to any point in it, so it is pruned. If only one candidate remains, the
block's precomputed sum is used instead of its individual points. All arithmetic is on integers and therefore exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from feedmend.llm.arrays import (
    binary_array,
    find_equal_runs,
    lengths_to_offsets,
    concat_ranges,
)
from feedmend.llm.words import utf8_buffers

BLOCKS_SCHEMA = "part int, size int, low binary, high binary, sums binary, points binary, rows binary"


def split_into_blocks(
    points: pa.RecordBatch, coordinate_dtype: np.dtype, block_size: int
) -> pa.RecordBatch:
    """Group sorted ``(part, row, point)`` rows into ``BLOCKS_SCHEMA`` rows, with values packed in flat buffers."""
    parts = points["part"].to_numpy()
    values = (
        utf8_buffers(points["point"])[0].view(coordinate_dtype).reshape(len(parts), -1)
    )
    run_starts, run_lengths = find_equal_runs(parts)
    block_starts = np.flatnonzero(
        concat_ranges(np.zeros_like(run_starts), run_lengths) % block_size == 0
    )
    offsets = np.append(block_starts, len(parts))
    width = values.shape[1]
    stats_offsets = np.arange(len(offsets)) * width
    return pa.record_batch(
        {
            "part": parts[block_starts],
            "size": np.diff(offsets).astype(np.int32),
            "low": binary_array(
                stats_offsets, np.minimum.reduceat(values, block_starts).ravel()
            ),
            "high": binary_array(
                stats_offsets, np.maximum.reduceat(values, block_starts).ravel()
            ),
            "sums": binary_array(
                stats_offsets,
                np.add.reduceat(values, block_starts, dtype=np.int64).ravel(),
            ),
            "points": binary_array(offsets * width, values.ravel()),
            "rows": binary_array(offsets, points["row"].to_numpy()),
        }
    )


@dataclass(frozen=True)
class VectorBlock:
    part: int
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    points: np.ndarray

    @classmethod
    def each_of(
        cls, blocks: pa.RecordBatch, coordinate_dtype: np.dtype
    ) -> Iterator[Self]:
        """Yield a view of each block in a ``BLOCKS_SCHEMA`` batch."""
        if not blocks.num_rows:
            return
        sums = (
            utf8_buffers(blocks["sums"])[0].view(np.int64).reshape(blocks.num_rows, -1)
        )
        low, high, points = (
            utf8_buffers(blocks[name])[0]
            .view(coordinate_dtype)
            .reshape(-1, sums.shape[1])
            for name in ("low", "high", "points")
        )
        points_by_block = np.split(
            points, lengths_to_offsets(blocks["size"].to_numpy())[1:-1]
        )
        yield from map(
            cls, blocks["part"].to_pylist(), low, high, sums, points_by_block
        )

    def shortlist(self, centroids: np.ndarray) -> np.ndarray:
        """Return the sorted indices of centroids that may be nearest to a point in the bounding box, including ties."""
        below = self.low - centroids
        above = centroids - self.high
        min_distances = _squared_norms(np.maximum(np.maximum(below, above), 0))
        max_distances = _squared_norms(np.minimum(below, above))
        return np.flatnonzero(min_distances <= max_distances.min())

    def nearest(
        self, centroids: np.ndarray, candidate_indices: np.ndarray
    ) -> np.ndarray:
        """Return the index of each point's nearest centroid, breaking ties by lowest index.

        The dtype of ``centroids`` must be wide enough for any squared distance.
        """
        candidates = centroids[candidate_indices]
        # Omit the point's squared norm, since it is the same for every centroid.
        distances = np.einsum(
            "pd,de->pe",
            self.points.astype(centroids.dtype),
            np.ascontiguousarray(-2 * candidates.T),
        )
        distances += _squared_norms(candidates)
        return candidate_indices[distances.argmin(axis=1)]

    def add_to(self, totals: np.ndarray, centroids: np.ndarray) -> None:
        """Add each point to its nearest centroid's row in ``totals``. The last column holds the point count."""
        candidate_indices = self.shortlist(centroids)
        if len(candidate_indices) == 1:
            totals[candidate_indices[0]] += np.append(self.sums, len(self.points))
            return
        assignments = self.nearest(centroids, candidate_indices)
        order = np.argsort(assignments)
        starts, counts = find_equal_runs(assignments[order])
        sums = np.add.reduceat(self.points[order], starts, dtype=np.int64)
        totals[assignments[order[starts]]] += np.column_stack([sums, counts])

    def encode(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest centroid and the squared distance to it."""
        assignments = self.nearest(centroids, self.shortlist(centroids))
        return assignments, _squared_norms(centroids[assignments] - self.points)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
