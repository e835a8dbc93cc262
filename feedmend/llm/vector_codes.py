"""Compress vectors to one byte per subvector using product quantisation, with codebooks trained on every row.

Subvectors are globally sorted once along a Hilbert curve and stored in blocks of nearby points (``vector_blocks``).
As the row count grows, each block has a smaller bounding box and fewer candidate centroids. A k-means iteration is
then a single scan of the blocks, in which each task returns partial sums per centroid. Only codebooks are collected
and broadcast, and their size does not depend on the number of rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
)

from feedmend.llm.arrays import binary_array, list_array
from feedmend.llm.corpus import partition_count
from feedmend.llm.hilbert import hilbert_keys
from feedmend.llm.vector_blocks import BLOCKS_SCHEMA, VectorBlock, split_into_blocks
from feedmend.llm.words import utf8_buffers
from feedmend.storage.scratch import Scratch, persist_result
from feedmend.workers import ship_library

_CURVE_BITS = 6
_PARTITION_BYTES = 32 << 20
_CODEBOOKS_SCHEMA = "shape array<int>, components array<long>, scale long"


@dataclass(frozen=True)
class Quantiser:
    """Settings for training ``parts`` codebooks of up to ``entries`` centroids over ``rounds`` k-means iterations.

    Each component x is converted to the integer floor(``scale`` * x).
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024
    block_points: int = 256

    def __post_init__(self):
        if not 1 <= self.entries <= 256:
            raise ValueError("An entry's index must fit into one byte.")


@dataclass(frozen=True)
class CompressedVectors:
    # Integer array indexed by subvector, centroid and dimension.
    codebooks: np.ndarray
    # Per vector: ``vec_id``, passthrough columns, ``code`` (a one-byte centroid index per subvector) and ``error``.
    codes: DataFrame
    scale: int

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct a vector from its code."""
        return self.codebooks[np.arange(len(code)), list(code)].ravel() / self.scale

    def decoded(self) -> DataFrame:
        """Return ``codes`` with the reconstructed vectors in an ``embedding`` column, without a shuffle."""
        broadcast_codebooks = self.codes.sparkSession.sparkContext.broadcast(
            self.codebooks / self.scale
        )
        num_subvectors, _, width = self.codebooks.shape
        ship_library(self.codes.sparkSession)

        @arrow_udf("array<double>")
        def decode_vectors(codes: pa.Array) -> pa.Array:
            centroids = broadcast_codebooks.value[
                np.arange(num_subvectors),
                utf8_buffers(codes)[0].reshape(-1, num_subvectors),
            ]
            return list_array(
                np.full(len(codes), num_subvectors * width), pa.array(centroids.ravel())
            )

        return self.codes.withColumn("embedding", decode_vectors("code"))

    def encode(
        self, embeddings_df: DataFrame, carry: Sequence[str] = ()
    ) -> "CompressedVectors":
        """Encode new vectors with the existing codebooks, so that old and new codes are comparable."""
        return compress_vectors(
            embeddings_df,
            Quantiser(rounds=0, scale=self.scale),
            carry,
            start=self.codebooks,
        )

    def save(self, path: str) -> None:
        """Write the codes, then the codebooks, as Parquet to a new folder. Missing codebooks mean a partial write."""
        self.codes.write.parquet(f"{path}/codes")
        model_rows = [
            (list(self.codebooks.shape), self.codebooks.ravel().tolist(), self.scale)
        ]
        self.codes.sparkSession.createDataFrame(model_rows, _CODEBOOKS_SCHEMA).coalesce(
            1
        ).write.parquet(f"{path}/codebooks")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        shape, components, scale = (
            spark.read.schema(_CODEBOOKS_SCHEMA).parquet(f"{path}/codebooks").first()
        )
        return cls(
            np.array(components, np.int64).reshape(shape),
            spark.read.parquet(f"{path}/codes"),
            scale,
        )


def compress_vectors(
    embeddings_df: DataFrame,
    quantiser: Quantiser = Quantiser(),
    carry: Sequence[str] = (),
    start: np.ndarray | None = None,
) -> CompressedVectors:
    """Train codebooks on the ``embedding`` column and compute each row's code and squared reconstruction ``error``.

    Codebooks are initialised from the vectors with the lowest ``vec_id``. Each iteration assigns every subvector to its
    nearest centroid (lowest index on ties) and updates each non-empty cluster's centroid to its mean, rounded down. The
    result is independent of row order and partitioning. Extra columns are passed through only if listed in ``carry``.

    Rows whose vector is null or contains a null, NaN or infinity are dropped. Vectors are zero-padded to the maximum
    length, rounded up to a multiple of ``parts``. Duplicate rows are all used in training and all encoded. Null ids
    sort last, and equal ids are ordered by vector. Fewer rows than ``entries`` produce smaller codebooks, and empty
    input produces empty ones. Raises ``ValueError`` if a squared distance could overflow 64 bits.

    If ``start`` is given, training resumes from those codebooks, and their shape overrides ``parts`` and ``entries``.
    Also raises ``ValueError`` if a vector is too long for them or they have no centroids to encode it with.
    """
    spark = embeddings_df.sparkSession
    ship_library(spark)
    valid_df = embeddings_df.filter(_is_finite(col("embedding")))
    vectors_df = valid_df.select(struct("vec_id", *carry).alias("given"), "embedding")
    grid = _Grid.around(vectors_df, quantiser, start)
    if start is None:
        start = grid.points(_initial_centroids(vectors_df, quantiser.entries)).swapaxes(
            0, 1
        )
    codebooks = np.ascontiguousarray(start, grid.distance)

    with Scratch(spark) as scratch:
        schema = f"{vectors_df.select('given').schema.toDDL()}, parts array<struct<key: binary, point: binary>>"
        # Materialise the row ids before they are referenced, so that task retries cannot reassign them.
        indexed_df = scratch.keep(
            vectors_df.mapInArrow(grid.cut, schema).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        blocks_df = scratch.keep(
            _build_sorted_blocks(indexed_df, grid, quantiser.block_points)
        )
        for _ in range(quantiser.rounds):
            codebooks = _refine_codebooks(codebooks, blocks_df, grid)
        encode = partial(
            _encode_partition, spark.sparkContext.broadcast(codebooks), grid.coordinate
        )
        assignments_df = blocks_df.mapInArrow(
            encode, "row long, part int, entry binary, error long"
        )
        code_bytes = (
            F.max(when(col("part") == part, col("entry"))) for part in range(grid.parts)
        )
        codes_df = assignments_df.groupBy("row").agg(
            concat(*code_bytes).alias("code"), F.sum("error").alias("error")
        )
        result_df = persist_result(
            indexed_df.join(codes_df, "row").select("given.*", "code", "error")
        )
    return CompressedVectors(codebooks.astype(np.int64), result_df, quantiser.scale)


@dataclass(frozen=True)
class _Grid:
    """The integer grid, from ``low`` to ``high``, onto which the components of ``rows`` vectors are scaled."""

    rows: int
    parts: int
    width: int
    scale: int
    low: int
    high: int

    @classmethod
    def around(
        cls,
        vectors_df: DataFrame,
        quantiser: Quantiser,
        codebooks: np.ndarray | None = None,
    ) -> Self:
        extent_exprs = (
            F.max(size("embedding")),
            F.min(array_min("embedding")),
            F.max(array_max("embedding")),
        )
        num_rows, max_length, min_value, max_value = (
            value or 0 for value in vectors_df.agg(count("*"), *extent_exprs).first()
        )
        num_subvectors = quantiser.parts
        width = max(math.ceil(max_length / quantiser.parts), 1)
        low = quantiser.scale * min(min_value, 0)
        high = quantiser.scale * max(max_value, 0)
        if codebooks is not None:
            num_subvectors, num_centroids, width = codebooks.shape
            if max_length > num_subvectors * width or (
                num_rows and not 1 <= num_centroids <= 256
            ):
                raise ValueError(
                    f"Codebooks of shape {codebooks.shape} cannot encode vectors of length {max_length}."
                )
            low = min(low, int(codebooks.min(initial=0)))
            high = max(high, int(codebooks.max(initial=0)))
        if high - low + 1 >= math.sqrt(2**63 / max(num_subvectors, 3) / width):
            raise ValueError(
                f"Components from {min_value} to {max_value} are too large for a scale of {quantiser.scale}."
            )
        return cls(
            num_rows,
            num_subvectors,
            width,
            quantiser.scale,
            math.floor(low),
            math.floor(high),
        )

    @property
    def coordinate(self) -> np.dtype:
        return np.min_scalar_type(min(self.low, -self.high - 1))

    @property
    def distance(self) -> np.dtype:
        """A dtype wide enough to compute a subvector's squared distance without intermediate overflow."""
        return np.dtype(
            np.int32
            if 3 * self.width * (self.high - self.low) ** 2 < 2**31
            else np.int64
        )

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Return zero-padded integer coordinates indexed by vector, subvector and dimension."""
        padded = np.zeros((len(vectors), self.parts * self.width), self.coordinate)
        has_value = (
            np.arange(padded.shape[1])
            < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        padded[has_value] = np.floor(
            vectors.flatten().to_numpy().astype(np.float64) * self.scale
        )
        return padded.reshape(len(vectors), self.parts, self.width)

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split each vector into subvectors and compute the Hilbert curve ``key`` of each."""
        for batch in batches:
            points = self.points(batch["embedding"]).reshape(-1, self.width)
            cells = ((points.astype(np.int64) - self.low) << _CURVE_BITS) // (
                self.high - self.low + 1
            )
            columns = [
                _rows_to_binary(hilbert_keys(cells, _CURVE_BITS)),
                _rows_to_binary(points),
            ]
            subvectors = list_array(
                np.full(len(batch), self.parts),
                pa.StructArray.from_arrays(columns, ["key", "point"]),
            )
            yield pa.record_batch({"given": batch["given"], "parts": subvectors})


def _is_finite(vector: Column) -> Column:
    """Check that a vector has no NaN or infinity. A null element makes the result null, which filters also reject."""
    non_finite_checks = [
        array_contains(vector, lit(value).cast("float"))
        for value in (math.nan, math.inf, -math.inf)
    ]
    return ~(non_finite_checks[0] | non_finite_checks[1] | non_finite_checks[2])


def _initial_centroids(vectors_df: DataFrame, num_centroids: int) -> pa.Array:
    """Return the vectors with the lowest ids.

    The id cutoff is computed first, so that each task does not have to return ``num_centroids`` full vectors.
    """
    vec_id = col("given.vec_id")
    lowest_ids_df = (
        vectors_df.select(vec_id).dropna().orderBy("vec_id").limit(num_centroids)
    )
    num_ids, cutoff_id = lowest_ids_df.agg(count("*"), F.max("vec_id")).first()
    candidates_df = (
        vectors_df.filter(vec_id <= cutoff_id)
        if num_ids == num_centroids
        else vectors_df
    )
    seed_rows = (
        candidates_df.orderBy(vec_id.asc_nulls_last(), "embedding")
        .select("embedding")
        .head(num_centroids)
    )
    return pa.array([row.embedding for row in seed_rows], pa.list_(pa.float64()))


def _rows_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    return binary_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def _build_sorted_blocks(
    indexed_df: DataFrame, grid: _Grid, block_size: int
) -> DataFrame:
    """Sort subvectors along the Hilbert curve and group them into blocks.

    The row id is the last sort key, which avoids skew by spreading duplicates of a frequent vector across partitions.
    """
    points_df = indexed_df.select(
        "row", posexplode("parts").alias("part", "cut")
    ).select("part", "row", "cut.*")
    point_bytes = grid.rows * grid.parts * grid.width * grid.coordinate.itemsize
    sort_keys = "part", "key", "row"
    partitioned_df = points_df.repartitionByRange(
        partition_count(indexed_df.sparkSession, point_bytes, _PARTITION_BYTES),
        *sort_keys,
    )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            split_into_blocks(batch, grid.coordinate, block_size)
            for batch in batches
            if batch.num_rows
        )

    return (
        partitioned_df.sortWithinPartitions(*sort_keys)
        .drop("key")
        .mapInArrow(split_partition, BLOCKS_SCHEMA)
    )


def _refine_codebooks(
    codebooks: np.ndarray, blocks_df: DataFrame, grid: _Grid
) -> np.ndarray:
    """Run one k-means iteration on all codebooks."""
    broadcast_codebooks = blocks_df.sparkSession.sparkContext.broadcast(codebooks)
    shape = *codebooks.shape[:2], grid.width + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            for block in VectorBlock.each_of(batch, grid.coordinate):
                block.add_to(totals[block.part], broadcast_codebooks.value[block.part])
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": totals.ravel()[nonzero_indices]}
        )

    partial_sums_df = blocks_df.drop("rows").mapInArrow(
        aggregate_partition, "cell long, total long"
    )
    totals_table = (
        partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    broadcast_codebooks.unpersist()
    totals = np.zeros(shape, np.int64)
    totals.ravel()[totals_table["cell"].to_numpy()] = totals_table["total"].to_numpy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(
        codebooks.dtype
    )


def _encode_partition(
    codebooks: Broadcast, coordinate: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if encoded := [
            block.encode(codebooks.value[block.part])
            for block in VectorBlock.each_of(batch, coordinate)
        ]:
            assignments, errors = map(np.concatenate, zip(*encoded))
            yield pa.record_batch(
                {
                    "row": utf8_buffers(batch["rows"])[0].view(np.int64),
                    "part": np.repeat(
                        batch["part"].to_numpy(), batch["size"].to_numpy()
                    ),
                    "entry": _rows_to_binary(assignments.astype(np.uint8)[:, None]),
                    "error": errors.astype(np.int64),
                }
            )
