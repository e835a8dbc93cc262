"""Multi-stage shuffle of packed records that keeps blocks large regardless of the number of buckets.

On a large corpus, writing one block per bucket from each task would leave only two or three records per block. With
very many buckets, a task therefore splits its records into at most ``FAN_OUT`` blocks, each covering a bucket range.
The receiving tasks subdivide these ranges for the next shuffle. Three shuffles support over a hundred million buckets.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from feedmend.llm.arrays import find_equal_runs, slice_by_size

BLOCKS_SCHEMA = "range int, block binary"
FAN_OUT = 512
# With more buckets than this, a task processes several buckets sequentially.
MAX_PARTITIONS = 1 << 16

# Buffer sizes for packing records into blocks and for unpacking them, respectively.
_BUFFER_BYTES = 16 << 20
_PORTION_BYTES = 32 << 20
# Blocks are emitted in batches of this size to limit how much of the buffer is copied at once.
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Exchange:
    """Shuffles numpy structured records by their ``bucket`` field, which must be less than ``buckets``."""

    record: np.dtype
    buckets: int
    fan_out: int = FAN_OUT

    @property
    def widths(self) -> list[int]:
        """The number of buckets per range at each shuffle stage.

        A second shuffle doubles disk usage, so it is only added when blocks would otherwise be very small. The first of
        several stages uses over half of its fan-out, so a task receives only a small fraction of each sender's output,
        however large that is.
        """
        widths = [1]
        if self.buckets <= self.fan_out**1.5:
            return widths
        while (factor := -(-self.buckets // (widths[0] * self.fan_out))) > 1:
            widths.insert(
                0, widths[0] * min(1 << (factor - 1).bit_length(), self.fan_out)
            )
        return widths

    def pack(
        self, records: Iterable[np.ndarray], stage: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Pack records into ``BLOCKS_SCHEMA`` batches.

        Blocks are byte-transposed for better compression: every record's first byte, then every second byte, and so on.
        """
        byte_rows = (
            chunk.view(np.uint8).reshape(-1, self.record.itemsize) for chunk in records
        )
        return chain.from_iterable(
            map(partial(self._blocks, stage), self._joined(byte_rows, _BUFFER_BYTES))
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Shuffle the output of ``pack`` so that each bucket's blocks are contiguous within a single partition."""
        for stage, width in enumerate(self.widths):
            if stage:
                blocks = blocks.mapInArrow(partial(self._refine, stage), BLOCKS_SCHEMA)
            num_ranges = -(-self.buckets // width)
            # Spread wide ranges over several tasks. Salting by source partition id keeps task retries deterministic.
            num_salts = max(min(self.buckets, MAX_PARTITIONS) // num_ranges, 1)
            salted = blocks.withColumn(
                "task", col("range") * num_salts + spark_partition_id() % num_salts
            )
            blocks = salted.repartitionById(
                min(num_ranges * num_salts, MAX_PARTITIONS), "task"
            ).drop("task")
            if num_ranges > MAX_PARTITIONS:
                blocks = blocks.sortWithinPartitions("range")
        return blocks

    def unpack(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Iterator[np.ndarray]]:
        """For each bucket in a partition, yield an iterator over its records in chunks of bounded size."""
        rows = chain.from_iterable(
            zip(batch["range"].to_pylist(), batch["block"]) for batch in batches
        )
        for _, blocks in groupby(rows, itemgetter(0)):
            buffers = (
                np.frombuffer(block.as_buffer(), np.uint8) for _, block in blocks
            )
            yield self._joined(
                (buffer.reshape(self.record.itemsize, -1).T for buffer in buffers),
                _PORTION_BYTES,
            )

    def _refine(
        self, stage: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunks in self.unpack(batches):
            yield from chain.from_iterable(map(partial(self._blocks, stage), chunks))

    def _blocks(self, stage: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        range_ids = (records["bucket"] // self.widths[stage]).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(range_ids, kind="stable")
        starts, counts = find_equal_runs(range_ids[order])
        rows = records.view(np.uint8).reshape(-1, self.record.itemsize)
        for batch_slice in slice_by_size(counts * self.record.itemsize, _BATCH_BYTES):
            runs = zip(starts[batch_slice].tolist(), counts[batch_slice].tolist())
            blocks = pa.array(
                [
                    rows.take(order[start : start + n], axis=0).T.copy().tobytes()
                    for start, n in runs
                ]
            )
            yield pa.record_batch(
                {
                    "range": range_ids[order[starts[batch_slice]]].astype(np.int32),
                    "block": blocks,
                }
            )

    def _joined(
        self, chunks: Iterable[np.ndarray], max_bytes: int
    ) -> Iterator[np.ndarray]:
        """Rebatch rows of bytes into record arrays of at most ``max_bytes``. Chunks are not retained once copied."""
        shape = max(max_bytes // self.record.itemsize, 1), self.record.itemsize
        buffer, filled = np.empty(shape, np.uint8), 0
        for chunk in chunks:
            while len(chunk):
                count = min(len(chunk), len(buffer) - filled)
                buffer[filled : filled + count] = chunk[:count]
                chunk, filled = chunk[count:], filled + count
                if filled == len(buffer):
                    yield buffer.ravel().view(self.record)
                    buffer, filled = np.empty(shape, np.uint8), 0
        if filled:
            yield buffer[:filled].ravel().view(self.record)
