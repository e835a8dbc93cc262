"""Spark helpers shared by the operators: reading documents, sizing partitions and running code in Python workers."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmend.llm.arrays import find_equal_runs, slice_by_size
from feedmend.storage.scratch import Scratch
from feedmend.workers import ship_library

CHUNK_BYTES = 2 << 20

# Added to each row's size so that chunks of empty texts are bounded too.
_ROW_OVERHEAD_BYTES = 64
_MIN_PARTITION_BYTES = 1 << 20
_DOCUMENTS_PER_FILE = 10_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def non_null_text(column: Column | str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), non_null_text().alias("text")
    )


def row_key(documents: DataFrame) -> Column:
    """Build a key for joining results back to their input row, even if ``doc_id`` is null or duplicated."""
    doc_id = documents["doc_id"].cast("long")
    return struct(
        doc_id.alias("doc_id"), xxhash64(documents["text"]).alias("text_hash")
    )


def text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0


def partition_count(
    spark: SparkSession, total_bytes: int, bytes_per_partition: int
) -> int:
    """Return a partition count that targets ``bytes_per_partition`` and uses all cores unless the input is tiny."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_PARTITION_BYTES
    )
    return max(math.ceil(total_bytes / bytes_per_partition), min_partitions, 1)


class SizedScratch(Scratch):
    """Scratch storage that caps the file count by corpus size, for tables with up to about one row per document.

    Hundreds of nearly empty files are slow to commit, and their footers make a small table look too large to broadcast.
    """

    def __init__(self, spark: SparkSession, documents: int):
        super().__init__(spark)
        self._files = max(
            math.ceil(documents / _DOCUMENTS_PER_FILE),
            spark.sparkContext.defaultParallelism,
        )

    def keep(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        return super().keep(rows.coalesce(self._files), partition_by)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and cap Arrow batches at ``CHUNK_BYTES``, unless a size is already configured.

    By default, batches grow to 64 MB and a task holds several copies of one off-heap. The setting does not affect
    results. It is left on the session because an operator's output may be evaluated long after the operator returns.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, CHUNK_BYTES)


def release_memory() -> None:
    """Release unused worker memory. Arrow and numpy each retain freed memory, so task peaks would otherwise add up."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_memory_release(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a ``mapInArrow`` function to call ``release_memory`` after its last batch."""

    @wraps(task)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return wrapper


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks of up to ``max_bytes`` of ``text``, independent of the input batch boundaries."""
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        if batch.num_rows:
            *full, last = slice_by_size(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES,
                max_bytes,
            )
            yield from (batch[row_slice] for row_slice in full)
            pending = batch[last]
    if pending is not None:
        yield pending


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows bounded by ``text`` size. It must return a dict of the columns in ``schema``."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_pyarrow_schema(schema)

    @with_memory_release
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, chunk_bytes):
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of one or more complete groups. Groups must be of bounded size.

    ``rows`` must be partitioned and sorted by ``keys``, which must be numeric and non-null.
    """
    ship_library(rows.sparkSession)
    arrow_schema = to_pyarrow_schema(schema)

    def rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            last_group_start = find_equal_runs(
                *(batch[key].to_numpy() for key in keys)
            )[0][-1]
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield batch[:last_group_start]
        yield from pending

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(func(batch), arrow_schema)
            for batch in rebatch_by_group(batches)
        )

    return rows.mapInArrow(map_partition, schema)


def to_pyarrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each action's shuffle files as soon as it finishes, without waiting for garbage collection.

    Use this for actions that persist their result: their shuffle files are not needed again, even on executor loss.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
