"""Use window fingerprints to find word spans that a document shares with a document that has a lower id.

There is one record per word in the corpus, so records are shuffled in packed blocks, at about ten bytes per record,
instead of as rows (see ``exchange``). The bucket count scales with the corpus, and a second hash assigns each window to
a bucket. This keeps the collision probability of a window's 64-bit fingerprint near 1e-13 at any corpus size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmend.llm.arrays import key_change_mask, find_equal_runs, mix64
from feedmend.llm.corpus import prepare_workers, with_memory_release, text_chunks
from feedmend.llm.exchange import BLOCKS_SCHEMA, FAN_OUT, Exchange
from feedmend.llm.words import Words

# Split spans at multiples of this word offset in the source, so that duplicates request identical source spans.
PIECE_WINDOWS = 128

_OCCURRENCE_FIELDS = [
    ("doc_id", "<i8"),
    ("place", "<i4"),
    ("bucket", "<u4"),
    ("repeated", "?"),
]
_WINDOW_DTYPE = np.dtype([("fingerprint", "<u8"), *_OCCURRENCE_FIELDS])
_BACKREFERENCE_DTYPE = np.dtype(
    [("source_id", "<i8"), *_OCCURRENCE_FIELDS, ("shift", "<i4")]
)


def find_recurring_spans(texts: DataFrame, width: int, num_buckets: int) -> DataFrame:
    """Return candidate duplicate spans as ``(doc_id, source_id, start, n_words)``, with offsets into the source.

    Every occurrence of a ``width``-word window that a document shares with an earlier document is covered by an
    occurrence of one of these spans.
    """
    prepare_workers(texts.sparkSession)
    window_exchange = Exchange(_WINDOW_DTYPE, num_buckets, FAN_OUT)
    doc_exchange = Exchange(_BACKREFERENCE_DTYPE, num_buckets, FAN_OUT)

    @with_memory_release
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return window_exchange.pack(
            _windows(chunk, width, num_buckets) for chunk in text_chunks(batches)
        )

    @with_memory_release
    def match_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return doc_exchange.pack(
            backrefs
            for bucket in window_exchange.unpack(batches)
            for backrefs in _find_backreferences(bucket, num_buckets)
        )

    @with_memory_release
    def build_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _merge_windows(np.concatenate(list(bucket)), width)
            for bucket in doc_exchange.unpack(batches)
        )

    windows = window_exchange.deliver(
        texts.filter("doc_id IS NOT NULL").mapInArrow(hash_windows, BLOCKS_SCHEMA)
    )
    backrefs = doc_exchange.deliver(windows.mapInArrow(match_windows, BLOCKS_SCHEMA))
    return backrefs.mapInArrow(
        build_spans, "doc_id long, source_id long, start int, n_words int"
    )


def _windows(chunk: pa.RecordBatch, width: int, num_buckets: int) -> np.ndarray:
    """Build one record per document and distinct window, and assign the records to buckets.

    Only a window's first occurrence in the chunk goes to its unsalted bucket. Occurrences within the chunk are compared
    in a bucket salted by chunk, so a passage common to all documents does not skew a single task.
    """
    chunk = chunk.sort_by("doc_id")
    words = Words(chunk["text"])
    starts, counts = words.window_starts(width)
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)
    fingerprints = words.window_hashes(width)[starts]
    records = np.zeros(len(starts), _WINDOW_DTYPE)
    records["fingerprint"], records["doc_id"] = fingerprints, doc_ids
    records["place"] = starts - np.repeat(words.offsets[:-1], counts)

    order = np.argsort(fingerprints, kind="stable")
    run_starts, occurrence_counts = find_equal_runs(fingerprints[order], doc_ids[order])
    order = order[run_starts]
    records["repeated"][order[occurrence_counts > 1]] = True
    run_starts, doc_counts = find_equal_runs(fingerprints[order])
    earliest = order[run_starts]
    shared = order[np.repeat(doc_counts > 1, doc_counts)]

    bucket_hashes = words.window_hashes(width, seed=3)[starts]
    bucket_hashes = np.concatenate(
        [
            bucket_hashes[earliest],
            bucket_hashes[shared] + mix64(chunk["doc_id"].to_numpy()[:1]),
        ]
    )
    records = records.take(np.concatenate([earliest, shared]))
    records["bucket"] = bucket_hashes % num_buckets
    return records


def _find_backreferences(
    batches: Iterable[np.ndarray], num_buckets: int
) -> Iterator[np.ndarray]:
    """Yield a backreference from each duplicate window to an earlier document, bucketed by the later document's id.

    Only the earliest document per window is retained between batches, so frequent windows need no extra memory.
    """
    windows, emitted_indexes = np.empty(0, _WINDOW_DTYPE), []
    for batch in batches:
        windows = (
            np.concatenate([np.delete(windows, emitted_indexes), batch])
            if len(windows)
            else batch
        )
        order = _duplicate_indexes(windows["fingerprint"])
        order = order[
            np.lexsort(
                [windows[name][order] for name in ("place", "doc_id", "fingerprint")]
            )
        ]
        duplicates = windows.take(order)
        sources = duplicates.take(
            np.repeat(*find_equal_runs(duplicates["fingerprint"]))
        )
        backrefs = np.empty(len(duplicates), _BACKREFERENCE_DTYPE)
        backrefs["doc_id"], backrefs["repeated"] = (
            duplicates["doc_id"],
            duplicates["repeated"],
        )
        backrefs["source_id"], backrefs["place"] = sources["doc_id"], sources["place"]
        backrefs["shift"] = duplicates["place"] - sources["place"]
        backrefs["bucket"] = mix64(duplicates["doc_id"]) % num_buckets
        later_indexes = np.flatnonzero(duplicates["doc_id"] > sources["doc_id"])
        yield backrefs.take(later_indexes)
        emitted_indexes = order[later_indexes]


def _duplicate_indexes(values: np.ndarray) -> np.ndarray:
    """Return the indexes of values that occur more than once."""
    order = np.argsort(values)
    is_run_start = key_change_mask(values[order])
    return order[~(is_run_start & np.roll(is_run_start, -1))]


def _merge_windows(backrefs: np.ndarray, width: int) -> pa.RecordBatch:
    """Merge windows that are consecutive in both documents into spans.

    A window that repeats within the later document is not merged, because its other occurrences have different
    adjacent windows.
    """
    backrefs = backrefs.take(
        np.lexsort(
            [backrefs[name] for name in ("place", "shift", "source_id", "doc_id")]
        )
    )
    backrefs = backrefs[
        key_change_mask(*(backrefs[name] for name in _BACKREFERENCE_DTYPE.names))
    ]
    positions = backrefs["place"]
    indexes = np.arange(len(backrefs))
    split_keys = (
        positions - indexes,
        positions // PIECE_WINDOWS,
        np.where(backrefs["repeated"], indexes, -1),
    )
    run_starts, window_counts = find_equal_runs(
        backrefs["doc_id"], backrefs["source_id"], backrefs["shift"], *split_keys
    )
    columns = [backrefs[name][run_starts] for name in ("doc_id", "source_id", "place")]
    lengths = (window_counts + width - 1).astype(np.int32)
    return pa.record_batch(
        [*columns, lengths], ["doc_id", "source_id", "start", "n_words"]
    )
