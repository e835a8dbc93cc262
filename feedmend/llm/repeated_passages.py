"""Deduplicate passages across documents, keeping them only in the earliest document.

1. Find candidate duplicate spans by fingerprint (see ``recurrences``).
2. Extract each span once from the earlier document, which verifies both its text and its source.
3. Shard documents by id. Each shard compiles its documents' candidate passages into Aho-Corasick automata and scans all
   its documents with them, so a document is matched against only one shard's automata regardless of corpus size.

Words are removed only on an exact, character-by-character automaton match.
"""

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_set, lit, pmod, xxhash64

from feedmend.llm.arrays import merge_spans, lengths_to_offsets, slice_by_size
from feedmend.llm.corpus import (
    to_pyarrow_schema,
    map_chunks,
    partition_count,
    eager_shuffle_cleanup,
    release_memory,
    text_bytes,
    select_texts,
)
from feedmend.llm.exchange import MAX_PARTITIONS
from feedmend.llm.recurrences import find_recurring_spans
from feedmend.llm.words import Words
from feedmend.operators.skew import salted_join
from feedmend.storage.scratch import Scratch, persist_result

_SPAN_COLUMNS = ["source_id", "start", "n_words"]
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 13,
    shard_bytes: int = 6 << 20,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove every word covered by a ``window_words``-word window that also occurs in a document with a lower id.

    Returns one row per input row, with ``doc_id``, the remaining ``text``, the input's ``n_words``, ``n_removed``, and
    the ``removed`` spans as word offsets. Words are split on ASCII whitespace and compared exactly. Windows are matched
    against the original input, and a removed word's trailing whitespace is removed too. Each automaton holds at most
    ``automaton_bytes`` of passages; a shard that exceeds this builds several sequentially.

    Null text is returned as an empty string, and text shorter than a window is unchanged. Repeats within a document are
    kept. Rows with the same id are not deduplicated against each other; rows with a null id are excluded from matching.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    num_shards = partition_count(spark, text_bytes(texts), shard_bytes)
    shard_id = pmod(xxhash64("doc_id"), lit(num_shards)).cast("int")
    with Scratch(spark) as scratch, eager_shuffle_cleanup(spark):
        candidate_spans = find_recurring_spans(texts, window_words, num_shards)
        requests = scratch.keep(
            candidate_spans.select(*_SPAN_COLUMNS, shard_id.alias("shard")).distinct()
        )
        spans_by_source = requests.groupBy("source_id").agg(
            collect_set(array("start", "n_words")).alias("stretches")
        )
        sources = scratch.keep(spans_by_source).join(
            texts.withColumnRenamed("doc_id", "source_id"), "source_id"
        )
        extracted = map_chunks(
            sources,
            _remove_passages,
            "source_id long, start int, n_words int, passage binary",
        )
        passages = persist_result(
            salted_join(requests, extracted, _SPAN_COLUMNS, salt_by="shard").drop(
                "start", "n_words"
            )
        )

    arrow_schema = to_pyarrow_schema(_RESULT_SCHEMA)

    def deduplicate_shard(rows: pa.Table, shard_passages: pa.Table) -> pa.Table:
        release_memory()
        doc_ids = rows["doc_id"].to_pylist()
        raw_texts = rows["text"].cast(pa.large_binary()).to_pylist()
        matches = _locate_passages(
            doc_ids, raw_texts, _build_automata(shard_passages, automaton_bytes)
        )
        return pa.Table.from_pylist(
            list(map(_remove_matches, doc_ids, raw_texts, matches)), arrow_schema
        )

    def pass_through(chunk: pa.RecordBatch) -> dict:
        results = [
            _remove_matches(None, text, [])
            for text in chunk["text"].cast(pa.large_binary()).to_pylist()
        ]
        return {
            name: [result[name] for result in results] for name in arrow_schema.names
        }

    sharded = texts.filter("doc_id IS NOT NULL").withColumn("shard", shard_id)
    num_partitions = min(num_shards, MAX_PARTITIONS)
    left, right = (
        df.repartitionById(num_partitions, "shard").groupBy("shard")
        for df in (sharded, passages)
    )
    deduplicated = left.cogroup(right).applyInArrow(deduplicate_shard, _RESULT_SCHEMA)
    return deduplicated.union(
        map_chunks(texts.filter("doc_id IS NULL"), pass_through, _RESULT_SCHEMA)
    )


def _pad_with_spaces(words: list[bytes]) -> bytes:
    """Join words with single spaces and pad both ends, so that only whole words can match."""
    return b" ".join([b"", *words, b""])


def _remove_passages(chunk: pa.RecordBatch) -> dict:
    columns = {name: [] for name in (*_SPAN_COLUMNS, "passage")}
    for request in chunk.to_pylist():
        words = (
            request["text"].encode().split(maxsplit=max(map(sum, request["stretches"])))
        )
        for start, count in request["stretches"]:
            # With duplicate ids, the span may be out of range for this row's text.
            if start + count <= len(words):
                passage = (
                    request["source_id"],
                    start,
                    count,
                    _pad_with_spaces(words[start : start + count]),
                )
                for column, value in zip(columns.values(), passage):
                    column.append(value)
    return columns


def _build_automata(
    passages: pa.Table, max_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield automata that map each passage, decoded as Latin-1, to its lowest known source id and byte length."""
    distinct = passages.group_by("passage", use_threads=False).aggregate(
        [("source_id", "min")]
    )
    for batch_slice in slice_by_size(
        pc.binary_length(distinct["passage"]).to_numpy(), max_bytes
    ):
        automaton = ahocorasick.Automaton()
        for passage, source_id in zip(
            distinct["passage"][batch_slice].to_pylist(),
            distinct["source_id_min"][batch_slice].to_pylist(),
        ):
            automaton.add_word(passage.decode("latin-1"), (source_id, len(passage)))
        automaton.make_automaton()
        yield automaton
        automaton.clear()


def _locate_passages(
    doc_ids: list, texts: list[bytes], automata: Iterator[ahocorasick.Automaton]
) -> list[list[np.ndarray]]:
    """Return the spans in each text that match passages from earlier documents.

    Offsets refer to the space-padded text and point to the leading and trailing space of each span.
    """
    padded_texts = [_pad_with_spaces(text.split()).decode("latin-1") for text in texts]
    matches = [[] for _ in texts]
    for automaton in automata:
        for doc_id, padded_text, doc_matches in zip(doc_ids, padded_texts, matches):
            spans = [
                (end + 1 - size, end)
                for end, (source_id, size) in automaton.iter(padded_text)
                if source_id < doc_id
            ]
            if spans:
                doc_matches.append(np.stack(merge_spans(*np.array(spans).T)))
    return matches


def _remove_matches(doc_id: int | None, text: bytes, matches: list[np.ndarray]) -> dict:
    if not matches:
        return {
            "doc_id": doc_id,
            "text": text,
            "n_words": len(text.split()),
            "n_removed": 0,
            "removed": [],
        }
    words = Words(pa.array([text]))
    space_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    starts, ends = np.searchsorted(space_offsets, merge_spans(*np.hstack(matches)))
    byte_offsets = np.append(words.starts, len(text))
    return {
        "doc_id": doc_id,
        "text": b"".join(
            text[start:end]
            for start, end in zip(
                [0, *byte_offsets[ends]], [*byte_offsets[starts], len(text)]
            )
        ),
        "n_words": len(words.starts),
        "n_removed": int((ends - starts).sum()),
        "removed": list(zip(starts.tolist(), ends.tolist())),
    }
