"""Pack documents with shared vocabulary into training sequences, so that long contexts contain related text.

Documents are partitioned by their highest-weighted BM25 term, which co-locates documents on the same topic. Each shard
builds an inverted index. A window starts with a seed document that acts as the query, followed by the top-scoring
unused documents until it is full. A document that overflows seeds the next window, so only a shard's last is padded.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from feedmend.llm.arrays import binary_array, list_array
from feedmend.llm.bm25 import InvertedIndex, compute_corpus_statistics
from feedmend.llm.corpus import map_chunks, partition_count, select_texts
from feedmend.llm.tokens import ID_TYPE, broadcast_tokenizer, get_encoder

SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long, score: double>>"
)

_SHARDS_PER_PARTITION = 12


class Piece(NamedTuple):
    """A contiguous span of one text's token ids and its position in a window."""

    window: int
    offset: int
    text: int
    start: int
    length: int
    score: float | None


def pack_by_retrieval(
    documents: DataFrame,
    end_id: int,
    tokenizer_path: str | None = None,
    sequence_length: int = 2048,
    pad_id: int = 0,
    shard_bytes: int = 2 << 20,
    escape_special: bool = False,
) -> DataFrame:
    """Tokenize all texts, append ``end_id`` to each, and return one row per packed sequence.

    ``ids`` holds ``sequence_length`` little-endian unsigned 32-bit integers, of which those after ``n_tokens`` are
    padding. ``pieces`` records each span's document, token range, offset and BM25 score against the seed document;
    the seed's own score is null. Sequence ids are unique but not consecutive.

    Every input token belongs to exactly one piece: a null or empty text encodes to just ``end_id``, a long text spans
    several sequences, duplicate rows are each packed, and a null ``doc_id`` stays null. Score ties are broken by shard
    order (keyword, then id). The result does not depend on input row order. A special token that appears literally in
    a text is encoded as its special id, following the tokenizer, unless ``escape_special`` is set.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    broadcast_stats, keyed_texts = compute_corpus_statistics(texts)
    corpus_stats = broadcast_stats.value

    def pack_shard(shard: pa.RecordBatch) -> dict:
        ids, offsets = get_encoder(tokenizer.value, escape_special).encode(
            shard["text"], end_id
        )
        index = InvertedIndex(
            shard["text"],
            broadcast_stats.value.with_terms(shard["rare_terms"].flatten()),
        )
        pieces = fill_windows(index, np.diff(offsets), sequence_length)
        return _build_sequences(
            list(pieces), shard["doc_id"], ids, offsets, sequence_length, pad_id
        )

    # Use one salt per shard that a keyword's documents would fill, so keywords that fit in one shard are not split.
    shards_per_document = (
        corpus_stats.text_bytes / max(corpus_stats.documents, 1) + 1
    ) / shard_bytes
    num_salts = ceil(
        coalesce("holders", lit(corpus_stats.documents)) * shards_per_document
    )
    num_partitions = partition_count(
        spark, corpus_stats.text_bytes, shard_bytes * _SHARDS_PER_PARTITION
    )
    partitioned = keyed_texts.repartition(
        num_partitions, "keyword", pmod(xxhash64("doc_id"), num_salts)
    )
    shards = partitioned.sortWithinPartitions("keyword", "doc_id", "text").select(
        "doc_id", "text", "rare_terms"
    )
    sequences = map_chunks(shards, pack_shard, SEQUENCES_SCHEMA, shard_bytes)
    # Partition contents and row order are deterministic, so a retried task assigns the same ids.
    return sequences.withColumn("sequence_id", monotonically_increasing_id())


def fill_windows(
    index: InvertedIndex, token_counts: np.ndarray, window_length: int
) -> Iterator[Piece]:
    """Pack a shard's texts, yielding pieces in window and offset order. Every text must have at least one token."""
    sizes = token_counts.tolist()
    unused = np.ones(index.size, bool)
    tokens_left = sum(sizes)
    window = 0
    text_idx = 0
    consumed = 0
    while tokens_left:
        offset, scores, score = 0, None, None
        while offset < window_length and tokens_left:
            if consumed == sizes[text_idx] and offset == 0:
                text_idx, consumed = int(unused.argmax()), 0
            elif consumed == sizes[text_idx]:
                if scores is None:
                    scores = np.where(unused, index.scores(text_idx), -1)
                text_idx, consumed = int(scores.argmax()), 0
                score, scores[text_idx] = float(scores[text_idx]), -1
            unused[text_idx] = False
            length = min(sizes[text_idx] - consumed, window_length - offset)
            yield Piece(window, offset, text_idx, consumed, length, score)
            offset = offset + length
            consumed = consumed + length
            tokens_left = tokens_left - length
        window += 1


def _build_sequences(
    pieces: list[Piece],
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    token_offsets: np.ndarray,
    length: int,
    pad_id: int,
) -> dict:
    num_sequences = pieces[-1].window + 1
    packed = np.full((num_sequences, length), pad_id, ID_TYPE)
    for piece in pieces:
        start = token_offsets[piece.text] + piece.start
        packed[piece.window, piece.offset : piece.offset + piece.length] = token_ids[
            start : start + piece.length
        ]
    *int_fields, scores = zip(*pieces)
    windows, offsets, texts, starts, lengths = np.array(int_fields)
    piece_structs = pa.StructArray.from_arrays(
        [
            doc_ids.take(texts),
            starts,
            lengths,
            np.diff(token_offsets)[texts],
            offsets,
            pa.array(scores, pa.float64()),
        ],
        ["doc_id", "start", "length", "doc_tokens", "offset", "score"],
    )
    return {
        "sequence_id": np.arange(num_sequences),
        "n_tokens": np.bincount(windows, lengths).astype(np.int64),
        "ids": binary_array(np.arange(num_sequences + 1) * length, packed.ravel()),
        "pieces": list_array(np.bincount(windows), piece_structs),
    }
