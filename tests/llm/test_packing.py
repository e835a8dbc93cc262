import math
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from feedmend.llm import bm25, jobs
from feedmend.llm.bm25 import InvertedIndex, compute_corpus_statistics
from feedmend.llm.corpus import select_texts
from feedmend.llm.packing import fill_windows, pack_by_retrieval
from tests.llm.corpora import (
    to_multiset,
    edge_case_rows,
    generate_text,
    split,
    table,
    token_ids,
)


def bm25_score_matrix(corpus: list[str]) -> np.ndarray:
    """Compute pairwise BM25 scores, with one row per query text and one column per scored text."""
    punctuation = f"[{re.escape(string.punctuation)}]"
    docs = [
        split(re.sub(punctuation, " ", text).encode().lower().decode())
        for text in corpus
    ]
    postings = defaultdict(dict)
    scores = np.zeros((len(docs), len(docs)))
    for i, terms in enumerate(docs):
        length_norm = 1.2 * (0.25 + 0.75 * len(terms) * len(docs) / sum(map(len, docs)))
        for term, count in Counter(terms).items():
            postings[term][i] = 2.2 * count / (count + length_norm)
    for doc_weights in postings.values():
        idf = math.log(
            1 + (len(docs) - len(doc_weights) + 0.5) / (len(doc_weights) + 0.5)
        )
        scores[np.ix_([*doc_weights], [*doc_weights])] += idf * np.array(
            [*doc_weights.values()]
        )
    return scores


def test_sample_pieces_cover_every_token_once_and_fill_sequences(
    spark, sample_dir, sample_rows
):
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    tokens_by_doc = {
        doc_id: np.array(token_ids(text, 1), "<u4") for doc_id, text in sample_rows
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_shard_scores_use_global_corpus_statistics(spark):
    corpus = [
        "The cat, the hat.",
        "a CAT sat",
        "dogs bark",
        "",
        "the cat sat on the mat",
        "the end",
        "cat cat cat",
    ]
    statistics, _ = compute_corpus_statistics(
        select_texts(table(spark, list(enumerate(corpus))))
    )
    index = InvertedIndex(pa.array(corpus[:5]), statistics.value)
    assert index.scores(0)[1:] == pytest.approx(bm25_score_matrix(corpus)[0, 1:5])

    pieces = [
        piece[:5]
        for piece in fill_windows(index, np.array([3, 4, 2, 1, 4]), window_length=8)
    ]
    # The seed is packed with its two top-scoring neighbours. The second overflows and seeds the next window,
    # where ties are broken by lowest index.
    assert pieces[:3] == [(0, 0, 0, 0, 3), (0, 3, 4, 0, 4), (0, 7, 1, 0, 1)]
    assert pieces[3:] == [(1, 0, 1, 1, 3), (1, 3, 2, 0, 2), (1, 5, 3, 0, 1)]


@pytest.mark.parametrize("common_terms", [5, 5_000])
def test_sequences_match_reference_greedy_packer(spark, monkeypatch, common_terms):
    monkeypatch.setattr(bm25, "COMMON_TERMS", common_terms)
    corpus = [generate_text(i, 20 + 3 * i) for i in range(60)]
    input_df = table(spark, list(enumerate(corpus)))
    scores = bm25_score_matrix(corpus)
    unused_ids = [
        row.doc_id
        for row in compute_corpus_statistics(select_texts(input_df))[1]
        .orderBy("keyword", "doc_id")
        .collect()
    ]
    expected, buffer = [], []
    while unused_ids or buffer:
        if not buffer:
            buffer = token_ids(corpus[last_id := unused_ids.pop(0)], 1)
        seed = last_id
        while len(buffer) < 600 and unused_ids:
            unused_ids.remove(last_id := max(unused_ids, key=scores[seed].__getitem__))
            buffer += token_ids(corpus[last_id], 1)
        expected.append(buffer[:600])
        buffer = buffer[600:]
    sequences = sorted(pack_by_retrieval(input_df, 1, sequence_length=600).collect())
    assert [
        np.frombuffer(row.ids, "<u4")[: row.n_tokens].tolist() for row in sequences
    ] == expected


def test_routes_by_shared_topic_with_large_vocabulary(spark):
    unique_words = "array_join(transform(sequence(1, 10), word -> concat('u', id, 'x', word)), ' ')"
    texts_df = spark.range(100_000).selectExpr(
        "id AS doc_id", f"concat('topic', id DIV 20, ' ', {unique_words}) AS text"
    )
    routes = (
        compute_corpus_statistics(texts_df)[1]
        .selectExpr("doc_id DIV 20", "keyword", "holders")
        .distinct()
        .collect()
    )
    assert len(routes) == len({route.keyword for route in routes}) == 5_000
    assert {route.holders for route in routes} == {20}


def test_small_shards_retrieve_global_nearest_neighbours(spark):
    corpus = [
        f"{generate_text(i, 25)}{f' subject{i % 100} matter{i % 100}' * 3}"
        for i in range(1_000)
    ]
    sequences_df = pack_by_retrieval(
        table(spark, list(enumerate(corpus))),
        1,
        sequence_length=256,
        shard_bytes=20_000,
    )
    scores = bm25_score_matrix(corpus)
    is_unused = np.ones(len(corpus), bool)
    hits = []
    for sequence in sorted(sequences_df.collect()):
        seed = sequence.pieces[0].doc_id
        for piece in sequence.pieces:
            # Once a topic is exhausted, scores reflect only incidental word overlap.
            if piece.score is not None and is_unused[seed % 100 :: 100].any():
                hits.append(piece.score == pytest.approx(scores[seed, is_unused].max()))
            is_unused[piece.doc_id] = False
    assert np.mean(hits) >= 0.9


def test_neighbours_share_seed_topic_across_small_shards(spark):
    """With random packing, only 1 in 20 neighbours would share the seed's topic."""
    rows = [
        (
            doc_id,
            generate_text(doc_id, 20)
            + f" subject{doc_id % 20} matter{doc_id % 20}" * 4,
        )
        for doc_id in range(400)
    ]
    sequences = pack_by_retrieval(
        table(spark, rows), 1, sequence_length=256, shard_bytes=40_000
    ).collect()
    pairs = [
        (sequence.pieces[0].doc_id, piece.doc_id)
        for sequence in sequences
        for piece in sequence.pieces[1:]
    ]
    assert np.mean([seed % 20 == neighbour % 20 for seed, neighbour in pairs]) > 0.7


def test_edge_case_rows_round_trip_regardless_of_row_order(spark):
    rows = edge_case_rows()
    sequences = sorted(
        pack_by_retrieval(
            table(spark, rows), 1, sequence_length=512, pad_id=9
        ).collect()
    )
    assert sequences == sorted(
        pack_by_retrieval(
            table(spark, rows[::-1]), 1, sequence_length=512, pad_id=9
        ).collect()
    )
    reconstructed = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [9] * (512 - sequence.n_tokens)
        for piece in sequence.pieces:
            if piece.start == 0:
                reconstructed.append([piece.doc_id])
            reconstructed[-1] += ids[piece.offset : piece.offset + piece.length]
    assert to_multiset(reconstructed) == to_multiset(
        (doc_id, *token_ids(text, 1)) for doc_id, text in rows
    )


def test_duplicate_texts_do_not_skew_partitions(spark):
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 3 else 0, 20))
        for doc_id in range(3_000)
    ]
    docs_by_partition = defaultdict(set)
    for sequence in pack_by_retrieval(
        table(spark, rows), 1, shard_bytes=3_000
    ).collect():
        docs_by_partition[sequence.sequence_id >> 33].update(
            piece.doc_id for piece in sequence.pieces
        )
    assert len(docs_by_partition) >= 10 and max(
        map(len, docs_by_partition.values())
    ) < 0.15 * len(rows)


def test_duplicate_rows_share_one_keyword_lookup_and_are_all_routed(spark):
    statistics, routed_df = compute_corpus_statistics(
        select_texts(table(spark, [(7, "one two three")] * 50))
    )
    assert [row.holders for row in routed_df.collect()] == [50] * 50
    batch = pa.record_batch({"row": [7] * 50, "text": ["one two three"] * 50})
    assert len(bm25._keyword_candidates(statistics, batch)["term"]) == 3


def test_empty_table(spark):
    assert pack_by_retrieval(table(spark, []), 1).collect() == []
