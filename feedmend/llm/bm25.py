"""BM25 retrieval: corpus-wide statistics and a per-shard inverted index.

A term is a word with ASCII punctuation removed and A-Z lowercased, identified by its 64-bit hash. Document frequencies
(``holders``) are exact, so their table grows with the vocabulary. Only a bounded number of the most frequent terms is
broadcast. The remaining terms are joined to their documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    log,
    log2,
    struct,
    when,
    xxhash64,
)

from feedmend.llm.arrays import (
    key_change_mask,
    find_equal_runs,
    lengths_to_offsets,
    concat_ranges,
)
from feedmend.llm.corpus import (
    map_chunks,
    prepare_workers,
    eager_shuffle_cleanup,
    with_memory_release,
    text_chunks,
)
from feedmend.llm.words import LOWER_CASE_WITHOUT_PUNCTUATION, Words
from feedmend.operators.skew import lookup
from feedmend.storage.scratch import Scratch, persist_result

# The standard BM25 parameters k1 and b.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75

# Maximum number of terms to broadcast (4 MB). Does not affect results.
COMMON_TERMS = 1 << 18

# A task aggregates and flushes its partial counts once it has buffered more than this many.
_PARTIAL_COUNTS = 1 << 21
_TOTALS = ("documents", "words", "text_bytes")


class Postings:
    """The distinct (term, text) pairs in a chunk with their term frequencies, sorted by term."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, LOWER_CASE_WITHOUT_PUNCTUATION)
        # Fast argsort: pack each word's index into the low bits of its hash. This rarely needs the fallback below.
        hashes = words.hashes.view(np.int64)
        index_bits = len(words.hashes).bit_length()
        order = (
            np.sort(hashes >> index_bits << index_bits | np.arange(len(hashes)))
            & (1 << index_bits) - 1
        )
        terms = hashes.take(order)
        if (terms[1:] < terms[:-1]).any():
            order = np.argsort(hashes, kind="stable")
            terms = np.sort(hashes)
        text_indices = words.text_numbers.take(order)
        run_starts, self.frequencies = find_equal_runs(terms, text_indices)
        self.terms = terms.take(run_starts)
        self.texts = text_indices.take(run_starts)
        # Offset and length of each term's posting list.
        self.starts, self.lengths = find_equal_runs(self.terms)
        self.text_lengths = words.counts
        self.text_bytes = len(words.data)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics that make BM25 scores comparable across shards."""

    # A sorted subset of the terms that occur in multiple documents, and their document frequencies.
    terms: np.ndarray
    holders: np.ndarray
    documents: int
    words: int
    text_bytes: int

    def with_terms(self, entries: pa.StructArray) -> Self:
        """Return a copy extended with ``(term, holders)`` entries, which are deduplicated first."""
        terms, first_indices = np.unique(
            entries.field("term").to_numpy(), return_index=True
        )
        positions = np.searchsorted(self.terms, terms)
        holders = np.insert(
            self.holders, positions, entries.field("holders").to_numpy()[first_indices]
        )
        return replace(
            self, terms=np.insert(self.terms, positions, terms), holders=holders
        )

    def holders_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's document frequency, defaulting to 1 for unknown terms."""
        if not len(self.terms):
            return np.ones_like(terms)
        positions = np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)
        return np.where(
            self.terms.take(positions) == terms, self.holders.take(positions), 1
        )

    def rarity(self, holders: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency (IDF)."""
        return np.log((self.documents + 1) / (holders + 0.5))

    def saturated(self, postings: Postings) -> np.ndarray:
        """Return each posting's saturated, length-normalised term frequency, i.e. its BM25 weight before IDF."""
        relative_lengths = postings.text_lengths * (self.documents / max(self.words, 1))
        length_norms = SATURATION * (
            1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_lengths
        )
        return (
            (SATURATION + 1)
            * postings.frequencies
            / (postings.frequencies + length_norms.take(postings.texts))
        )


def compute_corpus_statistics(texts: DataFrame) -> tuple[Broadcast, DataFrame]:
    """Return broadcast ``CorpusStatistics`` for the common terms, and ``texts`` with three added columns.

    ``keyword`` is the term that best represents a text's topic: its highest-weighted term that also occurs in another
    text. Terms repeated within the text count double, and ties go to the largest hash. ``holders`` is the keyword's
    document frequency. Both are null if there is no such term. ``rare_terms`` has the document frequencies of the
    text's shared terms that were not broadcast.
    """
    spark = texts.sparkSession
    prepare_workers(spark)
    keyed = texts.withColumn("row", xxhash64("doc_id", "text"))
    with Scratch(spark) as scratch, eager_shuffle_cleanup(spark):
        partial_counts = texts.select("text").mapInArrow(
            _count_partition, "term long, total int, holders long"
        )
        counts = partial_counts.groupBy("term", "total").agg(
            F.sum("holders").alias("holders")
        )
        totals = {
            name: expr(f"coalesce(max(if(total = {i}, holders, 0)), 0)")
            for i, name in enumerate(_TOTALS)
        }
        stored_counts, totals = scratch.keep_and_measure(
            counts.filter("holders > 1 OR term IS NULL"), **totals
        )
        shared_terms = stored_counts.filter("term IS NOT NULL").drop("total")
        common_terms = _most_common_terms(shared_terms).toArrow().sort_by("term")
        statistics = CorpusStatistics(
            *(column.to_numpy() for column in common_terms.columns), **totals
        )
        broadcast = spark.sparkContext.broadcast(statistics)

        schema = "row long, term long, pull double, known long"
        candidates = map_chunks(
            keyed.drop("doc_id"), partial(_keyword_candidates, broadcast), schema
        )
        probes = candidates.withColumn("rare", when(col("known") == 1, col("term")))
        joined = lookup(
            probes,
            shared_terms.withColumnRenamed("term", "rare"),
            ["rare"],
            scatter_by="row",
        )
        eligible = joined.withColumn("holders", coalesce("holders", "known")).filter(
            "holders > 1"
        )
        weight = col("pull") * log((statistics.documents + 1) / (col("holders") + 0.5))
        # Repartition first: the join scatters each text's terms, so map-side aggregation would build a set per term.
        by_text = eligible.repartition("row").groupBy("row")
        aggregated = by_text.agg(
            F.max(struct(weight, "term", "holders")).alias("best"),
            expr(
                "collect_set(struct(term, holders)) FILTER (WHERE rare IS NOT NULL) AS rare_terms"
            ),
        )
        keywords = persist_result(
            aggregated.selectExpr(
                "row", "best.term AS keyword", "best.holders", "rare_terms"
            )
        )
    return broadcast, keyed.join(keywords, "row", "left").drop("row")


def _most_common_terms(shared_terms: DataFrame) -> DataFrame:
    """Return up to ``COMMON_TERMS`` most frequent terms, using a histogram of a few hundred bins to avoid a sort."""
    band = floor(log2("holders") * 8).alias("band")
    bins = sorted(shared_terms.groupBy(band).count().collect(), reverse=True)
    excluded = (
        row.band
        for row, total in zip(bins, accumulate(count for _, count in bins))
        if total > COMMON_TERMS
    )
    return shared_terms.filter(band > next(excluded, 0))


@with_memory_release
def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies, followed by the partition's ``_TOTALS`` as rows with a null term."""

    def make_batch(
        terms: pa.Array | np.ndarray, total_indices: pa.Array, counts: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"term": terms, "total": total_indices.cast(pa.int32()), "holders": counts}
        )

    def flush_counts() -> pa.RecordBatch:
        terms, counts = np.hstack(pending)
        del pending[1:]
        order = np.argsort(terms, kind="stable")
        starts = np.flatnonzero(key_change_mask(terms[order]))
        return make_batch(
            terms[order[starts]],
            pa.nulls(len(starts)),
            np.add.reduceat(counts[order], starts),
        )

    pending = [np.empty((2, 0), np.int64)]
    totals = np.zeros(len(_TOTALS), np.int64)
    for chunk in text_chunks(batches):
        postings = Postings(chunk["text"])
        pending.append(np.stack([postings.terms[postings.starts], postings.lengths]))
        totals += chunk.num_rows, postings.text_lengths.sum(), postings.text_bytes
        if sum(chunk_counts.shape[1] for chunk_counts in pending) > _PARTIAL_COUNTS:
            yield flush_counts()
    yield flush_counts()
    yield make_batch(
        pa.nulls(len(totals), pa.int64()), pa.array(range(len(totals))), totals
    )


def _keyword_candidates(statistics: Broadcast, chunk: pa.RecordBatch) -> dict:
    """Return each text's highest-weighted broadcast terms and all of its non-broadcast terms.

    ``known`` is the document frequency for broadcast terms and 1 otherwise. Rows are deduplicated within the chunk,
    because the terms of all duplicates are shuffled to the same task.
    """
    chunk = chunk.take(np.unique(chunk["row"].to_numpy(), return_index=True)[1])
    postings = Postings(chunk["text"])
    max_weights = np.zeros(chunk.num_rows)
    doc_freqs = statistics.value.holders_of(postings.terms[postings.starts])
    tf_weights = statistics.value.saturated(postings) * np.minimum(
        postings.frequencies, 2
    )
    weights = tf_weights * np.repeat(
        statistics.value.rarity(doc_freqs) * (doc_freqs > 1), postings.lengths
    )
    np.maximum.at(max_weights, postings.texts, weights)
    known_freqs = np.repeat(doc_freqs, postings.lengths)
    selected = np.flatnonzero(
        (known_freqs == 1) | (weights == max_weights.take(postings.texts))
    )
    keys = chunk["row"].take(postings.texts[selected])
    return {
        "row": keys,
        "term": postings.terms[selected],
        "pull": tf_weights[selected],
        "known": known_freqs[selected],
    }


class InvertedIndex:
    """A BM25 index over one shard, queried with the distinct terms of one of its own texts."""

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics):
        postings = Postings(texts)
        starts = postings.starts
        lengths = postings.lengths
        idf = statistics.rarity(statistics.holders_of(postings.terms[starts]))
        self.size = len(texts)
        self._texts = postings.texts
        self._weights = np.repeat(idf, lengths) * statistics.saturated(postings)
        # Map each text to its terms' posting lists. Skip terms unique to one text, since they cannot match another.
        starts = starts[lengths > 1]
        lengths = lengths[lengths > 1]
        text_indices = self._texts[concat_ranges(starts, lengths)]
        text_order = np.argsort(
            text_indices.astype(np.min_scalar_type(self.size)), kind="stable"
        )
        self._list_starts = np.repeat(starts, lengths)[text_order]
        self._list_lengths = np.repeat(lengths, lengths)[text_order]
        self._lists_of = lengths_to_offsets(
            np.bincount(text_indices, minlength=self.size)
        )

    def scores(self, query_index: int) -> np.ndarray:
        """Score every text against the text at ``query_index``. The query's own score is not meaningful."""
        posting_lists = slice(
            self._lists_of[query_index], self._lists_of[query_index + 1]
        )
        hits = concat_ranges(
            self._list_starts[posting_lists], self._list_lengths[posting_lists]
        )
        return np.bincount(
            self._texts.take(hits), self._weights.take(hits), self.size
        ).astype(float, copy=False)
