"""Detect benchmark items in documents, including reformatted, excerpted or slightly edited copies.

The benchmark is the query set. Tasks index it in blocks of bounded size and write them to shared storage, from which
each executor fetches them once. A single corpus scan then searches every chunk of text against every block, so no
document is shuffled or read twice, and no item passes through the driver. See ``qgrams`` for the search algorithm.
"""

import math
import pickle
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import PurePosixPath

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, flatten, sort_array

from feedmend.llm.corpus import map_chunks, row_key, text_bytes, non_null_text
from feedmend.llm.qgrams import MatchRule, QGramIndex, normalise
from feedmend.storage.scratch import persist_result
from feedmend.workers import ship_library

BLOCK_CHARS = 2_000_000
# Short items like "yes" or "the capital" also occur in clean text. They are reported, but not flagged by default.
MIN_ITEM_CHARS = 16

# Bytes of text searched each time a block is loaded.
_PORTION_BYTES = 8 << 20
_LEAKS_SCHEMA = "row struct<doc_id: long, text_hash: long>, item_id long, item_chars long, edits int"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per pair of document and ``benchmark`` item (``item_id``, ``text``) that match under ``rule``.

    The columns are ``row`` (the document's ``row_key``), ``item_id``, ``item_chars`` (the item's normalised length) and
    ``edits`` (the minimum edit distance over the item's windows). The filter is lossless, so the matches are the same
    as with exhaustive alignment. Items too short for the filter are matched exactly, as whole words. Null and empty
    texts on either side never match, duplicate rows count once, and null ids are preserved.
    """
    if block_chars < 2 * rule.window:
        raise ValueError("A block must have room for two windows.")
    spark = documents.sparkSession
    ship_library(spark)
    items = benchmark.select(col("item_id").cast("long"), non_null_text().alias("text"))
    repartitioned = items.repartition(math.ceil(text_bytes(items) / block_chars) or 1)
    files = persist_result(
        repartitioned.mapInArrow(partial(_index, rule, block_chars), "block binary")
    ).inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)

    texts = documents.select(
        row_key(documents).alias("row"), non_null_text().alias("text")
    )
    matches = map_chunks(
        texts,
        partial(_search_chunk, [PurePosixPath(file).name for file in files]),
        _LEAKS_SCHEMA,
        _PORTION_BYTES,
    )
    by_item = matches.groupBy("row", "item_id")
    return persist_result(
        by_item.agg(
            F.max("item_chars").alias("item_chars"), F.min("edits").alias("edits")
        )
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    min_item_chars: int = MIN_ITEM_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, all matched ``item_ids`` and the minimum ``edits`` (or null) per input row.

    A document is contaminated if it contains an item of at least ``min_item_chars`` characters. Each row is evaluated
    on its own text, even if its id is null or duplicated.
    """
    leaks = find_leaks(documents, benchmark, rule).groupBy("row")
    item_ids = sort_array(flatten(collect_list(array("item_id")))).alias("item_ids")
    flags = leaks.agg(
        item_ids,
        F.min("edits").alias("edits"),
        (F.max("item_chars") >= min_item_chars).alias("telling"),
    )
    return (
        documents.select(row_key(documents).alias("row"))
        .join(flags, "row", "left")
        .selectExpr(
            "row.doc_id",
            "coalesce(telling, false) AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "edits",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    min_item_chars: int = MIN_ITEM_CHARS,
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all input columns."""
    leaks = (
        find_leaks(documents, benchmark, rule)
        .filter(col("item_chars") >= min_item_chars)
        .select("row")
    )
    return documents.join(leaks, row_key(documents) == leaks["row"], "left_anti")


class _PassageBlock:
    """An index of ``(item_id, item_chars, text)`` passages: q-grams for long ones, Aho-Corasick for short ones."""

    def __init__(self, passages: list[tuple[int | None, int, str]], rule: MatchRule):
        long_passages = [
            passage for passage in passages if len(passage[2]) >= rule.min_length
        ]
        self._items = [passage[:2] for passage in long_passages]
        self._index = (
            QGramIndex([text for *_, text in long_passages], rule)
            if long_passages
            else None
        )
        self._short = ahocorasick.Automaton()
        for item_id, _, text in passages:
            if len(text) < rule.min_length:
                if text not in self._short:
                    self._short.add_word(text, (text, set()))
                self._short.get(text)[1].add(item_id)
        self._short.make_automaton()

    def search(self, texts: list[str]) -> Iterator[tuple[int, int | None, int, int]]:
        """Yield ``(text_index, item_id, item_chars, edits)`` for each match. ``texts`` must already be normalised."""
        if self._index:
            for text_index, passage_index, edits in self._index.search(
                texts
            ).T.tolist():
                yield text_index, *self._items[passage_index], edits
        for text_index, text in enumerate(texts if len(self._short) else ()):
            matches = {
                pattern: item_ids
                for end_index, (pattern, item_ids) in self._short.iter(text)
                if _is_word_boundary(text, end_index + 1 - len(pattern))
                and _is_word_boundary(text, end_index + 1)
            }
            yield from (
                (text_index, item_id, len(pattern), 0)
                for pattern in matches
                for item_id in matches[pattern]
            )


def _is_word_boundary(text: str, offset: int) -> bool:
    """Return False only between two digits or cased letters, since uncased scripts may not put spaces between words."""
    adjacent = text[offset - 1 : offset + 1] if offset else ""
    return len(adjacent) < 2 or not all(
        character.islower() or character.isdigit() for character in adjacent
    )


def _index(
    rule: MatchRule, block_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pickled blocks of at most ``block_chars``. Longer items are split with overlap to preserve every window."""

    def serialise_block() -> pa.RecordBatch:
        return pa.record_batch({"block": [pickle.dumps(_PassageBlock(passages, rule))]})

    passages, buffered_chars = [], 0
    for item in (item for batch in batches for item in batch.to_pylist()):
        text = normalise(item["text"])
        for start in range(
            0,
            max(len(text) - rule.window + 1, bool(text)),
            block_chars - rule.window + 1,
        ):
            passage = text[start : start + block_chars]
            if buffered_chars + len(passage) > block_chars:
                yield serialise_block()
                passages, buffered_chars = [], 0
            passages.append((item["item_id"], len(text), passage))
            buffered_chars += len(passage)
    if passages:
        yield serialise_block()


@lru_cache(maxsize=1)
def _load_blocks(file: str) -> list[_PassageBlock]:
    table = pq.read_table(SparkFiles.get(file), use_threads=False)
    return [pickle.loads(block.as_buffer()) for block in table["block"]]


def _search_chunk(files: list[str], chunk: pa.RecordBatch) -> dict:
    texts = [normalise(text) for text in chunk["text"].to_pylist()]
    hits = [
        hit
        for file in files
        for block in _load_blocks(file)
        for hit in block.search(texts)
    ]
    text_indices, item_ids, item_chars, edits = zip(*hits) if hits else [()] * 4
    row_keys = chunk["row"].take(np.array(text_indices, np.int64))
    return {
        "row": row_keys,
        "item_id": item_ids,
        "item_chars": item_chars,
        "edits": edits,
    }
