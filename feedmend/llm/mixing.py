"""Resample a corpus to match given source weights, upsampling some sources and downsampling others.

With a sampling rate of 2.3, every document of a source is included twice, and a third time with probability 0.3.
Sampling those extra copies independently would miss the target by a wide margin when document sizes vary. The cube
method (``cube``) preserves each inclusion probability while balancing the word and document counts of each source.

Each source is split into blocks of bounded size. The flight phase leaves at most two undecided documents per block.
These are merged into new blocks, level by level, until at most two remain for the landing phase (Chauvet, 2009).
To also balance the *cells* of a source, such as its languages, the flight phase runs per cell before cells are merged.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_substr,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedmend.llm import cube
from feedmend.llm.arrays import key_change_mask, mix64
from feedmend.llm.corpus import (
    map_chunks,
    map_groups,
    partition_count,
    row_key,
    non_null_text,
)
from feedmend.llm.words import Words
from feedmend.operators.skew import number_in_blocks, salted_join, with_group_aggregates
from feedmend.storage.scratch import Scratch, persist_result

BLOCK_DOCUMENTS = 4096

_SIZED = "doc_id long, text_hash long, source string, cell long, size long"
_ROW_BYTES = 100
_PARTITION_BYTES = 64 << 20
# Duplicate rows are numbered within input ranges of 2 ** _STRETCH_BITS rows.
_STRETCH_BITS = 16


def cyclic_weights(documents: DataFrame, pattern: list[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = documents.select(col("source").cast("string")).distinct()
    keyed = sources.withColumn(
        "order", struct(isnull("source").alias("is_null"), "source")
    )
    with Scratch(documents.sparkSession) as scratch:
        ranges = keyed.repartitionByRange("order").withColumns(
            {"all": lit(0), "range": spark_partition_id()}
        )
        ranked = number_in_blocks(
            scratch.keep(ranges), "all", ["range"], "order", "rank"
        )
        index = ((col("rank") - 1) % len(pattern)).cast("int")
        return persist_result(
            ranked.select(
                "source", lit(list(map(float, pattern)))[index].alias("weight")
            )
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    whole_documents: bool = False,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
    balance_by: Sequence[str] = (),
) -> DataFrame:
    """Compute how many times each document appears in the mix, given one ``weight`` per ``source``.

    A fraction ``share`` of the total word count is allocated to the sources by weight. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed by weight. Returns one row per input row:
    ``doc_id``, ``text_hash``, ``source``, ``size`` (word count), ``source_size``, ``target``, ``copies`` (full copies)
    and ``taken`` (words contributed to the mix).

    The landing phase leaves one undecided document per source, which is truncated so that the source meets its target
    exactly. With ``whole_documents`` it is randomly included or dropped instead, and the error is less than its size.
    In both cases a source's copy count is within two of its expected value, and no document exceeds ``max_repeats``.

    ``balance_by`` lists columns, such as language, whose distribution is preserved within each source. For every
    combination of their values, including null, word and copy counts are less than two documents from expected.

    A null source is treated like any other, and sources without a positive weight contribute nothing. Null and empty
    texts have size 0. Duplicate rows and rows with a null id are sampled normally. Sampling depends only on ``seed``
    and row content, not on row order or partitioning.
    """
    if block_documents < 4:
        raise ValueError("A block must have room for what two blocks leave open.")
    spark = documents.sparkSession
    source = col("source").cast("string")
    text = non_null_text().alias("text")
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    cell = xxhash64(lit(0), *balance_by, *map(isnull, balance_by)).alias("cell")
    keyed = documents.select(row_key(documents).alias("key"), source, cell, text)
    with Scratch(spark) as scratch:
        word_counts = map_chunks(
            keyed.select("key.*", "source", "cell", "text"), _with_word_counts, _SIZED
        )
        word_counts = word_counts.withColumn(
            "stretch", shiftright(monotonically_increasing_id(), _STRETCH_BITS)
        )
        doc_sizes, totals = scratch.keep_and_measure(
            word_counts, words=F.sum("size"), documents=F.count("*")
        )
        sizes = doc_sizes.groupBy(_stratum_key()).agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        max_weights = weights.groupBy(_stratum_key()).agg(
            F.max("weight").alias("weight")
        )
        weighted = sizes.join(max_weights, "stratum", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
        sources = _with_targets(
            scratch.keep(weighted), share * (totals["words"] or 0), max_repeats
        )

        rows = _assign_blocks(
            _with_random_draws(doc_sizes, seed), sources, block_documents
        )
        sampled = _run_cube_sampling(
            rows,
            totals["documents"],
            block_documents,
            bool(balance_by),
            whole_documents,
            scratch,
        )
        return persist_result(
            sampled.selectExpr(
                *("doc_id", "text_hash", "source", "size", "source_size", "target"),
                "copies + floor(chance) AS copies",
                "copies * size + bigint(rint(chance * size)) AS taken",
            )
        )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``documents`` according to the ``plan_mix`` result for the same table.

    A final, partial copy of a document contains its leading words.
    """
    rows = documents.select(
        row_key(documents).alias("key"), _stratum_key(), struct("*").alias("row")
    )
    # The plan cannot distinguish rows with the same id, text and source, so deduplicate on the join key.
    deduplicated = rows.dropDuplicates(["key", "stratum"])
    selected = plan.filter("copies > 0 OR taken > 0").select(
        struct("doc_id", "text_hash").alias("key"),
        _stratum_key(),
        "copies",
        expr("taken - copies * size AS rest"),
    )
    copy_number = explode(
        sequence(lit(1), col("copies") + (col("rest") > 0).cast("long"))
    )
    repeated = selected.join(deduplicated, ["key", "stratum"]).withColumn(
        "turn", copy_number
    )
    prefix_pattern = format_string(
        r"\A(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){%d}+", "rest"
    )
    truncated = col("row").withField(
        "text", regexp_substr(non_null_text("row.text"), prefix_pattern)
    )
    return repeated.select(
        when(expr("turn > copies"), truncated).otherwise(col("row")).alias("row")
    ).select("row.*")


def _stratum_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("stratum")


def _with_word_counts(chunk: pa.RecordBatch) -> dict:
    columns = {name: chunk[name] for name in ("doc_id", "text_hash", "source", "cell")}
    return columns | {"size": Words(chunk["text"]).counts}


def _with_targets(sources: DataFrame, words: float, max_repeats: int) -> DataFrame:
    """Allocate ``words`` by weight, capping sources and redistributing the excess until none exceeds its limit."""
    limit = col("source_size") * max_repeats
    is_capped = lit(False)
    prev_num_capped = None
    # Sum as decimals so that the result does not depend on row order.
    exact_weight = col("weight").cast("decimal(38, 18)")
    while True:
        capped_words = F.sum(when(is_capped, limit))
        uncapped_weight = F.sum(when(~is_capped, exact_weight))
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped), capped_words, uncapped_weight
        ).first()
        allocation = (
            col("weight") * (words - (capped_words or 0)) / float(uncapped_weight or 1)
        )
        if num_capped == prev_num_capped:
            return sources.withColumn(
                "target", when(is_capped, limit).otherwise(allocation)
            )
        is_capped = is_capped | (allocation > limit)
        prev_num_capped = num_capped


def _with_random_draws(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add a separate pseudorandom ``draw`` to each row, so that even duplicates are spread across blocks.

    Duplicates, if any, are salted with a row number. They are interchangeable, so their order does not matter.
    """
    hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "doc_id", "text_hash"))
    hashed = hashed.withColumn("content", xxhash64("draw", "source", "cell"))
    if not hashed.groupBy("content").count().filter("count > 1").isEmpty():
        numbered = number_in_blocks(hashed, "content", ["stretch"], "draw", "turn")
        hashed = numbered.withColumn(
            "draw", expr("if(turn > 1, xxhash64(draw, turn), draw)")
        )
    return hashed.drop("content", "stretch", "turn")


def _assign_blocks(
    rows: DataFrame, sources: DataFrame, block_documents: int
) -> DataFrame:
    """Add each row's guaranteed ``copies``, its ``chance`` of an extra copy and its ``block`` within the source."""
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    sampling_params = sources.select(
        *("stratum", "source_size", "target"),
        floor(rate).alias("copies"),
        (rate - floor(rate)).alias("chance"),
        ceil(col("documents") / block_documents).alias("blocks"),
    )
    joined = salted_join(
        rows.select("*", _stratum_key()), sampling_params, ["stratum"], salt_by="draw"
    ).drop("stratum")
    return joined.withColumns(
        {"pool": xxhash64("source"), "block": pmod("draw", "blocks")}
    )


def _reassign_blocks(rows: DataFrame, pool: Column, block_documents: int) -> DataFrame:
    """Regroup rows by a new ``pool`` key, recomputing the number of ``blocks`` and each row's ``block``."""
    pooled = rows.drop("blocks").withColumn("pool", pool)
    counted = with_group_aggregates(
        pooled, ["pool"], salt_by="draw", blocks=ceil(F.count("*") / block_documents)
    )
    return counted.withColumn("block", pmod("draw", "blocks"))


def _run_cube_sampling(
    rows: DataFrame,
    left: int,
    block_documents: int,
    by_cell: bool,
    whole_documents: bool,
    scratch: Scratch,
) -> DataFrame:
    """Run the flight phase level by level (per cell first if ``by_cell``), then the landing phase per source.

    ``left`` is the number of rows still to process, and determines the partition count.
    """
    if by_cell:
        rows = _reassign_blocks(
            scratch.keep(rows), xxhash64("source", "cell"), block_documents
        )
    level_results = []
    is_undecided = expr("chance > 0 AND chance < 1")
    is_split = col("blocks") > 1
    for level in count():
        num_partitions = partition_count(
            rows.sparkSession, left * _ROW_BYTES, _PARTITION_BYTES
        )
        blocks = rows.repartition(num_partitions, "pool", "block")
        sorted_rows = blocks.sortWithinPartitions(
            "pool", "block", "draw", "doc_id", "cell"
        )
        sample_fn = partial(
            _sample_blocks,
            level=level,
            lands=not by_cell,
            whole_documents=whole_documents,
        )
        sampled = map_groups(
            sorted_rows,
            ["pool", "block"],
            sample_fn,
            sorted_rows.schema.toNullable().toDDL(),
        )
        is_pending = is_undecided if by_cell else is_undecided & is_split
        stored, counts = scratch.keep_and_measure(
            sampled, left=count_if(is_pending), split=count_if(is_undecided & is_split)
        )
        level_results.append(stored.filter(~is_pending))
        if not (left := counts["left"]):
            return reduce(DataFrame.unionByName, level_results)
        if counts["split"]:
            num_blocks = ceil(col("blocks") / (block_documents // 2))
            rows = stored.filter(is_pending).withColumns(
                {"blocks": num_blocks, "block": col("block") % num_blocks}
            )
        else:
            rows = _reassign_blocks(
                stored.filter(is_pending), xxhash64("source"), block_documents
            )
            by_cell = False


def _sample_blocks(
    blocks: pa.RecordBatch, level: int, lands: bool, whole_documents: bool
) -> dict:
    """Run the flight phase on every block and, if ``lands`` is set, the landing phase on single-block pools."""
    groups = np.cumsum(
        key_change_mask(blocks["pool"].to_numpy(), blocks["block"].to_numpy())
    )
    sizes = blocks["size"].to_numpy()
    draws = mix64(blocks["draw"].to_numpy() ^ level)
    probs = cube.run_flight_phase(groups, sizes, blocks["chance"].to_numpy(), draws)
    remaining = np.flatnonzero(
        cube.is_undecided(probs) & (blocks["blocks"].to_numpy() == 1) & lands
    )
    probs[remaining] = cube.run_landing_phase(
        groups[remaining], sizes[remaining], probs[remaining], draws[remaining]
    )
    if whole_documents:
        probs[remaining] = cube.uniform(~draws[remaining]) < probs[remaining]
    return dict(zip(blocks.column_names, blocks.columns, strict=True)) | {
        "chance": probs
    }
