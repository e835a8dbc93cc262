"""Joins and row numbering that stay parallel under data skew.

Hot keys are common in this data: a placeholder number like ``TBD``, a house account, one huge file. A window or a plain
join would send all rows for such a key to a single task.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

NUM_SALTS = 1024
# A key is hot if it has more than NUM_SALTS rows and more than 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 200
# Exclusive upper bound on the number of frequent keys to broadcast when per-key row counts are known.
MAX_COMMON_KEYS = 100_000
# Maximum Bloom filter size in 64-bit words. Affects performance only, not results.
BLOOM_FILTER_WORDS = 1 << 18


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    scatter_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key and is typically an aggregate.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits skewed partitions.
    It only splits a join that reads both sides directly from a shuffle, which an aggregate on the same key prevents.
    Adding the key's hash to the join keys forces that shuffle.

    Rows with a null key never match; ``scatter_by`` names a column used to distribute them across all partitions.
    """
    key_hash = row_hash = xxhash64(*on)
    if scatter_by:
        row_hash = when(reduce(or_, map(isnull, on)), xxhash64(scatter_by)).otherwise(
            key_hash
        )
    joined = df.withColumn("_lane", row_hash).join(
        lookup_df.withColumn("_lane", key_hash), ["_lane", *on], how
    )
    return joined.drop("_lane")


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "left"
) -> DataFrame:
    """Join like ``lookup``, but salt hot keys instead of relying on AQE, which cannot split one map task's output.

    Hot keys are detected with a top-k sketch. Only those keys are salted in ``df`` and replicated in ``lookup_df``.
    """
    top_keys, total_rows = df.agg(
        F.expr(f"approx_top_k({key}, {MAX_HOT_KEYS})"), F.count(key)
    ).first()
    hot_keys = [
        item
        for item, count in top_keys or []
        if item is not None and count > max(total_rows / MAX_HOT_KEYS, NUM_SALTS)
    ]
    if not hot_keys:
        return lookup(df, lookup_df, [key], how)
    is_hot = col(key).isin(hot_keys)
    salted = _with_salt(df, salt_by).withColumn(
        "_salt", when(is_hot, col("_salt")).otherwise(0)
    )
    max_salt = when(is_hot, NUM_SALTS - 1).otherwise(0)
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def lookup_with_counts(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    total_rows: int,
    limit: int = MAX_COMMON_KEYS,
) -> DataFrame:
    """Inner join ``df`` to a narrow lookup table whose ``count`` column holds each key's row count.

    A key is common if its count exceeds both ``NUM_SALTS`` and ``total_rows / limit``, so fewer than ``limit`` keys
    qualify. Common keys are broadcast to avoid shuffling their rows. Both sides are evaluated more than once.
    """
    is_common = col("count") > max(total_rows // limit, NUM_SALTS)
    common_lookup = lookup_df.filter(is_common).drop("count")
    rare_lookup = lookup_df.filter(~is_common).drop("count")
    remaining = df.join(broadcast(common_lookup.select(key)), key, "left_anti")
    return df.join(broadcast(common_lookup), key).unionByName(
        remaining.join(rare_lookup, key)
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key may be in ``keys_df``, so that a later join shuffles fewer non-matching rows.

    Key types must match on both sides. The keys are broadcast as a bounded-size Bloom filter, so unlike a broadcast
    join this works for any number of keys: beyond a few million, the false positive rate simply increases.
    """
    return df.join(*_build_bloom_filter(keys_df, on), "left_semi")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that pass ``apply_bloom_filter`` and the rest, whose keys are definitely not in ``keys_df``."""
    bloom_filter, might_contain = _build_bloom_filter(keys_df, on)
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _build_bloom_filter(
    keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter and its join condition. Each key, including null, sets two bits of one word."""
    hash_sql = f"xxhash64({', '.join(on)})"
    word_index = F.expr(f"pmod({hash_sql}, {BLOOM_FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (52, 58)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    return broadcast(bloom_filter), (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``keys_df``. Either side may contain duplicate keys."""
    return lookup(df, keys_df.select(*on).distinct(), on, "left_semi")


def anti_join(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], scatter_by: str | None = None
) -> DataFrame:
    """Return the rows whose key is null or not in ``keys_df``."""
    return lookup(df, keys_df.select(*on).distinct(), on, "left_anti", scatter_by)


def with_group_aggregates(
    df: DataFrame, on: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function. Rows with a null key get null aggregates.

    Groups are aggregated map-side first, then replicated once per salt that occurs in the group. The join back
    therefore spreads a hot group over up to ``NUM_SALTS`` tasks, while a single-row group is not replicated.
    ``df`` is evaluated twice.
    """
    salted = _with_salt(df, salt_by)
    return salted.join(
        _aggregates_per_salt(salted, on, aggregates), [*on, "_salt"], "left"
    ).drop("_salt")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted many-to-many inner or left join, for results that need every matching pair.

    ``left`` is salted, and each row of ``right`` is replicated only to the salts that occur for its key, so it never
    has more copies than matches. ``left`` is evaluated twice.
    """
    salted = _with_salt(left, salt_by)
    replicated = lookup(right, _aggregates_per_salt(salted, on, {}), on, "inner")
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def grid_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], salt_by: tuple[str, str]
) -> DataFrame:
    """Inner join like ``salted_join``, but salt both sides to handle skew on either. Both are evaluated twice."""
    left = _with_salt(left, salt_by[0])
    right = _with_salt(right, salt_by[1])
    right_salts = _aggregates_per_salt(right, on, {}).withColumnRenamed(
        "_salt", "_right_salt"
    )
    left_replicated = lookup(left, right_salts, on, "inner")
    right_replicated = lookup(
        right.withColumnRenamed("_salt", "_right_salt"),
        _aggregates_per_salt(left, on, {}),
        on,
        "inner",
    )
    return left_replicated.join(right_replicated, [*on, "_salt", "_right_salt"]).drop(
        "_salt", "_right_salt"
    )


def number_in_blocks(
    df: DataFrame,
    group_col: str,
    block_cols: Sequence[str],
    order_by: Column | str,
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``block_cols`` and then ``order_by``.

    Each block is sorted separately and offset by the cumulative size of the preceding blocks. Offsets are computed
    from per-block counts rather than individual rows. Keys must not be null; ``df`` is evaluated twice.
    """
    keys = [group_col, *block_cols]
    cumulative_window = (
        Window.partitionBy(group_col)
        .orderBy(*block_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_sizes = df.groupBy(*keys).count()
    offsets = block_sizes.select(
        *keys, (F.sum("count").over(cumulative_window) - col("count")).alias("_start")
    )
    block_row_number = row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    return (
        df.join(offsets, keys)
        .withColumn(output_col, col("_start") + block_row_number)
        .drop("_start")
    )


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add ``_salt``, using a hash rather than a random number so that retried tasks partition rows identically."""
    return df.withColumn("_salt", pmod(F.hash(salt_by), lit(NUM_SALTS)))


def _aggregates_per_salt(
    salted: DataFrame, on: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated = salted.groupBy(*on).agg(
        collect_set("_salt").alias("_salt"), *agg_exprs
    )
    return aggregated.withColumn("_salt", explode("_salt"))
