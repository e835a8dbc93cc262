"""Prune the policy table to the match candidates for a set of feed rows.

A policy is reachable if a row references its number or, when that is a placeholder, its identity key. An unreachable
policy can neither match nor make a listed number ambiguous. It is never updated, so it stays unreachable.

Numbers and keys are lowercased and hashed into a lookup key, ``handle``. A hash collision only adds an extra candidate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lower,
    struct,
    when,
    xxhash64,
)

from feedmend.feeds import Feeds
from feedmend.functions.numbers import is_placeholder
from feedmend.operators.matching import unprefixed_number
from feedmend.operators.policies import match_key
from feedmend.operators.skew import semi_join, lookup, apply_bloom_filter


def policy_lookup_key(feeds: Feeds, number_col: str = "policy_number") -> Column:
    """Return the policy's hashed lookup key, or null if it has neither a real number nor an identity key."""
    raw_key = when(is_placeholder(number_col), match_key(feeds)).otherwise(
        col(number_col)
    )
    return when(raw_key.isNotNull(), xxhash64(lower(raw_key)))


def explode_lookup_keys(rows: DataFrame, feeds: Feeds) -> DataFrame:
    """Explode each row into one row per lookup key (``handle``)."""
    exploded = rows.withColumn(
        "text",
        explode(array("policy_number", unprefixed_number(feeds), "identity_key")),
    )
    return exploded.filter("text IS NOT NULL").withColumn(
        "handle", xxhash64(lower("text"))
    )


def filter_reachable(policies: DataFrame, rows: DataFrame, feeds: Feeds) -> DataFrame:
    """Return the policies that share a lookup key with any row. ``policies`` must have a ``feed`` column."""
    candidates = _with_lookup_key(prefilter_reachable(policies, rows, feeds), feeds)
    return semi_join(candidates, explode_lookup_keys(rows, feeds), ["handle"]).drop(
        "handle"
    )


def prefilter_reachable(
    policies: DataFrame, rows: DataFrame, feeds: Feeds
) -> DataFrame:
    """Return a superset of ``filter_reachable``, using a Bloom filter to avoid shuffling the policies."""
    return apply_bloom_filter(
        _with_lookup_key(policies, feeds), explode_lookup_keys(rows, feeds), ["handle"]
    ).drop("handle")


def reachable_by_file(versions: DataFrame, rows: DataFrame, feeds: Feeds) -> DataFrame:
    """Return the reachable policies per ``file_path``, each in the version that is valid for that file.

    A policy version is valid for the files where ``since <= file_no < until``.
    """
    files_by_key = (
        explode_lookup_keys(rows, feeds)
        .groupBy("handle")
        .agg(collect_set(struct("file_no", "file_path")))
    )
    candidates = _with_lookup_key(prefilter_reachable(versions, rows, feeds), feeds)
    with_files = lookup(
        candidates, files_by_key.toDF("handle", "files"), ["handle"], "inner"
    )
    files_in_range = F.filter(
        "files",
        lambda file: (col("since") <= file.file_no) & (file.file_no < col("until")),
    )
    return with_files.select(
        *versions.drop("since", "until").columns,
        explode(files_in_range["file_path"]).alias("file_path")
    )


def _with_lookup_key(policies: DataFrame, feeds: Feeds) -> DataFrame:
    return policies.withColumn("handle", policy_lookup_key(feeds)).filter(
        "handle IS NOT NULL"
    )
