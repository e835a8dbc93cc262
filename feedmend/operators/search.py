"""Search the raw lines of archived files, including lines that no layout can parse.

Both the lines and the file listing grow without bound, so neither is ever sorted in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    regexp_extract_all,
    spark_partition_id,
    struct,
    transform,
    when,
)

from feedmend.operators.skew import semi_join, number_in_blocks
from feedmend.storage.scratch import Scratch

_TOKEN_CHARACTER = "[A-Za-z0-9-]"


def rank_by_recency(deliveries: DataFrame, scratch: Scratch) -> DataFrame:
    """Rank each feed's deliveries newest first, starting at 0. Ties are broken by descending ``file_id``."""
    newest_first = struct("sort_key", "file_id").desc()
    partitioned = deliveries.repartitionByRange("feed", newest_first).withColumn(
        "range", spark_partition_id()
    )
    # Range boundaries are sampled and can change between evaluations, so materialize before counting.
    ranked = number_in_blocks(
        scratch.keep(partitioned), "feed", ["range"], newest_first, "recency"
    )
    return ranked.select(*deliveries.columns, (col("recency") - 1).alias("recency"))


def files_containing(lines: DataFrame, text: str) -> DataFrame:
    """Return ``(file_id, hit_lines, first_line_no)`` for files with a line containing the exact substring ``text``."""
    hits_by_file = lines.filter(col("line").contains(text)).groupBy("file_id")
    return hits_by_file.agg(
        count("*").alias("hit_lines"), F.min("line_no").alias("first_line_no")
    )


def as_token(col_name: str) -> Column:
    """Return the lowercased value if it consists of one or more ASCII letters, digits or hyphens, otherwise null."""
    return when(
        col(col_name).rlike(rf"\A{_TOKEN_CHARACTER}++\z"), lower(col_name)
    ).alias("token")


def find_mentions(tokens: DataFrame, lines: DataFrame, file_order: Column) -> DataFrame:
    """Find case-insensitive, whole-word matches of every ``token`` in a single scan of the lines.

    For each token found, returns ``hit_files``, ``hit_lines``, and the ``file_id``, ``file_path``, ``line_no`` and
    ``kind`` of its last match by ``file_order``. Words shorter or longer than all tokens are never extracted,
    and counts are aggregated map-side so that a token present in every line does not skew the shuffle.
    """
    min_length, max_length = (
        length or 1
        for length in tokens.selectExpr(
            "min(length(token))", "max(length(token))"
        ).first()
    )
    word_pattern = f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},{max_length}}}+(?!{_TOKEN_CHARACTER})"
    words = array_distinct(
        transform(
            regexp_extract_all("line", lit(word_pattern), 0), lambda word: lower(word)
        )
    )
    by_file = lines.withColumn("token", explode(words)).groupBy(
        "token", "file_id", "file_path", "feed", "kind"
    )
    word_counts = by_file.agg(
        count("*").alias("hit_lines"), F.max("line_no").alias("line_no")
    )
    hits_by_token = (
        semi_join(word_counts, tokens, ["token"])
        .withColumn("order", file_order)
        .groupBy("token")
    )
    return hits_by_token.agg(
        count_distinct("file_id").alias("hit_files"),
        F.sum("hit_lines").alias("hit_lines"),
        F.max(struct("order", "file_id", "file_path", "line_no", "kind"))
        .dropFields("order")
        .alias("last"),
    ).select("token", "hit_files", "hit_lines", "last.*")
