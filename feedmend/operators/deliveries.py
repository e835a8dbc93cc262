"""Identify delivery files, their processing order and the unprocessed backlog.

All functions operate on the file listing, which has one row per file regardless of file size.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    explode,
    lit,
    map_from_arrays,
    max_by,
    row_number,
    struct,
)

from feedmend.feeds import FEEDS, Feeds, feed_has, per_feed


def feed_names(spark: SparkSession, feeds: Feeds = FEEDS) -> DataFrame:
    """Return one row per feed, for reports that must list a feed even if it has no data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit([feed.name for feed in feeds])).alias("feed")
    )


def sort_key(path: Column, feeds: Feeds = FEEDS) -> Column:
    return per_feed(feeds, lambda feed: feed.sort_key(path))


def list_deliveries(feed_files: DataFrame, feeds: Feeds = FEEDS) -> DataFrame:
    """Return the files that match their feed's naming rule, with their ``sort_key``."""
    path = col("file_path")
    is_delivery = reduce(
        or_, ((col("feed") == feed.name) & feed.is_delivery(path) for feed in feeds)
    )
    return feed_files.filter(is_delivery).withColumn("sort_key", sort_key(path, feeds))


def with_recency_rank(deliveries: DataFrame) -> DataFrame:
    """Add ``recency``, the zero-based rank of each delivery within its feed, newest first."""
    newest_first = Window.partitionBy("feed").orderBy(desc("sort_key"))
    return deliveries.withColumn(
        "recency", row_number().over(newest_first).cast("bigint") - 1
    )


def list_cursors(
    carriers: DataFrame, feeds: Feeds = FEEDS, done: Mapping[str, str] | None = None
) -> DataFrame:
    """Return ``(feed, cursor_file, cursor_key)`` for each feed's latest processed file.

    Considers both the file recorded in the CRM and the one in ``done``, which maps feed names to processed files.
    """
    processed_files = carriers.selectExpr("carrier_name AS feed", "last_file")
    if done:
        entries = map_from_arrays(lit(list(done)), lit(list(done.values())))
        processed_files = processed_files.union(
            carriers.sparkSession.range(1, numPartitions=1).select(explode(entries))
        )
    key = sort_key(col("last_file"), feeds)
    by_feed = processed_files.filter(feed_has(feeds)).groupBy("feed")
    return by_feed.agg(
        max_by("last_file", key).alias("cursor_file"), F.max(key).alias("cursor_key")
    )


def mark_backlog(deliveries: DataFrame, cursors: DataFrame) -> DataFrame:
    """Add the ``in_backlog`` flag.

    Sort keys are compared, so the cursor file need not be in the listing and late-arriving older files are excluded.
    """
    joined = deliveries.join(cursors, "feed", "left")
    return joined.selectExpr(
        *deliveries.columns, "coalesce(sort_key > cursor_key, true) AS in_backlog"
    )


def list_backlog(
    feed_files: DataFrame,
    carriers: DataFrame,
    feeds: Feeds = FEEDS,
    done: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the deliveries that are newer than their feed's cursor."""
    flagged = mark_backlog(
        list_deliveries(feed_files, feeds), list_cursors(carriers, feeds, done)
    )
    return flagged.filter("in_backlog").drop("in_backlog")


def mark_superseded(deliveries: DataFrame) -> DataFrame:
    """Add ``overtaken_by``: the newest file of the feed that arrived strictly earlier, if that is newer than this one.

    Applying a superseded file would restore stale statuses.
    """
    ranked = deliveries.withColumn(
        "arrival", dense_rank().over(Window.partitionBy("feed").orderBy("arrived_at"))
    )
    earlier_arrivals = (
        Window.partitionBy("feed")
        .orderBy("arrival")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_newest = ranked.withColumn(
        "newest", F.max(struct("sort_key", "file_path")).over(earlier_arrivals)
    )
    superseded_by = (
        "if(newest.sort_key > sort_key, newest.file_path, null) AS overtaken_by"
    )
    return with_newest.selectExpr(*deliveries.columns, superseded_by)
