"""Ingest raw landing files, either as whole files for a warehouse or as ``feed_files`` and ``feed_lines`` rows.

The landing area has one folder per feed, named after the feed.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
    xxhash64,
)

from feedmend.feeds import FEEDS, Feed, Feeds, feed_has
from feedmend.operators.deliveries import list_deliveries
from feedmend.operators.skew import number_in_blocks
from feedmend.sources.imports import ImportedFiles
from feedmend.sources.tables import SCHEMAS, Tables
from feedmend.storage.files import Folder
from feedmend.storage.scratch import Scratch


def list_landing(landing: Folder) -> DataFrame:
    """List the files in the feed folders as ``feed_files`` rows, skipping hidden files such as in-progress uploads."""
    files = [
        (path, path.partition("/")[0], modified_at)
        for path, modified_at in landing.walk()
        if "/" in path and not re.search("(^|/)[._]", path)
    ]
    return landing.spark.createDataFrame(files, SCHEMAS["feed_files"])


def read_new_files(
    landing: Folder, archive: ImportedFiles, feeds: Feeds = FEEDS
) -> DataFrame:
    """Return a ``landing_files`` row for each non-empty file not yet archived. ``file_id`` is a hash of the path."""
    spark = landing.spark
    file_id = xxhash64("file_path").alias("file_id")
    new_files = archive.not_imported(
        list_landing(landing).filter(feed_has(feeds)).select("*", file_id)
    )
    file_dfs = [spark.createDataFrame([], SCHEMAS["landing_files"]).limit(0)]
    for feed, paths in (
        new_files.groupBy("feed").agg(collect_list("file_path")).collect()
    ):
        scanned = spark.read.text(
            [_escape_glob(f"{landing.path}/{path}") for path in paths], wholetext=True
        )
        with_path = scanned.select(
            _relative_path(landing, "_metadata.file_path"), "value"
        )
        file_dfs.append(with_path.select(file_id, "file_path", lit(feed), "value"))
    return reduce(DataFrame.union, file_dfs)


def read_lines(landing: Folder, feed: Feed, paths: Sequence[str]) -> DataFrame:
    """Read files as ``feed_lines`` rows, numbered from 1. Large text files are read and numbered in parallel."""
    scanned = feed.layout.scan(
        landing.spark, [_escape_glob(f"{landing.path}/{path}") for path in paths]
    )
    with_path = scanned.select("*", _relative_path(landing, "uri"))
    numbered = number_in_blocks(
        with_path, "file_path", ["block"], "position", "line_no"
    )
    return numbered.select("file_path", "line_no", "line")


def import_landing(tables: Tables, landing_dir: str, feeds: Feeds = FEEDS) -> int:
    """Append new files to ``feed_files``, and the lines of those that are deliveries to ``feed_lines``.

    Lines are written before the listing, so no job sees a file without its lines, and an import interrupted between
    the two writes can be retried. Returns the number of files added.
    """
    landing = Folder(tables.spark, landing_dir)

    def exclude_existing(table: str, files: DataFrame) -> DataFrame:
        if not tables.is_given(table):
            return files
        return files.join(
            tables.read(table).select("file_path").distinct(), "file_path", "left_anti"
        )

    with Scratch(tables.spark) as scratch:
        new_files, metrics = scratch.keep_and_measure(
            exclude_existing("feed_files", list_landing(landing)), files=count("*")
        )
        if not metrics["files"]:
            return 0
        pending = exclude_existing("feed_lines", list_deliveries(new_files, feeds))
        paths = dict(pending.groupBy("feed").agg(collect_list("file_path")).collect())
        if line_dfs := [
            read_lines(landing, feed, paths[feed.name])
            for feed in feeds
            if feed.name in paths
        ]:
            reduce(DataFrame.unionByName, line_dfs).write.mode("append").parquet(
                tables.path("feed_lines")
            )
        # Write a single listing file so that a stream sees the whole import in one micro-batch.
        new_files.coalesce(1).write.mode("append").parquet(tables.path("feed_files"))
    return metrics["files"]


def _escape_glob(path: str) -> str:
    """Escape the glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _relative_path(landing: Folder, uri_col: str) -> Column:
    abs_path = url_decode(
        replace(
            regexp_replace(uri_col, r"\A[^:]+:(//[^/]*)?", ""), lit("+"), lit("%2B")
        )
    )
    return substr(abs_path, lit(len(landing.absolute_path()) + 2)).alias("file_path")
