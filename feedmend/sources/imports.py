"""The warehouse's archive of imported raw files: a file listing, numbered lines, and records extracted from XML."""

from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, isnotnull

from feedmend.feeds import FEEDS, Feed, Feeds, feed_has
from feedmend.sources.layout import POSITION
from feedmend.sources.xml_elements import UNREADABLE, XmlElements
from feedmend.storage.scratch import Scratch
from feedmend.storage.warehouse import Warehouse

FILES = "imported_files"
LINES = "imported_lines"
QUARANTINE = "quarantined_files"
# Maximum number of file IDs in the scan's IN filter. Larger selections use a semi join.
MAX_NAMED_IDS = 100


class ImportedFiles:
    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def not_imported(self, files: DataFrame) -> DataFrame:
        """Return the rows whose ``file_id`` is not yet in the archive."""
        return (
            files.join(self._warehouse.read(FILES), "file_id", "left_anti")
            if FILES in self._warehouse
            else files
        )

    def add(self, files: DataFrame, feeds: Feeds = FEEDS) -> int:
        """Archive the feeds' new files ``(file_id, file_path, feed, content)`` in one commit, and return their count.

        Each file is read once. An XML document's lines and records are extracted in a single pass.
        """
        files = self.not_imported(files.filter(feed_has(feeds)))
        with Scratch(self._warehouse.spark) as scratch:
            listing, metrics = scratch.keep_and_measure(
                files.drop("content"), files=count("*")
            )
            if not metrics["files"] and FILES in self._warehouse:
                return 0
            feed_dfs = (
                feed.layout.split(files.filter(col("feed") == feed.name))
                for feed in feeds
            )
            split_rows = scratch.keep(
                reduce(
                    partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs
                )
            )
            lines = split_rows.filter("line IS NOT NULL").withColumn(
                "line_no", col("position").cast("bigint") + 1
            )
            unreadable = lines.filter(col("kind") == UNREADABLE).withColumnRenamed(
                "line", "content"
            )
            with self._warehouse.transaction() as transaction:
                append = partial(transaction.append, skip_empty=True)
                append(FILES, listing)
                append(
                    LINES,
                    lines.select(
                        "file_id", "line_no", "file_path", "feed", "kind", "line"
                    ),
                )
                append(
                    QUARANTINE,
                    unreadable.select("file_id", "file_path", "feed", "content"),
                )
                for feed in filter(_is_xml_feed, feeds):
                    records = split_rows.filter(
                        isnotnull("element") & (col("feed") == feed.name)
                    )
                    append(
                        _records_table_name(feed),
                        records.select(
                            "file_id", "file_path", *feed.layout.record_columns
                        ),
                    )
        return metrics["files"]

    def parsed(
        self, feed: Feed, file_ids: Sequence[int], path_expr: Column
    ) -> DataFrame:
        """Return the given files in ``Layout.parse`` format, with ``path_expr`` (unique per file) as ``file_path``.

        XML records and their fields are matched at any depth, and ``line_no`` numbers the records within each kind.
        """
        table = _records_table_name(feed) if _is_xml_feed(feed) else LINES
        df = _filter_by_file_ids(self._warehouse.read(table), file_ids).withColumn(
            "file_path", path_expr
        )
        if _is_xml_feed(feed):
            return feed.layout.as_parsed(df)
        return feed.layout.parse(df.select(*POSITION, "line"))


def _filter_by_file_ids(df: DataFrame, file_ids: Sequence[int]) -> DataFrame:
    if len(file_ids) <= MAX_NAMED_IDS:
        return df.filter(col("file_id").isin(*file_ids))
    file_ids_df = df.sparkSession.createDataFrame(pa.table({"file_id": file_ids}))
    in_range = df.filter(col("file_id").between(min(file_ids), max(file_ids)))
    return in_range.join(broadcast(file_ids_df), "file_id", "left_semi")


def _is_xml_feed(feed: Feed) -> bool:
    return isinstance(feed.layout, XmlElements)


def _records_table_name(feed: Feed) -> str:
    return f"imported_{feed.name.lower()}_records"
