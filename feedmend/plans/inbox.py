"""Sources of pending files for an update: the archive in the input tables, or the warehouse's imported files."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit

from feedmend.feeds import Feed, Feeds, per_feed
from feedmend.operators.deliveries import list_backlog, list_cursors
from feedmend.sources.archive import Archive
from feedmend.sources.imports import FILES, ImportedFiles
from feedmend.sources.tables import Tables


@dataclass(frozen=True)
class Delivery:
    feed: Feed
    path: str
    # Distinguishes imported files that share a path.
    file_id: int | None = None

    @property
    def name(self) -> str:
        """The ``file_path`` that identifies the file in the ledger and in reports."""
        return self.path if self.file_id is None else f"{self.path}#{self.file_id}"


class Inbox:
    """Deliveries in ``feed_files`` and ``feed_lines``. Files are few and large, so each is committed separately."""

    files_per_batch = 32
    commits_each_file = True

    def __init__(self, tables: Tables):
        self._tables = tables

    def next_batch(self, feeds: Feeds) -> list[Delivery]:
        """Return the next batch of backlog files, ordered by feed and then oldest first."""
        feed_index = per_feed(feeds, lambda feed: lit(feeds.index(feed)))
        backlog = (
            self._backlog(feeds)
            .withColumn("turn", feed_index)
            .orderBy("turn", "sort_key", "file_id")
        )
        return [
            Delivery(feeds[row.turn], row.file_path, row.file_id)
            for row in backlog.head(self.files_per_batch)
        ]

    def parsed(self, feed: Feed, deliveries: Sequence[Delivery]) -> DataFrame:
        """Parse the files with the feed's layout, using each delivery's name as ``file_path``."""
        return Archive(self._tables).parsed(
            feed, [delivery.path for delivery in deliveries]
        )

    def state_after(self, last_delivery: Delivery) -> dict[str, Any]:
        """Return the state to commit that marks this file and all earlier ones as processed."""
        return {
            "cursors": self._state("cursors")
            | {last_delivery.feed.name: last_delivery.path}
        }

    def _backlog(self, feeds: Feeds) -> DataFrame:
        files = self._tables.read("feed_files").withColumn(
            "file_id", lit(None).cast("bigint")
        )
        return list_backlog(
            files, self._tables.read("carriers"), feeds, done=self._state("cursors")
        )

    def _state(self, name: str) -> dict[str, Any]:
        return self._tables.warehouse.state.get(name, {})


class ImportedInbox(Inbox):
    """Deliveries among the imported raw files. There can be many, so each batch has one commit per feed.

    Files with equal sort keys are all processed, in ascending id order. A commit boundary can fall between them, so
    the cursor also stores a file id.
    """

    # A batch runs dozens of jobs and may scan all policies. This limit only bounds the file names held on the driver.
    files_per_batch = 1 << 16
    commits_each_file = False

    def parsed(self, feed: Feed, deliveries: Sequence[Delivery]) -> DataFrame:
        name = concat_ws("#", "file_path", "file_id")
        return ImportedFiles(self._tables.warehouse).parsed(
            feed, [delivery.file_id for delivery in deliveries], name
        )

    def state_after(self, last_delivery: Delivery) -> dict[str, Any]:
        cursor_ids = self._state("cursor ids") | {
            last_delivery.feed.name: [last_delivery.path, last_delivery.file_id]
        }
        return super().state_after(last_delivery) | {"cursor ids": cursor_ids}

    def _backlog(self, feeds: Feeds) -> DataFrame:
        carriers = self._tables.read("carriers")
        cursors = self._state("cursors")
        # A stored file id is stale once another job has advanced the cursor.
        cursor_ids = {
            feed: file_id
            for feed, (path, file_id) in self._state("cursor ids").items()
            if cursors[feed] == path
        }
        cursor_id = per_feed(
            feeds, lambda feed: lit(cursor_ids.get(feed.name)).cast("bigint")
        )
        is_pending_tie = expr("sort_key = cursor_key") & (col("file_id") > cursor_id)
        crm_backlog = list_backlog(self._tables.warehouse.read(FILES), carriers, feeds)
        with_cursors = crm_backlog.join(
            list_cursors(carriers, feeds, cursors), "feed", "left"
        )
        return with_cursors.filter(
            expr("cursor_key IS NULL OR sort_key > cursor_key") | is_pending_tie
        )
