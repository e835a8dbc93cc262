"""Per-feed reader for the archive of delivered files."""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from feedmend.feeds import FEEDS, Feed, Feeds
from feedmend.operators.deliveries import list_deliveries
from feedmend.operators.staging import canonical_rows
from feedmend.sources.layout import POSITION
from feedmend.sources.tables import Tables

# Below this many input splits per core, a single feed or file spans too few splits to keep all cores busy.
_SPLITS_PER_CORE = 4
# Maximum number of file paths in the scan's IN filter. Larger selections use a semi join.
MAX_NAMED_FILES = 1000


class Archive:
    """Reads the deliveries in ``files``, a subset of ``feed_files`` rows. Defaults to all listed files."""

    def __init__(self, tables: Tables, files: DataFrame | None = None):
        self._files = tables.read("feed_files") if files is None else files
        self._is_selection = files is not None
        self._tables = tables

    @cached_property
    def lines(self) -> DataFrame:
        """The lines of the selected files. Small selections use predicate pushdown to skip the rest of the archive."""
        lines = self._tables.read("feed_lines")
        if not self._is_selection:
            return lines
        paths = [
            row.file_path
            for row in self._files.select("file_path").head(MAX_NAMED_FILES + 1)
        ]
        if len(paths) > MAX_NAMED_FILES:
            return lines.join(self._files, "file_path", "left_semi")
        return lines.filter(col("file_path").isin(paths))

    def deliveries(self, feeds: Feeds = FEEDS) -> DataFrame:
        return list_deliveries(self._files, feeds)

    def parsed(self, feed: Feed, paths: Sequence[str] | None = None) -> DataFrame:
        """Parse the feed's deliveries, or a short list of ``paths``, using the feed's layout.

        Parsing is far more expensive than a shuffle, so a small archive is first repartitioned across all cores. A
        large one already has enough splits and is not shuffled.
        """
        if paths is None:
            lines = self.lines.join(self.deliveries((feed,)), "file_path", "left_semi")
        else:
            lines = self.lines.filter(col("file_path").isin(*paths))
        lines = feed.layout.with_file_context(lines)
        num_cores = self._tables.spark.sparkContext.defaultParallelism
        if self._splits < _SPLITS_PER_CORE * num_cores:
            lines = lines.repartition(num_cores, *POSITION)
        return feed.layout.parse(lines)

    def records(self, feed: Feed, paths: Sequence[str] | None = None) -> DataFrame:
        return feed.records(self.parsed(feed, paths))

    def canonical_rows(
        self, feeds: Feeds = FEEDS, paths: Sequence[str] | None = None
    ) -> DataFrame:
        code_maps = self._tables.read("code_maps")
        feed_dfs = (
            canonical_rows(feed, self.records(feed, paths), code_maps) for feed in feeds
        )
        return reduce(DataFrame.unionByName, feed_dfs)

    def staged_rows(
        self, feeds: Feeds = FEEDS, paths: Sequence[str] | None = None
    ) -> DataFrame:
        return (
            self.canonical_rows(feeds, paths)
            .filter("is_staged")
            .drop("is_staged", "plan")
        )

    def line_counts(self) -> DataFrame:
        """Return ``(file_path, line_count)`` for every non-empty file."""
        return self.lines.groupBy("file_path").agg(count("*").alias("line_count"))

    @cached_property
    def _splits(self) -> int:
        return self._tables.read("feed_lines").rdd.getNumPartitions()
