"""Streaming jobs driven by the file listing of the landing directories.

Only the listing is streamed; each micro-batch then reads the files it references. The listing must be appended in
arrival order, and files with the same arrival timestamp must be appended together.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from feedmend.feeds import FEEDS
from feedmend.functions.dates import BUSINESS_DATE
from feedmend.operators.changes import PATCHED_FIELDS
from feedmend.operators.deliveries import list_backlog, mark_superseded
from feedmend.operators.history import NUMBER_KEY, merge_latest, latest_status_per_file
from feedmend.plans.inbox import Delivery
from feedmend.plans.policy_book import PolicyUpdater
from feedmend.sources.archive import Archive
from feedmend.sources.layout import POSITION
from feedmend.sources.tables import Tables
from feedmend.storage.scratch import Scratch
from feedmend.storage.warehouse import Transaction
from feedmend.streaming.runner import commit_batches, maintain_aggregate, run_stream


def stream_new_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the lines of each new delivery exactly once, advancing its feed's cursor in the same commit."""
    tables = Tables(spark, data_dir, warehouse)

    def ingest_batch(
        listing_df: DataFrame, transaction: Transaction, scratch: Scratch
    ) -> None:
        cursors = tables.warehouse.state.get("intake cursors", {})
        accepted_df = scratch.keep(_accepted_deliveries(listing_df, tables, cursors))
        latest_files_df = accepted_df.groupBy("feed").agg(
            max_by("file_path", "sort_key")
        )
        transaction.state["intake cursors"] = cursors | dict(latest_files_df.collect())
        lines_df = (
            Archive(tables, accepted_df)
            .lines.join(accepted_df, "file_path")
            .select(*POSITION, "feed", "line")
        )
        transaction.append("accepted_lines", lines_df, partition_by=["feed"])

    commit_batches(
        tables.stream("feed_files", files_per_batch),
        tables.warehouse,
        "accepted_lines",
        ingest_batch,
    )
    return tables.warehouse.read("accepted_lines")


def stream_reconcile_feeds(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Reconcile the files of all feeds in arrival order and return the policy table.

    Each file is committed with its cursor, so a replayed batch skips the files that were already applied.
    """
    tables = Tables(spark, data_dir, warehouse)
    updater = PolicyUpdater(tables, today)
    feeds_by_name = {feed.name: feed for feed in FEEDS}

    def reconcile_batch(df: DataFrame, _batch_id: int) -> None:
        while True:
            pending_df = _accepted_deliveries(df, tables, updater.cursors).orderBy(
                "arrived_at", "feed", "sort_key"
            )
            files = pending_df.head(updater.inbox.files_per_batch)
            updater.apply(
                [Delivery(feeds_by_name[file.feed], file.file_path) for file in files]
            )
            if len(files) < updater.inbox.files_per_batch:
                return

    run_stream(
        tables.stream("feed_files", files_per_batch),
        tables.warehouse,
        "policies",
        reconcile_batch,
    )
    return updater.policies().select("policy_id", *PATCHED_FIELDS)


def stream_latest_feed_state(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest reported status per carrier and policy number.

    Late-arriving files are counted but never overwrite newer state.
    """
    tables = Tables(spark, data_dir, warehouse)

    def get_states(batch_df: DataFrame, _: Scratch) -> DataFrame:
        return latest_status_per_file(
            Archive(tables, batch_df).staged_rows()
        ).withColumn("file_count", lit(1))

    listing_df = tables.stream("feed_files", files_per_batch)
    return maintain_aggregate(
        listing_df,
        tables.warehouse,
        "latest_feed_state",
        NUMBER_KEY,
        get_states,
        merge_latest,
    )


def _accepted_deliveries(
    listing_df: DataFrame, tables: Tables, cursors: Mapping[str, str]
) -> DataFrame:
    """Return the deliveries that are newer than both their feed's cursor and all of its earlier arrivals."""
    return mark_superseded(
        list_backlog(listing_df, tables.read("carriers"), done=cursors)
    ).filter("overtaken_by IS NULL")
