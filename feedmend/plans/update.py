"""Daily jobs that apply all pending files to the policy table.

Each file is committed together with its cursor, so an interrupted run can be restarted on the same warehouse, and a
run with no pending files is a no-op.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedmend.feeds import ALDER, FEEDS, HAZEL, MOORLAND, UPLAND, Feed, Feeds
from feedmend.functions.dates import BUSINESS_DATE
from feedmend.operators.changes import PATCHED_FIELDS
from feedmend.operators.policies import with_feed
from feedmend.plans import outbox
from feedmend.plans.policy_book import FeedError, PolicyUpdater
from feedmend.sources.tables import Tables

log = logging.getLogger(__name__)

_EXPORTING = "exporting a run"


@dataclass(frozen=True)
class FeedOutcome:
    """The result of updating one feed. ``cursor`` is the last file applied to the warehouse by any run."""

    feed: Feed
    cursor: str | None
    error: FeedError | None

    def __str__(self) -> str:
        status = (
            f"{self.error}: {self.error.__cause__}"
            if self.error
            else f"{self.feed.name} is up to date"
        )
        return f"{status} (last file applied: {self.cursor or 'none'})"


def update_alder_policies(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Apply Alder's pending files, oldest first, and return Alder's policies."""
    return _update_single_feed(Tables(spark, data_dir, warehouse), ALDER, today)


def update_hazel_policies(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Apply Hazel's pending files, ordered by the date in the file name, and return Hazel's policies."""
    return _update_single_feed(Tables(spark, data_dir, warehouse), HAZEL, today)


def update_moorland_policies(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Apply Moorland's pending files and return Moorland's policies. Incomplete records are reported, not applied."""
    return _update_single_feed(Tables(spark, data_dir, warehouse), MOORLAND, today)


def update_upland_policies(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Apply Upland's pending files, oldest first, and return Upland's policies."""
    return _update_single_feed(Tables(spark, data_dir, warehouse), UPLAND, today)


def update_all_feeds(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = BUSINESS_DATE,
    feeds: Feeds = FEEDS,
) -> DataFrame:
    """Apply the feeds sequentially to one policy table, and return the ledger of per-file results."""
    tables = Tables(spark, data_dir, warehouse)
    updater = PolicyUpdater(tables, today)
    raise_failures(update_feeds(updater, feeds))
    return updater.ledger().drop("passes", "limit_reached")


def export_run_patches(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Update all feeds, and export the patches that bring the CRM in sync with the stored policies.

    Patches apply in order of ``file_no``, then ``round_no`` (the pass over that file); null means "unchanged".
    Each file's patches are committed with its policies, and each patch is in exactly one export. Unsent patches from
    other jobs are first written to a separate export in ``patch_exports``, which the CRM must apply before this one.
    """
    tables = Tables(spark, data_dir, warehouse)
    if not tables.warehouse.state.get(_EXPORTING):
        outbox.export_patches(tables.warehouse, {_EXPORTING: True})
    raise_failures(update_feeds(PolicyUpdater(tables, today)))
    return outbox.export_patches(tables.warehouse, {_EXPORTING: False})


def update_feeds(updater: PolicyUpdater, feeds: Feeds = FEEDS) -> list[FeedOutcome]:
    """Process the feeds' backlogs in order. A failing feed stops at its last successful file; the others continue."""
    errors: dict[Feed, FeedError] = {}
    while healthy_feeds := tuple(feed for feed in feeds if feed not in errors):
        batch = updater.inbox.next_batch(healthy_feeds)
        try:
            updater.apply(batch)
        except FeedError as error:
            errors[error.feed] = error
            continue
        if len(batch) < updater.inbox.files_per_batch:
            break

    outcomes = [
        FeedOutcome(feed, updater.cursors.get(feed.name), errors.get(feed))
        for feed in feeds
    ]
    for outcome in outcomes:
        log.log(logging.ERROR if outcome.error else logging.INFO, "%s", outcome)
    return outcomes


def _update_single_feed(tables: Tables, feed: Feed, today: date) -> DataFrame:
    updater = PolicyUpdater(tables, today)
    raise_failures(update_feeds(updater, (feed,)))
    policies = with_feed(updater.policies(), tables.read("carriers"), (feed,))
    return policies.filter("feed IS NOT NULL").select("policy_id", *PATCHED_FIELDS)


def raise_failures(outcomes: list[FeedOutcome]) -> None:
    if errors := [outcome.error for outcome in outcomes if outcome.error]:
        raise ExceptionGroup("Not every feed could be updated", errors)
