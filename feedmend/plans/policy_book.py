"""Apply deliveries to the stored policy table, with the same result as processing them sequentially.

A batch of files is parsed and staged together, reads only the policy buckets it could match (``policy_store``), and is
reconciled as a whole (``fixpoint``). Each output table is then written in one job, partitioned by commit, so the
number of Spark jobs does not grow with the number of files. Only the commits run sequentially, in the given order.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    lit,
    when,
)

from feedmend.concurrency import run_concurrently
from feedmend.feeds import Feed, Feeds
from feedmend.operators.changes import exceptions_with_records
from feedmend.operators.fixpoint import FixpointResult, pass_counts, settle
from feedmend.operators.incomplete import look_up_incomplete, proposal_report
from feedmend.operators.matching import prepare_rows
from feedmend.operators.reach import prefilter_reachable, reachable_by_file
from feedmend.operators.staging import canonical_rows, malformed_lines
from feedmend.plans import outbox
from feedmend.plans.inbox import Delivery, Inbox
from feedmend.plans.policy_store import PolicyStore
from feedmend.plans.staging import seed_staging
from feedmend.sources.layout import POSITION
from feedmend.sources.tables import Tables, columns_of
from feedmend.storage.scratch import Scratch
from feedmend.storage.warehouse import BUCKET, PORTION, Transaction, Warehouse

log = logging.getLogger(__name__)

LEDGER_SCHEMA = (
    "file_path string, feed string, staged bigint, altered bigint, numbered bigint, exceptions bigint, passes int, "
    "limit_reached boolean"
)
# Up to this many file names are inlined in a batch's query plans. Larger batches join to a lookup table instead.
MAX_INLINE_FILES = 32


class FeedError(RuntimeError):
    """A file from ``feed`` could not be processed. Earlier commits are not rolled back."""

    def __init__(self, feed: Feed, step: str):
        super().__init__(f"{feed.name} failed while {step}")
        self.feed = feed


class Batch:
    """Ordered deliveries, numbered from 1. Each is committed with the first entry of ``commits`` at or after it."""

    def __init__(self, deliveries: Sequence[Delivery], commits_each_file: bool):
        self.deliveries = deliveries
        self.feeds: Feeds = tuple(
            dict.fromkeys(delivery.feed for delivery in deliveries)
        )
        self.commits = {
            file_no: delivery
            for file_no, delivery in enumerate(deliveries, start=1)
            if commits_each_file
            or file_no == len(deliveries)
            or deliveries[file_no].feed is not delivery.feed
        }
        self._listing: DataFrame | None = None

    def store_names(self, spark: SparkSession, scratch: Scratch) -> None:
        """Broadcast a large batch's file names to avoid a per-row array scan. Valid while ``scratch`` is open."""
        if len(self.deliveries) > MAX_INLINE_FILES:
            names = [delivery.name for delivery in self.deliveries]
            file_lookup = spark.createDataFrame(
                pa.table({"file_path": names, "file_no": range(1, len(names) + 1)})
            )
            self._listing = broadcast(scratch.keep(file_lookup.coalesce(1)))

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``file_no`` to rows that have a ``file_path``."""
        if self._listing is not None:
            return self._joined(df, "file_path", "file_no")
        return df.withColumn("file_no", array_position(self._names, col("file_path")))

    def named(self, df: DataFrame) -> DataFrame:
        """Add ``file_path`` to rows that have a ``file_no``."""
        if self._listing is not None:
            return self._joined(df, "file_no", "file_path")
        return df.withColumn(
            "file_path", element_at(self._names, col("file_no").cast("int"))
        )

    def by_commit(self, value_fn: Callable[[int], int | str]) -> Column:
        """Return a column that maps each row's ``file_no`` to ``value_fn`` of its commit number."""
        return coalesce(
            *(
                when(col("file_no") <= commit_no, value_fn(commit_no))
                for commit_no in self.commits
            )
        )

    @cached_property
    def commit_no(self) -> Column:
        return self.by_commit(lambda commit_no: commit_no).alias(PORTION)

    @cached_property
    def _names(self) -> Column:
        return lit([delivery.name for delivery in self.deliveries])

    def _joined(self, df: DataFrame, join_key: str, lookup_col: str) -> DataFrame:
        return df.join(self._listing, join_key, "left").selectExpr(
            *df.columns, lookup_col
        )


@dataclass(frozen=True)
class ReconciledBatch:
    """A batch with each feed's ``parsed`` lines and ``canonical`` rows, all prepared ``rows``, and the result."""

    batch: Batch
    parsed: Mapping[Feed, DataFrame]
    canonical: Mapping[Feed, DataFrame]
    rows: DataFrame
    store: PolicyStore
    settlement: FixpointResult
    scratch: Scratch

    def records(self, feed: Feed) -> DataFrame:
        return feed.records(self.parsed[feed])

    def policies_by_file(self, rows: DataFrame, after: bool = False) -> DataFrame:
        """Return the candidate policies for each file's rows, as of just before the file is applied, or ``after``."""
        pruned = replace(
            self.settlement,
            start=prefilter_reachable(self.settlement.start, rows, self.batch.feeds),
        )
        return reachable_by_file(
            pruned.versions(after), self.batch.numbered(rows), self.batch.feeds
        )

    def incomplete_outcomes(self, feed: Feed, code_maps: DataFrame) -> DataFrame:
        """Look up unstaged records in the policies as of just before each record's file is applied."""
        unstaged = self.canonical[feed].filter("NOT is_staged")
        return look_up_incomplete(
            feed,
            unstaged,
            self.policies_by_file(unstaged),
            code_maps,
            within=["file_path"],
        )


def stored_cursors(warehouse: Warehouse) -> dict[str, str]:
    """Return the last file applied to the warehouse's policy table for each feed."""
    return warehouse.state.get("cursors", {})


class PolicyUpdater:
    """Maintains a warehouse's policy table and per-feed cursors. The table is seeded from the ``policies`` input.

    Files are read from ``inbox``, which defaults to the input tables' archive. The ``also`` callback may return extra
    rows to append, keyed by table name. They must have a ``file_path`` and are committed with that file.
    """

    def __init__(
        self,
        tables: Tables,
        today: date,
        inbox: Inbox | None = None,
        also: Callable[[ReconciledBatch], Mapping[str, DataFrame]] = lambda _: {},
    ):
        self.inbox = inbox or Inbox(tables)
        self._also = also
        self._spark = tables.spark
        self._tables = tables
        self._warehouse = tables.warehouse
        self._today = today

    @property
    def cursors(self) -> dict[str, str]:
        return stored_cursors(self._warehouse)

    def policies(self) -> DataFrame:
        return (
            self._warehouse if "policies" in self._warehouse else self._tables
        ).read("policies")

    def ledger(self) -> DataFrame:
        """Return the reconciliation metrics for each applied file."""
        if "ledger" in self._warehouse:
            return self._warehouse.read("ledger")
        return self._spark.createDataFrame([], LEDGER_SCHEMA)

    def apply(self, deliveries: Sequence[Delivery]) -> None:
        """Reconcile the files in the given order, and commit them with their cursors, ledger rows and reports.

        If a step shared by several feeds fails, the feeds are retried separately to isolate the failure.
        """
        if not deliveries:
            return
        batch = Batch(deliveries, self.inbox.commits_each_file)
        try:
            with Scratch(self._spark) as scratch:
                batch.store_names(self._spark, scratch)
                batch_transaction = self._write_results(self._reconcile(batch, scratch))
        except FeedError:
            raise
        except Exception as error:
            if len(batch.feeds) == 1:
                raise FeedError(batch.feeds[0], "reconciling its files") from error
            log.warning(
                "A batch of several feeds failed, so they are applied apart",
                exc_info=True,
            )
            for _, feed_deliveries in groupby(
                deliveries, lambda delivery: delivery.feed
            ):
                self.apply(list(feed_deliveries))
        else:
            self._commit(batch, batch_transaction)

    def _reconcile(self, batch: Batch, scratch: Scratch) -> ReconciledBatch:
        read_tasks = (partial(self._read, feed, batch, scratch) for feed in batch.feeds)
        store, *read_results = run_concurrently(
            self._spark, [partial(self._tidy_up, batch.feeds), *read_tasks]
        )
        parsed, canonical = (
            dict(zip(batch.feeds, dfs, strict=True))
            for dfs in zip(*read_results, strict=True)
        )

        all_rows = reduce(DataFrame.unionByName, canonical.values())
        prepared = prepare_rows(
            batch.numbered(all_rows),
            self._tables.read("code_maps"),
            batch.feeds,
            file=["file_no"],
        )
        materialize_tasks = partial(scratch.keep, prepared), lambda: scratch.keep(
            store.reachable_from(all_rows)
        )
        rows, policies = run_concurrently(self._spark, materialize_tasks)
        fixpoint = settle(rows, policies, self._today, scratch, batch.feeds)
        return ReconciledBatch(batch, parsed, canonical, rows, store, fixpoint, scratch)

    def _tidy_up(self, feeds: Feeds) -> PolicyStore:
        """Seed a new warehouse from the input tables, or compact the small parts written for earlier files."""
        seed_staging(self._tables)
        for table in ("ledger", outbox.UNSENT):
            self._warehouse.compact(table)
        return PolicyStore(self._tables, feeds).tidied()

    def _read(
        self, feed: Feed, batch: Batch, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Return the parsed lines and canonical rows of the feed's files."""
        with _wrap_feed_errors(feed, "reading its files"):
            parsed = scratch.keep(
                self.inbox.parsed(
                    feed, [file for file in batch.deliveries if file.feed is feed]
                )
            )
            return parsed, scratch.keep(
                canonical_rows(
                    feed, feed.records(parsed), self._tables.read("code_maps")
                )
            )

    def _write_results(self, done: ReconciledBatch) -> Transaction:
        """Plan and write all output tables concurrently."""
        batch = done.batch
        fixpoint = done.settlement
        transaction = Transaction(self._warehouse)

        def write(
            build_tables: Callable[[ReconciledBatch], Mapping[str, DataFrame]],
            format: str = "parquet",
        ) -> None:
            for table, df in build_tables(done).items():
                with_commit_no = (
                    batch.numbered(df).select("*", batch.commit_no).drop("file_no")
                )
                transaction.write_now(
                    table, _repartition_by_commit(with_commit_no), format=format
                )

        def write_policies() -> None:
            updates = done.store.placed(fixpoint.alterations(batch.commit_no))
            transaction.write_now(
                "policies", _repartition_by_commit(updates, BUCKET), key=["policy_id"]
            )
            patches = outbox.entries(
                self._warehouse, batch.named(fixpoint.patches), batch.commit_no
            )
            transaction.write_now(outbox.UNSENT, _repartition_by_commit(patches))
            last_file_rows = done.rows.filter(col("file_no").isin(*batch.commits))
            transaction.write_now(
                "staged_rows",
                last_file_rows.select(*columns_of("staged_rows"), batch.commit_no),
            )

        code_maps = self._tables.read("code_maps")
        csv_reports = [
            partial(_proposal_tables, feed, code_maps)
            for feed in batch.feeds
            if feed.proposes_unstaged
        ]
        csv_reports += [
            partial(_exceptions, feed) for feed in batch.feeds if fixpoint.exceptions
        ]
        tasks = [partial(write, report, "csv") for report in csv_reports]
        tasks += [
            write_policies,
            *(
                partial(write, report)
                for report in (self._also, _ledger_tables, _quarantine_tables)
            ),
        ]
        run_concurrently(self._spark, tasks)
        return transaction

    def _commit(self, batch: Batch, batch_transaction: Transaction) -> None:
        prior_file_count = outbox.count_unsent_files(self._warehouse)
        for commit_no, last_file in batch.commits.items():
            with _wrap_feed_errors(last_file.feed, f"applying {last_file.name}"):
                transaction = batch_transaction.portion(
                    commit_no, last_file.name, staged_rows=last_file.feed.name
                )
                transaction.state |= self.inbox.state_after(last_file) | {
                    outbox.FILE_COUNT: prior_file_count + commit_no
                }
                self._warehouse.commit(transaction)
            log.info(
                "Applied the files up to %s as version %d",
                last_file.name,
                self._warehouse.version,
            )


def _repartition_by_commit(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance by commit so that file counts follow data volume, instead of every task writing a small file."""
    return df.hint("rebalance", PORTION, *partition_cols)


def _proposal_tables(
    feed: Feed, code_maps: DataFrame, done: ReconciledBatch
) -> dict[str, DataFrame]:
    report = proposal_report(
        done.incomplete_outcomes(feed, code_maps), done.records(feed)
    )
    return {f"{feed.name.lower()}_proposals": report}


def _exceptions(feed: Feed, done: ReconciledBatch) -> dict[str, DataFrame]:
    feed_filter = col("feed") == feed.name
    exceptions = done.batch.named(
        done.settlement.outcomes.filter(feed_filter & col("exception"))
    )
    report = exceptions_with_records(
        exceptions, done.rows.filter(feed_filter), done.records(feed), feed
    )
    return {f"{feed.name.lower()}_exceptions": report}


def _quarantine_tables(done: ReconciledBatch) -> dict[str, DataFrame]:
    unmapped = done.rows.filter("late_status IS NULL").select(
        *POSITION, "feed", "policy_number", "raw_status"
    )
    malformed = reduce(
        DataFrame.union,
        (malformed_lines(feed, parsed) for feed, parsed in done.parsed.items()),
    )
    return {"quarantined_statuses": unmapped, "quarantined_lines": malformed}


def _ledger_tables(done: ReconciledBatch) -> dict[str, DataFrame]:
    batch = done.batch
    files = done.rows.sparkSession.range(
        1, len(batch.deliveries) + 1, numPartitions=1
    ).toDF("file_no")
    events = done.settlement.outcomes.select(
        "file_no", "altered", "numbered", "exception", "patches"
    )
    for df in (files, done.rows.selectExpr("file_no", "true AS staged")):
        events = events.unionByName(df, allowMissingColumns=True)
    counts = {name: count_if(name) for name in ("staged", "altered", "numbered")}
    counts |= {"exceptions": count_if("exception"), **pass_counts()}
    totals = events.groupBy("file_no").agg(
        *(expr.alias(name) for name, expr in counts.items())
    )
    feed = batch.by_commit(lambda commit_no: batch.commits[commit_no].feed.name)
    return {
        "ledger": batch.named(totals).select("file_path", feed.alias("feed"), *counts)
    }


@contextmanager
def _wrap_feed_errors(feed: Feed, step: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise FeedError(feed, step) from error
