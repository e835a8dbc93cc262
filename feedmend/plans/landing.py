"""Jobs that process whole raw files, stored one per row in the ``landing_files`` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmend.feeds import FEEDS, MOORLAND, Feeds, feed_has
from feedmend.feeds.moorland import PERSON_PATHS, POLICY_PATHS, with_insured
from feedmend.functions.numbers import is_real_number
from feedmend.functions.statuses import PENDING
from feedmend.operators.changes import PATCHED_FIELDS
from feedmend.operators.deliveries import list_deliveries, sort_key
from feedmend.operators.search import (
    as_token,
    files_containing,
    find_mentions,
    rank_by_recency,
)
from feedmend.operators.skew import salted_join
from feedmend.plans.inbox import ImportedInbox
from feedmend.plans.policy_book import PolicyUpdater
from feedmend.plans.refresh import EXPORT_DATE
from feedmend.plans.update import FeedOutcome, raise_failures, update_feeds
from feedmend.sources.imports import FILES, LINES, ImportedFiles
from feedmend.sources.tables import Tables
from feedmend.storage.scratch import Scratch, persist_result


def import_landing_files(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Split files that are not yet imported into numbered lines, and return the full ``imported_lines`` archive.

    Text files are split into lines without trimming or validation. XML documents yield each child of the root element
    verbatim. Any other content in an XML feed is archived as one line of kind ``unreadable`` and quarantined. Every
    file, even an empty one, is recorded in ``imported_files`` in the same commit as its lines.
    """
    tables = Tables(spark, data_dir, warehouse)
    ImportedFiles(tables.warehouse).add(tables.read("landing_files"))
    return tables.warehouse.read(LINES)


def update_from_landing_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = EXPORT_DATE,
) -> DataFrame:
    """Import the raw files, apply those newer than their feed's cursor, and return the full policy table.

    Feeds are processed in the same order as in the daily update, and sort key ties are broken by ``file_id``. XML
    records and fields are read at any depth. Empty and unreadable files cause no changes or failures. The job is
    idempotent and can be restarted at any point.
    """
    tables = Tables(spark, data_dir, warehouse)
    raise_failures(ingest(tables, tables.read("landing_files"), today))
    return PolicyUpdater(tables, today).policies().select("policy_id", *PATCHED_FIELDS)


def ingest(
    tables: Tables, files: DataFrame, today: date, feeds: Feeds = FEEDS
) -> list[FeedOutcome]:
    """Import the raw files, update the policies, and return each feed's success or failure."""
    ImportedFiles(tables.warehouse).add(files, feeds)
    return update_feeds(PolicyUpdater(tables, today, ImportedInbox(tables)), feeds)


def search_landing_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    text: str = "DNTS",
    feeds: Feeds = FEEDS,
    newest: int = 0,
    oldest: int | None = None,
) -> DataFrame:
    """Import new raw files, and list the archived deliveries with a line that contains ``text``.

    Each row has the file's ``recency`` rank within its feed, its count of matching lines and the first matching line
    number. ``newest`` and ``oldest`` bound the recency range. Empty files are ranked too, and unreadable documents are
    searched in full.
    """
    tables = _with_archive(Tables(spark, data_dir, warehouse))
    hits = files_containing(tables.warehouse.read(LINES).filter(feed_has(feeds)), text)
    in_range = (
        col("recency") >= newest
        if oldest is None
        else col("recency").between(newest, oldest)
    )
    with Scratch(spark) as scratch:
        deliveries = rank_by_recency(
            list_deliveries(tables.warehouse.read(FILES), feeds), scratch
        ).filter(in_range)
        return persist_result(
            deliveries.select("file_id", "file_path", "feed", "recency").join(
                hits, "file_id"
            )
        )


def trace_pending_policies(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Import new raw files, and find the latest mention of each pending policy that has a real policy number.

    An application stays pending if its status update was in a malformed line, an unreadable document or a file with an
    unexpected name, so all of these are searched, across all feeds. A policy number is matched case-insensitively
    against whole tokens of ASCII letters, digits and hyphens; a number with other characters never matches. The latest
    file is the one with the highest sort key, then id. Policies with no mention get zero counts and a null location.
    """
    tables = _with_archive(Tables(spark, data_dir, warehouse))
    pending = tables.read("policies").filter(
        (col("status") == PENDING) & is_real_number()
    )
    search_tokens = pending.select(
        "policy_id", "policy_number", as_token("policy_number")
    )
    mentions = find_mentions(
        search_tokens, tables.warehouse.read(LINES), sort_key(col("file_path"))
    )
    with_mentions = salted_join(
        search_tokens, mentions, ["token"], salt_by="policy_id", how="left"
    )
    return with_mentions.drop("token").fillna(0, ["hit_files", "hit_lines"])


def read_xml_documents(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Extract each policy and its insured from Moorland's XML documents, reading elements and fields at any depth.

    ``policy_no`` numbers a file's policies in document order. The result is written to ``document_policies``, and files
    that cannot be parsed as XML to ``unreadable_documents``.
    """
    tables = Tables(spark, data_dir, warehouse)
    files = tables.read("landing_files").filter(col("feed") == MOORLAND.name)
    with Scratch(spark) as scratch, tables.warehouse.transaction() as transaction:
        records = scratch.keep(
            MOORLAND.layout.split(files.select("file_id", "content"), with_lines=False)
        )
        policies = records.filter("element = 'Policy'").select(
            "file_id", "record_no", *POLICY_PATHS
        )
        parties = records.filter("element = 'Party'").selectExpr(
            "file_id", "record_no", "id AS party_id", *PERSON_PATHS
        )
        insured = with_insured(policies, parties, "file_id", "record_no")
        transaction.replace(
            "document_policies", insured.withColumnRenamed("record_no", "policy_no")
        )
        unreadable_ids = scratch.keep(
            records.filter("element IS NULL").select("file_id")
        )
        transaction.replace(
            "unreadable_documents", files.join(unreadable_ids, "file_id", "left_semi")
        )
    return tables.warehouse.read("document_policies")


def _with_archive(tables: Tables) -> Tables:
    """Import new files from ``landing_files``. That table is optional if the archive is loaded from landing folders."""
    if tables.is_given("landing_files") or FILES not in tables.warehouse:
        ImportedFiles(tables.warehouse).add(tables.read("landing_files"))
    return tables
