"""Jobs that catalog and parse delivered files and quarantine malformed lines."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from feedmend.feeds import ALDER, FEEDS, HAZEL, MOORLAND, UPLAND, Feed
from feedmend.operators.deliveries import (
    feed_names,
    list_cursors,
    list_deliveries,
    mark_backlog,
    with_recency_rank,
)
from feedmend.operators.staging import malformed_lines
from feedmend.plans.policy_book import stored_cursors
from feedmend.sources.archive import Archive
from feedmend.sources.layout import POSITION
from feedmend.sources.tables import Tables
from feedmend.storage.scratch import Scratch


def feed_backlog_status(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each feed's cursor, delivery count, backlog size, next pending file and newest file."""
    tables = Tables(spark, data_dir, warehouse)
    cursors = _cursors(tables, warehouse)
    deliveries = mark_backlog(list_deliveries(tables.read("feed_files")), cursors)
    counts = deliveries.groupBy("feed").agg(
        expr("count(*) AS deliveries"),
        expr("count_if(in_backlog) AS backlog"),
        expr("min_by(file_path, sort_key) FILTER (WHERE in_backlog) AS next_file"),
        expr("max_by(file_path, sort_key) AS newest_file"),
    )
    status = (
        feed_names(spark)
        .join(cursors.drop("cursor_key"), "feed", "left")
        .join(counts, "feed", "left")
    )
    return status.fillna(0)


def feed_file_catalog(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """List every delivery with its recency rank, backlog flag and line count."""
    tables = Tables(spark, data_dir, warehouse)
    archive = Archive(tables)
    deliveries = mark_backlog(
        with_recency_rank(archive.deliveries()), _cursors(tables, warehouse)
    )
    with_counts = deliveries.join(archive.line_counts(), "file_path", "left").fillna(
        0, ["line_count"]
    )
    return with_counts.select(
        "file_path", "feed", "sort_key", "recency", "in_backlog", "line_count"
    )


def search_feed_archive(
    spark: SparkSession,
    data_dir: str,
    text: str = "DNTS",
    feed: Feed = MOORLAND,
    newest: int = 59,
    oldest: int = 99,
) -> DataFrame:
    """Find deliveries with a recency rank from ``newest`` to ``oldest`` whose raw lines contain ``text``."""
    tables = Tables(spark, data_dir)
    deliveries = with_recency_rank(list_deliveries(tables.read("feed_files"), (feed,)))
    files_in_range = deliveries.filter(col("recency").between(newest, oldest)).select(
        "file_path", "recency"
    )
    hits = (
        Archive(tables, files_in_range)
        .lines.filter(col("line").contains(text))
        .groupBy("file_path")
    )
    counts = hits.agg(
        count("*").alias("hit_lines"), F.min("line_no").alias("first_line_no")
    )
    return files_in_range.join(counts, "file_path")


def read_alder_files(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Read Alder's headerless CSV by column position and write it as CSV with a header."""
    return transcode(Tables(spark, data_dir, warehouse), ALDER)


def read_hazel_files(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Read Hazel's CSV using each file's own header and write it with a common header."""
    return transcode(Tables(spark, data_dir, warehouse), HAZEL)


def read_upland_files(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Parse Upland's fixed-width lines and write them as CSV with a header."""
    return transcode(Tables(spark, data_dir, warehouse), UPLAND)


def read_moorland_policies(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Flatten Moorland's ``Policy`` elements into a table. Malformed lines are quarantined."""
    return _store_records(
        Tables(spark, data_dir, warehouse),
        MOORLAND,
        "moorland_policies",
        MOORLAND.policies,
    )


def read_moorland_parties(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Flatten Moorland's ``Party`` elements into a table. Malformed lines are quarantined."""
    return _store_records(
        Tables(spark, data_dir, warehouse),
        MOORLAND,
        "moorland_parties",
        MOORLAND.parties,
    )


def moorland_insured_policies(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write Moorland's policies with their insured person, partitioned by ``complete``."""
    tables = Tables(spark, data_dir, warehouse)
    records = (
        Archive(tables).records(MOORLAND).withColumn("complete", MOORLAND.is_staged())
    )
    person_columns = ["first_name", "last_name", "birth_date"]
    insured = records.select(
        *POSITION, "policy_number", "eff_date", *person_columns, "complete"
    )
    return tables.warehouse.publish(
        "moorland_insured_policies", insured, partition_by=["complete"]
    )


def moorland_product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Moorland policy's product classes and coverage family. A dental product may be in both classes."""
    return MOORLAND.policies(Archive(Tables(spark, data_dir)).parsed(MOORLAND)).select(
        *POSITION,
        "policy_number",
        (~MOORLAND.is_health()).alias("non_health"),
        (MOORLAND.is_health() | MOORLAND.is_dental()).alias("health_or_dental"),
        MOORLAND.coverage().alias("coverage"),
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate every delivered line against its feed's layout, and quarantine malformed ones by feed with a reason."""
    tables = Tables(spark, data_dir, warehouse)
    archive = Archive(tables)
    malformed = reduce(
        DataFrame.unionByName,
        (malformed_lines(feed, archive.parsed(feed)) for feed in FEEDS),
    )
    return tables.warehouse.publish("archive_quarantine", malformed, split_by="feed")


def transcode(tables: Tables, feed: Feed) -> DataFrame:
    """Write a feed's records as CSV with a header, quarantine its malformed lines, and return the written table."""
    return _store_records(
        tables, feed, f"{feed.name.lower()}_records", feed.layout.records, format="csv"
    )


def _cursors(tables: Tables, warehouse: str | None) -> DataFrame:
    """Return the CRM's cursors, advanced by any updates already applied to ``warehouse``."""
    warehouse_cursors = stored_cursors(tables.warehouse) if warehouse else None
    return list_cursors(tables.read("carriers"), done=warehouse_cursors)


def _store_records(
    tables: Tables,
    feed: Feed,
    table: str,
    extract_records: Callable[[DataFrame], DataFrame],
    format: str = "parquet",
) -> DataFrame:
    """Parse a feed's lines once, and commit its records and quarantined lines in one transaction."""
    with Scratch(
        tables.spark
    ) as scratch, tables.warehouse.transaction() as transaction:
        parsed = scratch.keep(Archive(tables).parsed(feed))
        transaction.replace(table, extract_records(parsed), format=format)
        transaction.put("archive_quarantine", feed.name, malformed_lines(feed, parsed))
    return tables.warehouse.read(table)
