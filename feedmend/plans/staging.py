"""Jobs that normalize delivered records to the common staging schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from feedmend.feeds import ALDER, FEEDS, HAZEL, MOORLAND, UPLAND, Feed, Feeds, feed_has
from feedmend.functions.text import safe_folder_name
from feedmend.operators.staging import STAGED_VALUES
from feedmend.sources.archive import Archive
from feedmend.sources.layout import POSITION
from feedmend.sources.tables import Tables, columns_of


def stage_alder_feed(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage every Alder record."""
    return stage_archive(Tables(spark, data_dir, warehouse), ALDER)


def stage_hazel_feed(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the Hazel records that have a birth date, filtering out the excluded product."""
    return stage_archive(Tables(spark, data_dir, warehouse), HAZEL)


def stage_moorland_feed(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage Moorland's complete policies."""
    return stage_archive(Tables(spark, data_dir, warehouse), MOORLAND)


def stage_upland_feed(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the Upland records that have an effective date, normalizing their policy numbers."""
    return stage_archive(Tables(spark, data_dir, warehouse), UPLAND)


def stage_archive(tables: Tables, feed: Feed) -> DataFrame:
    """Stage policy number, raw status, identity key and dates for all of a feed's deliveries, partitioned by file."""
    staged = Archive(tables).staged_rows((feed,)).select(*POSITION, *STAGED_VALUES)
    # Rebalancing keeps a small file's rows in one task while still splitting a very large file across many.
    rebalanced = staged.withColumn("delivery", safe_folder_name("file_path")).hint(
        "rebalance", "file_path"
    )
    published = tables.warehouse.publish(
        f"{feed.name.lower()}_staged_files", rebalanced, partition_by=["delivery"]
    )
    return published.drop("delivery")


def replace_staged_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    feeds: Feeds = (ALDER, UPLAND),
) -> DataFrame:
    """Overwrite the staged rows of each of ``feeds`` with its latest delivery, and return the staging table.

    The table is partitioned by feed, so other feeds' files are not rewritten. An empty delivery clears its partition;
    a feed without deliveries keeps its rows. A new warehouse is seeded from the input table ``staged_rows``.
    """
    tables = Tables(spark, data_dir, warehouse)
    seed_staging(tables)
    archive = Archive(tables)
    latest_paths = dict(
        archive.deliveries(feeds)
        .groupBy("feed")
        .agg(max_by("file_path", "sort_key"))
        .collect()
    )
    with tables.warehouse.transaction() as transaction:
        for feed in feeds:
            if feed.name in latest_paths:
                staged = archive.staged_rows((feed,), paths=[latest_paths[feed.name]])
                transaction.put(
                    "staged_rows", feed.name, staged.select(*columns_of("staged_rows"))
                )
    return tables.warehouse.read("staged_rows")


def seed_staging(tables: Tables) -> None:
    """Seed a missing staging table from the input, so that overwriting one feed's rows preserves the others."""
    if "staged_rows" not in tables.warehouse and tables.is_given("staged_rows"):
        tables.warehouse.publish(
            "staged_rows",
            tables.read("staged_rows").filter(feed_has(FEEDS)),
            split_by="feed",
        )
