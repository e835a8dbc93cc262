"""Batch jobs for accounts and their activity timelines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from feedmend.functions.dates import BUSINESS_DATE
from feedmend.operators import timeline
from feedmend.operators.timeline import CALL, EMAIL, MEETING, TASK
from feedmend.sources.tables import Tables


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts whose ``active`` flag is "yes" (case-insensitive)."""
    accounts = (
        Tables(spark, data_dir)
        .read("crm_records")
        .filter("kind = 'Account' AND lower(active) = 'yes'")
    )
    return accounts.selectExpr(
        "record_id AS account_id", "record_name AS account_name", "active"
    )


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's dated tasks, calls, meetings and emails, numbered oldest first, with participant names."""
    tables = Tables(spark, data_dir)
    items = timeline.number_items(timeline.timeline_items(tables.read("tasks")))
    return timeline.with_names(items, tables.read("crm_records")).selectExpr(
        "task_id",
        "parent_id",
        "item_no",
        "item_type",
        "subject",
        "description AS detail",
        "activity_date",
        "date_format(activity_date, 'M/d/y') AS short_date",
        "recipient",
        "assignee",
        "complete",
    )


def timeline_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    page_size: int = timeline.PAGE_SIZE,
) -> DataFrame:
    """Publish each record's timeline as ordered, nested pages for serving."""
    tables = Tables(spark, data_dir, warehouse)
    items = timeline.number_items(timeline.timeline_items(tables.read("tasks")))
    return tables.warehouse.publish(
        "timeline_pages", timeline.paginate(items, page_size)
    )


def account_activity_summary(
    spark: SparkSession, data_dir: str, today: date = BUSINESS_DATE
) -> DataFrame:
    """Return counts by type, overdue count, and last and next date for every active account, even with no activity."""
    item_type_by_col = {
        "calls": CALL,
        "emails": EMAIL,
        "meetings": MEETING,
        "other_tasks": TASK,
    }
    activity_date = col("activity_date")
    items = timeline.timeline_items(Tables(spark, data_dir).read("tasks"))
    totals = items.groupBy(col("parent_id").alias("account_id")).agg(
        *(
            count_if(col("item_type") == item_type).alias(name)
            for name, item_type in item_type_by_col.items()
        ),
        count_if((activity_date < today) & ~col("complete")).alias("overdue"),
        F.max(when(activity_date <= today, activity_date)).alias("last_date"),
        F.min(when(activity_date > today, activity_date)).alias("next_date"),
    )
    return (
        active_accounts(spark, data_dir)
        .select("account_id")
        .join(totals, "account_id", "left")
        .fillna(0)
    )
