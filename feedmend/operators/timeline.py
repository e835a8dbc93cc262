"""The activity timeline: a record's tasks, calls, meetings and emails in date order."""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    try_element_at,
)

from feedmend.operators.skew import lookup, number_in_blocks

CALL = "Call"
MEETING = "Meeting"
EMAIL = "Email"
TASK = "Task"
# Maps the lowercase task types shown on a timeline to their labels. A null type is treated as "other".
ITEM_TYPES = {"call": CALL, "meeting": MEETING, "email": EMAIL, "other": TASK}
PAGE_SIZE = 50
PAGE_ENTRY = ("task_id", "item_type", "activity_date", "subject", "complete")

_FEWEST_ID_RANGES, _MOST_ID_RANGES = 16, 2048


def timeline_items(tasks: DataFrame) -> DataFrame:
    """Return the tasks that have a parent, a date and a supported type, adding ``item_type`` and ``complete``."""
    label_map = map_from_arrays(lit(list(ITEM_TYPES)), lit(list(ITEM_TYPES.values())))
    labeled = tasks.withColumns(
        {
            "item_type": try_element_at(
                label_map, expr("coalesce(lower(task_type), 'other')")
            ),
            "complete": expr("lower(status) <=> 'complete'"),
        }
    )
    return labeled.filter(
        "parent_id IS NOT NULL AND activity_date IS NOT NULL AND item_type IS NOT NULL"
    )


def number_items(items: DataFrame) -> DataFrame:
    """Add ``item_no``, a 1-based row number per parent record, ordered by date and then id.

    One record may account for much of the table, even on a single day after a bulk import. Items are therefore
    numbered in blocks of one day and one id range. Ranges are split at quantiles, about one per shuffle partition.
    """
    bucketed = _with_id_ranges(items)
    return number_in_blocks(
        bucketed, "parent_id", ["activity_date", "id_range"], "task_id", "item_no"
    ).drop("id_range")


def with_names(items: DataFrame, crm_records: DataFrame) -> DataFrame:
    """Add the names of the contact (``recipient``) and of the owner (``assignee``)."""
    for id_col, name_col in (("contact_id", "recipient"), ("owner_id", "assignee")):
        names = crm_records.selectExpr(
            f"record_id AS {id_col}", f"record_name AS {name_col}"
        )
        items = lookup(items, names, [id_col], scatter_by="task_id")
    return items


def paginate(numbered_items: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one row per record and page, with ``entries`` in timeline order. No array exceeds ``page_size``."""
    pages = numbered_items.groupBy(
        "parent_id", expr(f"(item_no - 1) DIV {page_size:d} + 1").alias("page_no")
    )
    sorted_items = sort_array(
        collect_list(struct("item_no", struct(*PAGE_ENTRY).alias("entry")))
    )
    return pages.agg(sorted_items["entry"].alias("entries"))


def to_timeline_summaries(items: DataFrame) -> DataFrame:
    """Convert each item to a single-item summary for ``merge_summaries`` to combine."""
    return items.selectExpr(
        "parent_id",
        "1L AS item_count",
        "if(complete, 0L, 1L) AS open_count",
        "task_id AS last_task_id",
        "activity_date AS last_date",
        "item_type AS last_type",
    )


def merge_summaries(heads: DataFrame) -> DataFrame:
    """Merge partial summaries into one per record, with total counts and the latest item. Order does not matter."""
    merged = heads.groupBy("parent_id").agg(
        F.sum("item_count").alias("item_count"),
        F.sum("open_count").alias("open_count"),
        F.max(struct("last_date", "last_task_id", "last_type")).alias("latest"),
    )
    return merged.select("*", "latest.*").select(*heads.columns)


def _with_id_ranges(items: DataFrame) -> DataFrame:
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(max(num_partitions, _FEWEST_ID_RANGES), _MOST_ID_RANGES)
    quantiles = items.approxQuantile(
        "task_id",
        [i / num_ranges for i in range(1, num_ranges)],
        relativeError=0.25 / num_ranges,
    )
    splits = [float("-inf"), *sorted({0.0, *quantiles}), float("inf")]
    return Bucketizer(
        splits=splits, inputCol="task_id", outputCol="id_range"
    ).transform(items)
