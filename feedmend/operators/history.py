"""History of the statuses that carriers report for each policy number.

Rows are first deduplicated by file and policy number, so a window partition has at most one row per file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from feedmend.functions.numbers import is_real_number
from feedmend.operators.deliveries import sort_key
from feedmend.operators.skew import lookup
from feedmend.storage.scratch import Scratch

NUMBER_KEY = ("feed", "policy_number")


def latest_status_per_file(staged: DataFrame) -> DataFrame:
    """Return the ``raw_status`` and ``line_no`` of the last row for each real policy number in each file."""
    by_file = staged.filter(is_real_number()).groupBy(*NUMBER_KEY, "file_path")
    return by_file.agg(
        max_by("raw_status", "line_no").alias("raw_status"),
        F.max("line_no").alias("line_no"),
    )


def status_runs(file_statuses: DataFrame) -> DataFrame:
    """Group consecutive files with the same status for a number into runs. Files that omit it do not end a run."""
    number_window = Window.partitionBy(*NUMBER_KEY).orderBy(sort_key(col("file_path")))
    status = struct("raw_status")
    flagged = file_statuses.withColumns(
        {
            "position": row_number().over(number_window),
            "begins": ~status.eqNullSafe(lag(status).over(number_window)),
            "is_last": lead("file_path").over(number_window).isNull(),
        }
    )
    with_run_no = flagged.withColumn(
        "spell_no",
        count_if("begins").over(Window.partitionBy(*NUMBER_KEY).orderBy("position")),
    )
    return with_run_no.groupBy(*NUMBER_KEY, "spell_no", "raw_status").agg(
        min_by("file_path", "position").alias("first_file"),
        max_by("file_path", "position").alias("last_file"),
        count("*").alias("file_count"),
        bool_or("is_last").alias("is_current"),
    )


def diff_consecutive_files(file_statuses: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the policy numbers that each file adds, removes or changes relative to the previous file that lists any.

    Uses ``lag`` and ``lead`` over each policy number instead of joining files pairwise. ``file_statuses`` is evaluated
    twice. The file list is materialized so that Spark has an accurate size estimate for it.
    """
    feed_window = Window.partitionBy("feed").orderBy(sort_key(col("file_path")))
    files = file_statuses.select("feed", "file_path").distinct()
    adjacent_files = files.select(
        "file_path",
        lag("file_path").over(feed_window).alias("file_before"),
        lead("file_path").over(feed_window).alias("file_after"),
    )
    number_window = feed_window.partitionBy(*NUMBER_KEY)
    with_adjacent = file_statuses.withColumns(
        {
            "listed_before": lag("file_path").over(number_window),
            "status_before": lag("raw_status").over(number_window),
            "listed_after": lead("file_path").over(number_window),
        }
    )
    stack_expr = """stack(
        3,
        file_path,  file_before, 'added',   null,          raw_status, NOT listed_before <=> file_before,
        file_path,  file_before, 'changed', status_before, raw_status,
            listed_before = file_before AND NOT status_before <=> raw_status,
        file_after, file_path,   'removed', raw_status,    null,       NOT listed_after <=> file_after
    ) AS (file_path, previous_file, change_type, old_status, new_status, applies)"""
    candidate_changes = lookup(
        with_adjacent, scratch.keep(adjacent_files), ["file_path"]
    ).selectExpr(*NUMBER_KEY, stack_expr)
    return candidate_changes.filter("applies").select(
        "file_path",
        "policy_number",
        "feed",
        "previous_file",
        "change_type",
        "old_status",
        "new_status",
    )


def merge_latest(states: DataFrame) -> DataFrame:
    """Return each number's status from the newest file and its total ``file_count``, regardless of merge order."""
    latest = max_by(
        struct("raw_status", "file_path", "line_no"), sort_key(col("file_path"))
    ).alias("latest")
    merged = states.groupBy(*NUMBER_KEY).agg(
        latest, F.sum("file_count").alias("file_count")
    )
    return merged.select(*NUMBER_KEY, "latest.*", "file_count")
