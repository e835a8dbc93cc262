"""Outbox for patches that have been applied to the warehouse's policies but not yet exported to the CRM."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from feedmend.operators.changes import PATCHED_FIELDS
from feedmend.storage.warehouse import Transaction, Warehouse

UNSENT = "unsent_patches"
EXPORTS = "patch_exports"
FILE_COUNT = "unsent files"

_SCHEMA = (
    "file_path string, round_no bigint, policy_id bigint, file_no bigint, feed string, policy_number string, "
    "status string, approval_date date, withdrawn_date date, termination_date date, synced boolean"
)


def count_unsent_files(warehouse: Warehouse) -> int:
    """Count the files applied since the last export, even those with no changes. Numbering restarts at 1 per export."""
    return warehouse.state.get(FILE_COUNT, 0)


def entries(
    warehouse: Warehouse, patches: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Convert ``Settlement.patches`` with a ``file_path`` to ``UNSENT`` rows. Commit them with a new ``FILE_COUNT``."""
    file_no = (col("file_no") + count_unsent_files(warehouse)).alias("file_no")
    round_no = col("pass_no").alias("round_no")
    return patches.select(
        "file_path",
        round_no,
        "policy_id",
        file_no,
        "feed",
        *PATCHED_FIELDS,
        *extra_columns,
    )


def enqueue_patches(
    transaction: Transaction, file_path: str, patches: DataFrame
) -> None:
    """Add one file's patches to the outbox in the same transaction that applies them."""
    file_patches = patches.withColumns(
        {"file_path": lit(file_path), "file_no": lit(1).cast("bigint")}
    )
    transaction.append(UNSENT, entries(transaction.warehouse, file_patches))
    transaction.state[FILE_COUNT] = count_unsent_files(transaction.warehouse) + 1


def read_unsent_patches(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(UNSENT)
        if UNSENT in warehouse
        else warehouse.spark.createDataFrame([], _SCHEMA).limit(0)
    )


def export_patches(
    warehouse: Warehouse, extra_state: dict[str, Any] | None = None
) -> DataFrame:
    """Move the unsent patches to a new export, in one commit with any ``extra_state``, and return the export.

    The export is the partition of ``patch_exports`` labelled with the warehouse version that it syncs the CRM to.
    """
    patches = read_unsent_patches(warehouse)
    label = f"version {warehouse.version}"
    has_unsent = count_unsent_files(warehouse) > 0
    if has_unsent or extra_state:
        with warehouse.transaction() as transaction:
            transaction.state |= {FILE_COUNT: 0, **(extra_state or {})}
            if has_unsent:
                transaction.put(EXPORTS, label, patches)
                transaction.replace(UNSENT, patches.limit(0), skip_empty=True)
    return warehouse.read(EXPORTS, [label]) if has_unsent else patches
