"""Jobs that maintain and audit the sales opportunity hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from feedmend.operators.opportunities import (
    cascade_delete,
    child_discrepancies,
    select_deleted_ids,
    find_roots,
    deduplicate_inserts,
    select_inserts,
    expected_children,
)
from feedmend.sources.tables import Tables
from feedmend.storage.scratch import Scratch, persist_result


def create_opportunity_children(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append one child per insurance line requested by an inserted opportunity, skipping existing children."""
    tables = Tables(spark, data_dir, warehouse)
    children = expected_children(
        deduplicate_inserts(select_inserts(tables.read("opportunity_events")))
    )
    with tables.warehouse.transaction() as transaction:
        transaction.append_new("opportunity_children", children, key=children.columns)
    return tables.warehouse.read("opportunity_children")


def cascade_delete_opportunities(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish a new version of the opportunity table without the deleted ids and all their descendants."""
    tables = Tables(spark, data_dir, warehouse)
    with Scratch(spark) as scratch:
        deleted_ids = select_deleted_ids(tables.read("opportunity_events"))
        remaining = cascade_delete(tables.read("opportunities"), deleted_ids, scratch)
        return tables.warehouse.publish("opportunities", remaining)


def opportunity_child_audit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the opportunities with missing, duplicate or unexpected children."""
    return child_discrepancies(Tables(spark, data_dir, warehouse).read("opportunities"))


def opportunity_roots(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each opportunity's root, depth and tree size, showing cascade delete scope and broken parent links."""
    with Scratch(spark) as scratch:
        return persist_result(
            find_roots(
                Tables(spark, data_dir, warehouse).read("opportunities"), scratch
            )
        )
