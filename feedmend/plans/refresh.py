"""Merge a newer CRM policy export while preserving changes made by the feeds since the previous export."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from feedmend.feeds import FEEDS, feed_has
from feedmend.functions.dates import BUSINESS_DATE
from feedmend.operators.matching import match, prepare_rows
from feedmend.operators.reach import prefilter_reachable
from feedmend.operators.refresh import merge_export, surviving_patches
from feedmend.plans import outbox
from feedmend.plans.policy_book import PolicyUpdater
from feedmend.plans.policy_store import PolicyStore
from feedmend.plans.reconcile import reconcile_staged_to_fixpoint, store_fixpoint_result
from feedmend.plans.update import raise_failures, update_feeds
from feedmend.sources.tables import Tables, columns_of, fingerprint
from feedmend.storage.scratch import Scratch

EXPORT_DATE = BUSINESS_DATE + timedelta(weeks=1)

LAST_EXPORT = "last_policy_export"
FINDINGS = "refresh_findings"


def refresh_policies_from_export(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = BUSINESS_DATE,
    export_date: date = EXPORT_DATE,
) -> DataFrame:
    """Update all feeds, merge the CRM's ``policy_export``, and reconcile ``next_staged_rows`` with the result.

    Returns every exported policy with its final values, an ``is_new`` flag and a ``conflicts`` count. The update uses
    ``today`` as its business date, and the reconciliation uses ``export_date``. Each step commits separately and is
    skipped if it has already run on the same input, so the job can be restarted at any point.
    """
    tables = Tables(spark, data_dir, warehouse)
    raise_failures(update_feeds(PolicyUpdater(tables, today)))
    refresh_policies(tables)
    _reconcile_next_rows(tables, export_date)
    policies, findings = (
        tables.warehouse.read(name) for name in ("policies", FINDINGS)
    )
    return policies.join(findings, "policy_id", "left").fillna(
        {"is_new": False, "conflicts": 0}
    )


def crm_policies(tables: Tables) -> DataFrame:
    """Return the last known CRM snapshot: the last merged export, or the input policies if there is none."""
    if LAST_EXPORT in tables.warehouse:
        return tables.warehouse.read(LAST_EXPORT)
    return Tables(tables.spark, tables.folder).read("policies")


def refresh_policies(tables: Tables) -> None:
    """Merge ``policy_export`` into the stored policies, and save the export as the next refresh's merge base.

    Cursors and the ledger are preserved, as are unsent patches that the export does not override. New and conflicting
    policies are listed in ``refresh_findings``. The result is bucketed, so the next update need not rewrite it.
    """
    warehouse = tables.warehouse
    export = tables.read("policy_export")
    export_fingerprint = fingerprint(export)
    if warehouse.state.get("merged export") == export_fingerprint:
        return
    policy_store = PolicyStore(tables)
    with Scratch(tables.spark) as scratch, warehouse.transaction() as transaction:
        merge_plan = merge_export(
            export, crm_policies(tables), policy_store.everything()
        )
        merged, metrics = scratch.keep_and_measure(merge_plan, policies=count("*"))
        findings = merged.filter("is_new OR conflicts > 0")
        policy_store.replace(transaction, merged, metrics["policies"])
        transaction.replace(
            FINDINGS, findings.select("policy_id", "is_new", "conflicts")
        )
        transaction.replace(LAST_EXPORT, export)
        if outbox.UNSENT in warehouse:
            transaction.replace(
                outbox.UNSENT, surviving_patches(warehouse.read(outbox.UNSENT), merged)
            )
        transaction.state |= {
            "merged export": export_fingerprint,
            "reconciled next rows": None,
        }


def _reconcile_next_rows(tables: Tables, today: date) -> None:
    warehouse = tables.warehouse
    staged = tables.read("next_staged_rows").filter(feed_has(FEEDS))
    input_fingerprint = fingerprint(staged, tables.read("code_maps"))
    if warehouse.state.get("reconciled next rows") == input_fingerprint:
        return
    policy_store = PolicyStore(tables)
    with Scratch(tables.spark) as scratch, warehouse.transaction() as transaction:
        rows = scratch.keep(
            prepare_rows(
                staged.select(*columns_of("staged_rows")), tables.read("code_maps")
            )
        )
        policies = scratch.keep(
            prefilter_reachable(policy_store.near(rows), rows, FEEDS)
        )
        transaction.replace(
            "rejected_matches", match(rows, policies).rejects(), split_by="feed"
        )
        store_fixpoint_result(
            policy_store,
            transaction,
            reconcile_staged_to_fixpoint(rows, policies, today, scratch),
            "next_staged_rows",
        )
        transaction.state["reconciled next rows"] = input_fingerprint
