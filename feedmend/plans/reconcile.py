"""Jobs that reconcile the staging table, which holds one file per feed, with the policy table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from feedmend.feeds import ALDER, FEEDS, HAZEL, MOORLAND, UPLAND, Feed, Feeds, feed_has
from feedmend.functions.dates import BUSINESS_DATE
from feedmend.functions.statuses import is_pending
from feedmend.operators.changes import (
    PATCHED_FIELDS,
    apply_proposals,
    apply_patches,
    field_changes,
    list_changes,
    list_exceptions,
    list_patches,
    with_proposals,
)
from feedmend.operators.deliveries import feed_names
from feedmend.operators.fixpoint import FixpointResult, settle
from feedmend.operators.matching import IDENTITY, Matching, match, prepare_rows
from feedmend.operators.policies import with_feed
from feedmend.plans import outbox
from feedmend.plans.policy_store import PolicyStore
from feedmend.sources.tables import Tables, fingerprint
from feedmend.storage.scratch import Scratch, persist_result
from feedmend.storage.warehouse import Transaction

log = logging.getLogger(__name__)

# Input tables that patches are derived from, in addition to the policies.
_PATCH_SOURCES = ("staged_rows", "carriers", "code_maps")


def prepare_staged_rows(tables: Tables, feeds: Feeds = FEEDS) -> DataFrame:
    return prepare_rows(
        tables.read("staged_rows").filter(feed_has(feeds)),
        tables.read("code_maps"),
        feeds,
    )


def policies_with_feed(
    tables: Tables, feeds: Feeds = FEEDS, table: str = "policies"
) -> DataFrame:
    return with_feed(tables.read(table), tables.read("carriers"), feeds)


def match_staged(tables: Tables, feeds: Feeds = FEEDS) -> Matching:
    """Match staged rows against the full policy table."""
    return match(
        prepare_staged_rows(tables, feeds), policies_with_feed(tables, feeds), feeds
    )


def match_staged_pruned(tables: Tables, feeds: Feeds = FEEDS) -> Matching:
    """Return the same matches as ``match_staged``, pruning stored policy buckets that no staged row could match."""
    if not tables.is_stored("policies"):
        return match_staged(tables, feeds)
    policies = PolicyStore(tables, feeds).near(
        tables.read("staged_rows").filter(feed_has(feeds))
    )
    return match(prepare_staged_rows(tables, feeds), policies, feeds)


def match_candidates(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return every matching pair of staged row and policy, with its tier and mapped status (null if unmapped)."""
    return match_staged_pruned(Tables(spark, data_dir, warehouse)).pairs()


def reconcile_two_tier(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute Alder's changes, matching by policy number, then by identity to fill in placeholder numbers."""
    return reconcile_feed(Tables(spark, data_dir, warehouse), ALDER)


def reconcile_ambiguous(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute Hazel's changes as for Alder, but resolve numbers shared by several policies by identity."""
    return reconcile_feed(Tables(spark, data_dir, warehouse), HAZEL)


def reconcile_prefixed(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute Moorland's changes, matching by policy number, by number without its prefix, then by identity."""
    return reconcile_feed(Tables(spark, data_dir, warehouse), MOORLAND)


def reconcile_settled(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute Upland's changes as for Hazel, but exclude ambiguous policies whose status the file confirms."""
    return reconcile_feed(Tables(spark, data_dir, warehouse), UPLAND)


def reconcile_feed(tables: Tables, feed: Feed) -> DataFrame:
    """Store and return a feed's proposed policy changes. Matches with an unmapped status are stored as rejects."""
    with Scratch(
        tables.spark
    ) as scratch, tables.warehouse.transaction() as transaction:
        matching = match_staged_pruned(tables, (feed,)).stored(scratch)
        transaction.put("rejected_matches", feed.name, matching.rejects())
        transaction.put(
            "proposed_changes",
            feed.name,
            list_changes(with_proposals(matching), (feed,)),
        )
    changes = tables.warehouse.read("proposed_changes", [feed.name])
    return changes.select("policy_id", "policy_number", "feed_number", "status", "tier")


def reconcile_run_counts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count each feed's changes in a dry run, including how many would be reported or blocked as pending."""
    tables = Tables(spark, data_dir, warehouse)
    staged_counts = (
        tables.read("staged_rows").groupBy("feed").agg(count("*").alias("staged"))
    )
    changes = list_changes(with_proposals(match_staged_pruned(tables)))
    change_counts = changes.groupBy("feed").agg(
        count("*").alias("changes"),
        count_if(col("tier") == IDENTITY).alias("by_identity"),
        count_if(~is_pending()).alias("reportable"),
        count_if(is_pending() & ~is_pending("old_status")).alias("blocked"),
    )
    return (
        feed_names(spark)
        .join(staged_counts, "feed", "left")
        .join(change_counts, "feed", "left")
        .fillna(0)
    )


def status_patches(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Return all feeds' changes as sparse patches, each with the date associated with its new status."""
    return list_patches(
        with_proposals(match_staged_pruned(Tables(spark, data_dir, warehouse))), today
    )


def apply_status_patches(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Apply all feeds' patches once, publish them with the new version of the policy table, and return that version.

    The job is idempotent: the version stores a fingerprint of its source rows, code maps and result. A rerun on the
    same sources and its own output is a no-op, rather than producing a second set of patches.
    """
    tables = Tables(spark, data_dir, warehouse)
    sources = [tables.read(name) for name in _PATCH_SOURCES]
    policies = tables.read("policies")
    last_fingerprint = tables.warehouse.state.get("patched from")
    if not last_fingerprint or last_fingerprint != fingerprint(*sources, policies):
        with Scratch(spark) as scratch, tables.warehouse.transaction() as transaction:
            patches = scratch.keep(
                list_patches(with_proposals(match_staged_pruned(tables)), today)
            )
            patched = apply_patches(policies, patches)
            transaction.replace("status_patches", patches)
            if tables.is_stored("policies"):
                _store_patched(tables, transaction, patches)
            else:
                transaction.replace("policies", patched)
            transaction.state["patched from"] = fingerprint(*sources, patched)
            outbox.enqueue_patches(
                transaction, "staged_rows", patches.selectExpr("*", "1L AS pass_no")
            )
    return tables.warehouse.read("policies").select("policy_id", *PATCHED_FIELDS)


def _store_patched(
    tables: Tables, transaction: Transaction, patches: DataFrame
) -> None:
    store = PolicyStore(tables).tidied()
    affected = store.near(tables.read("staged_rows")).join(
        patches, "policy_id", "left_semi"
    )
    store.alter(
        transaction,
        apply_patches(
            affected.withColumn("former_number", col("policy_number")), patches
        ),
    )


def policy_change_log(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = BUSINESS_DATE,
    run_id: str | None = None,
) -> DataFrame:
    """Append the field-level changes from a single patch pass to an audit table.

    ``run_id`` defaults to the run date plus a fingerprint of the inputs. Rerunning with the same ID appends nothing
    and returns the rows already logged.
    """
    tables = Tables(spark, data_dir, warehouse)
    run_id = (
        run_id
        or f"{today}-{fingerprint(*map(tables.read, (*_PATCH_SOURCES, 'policies')))}"
    )
    if run_id not in tables.warehouse.parts("policy_change_log"):
        changes = field_changes(
            apply_proposals(with_proposals(match_staged_pruned(tables)), today)
        )
        with tables.warehouse.transaction() as transaction:
            transaction.put(
                "policy_change_log", run_id, changes.withColumn("run_id", lit(run_id))
            )
    return tables.warehouse.read("policy_change_log", [run_id]).drop("run_id")


def reconcile_to_fixpoint(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Match and patch until nothing changes, and publish the result as a new version of the policy table.

    The pass count, and whether the pass limit was reached, are logged and stored in the version's state.
    """
    tables = Tables(spark, data_dir, warehouse)
    store = (
        PolicyStore(tables).tidied()
        if tables.is_stored("policies")
        else PolicyStore(tables)
    )
    with Scratch(spark) as scratch, tables.warehouse.transaction() as transaction:
        rows = scratch.keep(prepare_staged_rows(tables))
        store_fixpoint_result(
            store,
            transaction,
            reconcile_staged_to_fixpoint(rows, store.near(rows), today, scratch),
            "staged_rows",
        )
    return tables.warehouse.read("policies").select("policy_id", *PATCHED_FIELDS)


def exception_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Return the changes that reconciliation cannot resolve, and write a CSV report for each feed that has any."""
    tables = Tables(spark, data_dir, warehouse)
    with Scratch(spark) as scratch:
        rows = scratch.keep(prepare_staged_rows(tables))
        fixpoint = reconcile_staged_to_fixpoint(
            rows, PolicyStore(tables).near(rows), today, scratch
        )
        exceptions = persist_result(
            list_exceptions(fixpoint.outcomes.filter("exception"), rows)
        )
    tables.warehouse.publish(
        "exception_reports",
        exceptions.hint("rebalance", "feed"),
        format="csv",
        split_by="feed",
    )
    return exceptions


def reconcile_staged_to_fixpoint(
    rows: DataFrame, policies: DataFrame, today: date, scratch: Scratch
) -> FixpointResult:
    """Reconcile all feeds' prepared rows to a fixpoint. Policies with no feed only count toward duplicate numbers."""
    fixpoint = settle(rows, policies, today, scratch)
    log.info(
        "Reconciled in %d passes; limit reached: %s",
        fixpoint.passes,
        fixpoint.limit_reached,
    )
    return fixpoint


def store_fixpoint_result(
    store: PolicyStore, transaction: Transaction, fixpoint: FixpointResult, source: str
) -> None:
    """Write the reconciled policies, enqueue their patches for the CRM, and record the pass count."""
    store.alter(transaction, fixpoint.alterations())
    outbox.enqueue_patches(transaction, source, fixpoint.patches)
    transaction.state["reconciliation"] = {
        "passes": fixpoint.passes,
        "limit_reached": fixpoint.limit_reached,
    }
