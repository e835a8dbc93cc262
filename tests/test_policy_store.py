"""Tests for the policy table's bucketed storage, checked against a dict of current policy versions."""

import pytest
from pyspark.sql.functions import explode, lit

from feedmend.feeds import HAZEL
from feedmend.plans import policy_store, reconcile, refresh
from feedmend.plans.policy_store import PolicyStore
from feedmend.sources.tables import SCHEMAS, Tables
from tests import brute_force, samples
from tests.samples import ACTIVE, DECLINED, PENDING
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_tables,
    count_scanned_rows,
    collect_sorted_tuples,
)

POLICY_COUNT = 1_000


class PolicyStoreHarness:
    """Wrap a stored policy table and track its expected contents."""

    def __init__(self, tables: Tables):
        self.tables = tables
        self.current = {
            policy["policy_id"]: policy
            for policy in read_tables(tables.folder)["policies"]
        }
        self.reopen()

    def reopen(self) -> None:
        self.store = PolicyStore(self.tables, (HAZEL,)).tidied()

    def alter(
        self, numbers_by_id: dict[int, str], status: str, placed: bool = True
    ) -> None:
        rows = []
        for policy_id, number in numbers_by_id.items():
            previous = self.current[policy_id]
            self.current[policy_id] = previous | {
                "policy_number": number,
                "status": status,
            }
            rows.append(
                self.current[policy_id]
                | {"feed": "Hazel", "former_number": previous["policy_number"]}
            )
        schema = f"{SCHEMAS['policies']}, feed string, former_number string"
        updates_df = self.tables.spark.createDataFrame(rows, schema).coalesce(1)
        updates_df = (
            self.store.placed(updates_df)
            if placed
            else updates_df.drop("feed", "former_number")
        )
        with self.tables.warehouse.transaction() as transaction:
            transaction.upsert("policies", updates_df, key=["policy_id"])

    def look_up(self, *policy_numbers: str) -> int:
        """Assert that a lookup by policy number finds the expected rows, and return the count of policy rows scanned."""
        null_key_df = self.tables.spark.range(1).selectExpr(
            "'Hazel' AS feed", "string(null) AS identity_key"
        )
        lookup_df = null_key_df.withColumn(
            "policy_number", explode(lit(list(policy_numbers)))
        )
        matched_df = self.store.reachable_from(lookup_df).drop("feed")
        assert_same_rows(
            matched_df,
            [
                policy
                for policy in self.current.values()
                if policy["policy_number"] in policy_numbers
            ],
        )
        return count_scanned_policies(count_scanned_rows(matched_df))

    def catch_up(self) -> None:
        """Reload the store to pick up other jobs' commits, without compacting it."""
        self.tables = Tables(
            self.tables.spark, self.tables.folder, self.tables.warehouse.root
        )
        self.store = PolicyStore(self.tables, (HAZEL,))


def count_scanned_policies(scans: dict[str, int]) -> int:
    return sum(row_count for path, row_count in scans.items() if "/policies/" in path)


@pytest.fixture
def book(spark, given, warehouse, small_buckets, monkeypatch) -> PolicyStoreHarness:
    # In files this small, Parquet footers take up more space than the row data.
    monkeypatch.setattr(policy_store, "MAX_NEWER_SHARE", 1.0)
    monkeypatch.setattr(policy_store, "BUCKETS_PER_SPAN", 2)
    policies = [
        samples.policy(i, "Hazel", f"H{i}" if i else "Unknown", f"K{i}", PENDING)
        for i in range(POLICY_COUNT)
    ]
    return PolicyStoreHarness(
        Tables(spark, given(**samples.make_crm_tables(policies)), warehouse)
    )


def test_small_lookup_skips_most_upserted_rows(book):
    book.alter({i: f"H{i}" for i in range(1, 401)}, ACTIVE)
    assert book.look_up("H7") < 120


def test_renumbered_policy_is_found_only_by_latest_number(book):
    book.alter({0: "A", 1: "B", 2: "C"}, ACTIVE)
    book.alter({1: "D", 3: "E"}, ACTIVE, placed=False)
    book.alter({0: "F", 1: "G", 2: "C"}, DECLINED)
    book.alter({0: "F", 1: "H1"}, PENDING)
    stale_numbers = ("A", "B", "D", "G", "H2", "H3")
    current_numbers = ("C", "E", "F", "H1")
    book.look_up(*stale_numbers)
    book.look_up(*current_numbers)

    book.reopen()
    assert len(book.tables.warehouse.parts("policies")) == 2
    book.alter({3: "I"}, DECLINED)
    book.look_up(*stale_numbers, "E")
    book.look_up(*current_numbers, "I")
    assert_same_rows(book.tables.read("policies"), book.current.values())


@pytest.mark.parametrize(
    "job", [reconcile.reconcile_to_fixpoint, reconcile.apply_status_patches]
)
def test_reconciliation_prunes_buckets_and_writes_only_changed_policies(
    spark, book, given, warehouse, scanned, job
):
    staged_rows = samples.make_staged_rows(
        "Hazel", [("H7", None, "12/31/9999"), ("NEW", "K0", "12/31/9999")]
    )
    data = read_tables(given(staged_rows=staged_rows))
    expected, _, _ = brute_force.run_to_fixpoint(
        data, data["staged_rows"], brute_force.get_policies_with_feed(data)
    )
    book.current = {policy["policy_id"]: policy for policy in expected}

    assert_same_rows(job(spark, book.tables.folder, warehouse), expected)
    assert 0 < max(map(count_scanned_policies, scanned)) < POLICY_COUNT / 2
    book.catch_up()
    _, delta_dir = book.tables.warehouse.parts("policies").values()
    assert set(
        collect_sorted_tuples(
            spark.read.parquet(delta_dir).filter("bucket > 0"), "policy_number"
        )
    ) == {("H7",), ("NEW",)}
    assert book.look_up("H7", "NEW") < 120


def test_noop_reconciliation_leaves_table_readable(spark, book, warehouse):
    assert_same_rows(
        reconcile.apply_status_patches(spark, book.tables.folder, warehouse),
        book.current.values(),
    )
    book.catch_up()
    book.alter({1: "A"}, ACTIVE)
    book.reopen()
    assert book.look_up("A", "H1") < 120


def test_dry_run_prunes_buckets_and_ignores_stale_versions(
    spark, book, given, warehouse
):
    book.alter({1: "A", 2: "B"}, PENDING)
    book.alter({1: "C", 2: "B"}, DECLINED)
    input_dir = given(
        staged_rows=samples.make_staged_rows(
            "Hazel", [(n, None, "12/31/9999") for n in ("H1", "H2", "H3", "C")]
        )
    )
    patches_df = reconcile.status_patches(spark, input_dir, warehouse)
    assert collect_sorted_tuples(
        patches_df, "policy_id", "policy_number", "status"
    ) == [(1, "C", ACTIVE), (3, "H3", ACTIVE)]

    pruned_df = reconcile.match_candidates(spark, input_dir, warehouse)
    full_scan_df = reconcile.match_staged(book.tables).pairs()
    assert_same_rows(pruned_df, collect_dicts(full_scan_df))
    assert (
        0
        < 5 * count_scanned_policies(count_scanned_rows(pruned_df))
        < count_scanned_policies(count_scanned_rows(full_scan_df))
    )
    assert (
        Tables(spark, input_dir, warehouse).warehouse.version
        == book.tables.warehouse.version
    )


def test_refresh_keeps_table_bucketed(book, given):
    book.current[POLICY_COUNT] = book.current.pop(7) | {"policy_id": POLICY_COUNT}
    given(policy_export=list(book.current.values()))
    refresh.refresh_policies(book.tables)
    version_after_refresh = book.tables.warehouse.version
    book.reopen()
    assert book.tables.warehouse.version == version_after_refresh
    assert book.look_up("H7") < 120
