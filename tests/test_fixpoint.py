"""Compare fixpoint reconciliation of the staging table with a pure Python reference that runs every pass."""

import pytest

from feedmend.operators import fixpoint
from feedmend.operators.fixpoint import MAX_PASSES, settle
from feedmend.plans import reconcile
from feedmend.sources.tables import Tables
from feedmend.storage.scratch import Scratch
from feedmend.storage.warehouse import Warehouse
from tests import brute_force, samples
from tests.support import assert_same_rows, collect_dicts, read_tables, write_tables


def test_fixpoint_matches_brute_force(spark, data_dir, warehouse):
    data = read_tables(data_dir)
    expected, passes, limit_reached = brute_force.run_to_fixpoint(
        data, data["staged_rows"], brute_force.get_policies_with_feed(data)
    )

    assert_same_rows(
        reconcile.reconcile_to_fixpoint(spark, data_dir, warehouse), expected
    )
    store = Warehouse(spark, warehouse)
    assert_same_rows(store.read("policies"), expected)
    assert store.state["reconciliation"] == {
        "passes": passes,
        "limit_reached": limit_reached,
    }


def make_cascading_tables(length: int) -> dict[str, list[dict]]:
    """Build synthetic tables where each pass renumbers one policy, making the next policy's number ambiguous."""
    feeds = ["Hazel", "Upland"]
    policies = [
        samples.policy(i, feeds[i % 2], f"N{i}" if i else "Unknown", f"K{i}", None)
        for i in range(length)
    ]
    rows = []
    for offset, feed in enumerate(feeds):
        policy_ids = range(offset, length, 2)
        renumbered_rows = [
            (f"N{i + 1}", f"K{i}", samples.IN_FORCE_RAW_STATUSES[feed])
            for i in policy_ids
        ]
        rows += samples.make_staged_rows(
            feed, renumbered_rows + [(f"N{i}", None, "unmapped") for i in policy_ids]
        )
    return samples.make_crm_tables(policies) | {"staged_rows": rows}


@pytest.mark.parametrize(
    ("length", "max_passes", "outcome"),
    [
        (3, 1, (1, True)),
        (3, 2, (2, True)),
        (3, 3, (3, True)),
        (3, 4, (4, False)),
        (12, MAX_PASSES, (10, True)),
    ],
)
def test_stops_at_max_passes_and_rematches_to_count_exceptions(
    spark, given, length, max_passes, outcome
):
    tables = Tables(spark, given(**make_cascading_tables(length)))
    data = read_tables(tables.folder)
    expected, _, _ = brute_force.run_to_fixpoint(
        data, data["staged_rows"], brute_force.get_policies_with_feed(data), max_passes
    )

    with Scratch(spark) as scratch:
        staged_df = scratch.keep(reconcile.prepare_staged_rows(tables))
        policies_df = reconcile.policies_with_feed(tables)
        result = settle(
            staged_df, policies_df, samples.TODAY, scratch, max_passes=max_passes
        )
        assert_same_rows(result.policies, expected)
    assert (result.passes, result.limit_reached) == outcome
    assert result.exceptions == len(
        brute_force.exceptions(data, data["staged_rows"], expected)
    )


def test_exception_report_includes_feed_specific_source_rows(
    spark, data_dir, warehouse
):
    data = read_tables(data_dir)
    rows = sorted(data["staged_rows"], key=lambda row: row["line_no"])
    reconciled_policies, _, _ = brute_force.run_to_fixpoint(
        data, rows, brute_force.get_policies_with_feed(data)
    )
    expected = []
    for change in brute_force.exceptions(data, rows, reconciled_policies):
        source_rows = [
            r
            for r in rows
            if (r["feed"], r["policy_number"])
            == (change["feed"], change["feed_number"])
        ]
        reported_rows = {"Moorland": source_rows[-1:], "Upland": [{}]}.get(
            change["feed"], source_rows
        )
        expected += [
            change | {c: row.get(c) for c in ("line_no", "raw_status", "identity_key")}
            for row in reported_rows
        ]

    report_df = reconcile.exception_report(spark, data_dir, warehouse)
    store = Warehouse(spark, warehouse)
    assert expected
    assert_same_rows(report_df, expected)
    assert_same_rows(store.read("exception_reports"), collect_dicts(report_df))
    assert set(store.parts("exception_reports")) == {row["feed"] for row in expected}


def test_incremental_pass_scan_size_is_independent_of_table_size(
    spark, tmp_path, scanned, monkeypatch
):
    original_sweep = fixpoint._sweep
    pass_offsets = []
    incremental_row_counts = []
    monkeypatch.setattr(
        fixpoint,
        "_sweep",
        lambda *args: pass_offsets.append(len(scanned)) or original_sweep(*args),
    )
    for size in (10, 2_000):
        data = make_cascading_tables(3)
        data["policies"] += [
            samples.policy(100 + i, "Alder", f"A{i}", f"AK{i}", samples.ACTIVE)
            for i in range(size)
        ]
        data["staged_rows"] += samples.make_staged_rows(
            "Alder", [(f"A{i}", f"AK{i}", "Active") for i in range(size)]
        )
        tables = Tables(spark, write_tables(tmp_path / str(size), **data))
        with Scratch(spark) as scratch:
            staged_df = scratch.keep(reconcile.prepare_staged_rows(tables))
            pass_offsets.clear()
            result = settle(
                staged_df, reconcile.policies_with_feed(tables), samples.TODAY, scratch
            )
        assert (result.passes, result.altered, len(pass_offsets)) == (4, 3, 4)
        incremental_row_counts.append(
            sum(scans.total() for scans in scanned[pass_offsets[1] :])
        )
    assert incremental_row_counts[0] == incremental_row_counts[1] < 500
