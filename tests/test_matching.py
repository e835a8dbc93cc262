"""Tests for the matching and patching rules against hand-computed results. All policies are synthetic."""

from datetime import date

import pytest

from feedmend.feeds import FEEDS
from feedmend.operators.changes import (
    PATCHED_FIELDS,
    apply_patches,
    list_changes,
    patches_between,
    with_proposals,
)
from feedmend.plans import reconcile
from feedmend.sources.tables import Tables
from feedmend.storage.warehouse import Warehouse
from tests import samples
from tests.samples import (
    ACTIVE,
    DECEASED,
    DECLINED,
    FEED_NAMES,
    PENDING,
    REPLACED,
    TERMINATED,
    TODAY,
    WITHDRAWN,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_tables,
    collect_sorted_tuples,
    write_tables,
)

ON = samples.IN_FORCE_RAW_STATUSES
OFF = samples.TERMINATED_RAW_STATUSES
ALL = " ".join(FEED_NAMES)

# name: (policies as (number, key, status), staged rows as (number, key, raw status),
#        expected changes as {feeds: {policy index: (number, status)}})
SCENARIOS = {
    "new status": (
        [("N1", "K1", WITHDRAWN)],
        [("N1", "K1", ON)],
        {ALL: {0: ("N1", ACTIVE)}},
    ),
    "same status": ([("N1", "K1", ACTIVE)], [("N1", "K1", ON)], {}),
    "no status": ([("N1", "K1", None)], [("N1", None, ON)], {ALL: {0: ("N1", ACTIVE)}}),
    "placeholder": (
        [("unknown", "K1", ACTIVE)],
        [("N1", "K1", ON)],
        {ALL: {0: ("N1", ACTIVE)}},
    ),
    "other number": ([("N2", "K1", WITHDRAWN)], [("N1", "K1", ON)], {}),
    "no numbers": (
        [(None, "K1", WITHDRAWN), ("Unknown", "K2", None)],
        [("N1", "K1", ON), (None, "K2", ON)],
        {},
    ),
    "no keys": ([("Unknown", None, WITHDRAWN)], [("N1", None, ON)], {}),
    "replaced": ([("N1", "K1", REPLACED)], [("N1", "K1", ON)], {}),
    "replaced holder": (
        [("N1", "K2", REPLACED), ("Unknown", "K1", PENDING)],
        [("N1", "K1", ON)],
        {"Moorland": {1: ("N1", ACTIVE)}},
    ),
    "shared number": (
        [("N1", "K1", DECLINED), ("N1", "K2", WITHDRAWN)],
        [("N1", "K1", ON)],
        {
            "Alder Moorland": {0: ("N1", ACTIVE), 1: ("N1", ACTIVE)},
            "Hazel Upland": {0: ("N1", ACTIVE)},
        },
    ),
    "settled": (
        [("N1", "K1", ACTIVE), ("N1", "K2", ACTIVE)],
        [("N1", "K1", ON)],
        {"Hazel": {0: ("N1", ACTIVE)}},
    ),
    "conflict": ([("N1", "K1", DECLINED)], [("N1", "K1", ON), ("N1", "K1", OFF)], {}),
    "repeat by number": (
        [("N1", "K1", DECLINED)],
        [("N1", "K1", ON)] * 2,
        {ALL: {0: ("N1", ACTIVE)}},
    ),
    "repeat by identity": (
        [("Unknown", "K1", DECLINED)],
        [("N1", "K1", ON)] * 2,
        {"Upland": {0: ("N1", ACTIVE)}},
    ),
    "first number wins": (
        [("Unknown", "K1", DECLINED)],
        [("N1", "K1", ON), ("N2", "K1", OFF)],
        {ALL: {0: ("N1", ACTIVE)}},
    ),
    "deceased": (
        [("N1", "K1", DECEASED)],
        [("N1", "K1", OFF)],
        {"Alder Moorland": {0: ("N1", TERMINATED)}},
    ),
    "prefix": (
        [("N1", "K2", DECLINED)],
        [("MOON1", "K1", ON)],
        {"Moorland": {0: ("N1", ACTIVE)}},
    ),
    "prefix contradicts": (
        [("N1", "K2", DECLINED)],
        [("N1", "K1", ON), ("MOON1", "K1", OFF)],
        {"Alder Hazel Upland": {0: ("N1", ACTIVE)}},
    ),
}


@pytest.fixture(scope="module")
def scenario_changes(spark, tmp_path_factory):
    """Run all scenarios for all feeds in one batch, isolated by a suffix on policy numbers and identity keys."""
    scenario_refs, policies, staged_rows = [], [], []
    for feed in FEED_NAMES:
        feed_rows = []
        for name, (policy_specs, row_specs, _) in SCENARIOS.items():

            def add_suffix(text, suffix=f"/{feed}/{name}"):
                return (
                    text if text is None or text.lower() == "unknown" else text + suffix
                )

            for policy_index, (number, key, status) in enumerate(policy_specs):
                policies.append(
                    samples.policy(
                        len(scenario_refs),
                        feed,
                        add_suffix(number),
                        add_suffix(key),
                        status,
                    )
                )
                scenario_refs.append((name, feed, policy_index))
            feed_rows += [
                (add_suffix(number), add_suffix(key), raw_statuses[feed])
                for number, key, raw_statuses in row_specs
            ]
        staged_rows += samples.make_staged_rows(feed, feed_rows)
    input_dir = write_tables(
        tmp_path_factory.mktemp("scenarios"),
        **samples.make_crm_tables(policies),
        staged_rows=staged_rows,
    )

    changes_by_scenario = {}
    for change in list_changes(
        with_proposals(reconcile.match_staged(Tables(spark, input_dir)))
    ).collect():
        name, feed, policy_index = scenario_refs[change.policy_id]
        changes_by_scenario.setdefault((name, feed), {})[policy_index] = (
            change.policy_number.split("/")[0],
            change.status,
        )
    return changes_by_scenario


@pytest.mark.parametrize("feed", FEED_NAMES)
@pytest.mark.parametrize("name", SCENARIOS)
def test_scenario_produces_expected_changes(scenario_changes, name, feed):
    expected = next(
        (changes for feeds, changes in SCENARIOS[name][2].items() if feed in feeds), {}
    )
    assert scenario_changes.get((name, feed), {}) == expected


def test_policy_number_shared_across_carriers_is_ambiguous(spark, given):
    policies = [
        samples.policy(i, feed, "N1", "K2", DECLINED)
        for i, feed in enumerate(["Hazel", "Other"])
    ]
    input_dir = given(
        **samples.make_crm_tables(policies),
        staged_rows=samples.make_staged_rows("Hazel", [("N1", "K1", ON["Hazel"])]),
    )
    assert reconcile.reconcile_ambiguous(spark, input_dir).isEmpty()


def test_patches_apply_tenure_rule_skip_pending_status_and_set_one_date(spark, given):
    early_date = date(2023, 1, 1)
    late_date = date(2023, 6, 1)
    policy_specs = [
        (ACTIVE, 89.0),
        (ACTIVE, 90.0),
        (ACTIVE, None),
        (ACTIVE, 1.0),
        (PENDING, 1.0),
        (PENDING, 1.0),
    ]
    policies = [
        samples.policy(i, "Alder", f"N{i}", None, status, days_in_force=days)
        for i, (status, days) in enumerate(policy_specs)
    ]
    policies.append(samples.policy(6, "Alder", "Unknown", "K", PENDING))
    feed_rows = [
        ("N0", None, "Lapsed", None, late_date),
        ("N1", None, "Lapsed", None, late_date),
        ("N1", None, "Lapsed", None, early_date),
        ("N2", None, "Death"),
        ("N3", None, "Underwriting"),
        ("N4", None, "Decline", early_date, late_date),
        ("N5", None, "Approved", early_date, late_date),
        ("N6", "K", "Underwriting"),
    ]
    patches_df = reconcile.status_patches(
        spark,
        given(
            **samples.make_crm_tables(policies),
            staged_rows=samples.make_staged_rows("Alder", feed_rows),
        ),
    )
    assert collect_sorted_tuples(patches_df, *PATCHED_FIELDS) == [
        ("N0", WITHDRAWN, None, TODAY, None, True),
        ("N1", TERMINATED, None, None, early_date, True),
        ("N2", DECEASED, None, None, TODAY, True),
        ("N4", DECLINED, None, None, None, True),
        ("N5", ACTIVE, early_date, None, None, True),
        ("N6", None, None, None, None, True),
    ]


def test_unmapped_statuses_are_rejected_without_blocking_valid_matches(
    spark, given, warehouse
):
    policies = [samples.policy(i, "Alder", "N1", None, PENDING) for i in (7, 8)]
    staged_rows = samples.make_staged_rows(
        "Alder", [("N1", None, "Grace"), ("N1", None, "Active"), ("N9", None, "Grace")]
    )
    changes_df = reconcile.reconcile_two_tier(
        spark,
        given(**samples.make_crm_tables(policies), staged_rows=staged_rows),
        warehouse,
    )

    assert collect_sorted_tuples(changes_df, "policy_id", "status") == [
        (7, ACTIVE),
        (8, ACTIVE),
    ]
    assert collect_sorted_tuples(
        Warehouse(spark, warehouse).read("rejected_matches")
    ) == [("Alder", 1, "N1", "Grace", "exact", 2, 7)]


def test_applying_patches_publishes_new_version_and_is_idempotent(
    spark, tangled_dir, warehouse
):
    policies_df = Tables(spark, tangled_dir).read("policies")
    Warehouse(spark, warehouse).publish("policies", policies_df)
    reconcile.apply_status_patches(spark, tangled_dir, warehouse)

    published_df = Warehouse(spark, warehouse).read("policies")
    patches_df = reconcile.status_patches(spark, tangled_dir)
    assert published_df.columns == policies_df.columns
    assert_same_rows(
        apply_patches(policies_df, patches_df), collect_dicts(published_df)
    )
    assert_same_rows(
        apply_patches(published_df, patches_df), collect_dicts(published_df)
    )
    assert_same_rows(
        apply_patches(policies_df, patches_between(policies_df, published_df)),
        collect_dicts(published_df),
    )
    assert_same_rows(
        Warehouse(spark, warehouse, version=1).read("policies"),
        collect_dicts(policies_df),
    )


def test_latest_patch_takes_precedence(spark, given):
    policies_df = Tables(
        spark, given(policies=[samples.policy(1, "Alder", "N1", None, PENDING)])
    ).read("policies")
    patches_df = policies_df.selectExpr(
        "* EXCEPT (status)", "posexplode(array('Declined', 'Active')) AS (turn, status)"
    )
    assert collect_sorted_tuples(
        apply_patches(policies_df, patches_df, order_by="turn"), "policy_id", "status"
    ) == [(1, ACTIVE)]


def test_change_log_can_revert_patches_and_is_appended_once_per_run(
    spark, tangled_dir, warehouse
):
    change_log = collect_dicts(
        reconcile.policy_change_log(spark, tangled_dir, warehouse)
    )
    restored_policies = {
        row["policy_id"]: row
        for row in collect_dicts(reconcile.apply_status_patches(spark, tangled_dir))
    }
    for entry in change_log:
        restored_policies[entry["policy_id"]][entry["field"]] = entry["old_value"]
    for policy in read_tables(tangled_dir)["policies"]:
        assert all(
            str(restored_policies[policy["policy_id"]][f]).lower()
            == str(policy[f]).lower()
            for f in PATCHED_FIELDS
        )

    reconcile.policy_change_log(spark, tangled_dir, warehouse)
    reconcile.policy_change_log(spark, tangled_dir, warehouse, run_id="second")
    run_counts_df = (
        Warehouse(spark, warehouse).read("policy_change_log").groupBy("run_id").count()
    )
    (default_run_id, default_run_count), named_run = collect_sorted_tuples(
        run_counts_df
    )
    assert default_run_id.startswith("2024-02-01-") and (
        default_run_count,
        named_run,
    ) == (len(change_log), ("second", len(change_log)))


def test_run_counts_include_feeds_without_data(spark, given):
    assert collect_sorted_tuples(reconcile.reconcile_run_counts(spark, given())) == [
        (feed.name, 0, 0, 0, 0, 0) for feed in FEEDS
    ]
