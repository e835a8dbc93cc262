"""Tests for daily jobs that share a warehouse: CRM patch exports, CRM refreshes, review cases and reruns."""

import json
import re
from datetime import date

import pytest

from feedmend.operators.changes import PATCHED_FIELDS
from feedmend.plans import cases, outbox, reconcile, refresh, staging, update
from feedmend.sources.tables import Tables
from feedmend.storage.files import Folder
from feedmend.storage.scratch import Scratch
from feedmend.storage.warehouse import Warehouse
from tests import brute_force, samples
from tests.samples import ACTIVE, DECLINED, PENDING, REPLACED, TODAY
from tests.support import (
    assert_same_rows,
    read_tables,
    count_shuffled_rows,
    override_spark_conf,
    collect_sorted_tuples,
)
from tests.test_fixpoint import make_cascading_tables

NEXT_WEEK = date(2024, 2, 8)


def run_with_commit_failure(path: str, job, monkeypatch) -> None:
    """Run the job and simulate an interruption when it commits the given file."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder, name, text):
        if json.dumps(path) in text:
            raise KeyboardInterrupt("simulated stop")
        original_publish(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        job()


def alder_file(day: date, *policy_numbers: str) -> dict[str, list[dict]]:
    lines = [
        samples.alder_line(policy=number, status_reason="Active")
        for number in policy_numbers
    ]
    return samples.archive({samples.delivery_path("Alder", day): lines})


def test_patches_are_exported_exactly_once_across_restart_and_rerun(
    spark, tangled_dir, warehouse, monkeypatch
):
    data, expected = read_tables(tangled_dir), []
    backlog = brute_force.backlog(data)
    policies = brute_force.get_policies_with_feed(data)
    for file_no, file in enumerate(backlog, start=1):
        policies, _, _ = brute_force.run_to_fixpoint(
            data, brute_force.stage_file(data, file), policies, log=(log := [])
        )
        for pass_no, policy_id, patch in log:
            patch_key = {
                "file_no": file_no,
                "round_no": pass_no,
                "policy_id": policy_id,
            }
            expected.append(file | patch_key | dict.fromkeys(PATCHED_FIELDS) | patch)
    assert any(patch["round_no"] > 1 for patch in expected)

    run_with_commit_failure(
        backlog[5]["file_path"],
        lambda: update.export_run_patches(spark, tangled_dir, warehouse),
        monkeypatch,
    )
    assert_same_rows(update.export_run_patches(spark, tangled_dir, warehouse), expected)
    assert update.export_run_patches(spark, tangled_dir, warehouse).isEmpty()
    assert_same_rows(Warehouse(spark, warehouse).read(outbox.EXPORTS), expected)


def test_patches_from_other_jobs_are_exported_first_in_separate_batch(
    spark, given, warehouse
):
    policies = [samples.policy(i, "Alder", f"N{i}", None, PENDING) for i in (1, 2)]
    staged_rows = samples.make_staged_rows("Alder", [("N1", None, "Active")])
    folder = given(
        **samples.make_crm_tables(policies),
        **alder_file(TODAY, "N2"),
        staged_rows=staged_rows,
    )
    reconcile.apply_status_patches(spark, folder, warehouse)
    patches_df = update.export_run_patches(spark, folder, warehouse)
    columns = ("file_path", "file_no", "policy_id")
    store = Warehouse(spark, warehouse)
    exports = [
        collect_sorted_tuples(store.read(outbox.EXPORTS, [partition]), *columns)
        for partition in store.parts(outbox.EXPORTS)
    ]
    assert exports == [
        [("staged_rows", 1, 1)],
        [(samples.delivery_path("Alder", TODAY), 1, 2)],
    ]
    assert collect_sorted_tuples(patches_df, *columns) == exports[1]


def reference_cases(data):
    case_text = " ".join(
        value
        for case in data["review_cases"]
        for value in case.values()
        if isinstance(value, str)
    )
    case_tokens, policies = set(
        re.findall("[a-z0-9-]+", case_text.encode().lower().decode())
    ), brute_force.get_policies_with_feed(data)

    def policy_number_exists(number, candidates):
        variants = (
            {number.lower(), number.removeprefix("MOO").lower()} if number else set()
        )
        return not variants.isdisjoint(
            p["policy_number"].lower()
            for p in candidates
            if p["policy_number"] is not None
        )

    def open_cases(source, rows):
        case_tokens.update(
            row["policy_number"].lower() for row in rows if row["policy_number"]
        )
        return [row | {"source": source} for row in rows]

    for file in brute_force.backlog(data):
        feed, rows = file["feed"], brute_force.stage_file(data, file)
        if feed == "Moorland":
            feed_policies = [
                p for p in policies if p["feed"] == feed and p["status"] != REPLACED
            ]
            feed_policies = [
                policy
                for policy in feed_policies
                if brute_force.is_real_number(policy["policy_number"])
            ]
            incomplete_rows = [row for row in rows if not row["is_staged"]]
            yield from open_cases(
                "incomplete",
                [
                    row
                    for row in incomplete_rows
                    if not policy_number_exists(row["policy_number"], feed_policies)
                ],
            )
        policies, _, _ = brute_force.run_to_fixpoint(data, rows, policies)
        staged_rows = [row for row in rows if row["is_staged"]]
        matched_numbers = {
            row["policy_number"]
            for row, _, _ in brute_force.find_matches(feed, staged_rows, policies)
        }
        unmatched_rows = [
            row for row in rows if row["policy_number"] not in matched_numbers
        ]
        if feed == "Alder":
            records = {
                record.pop("line_no"): record
                for record in brute_force.records(data, file)
            }
            yield from open_cases(
                "alder",
                [
                    r
                    for r in unmatched_rows
                    if [*records.values()].count(records[r["line_no"]]) == 1
                ],
            )
        elif feed == "Moorland":
            valid_rows = [
                row
                for row in unmatched_rows
                if brute_force.is_real_number(row["policy_number"])
            ]
            missing_policy_rows = [
                row
                for row in valid_rows
                if not policy_number_exists(row["policy_number"], policies)
            ]
            yield from open_cases(
                "moorland",
                [
                    row
                    for row in missing_policy_rows
                    if row["policy_number"].lower() not in case_tokens
                ],
            )


def test_cases_are_opened_per_file_across_restart(
    spark, data_dir, warehouse, monkeypatch
):
    data = read_tables(data_dir)
    backlog = brute_force.backlog(data)
    expected = list(reference_cases(data))
    last_moorland_path = [file for file in backlog if file["feed"] == "Moorland"][-1][
        "file_path"
    ]

    run_with_commit_failure(
        last_moorland_path,
        lambda: cases.update_and_open_cases(spark, data_dir, warehouse),
        monkeypatch,
    )
    cases_df = cases.update_and_open_cases(spark, data_dir, warehouse)
    assert_same_rows(
        cases_df.select("file_path", "line_no", "source", "policy_number"), expected
    )
    assert cases_df.filter("(source = 'alder') != (details IS NULL)").isEmpty()
    assert cases.update_and_open_cases(spark, data_dir, warehouse).isEmpty()

    store = Warehouse(spark, warehouse)
    assert_same_rows(store.read("policies"), brute_force.replay_files(data, backlog)[0])
    assert store.read("review_cases").count() == len(data["review_cases"]) + len(
        expected
    )


def test_cases_are_deduplicated_by_number_and_skip_placeholders_on_unmatched_policies(
    spark, given
):
    party = samples.moorland_party("p", LastName="SAMPLE", BirthDate="1950-03-07")
    lines = [
        party,
        *(
            samples.moorland_policy("p", PolNumber=n, EffDate="2021-02-01")
            for n in ("MOOUNKNOWN", "M1")
        ),
    ]
    first_path, second_path = (
        samples.delivery_path("Moorland", day) for day in (TODAY, NEXT_WEEK)
    )
    crm_tables = samples.make_crm_tables(
        [samples.policy(1, "Other", "Unknown", None, None)]
    )
    cases_df = cases.update_and_open_cases(
        spark,
        given(**crm_tables, **samples.archive({first_path: lines, second_path: lines})),
    )
    assert collect_sorted_tuples(cases_df, "file_path", "policy_number") == [
        (first_path, "M1")
    ]


def test_refresh_performs_idempotent_three_way_merge(spark, data_dir, warehouse):
    data = read_tables(data_dir)
    updated_policies, ledger = brute_force.replay_files(data, brute_force.backlog(data))
    base_by_id, local_by_id = (
        {policy["policy_id"]: policy for policy in table}
        for table in (data["policies"], updated_policies)
    )
    merged = []
    for remote in data["policy_export"]:
        base, local = base_by_id.get(remote["policy_id"]), local_by_id.get(
            remote["policy_id"]
        )
        changed_fields = [
            field for field in PATCHED_FIELDS if base and local[field] != base[field]
        ]
        local_overrides = {
            field: local[field]
            for field in changed_fields
            if remote[field] == base[field] and remote["status"] != REPLACED
        }
        conflict_count = sum(
            remote[field] not in (base[field], local[field]) for field in changed_fields
        )
        merged.append(
            remote
            | local_overrides
            | {"is_new": base is None, "conflicts": conflict_count}
        )
    merged = brute_force.get_policies_with_feed(data | {"policies": merged})
    expected, passes, limit_reached = brute_force.run_to_fixpoint(
        data, data["next_staged_rows"], merged, today=NEXT_WEEK
    )

    assert_same_rows(
        refresh.refresh_policies_from_export(spark, data_dir, warehouse), expected
    )
    store = Warehouse(spark, warehouse)
    assert store.state["reconciliation"] == {
        "passes": passes,
        "limit_reached": limit_reached,
    }
    assert_same_rows(store.read("ledger"), ledger)
    assert_same_rows(
        refresh.refresh_policies_from_export(spark, data_dir, warehouse), expected
    )
    assert Warehouse(spark, warehouse).version == store.version


def test_new_policies_match_and_crm_edits_override_pending_patches_after_refresh(
    spark, given, warehouse
):
    policies = [
        samples.policy(i, "Alder", f"N{i}", None, PENDING) for i in (1, 2, 3, 4)
    ]
    export = [
        policies[0],
        policies[1] | {"status": DECLINED},
        policies[2] | {"status": REPLACED},
        policies[3] | {"policy_id": 5},
    ]
    folder = given(
        **samples.make_crm_tables(policies),
        **alder_file(TODAY, "N1", "N2", "N3", "N4"),
        policy_export=export,
    )
    update.update_alder_policies(spark, folder, warehouse)
    refresh.refresh_policies(Tables(spark, folder, warehouse))

    given(**alder_file(NEXT_WEEK, "N4"))
    patches_df = update.export_run_patches(spark, folder, warehouse, today=NEXT_WEEK)
    store = Warehouse(spark, warehouse)
    columns = ("file_no", "policy_id", "status", "approval_date")
    first_partition, _ = store.parts(outbox.EXPORTS)
    assert collect_sorted_tuples(
        store.read(outbox.EXPORTS, [first_partition]), *columns
    ) == [(1, 1, ACTIVE, TODAY), (1, 2, None, TODAY)]
    assert collect_sorted_tuples(patches_df, *columns) == [(1, 5, ACTIVE, NEXT_WEEK)]
    assert Warehouse(spark, warehouse).read("ledger").count() == 2


def test_update_preserves_staged_rows_of_other_feeds(spark, given, warehouse):
    staged_rows = [
        row
        for feed in samples.FEED_NAMES
        for row in samples.make_staged_rows(feed, [("OLD", None, None)])
    ]
    folder = given(
        **samples.make_crm_tables([]),
        **alder_file(TODAY, "N1", "N2"),
        staged_rows=staged_rows,
    )
    update.update_alder_policies(spark, folder, warehouse)
    expected_counts = [("Alder", 2), ("Hazel", 1), ("Moorland", 1), ("Upland", 1)]
    assert (
        collect_sorted_tuples(
            reconcile.reconcile_run_counts(spark, folder, warehouse), "feed", "staged"
        )
        == expected_counts
    )
    assert (
        collect_sorted_tuples(
            staging.replace_staged_rows(spark, folder, warehouse)
            .groupBy("feed")
            .count()
        )
        == expected_counts
    )


def test_patches_are_applied_once_until_staged_rows_change(spark, given, warehouse):
    folder = given(**make_cascading_tables(4))
    for _ in range(2):
        patched_df = reconcile.apply_status_patches(spark, folder, warehouse)
        assert collect_sorted_tuples(patched_df, "policy_id", "policy_number") == [
            (0, "N1"),
            (1, "N1"),
            (2, "N2"),
            (3, "N3"),
        ]
    given(staged_rows=samples.make_staged_rows("Alder", [("A1", None, "Active")]))
    assert (1, "N2") in collect_sorted_tuples(
        reconcile.apply_status_patches(spark, folder, warehouse),
        "policy_id",
        "policy_number",
    )


def test_same_day_change_logs_are_stored_in_separate_partitions(
    spark, given, warehouse
):
    policies = [
        samples.policy(1, "Alder", "A1", None, PENDING),
        samples.policy(2, "Upland", "U2", None, PENDING),
    ]
    folder = given(
        **samples.make_crm_tables(policies),
        staged_rows=samples.make_staged_rows("Alder", [("A1", None, "Decline")]),
    )
    assert set(
        collect_sorted_tuples(
            reconcile.policy_change_log(spark, folder, warehouse), "policy_id"
        )
    ) == {(1,)}
    given(staged_rows=samples.make_staged_rows("Upland", [("U2", None, "D")]))
    for _ in range(2):
        assert set(
            collect_sorted_tuples(
                reconcile.policy_change_log(spark, folder, warehouse), "policy_id"
            )
        ) == {(1,), (2,)}
    assert len(Warehouse(spark, warehouse).parts("policy_change_log")) == 2


@pytest.mark.parametrize(
    "job",
    [
        cases.match_incomplete_policies,
        cases.open_incomplete_review_cases,
        cases.open_moorland_review_cases,
    ],
)
def test_case_jobs_process_each_file_once_regardless_of_update_cursor(
    spark, given, warehouse, job
):
    first_path, second_path = (
        samples.delivery_path("Moorland", day) for day in (TODAY, NEXT_WEEK)
    )
    folder = given(
        **samples.make_crm_tables([]),
        **samples.archive({first_path: [samples.moorland_policy(PolNumber="M1")]}),
    )
    with Warehouse(spark, warehouse).transaction() as transaction:
        transaction.state["cursors"] = {"Moorland": first_path}
    assert collect_sorted_tuples(job(spark, folder, warehouse), "file_path") == [
        (first_path,)
    ]
    assert job(spark, folder, warehouse).isEmpty()
    given(**samples.archive({second_path: [samples.moorland_policy(PolNumber="M2")]}))
    assert collect_sorted_tuples(job(spark, folder, warehouse), "file_path") == [
        (second_path,)
    ]


def test_full_records_are_shuffled_only_for_case_candidates(spark, given, monkeypatch):
    policies = [samples.policy(i, "Alder", f"N{i}", None, ACTIVE) for i in range(300)]
    folder = given(
        **samples.make_crm_tables(policies),
        **alder_file(TODAY, *(f"N{i}" for i in range(301))),
    )
    original_keep = Scratch.keep
    shuffled_row_counts = []

    def measure_shuffle(scratch, df, *args):
        if "description" in df.columns:
            shuffled_row_counts.append(count_shuffled_rows(df, "insured_last"))
        return original_keep(scratch, df, *args)

    monkeypatch.setattr(Scratch, "keep", measure_shuffle)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_tuples(
            cases.update_and_open_cases(spark, folder), "policy_number"
        ) == [("N300",)]
    assert 0 < sum(shuffled_row_counts) < 10
