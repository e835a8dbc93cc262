"""Test the daily update end to end, from raw feed lines to policy versions, cursors and reports."""

from datetime import date, timedelta

import pytest

from feedmend.feeds import ALDER, FEEDS, HAZEL, MOORLAND, UPLAND
from feedmend.operators import fixpoint
from feedmend.plans import files, update
from feedmend.plans.inbox import Inbox
from feedmend.plans.policy_book import PolicyUpdater
from feedmend.sources.tables import Tables
from feedmend.storage.files import Folder
from feedmend.storage.warehouse import Warehouse
from tests import brute_force, samples
from tests.samples import ACTIVE, PENDING, TERMINATED, TODAY
from tests.support import (
    assert_same_rows,
    read_tables,
    collect_sorted_tuples,
    write_tables,
)

SINGLE_FEED_JOBS = {
    "Alder": update.update_alder_policies,
    "Hazel": update.update_hazel_policies,
    "Moorland": update.update_moorland_policies,
    "Upland": update.update_upland_policies,
}


def get_feed_backlog(data, *feeds):
    return [file for file in brute_force.backlog(data) if file["feed"] in feeds]


@pytest.mark.parametrize("feed", SINGLE_FEED_JOBS)
def test_single_feed_update_matches_brute_force(spark, tangled_dir, feed):
    data = read_tables(tangled_dir)
    expected_policies, _ = brute_force.replay_files(data, get_feed_backlog(data, feed))
    assert_same_rows(
        SINGLE_FEED_JOBS[feed](spark, tangled_dir),
        [p for p in expected_policies if p["feed"] == feed],
    )


def test_update_with_many_buckets_matches_brute_force(
    spark, tangled_dir, warehouse, small_buckets
):
    data = read_tables(tangled_dir)
    expected_policies, expected_ledger = brute_force.replay_files(
        data, get_feed_backlog(data, "Hazel", "Moorland")
    )
    assert_same_rows(
        update.update_all_feeds(spark, tangled_dir, warehouse, feeds=(HAZEL, MOORLAND)),
        expected_ledger,
    )
    assert_same_rows(Warehouse(spark, warehouse).read("policies"), expected_policies)


def hazel_file(day_offset: int, *records: tuple[str, int, str]) -> dict[str, list[str]]:
    """Build a Hazel feed file from ``(policy number, ZIP code, termination date)`` records."""
    lines = [
        f'{number},"SAMPLE, PAT",3/7/1950,{zip_code},PDP,2/1/2021,{end_date}'
        for number, zip_code, end_date in records
    ]
    return {
        samples.delivery_path("Hazel", TODAY + timedelta(day_offset)): [
            samples.HAZEL_HEADER,
            *lines,
        ]
    }


def hazel_policy(zip_code: int, number: str) -> dict:
    return samples.policy(
        zip_code,
        "Hazel",
        number,
        f"Sample_1950_3_7_{zip_code}_Hazel_2021_2_1_Rx (Part D)",
        PENDING,
    )


def test_update_scans_only_buckets_the_file_can_match(
    spark, given, warehouse, small_buckets, scanned
):
    policies = [
        hazel_policy(1, "Unknown"),
        *(hazel_policy(i, f"H{i}") for i in range(2, 1_001)),
    ]
    input_dir = given(
        **samples.make_crm_tables(policies),
        **samples.archive(hazel_file(0, ("NEW", 1, "12/31/9999"))),
    )
    update.update_hazel_policies(spark, input_dir, warehouse)
    scanned.clear()

    # The first policy is now bucketed by its policy number instead of its identity key.
    given(
        **samples.archive(
            hazel_file(1, ("NEW", 7, "6/30/2023"), ("H2", 2, "12/31/9999"))
        )
    )
    updated_df = update.update_hazel_policies(spark, input_dir, warehouse).filter(
        f"status != '{PENDING}'"
    )
    assert collect_sorted_tuples(
        updated_df, "policy_id", "policy_number", "status"
    ) == [(1, "NEW", TERMINATED), (2, "H2", ACTIVE)]
    scanned_buckets = [
        path
        for scans in scanned
        for path in scans
        if "/bucket=" in path and "/part=" not in path
    ]
    assert 0 < len(scanned_buckets) <= 4
    assert sum(scans.total() for scans in scanned) < len(policies) / 3


def test_bucket_layout_is_updated_when_carriers_change(
    spark, given, tmp_path, warehouse, small_buckets
):
    new_carrier_policy = hazel_policy(1, "Unknown") | {"carrier_id": 99}
    policies = [new_carrier_policy, *(hazel_policy(i, f"H{i}") for i in range(2, 200))]
    input_dir = given(
        **samples.make_crm_tables(policies), **samples.archive(hazel_file(0))
    )
    update.update_hazel_policies(spark, input_dir, warehouse)
    given(carriers=[{"carrier_id": 99, "parent_id": samples.ISSUERS["Hazel"] - 1}])
    given(**samples.archive(hazel_file(1, ("NEW", 1, "12/31/9999"))))
    assert (1, "NEW") in collect_sorted_tuples(
        update.update_hazel_policies(spark, input_dir, warehouse),
        "policy_id",
        "policy_number",
    )


def test_job_count_does_not_grow_with_file_count(spark, tmp_path, scanned):
    job_counts = []
    for file_count in (2, 30):
        lines = {}
        for day in range(1, file_count + 1):
            # Each file backfills a different policy number and toggles the status of a shared policy.
            lines |= hazel_file(
                day,
                (f"H{day}", day, "12/31/9999"),
                ("ALL", 99, ["12/31/9999", "6/30/2023"][day % 2]),
            )
        policies = [
            hazel_policy(99, "ALL"),
            *(hazel_policy(day, "Unknown") for day in range(1, file_count + 1)),
        ]
        scanned.clear()
        input_dir = write_tables(
            tmp_path / str(file_count),
            **samples.make_crm_tables(policies),
            **samples.archive(lines),
        )
        assert (
            collect_sorted_tuples(
                update.update_all_feeds(spark, input_dir), "altered", "numbered"
            )
            == [(2, 1)] * file_count
        )
        job_counts.append(len(scanned))
    assert job_counts[0] == job_counts[1]


def test_sweep_lookahead_shrinks_while_each_file_relinks_the_same_component(
    spark, given, monkeypatch
):
    lines = {}
    for day in range(1, 25):
        # The placeholder "TBD" links all files into one connected component. The first four each backfill
        # a policy number, and every file toggles the status of the policy that has the placeholder.
        lines |= hazel_file(
            day,
            (f"H{day}", day, "12/31/9999"),
            ("TBD", day, ["12/31/9999", "6/30/2023"][day % 2]),
        )
    policies = [
        hazel_policy(99, "TBD"),
        *(hazel_policy(day, "Unknown") for day in range(1, 5)),
    ]
    input_dir = given(**samples.make_crm_tables(policies), **samples.archive(lines))
    original_sweep = fixpoint._sweep
    files_per_sweep = []

    def record_file_count(df, *args):
        files_per_sweep.append(df.count() // 2)
        return original_sweep(df, *args)

    monkeypatch.setattr(fixpoint, "_sweep", record_file_count)
    data = read_tables(input_dir)
    assert_same_rows(
        update.update_all_feeds(spark, input_dir),
        brute_force.replay_files(data, brute_force.backlog(data))[1],
    )
    assert files_per_sweep == [24, 24, 12, 6, 5, 16]


def test_update_all_feeds_matches_brute_force_and_is_idempotent(
    spark, data_dir, warehouse
):
    data = read_tables(data_dir)
    backlog = brute_force.backlog(data)
    expected_policies, expected_ledger = brute_force.replay_files(data, backlog)
    latest_file_by_feed = {file["feed"]: file for file in backlog}

    assert_same_rows(
        update.update_all_feeds(spark, data_dir, warehouse), expected_ledger
    )
    store = Warehouse(spark, warehouse)
    assert_same_rows(store.read("policies"), expected_policies)
    assert_same_rows(store.read("ledger"), expected_ledger)
    expected_staged = [
        row
        for file in latest_file_by_feed.values()
        for row in brute_force.stage_file(data, file)
        if row["is_staged"]
    ]
    assert_same_rows(store.read("staged_rows"), expected_staged)
    assert store.state["cursors"] == {
        feed: file["file_path"] for feed, file in latest_file_by_feed.items()
    }
    reported_paths = {
        path
        for feed in FEEDS
        for path in store.parts(f"{feed.name.lower()}_exceptions")
    }
    assert reported_paths == {
        row["file_path"] for row in expected_ledger if row["exceptions"]
    }

    assert_same_rows(
        update.update_all_feeds(spark, data_dir, warehouse), expected_ledger
    )
    assert Warehouse(spark, warehouse).version == store.version
    assert (
        collect_sorted_tuples(
            files.feed_backlog_status(spark, data_dir, warehouse), "backlog"
        )
        == [(0,)] * 4
    )


def test_update_resumes_after_failed_commit_with_same_result(
    spark, tangled_dir, warehouse, monkeypatch
):
    data = read_tables(tangled_dir)
    backlog = get_feed_backlog(data, "Hazel")
    expected_policies, expected_ledger = brute_force.replay_files(data, backlog)
    original_publish = Folder.publish_text

    def fail_on_second_file(folder, name, text):
        if backlog[1]["file_path"] in text:
            raise OSError("simulated outage")
        original_publish(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(Folder, "publish_text", fail_on_second_file)
        update.update_hazel_policies(spark, tangled_dir, warehouse)
    store_after_failure = Warehouse(spark, warehouse)
    assert store_after_failure.state["cursors"] == {"Hazel": backlog[0]["file_path"]}
    assert_same_rows(
        store_after_failure.read("policies"),
        brute_force.replay_files(data, backlog[:1])[0],
    )

    monkeypatch.setattr(Inbox, "files_per_batch", 1)
    assert_same_rows(
        update.update_all_feeds(spark, tangled_dir, warehouse, feeds=(HAZEL,)),
        expected_ledger,
    )
    assert_same_rows(Warehouse(spark, warehouse).read("policies"), expected_policies)


@pytest.mark.parametrize(
    "broken", ["raw_status", "reported_dates"], ids=["while reading", "in shared work"]
)
def test_feed_failure_is_reported_without_blocking_other_feeds(
    spark, given, warehouse, monkeypatch, broken
):
    alder_path, upland_path = (
        samples.delivery_path(feed, TODAY) for feed in ("Alder", "Upland")
    )
    lines = {
        alder_path: [samples.alder_line(policy="N1", status_reason="Active")],
        upland_path: [samples.upland_line(umid="421", status="A", eff_date="01012024")],
    }
    policies = [
        samples.policy(1, "Alder", "N1", None, PENDING),
        samples.policy(2, "Upland", "000000042-1", None, None),
    ]
    tables = Tables(
        spark,
        given(**samples.make_crm_tables(policies), **samples.archive(lines)),
        warehouse,
    )
    updater = PolicyUpdater(tables, TODAY + timedelta(1))
    monkeypatch.setattr(type(ALDER), broken, property(lambda _: 1 / 0))

    outcomes = {outcome.feed: outcome for outcome in update.update_feeds(updater)}
    assert isinstance(outcomes[ALDER].error.__cause__, ZeroDivisionError)
    assert (
        outcomes[ALDER].cursor,
        outcomes[UPLAND].cursor,
        outcomes[UPLAND].error,
    ) == (None, upland_path, None)
    assert collect_sorted_tuples(updater.policies(), "policy_id", "status") == [
        (1, PENDING),
        (2, ACTIVE),
    ]


def test_exception_report_lists_each_record_once_for_placeholder_policy_number(
    spark, given, warehouse
):
    zip_codes = range(1, 301)
    lines = [
        f'TBD,"SAMPLE, PAT",3/7/1950,{zip_code},PDP,2/1/2021,12/31/9999'
        for zip_code in [*zip_codes, 999]
    ]
    key_template = "Sample_1950_3_7_{}_Hazel_2021_2_1_Rx (Part D)"
    policies = [
        samples.policy(z, "Hazel", "TBD", key_template.format(z), None)
        for z in zip_codes
    ]
    archive = samples.archive(
        {samples.delivery_path("Hazel", TODAY): [samples.HAZEL_HEADER, *lines]}
    )
    update.update_hazel_policies(
        spark, given(**samples.make_crm_tables(policies), **archive), warehouse
    )

    report_df = Warehouse(spark, warehouse).read("hazel_exceptions")
    assert collect_sorted_tuples(report_df, "policy_id", "zip") == sorted(
        [*((z, str(z)) for z in zip_codes), (None, "999")], key=repr
    )


def test_unstaged_records_supply_dates_and_invalid_records_are_quarantined(
    spark, given, warehouse
):
    hazel_path, moorland_path = (
        samples.delivery_path(feed, TODAY) for feed in ("Hazel", "Moorland")
    )
    required_fields = {"PolicyStatus": "Issued", "EffDate": "2024-01-01"}
    lines = {
        hazel_path: [
            samples.HAZEL_HEADER,
            'H1,"SAMPLE, PAT",3/7/1950,1,PDP,2/1/2021,6/30/2023',
            'H1,"SAMPLE, PAT",,1,PDP,2/1/2021,7/31/2023',
            'H2,"SAMPLE, PAT",3/7/1950,2,PDP,2/1/2021,12/31/9999',
            'H3,"cut off',
        ],
        moorland_path: [
            samples.moorland_party("p", LastName="SAMPLE", BirthDate="1950-03-07"),
            samples.moorland_policy(
                "p", PolNumber="M1", IssueDate="2023-01-01", **required_fields
            ),
            samples.moorland_policy(PolNumber="M1", IssueDate="2023-02-02"),
            samples.moorland_policy(PolNumber="M1", IssueDate="2023-02-30"),
            samples.moorland_policy(PolNumber="MOOm2", PolicyStatus="Declined"),
            samples.moorland_policy(
                "p", PolNumber="M3", PolicyStatus="Postponed", EffDate="2024-01-01"
            ),
        ],
    }
    policies = [
        samples.policy(1, "Hazel", "H1", None, ACTIVE),
        samples.policy(
            2, "Hazel", "H2", "Sample_1950_3_7_2_Hazel_2021_2_1_Rx (Part D)", ACTIVE
        ),
        samples.policy(3, "Other", "H2", None, ACTIVE),
        samples.policy(4, "Moorland", "M1", None, PENDING),
        samples.policy(5, "Moorland", "M2", None, PENDING),
    ]
    update.update_all_feeds(
        spark,
        given(**samples.make_crm_tables(policies), **samples.archive(lines)),
        warehouse,
    )

    store = Warehouse(spark, warehouse)
    assert collect_sorted_tuples(
        store.read("policies"),
        "policy_id",
        "status",
        "approval_date",
        "termination_date",
    ) == [
        (1, TERMINATED, None, date(2023, 7, 31)),
        (2, ACTIVE, TODAY, None),
        (3, ACTIVE, None, None),
        (4, ACTIVE, date(2023, 2, 2), None),
        (5, PENDING, None, None),
    ]
    assert collect_sorted_tuples(store.read("quarantined_lines")) == [
        (hazel_path, 5, "Hazel", "malformed", 'H3,"cut off')
    ]
    assert collect_sorted_tuples(store.read("quarantined_statuses")) == [
        (moorland_path, 6, "Moorland", "M3", "Postponed")
    ]
    assert collect_sorted_tuples(
        store.read("hazel_exceptions"), "policy_id", "new_status", "member"
    ) == [(2, ACTIVE, "SAMPLE, PAT")]
    proposals_df = store.read("moorland_proposals")
    assert collect_sorted_tuples(
        proposals_df, "policy_id", "proposed_status", "policy_number"
    ) == [(5, "Declined", "MOOm2")]
