"""Test each report on a small synthetic dataset against hand-computed results."""

from datetime import date

from feedmend.jobs import JOBS
from tests import samples
from tests.samples import (
    ACTIVE,
    DECEASED,
    DECLINED,
    PENDING,
    REPLACED,
    TERMINATED,
    TODAY,
    WITHDRAWN,
)
from tests.support import collect_sorted_tuples

FIRST, SECOND, EMPTY, THIRD = (
    samples.delivery_path("Alder", date(2024, 1, day)) for day in (1, 2, 3, 4)
)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=False)) for row in values]


def alder_archive() -> dict[str, list[dict]]:
    """Build an Alder archive whose second file arrives last and omits B. A later reverts to its first status."""
    files = {
        FIRST: [
            ("A", "Lapsed"),
            ("A", "Active"),
            ("B", "Active"),
            ("unknown", "Active"),
            (None, "Active"),
        ],
        EMPTY: [],
        THIRD: [("A", "Active"), ("B", "Active")],
        SECOND: [("A", None), ("C", "Active")],
    }
    lines = {
        path: [samples.alder_line(policy=n, status_reason=s) for n, s in records]
        for path, records in files.items()
    }
    return samples.make_crm_tables([]) | samples.archive(
        lines | {FIRST: [*lines[FIRST], "cut off"]}
    )


def test_delivery_diff_compares_with_previous_non_empty_delivery(spark, given):
    diff_df = JOBS["delivery_diff"](spark, given(**alder_archive())).drop("feed")
    assert collect_sorted_tuples(diff_df) == [
        (SECOND, "A", FIRST, "changed", "Active", None),
        (SECOND, "B", FIRST, "removed", "Active", None),
        (SECOND, "C", FIRST, "added", None, "Active"),
        (THIRD, "A", SECOND, "changed", None, "Active"),
        (THIRD, "B", SECOND, "added", None, "Active"),
        (THIRD, "C", SECOND, "removed", "Active", None),
    ]


def test_status_history_ignores_gaps_and_starts_new_period_when_status_reverts(
    spark, given
):
    assert collect_sorted_tuples(
        JOBS["policy_status_history"](spark, given(**alder_archive())).drop("feed")
    ) == [
        ("A", 1, "Active", FIRST, FIRST, 1, False),
        ("A", 2, None, SECOND, SECOND, 1, False),
        ("A", 3, "Active", THIRD, THIRD, 1, True),
        ("B", 1, "Active", FIRST, THIRD, 2, True),
        ("C", 1, "Active", SECOND, SECOND, 1, True),
    ]


def test_late_delivery_report_counts_policy_numbers_missing_from_newer_files(
    spark, given
):
    assert collect_sorted_tuples(
        JOBS["overtaken_deliveries"](spark, given(**alder_archive()))
    ) == [(SECOND, "Alder", THIRD, 1)]


def test_quality_profile_covers_every_delivery(spark, given):
    assert collect_sorted_tuples(
        JOBS["delivery_quality_profile"](spark, given(**alder_archive())).drop("feed")
    ) == [
        (FIRST, 6, 5, 2, 5, 2, 1),
        (SECOND, 2, 2, 0, 2, 2, 0),
        (EMPTY, 0, 0, 0, 0, 0, 0),
        (THIRD, 2, 2, 0, 2, 2, 0),
    ]


def test_archive_search_covers_recency_ranks_59_to_99(spark, given):
    files = {f"Moorland/{100 - rank:03d}": [] for rank in range(101)}
    for rank in (58, 59, 99, 100):
        files[f"Moorland/{100 - rank:03d}"] = [
            "dnts",
            "<cut DNTS DNTS",
            "<cut DNTS DNTS",
        ]
    hits_df = JOBS["search_feed_archive"](spark, given(**samples.archive(files)))
    assert collect_sorted_tuples(hits_df) == [
        ("Moorland/001", 99, 2, 2),
        ("Moorland/041", 59, 2, 2),
    ]


def test_every_product_belongs_to_at_least_one_class(spark, given):
    products = [
        {},
        {"ProductCode": "DNTS", "PolNumber": "MOO1"},
        {"ProductType": "ACCIDENT AND HEALTH"},
    ]
    input_dir = given(
        **samples.archive(
            {"Moorland/a": [samples.moorland_policy(**fields) for fields in products]}
        )
    )
    assert collect_sorted_tuples(
        JOBS["moorland_product_classes"](spark, input_dir).drop("file_path")
    ) == [
        (1, None, True, False, None),
        (2, "MOO1", True, True, "Rx (Part D)"),
        (3, None, False, True, "Medicare Supplement"),
    ]


def test_activity_timeline_pagination_and_account_summary(spark, given):
    columns = "task_id parent_id task_type activity_date status owner_id contact_id"
    tasks = rows(
        columns,
        (100, 1, "CALL", date(2024, 1, 5), "complete", 3, 404),
        (99, 1, None, date(2024, 1, 31), "Completed"),
        *((task_id, 1, "Email", TODAY) for task_id in range(48)),
        (98, 1, "meeting", date(2024, 2, 2)),
        *((97, 1, "Call ", TODAY), (96, 1, "Call", None), (95, None, "Call", TODAY)),
    )
    accounts = [
        (1, "Account", "One", "YES"),
        (2, "Account", None, "yes"),
        (4, "Account", "Padded", "Yes "),
    ]
    records = [*accounts, (3, "User", "Pat", "Yes")]
    input_dir = given(
        tasks=tasks, crm_records=rows("record_id kind record_name active", *records)
    )

    assert collect_sorted_tuples(JOBS["active_accounts"](spark, input_dir)) == [
        (1, "One", "YES"),
        (2, None, "yes"),
    ]
    items_df = JOBS["activity_timeline"](spark, input_dir).filter(
        "item_no IN (1, 2, 51, 52)"
    )
    assert collect_sorted_tuples(
        items_df,
        "item_no",
        "task_id",
        "item_type",
        "short_date",
        "assignee",
        "recipient",
        "complete",
    ) == [
        (1, 100, "Call", "1/5/2024", "Pat", None, True),
        (2, 99, "Task", "1/31/2024", None, None, False),
        (51, 98, "Meeting", "2/2/2024", None, None, False),
    ]
    pages = dict(
        collect_sorted_tuples(
            JOBS["timeline_pages"](spark, input_dir), "page_no", "entries.task_id"
        )
    )
    assert pages == {1: [100, 99, *range(48)], 2: [98]}
    assert collect_sorted_tuples(
        JOBS["account_activity_summary"](spark, input_dir)
    ) == [
        (1, 1, 48, 1, 1, 1, TODAY, date(2024, 2, 2)),
        (2, 0, 0, 0, 0, 0, None, None),
    ]


def test_review_cases_match_policy_numbers_as_whole_tokens_only(spark, given):
    not_found_reason = "Policy not found"
    cases = rows(
        "case_id reason status subject description",
        (1, not_found_reason, None, "n-1, N-1", '{"policy": "N-2"} X9'),
        (2, not_found_reason, "Closed", "N-1 x9", "x9"),
        (3, "Other", "New", "N-1"),
        (4, not_found_reason, "New", "N-1-A MOON-2 Unknown X8Y"),
    )
    policy_numbers = ["Unknown", "N-2", "N-1", "n-1"]
    policies = [
        samples.policy(i, "Other", number, None, None)
        for i, number in enumerate(policy_numbers)
    ]
    staged_rows = samples.make_staged_rows(
        "Moorland", [("X9",), ("X9",), ("X8",), ("MOOn-2",), ("unknown",)]
    )
    staged_rows += samples.make_staged_rows("Alder", [("MOOn-2",)])
    input_dir = given(
        **samples.make_crm_tables(policies), review_cases=cases, staged_rows=staged_rows
    )
    assert collect_sorted_tuples(JOBS["closable_review_cases"](spark, input_dir)) == [
        (1, 1, 3)
    ]
    expected_coverage = [
        ("Alder", "MOOn-2", 1, 4),
        ("Moorland", "X8", 0, None),
        ("Moorland", "X9", 2, 1),
    ]
    assert (
        collect_sorted_tuples(JOBS["orphan_case_coverage"](spark, input_dir))
        == expected_coverage
    )


def test_child_audit_root_resolution_and_cascade_delete_handle_cycles(
    spark, given, warehouse
):
    tree = [
        (1, None, "Life;Healthcare"),
        (2, 1, None, "Life"),
        (3, 2, None, "Dental"),
        (4, 404),
        (5, 405),
    ]
    cycles = [(6, 7), (7, 6), (8, 8), (9, 8)]
    events = [
        (0, "delete", 2),
        (1, "delete", 2),
        (2, "delete", 404),
        (3, "delete", 6),
        (4, "insert", 1),
    ]
    input_dir = given(
        opportunities=rows(
            "opportunity_id parent_id insurance_lines insurance_line", *tree, *cycles
        ),
        opportunity_events=rows("event_id event_type opportunity_id", *events),
    )
    assert collect_sorted_tuples(JOBS["opportunity_child_audit"](spark, input_dir)) == [
        (1, "Health", 1, 0),
        (2, "Dental", 0, 1),
    ]
    assert collect_sorted_tuples(JOBS["opportunity_roots"](spark, input_dir)) == [
        *((node_id, 1, node_id - 1, 3, "rooted") for node_id in (1, 2, 3)),
        *((node_id, node_id, 0, 1, "dangling") for node_id in (4, 5)),
        *((node_id, None, None, None, "cyclic") for node_id in (6, 7, 8, 9)),
    ]
    for _ in range(2):
        remaining_df = JOBS["cascade_delete_opportunities"](spark, input_dir, warehouse)
        assert collect_sorted_tuples(remaining_df, "opportunity_id") == [
            (1,),
            (5,),
            (8,),
            (9,),
        ]


def test_policy_extract_and_audits(spark, given):
    earlier_date = date(2024, 1, 1)
    policies = [
        samples.policy(
            1,
            "Hazel",
            "UNKNOWN",
            "K",
            DECEASED,
            approval_date=TODAY,
            withdrawn_date=earlier_date,
        ),
        samples.policy(
            2,
            "Moorland",
            "N1",
            "K",
            DECEASED,
            identity_key_alt="ALT",
            termination_date=earlier_date,
        ),
        samples.policy(3, "Other", "N1", None, ACTIVE),
        samples.policy(4, "Alder", "N1", None, WITHDRAWN, carrier_id=None),
        samples.policy(
            5, "Alder", "n1", None, REPLACED, carrier_id=samples.ISSUERS["Alder"] - 1
        ),
    ]
    input_dir = given(**samples.make_crm_tables(policies))
    assert collect_sorted_tuples(
        JOBS["feed_policy_extract"](spark, input_dir).drop("days_in_force")
    ) == [
        (1, "Hazel", "Unknown", "Hazel_Unknown", "K", TERMINATED),
        (2, "Moorland", "N1", "Moorland_N1", "ALT", DECEASED),
    ]
    assert collect_sorted_tuples(
        JOBS["policy_number_multiplicity"](spark, input_dir)
    ) == [("N1", 3, 2, True), ("n1", 1, 1, False)]
    assert collect_sorted_tuples(
        JOBS["policy_date_audit"](spark, input_dir), "policy_id", "problem"
    ) == [
        (1, "ends_before_approval"),
        (1, "no_termination_date"),
        (3, "no_approval_date"),
        (4, "no_withdrawn_date"),
    ]


def test_match_tiers_changes_and_status_conflicts_for_two_feeds(spark, given):
    policy_specs = [
        *(
            ("Moorland", "M1", None, PENDING),
            ("Moorland", "M2", None, PENDING),
            ("Moorland", "MOOM2", None, REPLACED),
        ),
        *(
            ("Upland", "U1", "K1", DECEASED),
            ("Upland", "U1", "K2", ACTIVE),
            ("Upland", "Unknown", "K3", ACTIVE),
        ),
    ]
    staged_rows = samples.make_staged_rows(
        "Moorland",
        [("M1", None, "Issued"), ("M1", None, "ISSUED"), ("MOOM2", None, "Declined")],
    )
    staged_rows += samples.make_staged_rows(
        "Upland",
        [("U1", "K1", "T"), ("U1", "K2", "T"), ("U3", "K3", "?"), ("U3", "K3", "A")],
    )
    input_dir = given(
        **samples.make_crm_tables(
            [samples.policy(i, *spec) for i, spec in enumerate(policy_specs)]
        ),
        staged_rows=staged_rows,
    )
    assert collect_sorted_tuples(JOBS["match_candidates"](spark, input_dir)) == [
        ("Moorland", 1, 0, "exact", ACTIVE),
        ("Moorland", 2, 0, "exact", ACTIVE),
        ("Moorland", 3, 1, "prefix", DECLINED),
        ("Upland", 1, 3, "identity", TERMINATED),
        ("Upland", 2, 4, "identity", TERMINATED),
        ("Upland", 3, 5, "identity", None),
        ("Upland", 4, 5, "identity", ACTIVE),
    ]
    assert collect_sorted_tuples(JOBS["reconcile_prefixed"](spark, input_dir)) == [
        (1, "M2", "MOOM2", DECLINED, "prefix")
    ]
    expected_changes = [
        (4, "U1", "U1", TERMINATED, "identity"),
        (5, "U3", "U3", ACTIVE, "identity"),
    ]
    assert (
        collect_sorted_tuples(JOBS["reconcile_settled"](spark, input_dir))
        == expected_changes
    )
    expected_conflicts = [
        ("Moorland", "M1", 2, 2, "Issued", "ISSUED"),
        ("Upland", "U3", 2, 2, "?", "A"),
    ]
    assert (
        collect_sorted_tuples(JOBS["conflicting_status_reports"](spark, input_dir))
        == expected_conflicts
    )
