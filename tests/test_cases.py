"""Tests for the tables written by the review case jobs and for Alder case descriptions."""

import json

from feedmend.plans import cases, cases_sql
from feedmend.sources.tables import columns_of
from feedmend.storage.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_tables,
    run_sql,
    collect_sorted_tuples,
)


def test_alder_case_descriptions_include_full_source_record(spark, data_dir):
    cases_df = cases.open_alder_review_cases(spark, data_dir)
    assert_same_rows(
        cases_df.drop("description"),
        run_sql(data_dir, cases_sql.ALDER_REVIEW_CASE_HEADINGS),
    )

    data = read_tables(data_dir)
    files = [file for file in brute_force.backlog(data) if file["feed"] == "Alder"]
    records = {
        (file["file_path"], r.pop("line_no")): r
        for file in files
        for r in brute_force.records(data, file)
    }
    assert not cases_df.isEmpty()
    for case in cases_df.collect():
        assert (
            json.loads(case.description[case.description.index("{") :])
            == records[case.file_path, case.line_no]
        )


def test_cases_are_appended_idempotently(spark, tangled_dir, warehouse):
    jobs = [
        cases.open_alder_review_cases,
        cases.open_moorland_review_cases,
        cases.open_incomplete_review_cases,
    ]
    opened_cases = [
        row
        for job in jobs * 2
        for row in collect_dicts(job(spark, tangled_dir, warehouse))
    ]
    descriptions = {
        (row["file_path"], row["line_no"]): row.get("details") or row["description"]
        for row in opened_cases
    }

    stored_df = Warehouse(spark, warehouse).read("review_cases")
    existing_df = stored_df.filter("case_id >= 0").select(*columns_of("review_cases"))
    assert_same_rows(existing_df, read_tables(tangled_dir)["review_cases"])
    new_cases = stored_df.filter("case_id < 0").collect()
    assert sorted((case.file_path, case.line_no) for case in new_cases) == sorted(
        descriptions
    )
    assert all(
        case.description.endswith(descriptions[case.file_path, case.line_no])
        for case in new_cases
    )


def test_only_proposed_changes_are_reported(spark, sample_dir, warehouse):
    outcomes_df = cases.match_incomplete_policies(spark, sample_dir, warehouse)
    report_df = Warehouse(spark, warehouse).read("incomplete_proposals")
    proposals = collect_sorted_tuples(
        outcomes_df.filter("outcome = 'proposed'"),
        "line_no",
        "policy_id",
        "status",
        "feed_number",
    )
    assert (
        proposals
        and collect_sorted_tuples(
            report_df, "line_no", "policy_id", "proposed_status", "policy_number"
        )
        == proposals
    )
