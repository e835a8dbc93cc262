"""Compare every job that can be expressed in SQL with the DuckDB reference query of the same name."""

import re
from concurrent.futures import wait
from functools import partial

import pytest

from feedmend.concurrency import action_pool
from feedmend.jobs import JOBS
from feedmend.plans import (
    accounts_sql,
    archive_sql,
    cases_sql,
    duplicates_sql,
    files_sql,
    identities_sql,
    match_audits_sql,
    opportunities_sql,
    policies_sql,
    rates_sql,
    reconcile_sql,
    staging_sql,
)
from feedmend.storage.files import Folder, shared_root
from feedmend.storage.scratch import Scratch
from feedmend.storage.warehouse import Write
from feedmend.streaming import results_sql
from tests.support import assert_same_rows, get_executed_plan, run_sql

MODULES = [
    accounts_sql,
    archive_sql,
    cases_sql,
    duplicates_sql,
    files_sql,
    identities_sql,
    match_audits_sql,
    opportunities_sql,
    policies_sql,
    rates_sql,
    reconcile_sql,
    results_sql,
    staging_sql,
]
SQL_BY_JOB = {
    name.lower(): sql
    for module in MODULES
    for name, sql in vars(module).items()
    if name.lower() in JOBS
}


def assert_scalable_plan(df) -> None:
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition",
        get_executed_plan(df),
    )


def assert_job_matches_sql(spark, folder: str, job: str) -> None:
    expected = run_sql(folder, SQL_BY_JOB[job])
    actual_df = JOBS[job](spark, folder)

    assert expected, "The tables do not exercise this job."
    assert actual_df.columns == list(expected[0])
    assert_same_rows(actual_df, expected)
    assert_scalable_plan(actual_df)


def list_scratch_folders(spark) -> set[str]:
    return {
        name
        for name in Folder(spark, shared_root(spark)).names()
        if name.startswith("scratch")
    }


@pytest.fixture(scope="module")
def earlier_scratch_folders(spark) -> set[str]:
    return list_scratch_folders(spark)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, tangled_dir, earlier_scratch_folders):
    """Run the selected comparisons concurrently, since a single job on tables this small leaves most cores idle."""
    folders = {"sample": sample_dir, "tangled": tangled_dir}
    selected_tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    cases = [item.callspec.params for item in selected_tests]
    original_keep = Scratch.keep
    original_save = Write._save
    with pytest.MonkeyPatch.context() as patch, action_pool(spark, 4) as submit:
        # Most jobs return an already materialized table, so check the query plans at write time.
        patch.setattr(
            Scratch,
            "keep",
            lambda self, df, *args: assert_scalable_plan(df)
            or original_keep(self, df, *args),
        )
        patch.setattr(
            Write,
            "_save",
            lambda self, df, *args: assert_scalable_plan(df)
            or original_save(self, df, *args),
        )
        yield {
            (c["tables"], c["job"]): submit(
                partial(assert_job_matches_sql, spark, folders[c["tables"]], c["job"])
            )
            for c in cases
        }


@pytest.mark.parametrize("tables", ["sample", "tangled"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, tables, job):
    comparisons[tables, job].result()


def test_jobs_clean_up_intermediate_tables(spark, comparisons, earlier_scratch_folders):
    wait(comparisons.values())
    assert list_scratch_folders(spark) == earlier_scratch_folders
