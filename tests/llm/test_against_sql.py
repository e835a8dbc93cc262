import duckdb
import pytest

from feedmend.llm import jobs, jobs_sql
from tests.llm.corpora import to_multiset


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.passage_removals, jobs_sql.PASSAGE_REMOVALS),
        (jobs.infilling_examples, jobs_sql.INFILLING_EXAMPLES),
    ],
    ids=["near duplicates", "passages", "infilling"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        actual = job(spark, sample_dir)
        assert actual.columns == expected.columns
        assert to_multiset(actual.collect()) == to_multiset(expected.fetchall())
