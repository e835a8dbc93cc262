"""Tests for physical plans (predicate pushdown, column pruning, shuffles) and for adding a new feed."""

import re

import pytest
from pyspark.sql.functions import col, lit

from feedmend.feeds import ALDER, UPLAND, Feed
from feedmend.functions.keys import build_key
from feedmend.plans import files, rates, reconcile, update
from feedmend.sources.archive import Archive
from feedmend.sources.delimited import PositionalCsv
from feedmend.sources.tables import Tables
from feedmend.storage.warehouse import Warehouse
from tests import samples
from tests.samples import ACTIVE, PENDING
from tests.support import get_executed_plan, override_spark_conf, collect_sorted_tuples


@pytest.fixture
def scans(spark):
    """Yield a function that extracts a table's FileScan entries from a DataFrame's executed plan."""
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda df, table: re.findall(
            rf"FileScan .*/{table}\.parquet.*", get_executed_plan(df)
        )


def test_file_path_filters_are_pushed_down_to_feed_lines_scan(spark, sample_dir, scans):
    archive = Archive(Tables(spark, sample_dir))
    (prefix_scan,) = scans(archive.parsed(UPLAND), "feed_lines")
    (path_list_scan,) = scans(archive.parsed(ALDER, paths=["a", "b"]), "feed_lines")
    assert "StringStartsWith(file_path,Upland/Status_larkfen_)" in prefix_scan
    assert "In(file_path, [a,b])" in path_list_scan


@pytest.mark.parametrize("limit", [1, 2])
def test_file_list_is_pushed_down_only_within_size_limit(
    spark, given, scans, monkeypatch, limit
):
    monkeypatch.setattr("feedmend.sources.archive.MAX_NAMED_FILES", limit)
    tables = Tables(spark, given(**samples.archive({name: [name] for name in "abc"})))
    lines_df = Archive(
        tables, tables.read("feed_files").filter("file_path < 'c'")
    ).lines
    assert collect_sorted_tuples(lines_df, "line") == [("a",), ("b",)]
    assert ("In(file_path, [a,b])" in scans(lines_df, "feed_lines")[0]) == (limit == 2)


@pytest.mark.parametrize(
    "job", [files.read_alder_files, files.read_hazel_files, files.read_upland_files]
)
def test_large_archive_is_parsed_once_without_shuffling_lines(
    spark, sample_dir, written, monkeypatch, job
):
    monkeypatch.setattr("feedmend.sources.archive._SPLITS_PER_CORE", 0)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        job(spark, sample_dir)
    (parse_plan,) = [table.plan for table in written if "AS fault#" in table.plan]
    assert not re.search("Exchange (hash|range|Round)|Sort", parse_plan)
    assert not any("SortMergeJoin" in table.plan for table in written)


def test_rate_responses_are_parsed_once(spark, sample_dir, written):
    rates.flatten_rate_history(spark, sample_dir)
    assert sum(table.plan.count("from_json") for table in written) == 1


def test_line_count_scans_only_file_path_column(spark, sample_dir, scans):
    (scan,) = scans(files.feed_file_catalog(spark, sample_dir), "feed_lines")
    assert scan.endswith("ReadSchema: struct<file_path:string>")


def test_matching_pushes_down_feed_filter_and_prunes_columns(spark, sample_dir, scans):
    pairs_df = reconcile.match_staged(Tables(spark, sample_dir), (ALDER,)).pairs()
    staged_scans = scans(pairs_df, "staged_rows")
    policy_scans = scans(pairs_df, "policies")
    assert staged_scans and all("EqualTo(feed,Alder)" in scan for scan in staged_scans)
    assert policy_scans and not any(
        re.search("identity_key_alt|_date", scan) for scan in policy_scans
    )


class Other(Feed):
    """Synthetic carrier feed with a combination of options that no real feed uses."""

    name = "Other"
    layout = PositionalCsv(["number", "surname", "state"])
    number_prefix = "X-"
    resolves_ambiguity = True

    def policy_number(self):
        return col("number")

    def raw_status(self):
        return col("state")

    def identity_key(self, coverage):
        return build_key("surname", lit(self.name))


def test_new_feed_requires_only_a_definition_and_code_maps(spark, given, warehouse):
    policy_specs = [("1", None), ("2", "Sample_Other"), ("2", "Spouse_Other")]
    input_dir = given(
        policies=[
            samples.policy(i, "Other", number, key, PENDING)
            for i, (number, key) in enumerate(policy_specs)
        ],
        carriers=samples.make_carriers(),
        code_maps=[{"feed": "Other", "kind": "status", "code": "on", "mapped": ACTIVE}],
        # The second file has only the prefixed form of the ambiguous number, so it matches both policies by prefix.
        **samples.archive(
            {"Other/first": ["X-1,,on", "2,Sample,on"], "Other/second": ["X-2,,on"]}
        ),
    )
    update.update_all_feeds(spark, input_dir, warehouse, feeds=(Other(),))
    latest_snapshot = Warehouse(spark, warehouse)
    after_first_file_df = Warehouse(spark, warehouse, latest_snapshot.version - 1).read(
        "policies"
    )
    assert collect_sorted_tuples(after_first_file_df, "policy_id", "status") == [
        (0, ACTIVE),
        (1, ACTIVE),
        (2, PENDING),
    ]
    assert (
        collect_sorted_tuples(latest_snapshot.read("policies"), "status")
        == [(ACTIVE,)] * 3
    )
