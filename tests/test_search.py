"""Test searches of the archived raw files against a full scan in plain Python."""

import re

from feedmend.cli import main
from feedmend.operators.search import rank_by_recency
from feedmend.plans import landing
from feedmend.storage.scratch import Scratch
from feedmend.storage.warehouse import Warehouse
from tests import brute_force, samples
from tests.samples import ACTIVE, PENDING
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_tables,
    override_spark_conf,
    collect_sorted_tuples,
)
from tests.test_against_sql import assert_scalable_plan


def test_trace_pending_policies_matches_brute_force(spark, sample_dir, warehouse):
    traced_df = landing.trace_pending_policies(spark, sample_dir, warehouse)
    lines_by_token = {}
    for line in collect_dicts(Warehouse(spark, warehouse).read("imported_lines")):
        for token in {
            word.lower() for word in re.findall("[A-Za-z0-9-]+", line["line"])
        }:
            lines_by_token.setdefault(token, []).append(line)

    def recency_key(line: dict) -> tuple:
        return (
            brute_force.sort_key(line["feed"], line["file_path"]),
            line["file_id"],
            line["line_no"],
        )

    expected = []
    null_location = dict.fromkeys(["file_id", "file_path", "line_no", "kind"])
    for policy in read_tables(sample_dir)["policies"]:
        if (
            policy["status"] == PENDING
            and (number := (policy["policy_number"] or "unknown").lower()) != "unknown"
        ):
            lines = lines_by_token.get(number, [])
            counts = {
                "hit_files": len({line["file_id"] for line in lines}),
                "hit_lines": len(lines),
            }
            expected.append(
                policy | counts | max(lines, key=recency_key, default=null_location)
            )
    assert {bool(row["hit_files"]) for row in expected} == {True, False}
    assert_same_rows(traced_df, expected)
    assert_scalable_plan(traced_df)


def test_searches_include_content_skipped_by_updates(spark, given, warehouse, tmp_path):
    # Synthetic files: the second is truncated, the third is empty, and the last matches no filename rule.
    contents = [
        ("Moorland/a", "<Feed><Note>M1</Note><Note/><Note>M1 m1 XM2</Note></Feed>"),
        ("Moorland/b", "<Feed><Policy><PolNumber>M1</Pol"),
        ("Moorland/b", None),
        ("Upland/notes", "M10\r\nm3 M1\n"),
    ]
    files = [
        {
            "file_id": file_id,
            "file_path": path,
            "feed": path.partition("/")[0],
            "content": content,
        }
        for file_id, (path, content) in enumerate(contents)
    ]
    policy_numbers = ["M1", "M2", "M3", "m3 M1", "Unknown", None]
    policies = [
        samples.policy(i, "Moorland", number, None, PENDING)
        for i, number in enumerate(policy_numbers)
    ]
    input_dir = given(
        **samples.make_crm_tables(
            [*policies, samples.policy(9, "Moorland", "M1", None, ACTIVE)]
        ),
        landing_files=files,
    )

    def search(**options) -> list[tuple]:
        hits_df = landing.search_landing_files(
            spark, input_dir, warehouse, "M1", **options
        )
        return collect_sorted_tuples(
            hits_df, "file_id", "recency", "hit_lines", "first_line_no"
        )

    assert search() == [(0, 2, 2, 1), (1, 1, 1, 1)]
    assert search(oldest=1) == [(1, 1, 1, 1)]
    traced_df = landing.trace_pending_policies(spark, input_dir, warehouse)
    expected = [
        (0, 3, 4, 3, 2),
        (1, 0, 0, None, None),
        (2, 1, 1, 3, 2),
        (3, 0, 0, None, None),
    ]
    assert (
        collect_sorted_tuples(
            traced_df, "policy_id", "hit_files", "hit_lines", "file_id", "line_no"
        )
        == expected
    )
    assert Warehouse(spark, warehouse).version == 1

    output_dir = str(tmp_path / "hits")
    warehouse_only_args = ["--data", str(tmp_path), "--warehouse", warehouse]
    assert (
        main(
            [
                "run",
                "search_landing_files",
                "--text",
                "XM2",
                "--output",
                output_dir,
                *warehouse_only_args,
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output_dir), "file_id", "first_line_no"
    ) == [(0, 3)]


def test_empty_tables_return_no_hits(spark, given, warehouse):
    for job in (landing.search_landing_files, landing.trace_pending_policies):
        assert not job(spark, given(), warehouse).collect()


def test_rank_by_recency_ranks_files_per_feed_across_partitions(spark):
    files = [
        (i, "Alder" if i % 5 else "Hazel", f"day {i * 7 % 40}") for i in range(300)
    ]
    deliveries_df = spark.createDataFrame(
        files, "file_id bigint, feed string, sort_key string"
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), Scratch(spark) as scratch:
        ranks = dict(
            collect_sorted_tuples(
                rank_by_recency(deliveries_df, scratch), "file_id", "recency"
            )
        )
    assert ranks == {
        i: sum(f == feed and (k, j) > (key, i) for j, f, k in files)
        for i, feed, key in files
    }
