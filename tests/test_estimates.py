"""Compare sketch-based jobs with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from feedmend.plans import archive, archive_sql, policies
from tests import brute_force
from tests.support import assert_same_rows, read_tables, run_sql


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    expected = run_sql(data_dir, archive_sql.EXACT_REPORTED_POLICIES)
    estimates_df = archive.approx_reported_policies(spark, data_dir)
    assert_same_rows(estimates_df.drop("distinct_numbers"), expected)
    exact_counts = {
        (row["feed"], row["period"]): row["distinct_numbers"] for row in expected
    }
    for row in estimates_df.collect():
        assert row.distinct_numbers == pytest.approx(
            exact_counts[row.feed, row.period], rel=0.05, abs=2
        )


def test_approx_quantiles_are_input_values_within_one_percent_rank_error(
    spark, data_dir
):
    groups = defaultdict(list)
    for policy in brute_force.get_policies_with_feed(read_tables(data_dir)):
        days = policy["days_in_force"]
        if (
            policy["feed"]
            and policy["status"] is not None
            and days is not None
            and math.isfinite(days)
        ):
            groups[policy["feed"], policy["status"]].append(days)

    rows = policies.days_in_force_quantiles(spark, data_dir).collect()
    assert sorted((row.feed, row.status) for row in rows) == sorted(groups)
    for row in rows:
        days = sorted(groups[row.feed, row.status])
        assert (row.policy_count, row.under_90) == (len(days), bisect_left(days, 90))
        for column, quantile in policies.QUANTILES.items():
            ranks = range(
                bisect_left(days, row[column]) + 1, bisect_right(days, row[column]) + 1
            )
            assert any(
                abs(rank - quantile * len(days)) <= 0.01 * len(days) + 1
                for rank in ranks
            )


def test_finds_all_frequent_policy_numbers_with_exact_counts(spark, data_dir):
    counts = Counter(
        p["policy_number"]
        for p in read_tables(data_dir)["policies"]
        if p["policy_number"] is not None
    )
    expected = [
        {
            "policy_number": number,
            "holders": policy_count,
            "is_placeholder": brute_force.is_placeholder(number),
        }
        for number, policy_count in counts.items()
        if policy_count > 1 and 500 * policy_count >= counts.total()
    ]
    assert_same_rows(policies.frequent_policy_numbers(spark, data_dir), expected)
