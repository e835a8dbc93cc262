"""Tests for fuzzy surname matching and policy deduplication. All names are fictional."""

from random import Random
from feedmend.plans import duplicates
from feedmend.storage.warehouse import Warehouse
from tests import brute_force, samples
from tests.samples import ACTIVE, PENDING, REPLACED, TERMINATED, TODAY
from tests.support import collect_dicts, read_tables, collect_sorted_tuples


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def test_merges_only_true_duplicates_and_keeps_feed_confirmed_record(
    spark, given, warehouse
):
    def make_key(surname="Sample", birth_year=1950, zip_code=1234):
        return f"{surname}_{birth_year}_3_7_{zip_code}_Alder_2021_2_1_DVH"

    policies = [
        samples.policy(1, "Alder", "N1", make_key(), ACTIVE, approval_date=TODAY),
        samples.policy(2, "Alder", "N1", make_key("Sampel"), TERMINATED),
        samples.policy(3, "Alder", "Unknown", make_key(), TERMINATED),
        # Same policy number but not duplicates: a spouse, an unrelated person, a replaced record and another carrier.
        samples.policy(4, "Alder", "N1", make_key(birth_year=1952), ACTIVE),
        samples.policy(5, "Alder", "N1", make_key("Other", zip_code=9), ACTIVE),
        samples.policy(6, "Alder", "N1", make_key(), REPLACED),
        samples.policy(7, "Other", "N1", make_key(), ACTIVE),
        # The placeholder is ambiguous: its identity key matches two different policy numbers.
        *(
            samples.policy(i, "Alder", n, make_key("Twice"), PENDING)
            for i, n in ((8, "N8"), (9, "N9"), (10, "Unknown"))
        ),
    ]
    folder = given(
        **samples.make_crm_tables(policies),
        staged_rows=samples.make_staged_rows("Alder", [("N1", make_key(), "Lapsed")]),
    )
    merged_df = duplicates.merge_duplicate_policies(spark, folder, warehouse)

    assert collect_sorted_tuples(
        merged_df.filter("entries > 1"), "policy_id", "status", "approval_date"
    ) == [(2, TERMINATED, TODAY)]
    assert collect_sorted_tuples(Warehouse(spark, warehouse).read("policy_merges")) == [
        (1, 2),
        (3, 2),
    ]


def test_merge_accounts_for_all_policies_and_preserves_policy_numbers(
    spark, data_dir, warehouse
):
    numbers_before = {
        policy["policy_id"]: policy["policy_number"]
        for policy in read_tables(data_dir)["policies"]
    }
    merged_policies = collect_dicts(
        duplicates.merge_duplicate_policies(spark, data_dir, warehouse)
    )
    numbers_after = {
        policy["policy_id"]: policy["policy_number"] for policy in merged_policies
    }
    merge_map = dict(
        collect_sorted_tuples(Warehouse(spark, warehouse).read("policy_merges"))
    )

    assert merge_map and sorted([*merge_map, *numbers_after]) == sorted(numbers_before)
    assert sum(policy["entries"] for policy in merged_policies) == len(numbers_before)
    assert all(
        numbers_after[survivor_id] == numbers_before[duplicate_id]
        for duplicate_id, survivor_id in merge_map.items()
        if brute_force.is_real_number(numbers_before[duplicate_id])
    )
