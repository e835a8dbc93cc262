"""Jobs that detect and merge duplicate policies."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    min_by,
    struct,
)

from feedmend.functions.keys import KEY_FIELDS, ZIP_KEY
from feedmend.functions.numbers import is_real_number, placeholder_as_null
from feedmend.functions.statuses import status_by_tenure, is_pending, is_replaced
from feedmend.operators.changes import with_proposals
from feedmend.operators.evaluation import evaluate_once
from feedmend.operators.graphs import connected_groups
from feedmend.operators.policies import comparable_status
from feedmend.operators.skew import with_group_aggregates
from feedmend.plans.reconcile import match_staged
from feedmend.sources.tables import Tables, columns_of
from feedmend.storage.scratch import Scratch, persist_result

# A number shared by more policies than this is a dummy value such as "TBD" and does not identify the insured.
MAX_HOLDERS = 10

# Spouses and second plans often share a number. They differ in these key fields, so those must match for a merge.
TELLING_FIELDS = ("birth", "coverage")
# At most one of these fields may differ, to allow for a typo.
SLIP_PRONE_FIELDS = ("surname", "place", "effective")
DATES = ("approval_date", "withdrawn_date", "termination_date")


def duplicate_policy_clusters(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Groups of policies that are connected through any chain of shared numbers or identity keys."""
    policies = Tables(spark, data_dir, warehouse).read("policies")
    by_key = policies.selectExpr(
        "policy_id AS id", "concat('@', identity_key) AS handle"
    )
    by_number = _filter_selective_numbers(policies).selectExpr(
        "policy_id AS id", "concat('#', policy_number) AS handle"
    )
    with Scratch(spark) as scratch:
        groups = connected_groups(by_key.unionByName(by_number), scratch)
        clusters = with_group_aggregates(
            groups, ["group_id"], salt_by="id", cluster_size=count("*")
        )
        return persist_result(
            clusters.selectExpr(
                "id AS policy_id", "group_id AS cluster_id", "cluster_size"
            )
        )


def merge_duplicate_policies(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Deduplicate the policy table, merging each group into one survivor; ``entries`` counts its source rows.

    Merges are hard to undo, so the rules are far stricter than in ``duplicate_policy_clusters``. Two policies of the
    same carrier are duplicates if they share a real number and their keys match except for at most one typo-prone
    field, or if they share a key that has at most one distinct real number. Policies with different real numbers are
    never merged, nor are replaced ones.

    Survivor selection prefers a real number, then a status confirmed by the carrier's staged file, then a non-pending
    status, then the oldest row. The survivor's null dates are filled from its duplicates. The result is written to
    ``merged_policies``, together with ``policy_merges``, which maps each retired ID to its survivor.
    """
    tables = Tables(spark, data_dir, warehouse)
    policies = tables.read("policies")
    with Scratch(spark) as scratch, tables.warehouse.transaction() as transaction:
        groups = connected_groups(
            _deduplication_keys(policies.filter(~is_replaced())), scratch
        )
        members = scratch.keep(groups.withColumnRenamed("id", "policy_id"))
        survivors = scratch.keep(
            _select_survivors(
                with_proposals(match_staged(tables)).join(members, "policy_id")
            )
        )

        non_duplicates = policies.join(members, "policy_id", "left_anti").withColumn(
            "entries", lit(1).cast("bigint")
        )
        transaction.replace(
            "merged_policies", non_duplicates.unionByName(survivors.drop("group_id"))
        )
        merges = members.join(
            survivors.selectExpr("group_id", "policy_id AS survivor_id"), "group_id"
        )
        transaction.replace(
            "policy_merges", merges.filter("policy_id != survivor_id").drop("group_id")
        )
    return tables.warehouse.read("merged_policies")


def _filter_selective_numbers(policies: DataFrame) -> DataFrame:
    with_counts = with_group_aggregates(
        policies.filter(is_real_number()),
        ["policy_number"],
        salt_by="policy_id",
        holders=count("*"),
    )
    return with_counts.filter(col("holders").between(2, MAX_HOLDERS))


def _deduplication_keys(policies: DataFrame) -> DataFrame:
    """Return ``(id, handle)`` rows, where ``handle`` is a match key shared only by duplicate policies."""
    fields = {name: get("fields", i) for i, name in enumerate(KEY_FIELDS)}
    fuzzy_keys = [
        concat_ws(
            "_",
            lit("+".join(match_fields)),
            *(fields[name] for name in (*TELLING_FIELDS, *match_fields)),
        )
        for match_fields in combinations(SLIP_PRONE_FIELDS, len(SLIP_PRONE_FIELDS) - 1)
    ]
    with_key_fields = evaluate_once(
        policies.filter(is_real_number()), fields=ZIP_KEY.fields(lower("identity_key"))
    )
    by_number = (
        with_key_fields.filter("fields IS NOT NULL")
        .withColumn("person", explode(array(*fuzzy_keys)))
        .selectExpr(
            "policy_id AS id",
            "concat(carrier_id, '#', person, '_', policy_number) AS handle",
        )
    )

    at_most_one_number = F.min(placeholder_as_null()).eqNullSafe(
        F.max(placeholder_as_null())
    )
    is_duplicate = at_most_one_number & (count("*") > 1)
    flagged = with_group_aggregates(
        policies, ["carrier_id", "identity_key"], salt_by="policy_id", same=is_duplicate
    )
    by_key = flagged.filter("same").selectExpr(
        "policy_id AS id", "concat(carrier_id, '@', identity_key) AS handle"
    )
    return by_number.unionByName(by_key)


def _select_survivors(entries: DataFrame) -> DataFrame:
    """Select one surviving policy per ``group_id``, given the group's policies and their proposed updates."""
    is_confirmed = (
        status_by_tenure("offer.first.early_status", "offer.first.late_status")
        == comparable_status()
    )
    is_decided = isnotnull("status") & ~is_pending()
    criteria = [
        coalesce(criterion, lit(False))
        for criterion in (is_real_number(), is_confirmed, is_decided)
    ]
    survivor = min_by(
        struct(*columns_of("policies")),
        struct(*(~criterion for criterion in criteria), "policy_id"),
    )
    groups = entries.groupBy("group_id").agg(
        survivor.alias("best"),
        count("*").alias("entries"),
        *(F.min(name).alias(f"any_{name}") for name in DATES),
    )
    filled = groups.select("*", "best.*").withColumns(
        {name: coalesce(name, f"any_{name}") for name in DATES}
    )
    return filled.select("group_id", *columns_of("policies"), "entries")
