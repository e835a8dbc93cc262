"""Prefilter rows that already agree with the CRM. Most do, and matching would shuffle each of them several times.

A policy number is unchanged (``undisputed``) if no row lists it, or if exactly one policy has it and that policy is not
replaced and agrees with all of the number's rows on feed, prefix and status. Those rows match only that policy and
propose no change to it, and no other row can match it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when, xxhash64

from feedmend.feeds import Feeds
from feedmend.functions.statuses import status_by_tenure, is_replaced
from feedmend.operators.closure import number_stem
from feedmend.operators.policies import comparable_status
from feedmend.operators.skew import apply_bloom_filter
from feedmend.storage.scratch import Scratch


def filter_change_candidates(
    rows: DataFrame, policies: DataFrame, feeds: Feeds, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Drop most unchanged numbers from prepared rows and policies. One matching pass still finds the same changes."""
    rows, policies = (
        df.withColumn("stem", number_stem(feeds)) for df in (rows, policies)
    )
    prefix = expr("left(policy_number, length(policy_number) - length(stem))")

    def fingerprint(status: Column | str) -> Column:
        return xxhash64("feed", prefix, status)

    row_hashes = rows.select(
        "stem",
        fingerprint("early_status").alias("early"),
        fingerprint("late_status").alias("late"),
    )
    policy_hashes = policies.select(
        "stem",
        when(~is_replaced(), fingerprint(comparable_status(feeds))).alias("held"),
        status_by_tenure(lit(True), lit(False)).alias("is_early"),
    )
    early_matches, late_matches = (
        f"min({name}) = min(held) AND max({name}) = min(held)"
        for name in ("early", "late")
    )
    is_unchanged = f"count(late) = 0 OR count(is_early) = 1 AND if(bool_or(is_early), {early_matches}, {late_matches})"
    by_number = row_hashes.unionByName(policy_hashes, allowMissingColumns=True).groupBy(
        "stem"
    )
    flagged = by_number.agg(expr(is_unchanged).alias("undisputed"))
    candidate_stems = scratch.keep(
        flagged.filter("stem IS NULL OR undisputed IS NOT TRUE").select("stem")
    )
    return tuple(
        apply_bloom_filter(df, candidate_stems, ["stem"]).drop("stem")
        for df in (rows, policies)
    )
