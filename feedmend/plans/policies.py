"""Extracts, data quality checks and statistics for the policy table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnull,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from feedmend.functions.numbers import is_placeholder, is_real_number, normalize_number
from feedmend.functions.statuses import (
    ACTIVE,
    DECEASED,
    TERMINATED,
    WITHDRAWN,
    is_early_tenure,
)
from feedmend.operators.policies import comparable_status, match_key
from feedmend.plans.reconcile import policies_with_feed
from feedmend.sources.tables import Tables

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def feed_policy_extract(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each feed's policies, normalized for matching."""
    policies = policies_with_feed(Tables(spark, data_dir, warehouse)).filter(
        "feed IS NOT NULL"
    )
    return policies.withColumn("policy_number", normalize_number()).select(
        "policy_id",
        "feed",
        "policy_number",
        concat("feed", lit("_"), "policy_number").alias("qualified_number"),
        match_key().alias("match_key"),
        "days_in_force",
        comparable_status().alias("compare_status"),
    )


def policy_number_multiplicity(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count the policies and distinct carriers for each real policy number."""
    by_number = (
        Tables(spark, data_dir, warehouse)
        .read("policies")
        .filter(is_real_number())
        .groupBy("policy_number")
    )
    counts = by_number.agg(
        count("*").alias("holders"), count_distinct("carrier_id").alias("carrier_count")
    )
    return counts.withColumn("ambiguous", col("holders") > 1)


def policy_date_audit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return one row per failed check: a date required by the policy's status is missing, or dates are out of order."""
    status = col("status")
    checks = {
        "no_approval_date": (status == ACTIVE) & isnull("approval_date"),
        "no_withdrawn_date": (status == WITHDRAWN) & isnull("withdrawn_date"),
        "no_termination_date": status.isin(TERMINATED, DECEASED)
        & isnull("termination_date"),
        "ends_before_approval": least("withdrawn_date", "termination_date")
        < col("approval_date"),
    }
    problem = explode(
        array(*(when(failed, name) for name, failed in checks.items()))
    ).alias("problem")
    check_results = (
        Tables(spark, data_dir, warehouse)
        .read("policies")
        .select("policy_id", problem, "status", "synced")
    )
    return check_results.filter("problem IS NOT NULL")


def days_in_force_quantiles(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Summarize days in force by feed and status: exact counts and approximate quantiles from a mergeable sketch."""
    policies = policies_with_feed(Tables(spark, data_dir, warehouse)).filter(
        "feed IS NOT NULL AND status IS NOT NULL"
    )
    finite = policies.filter(F.abs("days_in_force") < float("inf"))
    stats = finite.groupBy("feed", "status").agg(
        count("*").alias("policy_count"),
        count_if(is_early_tenure()).alias("under_90"),
        percentile_approx(
            "days_in_force", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return stats.withColumns(
        {name: get("quantiles", i) for i, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def frequent_policy_numbers(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    min_share: float = 0.002,
) -> DataFrame:
    """Find values that make up at least ``min_share`` of non-null policy numbers: placeholders entered by clerks.

    A frequent-items sketch yields at most 2 / ``min_share`` candidates, with no false negatives. Only those are
    broadcast and counted exactly, so the many numbers that occur once are never shuffled.
    """
    numbers = (
        Tables(spark, data_dir, warehouse)
        .read("policies")
        .select("policy_number")
        .dropna()
    )
    sketch = numbers.freqItems(["policy_number"], support=min_share / 2)
    candidates = sketch.select(
        explode("policy_number_freqItems").alias("policy_number")
    )
    candidate_rows = numbers.join(broadcast(candidates), "policy_number", "left_semi")
    counts = candidate_rows.groupBy("policy_number").agg(count("*").alias("holders"))
    frequent = counts.filter("holders > 1").filter(
        try_divide("holders", lit(numbers.count())) >= min_share
    )
    return frequent.withColumn("is_placeholder", is_placeholder())
