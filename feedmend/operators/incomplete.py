"""Records without identity data. They can only be looked up by number, so their changes are proposed, not applied."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lower,
    min_by,
    struct,
    when,
)

from feedmend.feeds import Feed
from feedmend.functions.numbers import is_real_number
from feedmend.functions.statuses import status_by_tenure, is_pending, is_replaced
from feedmend.operators.codes import translate_statuses
from feedmend.operators.matching import unprefixed_number
from feedmend.operators.skew import lookup
from feedmend.sources.layout import POSITION

UNMATCHED, PROPOSED = "unmatched", "proposed"


def look_up_incomplete(
    feed: Feed,
    canonical: DataFrame,
    policies: DataFrame,
    code_maps: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the matched policy, reported status and ``outcome`` for each canonical row that is not staged.

    The policy number is matched case-insensitively, first as written and then without the feed's prefix. Replaced
    policies are excluded, and the lowest id wins if several match. ``policies`` must have a ``feed`` column. ``within``
    lists additional join keys.
    """
    rows = translate_statuses(canonical.filter("NOT is_staged"), code_maps, (feed,))
    policy_by_number = (
        policies.filter((col("feed") == feed.name) & is_real_number() & ~is_replaced())
        .groupBy(*within, lower("policy_number").alias("number"))
        .agg(
            min_by(struct("policy_id", "status", "days_in_force"), "policy_id").alias(
                "holder"
            )
        )
    )
    for match_col, number in (
        ("as_written", col("policy_number")),
        ("without_prefix", unprefixed_number((feed,))),
    ):
        keyed = rows.withColumn("number", lower(number))
        rows = lookup(
            keyed,
            policy_by_number.withColumnRenamed("holder", match_col),
            [*within, "number"],
            scatter_by="line_no",
        )

    with_policy = rows.withColumn(
        "holder", coalesce("as_written", "without_prefix")
    ).selectExpr(
        "*", "holder.policy_id", "holder.days_in_force", "holder.status AS old_status"
    )
    outcome = (
        when(isnull("policy_id"), UNMATCHED)
        .when(isnull("status"), "unmapped")
        .when(expr("status = old_status"), "unchanged")
        .when(is_pending(), "pending")
        .otherwise(PROPOSED)
    )
    return with_policy.withColumn(
        "status", when(isnotnull("policy_id"), status_by_tenure())
    ).select(
        *POSITION,
        col("policy_number").alias("feed_number"),
        "policy_id",
        "status",
        outcome.alias("outcome")
    )


def proposal_report(outcomes: DataFrame, records: DataFrame) -> DataFrame:
    """Return the proposed changes joined to their full source records."""
    proposed = outcomes.filter(col("outcome") == PROPOSED)
    return proposed.selectExpr(
        *POSITION, "policy_id", "status AS proposed_status"
    ).join(records, list(POSITION))
