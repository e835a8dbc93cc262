"""Match staged feed rows to policies.

A row is matched by policy number (tier ``exact``), then by number without the carrier's prefix (``prefix``), then by
identity key (``identity``). The tier depends only on which policies have the number, so it is assigned before the join:
every row and policy gets one join key, ``link`` (a number or an identity key), and they match on feed and link.

Both sides can therefore be pre-aggregated by join key. A number shared by a million rows and a million policies costs
two million rows of work, not their product; only ``Matching.pairs`` produces the full many-to-many join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from feedmend.concurrency import run_concurrently
from feedmend.feeds import FEEDS, Feed, Feeds, feed_has, per_feed
from feedmend.functions.numbers import (
    is_placeholder,
    is_real_number,
    placeholder_as_null,
)
from feedmend.functions.statuses import status_by_tenure, is_replaced
from feedmend.functions.text import strip_prefix
from feedmend.operators.codes import translate_statuses
from feedmend.operators.policies import match_key
from feedmend.operators.skew import (
    semi_join,
    anti_join,
    lookup,
    salted_join,
    split_by_bloom_filter,
    with_group_aggregates,
)
from feedmend.storage.scratch import Scratch

EXACT = "exact"
PREFIX = "prefix"
IDENTITY = "identity"
JOIN_KEYS = ("feed", "link")

# Values of the ``standing`` column: how a policy number matches a feed's policies.
_HELD = "held"
_AMBIGUOUS = "ambiguous"
_HELD_WITHOUT_PREFIX = "held without prefix"


def unprefixed_number(
    feeds: Feeds = FEEDS, number: Column | str = "policy_number"
) -> Column:
    """Return the policy number without its feed's prefix, or null if it has no such prefix."""
    return strip_prefix(number, _prefix(feeds))


def prepare_rows(
    rows: DataFrame,
    code_maps: DataFrame,
    feeds: Feeds = FEEDS,
    file: Sequence[str] = ("feed",),
) -> DataFrame:
    """Add the columns needed for matching that do not depend on the policies.

    These are the translated status and, per policy number and ``file``: the ``repeated`` flag, ``last_line_no``,
    and the ``dates`` that a patch would use. Rows where ``is_staged`` is false only contribute dates.
    """
    if "is_staged" not in rows.columns:
        rows = rows.withColumn("is_staged", lit(True))
    has_usable_dates = isnotnull("issued_date") | ~feed_has(
        feeds, lambda feed: feed.dates_need_issue_date
    )
    group_keys = [*file, "policy_number"]
    hashed = rows.withColumn("listing", xxhash64(*group_keys))
    # Most numbers occur once per file. Those rows need no aggregation, so they can skip the shuffle.
    possible_duplicates, unique_rows = split_by_bloom_filter(
        hashed, hashed.groupBy("listing").count().filter("count > 1"), ["listing"]
    )
    dates = struct("issued_date", "term_date")
    unique_row_cols = {
        "repeated": lit(False),
        "last_line_no": col("line_no"),
        "dates": when(has_usable_dates, dates),
    }
    keys_not_null = reduce(and_, map(isnotnull, group_keys))
    unique_rows = unique_rows.withColumns(
        {name: when(keys_not_null, value) for name, value in unique_row_cols.items()}
    )
    with_aggregates = with_group_aggregates(
        possible_duplicates,
        group_keys,
        salt_by="line_no",
        repeated=expr("count_if(is_staged) > 1"),
        last_line_no=expr("max(line_no) FILTER (WHERE is_staged)"),
        dates=max_by(dates, when(has_usable_dates, col("line_no"))),
    )
    staged = (
        with_aggregates.unionByName(unique_rows)
        .filter("is_staged")
        .drop("is_staged", "listing")
    )
    return translate_statuses(staged, code_maps, feeds)


@dataclass(frozen=True)
class Matching:
    """Prepared ``rows`` (with their ``tier``) and ``policies``, both keyed by ``link``. A null key never matches."""

    rows: DataFrame
    policies: DataFrame
    feeds: Feeds

    def stored(self, scratch: Scratch) -> "Matching":
        """Materialize both sides for reuse, dropping policies that have no feed."""
        tasks = [
            partial(scratch.keep, df)
            for df in (self.rows, self.policies.filter("feed IS NOT NULL"))
        ]
        return Matching(*run_concurrently(self.rows.sparkSession, tasks), self.feeds)

    def pairs(self) -> DataFrame:
        """Return every matching (row, policy) pair, with the row's status translated for that policy."""
        rows = self.rows.select(
            *JOIN_KEYS, "line_no", "tier", "early_status", "late_status"
        )
        pairs = salted_join(
            self.policies.select(*JOIN_KEYS, "policy_id", "days_in_force"),
            rows,
            JOIN_KEYS,
            salt_by="policy_id",
        )
        return pairs.select(
            "feed", "line_no", "policy_id", "tier", status_by_tenure().alias("status")
        )

    def matched_rows(self) -> DataFrame:
        return semi_join(self.rows, self.policies, JOIN_KEYS)

    def unmatched_rows(self) -> DataFrame:
        return anti_join(self.rows, self.policies, JOIN_KEYS, scatter_by="line_no")

    def unmatched_policies(self) -> DataFrame:
        return anti_join(
            self.policies.filter("feed IS NOT NULL"),
            self.rows,
            JOIN_KEYS,
            scatter_by="policy_id",
        )

    def rejects(self) -> DataFrame:
        """Return matched rows with an unmapped status, plus the count and lowest id of their matching policies."""
        policy_stats = self.policies.groupBy(*JOIN_KEYS).agg(
            count("*").alias("policy_count"),
            F.min("policy_id").alias("first_policy_id"),
        )
        rejected = lookup(
            self.rows.filter("late_status IS NULL"), policy_stats, JOIN_KEYS, "inner"
        )
        return rejected.select(
            "feed",
            "line_no",
            "policy_number",
            "raw_status",
            "tier",
            "policy_count",
            "first_policy_id",
        )


def match(
    rows: DataFrame,
    policies: DataFrame,
    feeds: Feeds = FEEDS,
    scope_cols: Sequence[str] = (),
) -> Matching:
    """Assign join keys to prepared rows and policies. Both must have a ``feed`` column.

    Ambiguity is checked across all carriers. If the rows have a ``file_no``, ``doubted_in`` holds the files that list
    a policy's ambiguous number. ``scope_cols`` are columns of both tables that define independently matched groups.
    """
    number_keys = [*scope_cols, "feed", "number"]
    match_stats = _number_match_stats(policies, feeds, scope_cols)
    rows_with_stats = lookup(
        rows.withColumn("number", placeholder_as_null()),
        match_stats,
        number_keys,
        scatter_by="line_no",
    )
    keyed_rows = rows_with_stats.withColumn("tier", _match_tier(feeds)).withColumn(
        "link", _row_join_key(feeds)
    )

    if any(feed.resolves_ambiguity for feed in feeds):
        # Policies with an ambiguous number fall back to the identity tier only if a file lists that number.
        resolves_ambiguity = coalesce(
            feed_has(feeds, lambda feed: feed.resolves_ambiguity), lit(False)
        )
        eligible_rows = rows.filter(resolves_ambiguity)
        eligible_policies = policies.filter(resolves_ambiguity).withColumn(
            "number", placeholder_as_null()
        )
        file_nos = (
            collect_set("file_no")
            if "file_no" in rows.columns
            else array().cast("array<bigint>")
        )
        files_by_number = (
            eligible_rows.withColumnRenamed("policy_number", "number")
            .groupBy(*number_keys)
            .agg(file_nos.alias("doubted_in"))
        )
        ambiguous_numbers = lookup(
            match_stats.filter(col("standing") == _AMBIGUOUS).drop("standing"),
            files_by_number,
            number_keys,
            "inner",
        )
        eligible_policies = lookup(
            eligible_policies, ambiguous_numbers, number_keys, scatter_by="policy_id"
        )
        policies = eligible_policies.unionByName(
            policies.filter(~resolves_ambiguity), allowMissingColumns=True
        )
    else:
        policies = policies.withColumn("doubted_in", lit(None).cast("array<bigint>"))
    keyed_policies = policies.withColumn("link", _policy_join_key(feeds))
    return Matching(
        keyed_rows.drop("number", "standing"), keyed_policies.drop("number"), feeds
    )


def number_join_key(number: Column | str) -> Column:
    return concat(lit("#"), number)


def _number_match_stats(
    policies: DataFrame, feeds: Feeds, scope_cols: Sequence[str]
) -> DataFrame:
    """Return ``(feed, number, standing)`` for every number that would match a policy of that feed."""
    number = col("policy_number").alias("number")
    policy_numbers = policies.filter(is_real_number()).select(
        *scope_cols, number, _visible_feed(feeds).alias("feed")
    )
    if not any(feed.resolves_ambiguity for feed in feeds):
        policy_numbers = policy_numbers.filter("feed IS NOT NULL")
    if any(feed.number_prefix for feed in feeds):
        variants = array("number", concat(_prefix(feeds), "number"))
        candidates = policy_numbers.select(
            *scope_cols, "feed", posexplode(variants).alias("prefixes", "number")
        )
    else:
        candidates = policy_numbers.withColumn("prefixes", lit(0))
    stats_by_feed = candidates.groupBy(*scope_cols, "number").agg(
        *map(_feed_match_stats, feeds)
    )
    return stats_by_feed.unpivot(
        [*scope_cols, "number"], None, "feed", "standing"
    ).filter("standing IS NOT NULL")


# These expressions are cached because every reconciliation pass would otherwise rebuild them.


@cache
def _prefix(feeds: Feeds) -> Column:
    return per_feed(feeds, lambda feed: lit(feed.number_prefix).cast("string"))


@cache
def _visible_feed(feeds: Feeds) -> Column:
    is_hidden = feed_has(feeds, lambda feed: feed.hides_replaced) & is_replaced()
    return when(~is_hidden, col("feed"))


@cache
def _feed_match_stats(feed: Feed) -> Column:
    in_feed = col("feed") == feed.name
    is_exact = col("prefixes") == 0
    has_exact_match = bool_or(in_feed & is_exact)
    is_shared = count_if(is_exact) > 1 if feed.resolves_ambiguity else lit(False)
    match_state = (
        when(has_exact_match & is_shared, _AMBIGUOUS)
        .when(has_exact_match, _HELD)
        .when(bool_or(in_feed), _HELD_WITHOUT_PREFIX)
    )
    return match_state.alias(feed.name)


@cache
def _match_tier(feeds: Feeds) -> Column:
    """Return a row's match tier. A duplicated number with no exact match is too unreliable to write to a policy."""
    match_state = col("standing")
    is_disallowed_duplicate = col("repeated") & ~feed_has(
        feeds, lambda feed: feed.keeps_repeats
    )
    return (
        when(match_state == _HELD, EXACT)
        .when(match_state == _AMBIGUOUS, IDENTITY)
        .when(isnull("policy_number") | is_disallowed_duplicate, None)
        .when(match_state == _HELD_WITHOUT_PREFIX, PREFIX)
        .otherwise(IDENTITY)
    )


@cache
def _row_join_key(feeds: Feeds) -> Column:
    tier = col("tier")
    return (
        when(tier == EXACT, number_join_key("policy_number"))
        .when(tier == PREFIX, number_join_key(unprefixed_number(feeds)))
        .when(tier == IDENTITY, _identity_join_key("identity_key"))
    )


@cache
def _policy_join_key(feeds: Feeds) -> Column:
    use_identity_key = is_placeholder() | isnotnull("doubted_in")
    join_key = when(use_identity_key, _identity_join_key(match_key(feeds))).otherwise(
        number_join_key("policy_number")
    )
    return when(_visible_feed(feeds).isNotNull(), join_key)


def _identity_join_key(key: Column | str) -> Column:
    return concat(lit("@"), key)
