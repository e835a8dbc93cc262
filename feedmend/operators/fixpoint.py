"""Match rows and patch policies in file order until a fixpoint is reached.

One pass per file is not enough, and files cannot be merged: filling in or correcting a policy number *relinks* the
policy, which can create a match, remove one or make a number ambiguous. However, few patches relink, and none has an
effect outside its connected component (see ``closure``). So instead of running files and passes sequentially, each
iteration, or *sweep*, speculatively matches all files at once, assuming no relinks, and evaluates each policy's
proposals in file order.

For a component without a relink, that result is final. Any other component gets a *cutoff* (the ``halt`` column) after
the pass containing its first relink: results up to the cutoff are valid, and later ones are discarded. The next sweep
reads only those components, each resuming from its own file and pass. The number of sweeps therefore depends on the
longest chain of relinks in one component rather than the number of files, and the cost of every sweep after the first
is proportional to what changed.

A shared dummy number can produce a component so large that every file causes a relink in it, so nearly all of a sweep
would be discarded. To limit this, the file lookahead shrinks as long as relinks keep occurring.
"""

from dataclasses import dataclass
from datetime import date
from functools import cache, partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    inline,
    isnull,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from feedmend.concurrency import action_pool
from feedmend.feeds import FEEDS, Feeds
from feedmend.functions.numbers import (
    is_placeholder,
    is_real_number,
    placeholder_as_null,
)
from feedmend.functions.statuses import is_replaced
from feedmend.operators.changes import (
    PATCHED_FIELDS,
    evaluate_proposal,
    is_exception,
    patched_values,
    with_proposals_by_file,
)
from feedmend.operators.closure import (
    find_components,
    min_per_component,
    policy_vertex_id,
    row_vertex_id,
)
from feedmend.operators.disputes import filter_change_candidates
from feedmend.operators.evaluation import evaluate_once
from feedmend.operators.matching import match
from feedmend.operators.skew import lookup, apply_bloom_filter, split_by_bloom_filter
from feedmend.storage.scratch import Scratch

MAX_PASSES = 10
# Minimum number of files that a sweep reads past a cutoff. Does not affect results.
MIN_LOOKAHEAD = 4

_MOMENT = "struct<file_no: bigint, pass_no: bigint>"
_END = 2**62


@dataclass(frozen=True)
class FixpointResult:
    """The result of applying a sequence of files to the policies."""

    # The policies before the first file.
    start: DataFrame
    # One row per policy and ``file_no`` that proposed a change to it: the policy after that file, the proposal
    # (``offer``) that one more match would produce, the ``patches`` that changed it, and the flags ``altered``,
    # ``numbered`` (placeholder replaced by a real number) and ``exception``. ``former_number`` is the policy number
    # before that file.
    outcomes: DataFrame
    # Maximum number of passes for any file. Includes the last pass, which changes nothing unless the limit was reached.
    passes: int
    limit_reached: bool
    # Number of outcomes with each flag set.
    altered: int
    numbered: int
    exceptions: int

    @property
    def policies(self) -> DataFrame:
        """The policies after the last file."""
        altered = self.altered_policies()
        return altered.unionByName(self.start.join(altered, "policy_id", "left_anti"))

    @property
    def patches(self) -> DataFrame:
        """Every patch that altered a policy, with its ``feed``, ``file_no`` and ``pass_no``."""
        exploded = self.outcomes.select(
            "file_no", "policy_id", "feed", inline("patches")
        )
        return exploded.select("file_no", "pass_no", "policy_id", "feed", "patch.*")

    def altered_policies(self) -> DataFrame:
        """Return the latest version of each altered policy."""
        return self.alterations().drop("former_number")

    def alterations(self, *group_cols: Column) -> DataFrame:
        """Return each altered policy's latest version and earliest ``former_number``, grouped by ``group_cols``."""
        by_policy = self.outcomes.filter("altered").groupBy("policy_id", *group_cols)
        former_number = min_by("former_number", "file_no").alias("former_number")
        latest = by_policy.agg(
            former_number, max_by(struct(*self.start.columns), "file_no").alias("last")
        )
        return latest.select("last.*", *latest.columns[1:-1])

    def versions(self, after: bool = False) -> DataFrame:
        """Return policy versions for ``reachable_by_file``: the state before each file, or after it if ``after``."""
        since = col("file_no") + int(not after)
        updates = self.outcomes.filter("altered").select(
            *self.start.columns, since.alias("since")
        )
        first_updates = updates.groupBy("policy_id").agg(F.min("since").alias("until"))
        initial = self.start.join(first_updates, "policy_id", "left").withColumn(
            "since", lit(-_END)
        )
        next_since = lead("since").over(
            Window.partitionBy("policy_id").orderBy("since")
        )
        return initial.unionByName(updates.withColumn("until", next_since)).fillna(
            {"until": _END}
        )


def settle(
    rows: DataFrame,
    policies: DataFrame,
    today: date,
    scratch: Scratch,
    feeds: Feeds = FEEDS,
    max_passes: int = MAX_PASSES,
) -> FixpointResult:
    """Apply files in ``file_no`` order, repeating passes over each until a pass changes nothing.

    ``rows`` must be prepared and should be materialized; without a ``file_no`` column they are treated as one file.
    ``policies`` must have a ``feed`` column and include all other carriers' policies whose numbers appear in ``rows``.

    Matches depend only on real numbers and on which policies are replaced. A pass that changes neither leaves every
    proposal unchanged, and applying a proposal is idempotent. So both the pass that would confirm convergence and the
    final match for the exception report can be skipped.
    """
    spark = rows.sparkSession
    if "file_no" not in rows.columns:
        rows = rows.withColumn("file_no", lit(1).cast("bigint"))
    static_cols = [*policies.drop(*PATCHED_FIELDS).columns, "anchor"]
    null_cutoff = lit(None).cast(_MOMENT).alias("halt")
    sweeps = []
    cutoffs_by_sweep = []
    lookahead = 0
    remaining_files = 0
    with action_pool(spark, 2) as submit:
        components_future = submit(
            partial(find_components, rows, policies, feeds, scratch)
        )
        rows = rows.select("*", row_vertex_id(feeds), null_cutoff)
        remaining_policies = policies.select("*", policy_vertex_id(feeds), null_cutoff)
        for sweep_no in count():
            in_lookahead = isnull("halt") | (_files_after_cutoff() <= lookahead)
            inputs = (
                (rows.filter(in_lookahead), remaining_policies)
                if sweep_no
                else filter_change_candidates(rows, remaining_policies, feeds, scratch)
            )
            evaluated = _sweep(*inputs, today, feeds, max_passes).select(
                *static_cols, "visits", "relink"
            )
            sweep, metrics = scratch.keep_and_measure(
                evaluated, relinks=F.count("relink")
            )
            sweeps.append(
                sweep.select(
                    *static_cols, lit(sweep_no).alias("sweep_no"), inline("visits")
                )
            )
            if not metrics["relinks"] and lookahead >= remaining_files:
                break
            components = (
                cutoffs_by_sweep[-1] if cutoffs_by_sweep else components_future.result()
            )
            cutoffs = scratch.keep(
                min_per_component(
                    _candidate_cutoffs(sweep, rows.filter(~in_lookahead)),
                    components,
                    "halt",
                )
            )
            cutoffs_by_sweep.append(cutoffs.withColumn("sweep_no", lit(sweep_no)))
            if not sweep_no:
                # Most components converge in the first sweep. Filter them out early to avoid shuffling them.
                rows, remaining_policies, sweep = (
                    apply_bloom_filter(df, cutoffs, ["anchor"])
                    for df in (rows, remaining_policies, sweep)
                )
            policies_future = submit(
                partial(
                    scratch.keep,
                    _policies_at_cutoff(remaining_policies, sweep, cutoffs),
                )
            )
            rows, row_metrics = scratch.keep_and_measure(
                _rows_from_cutoff(rows, cutoffs), files=F.max(_files_after_cutoff())
            )
            remaining_policies, remaining_files = (
                policies_future.result(),
                row_metrics["files"],
            )
            next_lookahead = lookahead // 2 if metrics["relinks"] else lookahead * 4
            lookahead = (
                max(next_lookahead, MIN_LOOKAHEAD) if sweep_no else remaining_files
            )

    totals = {name: count_if(name) for name in ("altered", "numbered")} | {
        "exceptions": count_if("exception")
    }
    outcomes, metrics = scratch.keep_and_measure(
        _aggregate_outcomes(
            sweeps,
            cutoffs_by_sweep,
            policies.drop("policy_id", *PATCHED_FIELDS).columns,
            feeds,
        ),
        **totals,
        **pass_counts(max_passes),
    )
    return FixpointResult(policies, outcomes, **metrics)


def pass_counts(max_passes: int = MAX_PASSES) -> dict[str, Column]:
    """Return the aggregate expressions that compute ``passes`` and ``limit_reached`` from outcomes."""
    last_changed_pass = coalesce(F.max(array_max("patches.pass_no")), lit(0)).cast(
        "int"
    )
    return {
        "passes": least(last_changed_pass + 1, lit(max_passes)),
        "limit_reached": last_changed_pass == max_passes,
    }


def _sweep(
    rows: DataFrame, policies: DataFrame, today: date, feeds: Feeds, max_passes: int
) -> DataFrame:
    """Return policies with proposed changes, their evaluations (``visits``) and their first ``relink`` position."""
    with_proposals = with_proposals_by_file(match(rows, policies, feeds)).filter(
        "feed IS NOT NULL"
    )
    with_proposals = with_proposals.withColumn("given", patched_values())
    data_types = (with_proposals.schema[name].dataType for name in ("offers", "given"))
    evaluated = evaluate_once(
        with_proposals, visits=_evaluate_passes(today, feeds, max_passes, *data_types)
    ).filter("array_size(visits) > 0")
    return evaluated.withColumn("relink", _first_relink())


@cache
def _evaluate_passes(
    today: date, feeds: Feeds, max_passes: int, offers: ArrayType, values: DataType
) -> Column:
    """Evaluate a policy's proposals in order. Beyond ``max_passes``, proposals are recorded but not applied."""

    def append_evaluation(acc: Column, proposal: Column) -> Column:
        previous = coalesce(try_element_at(acc, lit(-1))["current"], "given")
        pass_no = when(
            col("halt.file_no") == proposal["file_no"], col("halt.pass_no") + 1
        ).otherwise(1)

        def build_evaluation(patch: Column, current: Column) -> Column:
            return struct(
                proposal["file_no"],
                proposal["offer"],
                pass_no,
                previous,
                patch,
                current,
            ).cast(evaluation_type)

        evaluated = evaluate_proposal(
            proposal["offer"],
            previous,
            pass_no <= max_passes,
            today,
            feeds,
            build_evaluation,
        )
        return concat(acc, evaluated)

    evaluation_type = StructType(list(offers.elementType.toNullable())).add(
        "pass_no", "long"
    )
    for name in ("previous", "patch", "current"):
        evaluation_type.add(name, values.toNullable())
    return aggregate(
        "offers", array().cast(ArrayType(evaluation_type)), append_evaluation
    )


@cache
def _first_relink() -> Column:
    def match_fields(values: Column) -> Column:
        number = placeholder_as_null(values["policy_number"])
        replaced = is_replaced(values["status"])
        return struct(number.alias("number"), replaced.alias("replaced"))

    first = get(
        F.filter(
            "visits",
            lambda x: match_fields(x["previous"]) != match_fields(x["current"]),
        ),
        0,
    )
    return first.dropFields("offer", "previous", "patch", "current")


def _files_after_cutoff() -> Column:
    return col("file_no") - col("halt.file_no")


def _candidate_cutoffs(sweep: DataFrame, deferred_rows: DataFrame) -> DataFrame:
    """Return candidate cutoffs: after a pass that relinks, and before the first pass of each deferred file."""
    relinks = sweep.filter("relink IS NOT NULL").selectExpr("anchor", "relink AS halt")
    return relinks.union(
        deferred_rows.selectExpr("anchor", "struct(file_no, 0L AS pass_no)")
    )


def _rows_from_cutoff(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return the rows of components that have a cutoff, from the cutoff file onward."""
    return lookup(
        rows.drop("halt"), cutoffs.drop("circle"), ["anchor"], "inner"
    ).filter(_files_after_cutoff() >= 0)


def _policies_at_cutoff(
    policies: DataFrame, sweep: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    """Return the policies of components that have a cutoff, as of that cutoff."""
    valid_evaluations = F.filter(
        "visits", lambda x: x["file_no"] <= col("halt.file_no")
    )
    current = coalesce(
        try_element_at(valid_evaluations, lit(-1))["current"], patched_values()
    )
    remaining_policies = lookup(
        policies.drop("halt"), cutoffs.drop("circle"), ["anchor"], "inner"
    )
    joined = remaining_policies.join(
        sweep.select("policy_id", "visits"), "policy_id", "left"
    )
    return joined.withColumn("current", current).select(
        *policies.drop(*PATCHED_FIELDS).columns, "current.*"
    )


def _aggregate_outcomes(
    sweeps: list[DataFrame],
    cutoffs_by_sweep: list[DataFrame],
    static_cols: list[str],
    feeds: Feeds,
) -> DataFrame:
    """Aggregate evaluations by policy and file, discarding those past a cutoff."""
    if cutoffs_by_sweep:
        maybe_cut_off, converged = split_by_bloom_filter(
            sweeps[0], cutoffs_by_sweep[0], ["anchor"]
        )
        evaluations = reduce(DataFrame.unionByName, sweeps[1:], maybe_cut_off)
        evaluations = lookup(
            evaluations,
            reduce(DataFrame.unionByName, cutoffs_by_sweep),
            ["sweep_no", "anchor"],
        )
        evaluations = evaluations.unionByName(converged, allowMissingColumns=True)
    else:
        evaluations = sweeps[0].withColumn("halt", lit(None).cast(_MOMENT))
    by_file = evaluations.filter("halt IS NULL OR file_no <= halt.file_no").groupBy(
        "policy_id", "file_no"
    )
    aggregated = by_file.agg(
        *(F.first(name).alias(name) for name in static_cols),
        min_by("previous", "pass_no").alias("original"),
        max_by("current", "pass_no").alias("current"),
        expr(
            "first(offer) FILTER (WHERE halt IS NULL OR file_no < halt.file_no) AS offer"
        ),
        expr(
            "collect_list(struct(pass_no, patch)) FILTER (WHERE previous != current) AS patches"
        ),
    )
    flags = {
        "altered": col("original") != col("current"),
        "numbered": is_placeholder("original.policy_number") & is_real_number(),
        "exception": is_exception(feeds),
    }
    flattened = aggregated.selectExpr(
        "*", "current.*", "original.policy_number AS former_number"
    )
    return flattened.withColumns(flags).drop("original", "current")
