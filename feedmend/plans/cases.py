"""Jobs that process unmatched feed records and their review cases.

Each job that reads pending files commits its own cursor, so on a shared warehouse it processes every file once,
whether it runs before or after the update.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    max_by,
    min_by,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from feedmend.concurrency import run_concurrently
from feedmend.feeds import ALDER, FEEDS, MOORLAND, Feed, feed_has
from feedmend.functions.dates import BUSINESS_DATE
from feedmend.functions.numbers import is_placeholder, is_real_number
from feedmend.operators import cases
from feedmend.operators.deliveries import list_backlog
from feedmend.operators.incomplete import UNMATCHED, look_up_incomplete, proposal_report
from feedmend.operators.matching import unprefixed_number
from feedmend.operators.skew import (
    anti_join,
    lookup,
    apply_bloom_filter,
    with_group_aggregates,
)
from feedmend.operators.staging import canonical_rows
from feedmend.plans.policy_book import PolicyUpdater, ReconciledBatch
from feedmend.plans.reconcile import policies_with_feed
from feedmend.plans.update import raise_failures, update_feeds
from feedmend.sources.archive import Archive
from feedmend.sources.layout import POSITION
from feedmend.sources.tables import Tables, columns_of
from feedmend.storage.scratch import Scratch, persist_result
from feedmend.storage.warehouse import Transaction

# Table of the cases opened by the current or latest run of ``update_and_open_cases``.
RUN_CASES = "update_cases"
_RUN_CASE_SCHEMA = (
    "file_path string, line_no bigint, source string, policy_number string, owner_id bigint, record_type_id bigint, "
    "status string, origin string, reason string, subject string, details string"
)

# Maps each label in a Moorland case's details to its source column.
MOORLAND_DETAILS = {
    "Policy Number": "policy_number",
    "Policy Status": "policy_status",
    "Effective Date": "eff_date",
    "State": "jurisdiction",
    "Last Name": "last_name",
    "First Name": "first_name",
    "Birth Date": "birth_date",
    "Product Type": "product_type",
}


def match_incomplete_policies(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Match the incomplete policies in Moorland's pending files by number, and write a report of proposed changes."""
    tables = Tables(spark, data_dir, warehouse)
    with _process_backlog(tables, MOORLAND, "incomplete proposals") as pending:
        outcomes = persist_result(
            _incomplete_outcomes(tables, pending.rows, pending.policies)
        )
        report = proposal_report(outcomes, pending.records)
        pending.transaction.append(
            "incomplete_proposals", report, format="csv", skip_empty=True
        )
    return outcomes


def open_alder_review_cases(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Open a case containing the full record as JSON for each unmatched record in Alder's pending files.

    Records that are duplicated within a file are skipped entirely.
    """
    tables = Tables(spark, data_dir, warehouse)
    with _process_backlog(tables, ALDER, "alder cases") as pending:
        unmatched = _unmatched_alder_records(
            tables, pending.records, pending.rows, pending.policies, pending.scratch
        )
        return _open_cases(tables, pending.transaction, ALDER, unmatched).drop(
            "details"
        )


def open_moorland_review_cases(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Open cases for unmatched records in Moorland's pending files whose number is not found under any carrier.

    Policy numbers already mentioned in a CRM case are skipped. For each remaining number, cases are opened only from
    the oldest qualifying file.
    """
    tables = Tables(spark, data_dir, warehouse)
    with _process_backlog(tables, MOORLAND, "moorland cases") as pending:
        orphans = _unmatched_moorland_rows(
            tables, pending.rows, pending.policies, tables.read("policies")
        )
        unmentioned = cases.with_mentions(orphans, tables.read("review_cases")).filter(
            "case_count = 0"
        )
        candidates = pending.scratch.keep(
            unmentioned.select(*POSITION, "policy_number")
        )
        oldest_file = min_by("file_path", MOORLAND.sort_key(col("file_path")))
        earliest = with_group_aggregates(
            candidates, ["policy_number"], "line_no", oldest=oldest_file
        ).filter("file_path = oldest")
        case_records = _moorland_records_at(earliest, pending.records)
        return _open_cases(tables, pending.transaction, MOORLAND, case_records).drop(
            "description"
        )


def open_incomplete_review_cases(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Open a case for each incomplete record in Moorland's pending files whose number matches no policy."""
    tables = Tables(spark, data_dir, warehouse)
    with _process_backlog(tables, MOORLAND, "incomplete cases") as pending:
        unmatched = _incomplete_outcomes(tables, pending.rows, pending.policies).filter(
            col("outcome") == UNMATCHED
        )
        case_records = _moorland_records_at(unmatched, pending.records)
        return _open_cases(tables, pending.transaction, MOORLAND, case_records).drop(
            "description"
        )


def update_and_open_cases(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    today: date = BUSINESS_DATE,
) -> DataFrame:
    """Update all feeds and open cases for each file's unmatched records in the same commit as that file.

    Opens the same kinds of cases as the three ``open_*_review_cases`` jobs, distinguished by ``source``. Records are
    matched against the post-update policies, except for incomplete records, which use the pre-update policies.
    A ``moorland`` case is skipped if this run has already opened any case for the same policy number.
    Returns all cases opened by this run, including those from its earlier attempts.
    """
    tables = Tables(spark, data_dir, warehouse)
    store = tables.warehouse
    common_columns = cases.common_case_columns(tables.read("crm_records"))
    if not store.state.get("opening cases"):
        with store.transaction() as transaction:
            transaction.replace(
                RUN_CASES, spark.createDataFrame([], _RUN_CASE_SCHEMA).limit(0)
            )
            if "review_cases" not in store:
                null_position = {
                    "file_path": lit(None).cast("string"),
                    "line_no": lit(None).cast("bigint"),
                }
                transaction.replace(
                    "review_cases",
                    tables.read("review_cases").withColumns(null_position),
                )
            transaction.state["opening cases"] = True
    prior_cases = store.read("review_cases").join(
        store.read(RUN_CASES), list(POSITION), "left_anti"
    )

    with Scratch(spark) as scratch:
        mentioned = scratch.keep(
            cases.build_mention_index(prior_cases).select("token").distinct()
        )
        raise_failures(
            update_feeds(
                PolicyUpdater(
                    tables,
                    today,
                    also=partial(_batch_cases, tables, common_columns, mentioned),
                )
            )
        )
    with store.transaction() as transaction:
        transaction.state["opening cases"] = False
    return store.read(RUN_CASES)


def orphan_case_coverage(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """For each staged number not in the policy table, return the count and first ID of the cases that mention it."""
    tables = Tables(spark, data_dir, warehouse)
    numbers = (
        tables.read("staged_rows")
        .filter(feed_has(FEEDS))
        .select("feed", "policy_number")
        .distinct()
    )
    return cases.with_mentions(
        cases.filter_unknown_numbers(numbers, tables.read("policies")),
        tables.read("review_cases"),
    )


def closable_review_cases(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the open missing-policy cases that mention a number now present in the policy table."""
    tables = Tables(spark, data_dir, warehouse)
    is_open = (col("reason") == cases.MISSING_POLICY) & ~col("status").eqNullSafe(
        cases.CLOSED
    )
    mentions = cases.build_mention_index(
        tables.read("review_cases").filter(is_open), ["subject", "description"]
    )
    by_number = (
        tables.read("policies")
        .filter(is_real_number())
        .groupBy(lower("policy_number").alias("token"))
    )
    policy_counts = by_number.agg(
        F.min("policy_id").alias("policy_id"), count("*").alias("holders")
    )
    matches_by_case = lookup(mentions, policy_counts, ["token"], "inner").groupBy(
        "case_id"
    )
    return matches_by_case.agg(
        F.min("policy_id").alias("policy_id"), F.sum("holders").alias("policy_count")
    )


@dataclass(frozen=True)
class _PendingInput:
    """The ``records`` and canonical ``rows`` of a job's unprocessed files, and the policies tagged with their feed."""

    records: DataFrame
    rows: DataFrame
    policies: DataFrame
    transaction: Transaction
    scratch: Scratch


@contextmanager
def _process_backlog(tables: Tables, feed: Feed, job: str) -> Iterator[_PendingInput]:
    """Yield the job's pending input, then commit the block's writes and the new cursor in one transaction."""
    state_key = f"cursor of {job}"
    cursors = tables.warehouse.state.get(state_key, {})
    backlog = list_backlog(
        tables.read("feed_files"), tables.read("carriers"), (feed,), cursors
    )
    with Scratch(
        tables.spark
    ) as scratch, tables.warehouse.transaction() as transaction:
        backlog, metrics = scratch.keep_and_measure(
            backlog, newest=max_by("file_path", "sort_key")
        )
        if metrics.get("newest"):
            transaction.state[state_key] = {feed.name: metrics["newest"]}
        records = scratch.keep(Archive(tables, backlog).records(feed))
        rows = scratch.keep(canonical_rows(feed, records, tables.read("code_maps")))
        yield _PendingInput(
            records, rows, policies_with_feed(tables, (feed,)), transaction, scratch
        )


def _incomplete_outcomes(
    tables: Tables, rows: DataFrame, policies: DataFrame
) -> DataFrame:
    return look_up_incomplete(MOORLAND, rows, policies, tables.read("code_maps"))


def _unmatched_alder_records(
    tables: Tables,
    records: DataFrame,
    rows: DataFrame,
    policies: DataFrame,
    scratch: Scratch,
    within: Sequence[str] = (),
) -> DataFrame:
    unmatched = cases.unmatched_in_file(
        ALDER, rows, policies, tables.read("code_maps"), within
    )
    positions = scratch.keep(unmatched.select(*POSITION))
    fields = ALDER.layout.fields
    candidates = apply_bloom_filter(records, positions, POSITION).join(
        positions, list(POSITION), "left_semi"
    )
    non_duplicates = cases.drop_all_duplicates(candidates, fields)
    return non_duplicates.withColumn("details", cases.json_details(fields))


def _unmatched_moorland_rows(
    tables: Tables,
    rows: DataFrame,
    policies: DataFrame,
    all_policies: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    unmatched = cases.unmatched_in_file(
        MOORLAND, rows, policies, tables.read("code_maps"), within
    )
    return cases.filter_unknown_numbers(unmatched, all_policies, (MOORLAND,), within)


def _moorland_records_at(positions: DataFrame, records: DataFrame) -> DataFrame:
    selected = records.join(positions, list(POSITION), "left_semi")
    return selected.withColumn("details", cases.labelled_details(MOORLAND_DETAILS))


def _batch_cases(
    tables: Tables,
    heading: dict[str, Column],
    mentioned: DataFrame,
    done: ReconciledBatch,
) -> dict[str, DataFrame]:
    """Return a batch's new cases, keyed by target table. Each file is matched against its own policy snapshot."""
    code_maps = tables.read("code_maps")
    within = ["file_path"]
    case_records = {}
    if (rows := done.canonical.get(ALDER)) is not None:
        records = done.records(ALDER)
        snapshots = _policies_after_each_file(ALDER, done)
        case_records[ALDER, "alder"] = _unmatched_alder_records(
            tables, records, rows, snapshots, done.scratch, within
        )
    if (rows := done.canonical.get(MOORLAND)) is not None:
        snapshots = _policies_after_each_file(MOORLAND, done)
        incomplete = done.incomplete_outcomes(MOORLAND, code_maps).filter(
            col("outcome") == UNMATCHED
        )
        orphans = _unmatched_moorland_rows(
            tables,
            rows,
            snapshots,
            _held_numbers_by_file(tables, done, snapshots),
            within,
        )
        for source, positions in {
            "incomplete": incomplete,
            "moorland": orphans,
        }.items():
            case_records[MOORLAND, source] = _moorland_records_at(
                positions, done.records(MOORLAND)
            )
    if not case_records:
        return {}

    def build_drafts(feed: Feed, source: str) -> DataFrame:
        records = case_records[feed, source].withColumn("source", lit(source))
        return done.scratch.keep(_build_cases(feed, records, heading, "source"))

    drafts = reduce(
        DataFrame.union,
        run_concurrently(
            tables.spark, (partial(build_drafts, *key) for key in case_records)
        ),
    )
    # Any earlier case for the same number suppresses a "moorland" case. Within a file, "incomplete" cases sort first.
    is_suppressible = col("source") == "moorland"
    dedup_columns = {
        "token": lower("policy_number"),
        "turn": struct("file_no", is_suppressible.alias("yields")),
    }
    keyed = done.batch.numbered(drafts).withColumns(dedup_columns)
    ranked = with_group_aggregates(
        keyed, ["token"], salt_by="line_no", first=F.min("turn")
    )
    seen_tokens = mentioned.union(
        tables.warehouse.read(RUN_CASES).select(lower("policy_number"))
    )
    unmentioned = anti_join(
        ranked.filter(is_suppressible & expr("turn = first")), seen_tokens, ["token"]
    ).select(*drafts.columns)
    opened_cases = done.scratch.keep(drafts.filter(~is_suppressible).union(unmentioned))
    run_cases = opened_cases.withColumn(
        "details", when(col("source") != "alder", col("details"))
    ).drop("description")
    new_cases = opened_cases.join(
        tables.warehouse.read("review_cases"), list(POSITION), "left_anti"
    )
    return {RUN_CASES: run_cases, "review_cases": _to_storage_schema(new_cases)}


def _policies_after_each_file(feed: Feed, done: ReconciledBatch) -> DataFrame:
    """Return each file's candidate policies after it is applied, with only the columns needed for matching."""
    policies = done.policies_by_file(done.canonical[feed], after=True)
    key = when(
        is_placeholder() | lit(feed.resolves_ambiguity), col(feed.key_form.column)
    )
    columns = (
        "file_path",
        "policy_id",
        "feed",
        "policy_number",
        "status",
        key.alias(feed.key_form.column),
    )
    return done.scratch.keep(policies.select(*columns))


def _held_numbers_by_file(
    tables: Tables, done: ReconciledBatch, candidate_policies: DataFrame
) -> DataFrame:
    """Return the policy numbers in use after each file is applied.

    A prefixed placeholder counts as known if any policy has that placeholder. Placeholder policies only become
    candidates through their identity key, so ``candidate_policies`` alone may miss them.
    """
    numbers = candidate_policies.select("file_path", "policy_number")
    if (
        done.canonical[MOORLAND]
        .filter(is_placeholder(unprefixed_number((MOORLAND,))))
        .isEmpty()
    ):
        return numbers
    versions = replace(done.settlement, start=policies_with_feed(tables)).versions(
        after=True
    )
    intervals = (
        versions.filter(is_placeholder())
        .select("since", "until", "policy_number")
        .distinct()
    )
    per_file = intervals.withColumn(
        "file_no", explode(sequence(lit(1), lit(len(done.batch.deliveries))))
    )
    return numbers.union(
        done.batch.named(
            per_file.filter("since <= file_no AND file_no < until")
        ).select(*numbers.columns)
    )


def _open_cases(
    tables: Tables, transaction: Transaction, feed: Feed, records: DataFrame
) -> DataFrame:
    opened_cases = persist_result(
        _build_cases(
            feed, records, cases.common_case_columns(tables.read("crm_records"))
        )
    )
    _append_cases(tables, transaction, opened_cases)
    return opened_cases


def _build_cases(
    feed: Feed, records: DataFrame, heading: dict[str, Column], *also: str
) -> DataFrame:
    """Build one case per record from its ``details`` column."""
    enriched = records.withColumns({"policy_number": feed.policy_number(), **heading})
    description = cases.build_description(feed, "details").alias("description")
    return enriched.select(
        *POSITION, *also, "policy_number", *heading, "details", description
    )


def _to_storage_schema(opened_cases: DataFrame) -> DataFrame:
    provisional_id = bitwise_not(shiftrightunsigned(xxhash64(*POSITION), 1))
    return opened_cases.withColumn("case_id", provisional_id).select(
        *columns_of("review_cases"), *POSITION
    )


def _append_cases(
    tables: Tables, transaction: Transaction, opened_cases: DataFrame
) -> None:
    """Append cases to the warehouse's ``review_cases`` table, skipping those that already exist.

    The table is initialized from the CRM's copy. New cases are keyed by their record's file path and line number, so
    each record gets at most one. They have a negative ``case_id`` until the CRM assigns one.
    """
    case_rows = _to_storage_schema(opened_cases)
    if "review_cases" in tables.warehouse:
        transaction.append_new("review_cases", case_rows, key=POSITION)
    else:
        transaction.replace(
            "review_cases",
            tables.read("review_cases").unionByName(
                case_rows, allowMissingColumns=True
            ),
        )
