"""Test that streaming results do not depend on batch boundaries, input order, restarts or replays."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from feedmend.jobs import JOBS
from feedmend.storage.files import Folder
from feedmend.storage.warehouse import Warehouse
from feedmend.streaming import results_sql
from tests import brute_force
from tests.support import assert_same_rows, read_tables, run_sql, collect_sorted_tuples


def split_round_robin(rows):
    rows = Random(7).sample(rows, len(rows))
    return [rows[0::3], rows[1::3], rows[2::3]]


def split_by_arrival(rows):
    times = sorted({row["arrived_at"] for row in rows})
    return [
        [row for row in rows if row["arrived_at"] in span]
        for span in (times[:3], times[3:5], times[5:])
    ]


@pytest.fixture
def run_in_portions(spark, tangled_dir, given, warehouse, monkeypatch):
    """Return a runner that processes one batch, then two more with a simulated crash and restart.

    The crash occurs right after a warehouse commit, before Spark records the batch in its checkpoint.
    """

    def run(job, table, split_fn):
        data = read_tables(tangled_dir)
        first_batch, *later_batches = split_fn(data[table])
        input_dir = given(**(data | {table: first_batch}))
        JOBS[job](spark, input_dir, warehouse)
        for batch in later_batches:
            given(**{table: batch})

        original_publish = Folder.publish_text
        previous_state = Warehouse(spark, warehouse).state

        def crash_after_state_change(*args):
            original_publish(*args)
            if Warehouse(spark, warehouse).state != previous_state:
                raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "publish_text", crash_after_state_change)
            JOBS[job](spark, input_dir, warehouse, files_per_batch=1)
        return JOBS[job](spark, input_dir, warehouse, files_per_batch=1)

    return run


@pytest.mark.parametrize(
    ("job", "table", "cut"),
    [
        ("stream_new_files", "feed_files", split_by_arrival),
        ("stream_latest_feed_state", "feed_files", split_round_robin),
        ("stream_lapse_alerts", "staged_rows", split_round_robin),
        ("stream_timeline_heads", "tasks", split_round_robin),
        ("stream_maintain_children", "opportunity_events", split_round_robin),
    ],
)
def test_batching_and_crash_recovery_do_not_change_result(
    run_in_portions, tangled_dir, job, table, cut
):
    assert_same_rows(
        run_in_portions(job, table, cut),
        run_sql(tangled_dir, getattr(results_sql, job.upper())),
    )


def test_small_batch_updates_only_reachable_opportunities(spark, given, warehouse):
    def apply_events(*events):
        fields = (
            "event_id",
            "event_type",
            "opportunity_id",
            "parent_id",
            "insurance_lines",
        )
        input_dir = given(
            opportunity_events=[
                dict(zip(fields, event, strict=False)) for event in events
            ]
        )
        return set(
            collect_sorted_tuples(
                JOBS["stream_maintain_children"](spark, input_dir, warehouse),
                "opportunity_id",
                "parent_id",
            )
        )

    chain = {(i, i - 1) for i in range(101, 110)}
    given(
        opportunities=[
            {"opportunity_id": i, "parent_id": parent}
            for i, parent in {(1, None), (2, 1), *chain}
        ]
    )
    assert apply_events((1, "delete", 1)) == chain
    assert apply_events((5, "insert", 3, 2, "Life"), (6, "insert", 4, 3)) == chain
    # A late-arriving insert with a lower event ID takes precedence and retroactively changes the row's parent.
    restored = {(3, None), (None, 3), (4, 3)}
    assert apply_events((2, "insert", 3, None, "Dental")) == chain | restored
    *_, latest_part = Warehouse(spark, warehouse).parts("opportunity_states").values()
    assert collect_sorted_tuples(spark.read.parquet(latest_part), "opportunity_id") == [
        (3,),
        (4,),
    ]
    assert apply_events((7, "delete", 100)) == restored


def test_cascade_delete_of_twelve_levels_writes_only_its_subtree(
    spark, given, warehouse
):
    cycle = [{"opportunity_id": i, "parent_id": (i - 1) % 13} for i in range(13)]
    given(opportunities=cycle + [{"opportunity_id": i} for i in range(100, 1_100)])
    for event_id, deleted_id in enumerate([100, 0]):
        input_dir = given(
            opportunity_events=[
                {
                    "event_id": event_id,
                    "event_type": "delete",
                    "opportunity_id": deleted_id,
                }
            ]
        )
        remaining_df = JOBS["stream_maintain_children"](spark, input_dir, warehouse)
    *_, latest_part = Warehouse(spark, warehouse).parts("opportunity_states").values()
    assert (remaining_df.count(), spark.read.parquet(latest_part).count()) == (999, 13)


def test_cascade_delete_of_a_thousand_levels_scans_state_table_three_times(
    spark, given, warehouse, scanned
):
    given(
        opportunities=[
            {"opportunity_id": i, "parent_id": i - 1 if i <= 1_100 else None}
            for i in range(1, 3_001)
        ]
    )
    for event_id, deleted_id in enumerate([3_000, 101]):
        scanned.clear()
        input_dir = given(
            opportunity_events=[
                {
                    "event_id": event_id,
                    "event_type": "delete",
                    "opportunity_id": deleted_id,
                }
            ]
        )
        remaining_df = JOBS["stream_maintain_children"](spark, input_dir, warehouse)
    assert sorted(collect_sorted_tuples(remaining_df, "opportunity_id")) == [
        (i,) for i in (*range(1, 101), *range(1_101, 3_000))
    ]
    assert (
        sum(
            rows
            for scans in scanned
            for path, rows in scans.items()
            if "/opportunity_states/" in path
        )
        == 3 * 3_000
    )
    assert len(scanned) < 30


def test_duplicate_and_leaf_events_do_not_traverse_large_tree(
    spark, given, warehouse, written
):
    def apply_events(*events):
        fields = ("event_id", "event_type", "opportunity_id", "parent_id")
        input_dir = given(
            opportunity_events=[
                dict(zip(fields, event, strict=False)) for event in events
            ]
        )
        written.clear()
        return {
            i
            for (i,) in collect_sorted_tuples(
                JOBS["stream_maintain_children"](spark, input_dir, warehouse),
                "opportunity_id",
            )
        }

    large_subtree = dict.fromkeys(range(100, 2_100), 2)
    parent_by_id = {1: None, 2: 1, 3: 1, 4: 1, 5: 4} | large_subtree
    given(
        opportunities=[
            {"opportunity_id": i, "parent_id": parent}
            for i, parent in parent_by_id.items()
        ]
    )
    assert apply_events((1, "delete", 4)) == {1, 2, 3, *large_subtree}
    assert apply_events(
        (1, "delete", 4), (2, "delete", 3), (3, "insert", 6, 5), (4, "insert", 7, 100)
    ) == {1, 2, 7, *large_subtree}
    assert max(table.rows for table in written) < 10


def test_files_are_reconciled_exactly_once_in_arrival_order(
    spark, run_in_portions, tangled_dir, warehouse
):
    data = read_tables(tangled_dir)
    accepted_files = brute_force.get_accepted_files(data)
    expected_policies, expected_ledger = brute_force.replay_files(data, accepted_files)
    assert len(accepted_files) < len(brute_force.backlog(data)), "No file is overtaken."

    assert_same_rows(
        run_in_portions("stream_reconcile_feeds", "feed_files", split_by_arrival),
        expected_policies,
    )
    assert_same_rows(Warehouse(spark, warehouse).read("ledger"), expected_ledger)


def test_sample_file_reconciliation_matches_brute_force(spark, sample_dir):
    data = read_tables(sample_dir)
    expected_policies, _ = brute_force.replay_files(
        data, brute_force.get_accepted_files(data)
    )
    assert_same_rows(
        JOBS["stream_reconcile_feeds"](spark, sample_dir), expected_policies
    )


def test_cursors_are_committed_with_ingested_lines(spark, tangled_dir, warehouse):
    JOBS["stream_new_files"](spark, tangled_dir, warehouse)
    latest_path_by_feed = {
        file["feed"]: file["file_path"]
        for file in brute_force.get_accepted_files(read_tables(tangled_dir))
    }
    assert Warehouse(spark, warehouse).state["intake cursors"] == latest_path_by_feed


@pytest.mark.parametrize("job", [name for name in JOBS if name.startswith("stream_")])
def test_stream_without_input_returns_empty_result(spark, given, job):
    assert JOBS[job](spark, given()).isEmpty()
