"""Test warehouse versioning, transactions and scratch storage."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedmend.storage.files import shared_root
from feedmend.storage.scratch import Scratch
from feedmend.storage.warehouse import Warehouse
from tests.support import collect_sorted_tuples


def test_earlier_versions_stay_readable(spark, warehouse):
    store = Warehouse(spark, warehouse)
    for row_count in (1, 2):
        store.publish("numbers", spark.range(row_count))
    assert [
        Warehouse(spark, warehouse, version).read("numbers").count()
        for version in (1, 2, None)
    ] == [1, 2, 2]


def test_transaction_commits_nothing_when_a_write_fails(spark, warehouse):
    store = Warehouse(spark, warehouse)
    store.publish("numbers", spark.range(1))
    with pytest.raises(
        Exception, match="simulated"
    ), store.transaction() as transaction:
        transaction.state["cursor"] = "next"
        transaction.replace("numbers", spark.range(5))
        transaction.replace(
            "broken", spark.range(1).filter("raise_error('simulated') IS NULL")
        )

    for snapshot in (store, Warehouse(spark, warehouse)):
        assert (
            snapshot.version,
            snapshot.state,
            list(snapshot),
            snapshot.read("numbers").count(),
        ) == (1, {}, ["numbers"], 1)


def test_concurrent_writer_cannot_overwrite_committed_version(spark, warehouse):
    first_writer = Warehouse(spark, warehouse)
    second_writer = Warehouse(spark, warehouse)
    first_writer.publish("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.publish("numbers", spark.range(2))
    assert Warehouse(spark, warehouse).read("numbers").count() == 1


def test_upsert_keeps_latest_row_per_key_and_compaction_preserves_base_part(
    spark, warehouse
):
    store = Warehouse(spark, warehouse)
    expected = dict.fromkeys(range(5000), 0)
    rng = Random(1)
    store.publish("latest", spark.range(5000).withColumn("turn", lit(0)))
    base_parts = store.parts("latest")
    for batch_id in range(1, 10):
        batch = dict.fromkeys(rng.sample(range(-5, 5), 3), batch_id)
        expected |= batch
        with store.transaction() as transaction:
            updates_df = spark.range(-5, 5, numPartitions=1).filter(
                col("id").isin(*batch)
            )
            transaction.upsert(
                "latest", updates_df.withColumn("turn", lit(batch_id)), key=["id"]
            )
        if batch_id % 3 == 0:
            store.compact("latest")
            assert len(store.parts("latest")) == 2
        assert sorted(collect_sorted_tuples(store.read("latest"))) == sorted(
            expected.items()
        )
    assert base_parts.items() < store.parts("latest").items()


def test_empty_report_writes_no_files_and_reads_as_empty(spark, warehouse):
    report_df = Warehouse(spark, warehouse).publish(
        "report", spark.range(0), format="csv", skip_empty=True
    )
    assert (report_df.columns, report_df.count()) == (["id"], 0)
    assert not list(Path(warehouse).rglob("*.csv"))


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    retained_df = Scratch(spark).keep(spark.range(3))
    with Scratch(spark) as scratch:
        temp_df, metrics = scratch.keep_and_measure(spark.range(4), total=F.sum("id"))
        temp_file = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        assert metrics == {"total": 6}
        assert temp_file.exists() and temp_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not temp_file.exists()
    assert retained_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_shared_root_raises_on_cluster_without_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
