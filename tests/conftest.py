import os
from collections import Counter
from pathlib import Path

import pytest

from feedmend.session import build_session
from feedmend.storage.scratch import Scratch
from feedmend.storage.warehouse import Write
from tests import tangle
from tests.support import (
    WriteStats,
    get_executed_plan,
    count_scanned_rows,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory) -> str:
    """Write small tables in which nearly every row is an edge case, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("tangled"), **tangle.tables(seed=1))


@pytest.fixture(params=["sample_dir", "tangled_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def written(monkeypatch) -> list[WriteStats]:
    """Record the plan and row count of each intermediate or warehouse table written during a test, in order."""
    stats = []
    original_keep = Scratch.keep
    original_save = Write._save

    def keep_and_record(scratch, df, *args, **kwargs):
        materialized_df = original_keep(scratch, df, *args, **kwargs)
        stats.append(WriteStats(get_executed_plan(df), materialized_df.count()))
        return materialized_df

    def save_and_record(write, df, *args):
        original_save(write, df, *args)
        stats.append(WriteStats(get_executed_plan(write.rows), write.rows.count()))

    monkeypatch.setattr(Scratch, "keep", keep_and_record)
    monkeypatch.setattr(Write, "_save", save_and_record)
    return stats


@pytest.fixture
def scanned(monkeypatch) -> list[Counter]:
    """Record ``count_scanned_rows`` for each intermediate or warehouse table written during a test."""
    scans = []
    original_keep = Scratch.keep
    original_save = Write._save
    for cls, method_name, write_fn in (
        (Scratch, "keep", original_keep),
        (Write, "_save", original_save),
    ):

        def record_and_write(writer, df, *args, write_fn=write_fn, **kwargs):
            scans.append(count_scanned_rows(df))
            return write_fn(writer, df, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, record_and_write)
    return scans


@pytest.fixture
def small_buckets(monkeypatch) -> None:
    """Reduce the bucket size so that even a small policy table spans many buckets."""
    monkeypatch.setattr("feedmend.plans.policy_store.POLICIES_PER_BUCKET", 25)


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def given(tmp_path):
    """Provide a helper that writes lists of dicts as input tables and returns their directory. Later calls append."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)
