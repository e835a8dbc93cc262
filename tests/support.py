"""Test helpers for building small input tables and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedmend.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class WriteStats(NamedTuple):
    plan: str
    rows: int


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table and create the others empty. Missing values default to null."""
    for name, ddl in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        if name in tables:
            schema = pa.schema(
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            )
            file_index = len(list(table_dir.iterdir()))
            file_path = table_dir / f"part-{file_index:04d}.parquet"
            pq.write_table(pa.Table.from_pylist(tables[name], schema), file_path)
            # Structured Streaming processes files by modification time, so each file needs a distinct mtime.
            os.utime(file_path, (1_700_000_000 + file_index,) * 2)
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


@contextmanager
def override_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> Counter:
    """Return row count times scan count for each Parquet file that ``df`` would read after partition pruning."""
    row_counts = Counter()
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.getClass().getSimpleName() == "FileSourceScanExec":
            for file in leaf.selectedPartitions().toPartitionArray():
                path = file.toPath().toUri().getPath()
                row_counts[path] += pq.read_metadata(path).num_rows
    return row_counts


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows written by all shuffles whose schema includes ``column``."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    total, nodes = 0, [execution.executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        children = node.children()
        nodes += map(children.apply, range(children.size()))
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == "ShuffleExchangeExec" and column in list(
            node.schema().fieldNames()
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()), key=repr
    )


def assert_same_rows(actual: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing only the columns of ``actual``."""
    columns = actual.columns

    def to_multiset(rows: Iterable[dict]) -> Counter:
        return Counter(
            tuple(_to_hashable(row[column]) for column in columns) for row in rows
        )

    actual_counts = to_multiset(collect_dicts(actual))
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{columns}\n{len(extra)} surplus, such as {extra[:3]}\n{len(missing)} missing, such as {missing[:3]}"


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((key, _to_hashable(item)) for key, item in value.items())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return f"{value:.12g}" if isinstance(value, float) else value
