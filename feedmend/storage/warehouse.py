"""Versioned result tables with atomic multi-table commits.

Plain Parquet has no transactions, but a policy table must always be consistent with its cursor. Spark therefore writes
each *part* of a table to a new directory, and a small JSON manifest per version lists the current parts and cursors.
Publishing the manifest commits the version. Nothing is overwritten, so earlier versions stay readable and partial
output from a failed job is never visible to readers. A warehouse supports only one writing job at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from threading import Lock
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, struct
from pyspark.sql.types import StructType

from feedmend.concurrency import run_concurrently
from feedmend.storage.files import Folder, TempFolder

FORMAT_OPTIONS = {
    "parquet": {},
    # These options round-trip strings exactly, except that empty strings become null.
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
_DEFAULT_PART = "all"

# Write-time partition columns, excluded from the table schema. Each ``PORTION`` value becomes a part, and each
# ``BUCKET`` value a subdirectory of that part, which readers can prune.
PORTION, BUCKET = "part", "bucket"


class Warehouse:
    """The tables under ``root`` at the given ``version`` (default: latest). Omit ``root`` to create a new warehouse."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else TempFolder.shared(spark, "warehouse").path
        )
        self._log = Folder(spark, f"{self.root}/_versions")
        if version is None:
            version = max(
                (
                    int(name[:-5])
                    for name in self._log.names()
                    if name.endswith(".json")
                ),
                default=0,
            )
        self.version = version
        manifest = (
            json.loads(self._log.read_text(_file_name(version)))
            if version
            else {"tables": {}, "state": {}}
        )
        self._tables: dict[str, dict[str, Any]] = manifest["tables"]
        self.state: dict[str, Any] = manifest["state"]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def parts(self, table: str) -> dict[str, str]:
        """Return the path of each part of a table, keyed by label, oldest first."""
        parts = self._tables[table]["parts"] if table in self else {}
        return {
            label: f"{self.root}/{table}/{folder}" for label, folder in parts.items()
        }

    def sizes(self, table: str) -> dict[str, int]:
        """Return the size of each part in bytes, keyed by label."""
        return {
            label: Folder(self.spark, path).size()
            for label, path in self.parts(table).items()
        }

    def read(
        self,
        table: str,
        labels: Iterable[str] | None = None,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read a table, optionally limited to the parts in ``labels`` and, for bucketed parts, to ``buckets``."""
        metadata = self._tables[table]
        parts = self.parts(table)
        paths = [parts[label] for label in (parts if labels is None else labels)]
        schema = StructType.fromJson(metadata["schema"])
        reader = (
            self.spark.read.format(metadata["format"])
            .options(**FORMAT_OPTIONS[metadata["format"]])
            .schema(schema)
        )

        def load(path: str | list[str]) -> DataFrame:
            df = reader.load(path)
            if buckets is not None and BUCKET in df.columns:
                df = df.filter(
                    f"{BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})"
                )
            return df.selectExpr(*schema.names)

        if len(paths) > 1 and metadata["key"]:
            return latest_per_key(list(map(load, paths)), metadata["key"])
        if len(paths) > 1 and metadata["partition_by"]:
            return reduce(DataFrame.unionByName, map(load, paths))
        return load(paths)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage writes, then run them and commit one new version if the block exits without error."""
        transaction = Transaction(self)
        yield transaction
        transaction.write_files()
        self.commit(transaction)

    def commit(self, transaction: "Transaction") -> None:
        """Commit a transaction whose data files have already been written."""
        tables = dict(self._tables)
        for write, new_parts in zip(
            transaction.writes, transaction.written, strict=True
        ):
            tables[write.table] = write.listing(
                tables.get(write.table, {}).get("parts", {}), new_parts
            )
        state = {**self.state, **transaction.state}
        self._log.publish_text(
            _file_name(self.version + 1), json.dumps({"tables": tables, "state": state})
        )
        self._tables, self.state, self.version = tables, state, self.version + 1

    def publish(self, table: str, rows: DataFrame, **options: Any) -> DataFrame:
        """Overwrite one table in its own transaction and read it back."""
        with self.transaction() as transaction:
            transaction.replace(table, rows, **options)
        return self.read(table)

    def compact(
        self, table: str, merge: Callable[[list[str]], DataFrame] | None = None
    ) -> None:
        """Compact the newest parts of a table that grows by appends or upserts, without changing its content.

        Afterwards each part is larger than all newer parts combined. This keeps the part count logarithmic and avoids
        rewriting a large part until an equal amount of data has been added. If given, ``merge`` takes the labels of
        the parts to compact and returns their merged rows.
        """
        part_sizes = self.sizes(table)
        sizes = list(part_sizes.values())
        start_index = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            None,
        )
        if start_index is not None:
            labels = list(part_sizes)[start_index:]
            options = {
                name: self._tables[table][name]
                for name in ("format", "key", "partition_by")
            }
            merged_df = merge(labels) if merge else self.read(table, labels)
            with self.transaction() as transaction:
                transaction.writes.append(
                    Write(table, _new_label(), merged_df, labels, **options)
                )


class Transaction:
    """The staged writes for one version. ``state`` holds small JSON values, such as cursors, committed with them.

    The ``options`` keyword arguments set the optional fields of ``Write``.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.writes: list[Write] = []
        self.written: list[dict[str, str]] = []
        self.state: dict[str, Any] = {}
        self._recording = Lock()

    def replace(
        self, table: str, rows: DataFrame, label: str = _DEFAULT_PART, **options: Any
    ) -> None:
        """Overwrite the entire table with ``rows``."""
        self.writes.append(
            Write(
                table,
                label,
                rows,
                supersedes=list(self.warehouse.parts(table)),
                **options,
            )
        )

    def put(self, table: str, label: str, rows: DataFrame, **options: Any) -> None:
        """Add or replace the part with the given label, leaving other parts unchanged."""
        self.writes.append(Write(table, label, rows, supersedes=[label], **options))

    def append(self, table: str, rows: DataFrame, **options: Any) -> None:
        self.put(table, _new_label(), rows, **options)

    def append_new(self, table: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table. Keys must not be null."""
        if table in self.warehouse:
            rows = rows.join(self.warehouse.read(table), list(key), "left_anti").select(
                *rows.columns
            )
        self.append(table, rows, skip_empty=True)

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows by ``key``, which must be unique and not null.

        Uses merge-on-read: only these rows are written, as a new part that supersedes their older versions.
        """
        self.append(table, rows, key=key)

    def write_files(self) -> None:
        """Run the pending writes concurrently. Their files are not visible to readers until the commit."""
        pending_writes = (
            partial(write.run, self.warehouse)
            for write in self.writes[len(self.written) :]
        )
        self.written += run_concurrently(self.warehouse.spark, pending_writes)

    def write_now(self, table: str, rows: DataFrame, **options: Any) -> None:
        """Append ``rows`` and write their files immediately. Thread-safe as long as no other write is pending."""
        write = Write(table, _new_label(), rows, supersedes=[], **options)
        parts = write.run(self.warehouse)
        with self._recording:
            self.writes.append(write)
            self.written.append(parts)

    def portion(
        self, portion_id: int, label: str, **label_overrides: str
    ) -> "Transaction":
        """Return a transaction that separately commits one ``PORTION`` of every written table under ``label``.

        It replaces any part with that label, even if the portion is empty. ``label_overrides`` sets per-table labels.
        """
        transaction = Transaction(self.warehouse)
        for write, parts in zip(self.writes, self.written, strict=True):
            part_label = label_overrides.get(write.table, label)
            transaction.writes.append(replace(write, supersedes=[part_label]))
            transaction.written.append(
                {part_label: parts[str(portion_id)]} if str(portion_id) in parts else {}
            )
        return transaction


@dataclass(frozen=True)
class Write:
    """A staged write to one table.

    ``partition_by`` lists the partition columns. Alternatively, ``split_by`` names a low-cardinality column whose
    values each become an independently replaceable part. ``skip_empty`` leaves no files if there are no rows.
    """

    table: str
    label: str
    rows: DataFrame
    supersedes: Sequence[str]
    format: str = "parquet"
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    split_by: str | None = None
    skip_empty: bool = False

    def run(self, warehouse: Warehouse) -> dict[str, str]:
        """Write the rows to a new directory and return the relative paths of the new parts, keyed by label."""
        folder = TempFolder(
            warehouse.spark, f"{warehouse.root}/{self.table}", self.label
        )
        df = (
            self.rows.withColumn(PORTION, col(self.split_by))
            if self.split_by
            else self.rows
        )
        bucket_columns = [BUCKET] if BUCKET in df.columns else []
        if PORTION in df.columns:
            self._save(df, folder, [PORTION, *bucket_columns])
            if not (
                partition_dirs := sorted(
                    name for name in folder.names() if name.startswith(f"{PORTION}=")
                )
            ):
                folder.discard()
            return {
                unquote(name.partition("=")[2]): f"{folder.name}/{name}"
                for name in partition_dirs
            }
        observation = Observation()
        df = (
            df.observe(observation, count("*").alias("rows")) if self.skip_empty else df
        )
        self._save(df, folder, bucket_columns or self.partition_by)
        if self.skip_empty and not observation.get["rows"]:
            folder.discard()
            return {}
        return {self.label: folder.name}

    def listing(
        self, old_parts: dict[str, str], new_parts: dict[str, str]
    ) -> dict[str, Any]:
        """Build the table's manifest entry for the next version."""
        retained_parts = {
            label: folder
            for label, folder in old_parts.items()
            if label not in self.supersedes
        }
        schema = StructType(
            [field for field in self.rows.schema if field.name not in (PORTION, BUCKET)]
        )
        return {
            "format": self.format,
            "schema": schema.toNullable().jsonValue(),
            "key": list(self.key),
            "partition_by": list(self.partition_by),
            "parts": retained_parts | new_parts,
        }

    def _save(
        self, rows: DataFrame, folder: Folder, partition_by: Sequence[str]
    ) -> None:
        writer = rows.write.format(self.format).options(**FORMAT_OPTIONS[self.format])
        writer.partitionBy(*partition_by).save(folder.path)


def _file_name(version: int) -> str:
    return f"{version:010d}.json"


def _new_label() -> str:
    return uuid.uuid4().hex


def latest_per_key(parts: Sequence[DataFrame], key: list[str]) -> DataFrame:
    """Return the latest row for each key, given parts ordered from oldest to newest.

    The oldest part holds most of the data, so it is only anti-joined against the updated keys, which are usually few.
    """
    base_df, *deltas = parts
    if not deltas:
        return base_df
    delta_df = reduce(
        DataFrame.unionByName,
        (part.withColumn("_turn", lit(i)) for i, part in enumerate(deltas)),
    )
    latest_df = (
        delta_df.groupBy(*key)
        .agg(max_by(struct(*base_df.columns), "_turn").alias("_row"))
        .select("_row.*")
    )
    return latest_df.unionByName(base_df.join(delta_df, key, "left_anti"))
