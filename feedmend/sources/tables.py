"""Input tables: CRM exports and the archive of carrier files, stored as ``<name>.parquet`` in one folder."""

import hashlib
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, xxhash64

from feedmend.storage.files import Folder
from feedmend.storage.warehouse import Warehouse

SCHEMAS = {
    "feed_files": "file_path string, feed string, arrived_at timestamp_ntz",
    "feed_lines": "file_path string, line_no bigint, line string",
    "carriers": "carrier_id bigint, carrier_name string, parent_id bigint, last_file string",
    "code_maps": "feed string, kind string, code string, mapped string, mapped_early string",
    "policies": (
        "policy_id bigint, carrier_id bigint, policy_number string, identity_key string, identity_key_alt string, "
        "days_in_force double, status string, approval_date date, withdrawn_date date, termination_date date, "
        "synced boolean"
    ),
    "staged_rows": (
        "feed string, line_no bigint, policy_number string, raw_status string, identity_key string, "
        "issued_date date, term_date date"
    ),
    "review_cases": (
        "case_id bigint, owner_id bigint, record_type_id bigint, status string, origin string, reason string, "
        "subject string, description string"
    ),
    "crm_records": "record_id bigint, kind string, record_name string, active string",
    "tasks": (
        "task_id bigint, parent_id bigint, task_type string, status string, subject string, description string, "
        "activity_date date, owner_id bigint, contact_id bigint"
    ),
    "opportunities": "opportunity_id bigint, parent_id bigint, insurance_lines string, insurance_line string",
    "opportunity_events": (
        "event_id bigint, event_time timestamp_ntz, event_type string, opportunity_id bigint, parent_id bigint, "
        "insurance_lines string"
    ),
    "rate_responses": "response_id bigint, fetched_at timestamp_ntz, status_code int, body string",
    "landing_files": "file_id bigint, file_path string, feed string, content string",
}
SCHEMAS["policy_export"] = SCHEMAS["policies"]
SCHEMAS["next_staged_rows"] = f"{SCHEMAS['staged_rows']}, plan string"


def columns_of(table: str) -> list[str]:
    return [field.split()[0] for field in SCHEMAS[table].split(",")]


def fingerprint(*dfs: DataFrame) -> str:
    """Return a short content hash of the DataFrames, independent of row and file order."""

    def hash_rows(index: int, df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(lit(index), *df.columns, *map(isnull, df.columns))
        return df.select(row_hash.cast("decimal(38, 0)").alias("row_hash"))

    hash_sum = (
        reduce(DataFrame.union, (hash_rows(*item) for item in enumerate(dfs)))
        .agg(F.sum("row_hash"))
        .first()[0]
    )
    return hashlib.sha256(str(hash_sum).encode()).hexdigest()[:16]


class Tables:
    """Provides access to a job's input tables and its output warehouse.

    Each input table in ``folder`` may be a single Parquet file or a folder of them, and is never modified by a job.
    Once a job has written a table of the same name to the ``warehouse``, such as ``policies``, that is read instead.
    """

    def __init__(self, spark: SparkSession, folder: str, warehouse: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._warehouse_root = warehouse

    @cached_property
    def warehouse(self) -> Warehouse:
        """The configured warehouse, or a new one in the cluster's shared folder if no path was given."""
        return Warehouse(self.spark, self._warehouse_root)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def is_given(self, table: str) -> bool:
        return Folder(self.spark, self.folder).holds(f"{table}.parquet")

    def is_stored(self, table: str) -> bool:
        """Return whether the table exists in an explicitly configured warehouse, and so overrides the input."""
        return bool(self._warehouse_root) and table in self.warehouse

    def read(self, table: str) -> DataFrame:
        if self.is_stored(table):
            return self.warehouse.read(table).select(*columns_of(table))
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up newly added Parquet files."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(self.path("{" + table + "}"))
