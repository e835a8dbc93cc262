"""The stored policy table, bucketed so that processing a file scans only the partitions it could match.

The base data is partitioned by the hash bucket of each policy's lookup key (``reach``): its policy number, or its match
key while the number is a placeholder. The bucket count grows with the table, so the data scanned for a small file does
not. Later versions are stored as deltas next to the base until they are large enough to trigger a full rewrite. Deltas
are smaller, so each delta partition covers a span of several buckets.

A new policy number moves a policy to another bucket, and its new version is then written to both. A reader that could
match a stale version therefore always sees its replacement too, and stale versions that it cannot match are harmless.
"""

import math
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    struct,
)

from feedmend.feeds import FEEDS, Feeds
from feedmend.operators.policies import with_feed
from feedmend.operators.reach import (
    explode_lookup_keys,
    policy_lookup_key,
    filter_reachable,
)
from feedmend.sources.tables import SCHEMAS, Tables, columns_of, fingerprint
from feedmend.storage.warehouse import BUCKET, Transaction

POLICIES_PER_BUCKET = 100_000
# Bucket IDs are listed in the scan filter, so their count is capped. Past the cap, buckets grow instead.
MAX_BUCKETS = 1 << 16
# Rewrite the table when the deltas reach this fraction of the base size in bytes.
MAX_NEWER_SHARE = 0.125
# Number of buckets that share one delta partition.
BUCKETS_PER_SPAN = 16

_TABLE = "policies"
_UNREACHABLE = -1
# Partition for versions written without a bucket, e.g. while the carriers were different. It is always scanned.
_UNPLACED = -2


class PolicyStore:
    """A warehouse's policy table, falling back to the input table until one is stored. Only ``tidied`` commits."""

    def __init__(self, tables: Tables, feeds: Feeds = FEEDS):
        self._tables = tables
        self._warehouse = tables.warehouse
        self._carriers = tables.read("carriers")
        self._feeds = feeds
        self._known_feeds = tuple(
            {feed.name: feed for feed in (*FEEDS, *feeds)}.values()
        )

    def tidied(self) -> Self:
        """Seed a new warehouse from the input table, rebucket the table if needed, or compact its latest deltas."""
        base_size, *delta_sizes = self._warehouse.sizes(_TABLE).values() or [0]
        if self._buckets and sum(delta_sizes) < MAX_NEWER_SHARE * base_size:
            self._warehouse.compact(_TABLE, self._merged)
        else:
            policies = self.everything()
            with self._warehouse.transaction() as transaction:
                self.replace(transaction, policies, policies.count())
        return self

    def everything(self) -> DataFrame:
        return (self._warehouse if _TABLE in self._warehouse else self._tables).read(
            _TABLE
        )

    def near(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` could match, or the whole table if it is not bucketed, and add ``feed``.

        Policies that the rows could match are current. The others may be stale, but never match.
        """
        if not self._buckets:
            return with_feed(self.everything(), self._carriers, self._feeds)
        buckets_df = (
            explode_lookup_keys(rows, self._feeds)
            .select(pmod("handle", lit(self._buckets)))
            .distinct()
        )
        buckets = (
            [bucket for (bucket,) in buckets_df.collect()] if self._buckets > 1 else [0]
        )
        spans = {MAX_BUCKETS + bucket // BUCKETS_PER_SPAN for bucket in buckets}
        policies = self._warehouse.read(_TABLE, buckets=[*buckets, *spans, _UNPLACED])
        return with_feed(policies, self._carriers, self._feeds)

    def reachable_from(self, rows: DataFrame) -> DataFrame:
        """Return the current policies that any of the rows could match, with their ``feed``."""
        return filter_reachable(self.near(rows), rows, self._feeds)

    def replace(
        self, transaction: Transaction, policies: DataFrame, row_count: int
    ) -> None:
        """Overwrite the table with ``policies``, deriving the number of buckets from ``row_count``."""
        num_buckets = min(math.ceil(row_count / POLICIES_PER_BUCKET) or 1, MAX_BUCKETS)
        feeds = self._known_feeds
        bucket = coalesce(
            pmod(policy_lookup_key(feeds), lit(num_buckets)), lit(_UNREACHABLE)
        ).alias(BUCKET)
        bucketed = with_feed(policies, self._carriers, feeds).select(
            *columns_of(_TABLE), bucket
        )
        # Rebalancing sends each bucket to one task, but still splits a bucket skewed by a dummy policy number.
        transaction.replace(
            _TABLE,
            bucketed.hint("rebalance", BUCKET),
            label=f"{num_buckets} {self._rule}",
        )

    def alter(self, transaction: Transaction, updates: DataFrame) -> None:
        """Upsert new versions, which must include ``feed`` and ``former_number``. A stored table is not rewritten."""
        versions = updates.select(*columns_of(_TABLE))
        if self._buckets:
            bucketed = self.placed(updates).select(*columns_of(_TABLE), BUCKET)
            transaction.upsert(
                _TABLE, bucketed.hint("rebalance", BUCKET), key=["policy_id"]
            )
        elif _TABLE in self._warehouse:
            transaction.upsert(_TABLE, versions, key=["policy_id"])
        else:
            unchanged = self.everything().join(versions, "policy_id", "left_anti")
            transaction.replace(_TABLE, unchanged.unionByName(versions))

    def placed(self, updates: DataFrame) -> DataFrame:
        """Explode new versions into one row per target partition. Requires ``feed`` and ``former_number``."""
        spans = array_distinct(
            array(self._span("former_number"), self._span("policy_number"))
        )
        return updates.withColumn(BUCKET, explode(spans)).drop("feed", "former_number")

    @cached_property
    def _rule(self) -> str:
        """The bucketing scheme's identifier. A policy's lookup key depends on its feed, and so on the carriers."""
        key_columns = " ".join(
            f"{feed.name}.{feed.key_form.column}" for feed in self._known_feeds
        )
        key_fingerprint = fingerprint(
            self._carriers.withColumn("last_file", lit(key_columns))
        )
        return f"buckets in spans of {BUCKETS_PER_SPAN} by rule {key_fingerprint}"

    @property
    def _buckets(self) -> int:
        """The bucket count from the base part's label, or 0 if it does not use the current bucketing scheme."""
        num_buckets, _, scheme = next(
            iter(self._warehouse.parts(_TABLE)), ""
        ).partition(" ")
        return int(num_buckets) if scheme and scheme == self._rule else 0

    def _span(self, number_col: str) -> Column:
        """Return a policy's delta partition ID. These IDs start after the highest possible bucket ID."""
        bucket = pmod(policy_lookup_key(self._feeds, number_col), lit(self._buckets))
        return coalesce(
            MAX_BUCKETS + floor(bucket / BUCKETS_PER_SPAN), lit(_UNREACHABLE)
        )

    def _merged(self, labels: list[str]) -> DataFrame:
        """Return each policy's latest version in the given deltas, once per partition that held any of its versions."""
        paths = self._warehouse.parts(_TABLE)
        schema = f"{SCHEMAS[_TABLE]}, {BUCKET} bigint"
        deltas = (
            self._warehouse.spark.read.schema(schema).parquet(paths[label])
            for label in labels
        )
        versions = reduce(
            DataFrame.unionByName,
            (df.withColumn("turn", lit(i)) for i, df in enumerate(deltas)),
        )
        latest = versions.groupBy("policy_id").agg(
            max_by(struct(*columns_of(_TABLE)), "turn").alias("version"),
            collect_set(coalesce(BUCKET, lit(_UNPLACED))).alias("spans"),
        )
        return latest.select("version.*", explode("spans").alias(BUCKET)).hint(
            "rebalance", BUCKET
        )
