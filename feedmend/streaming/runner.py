"""Write a stream to a warehouse with exactly-once semantics for each micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from feedmend.storage.scratch import Scratch
from feedmend.storage.warehouse import Transaction, Warehouse


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Process all available data in micro-batches with ``handler``. The last batch is replayed after a failure."""
    writer = stream.writeStream.foreachBatch(handler).trigger(availableNow=True)
    writer.start(
        checkpointLocation=f"{warehouse.root}/_checkpoints/{name}"
    ).awaitTermination()


def commit_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    handler: Callable[[DataFrame, Transaction, Scratch], None],
) -> None:
    """Commit each batch to ``table`` in one transaction, recording the batch id so that replays are skipped."""
    last_batch_key = f"last batch of {table}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.state.get(last_batch_key) == batch_id:
            return
        if warehouse.state.get(last_batch_key, -1) > batch_id:
            raise RuntimeError(
                f"The checkpoint of {table} is behind the table; going on would count rows twice."
            )
        warehouse.compact(table)
        with Scratch(
            warehouse.spark
        ) as scratch, warehouse.transaction() as transaction:
            handler(batch_df, transaction, scratch)
            transaction.state[last_batch_key] = batch_id

    run_stream(stream, warehouse, table, commit_batch)
    if last_batch_key not in warehouse.state:
        # No data has arrived yet. Commit an empty batch to create the tables so that they can be read.
        commit_batch(warehouse.spark.createDataFrame([], stream.schema), -1)


def maintain_aggregate(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: Sequence[str],
    contributions: Callable[[DataFrame, Scratch], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally aggregate each batch's ``contributions`` into ``table`` with ``merge``, and return the table.

    ``merge`` reduces rows to one per key and must be commutative and associative. Only the keys in a batch are merged
    and upserted. The table is the only state and its rows never expire, so late data is never dropped.
    """

    def upsert_batch(
        batch_df: DataFrame, transaction: Transaction, scratch: Scratch
    ) -> None:
        updates = merge(contributions(batch_df, scratch))
        if table in warehouse:
            batch_agg = scratch.keep(updates)
            updates = merge(
                batch_agg.unionByName(
                    warehouse.read(table).join(batch_agg, list(key), "left_semi")
                )
            )
        transaction.upsert(table, updates, key)

    commit_batches(stream, warehouse, table, upsert_batch)
    return warehouse.read(table)
