"""Contract a graph within each partition to reduce the number of shuffles needed later (Lattanzi et al., 2011).

Each task reads its edges in blocks and replaces every local component with a star centered on its minimum id. This
preserves connectivity and never increases the edge count. The stars are not yet global components, because other blocks
may contain the same ids.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmend.workers import ship_library

# Approximate number of edges that a task buffers at a time. Does not affect the resulting components.
BLOCK_EDGES = 1 << 19


def contract_edges(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return contracted ``(high, low)`` edges with the same connected components. Input endpoints must not be null.

    Edges are partitioned by ``high``, though oversized partitions may be split. Self-loops are dropped.
    """
    ship_library(edges.sparkSession)
    rebalanced = edges.selectExpr("bigint(high) AS high", "bigint(low) AS low").hint(
        "rebalance", "high"
    )
    return rebalanced.mapInArrow(
        partial(_contract_batches, block_edges), "high long, low long"
    )


def _contract_batches(
    block_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block, num_edges = [], 0
    for batch in batches:
        block.append(batch)
        num_edges += batch.num_rows
        if num_edges >= block_edges:
            yield _to_star_edges(pa.concat_batches(block))
            block, num_edges = [], 0
    if num_edges:
        yield _to_star_edges(pa.concat_batches(block))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    ids, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parents != np.arange(len(ids))
    return pa.record_batch({"high": ids[is_leaf], "low": ids[parents[is_leaf]]})
