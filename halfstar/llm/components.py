"""Connected components using distributed union-find.

The forest is a table of ``node, component`` parent pointers. The union step contracts each
partition's pointers into stars; the find step redirects each pointer to its parent's smallest
parent. The steps alternate as in Kiveris et al. (2014), so even long chains converge in a few
iterations. Each task emits one pointer per node, and the join splits hot keys, so large stars do
not cause skew.
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import BatchIterator
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.storage.scratch import RollingTable

log = logging.getLogger(__name__)

COMPONENT_SCHEMA = "node bigint, component bigint"
EDGES_PER_TASK = 1 << 19


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Run union-find on the edges and map each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "component": nodes[parent]})


def _contract_edges(limit: int, batches: BatchIterator) -> BatchIterator:
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(np.array(batch.columns))
        num_buffered += len(batch)
        if num_buffered > limit:
            yield build_star_edges(*np.hstack(buffer))
            buffer, num_buffered = [], 0
    if buffer:
        yield build_star_edges(*np.hstack(buffer))


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> Lookup:
    """Map each ``node`` to its ``component``: the smallest reachable node, including itself.

    ``edges_df`` has two integer columns. Duplicate edges have no effect, and edges with a null
    endpoint are dropped. If the edge count fits in one task, only a single union step is run.
    """
    contract = partial(_contract_edges, 2 * links_per_task)
    forest_table = RollingTable()
    summary_table = RollingTable()
    endpoints_df = edges_df.toDF("a", "b").selectExpr(
        "bigint(a) AS node", "bigint(b) AS component"
    )
    pointers_df, totals = forest_table.store_with_totals(
        endpoints_df.dropna(), n=F.count("*")
    )
    num_partitions = math.ceil(totals["n"] / links_per_task)
    if num_partitions <= 1:
        return Lookup.build(
            pointers_df.coalesce(1).mapInArrow(contract, COMPONENT_SCHEMA), "node"
        )
    while True:
        partitioned_df = pointers_df.repartition(
            num_partitions, "node"
        ).sortWithinPartitions("node")
        pointers_df = forest_table.store(
            partitioned_df.mapInArrow(contract, COMPONENT_SCHEMA)
        )
        # Each star's root points to itself, so the forest has converged once every node has
        # exactly one distinct parent.
        parents_df, totals = summary_table.store_with_totals(
            pointers_df.groupBy("node").agg(
                F.min("component").alias("lowest"), F.max("component").alias("highest")
            ),
            n=F.count("*"),
            unsettled=F.count_if(F.col("lowest") != F.col("highest")),
        )
        log.info("%d of %d nodes are unsettled", totals["unsettled"], totals["n"])
        if not totals["unsettled"]:
            return Lookup(
                parents_df.selectExpr("node", "lowest AS component"),
                "node",
                totals["n"],
            )
        parent_lookup = Lookup(
            parents_df.selectExpr("node AS component", "lowest"),
            "component",
            totals["n"],
        )
        pointers_df = join_lookups(pointers_df, parent_lookup, how="inner").selectExpr(
            "node", "lowest AS component"
        )
