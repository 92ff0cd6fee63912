"""Push-based personalised PageRank over edges that are partitioned once and never reshuffled.

Edges are partitioned by their source node's group (``family``), such as a host's domain, since most
edges stay within a group (Kamvar and others, 2003). In each iteration, a task propagates rank
within its partition until the local residual is negligible; only rank bound for other partitions is
shuffled. To limit skew, large groups and the edges of high-degree nodes (hubs) are salted across
several partitions. Each iteration stores only its deltas, which are summed once at the end.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.placement import MAX_BUCKETS_SETTING
from halfstar.storage.scratch import (
    materialize,
    materialize_bucketed,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

EDGES_PER_PARTITION = 1 << 18
# Shards of groups and hubs are hashed to partitions, so they are sized to allow a few collisions.
SHARES_PER_PARTITION = 4

NodeGroupFn = Callable[[Column], Column]


@dataclass(frozen=True)
class _PartitionPlan:
    """The partition count, and shard counts for large groups (``spread``) and hubs (``slices``)."""

    family: NodeGroupFn
    parts: int
    families: Lookup
    hubs: Lookup

    @classmethod
    def of(
        cls, edges: DataFrame, group_fn: NodeGroupFn, edges_per_partition: int
    ) -> Self:
        degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
        degrees, metrics = materialize_with_metrics(degrees, n=F.sum("degree"))
        max_buckets = int(edges.sparkSession.conf.get(MAX_BUCKETS_SETTING))
        n_shards = F.ceil(F.col("degree") * SHARES_PER_PARTITION / edges_per_partition)
        groups = degrees.groupBy(group_fn(F.col("node")).alias("family"))
        groups = groups.agg(F.sum("degree").alias("degree")).filter(n_shards > 1)
        return cls(
            group_fn,
            min(max_buckets, math.ceil((metrics["n"] or 1) / edges_per_partition)),
            Lookup.build(groups.select("family", n_shards.alias("spread")), "family"),
            Lookup.build(
                degrees.filter(n_shards > 1).withColumn("slices", n_shards), "node"
            ),
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add each node's ``home`` partition, shard count (``slices``) and, for hubs, ``degree``."""
        with_group_df = df.withColumn("family", self.family(F.col("node")))
        joined_df = join_lookups(with_group_df, self.families, self.hubs).fillna(
            1, ["spread", "slices"]
        )
        salted_hash = F.xxhash64("family", F.pmod(F.xxhash64("node"), "spread"))
        return joined_df.withColumn(
            "home", F.pmod(salted_hash, F.lit(self.parts))
        ).drop("family", "spread")

    def part(self, shard_index: Column) -> Column:
        return F.pmod(F.col("home") + shard_index, F.lit(self.parts)).alias("part")

    def of_arcs(self, edges: DataFrame) -> DataFrame:
        targets_df = self.locate(edges.selectExpr("peer AS node", "node AS source"))
        edges = targets_df.selectExpr(
            "source node", "node peer", "if(slices = 1, home, -1) there"
        )
        partition_id = self.part(F.pmod(F.xxhash64("peer"), "slices"))
        is_local = (partition_id == F.col("there")).alias("stays")
        assigned_df = self.locate(edges).select(
            partition_id, "node", "peer", "degree", is_local
        )
        return materialize_bucketed(assigned_df, ["part"], self.parts)

    def of_amounts(self, residuals: DataFrame) -> DataFrame:
        shard_index = F.explode(
            F.sequence(F.lit(0), F.least("slices", F.lit(self.parts)) - 1)
        )
        replicated_df = self.locate(residuals).withColumn("slice", shard_index)
        return replicated_df.select(self.part(F.col("slice")), "node", "moving")


def _propagate_rank(
    damping: float, tolerance: float, edges: pa.Table, residuals: pa.Table
) -> pa.Table:
    """Propagate rank in a partition; return each node's ``received`` and residual (``moving``)."""
    node_chunks = [
        *edges["node"].chunks,
        *edges["peer"].chunks,
        *residuals["node"].chunks,
    ]
    nodes = pa.concat_arrays(node_chunks).dictionary_encode()
    source, target, residual_nodes = np.split(
        nodes.indices.to_numpy(), [len(edges), 2 * len(edges)]
    )
    n_nodes = len(nodes.dictionary)
    is_local = edges["stays"].to_numpy()

    def sum_by_node(node_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(node_idx, values, n_nodes).astype(float)

    degree = np.maximum(
        np.bincount(source)[source], edges["degree"].fill_null(0).to_numpy()
    )
    local_source = source[is_local]
    local_target = target[is_local]
    local_weight = damping / degree[is_local]
    pushed = delta = sum_by_node(residual_nodes, residuals["moving"].to_numpy())
    while (
        delta := sum_by_node(local_target, delta[local_source] * local_weight)
    ).sum() > tolerance:
        pushed = pushed + delta
    contributions = pushed[source] * damping / degree
    received = sum_by_node(target, contributions)
    remaining = delta + sum_by_node(target, contributions * ~is_local)
    result = pa.table(
        {"node": nodes.dictionary, "received": received, "moving": remaining}
    )
    return result.filter(received > 0)


def personalised_page_rank(
    edges: DataFrame,
    seeds: DataFrame,
    group_fn: NodeGroupFn,
    damping: float,
    tolerance: float,
    edges_per_partition: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Return the ``rank`` of each ``node`` reachable from the seeds.

    ``edges`` has columns ``node, peer`` and ``seeds`` has ``node, amount``; node ids are strings.
    A node retains ``1 - damping`` of the rank it receives and distributes the rest across its
    outgoing edges, if any. Iteration stops once the total residual is at most ``tolerance``, so no
    rank is underestimated by more than that, regardless of the number of seeds.
    """
    edges = materialize(edges)
    total_residual = F.coalesce(F.sum("moving"), F.lit(0.0))
    plan = _PartitionPlan.of(edges, group_fn, edges_per_partition)
    grouped_edges = plan.of_arcs(edges).groupBy("part")
    local_tolerance = tolerance / 2 / plan.parts
    updates_df, delta_dfs = (
        seeds.selectExpr("node", "double(amount) received", "double(amount) moving"),
        [],
    )
    while True:
        summed_df = updates_df.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in updates_df.columns[1:])
        )
        delta_df, metrics = materialize_with_metrics(summed_df, left=total_residual)
        log.info(
            "after %d passes, %g is still under way", len(delta_dfs), metrics["left"]
        )
        delta_dfs.append(delta_df)
        if metrics["left"] <= tolerance:
            by_node = reduce(DataFrame.union, delta_dfs).groupBy("node")
            return by_node.agg((F.sum("received") * (1 - damping)).alias("rank"))
        grouped_residuals = plan.of_amounts(delta_df.filter("moving > 0")).groupBy(
            "part"
        )
        updates_df = grouped_edges.cogroup(grouped_residuals).applyInArrow(
            lambda edge_table, residual_table: _propagate_rank(
                damping, local_tolerance, edge_table, residual_table
            ),
            delta_df.schema.simpleString(),
        )
