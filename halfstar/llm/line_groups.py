"""Connected components of similar lines, equivalent to all-pairs comparison within each group.

Each task verifies one size-bounded *tile* and returns one edge per line. Oversized groups are split
across tiles, and a sample of their lines is replicated to a second tile, which connects most
near duplicates in the first pass. Any remaining edges are found with a distributed prefix index
(see ``overlaps``):

1. Count shingles within each group and order them by ascending frequency.
2. Add each line to the posting lists of its prefix shingles.
3. Mark a shingle *active* if its postings include lines from different components whose sizes are
   within each other's ``reach``.
4. Shuffle and verify only the lines posted under active shingles.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    BatchIterator,
    sizes_to_offsets,
    find_run_starts,
    chunk_by_size,
    count_by_key,
    rebatch_by_key,
)
from halfstar.llm.components import COMPONENT_SCHEMA, connected_components
from halfstar.llm.minhash import MinHashSimilarity
from halfstar.llm.overlaps import LOW_32_MASK, ShingleSets
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.storage.scratch import materialize

# Target tile size, counting a fixed overhead per line on top of the line's own bytes.
TILE_BYTES = 1 << 19
LINE_OVERHEAD_BYTES = 512
MIN_TILE_LINES = 4
# Fraction of an oversized group's lines replicated to a second tile, and a rough per-tile minimum.
PROBE_FRACTION = 1 / 16
MIN_PROBE_LINES = 8
VERIFY_CHUNK_BYTES = 1 << 18
POSTING_SCHEMA = """
    shingle long, is_main boolean, size_min long, reach_max long, node_min long,
    component_min long, component_max long,
    node_list array<long>, size_list array<long>, reach_list array<long>
"""


def _find_tile_edges(
    similarity: MinHashSimilarity, batches: BatchIterator
) -> BatchIterator:
    for batch in rebatch_by_key(batches, "tile"):
        tile_bounds = np.append(find_run_starts(batch["tile"].to_numpy()), len(batch))
        tile_sizes = np.diff(
            sizes_to_offsets(pc.binary_length(batch["line"]).to_numpy()).take(
                tile_bounds
            )
        )
        for chunk in chunk_by_size(tile_sizes, VERIFY_CHUNK_BYTES):
            lines = batch[tile_bounds[chunk.start] : tile_bounds[chunk.stop]]
            tile_ids = pd.factorize(lines["tile"].to_numpy())[0]
            labels, nodes = pd.factorize(lines["node"].to_numpy())
            shingles = similarity.shingles(lines["line"].to_pylist())
            roots = ShingleSets.of(
                *shingles, tile_ids, similarity.threshold
            ).components(labels)
            is_merged = roots != labels
            yield pa.record_batch(
                {"node": nodes[labels[is_merged]], "component": nodes[roots[is_merged]]}
            )


def _verify_tiles(
    lines_df: DataFrame, similarity: MinHashSimilarity, *tile_cols: str
) -> DataFrame:
    """Return enough edges to connect the similar lines within each tile of each group."""
    return (
        lines_df.select(F.xxhash64("group", *tile_cols).alias("tile"), "node", "line")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_find_tile_edges, similarity), COMPONENT_SCHEMA)
    )


def _estimate_line_bytes() -> Column:
    return F.octet_length("line").cast("bigint") + LINE_OVERHEAD_BYTES


def _assign_tile(tile_count_col: str, draw: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", "group", F.lit(draw)), tile_count_col)


def _find_unresolved_groups(lines_df: DataFrame) -> Lookup:
    """Return the groups that have more than one component.

    ``main`` is the largest component by estimated bytes. ``of_strays`` is the total size of the
    other (minor) components, and ``of_all`` is the size of the whole group.
    """
    weights_df = lines_df.groupBy("group", "component").agg(
        F.sum(_estimate_line_bytes()).alias("weight")
    )
    groups_df = weights_df.groupBy("group").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        (F.sum("weight") - F.max("weight")).alias("of_strays"),
        F.sum("weight").alias("of_all"),
    )
    return Lookup.build(groups_df.where("of_strays > 0"), "group")


def _distinct_shingles(
    similarity: MinHashSimilarity, tile: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return a tile's group-scoped shingle hashes and its distinct (line, shingle) index pairs."""
    hashes, line_ids = similarity.shingle_hashes(tile["line"].to_pylist())
    shingle_ids, unique_hashes = pd.factorize(hashes)
    pairs = count_by_key(line_ids.astype(np.int64) << 32 | shingle_ids)[0]
    return unique_hashes ^ tile["group"][0].as_py(), pairs >> 32, pairs & LOW_32_MASK


def _count_shingles(similarity: MinHashSimilarity, tile: pa.Table) -> pa.Table:
    shingles, _, shingle_ids = _distinct_shingles(similarity, tile)
    tile_ids = pa.repeat(tile["tile"][0], len(shingles))
    return pa.table(
        {"tile": tile_ids, "shingle": shingles, "n": np.bincount(shingle_ids)}
    )


def _build_prefix_postings(
    similarity: MinHashSimilarity, tile: pa.Table, counts: pa.Table
) -> pa.Table:
    shingles, line_ids, shingle_ids = _distinct_shingles(similarity, tile)
    rarest_first = counts.sort_by([("n", "ascending"), ("shingle", "ascending")])[
        "shingle"
    ]
    ranks = (
        pc.index_in(shingles, value_set=rarest_first)
        .fill_null(-1)
        .to_numpy()
        .take(shingle_ids)
    )
    entries = np.sort((line_ids << 32 | ranks)[ranks >= 0])
    shingle_sets = ShingleSets(np.bincount(line_ids), entries, similarity.threshold)
    line_ids, prefix_ranks, size, reach = shingle_sets.prefixes()
    postings = {
        name: tile[name].take(line_ids) for name in ("is_main", "node", "component")
    }
    postings |= {
        "shingle": rarest_first.take(prefix_ranks),
        "size": size,
        "reach": reach,
    }
    summary_aggs = [("size", "min"), ("reach", "max"), ("node", "min")]
    summary_aggs += [("component", "min"), ("component", "max")]
    list_aggs = [(name, "list") for name in ("node", "size", "reach")]
    by_shingle = pa.table(postings).group_by(["shingle", "is_main"], use_threads=False)
    return by_shingle.aggregate(summary_aggs + list_aggs)


def _build_prefix_index(
    lines_df: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Build posting lists per tile and shingle, separating the main component from the rest."""
    by_tile = lines_df.withColumn(
        "tile", F.xxhash64("group", _assign_tile("tiles"))
    ).groupBy("tile")
    counts_df = materialize(
        by_tile.applyInArrow(
            lambda tile: _count_shingles(similarity, tile),
            "tile long, shingle long, n long",
        )
    )
    totals_df = counts_df.groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1")
    shared_df = join_lookups(
        counts_df.drop("n"), Lookup.build(totals_df, "shingle"), how="inner"
    )
    return materialize(
        by_tile.cogroup(shared_df.groupBy("tile")).applyInArrow(
            lambda tile, counts: _build_prefix_postings(similarity, tile, counts),
            POSTING_SCHEMA,
        )
    )


def _find_active_group_members(index_df: DataFrame) -> Lookup:
    """Return ``group, node`` for lines that could match another component on a prefix shingle.

    A main-component line only needs comparing with minor-component lines (the ``stray_*`` bounds).
    A minor-component line is compared with main lines, and also with other minor lines if those
    span several components (the ``rival_*`` bounds). Shingles with the same minimum node form one
    group, so two lines that share many shingles are not shuffled once per shingle.
    """
    is_main = F.col("is_main")
    has_multiple_minors = F.col("differ")

    def aggregate_bounds(prefix: str, condition: Column) -> list[Column]:
        size, reach = (
            F.when(condition, F.col(name)) for name in ("size_min", "reach_max")
        )
        return [
            F.min(size).alias(f"{prefix}_size"),
            F.max(reach).alias(f"{prefix}_reach"),
        ]

    min_component, max_component = (
        F.when(~is_main, F.col(f"component_{bound}")) for bound in ("min", "max")
    )
    active_shingles_df = (
        index_df.groupBy("shingle")
        .agg(
            F.min("node_min").alias("group"),
            (F.min(min_component) != F.max(max_component)).alias("differ"),
            *aggregate_bounds("main", is_main),
            *aggregate_bounds("stray", ~is_main),
        )
        .withColumn(
            "rival_size",
            F.least("main_size", F.when(has_multiple_minors, F.col("stray_size"))),
        )
        .withColumn(
            "rival_reach",
            F.greatest("main_reach", F.when(has_multiple_minors, F.col("stray_reach"))),
        )
        .where("stray_size <= rival_reach AND rival_size <= stray_reach")
        .drop("differ", "main_size", "main_reach")
    )
    postings = F.inline(F.arrays_zip("node_list", "size_list", "reach_list"))
    members_df = (
        join_lookups(index_df, Lookup.build(active_shingles_df, "shingle"), how="inner")
        .select("*", postings.alias("node", "size", "reach"))
        .where("size <= if(is_main, stray_reach, rival_reach)")
        .where("reach >= if(is_main, stray_size, rival_size)")
    )
    return Lookup.build(members_df.select("group", "node").distinct(), "node")


def _find_minor_component_edges(
    lines_df: DataFrame, similarity: MinHashSimilarity, tile_bytes: int
) -> DataFrame:
    """Compare minor-component lines with all lines in their group, using a tile grid if large."""
    with_tile_counts_df = join_lookups(
        lines_df, _find_unresolved_groups(lines_df), how="inner"
    ).withColumns(
        {name: F.ceil(F.col(name) / tile_bytes) for name in ("of_strays", "of_all")}
    )

    def assign_to_grid(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        all_tiles = F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)).alias(
            replicate_axis
        )
        return df.select(
            "group",
            "component",
            "line",
            _assign_tile(hash_axis).alias(hash_axis),
            all_tiles,
        )

    minor_df = assign_to_grid(
        with_tile_counts_df.where("component != main"), "of_strays", "of_all"
    )
    grid_df = minor_df.unionByName(
        assign_to_grid(with_tile_counts_df, "of_all", "of_strays")
    )
    return _verify_tiles(
        grid_df.withColumnRenamed("component", "node"),
        similarity,
        "of_strays",
        "of_all",
    )


def find_line_components(
    members_df: DataFrame, similarity: MinHashSimilarity, tile_bytes: int
) -> Lookup:
    """Map each linked ``node`` to its ``component``, given materialised ``group, node, line`` rows."""
    n_tiles = F.ceil(
        F.least(
            F.sum(_estimate_line_bytes()) / tile_bytes, F.count("*") / MIN_TILE_LINES
        )
    )
    tile_counts_df = members_df.groupBy("group").agg(n_tiles.alias("tiles"))
    oversized_groups = Lookup.build(tile_counts_df.where("tiles > 1"), "group")
    probe_rate = F.greatest(
        F.lit(PROBE_FRACTION), MIN_PROBE_LINES * _estimate_line_bytes() / tile_bytes
    )
    probe_tile = F.when(
        F.xxhash64("node") / 2.0**64 + 0.5 < probe_rate, _assign_tile("tiles", draw=1)
    )
    tile_ids = F.explode(
        F.array_distinct(F.array_compact(F.array(_assign_tile("tiles"), probe_tile)))
    )
    tiled_df = (
        join_lookups(members_df, oversized_groups)
        .fillna(1, ["tiles"])
        .withColumn("part", tile_ids)
    )
    components = connected_components(_verify_tiles(tiled_df, similarity, "part"))
    if not oversized_groups.rows:
        return components
    oversized_df = join_lookups(
        join_lookups(members_df, oversized_groups, how="inner", reused=True), components
    )
    oversized_df = materialize(
        oversized_df.withColumn("component", F.coalesce("component", "node"))
    )
    unresolved_groups = _find_unresolved_groups(oversized_df).select("main")
    if not unresolved_groups.rows:
        return components
    labelled_df = join_lookups(oversized_df, unresolved_groups, how="inner").selectExpr(
        "*", "component = main AS is_main"
    )
    active_members = _find_active_group_members(
        _build_prefix_index(labelled_df, similarity)
    )
    if not active_members.rows:
        return components
    lines_df = oversized_df.select("node", "component", "line").distinct()
    missed_edges_df = _find_minor_component_edges(
        materialize(join_lookups(lines_df, active_members, how="inner")),
        similarity,
        tile_bytes,
    )
    return connected_components(components.table.unionByName(missed_edges_df))
