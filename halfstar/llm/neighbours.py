"""Approximate maximum inner product search on shifted Hilbert curves (Liao and others, 2001).

Vectors are mapped onto a unit sphere, where a larger inner product means a smaller distance
(Neyshabur and Srebro, 2015). Spark sorts queries and candidates along each curve. Each query is
scored against a window around its position, and the per-curve results are merged and reranked by
exact score.

How well the curves preserve locality depends on the data's intrinsic dimension, so the window size
is estimated rather than configured: the smallest that meets the target recall on a query sample.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.batches import BatchIterator, find_run_slices, chunk_by_size
from halfstar.llm.columns import digest
from halfstar.llm.hilbert import HilbertCurves
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.ranking import with_row_number
from halfstar.storage.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

CURVES = 8
RECALL = 0.95
SEED = 1
SAMPLE_POINTS = 2048
SAMPLE_QUERIES = 256
MIN_REACH = 128
BLOCK_VALUES = 1 << 21
SCORES_PER_STEP = 1 << 20
RESULT_FIELDS = "query_id bigint, rank int, vec_id bigint, score double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    valid_df = rows.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_df.withColumn("digest", digest("embedding"))


def _to_matrix(rows: pa.RecordBatch, dimensions: int) -> np.ndarray:
    vectors = rows["embedding"]
    matrix = np.zeros((len(rows), dimensions))
    value_mask = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix


def _augment_vectors(
    rows: pa.RecordBatch, dimensions: int, longest: float
) -> np.ndarray:
    """Scale vectors and append a coordinate that gives them unit norm (0 for queries)."""
    vectors = _to_matrix(rows, dimensions)
    is_query = np.array(rows["is_query"])
    norms = rows["length"].to_numpy()
    scale = np.where(is_query, norms, longest)
    with np.errstate(all="ignore"):
        extra_coord = np.sqrt(1 - (norms / scale) ** 2)
        return np.nan_to_num(
            np.column_stack([vectors / scale[:, None], extra_coord])
        ).clip(-1, 1)


def _sample_points(points: DataFrame, n: int, size: int) -> pa.RecordBatch:
    """Sample up to ``size`` of ``n`` points, prefiltering by hash to keep the sort small."""
    sample_key = F.xxhash64("digest", "vec_id", "is_query") / 2.0**64 + 0.5
    sampled_df = (
        points.filter(sample_key * n <= 2 * size).orderBy(sample_key).limit(size)
    )
    return sampled_df.toArrow().combine_chunks().to_batches()[0]


def _find_top_k(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and scores for each query's top ``k`` within ``mask``.

    Rounding in a matrix product varies by position, so it is only used to build a shortlist. The
    shortlist is rescored in a fixed summation order, so a given pair always gets the same score.
    """
    approx_scores = np.where(mask, queries @ vectors.T, -np.inf)
    effective_k = min(k, len(ids))
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    cutoff = (
        np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k] - tolerance
    )
    query_idx, vector_idx = np.nonzero((approx_scores >= cutoff[:, None]) & mask)
    scores = np.zeros(len(query_idx))
    for query_coords, vector_coords in zip(queries.T, vectors.T):
        scores += query_coords[query_idx] * vector_coords[vector_idx]
    order = np.lexsort((ids[vector_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < k]
    return query_idx[top_k], vector_idx[top_k], scores[top_k]


def _top_k_per_query(scored_df: DataFrame, query: str, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct vectors. Spark also applies the limit pre-shuffle."""
    score_window = Window.partitionBy(query).orderBy(F.desc("score"), "vec_id")
    ranked_df = scored_df.withColumn("rank", F.dense_rank().over(score_window))
    return ranked_df.filter(F.col("rank") <= k).distinct()


def _add_curve_positions(
    points: DataFrame, n: int, key_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Add a ``positions`` array with one entry per curve. Only keys are sorted, not embeddings."""

    def compute_curve_keys(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for curve, keys in enumerate(key_fn(batch).T):
                id_batch = batch.select(["is_query", "vec_id", "digest"])
                with_curve = id_batch.append_column(
                    "curve", pa.array(np.full(len(batch), curve))
                )
                yield with_curve.append_column("key", pa.array(keys))

    id_cols = ["is_query", "vec_id", "digest"]
    schema = f"{points.select(id_cols).schema.toDDL()}, curve bigint, key bigint"
    numbered_df = with_row_number(
        points.mapInArrow(compute_curve_keys, schema),
        ["curve", "key", *id_cols],
        start=0,
    )
    positions = F.transform(
        F.sort_array(F.collect_list("position")), lambda row_num: row_num % n
    )
    return materialize(
        points.join(
            numbered_df.groupBy(id_cols).agg(positions.alias("positions")), id_cols
        )
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    """A top-``k`` candidate search over ``n`` points with known curve positions."""

    points: DataFrame
    n: int
    dimensions: int
    k: int

    def reach(self, n_queries: int, recall: float) -> int:
        """Estimate the window radius needed to achieve ``recall`` on a sample of the queries."""
        sample = _sample_points(
            self.points.filter("is_query"), n_queries, SAMPLE_QUERIES
        )
        gaps_df = self.points.filter("NOT is_query").mapInArrow(
            partial(_measure_neighbour_gaps, sample, self.dimensions, self.k),
            "query bigint, vec_id bigint, score double, gap bigint",
        )
        gaps = (
            _top_k_per_query(gaps_df, "query", self.k)
            .select("gap")
            .toArrow()["gap"]
            .to_numpy()
        )
        radius = np.quantile(gaps, recall, method="higher") if len(gaps) else 0
        return max(int(radius), MIN_REACH, 2 * self.k)

    def scan(self, reach: int) -> DataFrame:
        """Return ``digest, vec_id, score`` for the top candidates per block a window overlaps."""
        block_size = max(min(2 * reach, BLOCK_VALUES // self.dimensions), 1)
        is_query = F.col("is_query")
        position = F.col("position")
        radius = F.when(is_query, reach).otherwise(0)
        first = F.greatest(position - radius, F.lit(0))
        last = position + radius
        blocks = F.sequence(
            F.floor(first / block_size),
            F.floor(F.least(last, F.lit(self.n)) / block_size),
        )
        exploded_df = self.points.select(
            "is_query",
            "vec_id",
            F.when(is_query, F.col("digest")).alias("digest"),
            "embedding",
            F.posexplode("positions").alias("curve", "position"),
        )
        schema = f"{exploded_df.select('digest').schema.toDDL()}, vec_id bigint, score double"
        return (
            exploded_df.withColumn("block", F.explode(blocks))
            .withColumn(
                "block", F.col("curve").cast("bigint") * (self.n + 1) + F.col("block")
            )
            .repartitionByRange("block")
            .sortWithinPartitions("block", "is_query", "position")
            .mapInArrow(partial(_scan_blocks, self.dimensions, self.k, reach), schema)
        )


def _get_positions(rows: pa.RecordBatch) -> np.ndarray:
    return rows["positions"].flatten().to_numpy().reshape(len(rows), -1)


def _measure_neighbour_gaps(
    sample: pa.RecordBatch, dimensions: int, k: int, batches: BatchIterator
) -> BatchIterator:
    """Yield each sampled query's top candidates per chunk, with their minimum gap on any curve."""
    queries = _to_matrix(sample, dimensions)
    query_ids = sample["vec_id"].to_numpy()
    for batch in batches:
        for chunk in chunk_by_size(np.full(len(batch), len(sample)), SCORES_PER_STEP):
            rows = batch[chunk]
            ids = rows["vec_id"].to_numpy()
            not_self = query_ids[:, None] != ids
            query_idx, vector_idx, scores = _find_top_k(
                queries, _to_matrix(rows, dimensions), ids, not_self, k
            )
            gaps = np.abs(
                _get_positions(sample)[query_idx] - _get_positions(rows)[vector_idx]
            ).min(axis=1)
            columns = {
                "query": query_idx,
                "vec_id": ids[vector_idx],
                "score": scores,
                "gap": gaps,
            }
            yield pa.record_batch(columns)


def _scan_blocks(
    dimensions: int, k: int, reach: int, batches: BatchIterator
) -> BatchIterator:
    """Buffer each block's candidates and stream its queries, which may be arbitrarily many."""
    current_block, candidate_batches = None, []
    for batch in batches:
        for run in find_run_slices(
            2 * batch["block"].to_numpy() + np.array(batch["is_query"])
        ):
            rows = batch[run]
            if rows["block"][0].as_py() != current_block:
                current_block = rows["block"][0].as_py()
                candidate_batches = []
            if not rows["is_query"][0].as_py():
                candidate_batches.append(rows)
            elif candidate_batches:
                yield from _scan_windows(
                    rows, pa.concat_batches(candidate_batches), dimensions, k, reach
                )


def _scan_windows(
    queries: pa.RecordBatch,
    candidates: pa.RecordBatch,
    dimensions: int,
    k: int,
    reach: int,
) -> BatchIterator:
    vectors = _to_matrix(candidates, dimensions)
    ids = candidates["vec_id"].to_numpy()
    positions = candidates["position"].to_numpy()
    for chunk in chunk_by_size(np.full(len(queries), len(ids)), SCORES_PER_STEP):
        query_batch = queries[chunk]
        query_pos = query_batch["position"].to_numpy()[:, None]
        span = slice(
            *positions.searchsorted(
                [query_pos.min() - reach, query_pos.max() + reach + 1]
            )
        )
        if span.start < span.stop:
            in_window = (positions[span] >= query_pos - reach) & (
                positions[span] <= query_pos + reach
            )
            query_idx, vector_idx, scores = _find_top_k(
                _to_matrix(query_batch, dimensions),
                vectors[span],
                ids[span],
                in_window,
                k,
            )
            columns = {
                "digest": query_batch["digest"].take(query_idx),
                "vec_id": ids[span][vector_idx],
            }
            yield pa.record_batch({**columns, "score": scores})


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float = RECALL,
    curves: int = CURVES,
    seed: int = SEED,
) -> DataFrame:
    """Return each query's approximate top ``k`` inner products: ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. All candidates
    are indexed, but one with the query's own id is excluded from its results. Scores are exact, in
    double precision, and ties go to the lower id. A row is dropped if its id is null or its vector
    is null, empty or zero or has a null or non-finite component. Shorter vectors are zero-padded.
    Duplicate rows count once, and an empty input gives an empty result.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates).withColumn("is_query", F.lit(False))
    combined_df = queries.withColumn("is_query", F.lit(True)).unionByName(candidates)
    # Identical queries share one search. Of identical candidates, only the first k + 1 can rank.
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("is_query", "digest").orderBy("vec_id")
    )
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    points, metrics = materialize_with_metrics(
        combined_df.withColumn("copy", duplicate_rank)
        .filter((F.col("copy") <= k + 1) & ((F.col("copy") == 1) | ~F.col("is_query")))
        .dropDuplicates(["is_query", "digest", "vec_id"])
        .select(*combined_df.columns, F.sqrt(squared_norm).alias("length")),
        n=F.count("*"),
        n_queries=F.count_if("is_query"),
        dimensions=F.max(F.size("embedding")),
        longest=F.max(F.when(~F.col("is_query"), F.col("length"))),
    )
    n = metrics["n"]
    dimensions = metrics["dimensions"]
    if metrics["n_queries"] in (0, n):
        return points.sparkSession.createDataFrame([], RESULT_FIELDS)
    augment = partial(
        _augment_vectors, dimensions=dimensions, longest=metrics["longest"]
    )
    hilbert_curves = HilbertCurves.fit(
        augment(_sample_points(points, n, SAMPLE_POINTS)), curves, seed
    )
    indexed_df = _add_curve_positions(
        points, n, lambda batch: hilbert_curves.keys(augment(batch))
    )
    search = _NeighbourSearch(indexed_df, n, dimensions, k + 1)
    reach = search.reach(metrics["n_queries"], recall)
    log.info(
        "windows reach %d of %d positions to each side on %d curves", reach, n, curves
    )
    neighbour_lookup = Lookup.build(
        _top_k_per_query(search.scan(reach), "digest", k + 1).drop("rank"), "digest"
    )
    query_keys_df = queries.select(F.col("vec_id").alias("query_id"), "digest")
    matches_df = (
        join_lookups(query_keys_df, neighbour_lookup, how="inner")
        .filter("vec_id != query_id")
        .drop("digest")
    )
    return _top_k_per_query(matches_df, "query_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )
