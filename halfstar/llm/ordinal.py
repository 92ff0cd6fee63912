"""Ordinal regression with non-negative, L1-penalised weights, fitted from per-partition sums.

Examples stay on the executors in cached blocks. Any term can get a weight, but the solution is
sparse, so Newton's method runs on a small active set whose gradient and Hessian are summed across
partitions. The active set grows until the gradients of all terms, aggregated in a shuffle, show
that no other term would improve the fit. Only the active set's sums and a few candidate terms per
round are collected to the driver.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from halfstar.llm.batches import (
    sizes_to_offsets,
    hash_to_bucket,
    find_run_slices,
    mix_hash64,
    text_bytes,
)
from halfstar.llm.terms import NGRAM_MARKER, TermCounts

log = logging.getLogger(__name__)

BLOCK_BYTES = 1 << 23
ROWS_PER_CHUNK = 512
TERMS_PER_ROUND = 300
MAX_NEWTON_STEPS = 60
# Damping limits the update of an isolated weight to roughly this much per step.
MAX_STEP_SIZE = 6.0
QUADRATIC_SOLVER_STEPS = 200


class ExampleBlock(NamedTuple):
    """A block of examples: grades, holdout mask, per-example hashes and term counts."""

    grades: np.ndarray
    held_out: np.ndarray
    tickets: np.ndarray
    counts: TermCounts


class ActiveTermBlock(NamedTuple):
    """A block's grades, holdout mask and sparse (COO) count matrix for the active terms."""

    grades: np.ndarray
    held_out: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


def _build_blocks(rows: Iterable[tuple]) -> Iterator[ExampleBlock]:
    def build_block(examples: list[tuple]) -> ExampleBlock:
        *columns, texts = zip(*examples)
        counts = TermCounts.of(pa.array(texts, pa.string()))
        pa.default_memory_pool().release_unused()
        return ExampleBlock(*map(np.array, columns), counts)

    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row[-1]) + 1
        if buffer_size >= BLOCK_BYTES:
            yield build_block(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield build_block(buffer)


def build_cached_blocks(examples: DataFrame) -> RDD[ExampleBlock]:
    """Cache ``grade, held_out, ticket, words`` rows as blocks, recomputed from lineage if lost."""
    rows = examples.select("grade", "held_out", "ticket", "words").rdd
    return rows.mapPartitions(_build_blocks).persist(StorageLevel.MEMORY_AND_DISK)


def _select_active_terms(terms: list[str], block: ExampleBlock) -> ActiveTermBlock:
    return ActiveTermBlock(block.grades, block.held_out, *block.counts.cells(terms))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class OrdinalParameters:
    """Term ``weights`` and the cutpoints (``limits``) around the observed ``grades``.

    The outermost cutpoints are infinite. When ``validating`` is set, held-out examples are
    evaluated but excluded from training.
    """

    terms: list[str]
    weights: np.ndarray
    grades: np.ndarray
    limits: np.ndarray
    validating: bool = False

    @property
    def thresholds(self) -> list[float]:
        return self.limits[
            np.searchsorted(self.grades, range(self.grades[-1]), "right")
        ].tolist()

    @property
    def named_weights(self) -> dict[str, float]:
        return {
            term: weight
            for term, weight in zip(self.terms, self.weights.tolist())
            if weight
        }

    def margins(
        self, block: ActiveTermBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the training mask and each score's margins above and below its grade's range."""
        products = self.weights[block.columns] * block.counts
        scores = np.bincount(block.rows, products, len(block.grades))
        grade_idx = self.grades.searchsorted(block.grades)
        is_train = ~(block.held_out & self.validating)
        return (
            is_train,
            scores - self.limits[grade_idx + 1],
            self.limits[grade_idx] - scores,
        )


class LossStats(NamedTuple):
    """Negative log-likelihoods, with the gradient and Hessian over weights, then cutpoints."""

    loss: float
    held_out_loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def _merge_loss_stats(one: LossStats, other: LossStats) -> LossStats:
    return LossStats(*map(np.add, one, other))


def _compute_loss_stats(point: OrdinalParameters, block: ActiveTermBlock) -> LossStats:
    is_train, upper_margin, lower_margin = point.margins(block)
    grade_idx, (rows, columns, counts) = (
        point.grades.searchsorted(block.grades),
        block[2:],
    )
    gaps = np.diff(point.limits)[grade_idx]
    n_params = len(point.terms) + len(point.limits)
    losses = (
        np.logaddexp(0, upper_margin)
        + np.logaddexp(0, lower_margin)
        - np.log(-np.expm1(-gaps))
    )
    p_above = is_train * _sigmoid(upper_margin)
    p_below = is_train * _sigmoid(lower_margin)
    gap_grad = is_train * np.exp(-gaps) / -np.expm1(-gaps)
    lower_idx = len(point.terms) + grade_idx
    gradient = np.zeros(n_params)
    hessian = np.zeros((n_params, n_params))
    np.add.at(gradient, columns, (p_above - p_below)[rows] * counts)
    for cut_idx, other_idx, p_tail, sign in (
        (lower_idx + 1, lower_idx, p_above, -1),
        (lower_idx, lower_idx + 1, p_below, 1),
    ):
        np.add.at(gradient, cut_idx, sign * (p_tail + gap_grad))
        np.add.at(
            hessian, (cut_idx, cut_idx), p_tail - p_tail**2 + gap_grad + gap_grad**2
        )
        np.add.at(hessian, (cut_idx, other_idx), -gap_grad - gap_grad**2)
        for indices in ((cut_idx[rows], columns), (columns, cut_idx[rows])):
            np.add.at(hessian, indices, (p_tail**2 - p_tail)[rows] * counts)
    scaled_counts = np.sqrt(p_above - p_above**2 + p_below - p_below**2)[rows] * counts
    n_terms = len(point.terms)
    row_idx = np.unique(rows, return_inverse=True)[1]
    for chunk in find_run_slices(row_idx // ROWS_PER_CHUNK):
        dense = np.zeros((row_idx[chunk][-1] % ROWS_PER_CHUNK + 1, n_terms))
        dense[row_idx[chunk] % ROWS_PER_CHUNK, columns[chunk]] = scaled_counts[chunk]
        hessian[:n_terms, :n_terms] += dense.T @ dense
    return LossStats(losses[is_train].sum(), losses[~is_train].sum(), gradient, hessian)


def _compute_term_gradients(
    point: OrdinalParameters, ranges: int, block: ExampleBlock
) -> Iterator[tuple[int, pa.Table]]:
    """Return per-term statistics, hash-partitioned by term into ``ranges`` buckets.

    ``gain`` is the negative gradient, ``bend`` the curvature, and ``mark`` a fingerprint of the
    training examples that contain the term.
    """
    is_train, upper_margin, lower_margin = point.margins(
        _select_active_terms(point.terms, block)
    )
    p_above = is_train * _sigmoid(upper_margin)
    p_below = is_train * _sigmoid(lower_margin)
    curvature = p_above - p_above**2 + p_below - p_below**2
    fingerprint = is_train * (block.tickets >> 36)
    table = pa.table(
        {
            "term": block.counts.terms,
            "gain": block.counts.sums(p_below - p_above).astype(np.float32),
            "bend": block.counts.sums(curvature).astype(np.float32),
            "mark": block.counts.sums(fingerprint).astype(np.int64),
        }
    )
    data, offsets = text_bytes(block.counts.terms)
    buckets = hash_to_bucket(
        mix_hash64(np.diff(sizes_to_offsets(data)[offsets])), ranges
    )
    return ((bucket, table.filter(buckets == bucket)) for bucket in range(ranges))


def _select_top_terms(tables: Iterable[pa.Table]) -> pa.Table:
    """Return the highest-scoring terms, deduplicated by occurrence fingerprint.

    The labels cannot distinguish terms with identical occurrences, so whole words are preferred.
    """
    sort_keys = [
        ("promise", "descending"),
        ("is_gram", "ascending"),
        ("term", "ascending"),
    ]
    ranked = pa.concat_tables(tables).sort_by(sort_keys)
    first_idx = np.unique(ranked["mark"], return_index=True)[1]
    return ranked.take(np.sort(first_idx)[:TERMS_PER_ROUND])


def _select_candidate_terms(least: float, tables: Iterable[pa.Table]) -> pa.Table:
    by_term = pa.concat_tables(tables).group_by("term", use_threads=False)
    totals = by_term.aggregate([(name, "sum") for name in ("gain", "bend", "mark")])
    term, gain, curvature, fingerprint = totals.filter(
        pc.greater(totals["gain_sum"], least)
    ).columns
    score = (gain.to_numpy() - least) / np.sqrt(curvature.to_numpy() + 1)
    columns = {"term": term, "promise": score.round(5), "mark": fingerprint}
    return _select_top_terms(
        [pa.table(columns | {"is_gram": pc.starts_with(term, NGRAM_MARKER)})]
    )


def _compute_newton_step(
    gradient: np.ndarray, hessian: np.ndarray, least: np.ndarray
) -> np.ndarray:
    """Return the step that minimises the damped quadratic model, bounded below by ``least``.

    Uses accelerated projected gradient descent, preconditioned by a bound on the curvature.
    """
    damped = hessian + np.diag(np.abs(gradient) / MAX_STEP_SIZE + 1e-9)
    scale = np.sqrt(np.diag(damped))
    bounds = scale * (np.abs(damped) @ (1 / scale))
    since_restart = 0
    step = lookahead = np.zeros(len(gradient))
    for _ in range(QUADRATIC_SOLVER_STEPS):
        next_step = np.maximum(
            lookahead - (gradient + damped @ lookahead) / bounds, least
        )
        since_restart = (
            since_restart + 1
            if (bounds * (lookahead - next_step)) @ (next_step - step) <= 0
            else 0
        )
        step, lookahead = next_step, next_step + since_restart / (since_restart + 3) * (
            next_step - step
        )
    return step


def _run_newton(
    blocks: RDD[ExampleBlock],
    point: OrdinalParameters,
    penalty: float,
    gradient_tol: float,
) -> tuple[OrdinalParameters, LossStats]:
    """Run Newton's method on the active terms, with one pass over only their counts per trial."""
    active_blocks = blocks.map(partial(_select_active_terms, point.terms)).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    def evaluate(trial: OrdinalParameters) -> tuple[float, LossStats]:
        stats = active_blocks.map(partial(_compute_loss_stats, trial)).reduce(
            _merge_loss_stats
        )
        return stats.loss + penalty * trial.weights.sum(), stats

    n_terms, (cost, stats) = len(point.terms), evaluate(point)
    free_idx = np.flatnonzero(np.isfinite(np.append(point.weights, point.limits)))
    step_size = 1.0
    for _ in range(MAX_NEWTON_STEPS):
        values = np.append(point.weights, point.limits)
        gradient = stats.gradient[free_idx] + penalty * (free_idx < n_terms)
        min_step = np.where(free_idx < n_terms, -values[free_idx], -np.inf)
        if (
            np.abs(gradient[(min_step < 0) | (gradient < 0)]).max(initial=0)
            <= gradient_tol
        ):
            break
        values[free_idx] += step_size * _compute_newton_step(
            gradient, stats.curvature[np.ix_(free_idx, free_idx)], min_step
        )
        trial = replace(point, weights=values[:n_terms], limits=values[n_terms:])
        if (np.diff(trial.limits) > 0).all() and (result := evaluate(trial))[0] < cost:
            point, (cost, stats), step_size = trial, result, 1.0
        else:
            step_size /= 3
    active_blocks.unpersist()
    return point, stats


def fit_ordinal_regression(
    blocks: RDD[ExampleBlock],
    initial_params: OrdinalParameters,
    penalty: float,
    tolerance: float,
) -> tuple[OrdinalParameters, float]:
    """Return the parameters that maximise the penalised likelihood, and their held-out loss.

    Converges when every gradient component is within ``tolerance * penalty`` of optimality. A
    validation fit stops earlier, after the first round whose candidate terms were not capped.
    """
    point = initial_params
    gradient_tol = tolerance * penalty
    n_partitions = blocks.getNumPartitions()
    stats = None
    if point.terms and not point.validating:
        # Refit first: with stale cutpoints, every common term would look worth adding.
        point, stats = _run_newton(blocks, point, penalty, gradient_tol)
    while True:
        gradients = blocks.flatMap(
            partial(_compute_term_gradients, point, n_partitions)
        ).partitionBy(n_partitions, int)
        top_per_partition = (
            gradients.values()
            .glom()
            .filter(len)
            .map(partial(_select_candidate_terms, penalty + gradient_tol))
        )
        weights = point.named_weights
        candidates = _select_top_terms(top_per_partition.collect())["term"]
        gradients.cleanShuffleDependencies()
        new_weights = dict.fromkeys(
            sorted(set(candidates.to_pylist()) - weights.keys()), 0.0
        )
        log.info(
            "penalty %g: %d terms, %d more are wanted",
            penalty,
            len(weights),
            len(new_weights),
        )
        if stats and not new_weights:
            return point, stats.held_out_loss
        weights |= new_weights
        expanded = replace(
            point, terms=list(weights), weights=np.array([*weights.values()])
        )
        point, stats = _run_newton(blocks, expanded, penalty, gradient_tol)
        if point is expanded or (
            point.validating and len(candidates) < TERMS_PER_ROUND
        ):
            return point, stats.held_out_loss


def fit_intercept_only(
    grades: Sequence[int], counts: Sequence[int]
) -> OrdinalParameters:
    """Fit a model with no terms from the example count of each grade, in ascending grade order."""
    cumulative = np.cumsum(counts)[:-1]
    cutpoints = np.array(
        [-np.inf, *np.log(cumulative / (sum(counts) - cumulative)), np.inf]
    )
    return OrdinalParameters([], np.zeros(0), np.array(grades), cutpoints)
