"""Toxicity scoring as expected severity, using cumulative-link ordinal regression (McCullagh, 1980).

A *passage* is a line or, in a long line, any 100-word window. Its evidence is the total weight of
its distinct words and their character n-grams, which let rare words share weight with their
variants. A text's ``evidence`` is that of its most toxic passage, and is shared by all grades::

    P(grade > k) = logistic(evidence - threshold[k]),  threshold[0] <= threshold[1] <= ...

Small weights therefore cannot accumulate over a long text, and because weights are non-negative,
benign text cannot mask an insult. An L1 penalty keeps the model sparse, but training considers
every term, however rare.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm import ordinal
from halfstar.llm.batches import SMALL_BATCH_CONF, map_texts
from halfstar.llm.columns import text_or_empty, with_struct_fields
from halfstar.llm.terms import normalize_text, worst_passages
from halfstar.session import defaults
from halfstar.storage.scratch import materialize

MAX_EXAMPLES = 50_000
PASSAGE_WORDS = 100
PHRASE_WORDS = 10
DEFAULT_PENALTY = 0.5
TOLERANCE = 0.05
VALIDATION_INTERVAL = 4
# Stop lowering the penalty once the model has this many terms.
SUFFICIENT_TERM_COUNT = 1000


@dataclass(frozen=True)
class SeverityModel:
    """Weights for words and marker-prefixed n-grams, and one ascending threshold per grade above 0."""

    weights: dict[str, float]
    thresholds: list[float]
    passage_words: int = PASSAGE_WORDS


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, grade_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and ``grade`` for a hash-based sample of up to ``max_examples`` labelled ids.

    Labels with a null id or a null or negative grade are ignored. If an id has several labels, the
    highest is used. The limit makes the labels safe to broadcast, so no text is shuffled.
    """
    valid_labels = labels.select(
        "doc_id", F.col(grade_col).cast("int").alias("grade")
    ).dropna()
    valid_labels = valid_labels.filter(F.col("grade") >= 0)
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    num_ids = valid_labels.agg(F.approx_count_distinct("doc_id")).first()[0]
    candidates = valid_labels.filter(sample_key * num_ids <= 2 * max_examples).groupBy(
        "doc_id"
    )
    sample = (
        candidates.agg(F.max("grade").alias("grade"))
        .orderBy(sample_key)
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").drop("doc_id")
    )


def _most_toxic_passage(
    words: Column, weights: Mapping[str, float], width: int
) -> Column:
    schema = "evidence double, line int, start int"
    return map_texts(words, schema, partial(worst_passages, weights, width))


def _extract_excerpts(
    toxic: DataFrame, weights: Mapping[str, float], width: int
) -> DataFrame:
    """Trim each example to its most toxic ``width``-word window and add its ``evidence``."""
    with_passage = with_struct_fields(
        toxic, _most_toxic_passage(F.col("words"), weights, width)
    )
    line_words = F.split(F.trim(F.split("words", "\n")[F.col("line")]), " ")
    excerpt = F.array_join(F.slice(line_words, F.col("start") + 1, width), " ")
    trimmed = with_passage.withColumns(
        {"words": excerpt, "size": F.octet_length(excerpt)}
    )
    return trimmed.drop("line", "start")


def _build_training_blocks(examples: DataFrame) -> RDD[ordinal.ExampleBlock]:
    total_bytes = examples.agg(F.sum("size")).first()[0] or 1
    return ordinal.build_cached_blocks(
        examples.coalesce(math.ceil(total_bytes / ordinal.BLOCK_BYTES / 2))
    )


def _count_by_grade(examples: DataFrame) -> list[tuple[int, ...]]:
    """Return the grades in ascending order, with their total and held-out example counts."""
    counts = examples.groupBy("grade").agg(F.count("*"), F.count_if("held_out"))
    return list(zip(*sorted(counts.collect()))) or [(0,), (0,), (0,)]


def _fit_with_early_stopping(
    blocks: RDD, initial_params: ordinal.OrdinalParameters, penalties: list[float]
) -> tuple[ordinal.OrdinalParameters, float]:
    """Fit with decreasing penalties until the validation loss gets clearly worse."""
    params = replace(initial_params, validating=True)
    selected_penalty = penalties[0]
    best_loss = math.inf
    for penalty in penalties:
        candidate, loss = ordinal.fit_ordinal_regression(
            blocks, params, penalty, 4 * TOLERANCE
        )
        # A log-likelihood difference below 1 may just be noise.
        if loss > best_loss + 1:
            break
        params = candidate
        selected_penalty = penalty
        best_loss = min(best_loss, loss)
        if len(params.named_weights) >= SUFFICIENT_TERM_COUNT:
            break
    return replace(params, validating=False), selected_penalty


def _assign_severity_grades(
    excerpts: DataFrame, num_levels: int
) -> tuple[DataFrame, list[float]]:
    """Bucket flagged examples into grades by evidence quantile, and also return the cutoffs."""
    quantiles = F.lit([level / num_levels for level in range(1, num_levels + 1)])
    *cutoffs, max_evidence = excerpts.agg(F.percentile("evidence", quantiles)).first()[
        0
    ]
    cutoffs = sorted(set(cutoffs) - {max_evidence})
    grade = sum(
        ((F.col("evidence") > cutoff).cast("int") for cutoff in cutoffs), F.lit(1)
    )
    return excerpts.withColumn("grade", grade), cutoffs


def fit_severity(
    examples: DataFrame,
    flag_levels: int = 1,
    penalty: float = DEFAULT_PENALTY,
    phrase_words: int = PHRASE_WORDS,
    tolerance: float = TOLERANCE,
) -> SeverityModel:
    """Fit a severity model to examples with a ``text`` and a ``grade`` of 0 (benign) or higher.

    An initial fit on full texts locates the most toxic passage and ``phrase_words``-word phrase in
    each toxic example. The model is then refitted on those excerpts against the full benign texts:
    passages match what it sees at scoring time, and phrases give an insult enough weight on its
    own. For binary 0/1 labels, ``flag_levels`` above 1 buckets the excerpts into that many grades.
    ``penalty`` must be positive, and is increased if the held-out examples show overfitting.

    Rows with a null grade are ignored, duplicates count once, and null text is treated as empty. If
    no grade is above 0, the model never predicts toxic. Other columns are ignored.
    """
    words = normalize_text(text_or_empty()).alias("words")
    examples = materialize(
        examples.select(
            F.col("grade").cast("int"), F.xxhash64("text").alias("ticket"), words
        )
        .filter("grade >= 0")
        .distinct()
        .selectExpr(
            "*",
            f"ticket % {VALIDATION_INTERVAL} = 0 held_out",
            "octet_length(words) size",
        )
    )
    grades, counts, held_out_counts = _count_by_grade(examples)
    if not grades[-1]:
        return SeverityModel({}, [])
    toxic = examples.filter("grade > 0")
    benign_blocks = _build_training_blocks(examples.filter("grade = 0"))
    toxic_blocks = _build_training_blocks(toxic)
    params = ordinal.fit_intercept_only(grades, counts)
    # A term's gain from noise alone grows with the square root of the number of toxic examples.
    doublings = math.floor(math.log2(math.sqrt(sum(counts[1:]) + 1) / 4 / penalty))
    if doublings > 0 and all(np.less(held_out_counts, counts)):
        penalties = [penalty * 2**power for power in range(doublings, -1, -1)]
        params, penalty = _fit_with_early_stopping(
            benign_blocks + toxic_blocks, params, penalties
        )
    params, _ = ordinal.fit_ordinal_regression(
        benign_blocks + toxic_blocks, params, penalty, 4 * tolerance
    )
    toxic_blocks.unpersist()
    excerpt_dfs = (
        _extract_excerpts(toxic, params.named_weights, width)
        for width in (PASSAGE_WORDS, phrase_words)
    )
    with defaults(examples.sparkSession, SMALL_BATCH_CONF):
        toxic = materialize(DataFrame.union(*excerpt_dfs).distinct())
    if grades == (0, 1) and flag_levels > 1:
        toxic, cutoffs = _assign_severity_grades(toxic, flag_levels)
        grades = np.array([0, *_count_by_grade(toxic)[0]])
        upper_bounds = np.take([*cutoffs, np.inf], grades[1:] - 1)
        limits = np.array(
            [-np.inf, min(params.limits[1], upper_bounds[0] - 1), *upper_bounds]
        )
        params = replace(params, grades=grades, limits=limits)
    excerpt_blocks = _build_training_blocks(toxic)
    params, _ = ordinal.fit_ordinal_regression(
        benign_blocks + excerpt_blocks, params, penalty, tolerance
    )
    benign_blocks.unpersist()
    excerpt_blocks.unpersist()
    return SeverityModel(params.named_weights, params.thresholds)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return each row's ``doc_id``, expected ``severity``, ``p_toxic``, median ``grade`` and ``toxic``.

    ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is true when it exceeds 0.5.
    Evidence exactly on a threshold gets the lower grade. Null and empty texts have zero evidence.
    Every passage of a long text is scored. Rows are scored independently, so duplicates and null
    ids are preserved. Other columns are ignored.
    """
    passage = _most_toxic_passage(
        normalize_text(text_or_empty()), model.weights, model.passage_words
    )
    thresholds = F.lit(np.array(model.thresholds, dtype=float))
    odds_against = F.transform(
        thresholds, lambda threshold: F.exp(threshold - F.col("evidence"))
    )
    exceedance_probs = F.transform(odds_against, lambda odds: 1 / (1 + odds))
    p_toxic = F.coalesce(F.get("above", 0), F.lit(0.0))
    return (
        docs.select("doc_id", passage["evidence"].alias("evidence"))
        .withColumn("above", exceedance_probs)
        .select(
            "doc_id",
            F.aggregate("above", F.lit(0.0), lambda acc, p: acc + p).alias("severity"),
            p_toxic.alias("p_toxic"),
            F.size(F.filter("above", lambda p: p > 0.5)).alias("grade"),
            (p_toxic > 0.5).alias("toxic"),
        )
    )
