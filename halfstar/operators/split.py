"""Reproducible stratified train/test splits, with cold-start rows moved back to training."""

import itertools
import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from halfstar.functions.scale import RATING_COLUMNS
from halfstar.functions.stats import to_exact_fraction
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import run_concurrently
from halfstar.storage.scratch import materialize_with_metrics

HOLDOUT_FRACTION = 0.1
TUNING_FRACTION = 0.3
SEED = 1

COPIES_PER_BLOCK = 10_000
MIN_HASH = -(2**63)
MAX_HASH = 2**63 - 1


def sample_size(n: Column, share: float) -> Column:
    """Return ``n * share``, rounded up, using exact integer arithmetic."""
    numerator, denominator = to_exact_fraction(share).as_integer_ratio()
    return F.call_function("div", n * numerator + (denominator - 1), F.lit(denominator))


def rating_strata(ratings: DataFrame) -> DataFrame:
    """Return the non-empty rating ranges between distinct quartiles as ``stratum, lo, hi, n``.

    A stratum covers ``(lo, hi]``; the first also includes the lowest rating.
    """
    quartiles = F.percentile("rating", [0.0, 0.25, 0.5, 0.75, 1.0], F.col("n"))
    histogram = (
        ratings.groupBy("rating")
        .agg(F.count("*").alias("n"))
        .agg(
            F.array_distinct(quartiles).alias("breaks"),
            F.collect_list(F.struct("rating", "n")).alias("bars"),
        )
        .select("breaks", F.inline("bars"))
    )
    breaks_below = F.size(F.filter("breaks", lambda value: value < F.col("rating")))
    stratum = F.greatest(breaks_below, F.lit(1))
    lo = F.get("breaks", stratum - 1)
    hi = F.coalesce(F.get("breaks", stratum), lo)
    ranges = histogram.select(
        stratum.alias("stratum"), lo.alias("lo"), hi.alias("hi"), "n"
    )
    return ranges.groupBy("stratum", "lo", "hi").agg(F.sum("n").alias("n"))


def _number_duplicates(ratings: DataFrame) -> DataFrame:
    """Add a ``_copy`` index that distinguishes duplicate rows, independent of input order."""
    counts, metrics = materialize_with_metrics(
        ratings.groupBy(*RATING_COLUMNS).agg(F.count("*").alias("copies")),
        most=F.max("copies"),
    )
    copies, first = F.col("copies"), F.col("first")
    blocks = counts.withColumn("first", F.lit(0).cast("bigint"))
    if (metrics["most"] or 0) > COPIES_PER_BLOCK:
        block_starts = F.explode(F.sequence(first, copies - 1, F.lit(COPIES_PER_BLOCK)))
        skewed = blocks.filter(copies > COPIES_PER_BLOCK).withColumn(
            "first", block_starts
        )
        n_partitions = int(
            ratings.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        skewed = skewed.repartition(n_partitions, *RATING_COLUMNS, "first")
        blocks = blocks.filter(copies <= COPIES_PER_BLOCK).unionByName(skewed)
    copy_indices = F.sequence(first, F.least(first + COPIES_PER_BLOCK, copies) - 1)
    return blocks.select(*RATING_COLUMNS, F.explode(copy_indices).alias("_copy"))


def _lookup_by_stratum(values: Mapping[int, int]) -> Column:
    strata = range(max(values, default=0) + 1)
    return F.get(
        F.lit([values.get(stratum, 0) for stratum in strata]), F.col("stratum")
    )


def _hash_at_quantile(share: float) -> int:
    return min(max(MIN_HASH + int(share * 2**64), MIN_HASH), MAX_HASH)


def _find_hash_cutoffs(
    hashed: DataFrame, strata: list[Row], share: float
) -> dict[int, int]:
    """Find the inclusive hash cutoff that selects exactly ``quota`` rows in each stratum.

    Hashes are uniform, so by Hoeffding's inequality the cutoff's quantile is within ``5 / sqrt(n)``
    of ``share``. Only the hashes in this band, about ``10 * sqrt(n)``, are sorted; those below it
    are just counted. A stratum is omitted if its cutoff is outside the band or hashes tie at it.
    """
    margins = {row.stratum: 5 / math.sqrt(row.n) for row in strata}
    lower = _lookup_by_stratum(
        {
            stratum: _hash_at_quantile(share - margin)
            for stratum, margin in margins.items()
        }
    )
    upper = _lookup_by_stratum(
        {
            stratum: _hash_at_quantile(share + margin)
            for stratum, margin in margins.items()
        }
    )
    row_hash = F.col("_ticket")
    cutoffs = (
        hashed.filter(row_hash <= upper)
        .groupBy("stratum", F.greatest(row_hash, lower).alias("_ticket"))
        .count()
        .withColumn(
            "drawn",
            F.sum("count").over(Window.partitionBy("stratum").orderBy(row_hash)),
        )
        .filter(
            F.col("drawn")
            == _lookup_by_stratum({row.stratum: row.quota for row in strata})
        )
    )
    return dict(cutoffs.select("stratum", row_hash).collect())


def stratified_split(
    ratings: DataFrame,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    purpose: str = "holdout",
) -> DataFrame:
    """Return the rating columns with ``stratum`` and ``is_test``, true for ``share`` of each stratum.

    Every row, including each duplicate, gets its own hash, and the lowest hashes in each stratum are
    sampled. Sample sizes are therefore exact (rounded up) and the result does not depend on input
    order or partitioning. Samples with a different ``seed`` or ``purpose`` are independent.
    """
    if not 0 < share < 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    rows = _number_duplicates(ratings)
    quotas = rating_strata(rows).withColumn("quota", sample_size(F.col("n"), share))
    strata = sorted(quotas.collect())
    stratum_cases = (F.when(F.col("rating") <= row.hi, row.stratum) for row in strata)
    rows = rows.withColumn("stratum", F.coalesce(*stratum_cases, F.lit(0)))
    for attempt in itertools.count():
        hash_seed = F.lit(f"{seed}:{purpose}:{attempt}")
        hashed = rows.withColumn(
            "_ticket", F.xxhash64(hash_seed, *RATING_COLUMNS, "_copy")
        )
        cutoffs = _find_hash_cutoffs(hashed, strata, share)
        if len(cutoffs) == len(strata):
            is_test = F.col("_ticket") <= _lookup_by_stratum(cutoffs)
            return hashed.select(*RATING_COLUMNS, "stratum", is_test.alias("is_test"))


def _single_fold_keys(rows: DataFrame, key: str) -> Lookup:
    key_flags = rows.groupBy(key).agg(
        (F.bool_and(F.isnotnull("fold")) & (F.min("fold") == F.max("fold"))).alias(
            f"_cold_{key}"
        )
    )
    return Lookup.build(key_flags.filter(f"_cold_{key}"), key)


def repair_folds(rows: DataFrame) -> DataFrame:
    """Remove a row from its test ``fold`` if its user or its movie appears only in that fold.

    A null ``fold`` marks a training-only row. Repaired rows get a null ``fold`` and ``moved`` set
    to true. All rows are checked against the original folds, before any is moved.
    """
    keys = ("item_id", "user_id")
    cold_keys = run_concurrently(
        rows.sparkSession, [partial(_single_fold_keys, rows, k) for k in keys]
    )
    if all(lookup.fits_broadcast for lookup in cold_keys):
        flagged = join_lookups(rows, *cold_keys)
    else:
        candidates = join_lookups(
            rows.filter(F.isnotnull("fold")), *cold_keys, reused=True
        )
        flagged = candidates.unionByName(
            rows.filter(F.isnull("fold")), allowMissingColumns=True
        )
    moved = F.coalesce(*(f"_cold_{key}" for key in keys), F.lit(False))
    repaired = flagged.withColumns(
        {"fold": F.when(~moved, F.col("fold")), "moved": moved}
    )
    return repaired.select(*rows.columns, "moved")


def as_single_fold(split_df: DataFrame) -> DataFrame:
    """Convert the ``is_test`` flag to a ``fold`` that is 0 for test rows and null otherwise."""
    return split_df.withColumn("fold", F.when(F.col("is_test"), 0)).drop("is_test")


def _label_train_holdout(split_df: DataFrame) -> DataFrame:
    split = F.when(F.isnull("fold"), "train").otherwise("holdout")
    return repair_folds(as_single_fold(split_df)).select(
        *RATING_COLUMNS, split.alias("split"), "moved"
    )


def repair_cold_start(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return all rows with their ``split``; test rows with an unseen id are ``moved`` to train."""
    flagged = [
        rows.select(*RATING_COLUMNS, F.lit(is_test).alias("is_test"))
        for rows, is_test in ((train, False), (test, True))
    ]
    return _label_train_holdout(flagged[0].unionByName(flagged[1]))


def holdout_split(
    ratings: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample a stratified holdout without cold starts; the schema matches ``repair_cold_start``."""
    return _label_train_holdout(stratified_split(ratings, share, seed))
