"""Top-k recommendations of unrated movies, without a cross join of users and movies.

Under the bias model all users share one ranking of the movies. A user with ``n`` ratings has
``k`` unrated movies within the first ``n + k`` ranks, so only ratings at those ranks matter. They
are aggregated into bitmasks of 64 ranks each, and the first ``k`` unset bits give the result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.scale import clamp
from halfstar.operators.biases import BiasModel
from halfstar.operators.lookup import Lookup, join_lookups, materialize_unless_broadcast
from halfstar.operators.ranking import with_row_number
from halfstar.session import run_concurrently
from halfstar.storage.scratch import materialize

MASK_BITS = 64
MIN_LIKED_RATING = 4.0
# The column that each ranker sorts the movies by, in descending order.
RANKERS = {"model": "item_bias", "most_rated": "n"}


def _rank_items(biases: BiasModel, measures: Mapping[str, str]) -> Lookup:
    """Return each movie's ``item_bias`` and one zero-based rank column per entry in ``measures``."""
    ranked = biases.items.select("n", "item_bias").table
    for name, measure in measures.items():
        ranked = with_row_number(ranked, [F.desc(measure), "item_id"], name, start=0)
    return replace(biases.items, table=ranked.drop("n"), text_bytes=0)


def _explode_by_ranker(df: DataFrame, rank_cols: Sequence[Column]) -> DataFrame:
    """Emit each row once per rank column, as ``place``, with a ``ranker`` index if there are several."""
    if len(rank_cols) == 1:
        return df.withColumn("place", rank_cols[0])
    return df.select("*", F.posexplode(F.array(*rank_cols)).alias("ranker", "place"))


def _build_rated_bitmasks(
    ratings: DataFrame, ranking: Lookup, users: Lookup, k: int, liked: DataFrame | None
) -> DataFrame:
    """Return ``block`` and ``mask`` for every block that can contain one of a user's top ``k`` movies.

    These are the blocks with a rating, plus enough empty blocks at the start and after each of them.
    Any ``liked`` pairs are aggregated into a second mask of that name, to avoid a later join.
    """
    padding_blocks = math.ceil(k / MASK_BITS)
    rank_cols = [F.col(name) for name in ranking.table.columns if name != ranking.key]
    list_keys = _explode_by_ranker(users.table, [F.lit(0)] * len(rank_cols)).drop(
        "n", "place"
    )
    block = F.expr(f"place div {MASK_BITS}").alias("block")
    bit = F.expr(f"shiftleft(1L, int(place % {MASK_BITS}))")

    def encode_bits(pairs: DataFrame, name: str) -> DataFrame:
        candidates = _explode_by_ranker(pairs, rank_cols).filter(
            F.col("place") < F.col("n") + k
        )
        return candidates.select(*list_keys.columns, block, bit.alias(name))

    rated_bits = encode_bits(
        join_lookups(ratings.select("user_id", "item_id"), ranking, users), "mask"
    )
    sentinel_blocks = list_keys.selectExpr("*", "-1L AS block", "-1L AS mask")
    block_bits = (
        rated_bits.unionByName(sentinel_blocks)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(padding_blocks))))
        .selectExpr(
            *list_keys.columns,
            "block + ahead AS block",
            "if(ahead = 0, mask, 0L) AS mask",
        )
    )
    mask_aggs = [F.bit_or("mask").alias("mask")]
    if liked is not None:
        liked_bits = encode_bits(
            join_lookups(liked, ranking, users), "liked"
        ).selectExpr("*", "0L AS mask")
        block_bits = block_bits.selectExpr("*", "0L AS liked").unionByName(liked_bits)
        mask_aggs.append(F.bit_or("liked").alias("liked"))
    return (
        block_bits.filter(F.col("block") >= 0)
        .groupBy(*list_keys.columns, "block")
        .agg(*mask_aggs)
    )


def _first_unset_bits(masks: DataFrame, k: int) -> DataFrame:
    """Return each list's first ``k`` unrated ranks, numbered by ``position``, with their ``bit``.

    They lie in the first ``k`` blocks that are not full. Spark also applies that limit before the
    shuffle, so a user with very many blocks does not cause skew.
    """
    partition_cols = [name for name in ("user_id", "ranker") if name in masks.columns]
    window = Window.partitionBy(*partition_cols).orderBy("block")
    unset_count = MASK_BITS - F.bit_count("mask")
    last_bit = f"least(bit_count(mask) + {k}, {MASK_BITS}) - 1"
    unset_bits = F.expr(
        f"filter(sequence(0, {last_bit}), bit -> getbit(mask, bit) = 0)"
    )
    return (
        masks.filter(unset_count > 0)
        .withColumn("nth", F.row_number().over(window))
        .filter(F.col("nth") <= k)
        .withColumn("earlier", F.sum(unset_count).over(window) - unset_count)
        .select("*", F.posexplode(unset_bits).alias("offset", "bit"))
        .selectExpr(
            *masks.drop("block", "mask").columns,
            "bit",
            f"block * {MASK_BITS} + bit AS place",
            "int(earlier + offset + 1) AS position",
        )
        .filter(F.col("position") <= k)
    )


def _top_unrated_ranks(
    ratings: DataFrame,
    ranking: Lookup,
    users: Lookup,
    k: int,
    liked: DataFrame | None = None,
) -> DataFrame:
    """Return each user's first ``k`` unrated ranks for every ranker, in a single pass."""
    top_ranks = _first_unset_bits(
        _build_rated_bitmasks(ratings, ranking, users, k, liked), k
    )
    return top_ranks.filter(F.col("place") < ranking.rows)


def recommend_top_k(biases: BiasModel, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` unrated movies as ``user_id, position, item_id, score``.

    ``ratings`` must be the model's training data. Movies are ranked by bias, with ties broken by
    the lower id; the score is clamped only after ranking.
    """
    train_biases = biases.for_training_rows()
    ranking = _rank_items(train_biases, {"place": RANKERS["model"]})
    users = train_biases.users.select("n", "user_bias")
    top_ranks = _top_unrated_ranks(ratings, ranking.select("place"), users, k).drop(
        "bit"
    )
    by_rank = Lookup(ranking.table, "place", ranking.rows)
    movies = join_lookups(
        materialize_unless_broadcast(top_ranks, by_rank), by_rank, how="inner"
    )
    score = clamp(F.col("baseline")).alias("score")
    return biases.add_up(movies).select("user_id", "position", "item_id", score)


def _relevant_pairs(
    biases: BiasModel, ratings: DataFrame, held_back: DataFrame
) -> DataFrame:
    """Return pairs of known users and movies that are liked in the holdout and unrated in training."""
    join_keys = ["user_id", "item_id"]
    liked = held_back.filter(F.col("rating") >= MIN_LIKED_RATING).select(join_keys)
    known = join_lookups(
        liked, biases.items.select(), biases.users.select(), how="left_semi"
    )
    return materialize(
        known.distinct().join(
            ratings.select(join_keys).distinct(), join_keys, "left_anti"
        )
    )


def compare_rankers(
    biases: BiasModel, ratings: DataFrame, held_back: DataFrame, k: int = 10
) -> DataFrame:
    """Compute top-k ranking metrics for the ``model`` and the ``most_rated`` baseline.

    Precision, recall and nDCG are averaged over the users who like a previously unrated movie in
    the holdout. Coverage is the fraction of movies recommended to at least one user.
    """
    spark = ratings.sparkSession
    train_biases = biases.for_training_rows()
    jobs = [
        partial(_relevant_pairs, biases, ratings, held_back),
        partial(_rank_items, train_biases, RANKERS),
    ]
    liked, ranking = run_concurrently(spark, jobs)
    eval_users = Lookup.build(
        liked.groupBy("user_id").agg(F.count("*").alias("n")), "user_id"
    )
    top_ranks = _top_unrated_ranks(
        ratings, ranking.select(*RANKERS), train_biases.users.select("n"), k, liked
    )

    # Hits keep their user and position. Misses are deduplicated per ranker and movie, for coverage.
    is_hit = F.getbit("liked", "bit") == 1
    hit_cols = (
        F.when(is_hit, F.col(name)).alias(name) for name in ("user_id", "position")
    )
    outcomes = join_lookups(
        top_ranks.select("ranker", "place", *hit_cols).distinct(),
        eval_users.for_counted_rows(),
    )
    ideal_dcg = F.lit(
        list(accumulate(1 / math.log2(position + 2) for position in range(k)))
    )
    gain = 1 / F.log2(F.col("position") + 1) / ideal_dcg[F.least("n", F.lit(k)) - 1]
    totals = outcomes.groupBy("ranker").agg(
        F.count("position").alias("n_hits"),
        F.sum(1 / F.col("n")).alias("recall"),
        F.sum(gain).alias("ndcg"),
        F.count_distinct("place").alias("listed"),
    )

    def mean_per_user(total: Column) -> Column:
        return F.try_divide(total, F.lit(eval_users.rows))

    all_rankers = spark.range(0, len(RANKERS), 1, 1).selectExpr("int(id) AS ranker")
    return (
        all_rankers.join(totals, "ranker", "left")
        .fillna(0)
        .select(
            F.lit(list(RANKERS))[F.col("ranker")].alias("ranker"),
            F.lit(eval_users.rows).cast("bigint").alias("n_users"),
            "n_hits",
            mean_per_user(F.col("n_hits") / k).alias("precision"),
            mean_per_user(F.col("recall")).alias("recall"),
            mean_per_user(F.col("ndcg")).alias("ndcg"),
            F.try_divide("listed", F.lit(biases.items.rows)).alias("coverage"),
        )
    )
