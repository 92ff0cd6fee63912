"""K-means clustering of users by genre affinity.

A catalog can contain any number of distinct genre labels, so users are represented as sparse
vectors. MLlib runs from several initializations. Exact k-means iterations then refine the best
run, reseed any empty clusters, and compute the distances.
"""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.placement import choose_bucket_count
from halfstar.operators.ranking import with_row_number
from halfstar.operators.split import SEED
from halfstar.session import run_concurrently
from halfstar.storage.scratch import (
    RollingTable,
    materialize_bucketed,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)

DEFAULT_NUM_GROUPS = 8
NUM_RESTARTS = 4
# Convergence threshold: stop when at most this fraction of users would be reassigned.
MAX_REASSIGNED_FRACTION = 0.02
TOLERANCE = 1e-12


def _user_vectors(affinities: DataFrame, genre_index: Lookup) -> DataFrame:
    """Build each user's sparse ``features`` by writing structs and reading them back as vectors."""
    entries = F.sort_array(
        F.collect_list(F.struct(F.col("axis").cast("int"), "affinity"))
    )
    entries = entries.cast("array<struct<axis int, affinity double>>").alias("cells")
    vector_struct = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(genre_index.rows).alias("size"),
        F.col("cells.axis").alias("indices"),
        F.col("cells.affinity").alias("values"),
    )
    users = join_lookups(affinities, genre_index).groupBy("user_id").agg(entries)
    spark = users.sparkSession
    schema = users.select("user_id").schema.add("features", VectorUDT())
    path = new_scratch_path(spark)
    users.select("user_id", vector_struct.alias("features")).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def _initial_assignment(affinities: DataFrame, n_groups: int, seed: int) -> DataFrame:
    genres = affinities.select("genre").distinct()
    genre_index = Lookup.measure(
        with_row_number(genres, ["genre"], "axis", start=0), "genre"
    )
    if not genre_index.rows:
        return affinities.select("user_id", F.lit(0).alias("taste_group"))
    vectors = _user_vectors(affinities, genre_index)
    estimators = (
        KMeans(k=n_groups, seed=seed + restart, predictionCol="taste_group")
        for restart in range(NUM_RESTARTS)
    )
    models = run_concurrently(
        vectors.sparkSession, [partial(kmeans.fit, vectors) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).select("user_id", "taste_group")


def _squared_distances(
    affinities: DataFrame, assignment: DataFrame, n_groups: int
) -> DataFrame:
    """Return each user's group and squared distances to all centroids, as ``gaps``.

    The distance to an empty group is infinite.
    """
    group_ids = range(n_groups)
    members, sizes = materialize_with_metrics(
        assignment,
        **{f"c{k}": F.expr(f"count_if(taste_group = {k})") for k in group_ids},
    )
    # A user has at most one row per genre, so the join key is not skewed.
    assigned = affinities.join(members.hint("shuffle_hash"), "user_id", "left")
    coordinates = (
        F.expr(
            f"sum(if(taste_group = {k}, affinity, 0)) / {max(sizes[f'c{k}'], 1)} AS c{k}"
        )
        for k in group_ids
    )
    centroids, sq_norms = Lookup.build_with_totals(
        assigned.groupBy("genre").agg(*coordinates),
        "genre",
        **{name: F.expr(f"sum({name} * {name})") for name in sizes},
    )
    sq_distances = (
        F.expr(f"sum(affinity * (affinity - 2 * {name}))")
        + (sq_norms[name] if size else float("inf"))
        for name, size in sizes.items()
    )
    by_user = join_lookups(assigned, centroids).groupBy("user_id", "taste_group")
    return by_user.agg(F.array(*sq_distances).alias("gaps"))


def fit_taste_groups(
    affinities: DataFrame, n_groups: int = DEFAULT_NUM_GROUPS, seed: int = SEED
) -> DataFrame:
    """Return each user's ``taste_group`` and Euclidean ``distance`` to that group's centroid."""
    entries = affinities.select("user_id", "genre", "affinity")
    entries, totals = materialize_with_metrics(entries, n=F.count("*"))
    n_buckets = choose_bucket_count(entries.sparkSession, totals["n"])
    affinities = materialize_bucketed(entries, ["user_id"], n_buckets)
    return refine_groups(
        affinities, _initial_assignment(affinities, n_groups, seed), n_groups
    )


def refine_groups(
    affinities: DataFrame, assignment: DataFrame, n_groups: int
) -> DataFrame:
    """Run k-means iterations from an assignment, reseeding empty groups with the farthest user."""
    assigned_sq_dist = F.get("gaps", F.col("taste_group"))
    min_sq_dist = F.array_min("gaps")
    reseed_candidate = F.when(min_sq_dist > TOLERANCE, F.struct(min_sq_dist, "user_id"))
    state_table = RollingTable(affinities.sparkSession)
    while True:
        with scratch_scope(affinities.sparkSession):
            users, totals = state_table.store_with_totals(
                _squared_distances(affinities, assignment, n_groups),
                n=F.count("*"),
                unsettled=F.count_if(min_sq_dist < assigned_sq_dist - TOLERANCE),
                filled=F.concat_ws(" ", F.collect_set("taste_group")),
                farthest=F.max(reseed_candidate)["user_id"],
            )
        new_group = (F.array_position("gaps", min_sq_dist) - 1).cast("int")
        empty_groups = set(range(n_groups)) - set(map(int, totals["filled"].split()))
        if empty_groups and totals["farthest"] is not None:
            new_group = F.when(
                F.col("user_id") == totals["farthest"], min(empty_groups)
            ).otherwise(new_group)
        elif totals["unsettled"] <= MAX_REASSIGNED_FRACTION * totals["n"]:
            distance = F.sqrt(F.greatest(assigned_sq_dist, F.lit(0.0)))
            return users.select("user_id", "taste_group", distance.alias("distance"))
        assignment = users.select("user_id", new_group.alias("taste_group"))
