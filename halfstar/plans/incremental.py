"""Incrementally merge new ratings into stored results. Applying a feed is idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scale import RATING_COLUMNS
from halfstar.functions.stats import double, sum_columns
from halfstar.operators.biases import (
    DEFAULT_PENALTY,
    BiasModel,
    fit_biases_from_sums,
    fit_biases,
    union_items_and_users,
)
from halfstar.operators.cleaning import (
    get_latest_ratings,
    recency_key,
    anti_join_history,
    filter_valid_ratings,
)
from halfstar.operators.lookup import Lookup
from halfstar.operators.profiles import aggregate_moments
from halfstar.sources.tables import RATING_FIELDS
from halfstar.storage.scratch import materialize, materialize_with_metrics
from halfstar.storage.upserts import KeyedTable
from halfstar.storage.versions import Version, require_latest_version, new_version

RATING_KEY_COLUMNS = ["user_id", "item_id"]


def current_ratings_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the keyed table holding the current rating for each (user, movie) pair.

    ``outcome`` is a row's status relative to the initial load: kept, updated or inserted.
    """
    return KeyedTable(
        spark, location, f"{RATING_FIELDS}, outcome string", tuple(RATING_KEY_COLUMNS)
    )


def initialize_current_ratings(table: KeyedTable, history: DataFrame) -> None:
    """Overwrite the table with the latest rating per key from a history of valid ratings."""
    table.replace(
        get_latest_ratings(history).select(
            *RATING_COLUMNS, F.lit("kept").alias("outcome")
        )
    )


def merge_feed(table: KeyedTable, feed: DataFrame) -> DataFrame:
    """Upsert a raw feed and return all current ratings. Only changed rows are written.

    Each key keeps its latest rating, with timestamp ties broken by the highest rating. A stale
    event therefore never overwrites a newer rating, and the result is the same whether the feed is
    applied at once, split into batches or replayed.
    """
    incoming = materialize(
        get_latest_ratings(filter_valid_ratings(feed)).select(*RATING_COLUMNS)
    )
    matched = table.read().join(incoming, RATING_KEY_COLUMNS, "left_semi")
    existing = matched.select(
        *RATING_KEY_COLUMNS, recency_key().alias("stored"), "outcome"
    )
    stored_recency = F.col("stored")
    newer = incoming.join(existing, RATING_KEY_COLUMNS, "left").filter(
        stored_recency.isNull() | (recency_key() > stored_recency)
    )
    outcome = F.when(F.col("outcome") != "inserted", "updated").otherwise("inserted")
    changes, metrics = materialize_with_metrics(
        newer.select(*RATING_COLUMNS, outcome.alias("outcome")), n=F.count("*")
    )
    if metrics["n"]:
        table.upsert(changes)
    return table.read()


def initialize_biases(
    history: DataFrame, location: str, lam: float = DEFAULT_PENALTY
) -> None:
    """Fit the bias model on a history of valid ratings and save it with an empty event log."""
    empty_events = history.select(
        F.lit(0).cast("bigint").alias("event_id"), *RATING_COLUMNS
    ).limit(0)
    with new_version(history.sparkSession, location) as out:
        fit_biases(history, lam).save(out)
        out.write("events", empty_events)


def refresh_biases(history: DataFrame, feed: DataFrame, location: str) -> Version:
    """Update the stored bias model with a raw feed's new events, matching a full refit.

    Events that were already applied or that duplicate a history row are skipped. Per-movie sums
    are updated from the new events alone. However, the global mean changes and shifts every movie
    bias, so recomputing the user biases takes one more scan of the history.
    """
    current_version = require_latest_version(history.sparkSession, location)
    model = BiasModel.load(current_version)
    applied_events = current_version.read("events")
    events = filter_valid_ratings(feed).select(*applied_events.columns).distinct()
    unapplied_events = materialize(events.join(applied_events, "event_id", "left_anti"))
    new_events, metrics = materialize_with_metrics(
        anti_join_history(unapplied_events, history), n=F.count("*")
    )
    if not metrics["n"]:
        return current_version
    partial_sums = model.items.table.unionByName(
        aggregate_moments(new_events, "item_id"), allowMissingColumns=True
    )
    item_sums, metrics = Lookup.build_with_totals(
        partial_sums.groupBy("item_id").agg(*sum_columns("n", "rating_sum")),
        "item_id",
        mu=F.sum("rating_sum") / F.sum("n"),
    )
    with new_version(current_version.spark, location) as out:
        applied_events = out.write("events", applied_events.unionByName(new_events))
        ratings = history.select(*RATING_COLUMNS).union(
            applied_events.select(*RATING_COLUMNS)
        )
        fit_biases_from_sums(ratings, item_sums, metrics["mu"], model.lam).save(out)
    return require_latest_version(current_version.spark, location)


def read_refreshed_biases(version: Version) -> DataFrame:
    """Return ``side, id, n, n_new, mu, bias`` for a stored model; ``n_new`` counts feed rows."""
    model = BiasModel.load(version)
    events = version.read("events")
    event_counts = (
        union_items_and_users(events, events)
        .groupBy("side", "id")
        .agg(F.count("*").alias("n_new"))
    )
    biases = (
        model.stacked().join(event_counts, ["side", "id"], "left").fillna(0, ["n_new"])
    )
    return biases.select(
        "side", "id", "n", "n_new", double(model.mu).alias("mu"), "bias"
    )
