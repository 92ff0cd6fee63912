"""Baseline model: a rating is the global mean plus regularized movie and user biases."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import double, shrunk_mean
from halfstar.operators import skew
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.placement import BucketedRows
from halfstar.operators.profiles import RatingSummary, summarize
from halfstar.storage.versions import Version

DEFAULT_PENALTY = 3.75


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model with global mean ``mu`` and regularization strength ``lam``.

    ``items`` holds ``n`` and ``item_bias`` per movie; ``users`` holds ``n`` and ``user_bias`` per
    user.
    """

    mu: float | None
    lam: float
    items: Lookup
    users: Lookup

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``item_bias``, ``user_bias`` and the unclamped ``baseline`` prediction.

        An unseen movie or user gets a null bias, and therefore a null baseline.
        """
        biases = self.items.select("item_bias"), self.users.select("user_bias")
        return self.add_up(join_lookups(df, *biases, reused=True))

    def for_training_rows(self) -> Self:
        """Return the model with its training data's hot keys derived from the stored counts."""
        items = self.items.for_counted_rows()
        users = self.users.for_counted_rows()
        return replace(self, items=items, users=users)

    def add_up(self, df: DataFrame) -> DataFrame:
        """Add ``baseline`` (the mean plus both biases) to rows that have both bias columns."""
        baseline = double(self.mu) + F.col("item_bias") + F.col("user_bias")
        return df.withColumn("baseline", baseline)

    def stacked(self, *columns: str) -> DataFrame:
        """Union movies and users into ``side``, ``id``, ``n``, the given columns and ``bias``."""
        return union_items_and_users(
            self.items.table.withColumnRenamed("item_bias", "bias"),
            self.users.table.withColumnRenamed("user_bias", "bias"),
            "n",
            *columns,
            "bias",
        )

    def save(self, version: Version) -> None:
        version.write_all(
            items=lambda: self.items.table, users=lambda: self.users.table
        )
        version.notes["biases"] = {
            "mu": self.mu,
            "lam": self.lam,
            "items": {"rows": self.items.rows, "text_bytes": self.items.text_bytes},
            "users": {"rows": self.users.rows, "text_bytes": self.users.text_bytes},
        }

    @classmethod
    def load(cls, version: Version) -> Self:
        metadata = version.notes["biases"]
        items = Lookup(version.read("items"), "item_id", **metadata["items"])
        users = Lookup(version.read("users"), "user_id", **metadata["users"])
        return cls(metadata["mu"], metadata["lam"], items, users)


def union_items_and_users(
    items: DataFrame, users: DataFrame, *columns: str
) -> DataFrame:
    """Union a movie table and a user table into ``side``, ``id`` and the given shared columns."""
    item_rows, user_rows = (
        table.select(
            F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"), *columns
        )
        for side, table in (("item", items), ("user", users))
    )
    return item_rows.unionByName(user_rows)


def _item_bias(mu: float | None, lam: float) -> Column:
    bias = (F.col("rating_sum") - F.col("n") * double(mu)) / (F.col("n") + float(lam))
    return bias.alias("item_bias")


def compute_item_biases(
    item_sums: Lookup, mu: float | None, lam: float = DEFAULT_PENALTY
) -> Lookup:
    """Add ``item_bias``, computed from each movie's ``n`` and ``rating_sum``.

    No other column is used, so movies with equal counts and sums get identical biases.
    """
    value_columns = (name for name in item_sums.table.columns if name != "item_id")
    return item_sums.select(*value_columns, _item_bias(mu, lam))


def user_biases(
    ratings: DataFrame, mu: float | None, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compute each user's ``n`` and ``user_bias`` from ratings with an ``item_bias`` column."""
    residual = F.col("rating") - double(mu) - F.col("item_bias")
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("n"), shrunk_mean(residual, lam).alias("user_bias")
    )


def fit_biases_from_sums(
    ratings: DataFrame, item_sums: Lookup, mu: float | None, lam: float
) -> BiasModel:
    """Fit the model using a precomputed global mean and per-movie sums."""
    items = compute_item_biases(item_sums, mu, lam)
    users = user_biases(
        join_lookups(ratings, items.for_counted_rows().select("item_bias")), mu, lam
    )
    return BiasModel(mu, lam, items, Lookup.build(users, "user_id"))


def fit_biases(ratings: DataFrame, lam: float = DEFAULT_PENALTY) -> BiasModel:
    """Fit the movie biases, then fit the user biases to the residuals."""
    summary = summarize(ratings, "item_id")
    return fit_biases_from_sums(ratings, summary.groups, summary.mu, lam)


def can_broadcast_biases(ratings: DataFrame, n_ratings: int) -> bool:
    """Return whether the biases can be broadcast in the worst case of one bias row per rating."""
    return (
        Lookup(ratings, "user_id", n_ratings).select("item_id", "rating").fits_broadcast
    )


def fit_and_apply(
    ratings: DataFrame,
    item_summary: RatingSummary,
    lam: float = DEFAULT_PENALTY,
    details: Sequence[str] = (),
    without: Sequence[str] = (),
) -> tuple[BiasModel, DataFrame]:
    """Fit the model and apply it to the same ratings, joining them to the movies only once.

    That join also adds each movie's ``n``, ``rating_sum`` and the summary columns in ``details``.
    The columns in ``without`` are dropped after it. Unless the biases are small enough to
    broadcast, the rows are then bucketed by user once and the user biases are joined in place.
    """
    mu = item_summary.mu
    item_sums = item_summary.groups.for_counted_rows().select(
        "n", "rating_sum", *details
    )
    item_bias = _item_bias(mu, lam)

    def fit(df: DataFrame) -> BiasModel:
        users = Lookup.build(user_biases(df.select("*", item_bias), mu, lam), "user_id")
        return BiasModel(
            mu, lam, compute_item_biases(item_summary.groups, mu, lam), users
        )

    if can_broadcast_biases(ratings, item_summary.n_ratings):
        joined_df = join_lookups(ratings, item_sums).drop(*without)
        model = fit(joined_df)
        with_user_bias = join_lookups(joined_df, model.users.select("user_bias"))
    else:
        key_counts = skew.count_frequent_keys(ratings, "user_id")
        hot_keys = skew.select_hot_keys(key_counts, "user_id", item_summary.n_ratings)
        bucketed = BucketedRows.build(
            ratings, "user_id", item_summary.n_ratings, hot_keys, item_sums, without
        )
        model = fit(bucketed.rows)
        with_user_bias = bucketed.join_in_place(model.users.select("user_bias").table)
    return model, model.add_up(with_user_bias.select("*", item_bias))
