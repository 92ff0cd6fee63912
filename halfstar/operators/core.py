"""K-core filtering of the user-movie rating graph.

Dropping a low-degree user can push a movie below its threshold, and vice versa, so users and movies
are pruned alternately until neither set changes. The pairs stay in their buckets throughout; only
the remaining IDs are shuffled.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.matrix import SparseMatrix
from halfstar.storage.scratch import RollingTable, materialize_with_metrics

log = logging.getLogger(__name__)

MIN_DEGREE = 5


@dataclass(frozen=True)
class KCore:
    """The ``users`` and ``items`` in a k-core, each with its degree ``n`` within the core."""

    users: Lookup
    items: Lookup

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the non-null boolean columns ``user_in_core`` and ``item_in_core``."""
        flags = {"user_in_core": self.users, "item_in_core": self.items}
        flag_lookups = (
            lookup.select(F.lit(True).alias(name)) for name, lookup in flags.items()
        )
        return join_lookups(df, *flag_lookups).fillna(False, list(flags))


def compute_k_core(
    ratings: DataFrame, min_items: int = MIN_DEGREE, min_users: int = MIN_DEGREE
) -> KCore:
    """Find the largest subgraph in which every user and movie meets its minimum degree.

    Each user needs at least ``min_items`` movies and each movie at least ``min_users`` users.
    Duplicate user-movie pairs count once. The core may be empty or disconnected.
    """
    pairs = ratings.select("user_id", "item_id").distinct()
    pairs, totals = materialize_with_metrics(pairs, n=F.count("*"))
    matrix = SparseMatrix.build(pairs, totals["n"])
    n = F.count("*").alias("n")
    user_states = RollingTable()
    item_states = RollingTable()
    user_degrees = matrix.users.entries.groupBy("user_id").agg(n)
    n_items = matrix.items.n
    while True:
        users, user_totals = user_states.store_with_totals(
            user_degrees.filter(F.col("n") >= min_items), n=n
        )
        items = matrix.per_item(users.drop("n"), n).filter(F.col("n") >= min_users)
        items, item_totals = item_states.store_with_totals(items, n=n)
        log.info("%d users and %d movies are left", user_totals["n"], item_totals["n"])
        if item_totals["n"] == n_items:
            return KCore(
                Lookup(users, "user_id", user_totals["n"]),
                Lookup(items, "item_id", n_items),
            )
        user_degrees = matrix.per_user(items.drop("n"), n)
        n_items = item_totals["n"]
