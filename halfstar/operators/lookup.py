"""Size- and skew-aware joins of per-user and per-movie lookup tables onto ratings.

Lookup tables grow with the data, so each one is measured. A small table is broadcast, which avoids
shuffling the ratings. A larger one uses a sort-merge join with salted hot keys.
"""

from dataclasses import dataclass, replace
from functools import cache
from typing import Any, Self

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from halfstar.operators import skew
from halfstar.storage.scratch import materialize, materialize_with_metrics

BROADCAST_SETTING = "spark.halfstar.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 256 << 20
BROADCASTS_PER_HEAP = 16

# Size of a row in a broadcast hash table: its fields, plus null flags, length and index entry.
FIELD_BYTES = 8
ROW_BYTES = 32


@cache
def _default_broadcast_limit(context: SparkContext) -> int:
    """Return the default limit in bytes, capped because broadcasts are built on the driver heap."""
    heap_bytes = context._jvm.Runtime.getRuntime().maxMemory()
    return min(DEFAULT_BROADCAST_LIMIT, heap_bytes // BROADCASTS_PER_HEAP)


def _field_count(data_type: DataType, depth: int = 0) -> int:
    if isinstance(data_type, StructType):
        return 1 + sum(_field_count(field.dataType, depth + 1) for field in data_type)
    is_nested_string = isinstance(data_type, StringType) and depth > 1
    if is_nested_string or isinstance(data_type, ArrayType | MapType | BinaryType):
        raise TypeError(
            f"a lookup cannot bound the size of this {data_type.simpleString()} field"
        )
    return 1


def _string_columns(table: DataFrame) -> list[str]:
    return [name for name, dtype in table.dtypes if dtype == "string"]


def _size_aggregates(table: DataFrame) -> dict[str, Column]:
    text_bytes = F.octet_length(F.concat_ws("", *_string_columns(table)))
    return {"rows": F.count("*"), "text_bytes": F.coalesce(F.sum(text_bytes), F.lit(0))}


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join ``key`` and upper bounds on its row count and string bytes.

    ``hot`` optionally holds the ``skew.hot_keys`` of the DataFrame that it will be joined to.
    """

    table: DataFrame
    key: str
    rows: int
    text_bytes: int = 0
    hot: DataFrame | None = None

    @classmethod
    def build(cls, table: DataFrame, key: str) -> Self:
        """Materialize a table and measure its size in the same pass."""
        return cls.build_with_totals(table, key)[0]

    @classmethod
    def build_with_totals(
        cls, table: DataFrame, key: str, **totals: Column
    ) -> tuple[Self, dict[str, Any]]:
        """Like ``build``, but also return global aggregates computed in the same pass."""
        materialized_df, metrics = materialize_with_metrics(
            table, **_size_aggregates(table), **totals
        )
        lookup = cls(materialized_df, key, metrics["rows"], metrics["text_bytes"])
        return lookup, {name: metrics[name] for name in totals}

    @classmethod
    def measure(cls, table: DataFrame, key: str) -> Self:
        """Measure a table that is already materialized or cheap to recompute."""
        return cls(table, key, *table.agg(*_size_aggregates(table).values()).first())

    def select(self, *columns: Column | str) -> Self:
        """Select the join key and the given columns, which must not add new string data."""
        table = self.table.select(self.key, *columns)
        return replace(
            self,
            table=table,
            text_bytes=self.text_bytes if _string_columns(table) else 0,
        )

    def for_counted_rows(self) -> Self:
        """Derive hot keys from the count column ``n``, avoiding a scan to detect them.

        Only use this when joining to the same rows that ``n`` counts.
        """
        if self.hot is not None or self.fits_broadcast:
            return self
        return replace(self, hot=skew.select_hot_keys(self.table, self.key))

    @property
    def fits_broadcast(self) -> bool:
        spark = self.table.sparkSession
        limit = spark.conf.get(BROADCAST_SETTING, None) or _default_broadcast_limit(
            spark.sparkContext
        )
        row_bytes = ROW_BYTES + FIELD_BYTES * _field_count(self.table.schema)
        return self.rows * row_bytes + self.text_bytes < int(limit)


def materialize_unless_broadcast(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Materialize ``df`` to avoid recomputing it, unless every lookup will be broadcast."""
    return df if all(lookup.fits_broadcast for lookup in lookups) else materialize(df)


def join_lookups(
    df: DataFrame, *lookups: Lookup, how: str = "left", reused: bool = False
) -> DataFrame:
    """Join each lookup onto ``df``; ``how`` is left, inner, left_semi or left_anti.

    A lookup that is not broadcast may trigger an extra scan of ``df`` to detect hot keys. Set
    ``reused`` if the result will be read again; it is then materialized if a join needs a shuffle.
    """
    joined_df = df
    # Left joins only widen the rows, so run the broadcast ones last to keep the shuffles small.
    for lookup in sorted(
        lookups, key=lambda lookup: how == "left" and lookup.fits_broadcast
    ):
        key = lookup.key
        if lookup.fits_broadcast:
            joined_df = joined_df.join(F.broadcast(lookup.table), key, how)
        else:
            hot_keys = skew.hot_keys(df, key) if lookup.hot is None else lookup.hot
            replicated_df = skew.replicate_hot_keys(lookup.table, key, hot_keys).hint(
                "merge"
            )
            salted_df = skew.salt_hot_keys(joined_df, key, hot_keys)
            joined_df = salted_df.join(replicated_df, [key, skew.SLICE], how).drop(
                skew.SLICE
            )
    lookup_columns = (
        name
        for lookup in lookups
        for name in lookup.table.columns
        if name in joined_df.columns
    )
    joined_df = joined_df.select(*dict.fromkeys([*df.columns, *lookup_columns]))
    return materialize_unless_broadcast(joined_df, *lookups) if reused else joined_df


def join_one_to_one(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Inner join a lookup onto a DataFrame with unique join keys, which needs no skew handling."""
    strategy = "broadcast" if lookup.fits_broadcast else "merge"
    return df.join(lookup.table.hint(strategy), lookup.key)
