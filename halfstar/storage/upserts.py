"""A merge-on-read table with one current row per key, where upserts write only changed rows."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.storage.versions import find_latest_version, new_version


@dataclass(frozen=True)
class KeyedTable:
    """A base snapshot plus subsequent upserts, each stored as its own version.

    Reads merge the upserts into the snapshot. After ``max_upserts`` upserts, the table is
    compacted into a new snapshot to keep reads cheap. Keys must not be null.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: tuple[str, ...]
    max_upserts: int = 16

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        reader = self.spark.read.schema(self.schema)
        paths = [f"{self.location}/{name}/rows" for name in self._layers()]
        if len(paths) <= 1:
            return reader.parquet(*paths)
        snapshot_df, *upserts = map(reader.parquet, paths)
        changes_df = self._newest(upserts)
        return snapshot_df.join(changes_df, list(self.keys), "left_anti").unionByName(
            changes_df
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._commit(df, on_top_of=[])

    def upsert(self, df: DataFrame) -> None:
        """Idempotently upsert ``df``, which must have at most one row per key."""
        layers = self._layers()
        self._commit(df, on_top_of=layers)
        if len(layers) >= self.max_upserts:
            self.replace(self.read())

    def _layers(self) -> list[str]:
        latest = find_latest_version(self.spark, self.location)
        return [] if latest is None else [*latest.notes["on_top_of"], latest.name]

    def _newest(self, upserts: list[DataFrame]) -> DataFrame:
        if len(upserts) == 1:
            return upserts[0]
        indexed_dfs = [
            df.withColumn("_order", F.lit(index)) for index, df in enumerate(upserts)
        ]
        latest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_order"))
        return (
            reduce(DataFrame.unionByName, indexed_dfs)
            .withColumn("_order", F.row_number().over(latest_first))
            .filter(F.col("_order") == 1)
            .drop("_order")
        )

    def _commit(self, df: DataFrame, on_top_of: list[str]) -> None:
        with new_version(self.spark, self.location, on_top_of=on_top_of) as version:
            version.write("rows", df)
