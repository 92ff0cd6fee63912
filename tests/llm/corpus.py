"""Small corpora for tests. All words, languages and addresses are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.tables import table_path

SYLLABLES = {
    "aa": "ka lo mi ren tu sa bel dor fi na po gus".split(),
    "bb": "zü schw erk ung öl pf ach ix quä ty vor ß".split(),
    "cc": "до ре ми фа соль ля си ну жа цы вел кор".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "a",
    "Two WORDS",
    "İ ß ǅ É\u00a0é \u2028 \x85 \x00 😀 ▁ 漢字",
    "12 + 34 = 46",
    "<|endoftext|> <s> # * $ % & | < >",
]
# Use many small partitions and batches, with broadcasts off, to exercise large-corpus code paths.
FORCE_SHUFFLE_SETTINGS = {
    "spark.halfstar.broadcastLimitBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


def generate_text(seed: int, n_words: int = 120, lang: str = "aa") -> str:
    """Generate a single line of random sentences, biased toward short words."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(2)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns that collide with an operator's internal ones, plus a dotted column name."""
    return df.withColumns(
        dict.fromkeys([*column_names.split(), "_slice", "a.b"], F.lit("extra"))
    )


def run_sql(data_dir: str, table: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'")
    return pa.table(connection.sql(sql))


def reference_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
