"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one and is written to Parquet before the next
starts. All stages but the last preserve their input columns, whatever their names, and every stage
returns an empty table for empty input. Usage::

    spark-submit corpus_pipeline.py TABLES OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import language, line_dedup, packing, quality, simhash
from halfstar.llm.batches import use_small_batches
from halfstar.llm.byte_pairs import load_tokenizer
from halfstar.llm.queries import read_corpus_table
from halfstar.plans.stages import fingerprint, publish_once
from halfstar.session import build_session
from halfstar.sources.tables import table_path
from halfstar.storage.scratch import new_scratch_path

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Texts that are null, empty or contain no letters are dropped; long texts are not truncated.
    Ties between languages (e.g. one language with two labels), a null ``lang`` or id, and duplicate
    rows never cause a drop. If no document has a ``lang``, every text with a letter is kept.
    """
    use_small_batches(spark)
    return language.filter_identified_languages(docs, language.fit_language_model(docs))


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike typical prose in their language.

    Null and empty texts are dropped; long texts are not truncated. A text with a null ``lang`` is
    checked against the closest language by words, with ties broken by characters. Duplicate rows
    get the same result.
    """
    return quality.filter_by_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, then drop documents that have no words left.

    Null and empty texts are also dropped. Documents that become short are kept, because they hold
    the only copy of their lines. The first occurrence of a line by ``doc_id`` is kept, with null
    ids last and ties broken by text hash. Long lines are compared in full. Duplicate rows are
    treated as one document.
    """
    deduped = line_dedup.deduplicate_lines(docs).filter(
        F.col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicate SimHash fingerprints.

    The lowest ``doc_id`` is kept, with null ids last, and duplicate rows collapse to one. Null and
    empty texts share the fingerprint zero; long texts are hashed in full.
    """
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their segments into sequences of 1024 tokens.

    A null or empty text yields only the end-of-text token, and a long text spans several sequences.
    Null ids and duplicate rows are packed like any other row, ties are broken by id and content,
    and other input columns are dropped.
    """
    use_small_batches(spark)
    segments = packing.pack_documents(docs, load_tokenizer(spark))
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_prose),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    If ``out_dir`` is given, stage outputs are persisted there, and a rerun on the same input files
    resumes after the last completed stage.
    """
    out_dir, docs = out_dir or new_scratch_path(spark), read_corpus_table(spark, sf_dir)
    source = fingerprint(spark, table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        published = publish_once(
            spark,
            f"{out_dir}/{name}",
            lambda out, stage=stage, docs=docs: out.write(
                "rows", stage(spark, docs, sf_dir)
            ),
            source=source,
        )
        docs, source = published.read("rows"), published.path
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="where the stages are stored; finished ones are reused"
    )
    arguments = parser.parse_args()
    packed = run(build_session(), arguments.tables, arguments.output)
    packed.selectExpr(
        "sum(length) AS tokens", "count_if(offset = 0) AS sequences"
    ).show()
