"""Ready-made queries that run the corpus operators on a table directory with production settings.

Each takes ``(spark, data_dir)`` and reads whole tables: ``documents`` (``doc_id, text, lang``),
``labels`` (``doc_id, toxic``), ``pages`` (``page_id, url, html``) or ``embeddings`` (``vec_id,
embedding``). The exceptions are ``balanced_shards``, which takes stored shards, and
``chat_digests``, which takes JSON records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import (
    alignment,
    chat_template,
    language,
    neighbours,
    packing,
    quality,
    sentence_pieces,
    sharding,
    simhash,
    toxicity,
    urls,
    vocabularies,
    whitening,
)
from halfstar.llm.batches import SMALL_BATCH_CONF, use_small_batches
from halfstar.llm.byte_pairs import load_tokenizer
from halfstar.llm.line_dedup import deduplicate_lines
from halfstar.session import defaults
from halfstar.sources.tables import table_path
from halfstar.storage.scratch import materialize

NUM_SHARDS = 8
SEVERITY_LEVELS = 3
URL_RULES = (
    urls.UrlRule("allow", "org"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
)
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
NUM_FOLDS = 5
WHITENED_COMPONENTS = 16
# Embeddings are quantized to an integer grid before whitening, so sums over any corpus are exact.
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that the encoding round-trips."""
    docs = read_corpus_table(spark, data_dir)
    encoded = sentence_pieces.encode(docs, sentence_pieces.PieceModel.load())
    return encoded.select(
        "doc_id", "ids", F.array_size("ids").alias("n_ids"), "lossless"
    )


def balanced_shards(
    source_shards: sharding.ShardSet, output_dir: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Rebalance into equal-sized shards, and return each document's new shard and slot."""
    return (
        sharding.reshard(source_shards, num_shards, output_dir)
        .read()
        .select(
            "doc_id",
            sharding.document_size().alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            F.lit("bytes").alias("law"),
            "shard",
            "slot",
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document on length, repetition and distance from its language profile."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang")
    return quality.evaluate_corpus_quality(docs).drop("lang")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's expected severity, from 0 to 3, with a model fitted on the labels."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = toxicity.fit_severity(
        toxicity.sample_labelled_docs(docs, labels, "toxic"), SEVERITY_LEVELS
    )
    with defaults(spark, SMALL_BATCH_CONF):
        return materialize(toxicity.score_severity(docs, model))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL by rule, falling back to its host's propagated trust."""
    return urls.classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance 2."""
    groups = simhash.assign_simhash_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from every document."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    deduplicated = deduplicate_lines(docs.withColumn("had", F.octet_length("text")))
    bytes_removed = (F.col("had") - F.octet_length("text")).cast("bigint")
    return deduplicated.select("doc_id", "text", bytes_removed.alias("bytes_removed"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.find_nearest_neighbours(queries, vectors, NUM_NEIGHBOURS)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on an 80% split."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", held_out)
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences, and return each piece's sequence and offset."""
    use_small_batches(spark)
    pieces = packing.pack_documents(
        read_corpus_table(spark, data_dir), load_tokenizer(spark)
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Format ``conv_id, record`` rows, then hash the turns and loss text parsed from the result.

    A record that is malformed or matches no supported layout yields nulls.
    """
    template = chat_template.ChatTemplate()
    formatted = F.col("formatted")
    loss_text = F.array_join(template.texts_under(F.col("loss_spans"), formatted), "")
    parsed = F.struct(
        template.parse(formatted).alias("turns"), loss_text.alias("learned")
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return (
        chat_template.format_records(
            records.select("conv_id", "record"), template=template
        )
        .select("conv_id", formatted, F.inline(F.array(parsed)))
        .select(
            "conv_id",
            F.array_size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("bigint").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length(formatted).cast("bigint").alias("formatted_chars"),
        )
    )


def _scaled_squared_deviation(fit_dataset: whitening.FitDataset) -> Column:
    """Return the squared norm of ``n * x - S``, or null on 64-bit overflow.

    ``S`` is the sum of the vectors in ``fit_dataset``.
    """
    elements = fit_dataset.table.select(F.posexplode("vector"))
    sums = sorted(elements.groupBy("pos").agg(F.try_sum("col")).collect())
    totals = F.lit([total for _, total in sums]).cast("array<bigint>")
    scaled = F.transform("x", lambda value: F.try_multiply(value, F.lit(fit_dataset.n)))
    diffs = F.zip_with(
        scaled, totals, lambda value, total: F.try_subtract(value, total)
    )
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        diffs, zero, lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff))
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the top 16 components of the distinct quantized vectors.

    A row is excluded if its vector is invalid, does not have the most common dimension, or is too
    large for a double to represent once quantized. Zero-variance components produce no rows.
    """

    def quantize(value: Column) -> Column:
        scaled = GRID_STEPS * value.cast("double")
        return F.when(F.abs(scaled) < 2.0**52, F.floor(scaled) + GRID_ORIGIN)

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id", F.explode(F.array(F.transform("embedding", quantize))).alias("x")
    )
    fit_dataset = whitening.FitDataset.of(quantized, "x")
    model = whitening.fit_whitening(fit_dataset, WHITENED_COMPONENTS)
    return (
        whitening.whiten(
            quantized.withColumn("deviation", _scaled_squared_deviation(fit_dataset)),
            model,
            "x",
        )
        .select(
            "vec_id",
            "deviation",
            F.posexplode_outer("whitened").alias("index", "whitened"),
        )
        .filter(F.isnotnull("index"))
        .select(
            "vec_id",
            (F.col("index") + 1).alias("component"),
            F.lit(fit_dataset.n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(model.explained).cast("array<double>"), "index").alias(
                "explained"
            ),
            F.lit(whitening.identity_error(model, fit_dataset)).alias("identity_error"),
        )
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every document's byte-level and SentencePiece tokens, and score the links."""
    vocab_a = vocabularies.load_byte_level_vocabulary(spark)
    vocab_b = vocabularies.load_sentence_piece_vocabulary(spark)
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    summary = alignment.score_links(
        alignment.align_texts(docs, vocab_a, vocab_b).drop("text")
    ).select(
        "doc_id",
        *(F.expr(f"length({side}_tokens) div 4 AS n_{side}") for side in "ab"),
        "n_groups",
        *alignment.LINK_METRIC_COLUMNS,
        alignment.groups_digest(
            spark, max(len(vocab.surfaces.value) for vocab in (vocab_a, vocab_b))
        ),
    )
    with defaults(spark, alignment.WIDE_ROW_CONF):
        return materialize(summary)
