"""Corpus-wide exact and near-duplicate line removal.

1. Exact duplicates are merged by digest. Each distinct line becomes a *node* at its first position.
2. MinHash LSH assigns lines to buckets. Buckets with the same minimum member form a *group*.
3. Text is fetched only for grouped lines, and exact similarity is computed within each group.
4. Union-find merges the verified edges, and the first line of each connected component is retained.

Candidate pairs are never materialised. In large groups, only lines that share a rare shingle are
compared.
"""

import math
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    SMALL_BATCH_CONF,
    BatchIterator,
    hash_to_bucket,
    find_run_starts,
    find_run_slices,
    mix_hash64,
    chunk_texts,
)
from halfstar.llm.columns import digest, document_key, text_or_empty
from halfstar.llm.line_groups import TILE_BYTES, find_line_components
from halfstar.llm.minhash import MinHashSimilarity
from halfstar.llm.sieve import attach_with_bloom_filter
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import defaults
from halfstar.storage.scratch import materialize, materialize_with_metrics

WHITESPACE_CHARS = " \t\v\f\r"
# With this seed, XXH64 matches Spark's xxhash64 function.
SPARK_HASH_SEED = 42
PACK_CHUNK_BYTES = 1 << 21
SIGNATURE_CHUNK_BYTES = 1 << 17
ENTRIES_PER_RANGE = 1 << 17
ROWS_PER_FILE = 1 << 18
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per ``line`` with its ``place``: the document ``key`` and line number."""
    lines_df = docs.select(
        "key", F.posexplode(F.split(text_or_empty(), "\n")).alias("no", "line")
    )
    return lines_df.select(F.struct("key.*", "no").alias("place"), "line")


def _group_by_bucket(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster ``bucket, member`` entries by bucket; return them with a mask of shared buckets.

    A plain sort is faster than argsort, so each index is packed into the low bits of its sort key.
    """
    index_bits = len(entries).bit_length()
    order = (
        np.sort(entries[:, 0] << index_bits | np.arange(len(entries)))
        & (1 << index_bits) - 1
    )
    entries = entries.take(order, axis=0)
    matches_previous = np.concatenate(
        [[False], entries[1:, 0] == entries[:-1, 0], [False]]
    )
    return entries, matches_previous[:-1] | matches_previous[1:]


def _compute_band_entries(similarity: MinHashSimilarity, lines: pa.Array) -> np.ndarray:
    chunks = chunk_texts(lines, SIGNATURE_CHUNK_BYTES, overhead=similarity.bands)
    band_keys = np.vstack(
        [similarity.band_keys(lines[chunk].to_pylist()) for chunk in chunks]
    )
    line_bytes = lines.cast(pa.binary()).to_numpy(zero_copy_only=False)
    member_ids = np.fromiter(
        map(xxhash.xxh64_intdigest, line_bytes, repeat(SPARK_HASH_SEED)), np.uint64
    )
    return np.column_stack(
        [band_keys.ravel(), member_ids.repeat(similarity.bands)]
    ).view(np.int64)


def _pack_band_entries(entries: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Pack band entries into one row per bucket range.

    A bucket with several entries sends only one representative to its own range. All its members
    also go together to a range salted with this batch's entries, so hot buckets do not cause skew.
    """
    entries, is_shared = _group_by_bucket(entries)
    representatives = entries.take(find_run_starts(entries[:, 0]), axis=0)
    shared_entries = entries.compress(is_shared, axis=0)
    salted_keys = mix_hash64(shared_entries[:, 0] ^ entries[:, 1].sum())
    range_ids = hash_to_bucket(
        np.concatenate([representatives[:, 0].view(np.uint64), salted_keys]), ranges
    )
    order = range_ids.astype(np.min_scalar_type(ranges)).argsort(kind="stable")
    sorted_entries, range_ids = np.vstack([representatives, shared_entries]).take(
        order, axis=0
    ), range_ids.take(order)
    payloads = [sorted_entries[run].tobytes() for run in find_run_slices(range_ids)]
    return pa.record_batch(
        {"range": range_ids[find_run_starts(range_ids)], "entries": payloads}
    )


def _compute_packed_signatures(
    similarity: MinHashSimilarity, ranges: int, batches: BatchIterator
) -> BatchIterator:
    """Yield packed band entries for all non-blank lines long enough to contain a shingle."""
    for batch in batches:
        for doc_slice in chunk_texts(batch["text"], PACK_CHUNK_BYTES):
            lines = pc.split_pattern(batch["text"][doc_slice], "\n").flatten().unique()
            has_shingle = pc.greater_equal(
                pc.utf8_length(lines), similarity.shingle_chars
            )
            lines = lines.filter(pc.and_not(has_shingle, pc.ascii_is_space(lines)))
            for line_slice in chunk_texts(
                lines, 4 * PACK_CHUNK_BYTES, overhead=16 * similarity.bands
            ):
                yield _pack_band_entries(
                    _compute_band_entries(similarity, lines[line_slice]), ranges
                )


def _find_bucket_collisions(parcels: pa.Table) -> pa.Table:
    entries = np.frombuffer(b"".join(parcels["entries"].to_pylist()), np.int64).reshape(
        -1, 2
    )
    entries, is_shared = _group_by_bucket(entries)
    buckets, member_ids = entries.compress(is_shared, axis=0).T
    starts = find_run_starts(buckets)
    # The same line arriving from several batches does not count as a collision.
    has_collision = np.minimum.reduceat(member_ids, starts) != np.maximum.reduceat(
        member_ids, starts
    )
    mask = has_collision.repeat(np.diff(starts, append=len(buckets)))
    collisions = pa.table({"bucket": buckets[mask], "member_id": member_ids[mask]})
    return collisions.group_by(collisions.column_names, use_threads=False).aggregate([])


def _write_compact_lookup(aggregated_df: DataFrame, key: str, n_rows: int) -> Lookup:
    """Write an aggregate of ``n_rows`` rows, capping the file count by row count or parallelism."""
    parallelism = aggregated_df.sparkSession.sparkContext.defaultParallelism
    return Lookup.build(
        aggregated_df.coalesce(max(parallelism, n_rows // ROWS_PER_FILE)), key
    )


def _find_candidate_groups(
    docs: DataFrame, n_lines: int, similarity: MinHashSimilarity
) -> Lookup:
    """Return ``group, member_id`` for lines that share a bucket. Both columns are line hashes."""
    n_ranges = math.ceil((n_lines + 1) * similarity.bands / ENTRIES_PER_RANGE)
    collisions_df = (
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(
            partial(_compute_packed_signatures, similarity, n_ranges),
            "range bigint, entries binary",
        )
        .groupBy("range")
        .applyInArrow(_find_bucket_collisions, "bucket bigint, member_id bigint")
    )
    with defaults(docs.sparkSession, SHUFFLE_CLEANUP_CONF | SMALL_BATCH_CONF):
        collisions_df, metrics = materialize_with_metrics(collisions_df, n=F.count("*"))
    bucket_groups_df = collisions_df.groupBy("bucket").agg(
        F.min("member_id").alias("group")
    )
    members_df = join_lookups(
        collisions_df, _write_compact_lookup(bucket_groups_df, "bucket", metrics["n"])
    )
    return _write_compact_lookup(
        members_df.select("group", "member_id").distinct(), "member_id", metrics["n"]
    )


def _fetch_line_text(docs: DataFrame, candidates: Lookup) -> DataFrame:
    """Replace each candidate's ``place`` with its ``line``, without shuffling full documents."""
    keys_df = candidates.table.select(F.col("place").dropFields("no").alias("key"))
    if (doc_keys := Lookup(keys_df, "key", candidates.rows)).fits_broadcast:
        docs = join_lookups(docs, doc_keys, how="left_semi")
    return attach_with_bloom_filter(_explode_lines(docs), candidates).drop("place")


def find_retained_lines(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the ``document_key`` fields and line number ``no`` of each retained line."""
    # Use a generator so the key is evaluated once; a plain column might be recomputed per line.
    docs = docs.select(F.explode(F.array(document_key())).alias("key"), "text")
    is_blank = F.ltrim("line", F.lit(WHITESPACE_CHARS)) == ""
    dedup_key = (
        F.when(is_blank, digest("place")).otherwise(digest("line")).alias("digest")
    )
    digests_df = (
        _explode_lines(docs).select(dedup_key, "place").select("digest.*", "place")
    )
    distinct_lines_df = digests_df.groupBy("high", "low").agg(
        F.min("place").alias("place"), F.count("*").alias("copies")
    )
    node_id = F.monotonically_increasing_id().alias("node")
    nodes_df, metrics = materialize_with_metrics(
        distinct_lines_df.select(
            node_id, F.col("high").alias("member_id"), "place", "copies"
        ),
        n=F.coalesce(F.sum("copies"), F.lit(0)),
    )
    candidates_df = attach_with_bloom_filter(
        nodes_df, _find_candidate_groups(docs, metrics["n"], similarity)
    )
    members_df = _fetch_line_text(
        docs, Lookup.build(candidates_df.select("place", "group", "node"), "place")
    )
    with defaults(docs.sparkSession, SMALL_BATCH_CONF):
        components = find_line_components(
            materialize(members_df), similarity, tile_bytes
        )
    by_component = attach_with_bloom_filter(nodes_df, components).groupBy("component")
    first_lines_df = by_component.agg(F.min("place").alias("place")).select("place.*")
    return (
        join_lookups(nodes_df, components, how="left_anti")
        .select("place.*")
        .union(first_lines_df)
    )


def deduplicate_lines(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Remove lines from ``text`` that are exact or transitive near duplicates of an earlier line.

    Texts are split on newlines and whole lines are compared. Lines are ordered by ``doc_id`` (nulls
    last, ties broken by text hash) and then by position. Blank lines are always retained.

    No rows are dropped: a text that loses all its lines becomes empty, and a null text stays null.
    Rows with the same id and text count as one document and get the same result. Other columns
    pass through unchanged.
    """
    retained_df = find_retained_lines(docs, similarity, tile_bytes).repartition(
        "id", "content"
    )
    line_numbers = F.concat_ws(" ", F.sort_array(F.collect_list("no"))).alias("kept")
    per_doc_df = retained_df.groupBy("id", "content").agg(
        F.struct("id", "content").alias("key"), line_numbers
    )
    rows_df = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    rows_df = join_lookups(
        rows_df, Lookup.build(per_doc_df.select("key", "kept"), "key")
    )
    rows_df = rows_df.withColumn("lines", F.explode(F.array(F.split("row.text", "\n"))))
    retained_lines = F.transform(
        F.split("kept", " "), lambda line_no: F.col("lines")[line_no.cast("int")]
    )
    text = F.when(F.isnotnull("lines"), F.concat_ws("\n", retained_lines))
    return rows_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
