"""Align two tokenizations, A and B, of the same texts to transfer labels or logits between models.

Each token ends at a byte offset. A's end offsets are probed against a hash table that maps B's end
offsets to token indexes. The shared offsets, in order, split both id lists into *groups* that cover
the same bytes. Every A token is *linked* to every B token in its group. Counting the documents in
which two ids are linked gives a mapping from one vocabulary to the other.

Texts are tokenized once and never shuffled. Links are generated only inside tasks, in bounded
chunks, and each task pre-aggregates its counts before the shuffle.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    BatchIterator,
    to_binary_array,
    map_texts,
    sizes_to_offsets,
    find_run_starts,
    concat_ranges,
    chunk_by_size,
    count_by_key,
    text_bytes,
    chunk_texts,
)
from halfstar.llm.columns import text_or_empty, with_struct_fields
from halfstar.llm.vocabularies import Vocabulary
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import defaults
from halfstar.storage.scratch import materialize

TOKEN_COLUMNS = ("a_tokens", "b_tokens")
LINK_METRIC_COLUMNS = ("n_links", "n_best", "count_sum")
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1
GROUP_END_FLAG = np.int32(-(1 << 31))

# Aligned rows are three times the size of their texts, so buffer fewer of them at a time.
WIDE_ROW_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "parquet.block.size": str(1 << 24),
}
TOKENIZE_CHUNK_BYTES = 1 << 23
ALIGN_CHUNK_BYTES = 1 << 17
TOKENS_PER_CHUNK = 1 << 16
LINKS_PER_CHUNK = 1 << 20
PAIRS_PER_MERGE = 1 << 20
# Maximum number of most frequent pairs whose counts are broadcast, at 17 bytes per pair.
MAX_BROADCAST_PAIRS = 1 << 21


def _count_tokens(packed: pa.Array) -> np.ndarray:
    return pc.binary_length(packed).to_numpy() // 4


def _unpack_tokens(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all rows and the size of each group."""
    tokens = text_bytes(packed)[0].view("<i4")
    return tokens & ID_MASK, np.diff(np.flatnonzero(tokens < 0), prepend=-1)


def _ids_to_tokens(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.ListArray:
    offsets = ids.offsets.to_numpy()
    tokens = vocabulary.surfaces.value.take(ids.flatten())
    return pa.ListArray.from_arrays(offsets - offsets[0], tokens)


def _align_token_groups(
    texts: pa.Array, ids: list[pa.ListArray], vocabs: list[Vocabulary]
) -> pa.StructArray:
    """Compute the ``align_texts`` columns. Texts are concatenated so they share one hash table."""
    tokens = list(map(_ids_to_tokens, ids, vocabs))
    is_lossless = pc.and_(
        *(pc.equal(pc.binary_join(side, b""), texts) for side in tokens)
    )
    if is_lossless.false_count:
        ids = [pc.if_else(is_lossless, side, pa.scalar([], side.type)) for side in ids]
        tokens = list(map(_ids_to_tokens, ids, vocabs))
    a_ends, b_ends = (
        pc.binary_length(side.values).to_numpy().cumsum() for side in tokens
    )
    b_indices = pd.Index(b_ends).get_indexer(a_ends)
    a_group_ends = np.flatnonzero(b_indices >= 0)
    packed = []
    for side_ids, side_tokens, group_ends in zip(
        ids, tokens, (a_group_ends, b_indices.take(a_group_ends))
    ):
        flagged_ids = side_ids.flatten().to_numpy().astype("<i4")
        flagged_ids[group_ends] |= GROUP_END_FLAG
        packed.append(to_binary_array(flagged_ids, 4 * side_tokens.offsets.to_numpy()))
    n_groups = np.diff(a_group_ends.searchsorted(tokens[0].offsets))
    return pa.StructArray.from_arrays([*packed, n_groups], [*TOKEN_COLUMNS, "n_groups"])


def align_texts(docs: DataFrame, vocab_a: Vocabulary, vocab_b: Vocabulary) -> DataFrame:
    """Add ``a_tokens``, ``b_tokens`` and ``n_groups`` for each text, prefixed with a space.

    Each token is encoded as four little-endian bytes: its id, with the top bit set if it ends a
    group. A text gets no tokens if it is null or empty, or if either tokenization does not
    round-trip exactly. Texts are aligned independently and in full, so duplicate rows and null ids
    are preserved. Existing columns with the output names are overwritten.
    """
    if max(len(vocab.surfaces.value) for vocab in (vocab_a, vocab_b)) > ID_MASK:
        raise ValueError(f"a vocabulary has over {ID_MASK} ids")

    def align_batch(texts: pa.Array) -> pa.Array:
        ids = [vocab_a.encode(texts), vocab_b.encode(texts)]
        data = texts.cast(pa.binary())
        pa.default_memory_pool().release_unused()
        chunks = chunk_texts(texts, ALIGN_CHUNK_BYTES)
        grouped = (
            _align_token_groups(
                data[chunk], [side[chunk] for side in ids], [vocab_a, vocab_b]
            )
            for chunk in chunks
        )
        return pa.concat_arrays(list(grouped))

    text = F.when(F.col("text") != "", F.concat(F.lit(" "), text_or_empty())).otherwise(
        ""
    )
    schema = "a_tokens binary, b_tokens binary, n_groups bigint"
    return with_struct_fields(
        docs, map_texts(text, schema, align_batch, TOKENIZE_CHUNK_BYTES)
    )


def add_alignment_groups(aligned: DataFrame) -> DataFrame:
    """Add ``groups``, an ordered array of ``a_ids, b_ids`` structs, to ``align_texts`` output."""

    @F.arrow_udf("array<array<int>>")
    def split_groups(packed: pa.Array) -> pa.Array:
        ids, sizes = _unpack_tokens(packed)
        group_offsets = np.int32(sizes_to_offsets(sizes))
        row_offsets = np.int32(
            group_offsets.searchsorted(sizes_to_offsets(_count_tokens(packed)))
        )
        return pa.ListArray.from_arrays(
            row_offsets, pa.ListArray.from_arrays(group_offsets, ids)
        )

    id_columns = (split_groups(f"{side}_tokens").alias(f"{side}_ids") for side in "ab")
    return aligned.withColumn("groups", F.arrays_zip(*id_columns))


def _expand_links(columns: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of links, bit-packed as ``row, a_id, b_id``, with their occurrence counts.

    Duplicate ids within a group are aggregated first, so a long span where the tokenizers share no
    boundary stays cheap. All links for a given row and A id are yielded in the same chunk.
    """
    (a_ids, a_sizes), (b_ids, b_sizes) = map(_unpack_tokens, columns)
    groups = np.arange(len(a_sizes))
    group_bits = len(a_sizes).bit_length()
    rows = np.arange(len(columns[0])).repeat(_count_tokens(columns[0]))
    a_keys, a_counts = count_by_key(
        (rows << ID_BITS | a_ids) << group_bits | groups.repeat(a_sizes)
    )
    b_keys, b_counts = count_by_key(groups.repeat(b_sizes) << ID_BITS | b_ids)
    a_groups = a_keys & (1 << group_bits) - 1
    a_keys = a_keys >> group_bits << ID_BITS
    b_starts = find_run_starts(b_keys >> ID_BITS)
    starts = b_starts.take(a_groups)
    fanouts = np.diff(b_starts, append=len(b_keys)).take(a_groups)
    bounds = np.append(find_run_starts(a_keys), len(a_keys))
    for chunk in chunk_by_size(
        np.diff(sizes_to_offsets(fanouts).take(bounds)), LINKS_PER_CHUNK
    ):
        a_slice = slice(bounds[chunk.start], bounds[chunk.stop])
        a_indices = np.arange(a_slice.start, a_slice.stop).repeat(fanouts[a_slice])
        b_indices = concat_ranges(starts[a_slice], fanouts[a_slice])
        links = a_keys.take(a_indices) | b_keys.take(b_indices) & ID_MASK
        yield links, a_counts.take(a_indices) * b_counts.take(b_indices)


def _iter_link_chunks(
    columns: Iterable[pa.Array],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Run ``_expand_links`` on chunks of rows, yielding each result with its chunk's row offset."""
    columns = list(columns)
    for chunk in chunk_by_size(_count_tokens(columns[0]) + 16, TOKENS_PER_CHUNK):
        for expanded in _expand_links([column[chunk] for column in columns]):
            yield chunk.start, *expanded


def _unpack_links(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return links >> 2 * ID_BITS, links & (1 << 2 * ID_BITS) - 1


def _count_pairs(batches: BatchIterator) -> BatchIterator:
    def aggregate(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(count_by_key(np.concatenate(buffer))), names=["pair", "count"]
        )

    buffer = []
    for batch in batches:
        for _, links, _ in _iter_link_chunks(batch.columns):
            buffer.append(_unpack_links(count_by_key(links)[0])[1])
            if sum(map(len, buffer)) >= PAIRS_PER_MERGE:
                yield aggregate(buffer)
                buffer = []
    if buffer:
        yield aggregate(buffer)


def compute_pair_counts(aligned: DataFrame) -> DataFrame:
    """Return each linked ``a_id, b_id`` pair with the ``count`` of rows that link it.

    ``is_best`` flags all pairs tied for their A id's highest count. The result is materialized.
    """
    partial_counts = aligned.select(*TOKEN_COLUMNS).mapInArrow(
        _count_pairs, "pair long, count long"
    )
    pairs = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    id_exprs = f"int(pair >> {ID_BITS}) AS a_id", f"int(pair & {ID_MASK}) AS b_id"
    with defaults(aligned.sparkSession, WIDE_ROW_CONF):
        pairs = materialize(pairs.selectExpr(*id_exprs, "count"))
    max_counts = Lookup.build(
        pairs.groupBy("a_id").agg(F.max("count").alias("highest")), "a_id"
    )
    return materialize(
        join_lookups(pairs, max_counts).selectExpr(
            *pairs.columns, "count = highest is_best"
        )
    )


def _sum_frequent_link_metrics(
    known: Broadcast[pd.DataFrame], *columns: pa.Array
) -> pa.Array:
    """Compute ``LINK_METRIC_COLUMNS`` per row. Pairs not in ``known`` add only to ``n_links``."""
    totals = np.zeros((len(LINK_METRIC_COLUMNS), len(columns[0])), dtype=np.int64)
    is_best, counts = (known.value[name].to_numpy() for name in ("is_best", "count"))
    for row_offset, links, link_counts in _iter_link_chunks(columns):
        rows, pairs = _unpack_links(links)
        indices = known.value.index.get_indexer(pairs)
        starts = find_run_starts(rows)
        matched = link_counts * (indices >= 0)
        terms = np.stack(
            [
                link_counts,
                matched * is_best.take(indices),
                matched * counts.take(indices),
            ]
        )
        totals[:, row_offset + rows.take(starts)] += np.add.reduceat(
            terms, starts, axis=1
        )
    return pa.StructArray.from_arrays(totals, LINK_METRIC_COLUMNS)


def _extract_rare_links(
    known: Broadcast[pd.DataFrame], batches: BatchIterator
) -> BatchIterator:
    for batch in batches:
        for row_offset, links, link_counts in _iter_link_chunks(batch.columns[1:]):
            rows, pairs = _unpack_links(links)
            rare = np.flatnonzero(known.value.index.get_indexer(pairs) < 0)
            row_ids = batch["row_id"].take(row_offset + rows[rare])
            yield pa.record_batch(
                {"row_id": row_ids, "pair": pairs[rare], "times": link_counts[rare]}
            )


def score_links(
    aligned: DataFrame, broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to ``align_texts`` output.

    ``n_best`` counts the links whose pair is best for its A id, ties included, according to
    ``compute_pair_counts`` over all rows. ``count_sum`` sums the pair counts of all links. Rows
    without tokens get zeros, and duplicate rows count as separate documents. Existing columns with
    the output names are overwritten.

    The ``broadcast_pairs`` most frequent pairs are broadcast and looked up map-side. The remaining
    links are joined to their counts; their pairs are rare, so they cannot skew the join.
    """
    spark = aligned.sparkSession
    row_id = F.monotonically_increasing_id().alias("row_id")
    with defaults(spark, WIDE_ROW_CONF):
        rows = materialize(aligned.select(F.struct("*").alias("row"), row_id))
    token_columns = [F.col("row")[name].alias(name) for name in TOKEN_COLUMNS]
    pair_expr = f"bigint(a_id) << {ID_BITS} | b_id AS pair"
    pairs = compute_pair_counts(rows.select(token_columns)).selectExpr(
        pair_expr, "count", "is_best"
    )
    n_pairs = pairs.count()
    limit = max(broadcast_pairs, 1)
    frequent = (
        pairs
        if n_pairs <= limit
        else pairs.orderBy(F.desc("count"), "pair").limit(limit)
    )
    frequent_bc = spark.sparkContext.broadcast(
        frequent.toArrow().to_pandas().set_index("pair")
    )

    @F.arrow_udf(", ".join(f"{name} bigint" for name in LINK_METRIC_COLUMNS))
    def sum_frequent_metrics(*token_arrays: pa.Array) -> pa.Array:
        return _sum_frequent_link_metrics(frequent_bc, *token_arrays)

    scored = rows.withColumn("totals", sum_frequent_metrics(*token_columns))
    totals = {name: F.col("totals")[name] for name in LINK_METRIC_COLUMNS}
    if n_pairs > limit:
        rare_totals = (
            rows.select("row_id", *token_columns)
            .mapInArrow(
                partial(_extract_rare_links, frequent_bc),
                "row_id long, pair long, times long",
            )
            .join(pairs, "pair")
            .groupBy("row_id")
            .agg(
                F.expr("sum(times * int(is_best)) n_best"),
                F.expr("sum(times * count) count_sum"),
            )
        )
        scored = scored.join(rare_totals, "row_id", "left")
        totals |= {
            name: totals[name] + F.zeroifnull(name) for name in rare_totals.columns[1:]
        }
    passthrough = (
        F.col("row")[name].alias(name)
        for name in aligned.drop(*LINK_METRIC_COLUMNS).columns
    )
    return scored.select(
        *passthrough, *(total.alias(name) for name, total in totals.items())
    )


def _hash_group_listings(columns: list[pa.Array], id_strings: pa.Array) -> list[str]:
    (a_ids, a_sizes), (b_ids, b_sizes) = map(_unpack_tokens, columns)
    a_offsets = sizes_to_offsets(a_sizes)
    b_offsets = sizes_to_offsets(b_sizes)
    codes = np.empty(len(a_ids) + len(b_ids), dtype=np.int32)
    codes[np.arange(len(a_ids)) + b_offsets[:-1].repeat(a_sizes)] = 3 * a_ids
    codes[np.arange(len(b_ids)) + a_offsets[1:].repeat(b_sizes)] = 3 * b_ids
    codes[a_offsets[1:] + b_offsets[:-1] - 1] += 1
    codes[a_offsets[1:] + b_offsets[1:] - 1] += 2
    data, offsets = text_bytes(id_strings.take(codes))
    listings = np.split(
        data, offsets[sizes_to_offsets(sum(map(_count_tokens, columns)))]
    )[1:-1]
    return [
        hashlib.sha256(listing[:-1]).hexdigest() if len(listing) else ""
        for listing in listings
    ]


def groups_digest(spark: SparkSession, n_ids: int) -> Column:
    """Return the SHA-256 of a row's groups, serialized as ``a1,a2|b1;a3|b2,b3``; empty if none."""
    id_strings = pa.array(
        f"{token_id}{sep}" for token_id in range(n_ids) for sep in ",|;"
    )
    id_strings_bc = spark.sparkContext.broadcast(id_strings)

    @F.arrow_udf("string")
    def hash_groups(*columns: pa.Array) -> pa.Array:
        chunks = chunk_by_size(_count_tokens(columns[0]) + 1, TOKENS_PER_CHUNK)
        results = (
            _hash_group_listings([col[chunk] for col in columns], id_strings_bc.value)
            for chunk in chunks
        )
        return pa.array(
            [digest for digests in results for digest in digests], pa.string()
        )

    return hash_groups(*TOKEN_COLUMNS).alias("groups_sha256")
