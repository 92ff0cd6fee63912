"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing.

Documents are split into pieces no longer than the sequence capacity. The pieces are
hash-partitioned into groups of a few thousand, which also mixes the sources and is the only
shuffle. Within a group, each full-length piece is its own sequence, and differencing balances the
rest across as few context windows as possible.
"""

import math
from functools import partial
from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    BatchIterator,
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    text_bytes,
    chunk_texts,
)
from halfstar.llm.byte_pairs import TokenizeFn
from halfstar.llm.columns import text_or_empty

ItemIndices = tuple[int, ...]

CAPACITY = 1024
END_ID = 0
MAX_PADDING = 0.01
GROUP_TOKENS = 1 << 23
WORD_STEP_BYTES = 1 << 22
ID_BYTES = 4
# Each retry to reduce padding halves the maximum piece length, down to capacity / FINEST_CUT.
FINEST_CUT = 8
PIECE_FIELDS = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def partition_by_differencing(
    lengths: list[int], count: int
) -> list[tuple[int, ItemIndices]]:
    """Balance items across up to ``count`` windows, returning each one's load and item indices.

    Every item starts as a partial partition. The two with the largest spread between fullest and
    emptiest window are merged, pairing the fullest of one with the emptiest of the other, until one
    remains. A partition is a heap of its non-empty windows, so a merge only combines those that
    are paired.
    """
    n, max_loads = len(lengths), list(lengths)
    partitions = [[(length, (index,))] for index, length in enumerate(lengths)]
    # Each priority queue key encodes a partition's negated spread and its index as one integer.
    queue = sorted(index - length * n for index, length in enumerate(lengths))
    top_key = heappop(queue) if queue else 0
    while queue:
        index, other_index = top_key % n, heappop(queue) % n
        if len(partitions[index]) < len(partitions[other_index]):
            index, other_index = other_index, index
        windows = partitions[index]
        other_windows = partitions[other_index]
        if (n_paired := len(windows) + len(other_windows) - count) > 0:
            other_windows.sort()
            for i in reversed(range(n_paired)):
                load, items = heappop(windows)
                other_windows[i] = (
                    other_windows[i][0] + load,
                    other_windows[i][1] + items,
                )
        for window in other_windows:
            heappush(windows, window)
        max_loads[index] = max(max_loads[index], max(other_windows)[0])
        spread = max_loads[index] - (windows[0][0] if n_paired >= 0 else 0)
        top_key = heappushpop(queue, index - spread * n)
    return partitions[top_key % n] if n else []


def pack_into_windows(
    lengths: list[int], capacity: int, most: float = math.inf
) -> list[ItemIndices] | None:
    """Return each window's item indices, or ``None`` if packing takes more than ``most`` windows.

    The window count starts at a lower bound and grows with the overflow until every window fits.
    """
    count = max(
        math.ceil(sum(lengths) / capacity),
        sum(2 * length > capacity for length in lengths),
    )
    while count <= most:
        windows = partition_by_differencing(lengths, count)
        overflow = sum(load - capacity for load, _ in windows if load > capacity)
        if not overflow:
            return [items for _, items in windows]
        count += max(math.ceil(overflow / capacity), count // 500)
    return None


def _split_pieces(pieces: pa.RecordBatch, longest: np.ndarray | int) -> pa.RecordBatch:
    """Split each piece into parts of ``longest`` token ids, plus any remainder."""
    length = pieces["length"].to_numpy()
    longest = np.broadcast_to(longest, length.shape)
    counts = -(-length // longest)
    row_idx = np.arange(len(pieces)).repeat(counts)
    part_offsets = concat_ranges(0 * counts, counts) * longest[row_idx]
    length = np.minimum(length[row_idx] - part_offsets, longest[row_idx])
    parts = {
        "doc_id": pieces["doc_id"].take(row_idx),
        "start": pieces["start"].to_numpy()[row_idx] + part_offsets,
        "length": length,
        "doc_tokens": pieces["doc_tokens"].take(row_idx),
        "ids": to_binary_array(
            text_bytes(pieces["ids"])[0], sizes_to_offsets(length * ID_BYTES)
        ),
    }
    return pa.record_batch(parts)


def _tokenize(
    tokenizer: TokenizeFn, capacity: int, end_id: int, batches: BatchIterator
) -> BatchIterator:
    for batch in batches:
        for chunk in chunk_texts(batch["text"], WORD_STEP_BYTES):
            tokens = tokenizer(batch["text"][chunk])
            length = tokens.value_lengths().to_numpy().astype(np.int64) + 1
            ids_with_eos = np.insert(
                tokens.flatten().to_numpy(), np.cumsum(length - 1), end_id
            )
            columns = {
                "doc_id": batch["doc_id"][chunk],
                "start": 0 * length,
                "length": length,
                "doc_tokens": length,
                "ids": to_binary_array(
                    np.asarray(ids_with_eos, "<i4"), sizes_to_offsets(length * ID_BYTES)
                ),
            }
            yield _split_pieces(pa.record_batch(columns), capacity)


def _pack_group(
    group_id: int, pieces: pa.RecordBatch, capacity: int, max_padding: float
) -> pa.Table:
    length = pieces["length"].to_numpy()
    is_full = length == capacity
    window_budget = (
        math.ceil(length.sum() / capacity / (1 - max_padding)) - is_full.sum()
    )
    windows, split_factor = None, 1
    while windows is None:
        parts = _split_pieces(
            pieces, np.where(is_full, capacity, max(capacity // split_factor, 1))
        )
        length = parts["length"].to_numpy()
        short_idx = np.flatnonzero(length < capacity)
        max_windows = window_budget if split_factor < FINEST_CUT else math.inf
        windows, split_factor = (
            pack_into_windows(length[short_idx].tolist(), capacity, max_windows),
            2 * split_factor,
        )
    packed_idx = short_idx[[item for items in windows for item in sorted(items)]]
    order = np.concatenate([packed_idx, np.flatnonzero(length == capacity)])
    counts = np.array([*map(len, windows), *[1] * is_full.sum()])
    group_offsets = sizes_to_offsets(length[order])[:-1]
    sequence_ids, offsets = np.empty((2, len(order)), dtype=np.int64)
    sequence_ids[order] = (group_id << 32) + np.arange(len(counts)).repeat(counts)
    offsets[order] = group_offsets - group_offsets[
        sizes_to_offsets(counts)[:-1]
    ].repeat(counts)
    table = pa.table(parts).append_column("sequence_id", [sequence_ids])
    return table.append_column("offset", [offsets])


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizeFn,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Split documents into pieces and assign each a ``sequence_id`` and a contiguous ``offset``.

    A document is its token ids followed by ``end_id``, ``doc_tokens`` in total; null text is
    treated as empty. A piece holds ``length`` tokens from ``start``, stored in ``ids`` as
    little-endian 32-bit integers. Every token belongs to exactly one piece, so nothing is
    truncated. Pieces that fit a sequence are only split further if the padding fraction would
    exceed ``max_padding``.

    Duplicate rows and null ids are packed like any other row, and other columns are ignored. Ties
    are broken by id and content, so the result is independent of row order and partitioning.
    Sequence ids are unique but not consecutive.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    # A text has no more tokens than bytes, which bounds the piece count without tokenizing.
    max_pieces = (
        texts_df.agg(F.sum(F.floor(F.octet_length("text") / capacity) + 1)).first()[0]
        or 1
    )
    n_groups = math.ceil(max_pieces * max(capacity, CAPACITY) / GROUP_TOKENS)

    def sort_and_pack(pieces: pa.Table) -> pa.Table:
        sort_keys = [
            (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
        ]
        (batch,) = pieces.sort_by(sort_keys).combine_chunks().to_batches()
        return _pack_group(batch["group"][0].as_py(), batch, capacity, max_padding)

    return (
        texts_df.mapInArrow(
            partial(_tokenize, tokenizer, capacity, end_id), PIECE_FIELDS
        )
        .withColumn(
            "group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(n_groups))
        )
        .groupBy("group")
        .applyInArrow(
            sort_and_pack, f"{PIECE_FIELDS}, sequence_id bigint, offset bigint"
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = END_ID
) -> DataFrame:
    """Return each sequence's padded ``ids``, unpadded ``length`` and piece ``offsets``.

    A sequence is padded to the capacity, unless its length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences_df = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("length")
    )
    pad_length = F.when(
        F.bit_count("length") > 1, capacity - F.col("length")
    ).otherwise(0)
    pad_hex = F.lit(pad_id.to_bytes(ID_BYTES, "little").hex())
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded_ids = F.concat(
        ids, F.unhex(F.repeat(pad_hex, pad_length.cast("int")))
    ).alias("ids")
    return sequences_df.select(
        "sequence_id", padded_ids, "length", F.col("parts.offset").alias("offsets")
    )
