"""Helpers for processing Arrow batches with NumPy, in chunks small enough to bound task memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BatchIterator = Iterator[pa.RecordBatch]

CHUNK_BYTES = 1 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_CONF = {BATCH_BYTES_CONF_KEY: "8m"}


def use_small_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to 8 MB, unless a size is already configured.

    Several copies of each batch are held off-heap, and text data would fill Spark's default 64 MB.
    The setting persists, so only applications should call this; operators leave the session
    configuration unchanged.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, SMALL_BATCH_CONF[BATCH_BYTES_CONF_KEY])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given sizes, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), dtype=bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def find_run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal values."""
    starts = find_run_starts(values).tolist()
    return list(map(slice, starts, [*starts[1:], len(values)]))


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the count of each."""
    keys = np.sort(keys)
    starts = find_run_starts(keys)
    return keys.take(starts), np.diff(starts, append=len(keys))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into slices whose total size, excluding the last item, is under ``limit``."""
    return find_run_slices(sizes_to_offsets(sizes)[:-1] // limit)


def chunk_texts(
    texts: pa.Array, limit: int = CHUNK_BYTES, overhead: int = 1
) -> list[slice]:
    """Split texts with ``chunk_by_size``, sizing each as its byte length plus ``overhead``."""
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + overhead, limit
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying the bytes. Inverse of ``text_bytes``."""
    buffers = map(pa.py_buffer, (offsets.astype(np.int32), data))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def encode_by_word(
    data: np.ndarray,
    offsets: np.ndarray,
    is_word_start: np.ndarray,
    encode: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Tokenize texts by splitting at ``is_word_start`` and encoding each distinct word once."""
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(data, boundaries).dictionary_encode()
    encoded = [
        encode(words.dictionary[chunk]) for chunk in chunk_texts(words.dictionary)
    ]
    ids = (
        pa.chunked_array(encoded, pa.list_(pa.int32()))
        .combine_chunks()
        .take(words.indices)
    )
    return pa.ListArray.from_arrays(
        ids.offsets.take(boundaries.searchsorted(offsets)), ids.values
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 multipliers."""
    mixed = values.view(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed


def hash_to_bucket(hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Map each unsigned hash to a bucket in ``[0, n_buckets)`` using its upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def map_texts(
    text: Column,
    return_type: str,
    func: Callable[[pa.Array], pa.Array],
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of about ``limit`` bytes, never splitting a text."""

    @F.arrow_udf(return_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_texts(texts, limit)]
        )

    return map_batch(text)


def rebatch_by_key(batches: BatchIterator, key: str) -> BatchIterator:
    """Rebatch input sorted by ``key`` so that no group spans two batches."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = find_run_starts(rows[key].to_numpy())[-1]
        if last_group_start:
            yield rows[:last_group_start]
        pending = rows[last_group_start:]
    if pending is not None:
        yield pending
