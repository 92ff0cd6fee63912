"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import map_texts
from halfstar.llm.columns import document_key
from halfstar.llm.components import connected_components
from halfstar.llm.hamming import find_near_duplicate_edges
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.storage.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)).tobytes()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text or b"", shingle_words) for text in texts.to_pylist()
    )
    return pa.array(np.frombuffer(packed, np.int64))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, only ASCII letters are lowercased, and repeated shingles
    count each time. A text with fewer than ``shingle_words`` words is a single shingle; a null text
    or one with no words has fingerprint zero.
    """
    utf8 = text.cast("string").cast("binary")
    return map_texts(utf8, "bigint", partial(_compute_fingerprints, shingle_words))


def _find_component_representatives(
    fingerprints: DataFrame, key: str, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's ``component`` and each component's min key (``first``)."""
    distinct, totals = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(F.min(key).alias("first")),
        n=F.count("*"),
    )
    edges = find_near_duplicate_edges(
        distinct.select("fingerprint"), totals["n"], max_distance
    )
    joined = join_lookups(
        distinct.withColumn("node", F.col("fingerprint")), connected_components(edges)
    )
    components = joined.withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = components.groupBy("component").agg(F.min("first").alias("first"))
    return components.select("fingerprint", "component"), representatives


def assign_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Groups are the connected components of full-text fingerprints within Hamming distance
    ``max_distance``; the search is exact. Null and empty texts have fingerprint zero, which is
    matched like any other. Duplicate rows are preserved. A row with a null id joins its group but
    never supplies the ``component_id``. Other columns are ignored. Fingerprints are deduplicated
    first, so exact duplicates add no search cost.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)
    components, representatives = _find_component_representatives(
        fingerprints, "doc_id", max_distance
    )
    with_component = join_lookups(
        fingerprints, Lookup.build(components, "fingerprint"), reused=True
    )
    with_representative = join_lookups(
        with_component, Lookup.build(representatives, "component")
    )
    return with_representative.select(
        "doc_id", "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each ``assign_simhash_groups`` group.

    Ties on id are broken by text hash, and only one of any duplicate rows is kept. Retained rows
    are returned unchanged.
    """
    key = document_key().alias("key")
    fingerprints = docs.select(
        key, fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    _, representatives = _find_component_representatives(
        fingerprints, "key", max_distance
    )
    keyed_docs = docs.select(key, F.struct("*").alias("row")).select("key.*", "row")
    # Join on top-level columns so dropDuplicates reuses the partitioning and avoids a second shuffle.
    retained = keyed_docs.join(representatives.select("first.*"), ["id", "content"])
    return retained.dropDuplicates(["id", "content"]).select("row.*")
