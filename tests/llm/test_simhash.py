import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from halfstar.llm import hamming, queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    FORCE_SHUFFLE_SETTINGS,
    documents,
    reference_connected_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows, settings


def slow_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (np.uint64(hashes)[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(
        axis=0
    )
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_pairs_within_distance(fingerprints, max_distance):
    values = np.array(fingerprints).astype(np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def test_components_match_all_pairs_comparison(spark, medium):
    ids, texts = zip(
        *collect_sorted_rows(queries.read_corpus_table(spark, medium), "doc_id", "text")
    )
    fingerprints = np.uint64(list(map(slow_fingerprint, texts)))
    component_ids = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in find_pairs_within_distance(fingerprints, 2)]
    )
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in zip(ids, fingerprints)
    ]
    assert collect_sorted_rows(queries.simhash_components(spark, medium)) == expected


@pytest.mark.parametrize(
    ("distance", "parts", "probe_cost"),
    [(0, 1, 64), (2, 3, 4), (2, 2, 4), (2, 3, 0.01), (5, 4, 4)],
)
def test_edges_preserve_connectivity_in_dense_clusters(
    spark, monkeypatch, distance, parts, probe_cost
):
    rng = np.random.default_rng(distance)
    noise = [
        rng.random((500, 64)) < 0.04,
        rng.random((500, 64)) < (np.arange(64) % 4 == 0) / 2,
    ]
    bits = np.vstack([flips ^ (rng.random(64) < 0.5) for flips in noise])
    fingerprints = np.unique(np.packbits(bits).view(np.int64)).tolist()
    monkeypatch.setattr(hamming, "part_count", lambda *_: parts)
    monkeypatch.setattr(hamming, "PROBE_COST", probe_cost)
    monkeypatch.setattr(hamming, "TILE_ENTRIES", 50)
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = collect_sorted_rows(
        hamming.find_near_duplicate_edges(df, len(fingerprints), distance).distinct()
    )
    expected = [
        (fingerprints[a], fingerprints[b])
        for a, b in find_pairs_within_distance(fingerprints, distance)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 40)).cumsum(axis=1)
    thresholds, total_cost = hamming.allocate_thresholds(costs)
    allocations = [
        units for units in itertools.product(range(5), repeat=3) if sum(units) == 4
    ]
    allocation_costs = np.array(
        [costs[[0, 1, 2], units].sum(axis=0) for units in allocations]
    )
    np.testing.assert_allclose(total_cost, allocation_costs.min(axis=0))
    np.testing.assert_array_equal(
        thresholds.T + 1, np.array(allocations)[allocation_costs.argmin(axis=0)]
    )


def test_correlated_bits_are_grouped_and_part_count_decreases_with_corpus_size():
    parity = np.arange(64) % 2
    parts = hamming.partition_bits_by_correlation(-1.0 * (parity[:, None] == parity), 2)
    assert parts == [list(range(0, 64, 2)), list(range(1, 64, 2))]
    assert (hamming.part_count(10**6, 2), hamming.part_count(10**10, 2)) == (3, 2)


def test_handles_edge_case_duplicate_and_long_texts(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (21, long_text.upper() + " x"),
        (None, "A"),
    ]
    rows += [(4, "one id, another text"), (None, "no id at all")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint component key row first"
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        groups = simhash.assign_simhash_groups(docs_df).collect()
        deduplicated_df = simhash.drop_near_duplicates(docs_df)
        assert get_executed_plan(deduplicated_df).index("Join") < get_executed_plan(
            deduplicated_df
        ).index("Exchange")
        retained_ids = [
            row[0] for row in collect_sorted_rows(deduplicated_df, "doc_id")
        ]
    component_ids = {0: 0, slow_fingerprint(long_text): 20, slow_fingerprint("a"): 3}
    fingerprints = [(doc_id, slow_fingerprint(text)) for doc_id, text in rows]
    expected = [
        (doc_id, bits, 20 if doc_id == 21 else component_ids.get(bits, doc_id))
        for doc_id, bits in fingerprints
    ]
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert (retained_ids, deduplicated_df.columns) == (
        [None, 0, 3, 4, 4, 5, 6, 7, 20],
        docs_df.columns,
    )
    assert simhash.assign_simhash_groups(docs_df.limit(0)).count() == 0
