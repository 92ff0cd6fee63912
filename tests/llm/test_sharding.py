import itertools
import zlib

import numpy as np
import pytest

from halfstar.llm import queries, sharding
from halfstar.llm.flow import min_cost_flow
from halfstar.plans.stages import publish
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    FORCE_SHUFFLE_SETTINGS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    supply = rng.multinomial(7, [0.25] * 4)
    capacity = rng.multinomial(8, [1 / 3] * 3)
    costs = rng.integers(0, 9, (4, 3))
    sources = np.arange(4).repeat(supply)
    assignments = map(list, itertools.product(range(3), repeat=7))
    min_cost = min(
        costs[sources, targets].sum()
        for targets in assignments
        if all(np.bincount(targets, minlength=3) <= capacity)
    )
    flow = min_cost_flow(supply, capacity, costs)
    assert (flow * costs).sum() == min_cost and flow.min() >= 0
    assert all(flow.sum(axis=1) == supply) and all(flow.sum(axis=0) <= capacity)


def test_min_cost_flow_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        min_cost_flow([5], [2, 2], np.ones((1, 2), dtype=int))


def test_reshard_moves_only_excess_data_and_reuses_unsplit_files(spark, tmp_path):
    docs = documents(
        spark, [(k, generate_text(k % 1500, 10 + k % 50)) for k in range(2000)]
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        old_shards = sharding.write_shards(docs, 3, f"{tmp_path}/old shards")
        new_shards = sharding.reshard(old_shards, 4, f"{tmp_path}/new")
        before, after = (
            shards.read().orderBy("doc_id").toPandas()
            for shards in (old_shards, new_shards)
        )
    doc_sizes = after.text.str.len() + 1
    capacity = old_shards.sizes().sum() / 4
    assert after.text.equals(before.text)
    assert new_shards.sizes() == pytest.approx([capacity] * 4, rel=0.03)
    assert doc_sizes[before.shard != after.shard].sum() == pytest.approx(
        capacity, rel=0.03
    )
    assert (
        len(
            {file.uri for file in old_shards.files}
            - {file.uri for file in new_shards.files}
        )
        == 3
    )
    assert (
        len(old_shards.files) > 3 and after.groupby("text").shard.nunique().max() == 1
    )
    assert (
        sharding.ShardSet.load(publish(spark, f"{tmp_path}/layout", new_shards.save))
        == new_shards
    )


def test_edge_case_and_skewed_texts_produce_balanced_shards_with_contiguous_slots(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(k, 30) for k in range(1200)),
        generate_text(1, 3000),
    ]
    texts += [generate_text(0, 30)] * 800
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = with_conflicting_columns(
        documents(spark, rows), "shard slot size uri row index block _metadata"
    )
    old_shards = sharding.write_shards(docs, 12, str(tmp_path))
    actual = queries.balanced_shards(old_shards, str(tmp_path)).toPandas()
    encoded_texts = [(text or "").encode() for _, text in rows]
    assert sorted(zip(actual["size"], actual.text_crc32)) == sorted(
        (len(text) + 1, zlib.crc32(text)) for text in encoded_texts
    )
    by_shard = actual.groupby("shard")
    assert by_shard["size"].sum().tolist() == pytest.approx(
        [actual["size"].sum() / 8] * 8, rel=0.05
    )
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in by_shard.slot)


def test_empty_input_produces_empty_shards(spark, tmp_path):
    old_shards = sharding.write_shards(documents(spark, []), 2, str(tmp_path))
    assert (
        collect_sorted_rows(
            sharding.reshard(old_shards, [10, 0, 5], str(tmp_path)).read()
        )
        == []
    )


def test_min_cost_flow_breaks_ties_by_lowest_shard_index():
    assert min_cost_flow([5], [3, 3, 3], np.ones((1, 3), dtype=int)).tolist() == [
        [3, 2, 0]
    ]


def test_small_duplicate_groups_stay_colocated_when_block_is_split(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "BLOCKS_PER_SIZE", 1)
    monkeypatch.setattr(sharding, "LANES_PER_PARTITION", 1)
    docs = documents(spark, [(k, f"text number {k % 3000:05}") for k in range(12_000)])
    new_shards = sharding.reshard(
        sharding.write_shards(docs, 1, str(tmp_path)), 7, str(tmp_path)
    )
    assert new_shards.read().select("text", "shard").distinct().count() == 3000
    assert new_shards.sizes() == pytest.approx([new_shards.sizes().mean()] * 7, rel=0.1)


def test_document_larger_than_shard_is_not_split(spark, tmp_path):
    rows = [
        (0, generate_text(0, 1000) * 1000),
        *((k, generate_text(k)) for k in range(1, 50)),
    ]
    old_shards = sharding.write_shards(documents(spark, rows), 2, str(tmp_path))
    assert (
        collect_sorted_rows(
            sharding.reshard(old_shards, 4, str(tmp_path)).read(), "doc_id", "text"
        )
        == rows
    )
