import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from halfstar.llm import byte_pairs, packing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    FORCE_SHUFFLE_SETTINGS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings


def reference_token_ids(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_differencing(lengths, count):
    partitions = [[0] * (count - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=np.ptp)
        partitions.append(sorted(np.add(partitions.pop(), partitions.pop()[::-1])))
    return partitions[0]


def assert_valid_packing(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the padding ratio."""
    pieces = pieces.sort_values("offset")
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (end_offsets - pieces.length).equals(
        pieces.offset
    ) and end_offsets.max() <= capacity
    return 1 - pieces.length.sum() / (pieces.sequence_id.nunique() * capacity)


@pytest.mark.parametrize("count", [2, 3, 7, 25])
def test_differencing_matches_dense_reference_implementation(count):
    lengths = random.Random(count).sample(range(1, 10**9), 60)
    windows = packing.partition_by_differencing(lengths, count)
    assert sorted(item for _, items in windows for item in items) == list(range(60))
    loads = sorted(sum(lengths[item] for item in items) for _, items in windows)
    assert loads == reference_differencing(lengths, count)


def test_window_count_increases_until_all_items_fit():
    assert len(packing.pack_into_windows([4] * 5, 10)) == 3
    assert packing.pack_into_windows([4] * 5, 10, most=2) is None


@pytest.mark.parametrize("name", [byte_pairs.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(spark, name):
    rng = random.Random(0)
    chars = [chr(code_point) for code_point in range(0x3100)]
    boundary_fragments = [*" \n\t'sdtm1.", "ll", "  ", "<|endoftext|>"] * 500
    texts = ["", *filter(None, EDGE_CASE_TEXTS), "a" * 100_000, "ends\u00a0 ", "so"]
    texts += [
        "".join(rng.choices(chars + boundary_fragments, k=200)) for _ in range(200)
    ]
    tokenizer = byte_pairs.load_tokenizer(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    for batch in (texts, [""], [" " * 1_100_000 + "x"]):
        assert tokenizer(pa.array(batch)).to_pylist() == reference_token_ids(
            name, batch
        )


def test_packs_each_sample_token_exactly_once_with_low_padding(spark, small):
    pieces = queries.packed_pieces(spark, small).toPandas()
    doc_ids, texts = zip(
        *collect_sorted_rows(queries.read_corpus_table(spark, small), "doc_id", "text")
    )
    assert assert_valid_packing(pieces, 1024) < 0.02
    for doc_id, ids in zip(
        doc_ids, reference_token_ids(byte_pairs.DEFAULT_TOKENIZER, texts)
    ):
        ids, offset = np.array([*ids, 0], dtype="<u4"), 0
        for piece in pieces[pieces.doc_id == doc_id].sort_values("start").itertuples():
            checksum = zlib.crc32(ids[offset : offset + piece.length])
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (
                offset,
                len(ids),
                checksum,
            )
            offset += piece.length
        assert offset == len(ids)


def test_edge_case_rows_pack_deterministically_and_assemble_into_sequences(
    spark, monkeypatch
):
    def tokenize_bytes(texts):
        return pa.array(
            [list(text.encode()) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    monkeypatch.setattr(packing, "GROUP_TOKENS", 300_000)
    over_half_capacity_rows = [(100 + k, "x" * 60) for k in range(600)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "y" * 99, generate_text(1, 5000)]),
        *[(None, "twice")] * 2,
        *over_half_capacity_rows,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "ids start length group offset"
    )
    pieces_df = packing.pack_documents(
        docs, tokenize_bytes, capacity=100, max_padding=0.05
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        reversed_docs = documents(spark, rows[::-1])
        repacked_rows = collect_sorted_rows(
            packing.pack_documents(reversed_docs, tokenize_bytes, 100, 0, 0.05)
        )
    pieces_pdf = pieces_df.toPandas()
    assert (
        collect_sorted_rows(pieces_df) == repacked_rows
        and assert_valid_packing(pieces_pdf, 100) < 0.06
    )
    assert pieces_pdf.length.sum() == sum(
        len((text or "").encode()) + 1 for _, text in rows
    )
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(pieces_df, 100).collect()
    }
    for piece in pieces_pdf.itertuples():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        is_power_of_two = sequence.length.bit_count() == 1
        assert len(sequence.ids) == 4 * (sequence.length if is_power_of_two else 100)
    assert packing.pack_documents(docs.limit(0), tokenize_bytes).count() == 0
