import hashlib
import os
import struct
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from halfstar.llm import alignment, queries, vocabularies
from halfstar.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    FORCE_SHUFFLE_SETTINGS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings


@pytest.fixture(scope="module")
def slow_groups():
    """Return a reference aligner that runs both tokenizer libraries directly on the full text."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )

    def piece_byte_length(token_id):
        return (
            1
            if tokenizer_b.is_byte(token_id)
            else len(tokenizer_b.id_to_piece(token_id).replace("▁", " ").encode())
        )

    def align_text(text):
        if not text or "▁" in text:
            return []
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        b_ids = tokenizer_b.encode(text)
        a_ids = encoded.ids
        token_lengths = (map(len, encoded.tokens), map(piece_byte_length, b_ids))
        a_index, b_index = (
            {offset: k for k, offset in enumerate(accumulate(lengths, initial=0))}
            for lengths in token_lengths
        )
        spans = pairwise(sorted(a_index.keys() & b_index.keys()))
        return [
            (a_ids[a_index[lo] : a_index[hi]], b_ids[b_index[lo] : b_index[hi]])
            for lo, hi in spans
        ]

    return align_text


def reference_totals(groups_per_doc):
    links_per_doc = [Counter() for _ in groups_per_doc]
    for doc_links, groups in zip(links_per_doc, groups_per_doc):
        for a_ids, b_ids in groups:
            for a, a_count in Counter(a_ids).items():
                doc_links.update(
                    {(a, b): a_count * b_count for b, b_count in Counter(b_ids).items()}
                )
    doc_freq = Counter(pair for doc_links in links_per_doc for pair in doc_links)
    max_doc_freq = Counter()
    for (a, _), count in doc_freq.items():
        max_doc_freq[a] = max(max_doc_freq[a], count)
    return [
        (
            doc_links.total(),
            sum(
                n_links
                for pair, n_links in doc_links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(n_links * doc_freq[pair] for pair, n_links in doc_links.items()),
        )
        for doc_links in links_per_doc
    ]


def reference_rows(groups_per_doc):
    for groups, totals in zip(groups_per_doc, reference_totals(groups_per_doc)):
        serialized_groups = (
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        digest = (
            hashlib.sha256(";".join(serialized_groups).encode()).hexdigest()
            if groups
            else ""
        )
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        yield *token_counts, len(groups), *totals, digest


def test_alignment_matches_reference_on_sample_data(spark, small, slow_groups):
    texts = [
        row[1]
        for row in collect_sorted_rows(
            queries.read_corpus_table(spark, small), "doc_id", "text"
        )
    ]
    actual = collect_sorted_rows(queries.token_alignment(spark, small))
    assert [row[1:] for row in actual] == list(
        reference_rows(list(map(slow_groups, texts)))
    )


def test_aligns_edge_case_duplicate_and_long_texts(spark, tmp_path, slow_groups):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  gaps   ",
        " ",
        "İ   \x85 \x00 😀 漢字",
        "it's </s> <unk>",
    ]
    texts += [
        generate_text(1, 60_000, "cc"),
        "a" * 200_001,
        "=" * 50_001,
        *["the same text"] * 3,
    ]
    table = documents(spark, list(enumerate(texts))).toArrow()
    pq.write_table(table, table_path(tmp_path, "documents"))
    actual = collect_sorted_rows(queries.token_alignment(spark, str(tmp_path)))
    assert [row[1:] for row in actual] == list(
        reference_rows(list(map(slow_groups, texts)))
    )
    assert actual[0][1:] == actual[1][1:] == actual[5][1:] == (0, 0, 0, 0, 0, 0, "")


def test_totals_match_reference_when_pairs_exceed_broadcast_limit(spark, slow_groups):
    vocab_a = vocabularies.load_byte_level_vocabulary(spark)
    vocab_b = vocabularies.load_sentence_piece_vocabulary(spark)
    texts = [
        None,
        None,
        *(generate_text(k % 70, 30, ["aa", "bb"][k % 2]) for k in range(100)),
    ]
    docs_df = documents(
        spark, [(None if k < 2 else k, text) for k, text in enumerate(texts)]
    )
    docs_df = with_conflicting_columns(docs_df, "a_tokens n_best row row_id totals")
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        scored_df = alignment.score_links(
            alignment.align_texts(docs_df, vocab_a, vocab_b), broadcast_pairs=25
        )
        actual = collect_sorted_rows(
            scored_df, "doc_id", *alignment.LINK_METRIC_COLUMNS, "row_id"
        )
    expected = reference_totals(list(map(slow_groups, texts)))
    assert [row[1:] for row in actual] == [(*totals, "extra") for totals in expected]
    actual_groups = collect_sorted_rows(
        alignment.add_alignment_groups(scored_df), "doc_id", "groups"
    )
    assert [list(map(tuple, groups)) for _, groups in actual_groups] == list(
        map(slow_groups, texts)
    )
    for no_text_df in (docs_df.limit(0), docs_df.filter("text IS NULL")):
        scored_df = alignment.score_links(
            alignment.align_texts(no_text_df, vocab_a, vocab_b)
        )
        assert (
            collect_sorted_rows(scored_df, *alignment.LINK_METRIC_COLUMNS)
            == [(0, 0, 0)] * no_text_df.count()
        )


def test_scores_large_group_and_tied_pairs(spark):
    def pack_groups(*groups):
        tokens = [token for *ids, last in groups for token in (*ids, last + 2**31)]
        return struct.pack(f"<{len(tokens)}I", *tokens)

    n = 200_000
    rows = [
        (pack_groups([1] * n + [2]), pack_groups([7] * n + [8])),
        (pack_groups([1], [3]), pack_groups([7], [7, 9])),
    ]
    aligned_df = spark.createDataFrame(rows, "a_tokens binary, b_tokens binary")
    assert collect_sorted_rows(alignment.compute_pair_counts(aligned_df)) == [
        (1, 7, 2, True),
        (1, 8, 1, False),
        *((a, b, 1, True) for a, b in [(2, 7), (2, 8), (3, 7), (3, 9)]),
    ]
    assert collect_sorted_rows(
        alignment.score_links(aligned_df), *alignment.LINK_METRIC_COLUMNS
    ) == [
        (3, 3, 4),
        ((n + 1) ** 2, (n + 1) ** 2 - n, (n + 1) ** 2 + n * n),
    ]
