import os
import random
import time

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import queries, sentence_pieces
from halfstar.llm.sentence_pieces import PieceModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def reference_viterbi(pieces, text):
    """Return the token IDs of the best path over the full lattice. Ties go to the shorter last piece."""
    fallback_score = (
        min(score for _, score in pieces.values()) - sentence_pieces.FALLBACK_PENALTY
    )
    text = f" {text}".replace(" ", "▁") if text else ""
    best = [(0.0, 0, [])]
    for end in range(1, len(text) + 1):
        candidates = [
            (
                best[-1][0] + fallback_score,
                -1,
                list(text[end - 1].replace("▁", " ").encode()),
            )
        ]
        for piece_id, (piece, score) in pieces.items():
            if text.endswith(piece, 0, end):
                candidates.append(
                    (best[end - len(piece)][0] + score, -len(piece), [piece_id])
                )
        best.append(max(candidates))
    ids, end = [], len(text)
    while end:
        ids, end = best[end][2] + ids, end + best[end][1]
    return ids


@settings(deadline=None, derandomize=True, max_examples=40)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=6), st.integers(-40, -1), min_size=1
    ),
    st.lists(
        st.tuples(st.text("abé 😀", max_size=30), st.integers(1, 40)),
        min_size=1,
        max_size=4,
    ),
)
def test_streaming_encoder_matches_full_viterbi_search(scores, repeats):
    pieces = {
        256 + k: (piece, score / 4) for k, (piece, score) in enumerate(scores.items())
    }
    texts = [text * count for text, count in repeats]
    actual = PieceModel.of(pieces, list(range(256))).encode(pa.array(texts))
    assert actual.to_pylist() == [reference_viterbi(pieces, text) for text in texts]


def test_encoder_defers_output_while_last_character_can_change_first_piece():
    pieces = {256: ("▁", -1), 257: ("ab", -1), 258: ("ba", -1), 259: ("▁a", -2)}
    texts = ["ab" * 900, "ab" * 900 + "a"]
    actual = PieceModel.of(pieces, list(range(256))).encode(pa.array(texts))
    assert actual.to_pylist() == [[256] + [257] * 900, [259] + [258] * 900]


def test_edge_case_duplicate_and_long_texts_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "  lead and trail  ",
        generate_text(1, 200_000),
        "a" * 5000,
    ]
    docs = documents(spark, [*enumerate(texts), (None, "twice"), (None, "twice")])
    encoded_df = sentence_pieces.encode(
        with_conflicting_columns(docs, "ids lossless"), model
    )
    decoded_df = sentence_pieces.decode(encoded_df.drop("text"), model)
    assert collect_sorted_rows(decoded_df, "doc_id", "text", "lossless") == [
        (*row, True) for row in collect_sorted_rows(docs, "doc_id", "text")
    ]
    assert collect_sorted_rows(encoded_df.filter("doc_id < 2"), "doc_id", "ids") == [
        (0, None),
        (1, []),
    ]
    assert sentence_pieces.encode(docs.limit(0), model).count() == 0


def test_decodes_control_out_of_vocabulary_and_invalid_ids_without_error(spark, model):
    lone_lead_byte = 3 + 0xE2
    df = spark.createDataFrame(
        [([1, 10**6, None, -4, lone_lead_byte, 2],)], "ids array<int>"
    )
    assert (
        sentence_pieces.decode(df, model).first().text
        == "\N{REPLACEMENT CHARACTER}" * 4
    )


def test_token_ids_match_sentencepiece_on_sample_data(spark, small, library):
    texts = [
        row[1]
        for row in collect_sorted_rows(
            queries.read_corpus_table(spark, small), "doc_id", "text"
        )
    ]
    actual = collect_sorted_rows(
        queries.sentence_piece_ids(spark, small), "doc_id", "ids", "lossless"
    )
    assert [row[1:] for row in actual] == [(ids, True) for ids in library.encode(texts)]


def test_token_ids_match_sentencepiece_on_random_pieces_and_spaces(model, library):
    rng = random.Random(0)
    pieces = library.id_to_piece(list(range(259, len(library))))
    pieces += ["▁" * rng.randrange(40) for _ in range(1000)] + [
        "\n",
        "😀",
        "①",
        "==",
        "a",
    ] * 200
    rng.shuffle(pieces)
    texts = [
        "".join(pieces[start : start + 100]).replace("▁", " ")
        for start in range(0, len(pieces), 100)
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("letters", ["acgt", "="])
def test_megabyte_without_whitespace_matches_sentencepiece_within_time_limit(
    model, library, letters
):
    texts = [
        "".join(random.Random(0).choices(letters, k=1 << 20)),
        "some prose beside it",
    ]
    start_time = time.process_time()
    actual = model.encode(pa.array(texts))
    assert time.process_time() - start_time < 30
    assert actual.to_pylist() == library.encode(texts)


def test_batched_long_texts_without_whitespace_match_sentencepiece(model, library):
    rng = random.Random(0)
    syllables = "the and of tion ing er re st on at é".split()
    texts = ["".join(rng.choices(syllables, k=300 + 5 * k)) for k in range(100)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)
