import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm import language, queries
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TRAINING_DOCS = [
    (k, generate_text(k, 200, lang), lang) for lang in SYLLABLES for k in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "dd"), (1, "123", "ee"), (2, generate_text(1), None)]
    return language.fit_language_model(
        with_conflicting_columns(
            documents(spark, TRAINING_DOCS + invalid_rows), "share"
        )
    )


def reference_phrases(text, reference):
    """Count phrases in a greedy parse of the unsegmented text. Unmatched characters count twice."""
    count = 0
    while text:
        match_length = max(
            n for n in range(len(reference) + 1) if text[:n] in reference
        )
        count, text = count + (1 if match_length else 2), text[match_length or 1 :]
    return count


@settings(deadline=None, derandomize=True, max_examples=150)
@given(
    st.text("abc", min_size=1, max_size=80),
    st.text("abcd", max_size=60),
    st.integers(1, 12),
    st.sampled_from([1, 2, 7, 256, 5000]),
)
def test_finds_longest_matches_at_any_segment_size(
    reference, text, repeats, segment_bytes
):
    automaton = language.SuffixAutomaton.of(reference)
    texts = [text * repeats, reference, "", text]
    costs = language.LanguageModel({"aa": automaton}).costs(
        pa.array(texts), segment_bytes
    )[:, 0]
    assert list(costs / automaton.phrase_bits) == [
        reference_phrases(sample, reference) for sample in texts
    ]


def test_counts_phrases_misaligned_with_or_spanning_segments():
    model = language.LanguageModel(
        {"aa": language.SuffixAutomaton.of("a" * 7 + "b" * 1000)}
    )
    costs = model.costs(pa.array(["a" * 700_001, "b" * 3500]))[:, 0]
    assert list(costs / model.automata["aa"].phrase_bits) == pytest.approx(
        [100_001, 4], abs=1e-6
    )


def test_two_labels_for_same_language_do_not_drop_extra_documents(spark, medium):
    docs = queries.read_corpus_table(spark, medium)
    relabelled_df = docs.withColumn(
        "lang", F.expr("if(lang = 'en' AND doc_id % 2 = 0, 'en-US', lang)")
    )
    filtered_dfs = [
        language.filter_identified_languages(df, language.fit_language_model(df))
        for df in (docs, relabelled_df)
    ]
    assert collect_sorted_rows(filtered_dfs[0], "doc_id") == collect_sorted_rows(
        filtered_dfs[1], "doc_id"
    )
    assert filtered_dfs[0].count() > 0.99 * docs.count()


def test_held_out_accuracy_on_sample_data(spark, medium):
    labels_df = queries.read_corpus_table(spark, medium).select("doc_id", "lang")
    predictions = (
        queries.language_id(spark, medium).join(labels_df, "doc_id").toPandas()
    )
    assert (
        0.15 < predictions.held_out.mean() < 0.25
        and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98


def test_handles_edge_case_duplicate_and_long_texts(spark, model):
    mixed_language_text = (
        f"{generate_text(50, 20_000)} {generate_text(51, 300_000, 'bb')}"
    )
    texts = [
        None,
        "",
        "12 + 34 😀",
        generate_text(52, 8, "cc").upper(),
        mixed_language_text,
        "漢字 " * 40,
    ]
    rows = [
        *((k, text, "aa") for k, text in enumerate(texts)),
        *[(None, generate_text(53))] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score lang_pred")
    predictions = collect_sorted_rows(
        language.identify_language(docs, model), "doc_id", "lang_pred", "score"
    )
    assert list(model.automata) == list(SYLLABLES)
    assert [row[1] for row in predictions[:-1]] == [
        "aa",
        "aa",
        "und",
        "und",
        "und",
        "cc",
        "bb",
    ]
    assert [row[2] for row in predictions[2:5]] == [0, 0, 0]
    filtered_rows = collect_sorted_rows(
        language.filter_identified_languages(docs, model), "doc_id", "score"
    )
    assert filtered_rows == [(k, "extra") for k in (None, None, 3, 4)]
    assert language.identify_language(docs.where("doc_id < 0"), model).collect() == []


def test_model_is_size_bounded_and_ignores_ids_row_order_and_duplicates(spark):
    reordered_rows = [
        (None, *row[1:]) for row in reversed(TRAINING_DOCS)
    ] + TRAINING_DOCS[:1] * 500
    first, second = (
        language.fit_language_model(documents(spark, rows), model_bytes=9000).automata[
            "aa"
        ]
        for rows in (TRAINING_DOCS, reordered_rows)
    )
    assert first.targets.tolist() == second.targets.tolist()
    assert 2**first.phrase_bits == pytest.approx(3000, abs=250)


def test_handles_tied_languages_and_empty_model(spark):
    docs = documents(spark, [(1, "abc"), (2, "?")])
    automaton = language.SuffixAutomaton.of("abc")
    tied_df = language.identify_language(
        docs, language.LanguageModel({"aa": automaton, "bb": automaton})
    )
    assert collect_sorted_rows(tied_df, "lang_pred", "score") == [
        ("aa", 0.0),
        ("und", 0.0),
    ]
    empty_model = language.fit_language_model(docs.limit(0))
    assert (
        collect_sorted_rows(language.identify_language(docs, empty_model), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_rows(
        language.filter_identified_languages(docs, empty_model), "doc_id"
    ) == [(1,)]
