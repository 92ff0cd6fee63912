import numpy as np
import pyarrow.parquet as pq
import pytest

from halfstar.llm import quality, queries, queries_sql
from halfstar.sources.tables import table_path
from halfstar.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (k, generate_text(k, 300, lang), lang)
        for lang in ("aa", "cc")
        for k in range(30)
    ]
    spam_rows = [(99, "buy " * 5000, "aa"), (None, None, None)]
    docs = with_conflicting_columns(
        documents(spark, rows + spam_rows), "band word count n_words"
    )
    return quality.fit_language_profiles(
        materialize(quality.compute_text_metrics(docs))
    )


def judge(docs, profiles):
    return quality.evaluate_quality(quality.compute_text_metrics(docs), profiles)


def distance(counts, expected):
    observed, expected = np.array(counts) / sum(counts), np.array(expected)
    kl_divergences = (
        p[p > 0] @ np.log2(2 * p[p > 0] / (observed + expected)[p > 0])
        for p in (observed, expected)
    )
    return (sum(kl_divergences) / 2) ** 0.5


def test_counts_match_sql_on_edge_case_and_long_texts(spark, references, tmp_path):
    repetitive_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c a B c",
        "x\n\n \nx\nx \n \nx",
        "w " * 50_000,
    ]
    docs = documents(
        spark,
        list(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    *repetitive_texts,
                    generate_text(1, 60_000),
                    generate_text(2, 50),
                ]
            )
        ),
    )
    pq.write_table(docs.toArrow(), table_path(tmp_path, "documents"))
    expected = run_sql(tmp_path, "documents", queries_sql.TEXT_COUNTS_CTE)
    actual = judge(docs, references)
    assert_same_rows(actual.select(expected.column_names), expected)


def test_sample_data_matches_sql_and_quality_labels_without_python_udfs_or_shuffle(
    spark, medium
):
    actual = queries.quality_rules(spark, medium)
    assert not any(
        node in get_executed_plan(actual) for node in ("Python", "Arrow", "Exchange")
    )
    actual, expected = actual.toArrow(), run_sql(
        medium, "documents", queries_sql.TEXT_COUNTS_CTE
    )
    assert_same_rows(actual.select(expected.column_names), expected)
    labelled = actual.join(
        pq.read_table(table_path(medium, "labels")), "doc_id"
    ).to_pandas()
    pass_rates = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.99


def test_distances_match_reference_jensen_shannon_distance(spark, references):
    text, profile = generate_text(7) + " 42 # wow!", references[0]
    row = judge(documents(spark, [(1, text, "aa")]), references).first()
    common_word_counts = [text.split().count(word) for word in profile.words]
    class_counts = [
        sum(map(predicate, text))
        for predicate in (str.islower, str.isspace, str.isupper)
    ]
    class_counts += [text.count("."), 2, 1, 1]
    assert "buy" not in profile.words
    assert row.char_distance == pytest.approx(
        distance(class_counts, profile.class_shares)
    )
    histogram = [*common_word_counts, row.n_words - sum(common_word_counts)]
    assert row.word_distance == pytest.approx(distance(histogram, profile.word_shares))


def test_filter_keeps_prose_with_any_language_label_and_drops_low_quality_text(spark):
    words = generate_text(3, 300).split()
    low_quality_texts = [
        " | ".join(words),
        "### ".join(words),
        "!! ".join(words).upper(),
        generate_text(4, 49),
        None,
    ]
    valid_rows = [
        (1, generate_text(5, 60), "aa"),
        (2, generate_text(6, 900, "cc"), None),
        (None, generate_text(7), "new"),
    ] * 2
    baseline_rows = [
        (100 + k, generate_text(k, 300, lang), lang)
        for lang in ("aa", "cc")
        for k in range(30)
    ]
    docs = documents(
        spark,
        [*valid_rows, *baseline_rows, *((9, text, "aa") for text in low_quality_texts)],
    )
    docs = with_conflicting_columns(docs, "kept n_words words")
    filtered_df = quality.filter_by_quality(docs).where(
        "doc_id IS NULL OR doc_id < 100"
    )
    assert filtered_df.schema == docs.schema
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == [
        (k, "extra") for k in (None, None, 1, 1, 2, 2)
    ]


def test_duplicate_documents_do_not_dominate_language_profile(spark):
    valid_rows = [(k, generate_text(k, 60 + 15 * k), "aa") for k in range(60)]
    duplicate_rows = [
        (100 + k, " | ".join(generate_text(0, 80, "bb").split()), "aa")
        for k in range(300)
    ]
    docs = documents(spark, valid_rows + duplicate_rows)
    filtered_df = quality.filter_by_quality(docs)
    assert collect_sorted_rows(filtered_df, "doc_id") == [(k,) for k in range(60)]


def test_distances_are_null_for_short_texts_and_missing_profiles(spark, references):
    docs = documents(spark, [(1, "Too short."), (2, generate_text(1))])
    assert (
        quality.fit_language_profiles(quality.compute_text_metrics(docs.limit(0))) == []
    )
    columns = "doc_id", "kept", "char_distance", "word_distance"
    expected = [(1, False, None, None), (2, True, None, None)]
    assert collect_sorted_rows(judge(docs, []), *columns) == expected
    assert collect_sorted_rows(judge(docs, references), *columns)[0] == expected[0]


def test_rarest_of_many_languages_gets_its_own_profile(spark):
    rows = [(None, generate_text(k), f"lang{n}") for n in range(205) for k in range(4)]
    rows += [(k, generate_text(k, 300, "cc"), "cc") for k in range(3)]
    actual = (
        quality.evaluate_corpus_quality(documents(spark, rows))
        .where("lang = 'cc'")
        .collect()
    )
    assert [row.kept and row.word_distance < 0.2 for row in actual] == [True] * 3


def test_language_without_profile_uses_only_character_distance(spark, references):
    text = generate_text(1, 300, "bb")
    # The second document is synthetic low-quality text.
    docs = documents(spark, [(1, text, "bb"), (2, "### ".join(text.split()), "bb")])
    actual = collect_sorted_rows(
        judge(docs, references), "doc_id", "kept", "word_distance"
    )
    assert actual == [(1, True, None), (2, False, None)]


def test_common_words_have_no_length_limit(spark):
    words = [
        word * 20 if word.startswith(("k", "l")) else word
        for word in generate_text(1, 600).split()
    ]
    docs = documents(spark, [(k, " ".join(words), "aa") for k in range(3)])
    (profile,) = quality.fit_language_profiles(
        materialize(quality.compute_text_metrics(docs))
    )
    lowercase_words = {word for word in words if word.isalpha() and word.islower()}
    expected = sorted(lowercase_words, key=lambda word: (-words.count(word), word))[
        : quality.NUM_COMMON_WORDS
    ]
    assert profile.words == sorted(expected) and "ka" * 20 in expected
    assert judge(docs, [profile]).first().word_distance == pytest.approx(0, abs=1e-3)
