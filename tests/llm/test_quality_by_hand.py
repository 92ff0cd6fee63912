"""Check quality counts, profiles, distances and filter decisions against a plain Python reference."""

import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
import regex

from halfstar.llm import quality, queries
from tests.llm.corpus import documents, generate_text
from tests.llm.test_quality import distance
from tests.support import collect_sorted_rows

PLAIN_WORD_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}']+"


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    remaining_text = re.sub(r"[\x09-\x0D]", " ", text)
    class_counts = []
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    for char_class in quality.CHARACTER_CLASSES:
        remaining_text, count = regex.subn(f"[{char_class}]", "", remaining_text)
        class_counts.append(count)
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        Counter(words),
        np.array([*class_counts, len(remaining_text)]),
        len(repeated_positions),
        base_failed,
    )


def build_reference_profile(text_metrics):
    """Return the weighted median character class frequencies and weighted mean common word frequencies."""
    valid_metrics = [
        (word_counts, class_counts)
        for word_counts, class_counts, _, base_failed in text_metrics
        if not base_failed
    ]
    buckets = [
        math.floor(1.5 * math.log2(word_counts.total()))
        for word_counts, _ in valid_metrics
    ]
    weights = np.array(
        [
            math.log1p(buckets.count(bucket)) / buckets.count(bucket)
            for bucket in buckets
        ]
    )
    medians, word_freqs = [], Counter()
    for column in np.round(
        [class_counts / class_counts.sum() for _, class_counts in valid_metrics], 3
    ).T:
        order = column.argsort()
        medians.append(
            column[order][weights[order].cumsum().searchsorted(weights.sum() / 2)]
        )
    for (word_counts, _), weight in zip(valid_metrics, weights / weights.sum()):
        weight_per_word = weight / word_counts.total()
        word_freqs.update(
            {
                word: n * weight_per_word
                for word, n in word_counts.items()
                if regex.fullmatch(PLAIN_WORD_PATTERN, word)
            }
        )
    return np.array(medians) / sum(medians), dict(
        word_freqs.most_common(quality.NUM_COMMON_WORDS)
    )


def test_quality_rules_match_python_reference_on_sample_data(spark, small):
    docs = collect_sorted_rows(
        queries.read_corpus_table(spark, small), "doc_id", "lang", "text"
    )
    text_metrics = [(lang, measured(text)) for _, lang, text in docs]
    profiles = {
        profile_lang: build_reference_profile(
            metrics for lang, metrics in text_metrics if lang == profile_lang
        )
        for profile_lang in dict(text_metrics)
    }
    actual = queries.quality_rules(spark, small).orderBy("doc_id").collect()
    for row, (lang, (word_counts, class_counts, n_repeated, base_failed)) in zip(
        actual, text_metrics, strict=True
    ):
        assert (row.n_words, row.n_repeat_words) == (word_counts.total(), n_repeated)
        if base_failed:
            assert row.base_failed and not row.kept
            continue
        class_freqs, common_words = profiles[lang]
        counts = [word_counts[word] for word in common_words]
        freqs = list(common_words.values())
        word_distance = distance(
            [*counts, word_counts.total() - sum(counts)], [*freqs, 1 - sum(freqs)]
        )
        char_distance = (
            distance(class_counts, class_freqs) if class_counts.sum() >= 200 else 0.0
        )
        outlier_score = (
            max(
                word_distance**2
                - len(common_words) / (8 * math.log(2) * word_counts.total()),
                0,
            )
            / 0.28**2
        )
        outlier_score += (
            max(char_distance**2 - 6 / (8 * math.log(2) * class_counts.sum()), 0)
            / 0.25**2
        )
        assert row.word_distance == pytest.approx(word_distance, abs=1e-6)
        assert (row.char_distance or 0.0) == pytest.approx(char_distance, abs=5e-3)
        assert row.kept == (outlier_score <= 1)


def test_word_distance_tie_is_broken_by_character_distance(spark):
    _, class_counts, *_ = measured(generate_text(1))
    near_profile = quality.LanguageProfile(
        "bb", list(class_counts / class_counts.sum()), ["ka"], [0.1, 0.9]
    )
    far_profile = replace(near_profile, lang="aa", class_shares=[0.0] * 6 + [1.0])
    text_metrics = quality.compute_text_metrics(
        documents(spark, [(1, generate_text(1))])
    )
    evaluated_df = quality.evaluate_quality(text_metrics, [far_profile, near_profile])
    assert evaluated_df.first().char_distance == pytest.approx(0, abs=1e-6)
