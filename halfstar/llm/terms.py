"""Sparse text features (words and their character n-grams) and weighted sums over them.

A *normalized* text is lowercase, with only single spaces and newlines around its words.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    find_run_starts,
    concat_ranges,
    count_by_key,
    text_bytes,
    chunk_texts,
)

NGRAM_SIZES = (4, 5)
NGRAM_MARKER = "#"
NGRAM_CHUNK_BYTES = 1 << 16
NGRAMS_PER_PATTERN = 500
# Weights are summed in fixed point with this unit, so scores do not depend on the rest of the batch.
WEIGHT_UNIT = 2.0**-30
LOW_32_MASK = (1 << 32) - 1


def normalize_text(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"[^a-z\n\p{L}\p{M}\p{N}]+", " ")


def _char_ngrams(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    data, offsets = text_bytes(pc.binary_join_element_wise("<", words, ">", ""))
    char_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    word_starts = char_offsets.searchsorted(offsets)
    lengths = np.diff(word_starts) * ~np.asarray(
        pc.match_substring_regex(words, r"\pN")
    )
    counts = (lengths[:, None] - NGRAM_SIZES + 1).clip(0).ravel()
    word_ids, size_indices = np.divmod(
        np.arange(len(counts)).repeat(counts), len(NGRAM_SIZES)
    )
    char_positions = concat_ranges(word_starts[:-1].repeat(len(NGRAM_SIZES)), counts)
    # Include the byte before each n-gram as a placeholder, then overwrite it with the marker.
    starts = char_offsets[char_positions] - 1
    sizes = char_offsets[char_positions + np.take(NGRAM_SIZES, size_indices)] - starts
    ngram_bytes = data[concat_ranges(starts, sizes)]
    offsets = sizes_to_offsets(sizes)
    ngram_bytes[offsets[:-1]] = ord(NGRAM_MARKER)
    return word_ids, to_binary_array(ngram_bytes, offsets).view(pa.string())


def word_ngrams(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return word indices and marker-prefixed n-grams of each ``<word>`` that has no digits."""
    word_ids = [np.zeros(0, dtype=np.int32)]
    ngrams = [pa.array([], pa.string())]
    for chunk in chunk_texts(words, NGRAM_CHUNK_BYTES):
        chunk_word_ids, chunk_ngrams = _char_ngrams(words[chunk])
        word_ids.append(np.int32(chunk_word_ids + chunk.start))
        ngrams.append(chunk_ngrams)
    return np.concatenate(word_ids), pa.concat_arrays(ngrams)


def _encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode normalized texts: distinct words, and each token's text and word index."""
    tokens = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(texts.cast(pa.string()))
    )
    encoded = tokens.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        tokens.value_parent_indices().to_numpy(),
        encoded.indices.to_numpy(),
    )


def _term_indices(terms: pa.Array, vocabulary: list[str]) -> np.ndarray:
    return (
        pc.index_in(terms, pa.array(vocabulary, pa.string())).fill_null(-1).to_numpy()
    )


def _compute_word_weights(words: pa.Array, weights: Mapping[str, float]) -> np.ndarray:
    """Sum each word's own and n-gram weights, pre-filtering by regex for weighted n-grams."""
    escaped_ngrams = [
        re.escape(term[1:]) for term in weights if term.startswith(NGRAM_MARKER)
    ]
    padded_words = pc.binary_join_element_wise("<", words, ">", "")
    has_match = np.zeros(len(words), bool)
    for start in range(0, len(escaped_ngrams), NGRAMS_PER_PATTERN):
        pattern = "|".join(escaped_ngrams[start : start + NGRAMS_PER_PATTERN])
        has_match |= np.asarray(pc.match_substring_regex(padded_words, pattern))
    terms = list(weights)
    values = np.array([*weights.values(), 0.0])
    sums, (word_ids, ngrams) = values[_term_indices(words, terms)], word_ngrams(
        words.filter(has_match)
    )
    np.add.at(
        sums, np.flatnonzero(has_match)[word_ids], values[_term_indices(ngrams, terms)]
    )
    return sums


def worst_passages(
    weights: Mapping[str, float], width: int, texts: pa.Array
) -> pa.StructArray:
    """Find each text's highest-scoring window of ``width`` words within a single line.

    Returns its ``evidence``, ``line`` and ``start``; ties go to the earliest window. Only words
    with a positive weight are visited. Each contributes from its own position until it leaves the
    window or occurs again, so one cumulative sum scores every window.
    """
    lines = pc.split_pattern(texts, "\n")
    words, line_ids, word_ids = _encode_words(lines.flatten())
    int_weights = np.rint(_compute_word_weights(words, weights) / WEIGHT_UNIT).astype(
        np.int64
    )
    hits = np.flatnonzero((int_weights > 0).take(word_ids))
    line_positions = hits - line_ids.searchsorted(line_ids[hits])
    line_ids = line_ids[hits]
    word_ids = word_ids[hits]
    positions = hits + line_ids * width
    word_order = word_ids.argsort(kind="stable")
    ends = positions + width
    repeats = np.flatnonzero(np.diff(word_ids[word_order]) == 0)
    ends[word_order[repeats]] = np.minimum(
        ends[word_order[repeats]], positions[word_order[repeats + 1]]
    )
    deltas = np.append(int_weights[word_ids], 0)
    np.subtract.at(deltas, positions.searchsorted(ends), int_weights[word_ids])
    window_sums = deltas[:-1].cumsum()
    line_to_text = lines.value_parent_indices().to_numpy()
    best = np.lexsort((-window_sums, line_to_text[line_ids]))[
        find_run_starts(line_to_text[line_ids])
    ]
    evidence, (line, start) = np.zeros(len(texts)), np.zeros(
        (2, len(texts)), dtype=np.int32
    )
    scored_text_ids = line_to_text[line_ids[best]]
    evidence[scored_text_ids] = window_sums[best] * WEIGHT_UNIT
    line[scored_text_ids] = line_ids[best] - line_to_text.searchsorted(scored_text_ids)
    start[scored_text_ids] = np.maximum(line_positions[best] - width + 1, 0)
    return pa.StructArray.from_arrays(
        [evidence, line, start], ["evidence", "line", "start"]
    )


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term count matrix in which a repeated word counts once per text.

    Stored as two sets of index pairs: (``row``, ``word``) maps texts to their words, and
    (``owner``, ``gram``) maps words to their n-grams.
    """

    terms: pa.Array
    row: np.ndarray
    word: np.ndarray
    owner: np.ndarray
    gram: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        words, row_ids, word_ids = _encode_words(texts)
        is_word = np.asarray(pc.not_equal(words, "")).take(word_ids)
        row_word_keys = count_by_key(
            (row_ids.astype(np.int64) << 32 | word_ids)[is_word]
        )[0]
        ngram_word_ids, ngrams = word_ngrams(words)
        ngrams = ngrams.dictionary_encode()
        terms = pa.concat_arrays([words, ngrams.dictionary])
        ngram_ids = ngrams.indices.to_numpy()
        return cls(
            terms,
            np.int32(row_word_keys >> 32),
            np.int32(row_word_keys & LOW_32_MASK),
            ngram_word_ids,
            ngram_ids + len(words),
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each term, sum the per-row ``values`` over all of its occurrences."""
        word_sums = np.bincount(self.word, values.take(self.row), len(self.terms))
        return word_sums + np.bincount(
            self.gram, word_sums.take(self.owner), len(self.terms)
        )

    def cells(self, vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``vocabulary`` count matrix as COO rows (ascending), columns and counts."""
        term_to_column = _term_indices(self.terms, vocabulary)
        term_matches = np.flatnonzero(term_to_column >= 0)
        ngram_matches = np.flatnonzero(term_to_column.take(self.gram) >= 0)
        word_ids = np.concatenate([term_matches, self.owner[ngram_matches]])
        columns = np.concatenate(
            [term_to_column[term_matches], term_to_column[self.gram[ngram_matches]]]
        )[word_ids.argsort()]
        terms_per_word = np.bincount(word_ids, minlength=len(self.terms))
        hits = np.flatnonzero(terms_per_word.take(self.word))
        starts = sizes_to_offsets(terms_per_word)[self.word[hits]]
        sizes = terms_per_word[self.word[hits]]
        rows = self.row[hits].astype(np.int64).repeat(sizes)
        cell_keys, counts = count_by_key(
            rows << 32 | columns[concat_ranges(starts, sizes)]
        )
        return (
            np.int32(cell_keys >> 32),
            np.int32(cell_keys & LOW_32_MASK),
            np.int32(counts),
        )
