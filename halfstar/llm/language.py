"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed greedily into the longest phrases that occur in a language's reference text, which
a suffix automaton finds in one transition per byte. Each phrase costs the logarithm of the
reference length, so the normalised phrase count estimates cross-entropy. The language with the
lowest cost is predicted.

To vectorise the parse, texts are split into segments that are parsed speculatively, as if each
began a new phrase. Each segment is then re-parsed from its true start state until the two parses
converge, usually within a few phrases. The counts therefore match a sequential greedy parse.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.batches import map_texts, text_bytes
from halfstar.llm.columns import text_or_empty, with_struct_fields

UNDETERMINED_LANG = "und"
LETTER_PATTERN = r"\p{L}"
MIN_COMPRESSION_SAVING = 0.25

MAX_REFERENCE_BYTES = 1 << 16
MAX_MODEL_BYTES = 1 << 22
SAMPLE_DOCUMENTS = 1000
PASSAGE_PATTERN = r"(?s).{1,200}"
MIN_REFERENCE_BYTES = 256

SEGMENT_BYTES = 256
CHUNK_BYTES = 1 << 21
# Per-task cache limit for dense transition tables. Tables that do not fit are rebuilt per chunk.
MAX_CACHED_TABLE_BYTES = 1 << 27
SPACE_BYTE = ord(" ")
# Digits, punctuation and whitespace carry little language signal, so map them all to a space.
BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else SPACE_BYTE for b in range(256)],
    dtype=np.uint8,
)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse separators to single spaces; return bytes and offsets."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    data = BYTE_NORMALIZATION_TABLE[data]
    follows_letter = np.append(False, data != SPACE_BYTE)
    follows_letter[offsets] = False
    is_extra_space = (data == SPACE_BYTE) & ~follows_letter[:-1]
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Build the suffix automaton of ``symbols`` and return its transitions (Blumer et al., 1985)."""
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(edges)
            edges.append(edges[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return edges


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton stored as a sparse transition table of ``cells`` and their ``targets``.

    States are encoded as row offsets. ``symbols`` maps bytes to symbol ids, with 0 for unseen bytes.
    """

    symbols: np.ndarray
    shape: tuple[int, int]
    cells: np.ndarray
    targets: np.ndarray
    phrase_bits: float

    @classmethod
    def of(cls, reference: str) -> Self:
        data, _ = _normalize_texts(pa.array([reference]))
        alphabet = np.unique(data)
        symbols = np.zeros(256, dtype=np.int32)
        width = len(alphabet) + 1
        symbols[alphabet] = np.arange(1, width)
        edges = _build_suffix_automaton(symbols[data].tolist())
        cells = [
            state * width + symbol for state, row in enumerate(edges) for symbol in row
        ]
        targets = [target * width for row in edges for target in row.values()]
        # Charge at least one raw byte per phrase, since offsets into a tiny reference are too cheap.
        phrase_bits = max(math.log2(len(data) + 1), 8.0)
        return cls(
            symbols,
            (len(edges), width),
            np.int32(cells),
            np.int32(targets),
            phrase_bits,
        )

    def table(self) -> np.ndarray:
        """Build the dense transition table; each entry's low two bits count the phrases it starts.

        When a match cannot be extended, the initial state's transition is used. An unseen byte
        counts as two phrases and leads to a state with no outgoing edges.
        """
        n_states, width = self.shape
        fallback_row = np.full(width, n_states * width << 2 | 2, dtype=np.int32)
        fallback_row[self.cells[: width - 1]] = self.targets[: width - 1] << 2 | 1
        table = np.tile(fallback_row, n_states + 1)
        table[self.cells] = self.targets << 2
        return table


def _run_automaton(
    table: np.ndarray, symbols: np.ndarray, segments: np.ndarray
) -> np.ndarray:
    """Return the transition taken at each byte of a stream stored as one segment per column."""
    transitions = np.empty(segments.shape, dtype=np.int32)
    current = table[0]
    for row, row_bytes in enumerate(segments):
        transitions[row] = current = table.take(
            (current >> 2) + symbols.take(row_bytes)
        )
    start_states = np.append(table[0], current[:-1])
    active_cols = np.arange(1, len(current))
    current = current[:-1]
    for row, row_bytes in enumerate(segments):
        current = table.take((current >> 2) + symbols.take(row_bytes.take(active_cols)))
        is_divergent = current != transitions[row].take(active_cols)
        active_cols = active_cols[is_divergent]
        current = current[is_divergent]
        transitions[row, active_cols] = current
    # A segment that never converged has a new end state, which can cascade through later segments.
    table_view = memoryview(table)
    for col in (active_cols + 1).tolist():
        while col < len(start_states) and start_states[col] != transitions[-1, col - 1]:
            start_states[col] = transitions[-1, col - 1]
            inputs = [int(start_states[col]), *symbols.take(segments[:, col]).tolist()]
            transitions[:, col] = list(
                accumulate(inputs, lambda acc, x: table_view[(acc >> 2) + x])
            )[1:]
            col += 1
    return transitions


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one suffix automaton per language, in alphabetical order."""

    automata: dict[str, SuffixAutomaton]

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``saving``; see ``identify_language``."""
        schema = "lang_pred string, score double, saving double"
        return map_texts(
            F.when(text.rlike(LETTER_PATTERN), text), schema, self._predict, CHUNK_BYTES
        )

    @cached_property
    def _kept_tables(self) -> dict[str, np.ndarray]:
        cumulative_bytes = accumulate(
            4 * math.prod(automaton.shape) for automaton in self.automata.values()
        )
        cached_langs = (
            lang
            for lang, total in zip(self.automata, cumulative_bytes)
            if total <= MAX_CACHED_TABLE_BYTES
        )
        return {lang: self.automata[lang].table() for lang in cached_langs}

    def costs(self, texts: pa.Array, segment_bytes: int = SEGMENT_BYTES) -> np.ndarray:
        """Return the cost in bits per text (row) and language (column), with raw byte cost last."""
        data, offsets = _normalize_texts(texts)
        # Prefix each text with a zero byte. No reference contains one, so it ends the current
        # phrase and counts as two phrases.
        stream = np.insert(data, offsets[:-1], 0)
        text_starts = offsets[:-1] + np.arange(len(texts))
        padded = np.pad(stream, (0, -len(stream) % segment_bytes))
        segments = padded.reshape(-1, segment_bytes).T.copy()
        costs = []
        for lang, automaton in self.automata.items():
            table = (
                self._kept_tables[lang]
                if lang in self._kept_tables
                else automaton.table()
            )
            phrase_starts = (
                _run_automaton(table, automaton.symbols, segments).astype(np.uint8) & 3
            )
            phrase_counts = np.add.reduceat(
                phrase_starts.T.ravel()[: len(stream)], text_starts, dtype=np.uint32
            )
            costs.append((phrase_counts - 2) * automaton.phrase_bits)
        return np.column_stack([*costs, 8.0 * np.diff(offsets)])

    def _predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED_LANG, dtype=object)
        metrics = np.zeros((2, len(texts)))
        valid_texts = texts.drop_null()
        if self.automata and len(valid_texts):
            costs = self.costs(valid_texts)
            valid_rows = np.flatnonzero(texts.is_valid())
            costs, raw_cost = costs[:, :-1], costs[:, -1]
            runner_up_cost = np.column_stack(
                [np.sort(costs, axis=1)[:, 1:2], raw_cost]
            ).min(axis=1)
            predictions[valid_rows] = np.array(list(self.automata), dtype=object)[
                costs.argmin(axis=1)
            ]
            metrics[:, valid_rows] = np.maximum(
                1 - costs.min(axis=1) / np.stack([runner_up_cost, raw_cost]), 0.0
            )
        field_names = ["lang_pred", "score", "saving"]
        return pa.StructArray.from_arrays(
            [pa.array(predictions), *metrics], field_names
        )


def fit_language_model(
    docs: DataFrame,
    reference_bytes: int = MAX_REFERENCE_BYTES,
    model_bytes: int = MAX_MODEL_BYTES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> LanguageModel:
    """Fit a model on every non-null ``lang`` that has a ``text`` containing a letter.

    Each language's reference holds up to ``reference_bytes`` of distinct passages, sampled from
    about ``sample_documents`` of its texts. That budget is reduced if all languages together would
    exceed ``model_bytes``, and may be overshot by one passage per language. Sampling is by text
    hash, so it is independent of ids, duplicates, row order and partitioning.
    """
    labelled_df = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    labelled_df = labelled_df.filter(
        F.isnotnull("lang") & F.col("text").rlike(LETTER_PATTERN)
    )
    uniform_hash = F.xxhash64("text") / 2.0**64 + 0.5
    sample_rate = F.greatest(
        sample_documents / F.approx_count_distinct("text"), F.min(uniform_hash)
    )
    max_languages = model_bytes // MIN_REFERENCE_BYTES
    sample_rates = (
        labelled_df.groupBy("lang")
        .agg(sample_rate.alias("share"))
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(sample_rates) > max_languages:
        raise ValueError(
            f"over {max_languages} languages do not fit a model of {model_bytes} bytes"
        )
    byte_budget = min(reference_bytes, model_bytes // max(len(sample_rates), 1))
    with_rates_df = labelled_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(sample_rates)), "lang"
    )
    passage = F.explode(F.regexp_extract_all("text", F.lit(PASSAGE_PATTERN), 0)).alias(
        "passage"
    )
    passage_bytes = F.octet_length("passage")
    lang_window = Window.partitionBy("lang").orderBy(
        F.xxhash64("passage", "lang"), "passage"
    )
    references_df = (
        with_rates_df.filter(uniform_hash <= F.col("share"))
        .select("lang", passage)
        .filter(F.col("passage").rlike(LETTER_PATTERN))
        .distinct()
        .withColumn("before", F.sum(passage_bytes).over(lang_window) - passage_bytes)
        .filter(F.col("before") < byte_budget)
        .groupBy("lang")
        .agg(F.array_join(F.sort_array(F.collect_list("passage")), " "))
    )
    return LanguageModel(
        {
            lang: SuffixAutomaton.of(text)
            for lang, text in sorted(references_df.collect())
        }
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` with its ``saving`` and ``score``.

    ``saving`` is the fraction of bits saved relative to raw bytes. ``score`` is the fraction saved
    relative to the runner-up, which may also be raw bytes. A text that no language compresses, such
    as one in an unseen script, gets 0 for both. Null texts and texts without a letter get ``und``
    and zeros, as do all texts if the model is empty. Ties resolve to the alphabetically first
    language, with score 0.

    Only ``text`` is read, in full and row by row, so duplicate rows are preserved and empty input
    gives empty output. Existing columns with the output names are overwritten.
    """
    return with_struct_fields(docs, model.predict(text_or_empty()))


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_saving: float = MIN_COMPRESSION_SAVING
) -> DataFrame:
    """Filter to rows whose text contains a letter and matches a known language.

    The best language must save at least the fraction ``min_saving`` of the bits; this check is
    skipped if the model is empty. The margin over the runner-up is ignored, so similar languages,
    or two labels for one language, do not cause documents to be dropped. Rows are not modified.
    """
    with_letters_df = docs.filter(text_or_empty().rlike(LETTER_PATTERN))
    if not model.automata:
        return with_letters_df
    return with_letters_df.filter(
        model.predict(text_or_empty())["saving"] >= min_saving
    )
