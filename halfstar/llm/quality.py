"""Quality filters based on length, repetition, and distance from a per-language profile.

Each language profile has one histogram over character classes and one over common words. A document
with a large Jensen-Shannon distance from either is likely a menu, a table, all-caps text or symbol
noise rather than prose.

Only built-in Spark functions are used. ``compute_text_metrics`` scans each text once, without a
shuffle; its metrics are then used both to fit the profiles and to evaluate the documents.
"""

import json
import math
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from operator import sub
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.columns import digest, text_or_empty
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.storage.scratch import materialize

NON_SPACE_WHITESPACE = "\t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
# Lowercase or uncased letters, spaces, uppercase letters, prose punctuation, digits, and
# exclamation or question marks. All other characters fall into a final catch-all class.
CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\p{Z}",
    r"\p{Lu}\p{Lt}",
    r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，""",
    r"\p{N}",
    "!?¡¿！？",
)
PLAIN_WORD_PATTERN = r"\A[\p{Ll}\p{Lo}\p{Lm}\p{M}']+\z"

MIN_WORDS = 50
MAX_REPEAT_FRACTION = 0.5
WINDOW_WORDS = 3
NUM_COMMON_WORDS = 24
# Longer words have high cardinality and are rarely common, so they are first counted in hash
# buckets. This is only a performance optimization.
SHORT_WORD_CHARS = 5
NUM_WORD_BUCKETS = 1024
BANDS_PER_DOUBLING = 1.5
MIN_REFERENCE_DOCUMENTS = 3


@dataclass(frozen=True)
class LanguageProfile:
    """A language's typical relative frequencies of character classes and common ``words``.

    The last bin of each histogram covers everything else.
    """

    lang: str | None
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


LANGUAGE_PROFILE_TYPE = (
    "struct<lang string, class_shares array<double>, words array<string>, "
    "word_shares array<double>>"
)


@dataclass(frozen=True)
class DistanceThreshold:
    """The maximum ``distance`` for a histogram with at least ``min_count`` observations."""

    distance: float
    min_count: int

    def share_used(self, distance: Column, count: Column, bins: int) -> Column:
        """Return the squared distance less sampling noise, as a fraction of the squared threshold.

        A null distance gives 0. A sample drawn from the profile itself has a squared distance of
        about bins / (8 ln 2 count).
        """
        sampling_noise = F.try_divide(F.lit(bins / (8 * math.log(2))), count)
        return F.greatest(distance**2 - sampling_noise, F.lit(0.0)) / self.distance**2


CHARACTER_THRESHOLD = DistanceThreshold(distance=0.25, min_count=200)
WORD_THRESHOLD = DistanceThreshold(distance=0.28, min_count=MIN_WORDS)


class _IntermediateColumns:
    """A DataFrame with temporary columns that are each evaluated once per row.

    The optimizer would inline a regular column's expression into every filter and lambda that uses
    it, re-evaluating it for each array element. It does not inline a generator's output.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.rows, self.names = rows, []

    def once(self, value: Column) -> Column:
        self.names.append(f"_{uuid4().hex}")
        self.rows = self.rows.withColumn(self.names[-1], F.explode(F.array(value)))
        return F.col(self.names[-1])


def _count_character_classes(
    temp_cols: _IntermediateColumns, normalized_text: Column, n_spaces: Column
) -> tuple[list[Column], Column]:
    """Return the character count of each class, and the characters in the catch-all class."""
    # Strip ASCII lowercase letters and spaces first, so the slow Unicode patterns scan less text.
    remainders = [
        temp_cols.once(
            F.regexp_replace(normalized_text, f"[ {string.ascii_lowercase}]+", "")
        )
    ]
    n_stripped = temp_cols.once(
        F.octet_length(normalized_text) - F.octet_length(remainders[0])
    )
    for char_class in CHARACTER_CLASSES:
        remainders.append(
            temp_cols.once(F.regexp_replace(remainders[-1], f"[{char_class}]+", ""))
        )
    lengths = list(map(F.length, remainders))
    letters, spaces, *others = map(sub, lengths, [*lengths[1:], 0])
    return [letters + n_stripped - n_spaces, spaces + n_spaces, *others], remainders[-1]


def _count_repeated_words(temp_cols: _IntermediateColumns, words: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by sorting their 64-bit hashes."""

    def hash_ngram(word: Column, start: Column) -> Column:
        return F.xxhash64(
            word, *(F.get(words, start + offset) for offset in range(1, WINDOW_WORDS))
        )

    # The trailing n-grams are truncated, so they never match another one.
    hashes = temp_cols.once(F.transform(words, hash_ngram))
    starts = F.sequence(F.lit(0), F.size(hashes)).alias("start")
    has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
    zipped = F.arrays_zip(hashes.alias("hash"), starts)
    ngrams = temp_cols.once(F.when(has_duplicates, F.sort_array(zipped)))
    sorted_hashes = temp_cols.once(ngrams["hash"])

    def is_repeated(_: Column, i: Column) -> Column:
        return (sorted_hashes[i] == F.get(sorted_hashes, i - 1)) | (
            sorted_hashes[i] == F.get(sorted_hashes, i + 1)
        )

    repeated_starts = F.filter(ngrams["start"], is_repeated)
    covered_positions = F.transform(
        repeated_starts, lambda start: F.sequence(start, start + WINDOW_WORDS - 1)
    )
    return F.coalesce(
        F.array_size(F.array_distinct(F.flatten(covered_positions))), F.lit(0)
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with metrics over the full text. Words are split on ASCII whitespace.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier one) and ``n_repeat_words`` (words in a trigram that occurs more than
    once). ``base_failed`` means fewer than 50 words, or more than half of them repeated. The
    histograms are later derived from ``class_counts`` and ``spaced_words``.

    A null text is treated as empty, and fails. Rows are processed independently, so duplicate rows
    and null ids are preserved. Existing output columns are overwritten; all others pass through.
    """
    temp_cols = _IntermediateColumns(docs)
    text = temp_cols.once(text_or_empty())
    whitespace = F.lit(f" {NON_SPACE_WHITESPACE}")
    lines = temp_cols.once(
        F.filter(F.split(text, "\n"), lambda line: F.ltrim(line, whitespace) != "")
    )
    n_dup_lines = temp_cols.once(F.size(lines) - F.size(F.array_distinct(lines)))
    normalized_text = temp_cols.once(F.regexp_replace(text, r"[\x09-\x0D]", " "))
    fields = temp_cols.once(F.split(normalized_text, " "))
    counts, unclassified_chars = _count_character_classes(
        temp_cols, normalized_text, F.size(fields) - 1
    )
    class_counts = temp_cols.once(F.array(*counts))
    word_chars = temp_cols.once(sum(counts) - (F.size(fields) - 1))
    words = temp_cols.once(F.array_remove(fields, ""))
    spaced_words = temp_cols.once(F.concat_ws(" ", words))
    n_words = temp_cols.once(F.size(words))
    n_repeat_words = temp_cols.once(_count_repeated_words(temp_cols, words))
    count_cols = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": F.regexp_count(unclassified_chars, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
    }
    metric_cols = {
        name: column.cast("bigint") for name, column in count_cols.items()
    } | {
        "base_failed": (n_words < MIN_WORDS)
        | (n_repeat_words > MAX_REPEAT_FRACTION * n_words),
        "class_counts": class_counts,
        "spaced_words": spaced_words,
    }
    return temp_cols.rows.withColumns(metric_cols).drop("text", *temp_cols.names)


def jensen_shannon_distance(
    counts: Column, total: Column, reference_probs: Column
) -> Column:
    """Return the distance (0 to 1) between ``counts / total`` and a reference distribution."""

    def divergence_term(count: Column, reference_prob: Column) -> Column:
        observed_prob = count / total
        observed_term, reference_term = (
            F.when(
                prob > 0, prob * F.log2(2 * prob / (observed_prob + reference_prob))
            ).otherwise(0.0)
            for prob in (observed_prob, reference_prob)
        )
        return (observed_term + reference_term) / 2

    terms = F.zip_with(counts, reference_probs, divergence_term)
    return F.sqrt(
        F.greatest(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x), F.lit(0.0))
    )


def _find_top_word_candidates(
    words: DataFrame, band_lookup: Lookup, top_k: int
) -> DataFrame:
    """Return each language's ``top_k`` plain words by share, and the buckets ranked among them."""
    is_plain = F.isnull("word") | F.col("word").rlike(PLAIN_WORD_PATTERN)
    share = F.when(is_plain, F.sum(1 / F.col("n_words"))).alias("share")
    rank_window = Window.partitionBy("lang").orderBy(F.round("share", 9).desc(), "word")
    preceding_rows = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        join_lookups(
            words.groupBy("band", "pool", "word").agg(share).dropna(subset="share"),
            band_lookup,
        )
        .groupBy("lang", "pool", "word")
        .agg(F.sum(F.col("share") * F.col("weight")).alias("share"))
        .withColumn("ahead", F.count("word").over(preceding_rows))
        .filter(F.col("ahead") < top_k)
    )


def _find_common_words(texts: DataFrame, band_lookup: Lookup, top_k: int) -> DataFrame:
    """Return ``lang, word, share`` for each language's ``top_k`` plain words, of any length.

    A bucket's share is an upper bound for its words, so only top-ranked buckets need exact counts.
    """
    bucket = F.when(
        F.length("word") > SHORT_WORD_CHARS,
        F.pmod(F.hash("word"), F.lit(NUM_WORD_BUCKETS)),
    )
    words = texts.select(
        "band", "n_words", F.explode(F.split("spaced_words", " ")).alias("word")
    )
    words = words.withColumn("pool", bucket)
    bucketed_words = words.withColumn("word", F.when(F.isnull("pool"), F.col("word")))
    candidates = materialize(
        _find_top_word_candidates(bucketed_words, band_lookup, top_k)
    )
    if top_buckets := candidates.agg(F.collect_set("pool")).first()[0]:
        candidates = _find_top_word_candidates(
            words.filter(F.isnull("pool") | F.col("pool").isin(top_buckets)),
            band_lookup,
            top_k,
        )
    return candidates.select("lang", "word", "share")


def fit_language_profiles(
    metrics_df: DataFrame, num_common_words: int = NUM_COMMON_WORDS
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` value, including null, that has at least three texts.

    All texts that pass the base rules are used. Class shares are medians, so they are robust to a
    minority of junk. Texts of similar length form a *band*, weighted by the logarithm of its
    document count. A large set of duplicates or near-duplicates falls into one band, so it cannot
    dominate the profile. ``metrics_df`` is scanned several times and should be materialized.
    """
    band = F.xxhash64("lang", F.floor(BANDS_PER_DOUBLING * F.log2("n_words")))
    texts = metrics_df.filter(~F.col("base_failed")).withColumn("band", band)
    bands = texts.groupBy("band", F.col("lang").cast("string").alias("lang")).count()
    bands = Lookup.build(
        bands.selectExpr("band", "lang", "log1p(count) / count AS weight"), "band"
    )
    class_counts = texts.select(
        "band", _count_chars().alias("n_chars"), F.posexplode("class_counts")
    )
    grouped_shares = class_counts.groupBy(
        "band", "pos", F.round(F.col("col") / F.col("n_chars"), 3).alias("at")
    )
    weighted_count = F.col("count") * F.col("weight")
    weighted_median = F.percentile("at", 0.5, F.ceil(weighted_count * 10**6)).alias(
        "median"
    )
    language_stats = (
        join_lookups(grouped_shares.count(), bands)
        .groupBy("lang", "pos")
        .agg(
            weighted_median,
            F.sum("count").alias("n"),
            F.sum(weighted_count).alias("mass"),
        )
        .groupBy("lang", "n")
        .agg(
            F.max("mass"),
            F.sort_array(F.collect_list(F.struct("pos", "median")))["median"],
        )
        .filter(F.col("n") >= MIN_REFERENCE_DOCUMENTS)
        .orderBy(F.desc("n"), "lang")
        .collect()
    )
    profiles, words_by_lang = [], defaultdict(list)
    for row in _find_common_words(texts, bands, num_common_words).collect():
        words_by_lang[row.lang].append(row)
    for lang, _, total_weight, medians in language_stats:
        share_by_word = dict(
            sorted((row.word, row.share / total_weight) for row in words_by_lang[lang])
        )
        class_shares = [median / (sum(medians) or 1) for median in medians]
        word_shares = [
            round(share, 9)
            for share in (*share_by_word.values(), 1 - sum(share_by_word.values()))
        ]
        profiles.append(
            LanguageProfile(lang, class_shares, list(share_by_word), word_shares)
        )
    return profiles


def _count_chars() -> Column:
    return sum(F.col("class_counts")[i] for i in range(len(CHARACTER_CLASSES) + 1))


def _compute_profile_distances(
    temp_cols: _IntermediateColumns, profiles: Sequence[LanguageProfile]
) -> tuple[Column, Column]:
    """Return the word and character distances to the row's language profile, or the nearest one."""
    profiles_json = json.dumps(list(map(asdict, profiles)))
    profiles_col = F.from_json(F.lit(profiles_json), f"array<{LANGUAGE_PROFILE_TYPE}>")
    lang = F.col("lang").cast("string")
    space = F.lit(" ")
    has_profile = F.coalesce(
        lang.isin([profile.lang for profile in profiles]), F.lit(False)
    )
    use_word_distance = temp_cols.once(has_profile | lang.isNull())
    n_words = F.greatest("n_words", F.lit(1))
    n_chars = F.greatest(_count_chars(), F.lit(1))
    # Pad each word with its own spaces, so it can be counted from the bytes lost by removing it.
    padded = temp_cols.once(
        F.concat(space, F.replace("spaced_words", space, F.lit("  ")), space)
    )

    def count_occurrences(word: Column) -> Column:
        without_word = F.replace(padded, F.concat(space, word, space))
        return (F.octet_length(padded) - F.octet_length(without_word)) / (
            F.octet_length(word) + 2
        )

    def with_counts(profile: Column) -> Column:
        counts = F.when(
            use_word_distance, F.transform(profile["words"], count_occurrences)
        )
        return profile.withField("counts", counts)

    def compute_distances(profile: Column) -> Column:
        n_other_words = F.aggregate(
            profile["counts"], n_words.cast("double"), lambda acc, n: acc - n
        )
        counts = F.array_append(profile["counts"], n_other_words)
        return F.array(
            jensen_shannon_distance(counts, n_words, profile["word_shares"]),
            jensen_shannon_distance(
                F.col("class_counts"), n_chars, profile["class_shares"]
            ),
        )

    candidates = F.filter(
        profiles_col, lambda profile: ~has_profile | (profile["lang"] == lang)
    )
    nearest = temp_cols.once(
        F.array_min(
            F.transform(F.transform(candidates, with_counts), compute_distances)
        )
    )
    return F.when(use_word_distance, nearest[0]), nearest[1]


def evaluate_quality(
    metrics_df: DataFrame,
    profiles: Sequence[LanguageProfile],
    char_threshold: DistanceThreshold = CHARACTER_THRESHOLD,
    word_threshold: DistanceThreshold = WORD_THRESHOLD,
) -> DataFrame:
    """Add or overwrite ``kept``, ``char_distance`` and ``word_distance`` in the text metrics.

    A text is kept if it passes the base rules and its fractions of the two thresholds sum to at
    most one. A distance is null, and never causes a rejection, if the text is below the threshold's
    ``min_count`` or there are no profiles. A null ``lang`` with no profile uses the nearest one by
    word distance, with ties broken by character distance. A non-null language with no profile has
    no word distance, and uses the nearest profile by character distance.
    """
    temp_cols = _IntermediateColumns(metrics_df)
    n_words = F.col("n_words")
    n_chars = _count_chars()
    raw_word_distance, raw_char_distance = _compute_profile_distances(
        temp_cols, profiles
    )
    word_distance = F.when(n_words >= word_threshold.min_count, raw_word_distance)
    char_distance = F.when(n_chars >= char_threshold.min_count, raw_char_distance)
    word_bins = max((len(profile.words) for profile in profiles), default=0)
    char_fraction = char_threshold.share_used(
        char_distance, n_chars, len(CHARACTER_CLASSES)
    )
    word_fraction = word_threshold.share_used(word_distance, n_words, word_bins)
    is_kept = ~F.col("base_failed") & (char_fraction + word_fraction <= 1)
    result_cols = {
        "kept": is_kept,
        "char_distance": char_distance,
        "word_distance": word_distance,
    }
    return temp_cols.rows.withColumns(result_cols).drop(
        "class_counts", "spaced_words", *temp_cols.names
    )


def evaluate_corpus_quality(docs: DataFrame) -> DataFrame:
    """Compute text metrics and evaluate them against profiles fitted on the same corpus."""
    metrics_df = materialize(compute_text_metrics(docs))
    return evaluate_quality(metrics_df, fit_language_profiles(metrics_df))


def filter_by_quality(docs: DataFrame) -> DataFrame:
    """Return the rows that pass ``evaluate_corpus_quality``, unchanged and including duplicates."""
    key = digest(F.struct("text", "lang")).alias("key")
    rejected_keys = (
        evaluate_corpus_quality(docs.select(key, "text", "lang"))
        .filter("NOT kept")
        .select("key")
    )
    rows = docs.select(key, F.struct("*").alias("row"))
    return join_lookups(
        rows, Lookup.build(rejected_keys.distinct(), "key"), how="left_anti"
    ).select("row.*")
