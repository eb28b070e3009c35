"""Text quality filtering based on repetition counts and histogram distances to per-language profiles.

Everything here runs in the JVM. Fitting the profiles aggregates over the corpus; evaluation needs no shuffle.
"""

import math
import zlib
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.columns import (
    ASCII_WHITESPACE,
    index_range,
    large_literal,
    let,
    total,
    text_or_empty,
    expand_struct,
    split_words,
)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Two classes are implicit: spaces come first, and characters matching none of these patterns come last.
CHARACTER_CLASSES = {
    "small and caseless letters": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "capitals": r"[\p{Lu}\p{Lt}]+",
    "punctuation of prose": r"""[.,;:!?¡¿…、。，'"()\p{Pd}\p{Pi}\p{Pf}]+""",
    "other white space": r"[\s\p{Z}]+",
    "digits": r"\p{N}+",
}
# Texts with fewer characters are too noisy to use for fitting a profile.
MIN_REFERENCE_LENGTH = 100
# Minimum relative frequency and occurrence count for a word to be considered common in its language.
MIN_COMMON_SHARE = 1e-5
MIN_COMMON_COUNT = 3
# Common words are grouped into a fixed number of bins so that sampling noise is comparable across languages.
WORD_BINS = 12


class LanguageProfile(NamedTuple):
    """Reference frequencies of the character classes and common words of one language."""

    lang: str | None
    class_shares: Sequence[float]
    word_shares: Mapping[str, float]


class DistanceThreshold(NamedTuple):
    """Maximum allowed distance between a histogram and the nearest language profile.

    Texts shorter than ``min_words`` are exempt. Sampling noise adds a divergence inversely proportional to the word
    count, so other texts are allowed a divergence of up to ``distance**2 + noise / n_words``.
    """

    distance: float
    noise: float
    min_words: int

    def exceeded_by(self, distance: Column, n_words: Column) -> Column:
        """Return whether ``distance`` exceeds the threshold, or false if it is null."""
        exceeded = (distance * distance - self.distance**2) * n_words > self.noise
        return F.coalesce((n_words >= self.min_words) & exceeded, F.lit(False))


def fit_language_profiles(
    docs: DataFrame,
    coverage: float = 0.5,
    min_documents: int = 10,
    max_languages: int = 1000,
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` with at least ``min_documents`` sufficiently long texts, using all of them.

    Class shares are medians and word shares are means, both over documents, which limits the influence of junk and
    very long texts. Rows with a null language get a profile only if no other language does. Duplicate rows are all
    counted. Exceeding ``max_languages`` raises an error, which bounds the data collected to the driver.

    Words are selected in descending frequency until their cumulative share reaches ``coverage``. Languages whose
    words rarely repeat, such as those written without spaces, may not reach that coverage.
    """
    texts = docs.filter(F.length("text") >= MIN_REFERENCE_LENGTH).select("lang", "text")
    shares = texts.select("lang", _char_class_shares(F.col("text")).alias("shares"))
    # Rounding bounds the aggregation state of the exact median.
    medians = F.array(
        *(
            F.median(F.round(F.col("shares")[i], 3))
            for i in range(len(CHARACTER_CLASSES) + 2)
        )
    )
    by_language = shares.groupBy("lang").agg(F.count("*").alias("texts"), medians)
    languages = (
        by_language.filter(F.col("texts") >= min_documents)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"The column lang has more than {max_languages} frequent values."
        )

    tokenized = texts.select("lang", split_words(F.col("text")).alias("words"))
    weighted = tokenized.select(
        "lang", F.try_divide(F.lit(1.0), F.size("words")).alias("vote"), "words"
    )
    by_word = weighted.select(
        "lang", "vote", F.explode_outer("words").alias("word")
    ).groupBy("lang", "word")
    word_stats = by_word.agg(
        F.round(F.sum("vote"), 6).alias("votes"), F.count("word").alias("seen")
    )
    doc_counts = large_literal(
        [{"lang": lang, "texts": count} for lang, count, _ in languages],
        "array<struct<lang: string, texts: long>>",
    )
    doc_count = F.get(
        F.filter(
            doc_counts, lambda language: language["lang"].eqNullSafe(F.col("lang"))
        ),
        0,
    )["texts"]
    frequent_words = word_stats.filter(F.col("seen") >= MIN_COMMON_COUNT).withColumn(
        "share", F.col("votes") / doc_count
    )
    preceding_share = F.sum("share").over(
        Window.partitionBy("lang").orderBy(F.desc("share"), "word")
    ) - F.col("share")
    ranked = frequent_words.filter(F.col("share") >= MIN_COMMON_SHARE).withColumn(
        "covered", preceding_share
    )
    common_words = (
        ranked.filter(F.col("covered") < coverage)
        .select("lang", "word", "share")
        .collect()
    )

    profiles = [
        LanguageProfile(
            lang,
            [median / (sum(class_medians) or 1) for median in class_medians],
            dict(
                sorted(
                    (row["word"], row["share"])
                    for row in common_words
                    if row["lang"] == lang
                )
            ),
        )
        for lang, _, class_medians in languages
    ]
    return [profile for profile in profiles if profile.lang is not None] or profiles


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    class_threshold: DistanceThreshold = DistanceThreshold(
        distance=0.15, noise=3.5, min_words=MIN_WORDS
    ),
    word_threshold: DistanceThreshold = DistanceThreshold(
        distance=0.27, noise=4.0, min_words=50
    ),
) -> DataFrame:
    """Add or replace the ``kept`` flag and the following quality metrics, computed over each full text.

    - ``n_words``, ``word_chars`` (code points in those words) and ``n_symbols``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any 8-gram that occurs more than once.
    - ``base_failed``: fewer than 20 words, or more than 30% of them repeated.
    - ``class_distance`` and ``word_distance``: Jensen-Shannon distances, from 0 to 1, to the nearest profile.

    A text is kept unless it fails the base rules or a distance exceeds its threshold. Only ``text`` is read, so a null
    or wrong language has no effect and duplicate rows get the same result. A null or empty text has zero counts and
    null distances, and is not kept. Without profiles, the distances are null and only the base rules apply.

    A profile with too few common words to reject a text containing none of them would accept any text. Its word
    distance is therefore used only if it is the nearest by character class, or within ``class_threshold.distance``.
    """
    text = text_or_empty()
    discriminative_flags = large_literal(
        [_is_discriminative(profile, word_threshold) for profile in profiles],
        "array<boolean>",
    )

    def compute_metrics(words: Column, class_distances: Column) -> Column:
        cutoff = F.greatest(
            F.array_min(class_distances), F.lit(class_threshold.distance)
        )
        eligible = F.zip_with(
            discriminative_flags,
            class_distances,
            lambda discriminative, distance: discriminative | (distance <= cutoff),
        )
        lines = F.filter(
            F.split(text, "\n"),
            lambda line: F.btrim(line, F.lit(ASCII_WHITESPACE)) != "",
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines,
                lambda non_blank: F.size(non_blank)
                - F.size(F.array_distinct(non_blank)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            F.when(F.size(words) > 0, F.array_min(class_distances)).alias(
                "class_distance"
            ),
            F.when(F.size(words) > 0, _word_distance(words, profiles, eligible)).alias(
                "word_distance"
            ),
        )

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    class_failed = class_threshold.exceeded_by(F.col("class_distance"), n_words)
    word_failed = word_threshold.exceeded_by(F.col("word_distance"), n_words)
    flags = {
        "base_failed": base_failed,
        "kept": ~(base_failed | class_failed | word_failed),
    }
    metrics = let(
        _char_class_distances(text, profiles),
        lambda distances: let(
            split_words(text), lambda words: compute_metrics(words, distances)
        ),
    )
    return expand_struct(docs, metrics).withColumns(flags)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. N-grams are compared by 64-bit hash within a single text."""
    starts = index_range(F.size(words) - (REPEAT_WINDOW - 1))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        return total(
            F.transform(
                duplicate_starts,
                lambda start, i: F.least(
                    F.get(duplicate_starts, i + 1) - start, F.lit(REPEAT_WINDOW)
                ),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
            )
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    return let(
        F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start + 1, REPEAT_WINDOW))
        ),
        count_from_hashes,
    )


def _char_class_shares(text: Column) -> Column:
    """Return each character class's share of a non-empty text, measured by removing the classes one at a time."""

    def get_remaining_lengths(remaining: Column, patterns: Sequence[str]) -> Column:
        if not patterns:
            return F.array(F.length(remaining), F.lit(0))
        first, *rest = patterns
        return let(
            remaining,
            lambda current: F.concat(
                F.array(F.length(current)),
                get_remaining_lengths(F.regexp_replace(current, first, ""), rest),
            ),
        )

    def to_shares(lengths: Column) -> Column:
        return F.transform(
            index_range(F.size(lengths) - 1),
            lambda i: (lengths[i] - lengths[i + 1]) / lengths[0],
        )

    without_spaces = F.replace(text, F.lit(" "))
    return let(
        F.concat(
            F.array(F.length(text)),
            get_remaining_lengths(without_spaces, list(CHARACTER_CLASSES.values())),
        ),
        to_shares,
    )


def _char_class_distances(text: Column, profiles: Sequence[LanguageProfile]) -> Column:
    """Return the character class distance to each profile, or null for an empty text."""
    profile_shares = large_literal(
        [profile.class_shares for profile in profiles], "array<array<double>>"
    )
    distances = let(
        _char_class_shares(text),
        lambda observed: F.transform(
            profile_shares,
            lambda expected: _jensen_shannon_distance(observed, expected),
        ),
    )
    return F.when(text != "", distances)


def _is_discriminative(profile: LanguageProfile, threshold: DistanceThreshold) -> bool:
    """Return whether a text with none of the profile's common words exceeds ``threshold`` at ``min_words`` words."""
    other_share = max(1 - sum(profile.word_shares.values()), 0)
    overlap = math.log2(1 + other_share) + (
        other_share * math.log2(1 + 1 / other_share) if other_share else 0
    )
    return (
        1 - overlap / 2 - threshold.distance**2
    ) * threshold.min_words > threshold.noise


def _build_word_bins(shares: Mapping[str, float]) -> list[list[str]]:
    """Split the words, most frequent first, into :data:`WORD_BINS` bins of roughly equal share. Some may be empty."""
    remaining = sorted(shares, key=lambda word: (shares[word], word))
    bins = []
    for bins_left in range(WORD_BINS, 1, -1):
        capacity = sum(shares[word] for word in remaining) / bins_left
        bin_words = []
        while remaining and capacity > 0:
            bin_words.append(remaining.pop())
            capacity -= shares[bin_words[-1]]
        bins.append(bin_words)
    return [*bins, remaining]


def _word_distance(
    words: Column, profiles: Sequence[LanguageProfile], eligible: Column
) -> Column:
    """Return the minimum distance to an ``eligible`` profile, over its common-word bins and a catch-all bin.

    The less frequent half of the bins are capped at their expected share, with the excess going to the catch-all bin.
    This avoids penalizing a heavily duplicated text, whose own rare words end up in those bins during fitting.
    """
    # Spark map lookups are linear scans, so hash the words into many small maps.
    buckets = [
        {}
        for _ in range(1 + sum(len(profile.word_shares) for profile in profiles) // 4)
    ]
    histograms = []
    for profile_index, profile in enumerate(profiles):
        bins = dict(
            enumerate(_build_word_bins(profile.word_shares), profile_index * WORD_BINS)
        )
        for bin_id, bin_words in bins.items():
            for word in bin_words:
                buckets[zlib.crc32(word.encode()) % len(buckets)].setdefault(
                    word, []
                ).append(bin_id)
        shares = [
            sum(profile.word_shares[word] for word in bin_words)
            for bin_words in bins.values()
        ]
        max_shares = [
            1 if i < WORD_BINS // 2 else share for i, share in enumerate(shares)
        ]
        histograms.append(
            {
                "bins": list(bins),
                "most": max_shares,
                "shares": [*shares, 1 - sum(shares)],
            }
        )
    profile_histograms = large_literal(
        histograms,
        "array<struct<bins: array<int>, most: array<double>, shares: array<double>>>",
    )
    bin_lookup = large_literal(buckets, "array<map<string, array<int>>>")

    def get_bin_ids(word: Column) -> Column:
        return bin_lookup[(F.crc32(word.cast("binary")) % len(buckets)).cast("int")][
            word
        ]

    def count_by_bin(bin_ids: Column) -> Column:
        def to_count_map(run_ends: Column) -> Column:
            counts = F.transform(
                run_ends,
                lambda end, i: end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1)),
            )
            return F.map_from_arrays(
                F.transform(run_ends, lambda end: bin_ids[end]), counts
            )

        return let(
            F.filter(
                index_range(F.size(bin_ids)),
                lambda i: ~bin_ids[i].eqNullSafe(F.get(bin_ids, i + 1)),
            ),
            to_count_map,
        )

    def compute_min_distance(counts: Column) -> Column:
        def compute_capped_share(bin_id: Column, max_share: Column) -> Column:
            return F.least(
                F.coalesce(counts[bin_id], F.lit(0)) / F.size(words), max_share
            )

        def compute_distance(expected: Column) -> Column:
            observed = F.zip_with(
                expected["bins"], expected["most"], compute_capped_share
            )
            return let(
                observed,
                lambda shares: _jensen_shannon_distance(
                    F.concat(shares, F.array(1 - total(shares))), expected["shares"]
                ),
            )

        return F.array_min(
            F.zip_with(
                profile_histograms,
                eligible,
                lambda expected, is_eligible: F.when(
                    is_eligible, compute_distance(expected)
                ),
            )
        )

    bin_ids = F.flatten(
        F.transform(
            words,
            lambda word: F.coalesce(get_bin_ids(word), F.array().cast("array<int>")),
        )
    )
    return let(let(F.sort_array(bin_ids), count_by_bin), compute_min_distance)


def _jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance between two arrays of shares that each sum to 1, from 0 (identical) to 1 (disjoint)."""

    def compute_overlap(p: Column, q: Column) -> Column:
        return F.when(
            (p > 0) & (q > 0), p * F.log2((p + q) / p) + q * F.log2((p + q) / q)
        ).otherwise(0.0)

    return F.sqrt(
        F.greatest(1 - total(F.zip_with(left, right, compute_overlap)) / 2, F.lit(0.0))
    )
