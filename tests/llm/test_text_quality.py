"""Tests that quality metrics match a reference implementation and the quality filter separates prose from junk."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import jobs
from ledgerloom.llm.text_quality import (
    LanguageProfile,
    fit_language_profiles,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_kept,
    make_documents,
    make_documents_with_ids,
    generate_text,
    split_words,
    with_extra_columns,
)
from tests.support import make_df, get_executed_plan, read_rows, values

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            pos
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for pos in range(start, start + 8)
        }
    )
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def jensen_shannon(p_dist: list[float], q_dist: list[float]) -> float:
    def entropy(probs) -> float:
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    return math.sqrt(
        entropy((p + q) / 2 for p, q in zip(p_dist, q_dist))
        - (entropy(p_dist) + entropy(q_dist)) / 2
    )


def test_keeps_prose_and_drops_junk_in_sample_corpus(spark, corpus_dir, corpus):
    quality_df = jobs.quality_verdicts(spark, corpus_dir)
    assert "Python" not in get_executed_plan(
        quality_df
    ) and "Exchange" not in get_executed_plan(quality_df)
    actual = {row["doc_id"]: row for row in quality_df.collect()}
    assert [
        tuple(actual[row["doc_id"]][name] for name in BASE_COLUMNS) for row in corpus
    ] == [reference_counts(r["text"]) for r in corpus]
    assert not any(row["kept"] and row["base_failed"] for row in actual.values())

    labels = [
        row
        for row in read_rows(corpus_dir, "labels")
        if not actual[row["doc_id"]]["base_failed"]
    ]
    assert (
        np.mean([actual[row["doc_id"]]["kept"] for row in labels if row["quality"]])
        >= 0.99
    )
    assert (
        np.mean([actual[row["doc_id"]]["kept"] for row in labels if not row["quality"]])
        <= 0.2
    )


def test_counts_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    ngram = "a b c d e f g h"
    repeats = [
        ngram,
        f"{ngram} x {ngram}",
        "w " * 8,
        "w " * 9,
        "ab c d e f g h i a bc d e f g h i",
        "x\n x\nx\n \n \nx\r",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repeats,
        "<#> *$%&|",
        f"{ngram} i {generate_text(1, 42)} {ngram} i",
        (generate_text(2, 60_000) + "\n") * 3,
    ]
    actual = values(
        evaluate_quality(make_documents(spark, *texts), []),
        "doc_id",
        *BASE_COLUMNS,
        "kept",
    )
    assert [row[1:-1] for row in actual] == [reference_counts(text) for text in texts]
    assert all(kept != failed for *_, failed, kept in actual)


def test_distances_use_nearest_language_profile(spark):
    near = LanguageProfile("near", [0.2, 0.7, 0.1, 0, 0, 0, 0], {"aa": 0.3, "zz": 0.1})
    far = LanguageProfile("far", [0, 0, 0, 0, 0, 1, 0], {"B.": 0.9})
    row = evaluate_quality(make_documents(spark, "aa aa B.\n7#"), [far, near]).first()
    assert row["class_distance"] == pytest.approx(
        jensen_shannon([n / 11 for n in (2, 4, 1, 1, 1, 1, 1)], near.class_shares)
    )
    assert row["word_distance"] == pytest.approx(
        jensen_shannon([0.5, 0, 0.5], [0.3, 0.1, 0.6])
    )


def test_length_thresholds_null_languages_duplicate_rows_and_column_collisions(spark):
    texts = [
        *(generate_text(seed, 200) for seed in range(30)),
        None,
        "",
        " " * 200,
        "JUNK! " * 50_000,
    ]
    profiles = fit_language_profiles(
        make_documents(spark, *texts).withColumn("lang", F.lit(None).cast("string"))
    )
    rare_words = [word for word in generate_text(50, 2000).split() if len(word) > 4]
    short_text = " ".join(rare_words[:30])
    long_text = " ".join(rare_words)
    rows = [
        (None, generate_text(40, 300)),
        (1, short_text),
        (1, short_text),
        (2, long_text),
        (3, generate_text(41, 40).upper()),
        (4, None),
    ]
    quality_df = evaluate_quality(
        with_extra_columns(
            make_documents_with_ids(spark, *rows), "kept", "n_words", "fields", "words"
        ),
        profiles,
    )
    assert values(quality_df, "doc_id", "kept") == [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
        (3, False),
        (4, False),
    ]
    assert_extra_columns_kept(quality_df, "fields", "words")


@pytest.mark.parametrize("unspaced_texts", [0, 20])
def test_rejects_text_without_common_words_at_fifty_words_or_more(
    spark, unspaced_texts
):
    # Two synthetic languages: one with 300 equally frequent words, and one with spaces only between sentences.
    rng = random.Random(0)
    vocabulary = list(
        dict.fromkeys(word for word in generate_text(1, 5000).split() if len(word) > 4)
    )
    common_words = vocabulary[:300]
    rare_words = vocabulary[300:]

    def make_spaced_text(count: int) -> str:
        return " ".join(rng.choices(common_words, k=count))

    def make_unspaced_text() -> str:
        return " ".join(
            "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(80))
            for _ in range(60)
        )

    rows = [("spaced", make_spaced_text(300)) for _ in range(60)] + [
        ("unspaced", make_unspaced_text()) for _ in range(unspaced_texts)
    ]
    profiles = fit_language_profiles(make_df(spark, "lang string, text string", *rows))
    texts = [
        *(" ".join(rare_words[:count]) for count in (49, 50, 1000)),
        make_spaced_text(50),
        make_spaced_text(1000),
        make_unspaced_text(),
    ]
    actual = values(
        evaluate_quality(make_documents(spark, *texts), profiles), "doc_id", "kept"
    )
    assert [kept for _, kept in actual] == [
        True,
        False,
        False,
        True,
        True,
        unspaced_texts > 0,
    ]


def test_empty_input_returns_no_profiles_or_rows(spark):
    docs = make_df(spark, "doc_id long, text string, lang string")
    assert (
        fit_language_profiles(docs) == [] and evaluate_quality(docs, []).collect() == []
    )
