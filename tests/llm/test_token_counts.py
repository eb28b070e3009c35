"""Tests that statistics from the token length histogram match per-document counts."""

import math

from ledgerloom.llm import jobs
from ledgerloom.llm.token_counts import (
    count_tokens,
    build_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_kept,
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_extra_columns,
)
from tests.support import values


def brute_force(lengths: list[int]) -> list[tuple]:
    rows = []
    for limit in sorted(set(lengths)):
        over_limit = [length for length in lengths if length > limit]
        cumulative_fraction = (len(lengths) - len(over_limit)) / len(lengths)
        retained_tokens = sum(min(length, limit) for length in lengths)
        rows.append(
            (
                limit,
                lengths.count(limit),
                len(over_limit),
                sum(over_limit),
                cumulative_fraction,
                retained_tokens,
                len(lengths),
                sum(lengths),
            )
        )
    return rows


def test_sample_corpus_matches_reference_tokenizer_at_every_limit(
    spark, corpus_dir, corpus, tokenizer
):
    lengths = sorted(len(tokenizer.encode_ordinary(row["text"])) for row in corpus)
    histogram = jobs.token_length_histogram(spark, corpus_dir)
    assert values(histogram) == brute_force(lengths)

    limits = sorted({0, 1, 512, 2048, lengths[500], lengths[-1], 10**9})
    expected_totals = [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert values(compute_truncation_totals(histogram, limits)) == expected_totals
    percents = [0, 7, 50, 99, 100]
    expected_quantiles = [
        (percent / 100, lengths[max(math.ceil(percent * len(lengths) / 100), 1) - 1])
        for percent in percents
    ]
    assert (
        values(
            compute_length_quantiles(histogram, [percent / 100 for percent in percents])
        )
        == expected_quantiles
    )


def test_counts_edge_case_long_and_duplicate_rows(spark, vocabulary, tokenizer):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000), "ab" * 40_000]),
        (None, "no id"),
        (4, "one"),
    ]
    counts_df = count_tokens(
        with_extra_columns(
            make_documents_with_ids(spark, *rows), "n_tokens", "n_documents", "block"
        ),
        vocabulary,
    )
    assert_extra_columns_kept(counts_df, "n_documents", "block")
    assert values(build_length_histogram(counts_df)) == brute_force(
        [len(tokenizer.encode_ordinary(t or "")) for _, t in rows]
    )


def test_empty_input_returns_empty_histogram(spark, vocabulary):
    histogram = build_length_histogram(count_tokens(make_documents(spark), vocabulary))
    assert (
        values(histogram)
        == values(compute_truncation_totals(histogram, [8]))
        == values(compute_length_quantiles(histogram, [0.5]))
        == []
    )
