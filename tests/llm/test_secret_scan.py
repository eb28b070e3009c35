"""Test that pattern detection matches a reference regex search and randomness tests distinguish keys from identifiers.

All credentials in this file are fake.
"""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import jobs
from ledgerloom.llm.randomness import ENCODINGS, deviation_score
from ledgerloom.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_kept,
    make_documents,
    make_documents_with_ids,
    sha256,
    with_extra_columns,
)
from tests.support import get_executed_plan, values

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_search(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(docs) -> list[list[tuple]]:
    return [
        [tuple(span) for span in spans]
        for _, spans in values(find_secrets(docs), "doc_id", "secrets")
    ]


def keys(alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_sample_corpus_matches_reference_search(spark, corpus_dir, corpus):
    expected = []
    for row in corpus:
        spans = reference_search(row["text"])
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == rule[0] for span in spans) for rule in SECRET_PATTERNS]
        expected.append(
            (row["doc_id"], *counts, sha256(formatted_spans), formatted_spans)
        )
    result = jobs.secret_findings(spark, corpus_dir)
    assert "Python" not in get_executed_plan(
        result
    ) and "Exchange" not in get_executed_plan(result)
    assert any(formatted_spans for *_, formatted_spans in expected) and values(
        result
    ) == sorted(expected)


def test_detects_known_patterns_in_edge_case_overlapping_and_long_texts(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        ": ",
        "=",
        '"',
        " ",
        "😀",
        "AKIA",
        "0123456789",
        "abcdef12",
        "ABCD",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        f"é😀 {'a' * 24} {'b' * 23}",
        f"{'0f' * 12} " * 20_000,
        "c" * 500_000,
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    pattern_spans = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(make_documents(spark, *texts))
    ]
    assert pattern_spans == [reference_search(text) for text in texts]


def test_detects_random_keys_of_every_encoding_once(spark):
    tokens = [
        key
        for char_classes in ENCODINGS.values()
        for key in keys("".join(char_classes), 40, 50)
    ]
    spans_per_doc = collect_secret_spans(
        make_documents(spark, *(f"é key {token}." for token in tokens))
    )
    assert (
        np.mean([[span[1:] for span in spans] == [(6, 46)] for spans in spans_per_doc])
        >= 0.97
    )


@pytest.mark.parametrize(
    ("before", "sign", "after"),
    [
        ("é example.com/api-v1/", "", ""),
        ("/srv/my_app/", "-", "/report-2"),
        ("example.com/v1/key_", "+", "-old"),
    ],
)
def test_detects_keys_in_urls_and_paths(spark, before, sign, after):
    tokens = [
        key[:20] + sign + key[20:]
        for key in keys(string.ascii_letters + string.digits, 40, 100)
    ]
    spans_per_doc = collect_secret_spans(
        make_documents(spark, *(before + token + after for token in tokens))
    )
    assert (
        np.mean(
            [
                spans == [("random", len(before), len(before + tokens[0]))]
                for spans in spans_per_doc
            ]
        )
        >= 0.97
    )


def test_random_key_scores_are_standardised(spark):
    # Two of the four scores are one-sided (only positive values count), so the expected sum of squares is 3.
    scores_df = make_documents(
        spark, *keys(string.ascii_letters + string.digits, 200, 1000)
    ).select(deviation_score(F.col("text")))
    assert np.mean(np.square(values(scores_df))) == pytest.approx(3, abs=0.3)


def test_names_sequences_and_identifiers_are_not_flagged(spark):
    texts = [
        "AbstractSingletonProxyFactoryBean",
        "Donaudampfschifffahrtsgesellschaft",
        "introduction2economics101",
        "https://example.org/2024/03/quarterly-report-for-shareholders",
        "MAXIMUM_NUMBER_OF_RETRIES_2",
        "123e4567-e89b-12d3-a456-426614174000",
        string.ascii_letters + string.digits,
        "Ab3" * 200_000,
        "31415926535897932384626 a+b-c_d/E1a+b-c_d/E1",
    ]
    assert collect_secret_spans(make_documents(spark, *texts)) == [[]] * len(texts)


def test_only_long_keys_are_flagged_among_many_identifiers(spark):
    alphabet = string.ascii_letters + string.digits
    identifiers = " AbstractSingletonProxyFactoryBean" * 200
    cases = [(16, ""), (16, identifiers), (64, identifiers)]
    spans_per_doc = collect_secret_spans(
        make_documents(
            spark,
            *(
                key + suffix
                for length, suffix in cases
                for key in keys(alphabet, length, 40)
            ),
        )
    )
    isolated_key_hits, short_key_hits, long_key_hits = (
        sum(map(len, spans_per_doc[start : start + 40])) for start in (0, 40, 80)
    )
    assert short_key_hits < 5 and isolated_key_hits > 20 and 38 <= long_key_hits <= 40


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = with_extra_columns(
        make_documents_with_ids(
            spark, (None, None), (1, "secret=sesame"), (1, "secret=sesame")
        ),
        "secrets",
        "end",
    )
    assert collect_secret_spans(docs) == [[], [("assign", 0, 13)], [("assign", 0, 13)]]
    assert_extra_columns_kept(find_secrets(docs), "end")
    assert collect_secret_spans(make_documents(spark)) == []
