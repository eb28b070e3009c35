"""Test that source targets match iterative redistribution of the excess and that the sampled mix approximates them."""

from collections import Counter

import pytest

from ledgerloom.llm import jobs
from ledgerloom.llm.mixing import (
    count_copies,
    assign_round_robin_weights,
    mix_sources,
    compute_sampling_rates,
    compute_source_sizes,
)
from tests.llm.corpus import assert_extra_columns_kept, split_words, with_extra_columns
from tests.support import make_df, get_executed_plan, values

SCHEMA = "doc_id long, text string, source string"


def redistribute_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in allocations
            if allocations[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def compute_rates(docs):
    return compute_sampling_rates(
        assign_round_robin_weights(compute_source_sizes(docs), (1, 2, 3))
    )


def test_sample_corpus_targets_match_reference_without_python_udfs(
    spark, corpus_dir, corpus
):
    sizes = Counter()
    for row in corpus:
        sizes[row["source"]] += len(split_words(row["text"]))
    targets = redistribute_targets(sizes)
    mix_df = jobs.source_mix(spark, corpus_dir)
    rows_by_id = {row["doc_id"]: row for row in mix_df.collect()}
    assert len(rows_by_id) == len(corpus) and "Python" not in get_executed_plan(mix_df)
    for row in corpus:
        _, size, source_size, target, sampled_size = rows_by_id[row["doc_id"]]
        assert (size, source_size) == (
            len(split_words(row["text"])),
            sizes[row["source"]],
        )
        assert target == pytest.approx(targets[row["source"]])
        assert sampled_size - target // source_size * size in (0, size)


def test_capped_sources_redistribute_excess_and_mix_approximates_targets(spark):
    counts = {
        "hot": 20_000,
        "B": 2500,
        "a": 10,
        "é": 1500,
        "￿": 3000,
        "😀": 4000,
        None: 300,
    }
    rows = [(i, "two words", s) for i, s in enumerate(Counter(counts).elements())] + [
        (-1, None, "wordless")
    ]
    docs = make_df(spark, SCHEMA, *rows)
    targets = redistribute_targets(
        Counter({s: 2 * n for s, n in counts.items()} | {"wordless": 0})
    )
    rates = compute_rates(docs)
    assert dict(values(rates, "source", "target")) == pytest.approx(targets)

    mixed = values(mix_sources(docs, rates), "doc_id", "source")
    sampled_counts = Counter(source for _, source in mixed)
    copies = Counter(doc_id for doc_id, _ in mixed)
    assert all(
        2 * sampled_counts[source] == pytest.approx(target, rel=0.04)
        for source, target in targets.items()
    )
    assert max(copies.values()) == 3
    assert (
        +Counter(
            dict(values(count_copies(docs.repartition(5), rates), "doc_id", "copies"))
        )
        == copies
    )
    assert values(mix_sources(docs, rates, seed=1), "doc_id", "source") != mixed


def test_excludes_sources_with_zero_or_missing_weight(spark):
    sources = make_df(
        spark,
        "source string, source_size long, weight int",
        ("a", 10, 1),
        ("b", 5, 0),
        ("c", 5, None),
    )
    docs = make_df(
        spark, SCHEMA, (1, "x", "a"), (2, "x", "b"), (3, "x", "c"), (4, "x", "unlisted")
    )
    assert values(mix_sources(docs, compute_sampling_rates(sources)), "doc_id") == [
        1,
        1,
    ]


def test_handles_null_ids_duplicate_rows_long_texts_and_column_collisions(spark):
    rows = [(None, "w " * 100_000, None), (1, "", None), (1, "", None), (2, None, None)]
    docs = with_extra_columns(
        make_df(spark, SCHEMA, *rows),
        "rate",
        "rates",
        "copy",
        "weight",
        "_other_source",
        "size",
    )
    rates = compute_rates(docs)
    mixed_df = mix_sources(docs, rates)
    assert (
        mixed_df.columns == docs.columns
        and values(mixed_df, "doc_id", "text", "source") == rows
    )
    assert_extra_columns_kept(
        mixed_df, "rate", "rates", "copy", "weight", "_other_source", "size"
    )
    assert values(count_copies(docs, rates), "size", "copies") == [(0, 1)] * 3 + [
        (100_000, 1)
    ]


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, SCHEMA)
    assert mix_sources(docs, compute_rates(docs)).collect() == []
