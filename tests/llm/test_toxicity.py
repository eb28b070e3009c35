"""Tests that the factorization machine detects unseen toxic documents and learns pairwise term interactions."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from ledgerloom.llm import jobs
from ledgerloom.llm.toxicity import (
    STEM_LENGTHS,
    AdaGradOptimizer,
    count_terms,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_kept,
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_extra_columns,
)
from tests.support import make_df, read_rows, values

LABELS_SCHEMA = "doc_id long, toxic int"


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    # Some junk in the sample is labelled toxic but contains no insult, so recall is measured on prose only.
    ground_truth = {
        row["doc_id"]: row["toxic"]
        for row in read_rows(data_dir, "labels")
        if row["quality"] or not row["toxic"]
    }
    actual = jobs.toxicity_scores(spark, data_dir).collect()
    assert len(actual) == len(read_rows(data_dir, "documents"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in actual
    )
    held_out_results = [
        (ground_truth[row["doc_id"]], row["predicted"])
        for row in actual
        if row["held_out"] and row["doc_id"] in ground_truth
    ]
    assert (
        np.mean([predicted for toxic, predicted in held_out_results if toxic]) >= 0.93
    )
    assert (
        np.mean([predicted for toxic, predicted in held_out_results if not toxic])
        <= 0.01
    )


def test_held_out_labels_have_no_effect(spark, corpus_dir, corpus, tmp_path):
    labels = read_rows(corpus_dir, "labels")
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(corpus[::-1]), tmp_path / "documents.parquet")
    assert values(jobs.toxicity_scores(spark, str(tmp_path))) == values(
        jobs.toxicity_scores(spark, corpus_dir)
    )


def test_hashed_term_counts_include_words_and_stems():
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "ab ba abcd ABCDE abcdx",
        generate_text(1, 5000),
    ]:
        words = regex.findall(r"\w+", text.lower())
        stems = [
            (word[:stem_length],)
            for word in words
            for stem_length in STEM_LENGTHS
            if len(word) > stem_length
        ]
        assert sorted(count_terms(text)[1]) == sorted(Counter(words + stems).values())


def test_pairwise_interactions_outperform_linear_model():
    # Synthetic insults, each toxic only when paired with one of two fictional groups.
    rng, texts, labels = random.Random(0), [], []
    for seed in range(2000):
        word = rng.choice(["twiggy", "stumpy"])
        group = rng.choice(["elves", "dwarves"])
        texts.append(f"{generate_text(seed, 12)} {word} {group}")
        labels.append((word, group) in {("twiggy", "elves"), ("stumpy", "dwarves")})

    def evaluate_accuracy(optimizer: AdaGradOptimizer) -> float:
        model = optimizer.fit(
            [count_terms(text) for text in texts[:1600]], labels[:1600]
        )
        return np.mean(
            [
                (model.score(text) >= 0.5) == label
                for text, label in zip(texts[1600:], labels[1600:])
            ]
        )

    assert (
        evaluate_accuracy(AdaGradOptimizer()) > 0.95
        and evaluate_accuracy(AdaGradOptimizer(rank=0)) < 0.8
    )


def test_learns_rare_toxic_term_among_many_more_frequent_terms():
    # Synthetic examples: 300,000 hashes each occur in three clean texts, and the made-up insult "grubworm" in two toxic ones.
    common_terms = (np.arange(300_000, dtype=np.int32), np.ones(300_000, np.int32))
    clean_examples = [common_terms] * 3 + [
        count_terms(generate_text(seed, 5)) for seed in range(20)
    ]
    model = AdaGradOptimizer().fit(
        [*clean_examples, *[count_terms("grubworm")] * 2],
        [False] * len(clean_examples) + [True] * 2,
    )
    assert np.isin(count_terms("grubworm")[0], model.terms).all()
    assert model.score("grubworm") >= 0.5 > model.score("unheard")


def test_handles_edge_case_rows_and_column_collisions(spark):
    # "grubworm" is a made-up insult.
    rows = [(i, generate_text(i, 60) + " grubworm" * (i % 5 == 0)) for i in range(400)]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        *((i, int(i % 5 == 0)) for i in range(400)),
        (None, 1),
        (1, None),
        (0, 0),
        (900, 1),
    )
    model = fit_toxicity_model(
        with_extra_columns(
            make_documents_with_ids(spark, *rows, rows[0], (None, "x"), (900, None)),
            "label",
        ),
        labels,
    )

    toxic_suffix_text = generate_text(7, 100_000) + " Grubworm!" * 20
    edge_case_rows = [
        (None, "GRUBWORMS"),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, generate_text(999, 100_000)),
        (5, toxic_suffix_text),
        (5, toxic_suffix_text),
    ]
    docs = with_extra_columns(
        make_documents_with_ids(spark, *edge_case_rows), "score", "toxic"
    )
    scores = values(score_toxicity(docs, model), "doc_id", "score")
    assert [round(score) for _, score in scores] == [1, 0, 0, 0, 0, 1, 1] and scores[
        1:4
    ] == [(1, 0), (2, 0), (3, 0)]
    assert values(drop_toxic(docs, model), "doc_id") == [1, 2, 3, 4]
    assert_extra_columns_kept(drop_toxic(docs, model), "score", "toxic")


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity_model(make_documents(spark), make_df(spark, LABELS_SCHEMA))
    assert model.score("any words") == pytest.approx(1 / 3)
    assert score_toxicity(make_documents(spark), model).collect() == []
