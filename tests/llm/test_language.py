"""Test that language identification is accurate and calibrated on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import jobs, language
from ledgerloom.llm.examples import sample_training_examples
from ledgerloom.llm.language import (
    FtrlOptimizer,
    count_grams,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    assert_extra_columns_kept,
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_extra_columns,
)
from tests.support import make_df, values

SCHEMA = "doc_id long, text string, lang string"
GREEK = str.maketrans("abeiklmnorstuvz", "αβεικλμνορστυφζ")


@pytest.fixture(scope="module")
def two_scripts(spark):
    rows = [
        (
            (i, generate_text(i, 30), "latin")
            if i % 2
            else (i, generate_text(i, 30).translate(GREEK), "greek")
        )
        for i in range(60)
    ]
    return make_df(
        spark,
        SCHEMA,
        *rows,
        *rows[:5],
        (None, "x", "latin"),
        (70, None, "none"),
        (71, "42", "none"),
        (72, "x", None),
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, corpus_dir, corpus):
    labels = {row["doc_id"]: row["lang"] for row in corpus}
    predictions = jobs.predicted_languages(spark, corpus_dir).collect()
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in predictions
    )
    correct, scores = zip(
        *(
            (row["lang_pred"] == labels[row["doc_id"]], row["score"])
            for row in predictions
            if row["held_out"]
        )
    )
    assert np.mean(correct) >= 0.97 and np.mean(scores) == pytest.approx(
        np.mean(correct), abs=0.03
    )


def test_handles_edge_case_rows_and_column_collisions(spark, two_scripts):
    model = fit_language_model(
        with_extra_columns(two_scripts, "label", "document", "bytes", "count")
    )
    assert model.languages == ["greek", "latin"]
    mostly_greek = (
        generate_text(1, 200) + " " + generate_text(2, 200_000).translate(GREEK)
    )
    rows = [
        (None, "bake"),
        (1, None),
        (2, ""),
        (3, "12 😀 ?"),
        (4, "ΒΑΚΕ"),
        (4, "ΒΑΚΕ"),
        (5, mostly_greek),
    ]
    result = identify_languages(
        with_extra_columns(
            make_documents_with_ids(spark, *rows), "score", "fields", "lang"
        ),
        model,
    )
    assert [lang for _, lang in values(result, "doc_id", "lang_pred")] == [
        "latin",
        *["und"] * 3,
        *["greek"] * 3,
    ]
    assert all(
        (score == 0) if lang == "und" else 0.5 < score <= 1
        for lang, score in values(result, "lang_pred", "score")
    )
    assert_extra_columns_kept(result, "fields", "lang")


def test_l1_penalty_induces_sparsity_and_ties_break_alphabetically(two_scripts):
    dense, sparse, empty = (
        fit_language_model(two_scripts, learner=FtrlOptimizer(l1=penalty))
        for penalty in (0.0, 0.1, 1e6)
    )
    assert (
        len(dense.weights) > 2 * len(sparse.weights)
        and sparse.predict(generate_text(99, 30))[0] == "latin"
    )
    assert empty.predict("anything") == ("greek", 0.5)


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(make_df(spark, SCHEMA))
    assert model.predict("some words") == ("und", 0.0)
    assert identify_languages(make_documents(spark), model).collect() == []


def test_ngram_counts_are_independent_of_window_size(monkeypatch):
    expected = count_grams(generate_text(3, 500))
    monkeypatch.setattr(language, "WINDOW", 97)
    assert all(map(np.array_equal, expected, count_grams(generate_text(3, 500))))


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = make_documents(spark, *(f"{number:010}" for number in range(2000)))
    labels = docs.select("doc_id", (F.col("doc_id") < 100).alias("label"))
    sample = values(sample_training_examples(docs, labels, str, "string", 100, 10**6))
    assert len(sample) == 100 and 35 <= sum(label for _, label, _ in sample) <= 65
    assert sample == values(
        sample_training_examples(
            docs.union(docs).repartition(7), labels, str, "string", 100, 10**6
        )
    )
    assert sample_training_examples(docs, labels, str, "string", 100, 255).count() == 25
