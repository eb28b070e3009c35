"""Test each pipeline stage on typical, edge-case and empty corpora."""

import re
from collections import Counter

import corpus_pipeline
from ledgerloom.llm import simhash
from ledgerloom.llm.components import label_components
from ledgerloom.workspace import materialize
from tests.llm.corpus import (
    assert_extra_columns_kept,
    generate_text,
    with_extra_columns,
)
from tests.support import make_df, get_executed_plan, values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
NOTICE = "This made-up notice stands at the end of many documents."


def write_folder(data_dir, documents, labels) -> str:
    documents.write.parquet(f"{data_dir}/documents.parquet")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, tokenizer):
    # "grubworm" is a placeholder for a toxic term.
    texts = {
        i: generate_text(i, 80)
        + " grubworm" * (i % 10 == 0)
        + f"\n{NOTICE}" * (i % 7 == 1)
        for i in range(300)
    }
    texts |= {
        300: texts[2],
        301: texts[3].upper(),
        302: None,
        303: "",
        304: generate_text(304, 30_000),
        None: generate_text(305, 80),
    }
    rows = [
        (i, text, None, {0: "a", 1: "b"}.get((i or 0) % 3), None)
        for i, text in [*texts.items(), (4, texts[4])]
    ]
    colliding_columns = (
        "score",
        "n_lines",
        "document",
        "fingerprint",
        "rates",
        "token_ids",
    )
    docs = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, *rows), *colliding_columns
    )
    data_dir = write_folder(
        tmp_path,
        docs,
        make_df(spark, LABELS_SCHEMA, *((i, 1, int(i % 10 == 0)) for i in range(250))),
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    for result in results[1:-1]:
        assert result.dtypes == docs.dtypes
        assert_extra_columns_kept(result, *colliding_columns)
    raw, filtered, trimmed, deduplicated, mixed = (
        values(result, "doc_id", "text") for result in results[:-1]
    )

    assert filtered == [(i, text) for i, text in raw if "grubworm" not in (text or "")]
    assert trimmed == [
        (i, text.removesuffix(f"\n{NOTICE}") if text and i != 295 else text)
        for i, text in filtered
    ]
    assert deduplicated == [
        row for row in dict.fromkeys(trimmed) if row[0] not in (300, 301, 303)
    ]
    assert set(mixed) < set(deduplicated) and 1 < max(Counter(mixed).values()) <= 3
    encoded = [(i, tokenizer.encode_ordinary(text or ""), True) for i, text in mixed]
    assert values(results[-1], "doc_id", "token_ids", "round_trips") == encoded


def test_line_deduplication_updates_character_counts(spark, tmp_path):
    text = f"é😀\n{NOTICE}"
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        *((i, text, None, None, len(text)) for i in range(5)),
        (5, None, None, None, None),
    )
    trimmed_df = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    assert values(trimmed_df, "doc_id", "n_chars") == [
        (0, 2),
        (1, 2),
        (2, 2),
        (3, 2),
        (4, len(text)),
        (5, None),
    ]
    assert (
        "n_chars"
        not in corpus_pipeline.remove_repeated_lines(
            spark, docs.drop("n_chars"), str(tmp_path)
        ).columns
    )


def test_near_duplicate_removal_does_not_broadcast_probes(spark, tmp_path, monkeypatch):
    joins = []

    def label_components_spy(edges):
        joins.extend(re.findall(r"(\w+Join) .*\bInner\b", get_executed_plan(edges)))
        return label_components(edges)

    monkeypatch.setattr(simhash, "label_components", label_components_spy)
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        *((i, generate_text(i % 2, 80), None, None, None) for i in range(4)),
    )
    assert values(
        corpus_pipeline.remove_near_duplicates(spark, docs, str(tmp_path)), "doc_id"
    ) == [0, 1]
    assert joins == ["SortMergeJoin"]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result = corpus_pipeline.run_pipeline(
        spark,
        write_folder(
            tmp_path, make_df(spark, DOCUMENTS_SCHEMA), make_df(spark, LABELS_SCHEMA)
        ),
    )
    assert result.collect() == [] and "token_ids" in result.columns
