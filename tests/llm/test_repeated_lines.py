"""Test line deduplication against a brute-force reference implementation."""

from collections import defaultdict

from ledgerloom.llm import jobs
from ledgerloom.llm.repeated_lines import drop_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_kept,
    make_documents,
    lower_ascii,
    make_documents_with_ids,
    sha256,
    with_extra_columns,
)
from tests.support import values

NOTICE = "All rights reserved by the made-up owner."


def brute_force(rows: list[tuple[int, str | None]]) -> list[tuple]:
    def normalise(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)
    retained_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if retained_id_by_line.get(normalise(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return sorted(results)


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    expected = brute_force([(row["doc_id"], row["text"]) for row in corpus])
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert values(jobs.deduplicated_lines(spark, corpus_dir)) == [
        (*counts, sha256(text)) for *counts, text in expected
    ]


def test_thresholds_normalisation_and_long_texts(spark):
    variants = [
        NOTICE,
        f"\t{NOTICE.upper()} \r",
        f"a\n{NOTICE}\n\n{NOTICE}\n",
        f"\xa0{NOTICE}",
        f"x\n{NOTICE}\n" * 30_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        f"{NOTICE}\n{NOTICE}",
        *["😀" * 39] * 5,
        *["😁" * 40] * 5,
        *["é" * 40] * 4,
        "É" * 40,
    ]
    actual = values(
        drop_repeated_lines(make_documents(spark, *texts)),
        "doc_id",
        "n_lines",
        "n_dropped",
        "text",
    )
    assert actual == brute_force(list(enumerate(texts)))


def test_document_frequency_counts_distinct_non_null_ids(spark):
    other_line = NOTICE[::-1]
    rows = [
        (1, NOTICE),
        (1, NOTICE),
        (1, "else"),
        (2, NOTICE),
        (None, NOTICE),
        (3, other_line),
        (3, other_line),
        (None, other_line),
    ]
    docs = with_extra_columns(
        make_documents_with_ids(spark, *rows),
        "line",
        "document",
        "_other_document",
        "positions",
        "n_lines",
    )
    result = drop_repeated_lines(docs, min_documents=2)
    expected = [
        (None, ""),
        (None, other_line),
        (1, ""),
        (1, ""),
        (1, "else"),
        (2, NOTICE),
        (3, other_line),
        (3, other_line),
    ]
    assert values(result, "doc_id", "text") == expected and set(
        values(result, "n_lines")
    ) == {1}
    assert_extra_columns_kept(
        result, "line", "document", "_other_document", "positions"
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents(spark)).collect() == []
