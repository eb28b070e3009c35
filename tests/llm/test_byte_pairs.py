"""Test that byte-level BPE matches tiktoken's token ids and decodes back to the original bytes."""

import random
import struct

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from ledgerloom.llm import jobs
from ledgerloom.llm.byte_pairs import decode, encode
from ledgerloom.llm.vocabulary import LONG_WORD_THRESHOLD, SPLIT_PATTERN, Vocabulary
from ledgerloom.llm.word_splitter import WordSplitter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_kept,
    make_documents,
    make_documents_with_ids,
    generate_text,
    sha256,
    with_extra_columns,
)
from tests.support import make_df, get_executed_plan, values


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    fragments = [*"'''   \n\tstrevmldS1.é٣😀\xa0\x1c　́", "'re", "'ll", "aaa"]
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def test_word_splitter_matches_split_pattern():
    texts = [*generate_random_texts(30_000), *filter(None, EDGE_CASE_TEXTS), "'"]
    words, offsets = WordSplitter().split(texts)
    words = [word.decode() for word in words.to_pylist()]
    assert [words[start:end] for start, end in zip(offsets, offsets[1:])] == [
        regex.findall(SPLIT_PATTERN, t) for t in texts
    ]


def test_sample_corpus_round_trips_and_matches_tiktoken(
    spark, corpus_dir, corpus, tokenizer
):
    expected = []
    for row in corpus:
        ids = tokenizer.encode_ordinary(row["text"])
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(row["text"]),
            )
        )
    result = jobs.byte_pair_round_trip(spark, corpus_dir)
    assert "- Exchange" not in get_executed_plan(result)
    assert values(result) == sorted(expected)


def test_vocabulary_is_not_inlined_in_plan(spark, vocabulary):
    original_conf = spark.conf.getAll
    result = decode(
        encode(make_documents(spark, "zuke zuke", "plim"), vocabulary), vocabulary
    )
    assert len(get_executed_plan(result)) < 50_000
    assert spark.conf.getAll == original_conf
    joined_df = result.filter("size(token_ids) > 0").join(
        result.select("token_ids"), "token_ids"
    )
    assert values(joined_df, "decoded") == [b"plim", b"zuke zuke"]


@pytest.mark.parametrize("shared_bytes", [0, 2000])
def test_edge_case_and_long_texts_round_trip_regardless_of_lookup_table_size(
    spark, vocabulary, tokenizer, shared_bytes
):
    long_words = [
        "a" * length
        for length in (LONG_WORD_THRESHOLD, LONG_WORD_THRESHOLD + 1, 100_000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(300),
        *long_words,
        " " * 5000 + "x",
        generate_text(1, 3000).replace(" ", ""),
        generate_text(2, 600_000),
    ]
    actual = (
        decode(
            encode(make_documents(spark, *texts), vocabulary, shared_bytes), vocabulary
        )
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual["token_ids"].to_pylist() == [
        tokenizer.encode_ordinary(text or "") for text in texts
    ]
    assert actual["decoded"].to_pylist() == [(text or "").encode() for text in texts]


def test_arbitrary_merge_ranks_match_tiktoken(spark):
    tokens = [bytes([value]) for value in range(256)] + [
        b"abc",
        b"aaa",
        b"cab",
        b"ab",
        b"aa",
        b"ca",
        b"bcb",
        b"abab",
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_tokenizer = tiktoken.Encoding(
        "shuffled", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(2)
    texts = [
        "bcb",
        *(
            "".join(rng.choices("abc", k=rng.choice([3, 9, 30, 600])))
            for _ in range(200)
        ),
    ]
    actual = values(
        encode(make_documents(spark, *texts), Vocabulary(ranks)), "doc_id", "token_ids"
    )
    assert [ids for _, ids in actual] == [
        reference_tokenizer.encode_ordinary(text) for text in texts
    ]


def test_handles_duplicate_rows_null_ids_and_column_collisions(
    spark, vocabulary, tokenizer
):
    docs = with_extra_columns(
        make_documents_with_ids(spark, (1, "zuke"), (1, "zuke"), (None, None)),
        "token_ids",
        "looked_up",
        "word",
    )
    encoded_df = encode(docs, vocabulary)
    assert values(encoded_df, "doc_id", "token_ids") == [
        (None, []),
        *[(1, tokenizer.encode_ordinary("zuke"))] * 2,
    ]
    assert_extra_columns_kept(encoded_df, "looked_up", "word")


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert decode(encode(make_documents(spark), vocabulary), vocabulary).collect() == []


def test_unknown_ids_decode_as_replacement_character(spark, vocabulary):
    df = make_df(
        spark,
        "doc_id long, token_ids array<int>",
        (1, [64, -1, None, 99_999]),
        (2, None),
        (3, []),
    )
    decoded_df = decode(df, vocabulary).select(
        "doc_id", F.col("decoded").cast("string")
    )
    assert values(decoded_df) == [(1, "a���"), (2, None), (3, "")]
