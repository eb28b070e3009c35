"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Merging is the expensive step, so Spark applies merges to distinct words only. The most frequent words in the corpus
are encoded once and broadcast as a size-limited lookup table. Other words are encoded once per document that
contains them. Word splitting and lookup run in Python; neither texts nor tokens are ever shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.batches import text_bytes, iter_text_chunks
from ledgerloom.llm.columns import (
    large_literal,
    let,
    subquery_constant,
    unique_column_name,
    with_subquery_constants,
)
from ledgerloom.llm.vocabulary import LONG_WORD_THRESHOLD, Vocabulary
from ledgerloom.llm.word_splitter import WordSplitter
from ledgerloom.workspace import materialize

# During merging, each part of a word is packed into an integer with three bit fields of this width: the rank of its
# pair with the next part, its position, and its token id. The minimum is therefore the leftmost lowest-rank pair.
FIELD_BITS = 20
# Used as the padding token at both ends of a word, and as the rank of a pair that cannot be merged.
SENTINEL_ID = (1 << FIELD_BITS) - 1
# Spark map lookups are linear scans, so the rank map is split into a prime number of small hash buckets.
RANK_BUCKETS = 16_381

_KNOWN_WORDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})
# A text as runs of known words' token ids. ``places`` holds the index of the rare word between consecutive runs.
_LOOKUP_RESULT_SCHEMA = (
    "runs array<array<int>>, rare_words array<binary>, places array<int>"
)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_broadcast_bytes: int = 16 << 20
) -> DataFrame:
    """Tokenize each full text word by word, without special tokens, and add or replace ``token_ids``.

    A word in the vocabulary maps directly to its token. Otherwise, the lowest-rank adjacent pair is merged, leftmost
    first, until no mergeable pair remains. Null or empty text produces no ids. Rows are encoded independently, so
    duplicate rows and null ids need no special handling.

    ``max_broadcast_bytes`` caps the total size of the pre-encoded words, which have at most one id per byte. It
    limits how much data is collected and broadcast, and does not affect the result.
    """
    if max(vocabulary.ranks.values()) >= SENTINEL_ID:
        raise ValueError(f"Token ids must be less than {SENTINEL_ID}.")
    splitter = WordSplitter()
    rank_map = _build_merge_rank_map(docs.sparkSession, vocabulary)
    byte_ids = large_literal(
        [vocabulary.ranks[bytes([value])] for value in range(256)], "array<long>"
    )

    def encode_word(word: Column, ranks: Column) -> Column:
        chars = F.split(F.decode(word, "ISO-8859-1"), "")
        return let(
            F.transform(chars, lambda char: byte_ids[F.ascii(char)]),
            lambda ids: _apply_bpe_merges(ids, ranks),
        )

    # Bind the map in the outermost expression so each task gets a single copy instead of one per reference.
    word_ids = let(rank_map, lambda ranks: encode_word(F.col("word"), ranks))
    frequent_df = with_subquery_constants(
        _find_frequent_words(docs, splitter, max_broadcast_bytes), "ids", word_ids
    )
    known_words = docs.sparkSession.sparkContext.broadcast(
        _prepend_vocabulary_tokens(frequent_df.toArrow(), vocabulary)
    )
    # The driver no longer needs the table, but the allocator would otherwise retain its memory.
    pa.system_memory_pool().release_unused()

    def lookup_batch(texts: pa.Array) -> pa.Array:
        splits = (splitter.split(chunk) for chunk in iter_text_chunks(texts))
        return pa.concat_arrays(
            [
                _lookup_words(words, offsets, known_words.value, vocabulary)
                for words, offsets in splits
            ]
        )

    temp_col = unique_column_name(docs, "looked_up")
    lookup_result = F.col(temp_col)

    def interleave_ids(rare_ids: Column) -> Column:
        def extend_run(run: Column, rare_index: Column) -> Column:
            return F.coalesce(F.concat(run, rare_ids[rare_index]), run)

        return F.flatten(
            F.zip_with(lookup_result["runs"], lookup_result["places"], extend_run)
        )

    def encode_text(ranks: Column) -> Column:
        return let(
            F.transform(
                lookup_result["rare_words"], lambda word: encode_word(word, ranks)
            ),
            interleave_ids,
        )

    lookup_df = docs.withColumn(
        temp_col, F.arrow_udf(lookup_batch, _LOOKUP_RESULT_SCHEMA)(text_bytes())
    )
    return with_subquery_constants(
        lookup_df, "token_ids", let(rank_map, encode_text)
    ).drop(temp_col)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes and add or replace ``decoded``, which is null when ``token_ids`` is null.

    Null or unknown ids decode to U+FFFD. The result is binary because a slice of ids may end in the middle of a
    character. Cast it to string to get the text.
    """
    return concat_token_pieces(encoded_df, "decoded", vocabulary.pieces())


def concat_token_pieces(
    encoded_df: DataFrame, output_col: str, pieces: Sequence[bytes | None]
) -> DataFrame:
    """Set ``output_col`` to the concatenated ``pieces`` indexed by ``token_ids``, using U+FFFD for missing pieces."""
    piece_lookup = subquery_constant(encoded_df.sparkSession, pieces, "array<binary>")
    # array_join only accepts strings. The casts preserve the bytes even if they are not valid UTF-8.
    parts = F.transform(
        "token_ids", lambda token: F.get(piece_lookup, token).cast("string")
    )
    return with_subquery_constants(
        encoded_df,
        output_col,
        F.array_join(parts, "", "\N{REPLACEMENT CHARACTER}").cast("binary"),
    )


def _build_merge_rank_map(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Build a constant, bucketed map from each mergeable pair of token ids to its rank."""
    buckets: list[dict[int, int]] = [{} for _ in range(RANK_BUCKETS)]
    for left, right, rank in vocabulary.merges():
        pair = left << FIELD_BITS | right
        buckets[pair % RANK_BUCKETS][pair] = rank
    return subquery_constant(spark, buckets, "array<map<long, long>>")


def _apply_bpe_merges(ids: Column, ranks: Column) -> Column:
    """Merge a word's byte-level ``ids`` into its token ids. Each step applies the lowest-rank remaining merge."""
    sentinel = F.lit(SENTINEL_ID).cast("long")

    def get_token(part: Column) -> Column:
        return part.bitwiseAND(sentinel)

    def get_position(part: Column) -> Column:
        return part.bitwiseAND(SENTINEL_ID << FIELD_BITS)

    def get_rank(part: Column) -> Column:
        return F.shiftright(part, 2 * FIELD_BITS)

    def pack(token: Column, position: Column, next_token: Column) -> Column:
        pair = F.shiftleft(token, FIELD_BITS).bitwiseOR(next_token)
        rank = F.coalesce(ranks[pair % RANK_BUCKETS][pair], sentinel)
        return F.shiftleft(rank, 2 * FIELD_BITS).bitwiseOR(position).bitwiseOR(token)

    def merge_pair(parts: Column, best: Column, index: Column) -> Column:
        before = parts[index - 2]
        after = parts[index + 1]
        token = get_rank(best)
        pair = F.array(
            pack(get_token(before), get_position(before), token),
            pack(token, get_position(best), get_token(after)),
        )
        return F.concat(
            F.slice(parts, 1, index - 2),
            pair,
            F.slice(parts, index + 2, LONG_WORD_THRESHOLD),
        )

    def apply_next_merge(parts: Column, _: Column) -> Column:
        def merge_if_ranked(best: Column) -> Column:
            merged = let(
                F.array_position(parts, best).cast("int"),
                lambda index: merge_pair(parts, best, index),
            )
            return F.when(get_rank(best) < sentinel, merged).otherwise(parts)

        return let(F.array_min(parts), merge_if_ranked)

    def init_parts(padded: Column) -> Column:
        return F.transform(
            padded,
            lambda token, i: pack(
                token, F.shiftleft(i, FIELD_BITS), F.get(padded, i + 1)
            ),
        )

    def unpack_tokens(parts: Column) -> Column:
        return F.transform(
            F.slice(parts, 2, F.size(parts) - 2),
            lambda part: get_token(part).cast("int"),
        )

    return F.aggregate(
        ids,
        let(F.concat(F.array(sentinel), ids, F.array(sentinel)), init_parts),
        apply_next_merge,
        unpack_tokens,
    )


def _find_frequent_words(
    docs: DataFrame, splitter: WordSplitter, max_bytes: int
) -> DataFrame:
    """Return each ``word`` occurring at least n times, for the smallest n > 1 at which they fit in ``max_bytes``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                splitter.split(chunk)[0].value_counts()
                for chunk in iter_text_chunks(batch.column(0))
            ]
            by_word = pa.Table.from_struct_array(pa.chunked_array(counts)).group_by(
                "values", use_threads=False
            )
            yield from by_word.aggregate([("counts", "sum")]).rename_columns(
                ["word", "uses"]
            ).to_batches()

    batch_counts_df = docs.select(text_bytes().alias("text")).mapInArrow(
        count_words, "word binary, uses long"
    )
    counts_df = (
        batch_counts_df.filter(F.length("word") <= LONG_WORD_THRESHOLD)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    repeated_df = materialize(counts_df.filter("uses > 1"))
    # Use eight frequency buckets per power of two, so there are at most 512 buckets to collect.
    bucket = F.floor(8 * F.log2("uses"))
    remaining_bytes, cutoff = max_bytes, 0
    for bucket_id, size in sorted(
        repeated_df.groupBy(bucket).agg(F.sum(F.length("word"))).collect(), reverse=True
    ):
        if (remaining_bytes := remaining_bytes - size) < 0:
            cutoff = bucket_id
            break
    return repeated_df.filter(bucket > cutoff).select("word")


def _prepend_vocabulary_tokens(
    encoded_words: pa.Table, vocabulary: Vocabulary
) -> pa.Table:
    """Prepend a (``word``, ``ids``) row for each vocabulary token to ``encoded_words``, without copying data."""
    tokens = pa.table(
        [list(vocabulary.ranks), [[rank] for rank in vocabulary.ranks.values()]],
        _KNOWN_WORDS_SCHEMA,
    )
    return pa.concat_tables([tokens, encoded_words.cast(_KNOWN_WORDS_SCHEMA)])


def _lookup_known_ids(
    words: pa.BinaryArray, known_words: pa.Table, vocabulary: Vocabulary
) -> pa.ListArray:
    """Return ids for the distinct ``words`` that are known or too long to merge in Spark, and null for the rest."""
    # Build the hash table on the smaller side. If a word has duplicate entries, use the first.
    matches = pc.index_in(known_words["word"], words).fill_null(-1).to_numpy()
    matched_rows = np.flatnonzero(matches >= 0)
    known_indices, first_matches = np.unique(matches[matched_rows], return_index=True)
    long_indices = np.setdiff1d(
        np.flatnonzero(pc.binary_length(words).to_numpy() > LONG_WORD_THRESHOLD),
        known_indices,
        assume_unique=True,
    )
    long_ids = pa.array(
        [vocabulary.merge_bytes(words[i].as_py()) for i in long_indices],
        pa.list_(pa.int32()),
    )
    take_indices = np.full(len(words), -1)
    take_indices[np.concatenate([known_indices, long_indices])] = np.arange(
        len(known_indices) + len(long_indices)
    )
    ids = pa.concat_arrays(
        [*known_words["ids"].take(matched_rows[first_matches]).chunks, long_ids]
    )
    return ids.take(pa.array(take_indices, mask=take_indices < 0))


def _lookup_words(
    words: pa.BinaryArray,
    offsets: np.ndarray,
    known_words: pa.Table,
    vocabulary: Vocabulary,
) -> pa.StructArray:
    """Look up ``words`` and return one ``_LOOKUP_RESULT_SCHEMA`` struct per text, as delimited by ``offsets``."""
    dict_encoded = words.dictionary_encode()
    ids = _lookup_known_ids(dict_encoded.dictionary, known_words, vocabulary).take(
        dict_encoded.indices
    )
    misses = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
    miss_offsets = np.searchsorted(misses, offsets)
    text_indices = np.arange(len(offsets))
    runs = pa.ListArray.from_arrays(
        ids.offsets.take(np.sort(np.concatenate([offsets, misses]))), ids.values
    )

    miss_text_indices = np.repeat(text_indices[:-1], np.diff(miss_offsets))
    rare_keys, rare_indices = np.unique(
        miss_text_indices << 32 | dict_encoded.indices.to_numpy()[misses],
        return_inverse=True,
    )
    rare_offsets = np.searchsorted(rare_keys, text_indices << 32)
    fields = {
        "runs": pa.ListArray.from_arrays(miss_offsets + text_indices, runs),
        "rare_words": pa.ListArray.from_arrays(
            rare_offsets, dict_encoded.dictionary.take(rare_keys & 0xFFFFFFFF)
        ),
        "places": pa.ListArray.from_arrays(
            miss_offsets,
            pa.array(rare_indices - rare_offsets[miss_text_indices], pa.int32()),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
