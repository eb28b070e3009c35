"""Exact corpus token counts, summarized as a length histogram that can be queried for any context limit."""

from collections.abc import Sequence
from decimal import Decimal

import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import apply_text_udf
from ledgerloom.llm.vocabulary import LONG_WORD_THRESHOLD, SPLIT_PATTERN, Vocabulary
from ledgerloom.operators.ordered import add_window_measures, sum_before
from ledgerloom.workspace import materialize

# Maximum number of words whose token counts are cached per task.
WORD_CACHE_SIZE = 500_000
# Suffix sums are computed within blocks of this many lengths, then across blocks.
LENGTHS_PER_BLOCK = 1024


class _TokenCountCache(dict):
    """Cache of token counts by word, computed on first access."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary = vocabulary
        self._encoding = tiktoken.Encoding(
            "single words",
            pat_str=r"(?s).+",
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )

    def __missing__(self, word: str) -> int:
        if len(word) > LONG_WORD_THRESHOLD:
            return len(self._vocabulary.merge_bytes(word.encode()))
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        self[word] = length = len(self._encoding.encode_ordinary(word))
        return length


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of each full text without special tokens; 0 if null or empty."""
    pattern = regex.compile(SPLIT_PATTERN)
    cache = _TokenCountCache(vocabulary)

    def count_text_tokens(text: str) -> int:
        return sum(map(cache.__getitem__, pattern.findall(text, concurrent=False)))

    return docs.withColumn("n_tokens", apply_text_udf(count_text_tokens, "long"))


def build_length_histogram(token_counts: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``. Duplicate rows and null ids count; empty input gives empty output.

    - ``n_documents``: the number of documents of this length.
    - ``longer_documents`` and ``longer_tokens``: the number of longer documents and their total tokens.
    - ``quantile``: the fraction of documents of this length or shorter.
    - ``truncated_tokens``: the tokens remaining if every document is truncated to this length.
    - ``total_documents`` and ``total_tokens``: corpus totals, identical on every row.

    A corpus of t tokens has at most about sqrt(2t) distinct lengths, so the histogram stays small and exact.
    """
    histogram = materialize(
        token_counts.groupBy("n_tokens").agg(F.count("*").alias("n_documents"))
    )
    length = F.col("n_tokens")
    tokens = F.col("n_tokens") * F.col("n_documents")
    total_documents, total_tokens = histogram.agg(
        F.sum("n_documents"), F.sum(tokens)
    ).first()
    suffix_sums = add_window_measures(
        histogram.withColumn("block", -F.floor(length / LENGTHS_PER_BLOCK)),
        [],
        [length.desc()],
        longer_documents=sum_before("n_documents"),
        longer_tokens=sum_before(tokens),
    )
    totals = {
        "total_documents": F.lit(total_documents).cast("long"),
        "total_tokens": F.lit(total_tokens).cast("long"),
    }
    return suffix_sums.withColumns(totals).selectExpr(
        "n_tokens",
        "n_documents",
        "longer_documents",
        "longer_tokens",
        "(total_documents - longer_documents) / total_documents AS quantile",
        "total_tokens - longer_tokens + n_tokens * longer_documents AS truncated_tokens",
        *totals,
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each ``context_limit``, count the ``cut_documents`` that exceed it and the ``truncated_tokens`` that remain.

    A limit need not appear in the histogram: the totals come from the suffix sums at the next greater length.
    """
    with_limits = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    over_limit_totals = with_limits.groupBy("context_limit", "total_tokens").agg(
        F.expr(
            "max(IF(n_tokens > context_limit, longer_documents + n_documents, 0)) AS cut_documents"
        ),
        F.expr(
            "max(IF(n_tokens > context_limit, longer_tokens + n_tokens * n_documents, 0)) AS their_tokens"
        ),
    )
    return over_limit_totals.selectExpr(
        "context_limit",
        "cut_documents",
        "total_tokens - their_tokens + context_limit * cut_documents AS truncated_tokens",
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return each probability as ``share``, with the smallest ``n_tokens`` covering at least that share of documents."""
    exact_probabilities = F.lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13, 12)>"
    )
    with_shares = histogram.withColumn("share", F.explode(exact_probabilities))
    candidates = with_shares.filter(
        "total_documents - longer_documents >= share * total_documents"
    )
    return candidates.groupBy(F.col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )
