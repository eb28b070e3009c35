"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import apply_text_udf, read_text, text_bytes
from ledgerloom.llm.characters import to_code_points, build_char_class_mask
from ledgerloom.llm.columns import expand_struct
from ledgerloom.llm.examples import sample_training_examples, fit_on_sample

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3
BUCKET_BITS = 18
# Multiplicative hashing constant: an odd number close to 2^32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Chunk size, in characters, for counting the n-grams of a long text.
WINDOW = 1 << 19
# Every Nth example of each language is held out from training to calibrate the temperature.
CALIBRATION_STEP = 6

_LETTER = regex.compile(r"\p{L}")
_WORD_CHAR_MASK = build_char_class_mask(r"[\p{L}\p{M}]")

Features = tuple[np.ndarray, np.ndarray]


def count_grams(text: str) -> Features:
    """Return n-gram hash buckets and their counts, after lowercasing and collapsing non-letter runs to one space."""
    if not _LETTER.search(text):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    code_points = to_code_points(f" {text.lower()} ")
    is_word_char = _WORD_CHAR_MASK.take(code_points)
    code_points = np.where(is_word_char, code_points, ord(" "))[
        np.append(True, is_word_char[1:] | is_word_char[:-1])
    ]
    windows = (
        _hash_ngrams(code_points[start : start + WINDOW + MAX_NGRAM_SIZE])
        for start in range(0, len(code_points), WINDOW)
    )
    buckets, counts = np.unique(next(windows), return_counts=True)
    for window_buckets in windows:
        dense_counts = np.bincount(window_buckets, minlength=1 << BUCKET_BITS)
        dense_counts[buckets] += counts
        buckets = np.flatnonzero(dense_counts)
        counts = dense_counts[buckets]
    return buckets.astype(np.int32), counts.astype(np.int32)


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return the hash bucket of every n-gram that starts within the first ``WINDOW`` code points."""
    hashes = [code_points * HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_SIZE):
        hashes.append((hashes[-1][:-1] ^ code_points[offset:]) * HASH_MULTIPLIER)
    return np.concatenate([ngram_hashes[:WINDOW] for ngram_hashes in hashes]) >> (
        32 - BUCKET_BITS
    )


def _tf_idf(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> Features:
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return buckets, values / (np.linalg.norm(values) or 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Sparse language classifier. ``weights`` has one column per language and one row per bucket with a nonzero weight.
    ``rows`` maps buckets to row indices; all pruned buckets share the last row, which is zero.
    """

    languages: Sequence[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its calibrated probability."""
        buckets, values = _tf_idf(*count_grams(text), self.idf)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0
        probabilities = _softmax(
            values @ self.weights.take(self.rows[buckets], axis=0) / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularised-leader (FTRL) with elastic-net penalties (McMahan et al. 2013)."""

    rate: float = 8.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: Sequence[tuple[Features, int]], num_classes: int
    ) -> np.ndarray:
        """Fit a weight per bucket and class. Weights whose accumulated gradient is within ``l1`` are exactly zero."""
        linear_acc, squared_acc = np.zeros(
            (2, 1 << BUCKET_BITS, num_classes), np.float32
        )
        for _ in range(self.epochs):
            for (buckets, values), label in examples:
                prev_linear = linear_acc[buckets]
                prev_squared = squared_acc[buckets]
                weights = self._weights(prev_linear, prev_squared)
                errors = _softmax(values @ weights).astype(np.float32)
                errors[label] -= 1
                gradient = np.outer(values, errors)
                squared_acc[buckets] = new_squared = prev_squared + gradient**2
                linear_acc[buckets] = (
                    prev_linear
                    + gradient
                    - (np.sqrt(new_squared) - np.sqrt(prev_squared))
                    / self.rate
                    * weights
                )
        return self._weights(linear_acc, squared_acc)

    def _weights(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        return (linear_acc.clip(-self.l1, self.l1) - linear_acc) / (
            (self.smoothing + np.sqrt(squared_acc)) / self.rate + self.l2
        )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 24 << 20,
    learner: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``, ignoring rows where ``lang`` is null.

    Document frequencies are computed over all labelled rows. Weights and temperature are fitted on a sample of whole
    texts, balanced by language and capped by ``max_examples`` and ``max_bytes``; see :func:`sample_training_examples`.
    If no example contains a letter, the model has no languages.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull())
    idf = _compute_idf(labelled_df)
    labels = labelled_df.select("doc_id", F.col("lang").alias("label"))
    sample = sample_training_examples(
        labelled_df,
        labels,
        count_grams,
        "buckets array<int>, counts array<int>",
        max_examples,
        max_bytes,
    )
    return LanguageModel(
        idf=idf, **fit_on_sample(sample, partial(_fit_weights, idf, learner))
    )


def _fit_weights(
    idf: np.ndarray,
    learner: FtrlOptimizer,
    examples: Sequence[Features],
    labels: Sequence[str],
) -> dict:
    valid_examples = [
        (_tf_idf(*ngrams, idf), label)
        for ngrams, label in zip(examples, labels)
        if len(ngrams[0])
    ]
    languages = sorted({label for _, label in valid_examples})

    train_set = []
    calibration_set = []
    label_counts = dict.fromkeys(languages, 0)
    for features, label in valid_examples:
        label_counts[label] += 1
        (
            train_set if label_counts[label] % CALIBRATION_STEP else calibration_set
        ).append((features, languages.index(label)))
    weights = learner.fit(train_set, len(languages))

    nonzero_buckets = np.flatnonzero(weights.any(axis=1))
    bucket_to_row = np.full(len(weights), len(nonzero_buckets), np.int32)
    bucket_to_row[nonzero_buckets] = np.arange(len(nonzero_buckets))
    return {
        "languages": languages,
        "rows": bucket_to_row,
        "weights": np.pad(weights[nonzero_buckets], ((0, 1), (0, 0))),
        "temperature": _calibrate_temperature(weights, calibration_set),
    }


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its calibrated probability, ``score``, using only the full text.

    Null texts and texts without letters get ``und`` and score 0, as do all texts if the model has no languages.
    Ties are broken by language name. Rows are scored independently, without a shuffle.
    """
    return expand_struct(
        docs, apply_text_udf(model.predict, "lang_pred string, score double")
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF per bucket. Each task emits one row per bucket; an extra bucket holds the document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for text in batch.column(0):
                doc_freqs[count_grams(read_text(text))[0]] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        count_doc_frequencies, "bucket long, holders long"
    )
    total_counts = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros((1 << BUCKET_BITS) + 1)
    doc_freqs[total_counts["bucket"].to_numpy()] = total_counts["holders"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _calibrate_temperature(
    weights: np.ndarray, examples: Sequence[tuple[Features, int]]
) -> float:
    """Return the temperature that minimises log loss on held-out examples (Guo et al. 2017).

    Targets use Laplace smoothing so that a perfectly classified sample does not drive the temperature to zero.
    """
    num_classes = weights.shape[1]
    if not examples or num_classes < 2:
        return 1.0
    logits = np.array(
        [values @ weights[buckets] for (buckets, values), _ in examples], np.float64
    )
    smoothing = 1 / (len(examples) + 2)
    targets = np.where(
        np.eye(num_classes, dtype=bool)[[label for _, label in examples]],
        1 - smoothing,
        smoothing / (num_classes - 1),
    )

    def log_loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        return (
            np.logaddexp.reduce(scaled_logits, axis=1).sum()
            - (targets * scaled_logits).sum()
        )

    return float(min(np.geomspace(0.02, 50, 400), key=log_loss))
