"""Toxicity scores from a factorization machine over hashed terms (Rendle 2010).

Each term has a linear weight and a short vector of latent factors, and each pair of terms in a text contributes the
dot product of their vectors. An insult and the name of a group can therefore score high together but low separately.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import apply_text_udf
from ledgerloom.llm.characters import to_code_points, build_char_class_mask
from ledgerloom.llm.examples import sample_training_examples, fit_on_sample

THRESHOLD = 0.5
# Prefixes of these lengths from longer words are also terms, so the model generalizes across word forms.
STEM_LENGTHS = (4, 6)
# Feature value of a term that does not indicate toxicity on its own, regardless of count. It can still matter in a pair.
PRESENCE_WEIGHT = 0.2
# Skip the update for examples whose prediction error is below this value.
ERROR_TOLERANCE = 1e-3

_WORD_CHAR_MASK = build_char_class_mask(r"\w")
# Multipliers from the MurmurHash3 32-bit finalizer.
_HASH_MULTIPLIERS = np.array([0x85EBCA6B, 0xC2B2AE35], np.uint32)
_CODE_POINT_BITS = 21

Features = tuple[np.ndarray, np.ndarray]


def count_terms(text: str) -> Features:
    """Return the distinct 32-bit hashes of the text's lowercased words and stems, along with their counts.

    A term's hash is the sum of its (character, position) hashes, so one prefix sum covers all words and stems.
    """
    code_points = to_code_points(f" {text.lower()} ")
    is_word_char = _WORD_CHAR_MASK.take(code_points)
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
    lengths = boundaries[1::2] - boundaries[::2]
    starts = lengths.cumsum() - lengths
    char_hashes = code_points[is_word_char]

    positions = np.arange(1, len(char_hashes) + 1, dtype=np.uint32) - np.repeat(
        starts.astype(np.uint32), lengths
    )
    char_hashes |= positions << _CODE_POINT_BITS
    for multiplier in _HASH_MULTIPLIERS:
        char_hashes *= multiplier
        char_hashes ^= char_hashes >> 15
    prefix_sums = np.cumulative_sum(char_hashes, dtype=np.uint32, include_initial=True)

    term_hashes = [prefix_sums[starts + lengths] - prefix_sums[starts]]
    for stem_length in STEM_LENGTHS:
        stem_starts = starts[lengths > stem_length]
        # Invert the bits so that a stem does not collide with a whole word of the same spelling.
        term_hashes.append(
            ~(prefix_sums[stem_starts + stem_length] - prefix_sums[stem_starts])
        )
    unique_hashes, counts = np.unique(
        np.concatenate(term_hashes).view(np.int32), return_counts=True
    )
    return unique_hashes, counts.astype(np.int32)


@dataclass
class ToxicityModel:
    """Model with one row of ``salience``, ``weights`` and ``factors`` per hash in ``terms``. Other hashes are ignored."""

    terms: pd.Index
    salience: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def features(self, hashes: np.ndarray, counts: np.ndarray) -> Features:
        """Return the row indices and feature values of the known terms.

        Values are normalized by the fourth root of the number of terms, which keeps noise from accumulating in a
        long text without suppressing its toxic terms.
        """
        indices = self.terms.get_indexer(hashes)
        is_known = indices >= 0
        values = (
            PRESENCE_WEIGHT
            + (1 + np.log(counts[is_known], dtype=np.float32))
            * self.salience[indices[is_known]]
        )
        return indices[is_known].astype(np.int32), values / max(len(hashes), 1) ** 0.25

    def predict(
        self, indices: np.ndarray, values: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the probability and, per term, the sum of the other terms' scaled factors. Runs in linear time."""
        scaled_factors = self.factors.take(indices, axis=0) * values[:, None]
        other_factor_sums = scaled_factors.sum(axis=0) - scaled_factors
        logit = (
            self.bias
            + float(values @ self.weights[indices])
            + 0.5 * float(np.vdot(scaled_factors, other_factor_sums))
        )
        return float(np.exp(-np.logaddexp(0.0, -logit))), other_factor_sums

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic, or 0 if it has no words."""
        hashes, counts = count_terms(text)
        return self.predict(*self.features(hashes, counts))[0] if len(hashes) else 0.0


@dataclass(frozen=True)
class AdaGradOptimizer:
    """Minimizes log loss with AdaGrad, using every hash that occurs in more than one example.

    The linear weights are fitted first, so the factors capture only what individual terms cannot explain.
    """

    rank: int = 8
    linear_epochs: int = 2
    joint_epochs: int = 6
    rate: float = 0.2
    l2: float = 1e-4
    seed: int = 0

    def fit(
        self, examples: Sequence[Features], labels: Sequence[bool]
    ) -> ToxicityModel:
        """Train a model on the outputs of :func:`count_terms`, in the order given."""
        model = self._untrained(examples, np.array(labels, bool))
        features = [model.features(*terms) for terms in examples]
        bias_grad_sq, (weight_grad_sq, factor_grad_sq) = 1.0, np.ones(
            (2, len(model.terms)), np.float32
        )
        for epoch in range(self.linear_epochs + self.joint_epochs):
            for (indices, values), label in zip(features, labels):
                probability, other_factor_sums = model.predict(indices, values)
                if abs(error := probability - label) < ERROR_TOLERANCE:
                    continue
                bias_grad_sq += error**2
                model.bias -= self.rate * error / bias_grad_sq**0.5
                weight_grad = error * values
                weight_grad_sq[indices] += weight_grad**2
                model.weights[indices] -= (
                    self.rate * weight_grad / np.sqrt(weight_grad_sq[indices])
                )
                if self.rank and epoch >= self.linear_epochs:
                    factor_grad = (
                        weight_grad[:, None] * other_factor_sums
                        + self.l2 * model.factors[indices]
                    )
                    factor_grad_sq[indices] += (factor_grad**2).mean(axis=1)
                    model.factors[indices] -= (
                        self.rate
                        * factor_grad
                        / np.sqrt(factor_grad_sq[indices])[:, None]
                    )
        return model

    def _untrained(
        self, examples: Sequence[Features], is_toxic: np.ndarray
    ) -> ToxicityModel:
        """Select terms and initialize the model. Salience grows with lift in toxic texts (Wang and Manning 2012)."""

        def compute_document_frequencies(mask: np.ndarray) -> pd.Series:
            hashes = [
                np.empty(0, np.int32),
                *(examples[i][0] for i in np.flatnonzero(mask)),
            ]
            unique_hashes, counts = np.unique(
                np.concatenate(hashes), return_counts=True
            )
            return pd.Series(counts, unique_hashes)

        terms = pd.DataFrame(
            {
                "toxic": compute_document_frequencies(is_toxic),
                "clean": compute_document_frequencies(~is_toxic),
            }
        ).fillna(0)
        terms["texts"] = terms["toxic"] + terms["clean"]
        terms = terms[terms["texts"] > 1].sort_values(
            "texts", ascending=False, kind="stable"
        )
        prior_odds = (is_toxic.sum() + 1) / ((~is_toxic).sum() + 2)
        log_lift = np.log(
            (terms["toxic"] + 1) / (terms["clean"] * prior_odds + 1)
        ).to_numpy(np.float32)
        salience = log_lift.clip(min=0) ** 2
        noise = (
            np.random.default_rng(self.seed)
            .normal(0, 0.05, (len(terms), self.rank))
            .astype(np.float32)
        )
        factors = noise / (PRESENCE_WEIGHT + salience[:, None])
        return ToxicityModel(
            terms.index,
            salience,
            np.zeros_like(salience),
            factors,
            float(np.log(prior_odds)),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 56 << 20,
    optimizer: AdaGradOptimizer = AdaGradOptimizer(),
) -> ToxicityModel:
    """Train a model on the texts labeled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Full texts are sampled up to ``max_examples`` and ``max_bytes``; see :func:`sample_training_examples`. When a limit
    is hit, sampling favors the minority class, and scores reflect the sample's class balance. Null labels are
    ignored, and an id with conflicting labels is toxic. With no examples, every text containing a word scores 1/3.
    """
    binary_labels = labels.select("doc_id", (F.col("toxic") == 1).alias("label"))
    sample = sample_training_examples(
        docs,
        binary_labels,
        count_terms,
        "hashes array<int>, counts array<int>",
        max_examples,
        max_bytes,
    )
    return ToxicityModel(
        **fit_on_sample(
            sample, lambda examples, is_toxic: vars(optimizer.fit(examples, is_toxic))
        )
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, computed only from the full text. A text that is null or has no words scores 0.

    Rows are scored independently and without a shuffle, so duplicate rows and null ids need no special handling.
    """
    return docs.withColumn("score", apply_text_udf(model.score, "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, with their columns unchanged."""
    return docs.where(apply_text_udf(model.score, "double") < threshold)
