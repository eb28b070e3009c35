"""Statistical tests, as column expressions, of whether a token was drawn at random from its alphabet."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.columns import index_range, large_literal, let, total

# Common encodings for secret keys, smallest alphabet first. Each alphabet is split into character groups.
ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper hex": (string.digits, "ABCDEF"),
    "base32": (string.ascii_uppercase, "234567"),
    "lower base32": (string.ascii_lowercase, "234567"),
    "base36": (string.digits, string.ascii_lowercase),
    "upper base36": (string.digits, string.ascii_uppercase),
    "base62": (string.ascii_uppercase, string.ascii_lowercase, string.digits),
    "base64": (string.ascii_uppercase, string.ascii_lowercase, string.digits + "+/"),
    "base64url": (string.ascii_uppercase, string.ascii_lowercase, string.digits + "-_"),
}
# Natural text deviates from randomness by roughly this many standard deviations times sqrt(length).
STRUCTURE_EFFECT_SIZE = 0.9
# A deviation this large indicates structure regardless of token length.
CONCLUSIVE_DEVIATION = 7.0


def structure_p_value(token: Column) -> Column:
    """Return the probability that natural text of the same length would look at least as random as ``token``.

    Small values indicate a random token. Short words also pass randomness tests, so the null hypothesis is instead
    that the token is structured, with an expected deviation that grows with length. The result is 1 if no encoding
    contains all of the token's characters.
    """
    expected_deviation = F.least(
        STRUCTURE_EFFECT_SIZE * F.sqrt(F.length(token)), F.lit(CONCLUSIVE_DEVIATION)
    )
    return F.coalesce(
        let(deviation_score(token) - expected_deviation, _normal_cdf), F.lit(1.0)
    )


def deviation_score(token: Column) -> Column:
    """Return the L2 norm of four test scores, each approximately standard normal for a random token.

    The tests are chi-squared uniformity over the characters and over the character groups of the detected encoding, a
    runs test on the groups, and serial correlation of the character values. The token needs at least two characters.
    """

    def compute_deviation(encoding: Column) -> Column:
        def compute_z_scores(symbols: Column) -> Column:
            def score_groups(groups: Column) -> Column:
                return F.array(
                    _uniformity_score(groups, encoding["group_shares"]),
                    _runs_test_score(groups, encoding["group_shares"]),
                )

            symbol_probs = encoding["symbol_shares"]
            symbol_scores = F.array(
                _uniformity_score(symbols, symbol_probs),
                _serial_correlation(symbols, F.size(symbol_probs)),
            )
            return F.concat(
                symbol_scores,
                let(
                    F.transform(symbols, lambda symbol: encoding["groups"][symbol]),
                    score_groups,
                ),
            )

        symbol_indices = F.transform(
            F.split(token, ""),
            lambda character: F.instr(encoding["alphabet"], character) - 1,
        )
        return F.when(
            encoding.isNotNull(),
            F.sqrt(
                total(
                    F.transform(let(symbol_indices, compute_z_scores), lambda z: z * z)
                )
            ),
        )

    return let(detect_encoding(token), compute_deviation)


def detect_encoding(token: Column) -> Column:
    """Return the smallest encoding that contains all of the token's characters, or null if there is none."""
    return F.get(
        F.filter(
            _encodings_literal(),
            lambda encoding: F.btrim(token, encoding["alphabet"]) == "",
        ),
        0,
    )


def _encodings_literal() -> Column:
    def describe_encoding(groups: tuple[str, ...]) -> dict:
        alphabet = "".join(groups)
        return {
            "alphabet": alphabet,
            "groups": [
                group_id for group_id, group in enumerate(groups) for _ in group
            ],
            "symbol_shares": [1 / len(alphabet)] * len(alphabet),
            "group_shares": [len(group) / len(alphabet) for group in groups],
        }

    fields = "alphabet: string, groups: array<int>, symbol_shares: array<double>, group_shares: array<double>"
    return large_literal(
        [describe_encoding(groups) for groups in ENCODINGS.values()],
        f"array<struct<{fields}>>",
    )


def _uniformity_score(values: Column, probs: Column) -> Column:
    """Return Pearson's chi-squared for values 0, 1, ... against ``probs``, as a z-score (Wilson and Hilferty 1931)."""
    n = F.size(values)
    terms = F.transform(
        probs,
        lambda p, value: (n - F.size(F.array_remove(values, value))) ** 2 / (n * p),
    )
    degrees_of_freedom = F.size(probs) - 1
    variance = 2 / (9 * degrees_of_freedom)
    return F.greatest(
        (F.cbrt((total(terms) - n) / degrees_of_freedom) - 1 + variance)
        / F.sqrt(variance),
        F.lit(0.0),
    )


def _runs_test_score(values: Column, probs: Column) -> Column:
    """Return the z-score of the number of adjacent pairs that differ, assuming independent draws from ``probs``."""
    num_pairs = F.size(values) - 1
    num_transitions = F.size(
        F.filter(index_range(num_pairs), lambda i: values[i] != values[i + 1])
    )
    p_equal_pair = total(F.transform(probs, lambda p: p**2))
    p_equal_triple = total(F.transform(probs, lambda p: p**3))
    variance = num_pairs * p_equal_pair * (1 - p_equal_pair) + 2 * (num_pairs - 1) * (
        p_equal_triple - p_equal_pair**2
    )
    return (num_transitions - num_pairs * (1 - p_equal_pair)) / F.sqrt(variance)


def _serial_correlation(values: Column, alphabet_size: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation, assuming independent uniform draws from ``[0, alphabet_size)``."""
    num_pairs = F.size(values) - 1
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    products = F.transform(
        index_range(num_pairs), lambda i: (values[i] - mean) * (values[i + 1] - mean)
    )
    return total(products) / (variance * F.sqrt(num_pairs))


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 0.00015 using a logistic function (Bowling et al. 2009)."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z**3))
