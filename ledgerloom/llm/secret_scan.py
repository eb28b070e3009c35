"""Detect credentials in text using known patterns and randomness tests. Runs row by row, entirely in the JVM."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import let, prefix_scan, text_or_empty
from ledgerloom.llm.randomness import detect_encoding, structure_p_value

# Known secret formats as (regex, capture group, minimum length of that group).
# Their order breaks ties between spans with the same start offset.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

# Candidate tokens are runs of characters from any encoding, excluding lowercase, uppercase or capitalised words.
TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
PLAIN_WORDS_PATTERN = r"^(?:[A-Z]?[a-z+/_-]*+|[A-Z+/_-]*+)$"
# Tokens that match no encoding, such as paths, are split on slashes. Subtokens that still match none are split
# on hyphens and underscores, after which they always match an encoding.
SUBTOKEN_PATTERNS = (r"[^/]{16,}", r"[^_-]{16,}")


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add or replace ``secrets``: the ``kind``, ``start`` and ``end`` of each finding in the full text.

    Offsets are 0-based code point positions with an exclusive end, and each span covers its entire match. Spans are
    sorted by start, then kind. Matches of the same kind are leftmost and non-overlapping; different kinds may overlap.

    In addition to pattern matching, tokens are tested for randomness, and the Benjamini-Hochberg procedure is applied
    per text to select findings of kind ``random``. Those contained in a known-pattern match are omitted. Null and empty
    texts have no findings. Only ``text`` is read, so duplicate rows and null ids get no special handling.

    Tokens that mix characters from several encodings, such as URLs, are split and their subtokens tested separately.
    """
    text = text_or_empty()

    def find_pattern_spans(
        kind: str, pattern: str, group: int, min_length: int
    ) -> Column:
        return _to_spans(
            kind,
            _find_matches(
                text,
                pattern,
                lambda match: F.length(F.regexp_extract(match, pattern, group))
                >= min_length,
            ),
        )

    tokens = reduce(
        _split_unrecognized_tokens,
        SUBTOKEN_PATTERNS,
        _extract_tokens(text, TOKEN_PATTERN),
    )
    scored_tokens = F.transform(
        tokens, lambda token: token.withField("p", structure_p_value(token["value"]))
    )
    random_spans = _to_spans(
        RANDOM_KIND,
        let(
            scored_tokens,
            lambda candidates: _apply_benjamini_hochberg(
                candidates, false_discovery_rate
            ),
        ),
    )
    sorted_spans = F.sort_array(
        F.concat(
            *(
                find_pattern_spans(kind, *rule)
                for kind, rule in SECRET_PATTERNS.items()
            ),
            random_spans
        )
    )
    return docs.withColumn("secrets", let(sorted_spans, _drop_covered_spans))


def _extract_tokens(text: Column, pattern: str) -> Column:
    return _find_matches(text, pattern, lambda token: ~token.rlike(PLAIN_WORDS_PATTERN))


def _split_unrecognized_tokens(tokens: Column, pattern: str) -> Column:
    """Replace each token that matches no encoding with the subtokens extracted by ``pattern``."""

    def split_token(token: Column) -> Column:
        def extract_subtokens(start: Column) -> Column:
            return F.transform(
                _extract_tokens(token["value"], pattern),
                lambda subtoken: subtoken.withField("end", start + subtoken["end"]),
            )

        has_encoding = detect_encoding(token["value"]).isNotNull()
        return F.when(has_encoding, F.array(token)).otherwise(
            let(token["end"] - F.length(token["value"]), extract_subtokens)
        )

    return F.flatten(F.transform(tokens, split_token))


def _find_matches(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return ``value`` and ``end`` for matches passing ``predicate``. Offsets are cumulative match and gap lengths."""

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        end_offsets = prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        matches = F.zip_with(
            values,
            end_offsets,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )
        valid_matches = F.filter(matches, lambda match: predicate(match["value"]))
        return F.when(F.exists(values, predicate), valid_matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _apply_benjamini_hochberg(scored_tokens: Column, fdr: float) -> Column:
    """Keep tokens up to the largest p-value with ``p <= fdr * rank / n``, ranking the ``n`` p-values in ascending order."""
    passing_p_values = F.filter(
        F.sort_array(scored_tokens["p"]),
        lambda p, i: p * F.size(scored_tokens) <= fdr * (i + 1),
    )
    return let(
        F.array_max(passing_p_values),
        lambda cutoff: F.filter(scored_tokens, lambda token: token["p"] <= cutoff),
    )


def _to_spans(kind: str, matches: Column) -> Column:
    def to_span(match: Column) -> Column:
        start = match["end"] - F.length(match["value"])
        return F.struct(
            start.alias("start"),
            F.lit(SECRET_KINDS.index(kind)).alias("kind"),
            match["end"].alias("end"),
        )

    return F.transform(matches, to_span)


def _drop_covered_spans(spans: Column) -> Column:
    """Drop random spans contained in an earlier span and map kind indices to names. ``spans`` must be sorted."""

    def filter_spans(running_max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                (span["kind"] != SECRET_KINDS.index(RANDOM_KIND))
                | (i == 0)
                | (span["end"] > F.get(running_max_ends, i - 1))
            )

        return F.filter(spans, should_keep)

    def decode_kind(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["kind"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return F.transform(
        let(prefix_scan(spans["end"], F.greatest), filter_spans), decode_kind
    )
