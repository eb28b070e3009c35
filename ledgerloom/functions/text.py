"""Text normalization and row fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions import ColumnOrName

# The code points with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def trim_to_null(text: ColumnOrName) -> Column:
    """Strip surrounding whitespace and return null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits from ``text``."""
    return F.regexp_replace(text, "[^0-9]+", "")


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase ``text``, collapse runs of spaces, tabs and line breaks into one space, and trim the result."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def char_ngrams(text: ColumnOrName, size: int = 3) -> Column:
    """Extract the distinct character n-grams of ``size`` code points in a single pass over ``text``."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
    )


def fingerprint(*columns: str) -> tuple[Column, Column]:
    """Return a pair of 64-bit hashes of ``columns`` that can be shuffled instead of the full values.

    Spark's hash functions skip nulls, so null flags are included to keep ``(null, 'a')`` and ``('a', null)`` distinct.
    """
    hash_args = "".join(f", `{name}`, `{name}` IS NULL" for name in columns)
    return F.expr(f"xxhash64(1{hash_args})"), F.expr(f"xxhash64(2{hash_args})")


def content_fingerprint(*columns: str) -> Column:
    """Aggregate function: compute an order-independent checksum of a group's multiset of rows without collecting them."""
    high, low = (
        F.sum(row_hash.cast("decimal(20,0)")) for row_hash in fingerprint(*columns)
    )
    return F.struct(high.alias("high"), low.alias("low"))
