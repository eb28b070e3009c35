"""Numeric parsing, rounding and exact decimal sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions import ColumnOrName
from ledgerloom.functions.text import strip

MONEY_TYPE = "decimal(38,2)"
QUANTITY_TYPE = "decimal(38,12)"

# A decimal number with optional sign and exponent. A plain cast would also accept "1d", "0x1p3" and "inf".
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null. ``x % inf`` is NaN for exactly those values and evaluates ``x`` once."""
    return F.nanvl(number % float("inf"), F.lit(None))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse ``text`` as a double, ignoring surrounding whitespace. Return null for invalid input."""
    return F.regexp_substr(strip(text), F.lit(DECIMAL_PATTERN)).try_cast("double")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse ``text`` as a bigint, ignoring surrounding whitespace. Return null for invalid input such as ``"3.7"``."""
    return F.regexp_substr(strip(text), F.lit(INTEGER_PATTERN)).try_cast("bigint")


def round_two_decimals(number: ColumnOrName) -> Column:
    """Round a double by its exact binary value, ties to even: 2.675 gives 2.67 and 0.125 gives 0.12.

    ``round`` and ``bround`` use the shortest decimal representation instead, so they can differ from stored prices.
    """
    return F.call_function("format_number", number, F.lit("0.00")).try_cast("double")


def to_money(amount: ColumnOrName) -> Column:
    """Cast ``amount`` to a decimal with two places, rounding half away from zero."""
    return _to_column(amount).try_cast(MONEY_TYPE)


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of amounts rounded to cents, treating null as 0."""
    return F.coalesce(F.sum(to_money(amount)), F.lit(0))


def money_array_sum(amounts: ColumnOrName) -> Column:
    """Sum an array's elements with the same semantics as :func:`money_sum`. Return 0 for a null array."""
    zero = F.lit(0).cast(MONEY_TYPE)
    total = F.aggregate(
        amounts,
        zero,
        lambda acc, amount: (acc + F.coalesce(to_money(amount), zero)).cast(MONEY_TYPE),
    )
    return F.coalesce(total, zero)


def quantity_sum(quantity: ColumnOrName) -> Column:
    """Aggregate function: sum quantities as decimals so the result is independent of row order, treating null as 0."""
    return F.coalesce(
        F.sum(_to_column(quantity).try_cast(QUANTITY_TYPE)).cast("double"), F.lit(0.0)
    )
