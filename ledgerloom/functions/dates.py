"""Date parsing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions import ColumnOrName

# Year-month-day; zero-padding of month and day is optional. A plain cast would also accept "2024" and whitespace.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse the first 10 characters as a date, or return null if invalid. Any time or zone after them is ignored."""
    date_prefix = F.substring(text, 1, 10)
    return F.when(date_prefix.rlike(DATE_PATTERN), date_prefix.try_cast("date"))


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate ``date_col`` to the first day of the month."""
    return F.trunc(date_col, "month")


def month_label(date_col: ColumnOrName) -> Column:
    """Format ``date_col`` as ``YYYY-MM`` for use as a directory name, or return ``unknown`` if it is null."""
    return F.coalesce(
        F.substring(month_start(date_col).cast("string"), 1, 7), F.lit("unknown")
    )
