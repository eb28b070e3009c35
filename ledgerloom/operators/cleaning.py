"""Column-level cleaning transformations.

Each function takes and returns a DataFrame, so they can be chained with ``DataFrame.transform``. They accept both
VARIANT and typed columns, and replace invalid values with null or a documented default.
"""

import datetime
from collections.abc import Callable, Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions import variants
from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.numbers import round_two_decimals
from ledgerloom.functions.text import trim_to_null, strip
from ledgerloom.operators.documents import decode
from ledgerloom.schemas import MISSING_ITEM_ID, MISSING_KEY

# Maps each supported type to the function that converts a JSON value to it.
CONVERTERS: dict[str, Callable[[Column], Column]] = {
    "string": variants.text,
    "double": variants.number,
    "bigint": variants.whole_number,
    "boolean": variants.strict_boolean,
    "date": lambda value: parse_date(variants.text(value)),
    "variant": lambda value: value,
}


def _cast_to_variant(name: str) -> Column:
    return F.expr(f"CAST(`{name}` AS VARIANT)")


def _cast_to_string(name: str) -> Column:
    return F.expr(f"CAST(`{name}` AS STRING)")


def _apply_rule(
    rows: DataFrame, columns: Sequence[str], rule: Callable[[Column], Column]
) -> DataFrame:
    return rows.withColumns({name: rule(_cast_to_variant(name)) for name in columns})


def extract_paths(
    rows: DataFrame, column: str, paths: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a column per ``name: (path, type)`` from the JSON in ``column``, e.g. ``("prices[0].value", "double")``.

    See :data:`CONVERTERS` for the supported types. Invalid JSON, a missing field, a mismatched container type or an
    out-of-range index yields null.
    """
    unsupported_types = sorted(
        {data_type for _, data_type in paths.values()} - CONVERTERS.keys()
    )
    if unsupported_types:
        raise ValueError(
            f"Unsupported types {unsupported_types}; choose from {sorted(CONVERTERS)}"
        )
    extracted_columns = {
        name: CONVERTERS[data_type](
            variants.get_path(
                "_doc", f"${path}" if path.startswith("[") else f"$.{path}"
            )
        )
        for name, (path, data_type) in paths.items()
    }
    return decode(rows, column, into="_doc").withColumns(extracted_columns).drop("_doc")


def first_elements(rows: DataFrame, fields: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add a string column per ``name: (array, field)`` with that field of the array's first element."""
    return rows.withColumns(
        {
            name: variants.get_path(_cast_to_variant(array), f"$[0].{field}", "string")
            for name, (array, field) in fields.items()
        }
    )


def add_fallback_fields(
    rows: DataFrame, source_columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a string column per ``name: (primary, fallback)``, using ``primary`` if truthy and ``fallback`` otherwise."""
    return rows.withColumns(
        {
            name: F.when(
                variants.truthy(_cast_to_variant(primary)), _cast_to_string(primary)
            ).otherwise(_cast_to_string(fallback))
            for name, (primary, fallback) in source_columns.items()
        }
    )


def fill_defaults(
    rows: DataFrame,
    defaults: Mapping[str, Any],
    on: Literal["missing", "null"] = "null",
) -> DataFrame:
    """Cast each column to string or double to match its default, and fill missing values with that default.

    ``on="missing"`` fills only absent fields; ``on="null"`` also fills JSON nulls. In both modes, a value that is
    present but cannot be converted yields null.
    """
    if on not in ("missing", "null"):
        raise ValueError(f"on must be 'missing' or 'null', not {on!r}")

    def apply_default(value: Column, default: Any) -> Column:
        is_missing = (
            F.isnull(value)
            if on == "missing"
            else F.isnull(value) | F.is_variant_null(value)
        )
        return F.when(is_missing, default).otherwise(
            CONVERTERS["string" if isinstance(default, str) else "double"](value)
        )

    return rows.withColumns(
        {
            name: apply_default(_cast_to_variant(name), default)
            for name, default in defaults.items()
        }
    )


def numeric_amounts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert numbers to unrounded doubles and true to 1. All other values, including numeric strings, become 0."""
    return _apply_rule(
        rows,
        columns,
        lambda value: F.coalesce(variants.number(value, strings=False), F.lit(0.0)),
    )


def join_names(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Join arrays of name parts with spaces, skipping nulls. Cast other values to string, using ``''`` for null."""

    def join_parts(value: Column) -> Column:
        return F.coalesce(
            F.array_join(variants.try_cast(value, "array<string>"), " "),
            variants.text(value),
            F.lit(""),
        )

    return _apply_rule(rows, columns, join_parts)


def count_children(rows: DataFrame, arrays: Mapping[str, str]) -> DataFrame:
    """Add a column per ``name: array`` with the array length, or 0 if the value is missing or not an array."""
    return rows.withColumns(
        {
            name: F.coalesce(variants.array_length(_cast_to_variant(array)), F.lit(0))
            for name, array in arrays.items()
        }
    )


def nan_to_null(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null, since most databases reject NaN. Defaults to all floating-point columns."""
    if columns is None:
        columns = [
            name for name, data_type in rows.dtypes if data_type in ("double", "float")
        ]
    return rows.withColumns(
        {name: F.expr(f"IF(isnan(`{name}`), NULL, `{name}`)") for name in columns}
    )


def round_amounts(
    rows: DataFrame, columns: Sequence[str], default: float | None = None
) -> DataFrame:
    """Convert numbers, numeric strings and booleans to doubles rounded to two decimal places.

    Other values become ``default``, except the string ``"nan"``, which marks an unknown amount and becomes null.
    """

    def round_amount(value: Column) -> Column:
        amount = round_two_decimals(variants.number(value))
        if default is None:
            return amount
        is_nan_string = variants.is_string(value) & strip(variants.text(value)).rlike(
            r"(?i)\A[+-]?nan\z"
        )
        return F.coalesce(amount, F.when(~is_nan_string, float(default)))

    return _apply_rule(rows, columns, round_amount)


def coerce_integers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert columns to bigint.

    Numbers are truncated toward zero, integer strings are parsed, booleans become 1 or 0, and other values become null.
    """
    return _apply_rule(rows, columns, variants.whole_number)


def coerce_bits(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert truthy values to 1 and falsy values to 0. Missing and null values yield null."""
    return _apply_rule(
        rows,
        columns,
        lambda value: F.when(
            F.isnotnull(variants.text(value)), variants.truthy(value).cast("int")
        ),
    )


def coerce_flags(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert columns to non-null booleans. Any truthy value, including the string ``"false"``, becomes true."""
    return _apply_rule(rows, columns, variants.truthy)


def string_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast keys to untrimmed strings so that 7 matches ``"7"``. Missing keys become ``'None'``."""
    return rows.withColumns(
        {
            name: F.coalesce(_cast_to_string(name), F.lit(MISSING_KEY))
            for name in columns
        }
    )


def parse_dates(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a date column per ``name: source``, null if parsing fails. Dates and timestamps pass through unchanged."""
    dtypes = dict(rows.dtypes)
    return rows.withColumns(
        {
            name: (
                F.col(source)
                if dtypes[source].startswith(("date", "timestamp"))
                else parse_date(_cast_to_string(source))
            )
            for name, source in columns.items()
        }
    )


def fill_surrogate_ids(
    rows: DataFrame, column: str, lineage: Sequence[str], trim: bool = True
) -> DataFrame:
    """Replace null or blank IDs with a hash of the ``lineage`` columns, which is stable across reruns and task retries."""
    if not lineage:
        raise ValueError("Surrogate ids need lineage columns that tell the rows apart")
    raw_id = _cast_to_string(column)
    valid_id = trim_to_null(raw_id) if trim else F.when(strip(raw_id) != "", raw_id)
    return rows.withColumn(
        column, F.coalesce(valid_id, F.sha2(F.to_json(F.struct(*lineage)), 256))
    )


def fill_sentinel_ids(
    rows: DataFrame, column: str, sentinel: str = MISSING_ITEM_ID
) -> DataFrame:
    """Trim whitespace from IDs and replace null or blank IDs with ``sentinel``."""
    return rows.withColumn(
        column, F.coalesce(trim_to_null(_cast_to_string(column)), F.lit(sentinel))
    )


def conform_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Names must match exactly; missing columns are null."""
    aliases = {name: f"_{i}" for i, name in enumerate(rows.columns)}
    aliased_df = rows.toDF(*[f"_{i}" for i in range(len(rows.columns))])
    return aliased_df.selectExpr(
        *[
            f"TRY_CAST({aliases.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def filter_created_since(
    rows: DataFrame, column: str, start_date: datetime.date
) -> DataFrame:
    """Return rows whose date or timestamp ``column`` is on or after ``start_date``."""
    return rows.filter(F.col(column) >= F.lit(start_date))


def filter_created_until(
    rows: DataFrame, column: str, as_of: datetime.date | Column, lag_days: int = 1
) -> DataFrame:
    """Return rows whose date or timestamp ``column`` falls on or before the day ``as_of`` minus ``lag_days``."""
    return rows.filter(
        F.col(column) < F.date_sub(F.lit(as_of).cast("date"), lag_days - 1)
    )
