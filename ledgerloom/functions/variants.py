"""Column functions for parsing loosely typed JSON values stored as VARIANT.

A missing field is SQL null and a JSON null is a variant null, so the two remain distinct, as do ``5`` and ``"5"``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions import ColumnOrName
from ledgerloom.functions.numbers import finite_or_null, parse_decimal, parse_integer

# JSON values treated as falsy, serialized as compact JSON.
FALSY_JSON_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# Maps the first three letters of a value's Spark type to its JSON type.
JSON_TYPES_BY_PREFIX = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
}


def get_path(
    value: ColumnOrName, path: str | Column, as_type: str = "variant"
) -> Column:
    """Extract the value at ``path``, e.g. ``$.prices[0].value``; null on a missing path or container type mismatch."""
    return F.try_variant_get(value, path, as_type)


def try_cast(value: ColumnOrName, as_type: str) -> Column:
    """Cast ``value`` to a Spark type. Within structs and arrays, only the values that fail to cast become null."""
    return get_path(value, "$", as_type)


def text(value: ColumnOrName) -> Column:
    """Return strings unchanged and other values as compact JSON; null if the value is missing or null."""
    return try_cast(value, "string")


def json_type(value: ColumnOrName) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; SQL null for a missing value."""
    type_map = F.expr(
        "map("
        + ", ".join(
            f"'{prefix}', '{name}'" for prefix, name in JSON_TYPES_BY_PREFIX.items()
        )
        + ")"
    )
    return F.try_element_at(type_map, F.substring(F.schema_of_variant(value), 1, 3))


def _has_spark_type(value: ColumnOrName, spark_type: str) -> Column:
    return F.equal_null(F.schema_of_variant(value), F.lit(spark_type))


def is_string(value: ColumnOrName) -> Column:
    """Return whether the value is a JSON string; never null."""
    return _has_spark_type(value, "STRING")


def is_object(value: ColumnOrName) -> Column:
    """Return whether the value is a JSON object, without traversing its fields; never null."""
    return F.isnotnull(try_cast(value, "struct<>"))


def array_length(value: ColumnOrName) -> Column:
    """Return the length of an array without copying its elements; null for non-arrays."""
    return F.array_size(try_cast(value, "array<struct<>>")).cast("bigint")


def truthy(value: ColumnOrName) -> Column:
    """Return whether the value is present and not in :data:`FALSY_JSON_VALUES`; ``"0"`` and ``"false"`` are truthy."""
    return ~F.coalesce(F.to_json(value), F.lit("null")).isin(*FALSY_JSON_VALUES)


def is_non_empty_container(value: ColumnOrName) -> Column:
    """Return whether the value is a non-empty array or object; never null."""
    return F.coalesce(F.to_json(value).rlike(r"\A[\[{][^\]}]"), F.lit(False))


def number(value: ColumnOrName, strings: bool = True, booleans: bool = True) -> Column:
    """Parse a finite double from a JSON number or, if enabled, a numeric string or boolean (1 or 0); otherwise null."""
    parsed = F.when(is_string(value), parse_decimal(text(value)) if strings else None)
    if not booleans:
        parsed = parsed.when(_has_spark_type(value, "BOOLEAN"), None)
    return finite_or_null(parsed.otherwise(try_cast(value, "double")))


def amount(value: ColumnOrName) -> Column:
    """Parse a monetary amount from a JSON number or numeric string; booleans become null."""
    return number(value, booleans=False)


def whole_number(value: ColumnOrName) -> Column:
    """Cast to bigint: truncate numbers toward zero, parse integer strings, map booleans to 1 or 0; otherwise null."""
    return F.when(is_string(value), parse_integer(text(value))).otherwise(
        try_cast(value, "bigint")
    )


def strict_integer(value: ColumnOrName) -> Column:
    """Return the value if it is a JSON integer literal, otherwise null."""
    return F.when(_has_spark_type(value, "BIGINT"), try_cast(value, "bigint"))


def strict_boolean(value: ColumnOrName) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return F.when(_has_spark_type(value, "BOOLEAN"), try_cast(value, "boolean"))
