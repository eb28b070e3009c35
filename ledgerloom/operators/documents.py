"""Strictly parse JSON documents into the schema a job needs, in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from ledgerloom.functions import evaluate_once, variants

# Columns that identify a record's origin. Each record table has only those that apply to its source.
LINEAGE_COLUMNS = (
    "record_id",
    "response_id",
    "run_id",
    "entity",
    "page",
    "attempt",
    "pos",
)

# Rejection reason for valid JSON that exceeds Spark's VARIANT limits.
OVER_LIMIT = "over_limit"

_UNLIMITED_JSON_OPTIONS = {
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
    **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "false"),
}
# The parser has no option to raise the key length limit.
_LONG_KEY_PATTERN = r'"[^"]{50000,}+"\s*:'


def decode(
    df: DataFrame, column: str, schema: str = "variant", into: str = "record"
) -> DataFrame:
    """Parse the JSON string or VARIANT in ``column`` as the Spark type ``schema`` and add it as column ``into``.

    The result is null for invalid JSON or a value incompatible with ``schema``, such as an array where a struct is
    expected. A nested mismatch nulls only that field. Field names must match exactly, and duplicate keys resolve to the
    last value. Declare a leaf as ``string`` to read any value as text, or as ``variant`` to preserve its JSON type.
    """
    if is_variant(df, column):
        value = variants.try_cast(column, schema)
    else:
        df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        # The parser ignores trailing content after a complete value, so append a sentinel and check that it is parsed
        # next. Using the input's own hash as the sentinel prevents the input from spoofing it.
        sentinel = f"xxhash64(`{column}`)"
        df = df.withColumn(
            "_boxed",
            F.expr(f"try_parse_json(concat('[', `{column}`, ',', {sentinel}, ']'))"),
        )
        is_fully_parsed = F.expr(
            f"try_variant_get(_boxed, '$[1]', 'bigint') = {sentinel}"
        )
        value = F.when(is_fully_parsed, variants.get_path("_boxed", "$[0]", schema))
    return df.withColumn(into, evaluate_once(value)).drop("_boxed")


def is_over_limit(column: str) -> Column:
    """Check whether a string that :func:`decode` rejected is a JSON object that exceeds the parser's limits.

    The limits are 20 million characters per string, 50,000 characters per key, 1,000 digits per number and a nesting
    depth of 1,000. This check bypasses them and scans the text without materializing its values.
    """
    wrapped_json = F.expr(
        f"""concat('{{"content":', `{column}`, ',"mark":', xxhash64(`{column}`), '}}')"""
    )
    is_valid_json = F.from_json(wrapped_json, "mark bigint", _UNLIMITED_JSON_OPTIONS)[
        "mark"
    ] == F.xxhash64(column)
    return F.col(column).rlike(r"\A\s*\{") & (
        is_valid_json | F.col(column).rlike(_LONG_KEY_PATTERN)
    )


def is_variant(df: DataFrame, column: str) -> bool:
    """Return whether ``column`` has the VARIANT type."""
    return isinstance(df.schema[column].dataType, VariantType)


def get_lineage_columns(records: DataFrame) -> list[str]:
    """Return the :data:`LINEAGE_COLUMNS` present in ``records``."""
    return [name for name in LINEAGE_COLUMNS if name in records.columns]


def get_passthrough_columns(records: DataFrame) -> list[str]:
    """Return the columns preserved by flattening: all except the document and the columns added by validation."""
    return [
        name
        for name in records.columns
        if name not in ("doc", "record", "reason", "item_pos")
    ]


def nullify_valid_docs(validated_df: DataFrame) -> DataFrame:
    """Set ``doc`` to null on valid records to reduce cache size. Only malformed records still need it."""
    return validated_df.withColumn("doc", F.expr("IF(reason IS NULL, NULL, doc)"))


def select_rejects(validated_df: DataFrame) -> DataFrame:
    """Return records that failed validation, with lineage, ``reason``, ``item_pos`` and ``doc`` as a JSON string."""
    item_pos_expr = (
        "item_pos"
        if "item_pos" in validated_df.columns
        else "CAST(NULL AS INT) AS item_pos"
    )
    rejected_df = validated_df.filter("reason IS NOT NULL").selectExpr(
        *get_lineage_columns(validated_df), "reason", item_pos_expr, "doc"
    )
    if is_variant(validated_df, "doc"):
        return rejected_df.withColumn("doc", F.to_json("doc"))
    exceeds_limit = F.expr("reason = 'not_object'") & is_over_limit("doc")
    return rejected_df.withColumn(
        "reason", F.when(exceeds_limit, OVER_LIMIT).otherwise(F.col("reason"))
    )
