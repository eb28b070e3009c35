"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.session import unless_set
from ledgerloom.sources.frames import create_small_df

# ASCII whitespace characters used as word delimiters.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. A single-character delimiter avoids a regex match per word."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def document_key() -> Column:
    """Build a compact, non-null join key from the document id and a hash of its text."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lowercase ``name`` until no column name in ``df`` equals or ends with it."""
    while any(column.lower().endswith(name) for column in df.columns):
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, evaluating the struct once per row."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def index_range(count: Column) -> Column:
    """Return the integers in [0, ``count``), or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride is O(n log n), whereas appending would be O(n^2)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values,
        lambda array: F.aggregate(
            index_range(F.length(F.bin(F.size(array)))), array, scan_step
        ),
    )


def large_literal(value: Any, data_type: str) -> Column:
    """Build a large constant by sending it to the JVM as one JSON string, which the optimizer folds into a literal."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def subquery_constant(spark: SparkSession, value: Any, data_type: str) -> Column:
    """Wrap a multi-megabyte constant in a scalar subquery. Add columns using it with :func:`with_subquery_constants`.

    A literal would be inlined in every query plan description, which the session retains after the query ends.
    """
    return create_small_df(
        spark, [{"value": value}], StructType.fromDDL(f"value {data_type}")
    ).scalar()


def with_subquery_constants(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace the column ``name``, allowing :func:`subquery_constant` inside its higher-order functions."""
    # Spark disallows subqueries there because they cannot reference lambda variables. Constants do not need to.
    conf = {
        "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true"
    }
    with unless_set(df.sparkSession, conf):
        return df.withColumn(name, value)
