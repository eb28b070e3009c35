"""Staging table audits: column profiling, key integrity and drift from the source."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import money_sum
from ledgerloom.functions.text import strip
from ledgerloom.operators.cleaning import string_keys
from ledgerloom.operators.documents import decode
from ledgerloom.operators.entities import Entity
from ledgerloom.operators.keyed import (
    RECENCY_ORDER,
    anti_join,
    get_latest_per_key,
    lookup_join,
)
from ledgerloom.schemas import BOOLEAN, MISSING_KEY, TEXT, layout
from ledgerloom.sources.frames import create_small_df

_COLUMN_METADATA_SCHEMA = layout(table_name=TEXT, column_name=TEXT, is_text=BOOLEAN)


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    cast_exprs = [
        f"CAST(`{column}`{' + 0' * (dtype in ('double', 'float'))} AS STRING)"
        for column, dtype in df.dtypes
    ]
    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(cast_exprs)})) AS (place, value)"
    )
    column_name = F.get(F.lit(df.columns), "place").alias("column_name")
    counts = unpivoted.groupBy("place", "value").count()
    return counts.select(
        F.lit(table_name).alias("table_name"), column_name, "value", "count"
    )


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus blank count and maximum length for strings.

    Each table is scanned once. An empty table still produces one row per column.
    """
    value_counts = reduce(
        DataFrame.union, [_value_counts(name, df) for name, df in tables.items()]
    )
    column_stats = value_counts.groupBy("table_name", "column_name").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
        F.expr("count(value) AS distinct_values"),
        F.sum(F.when(strip("value") == "", F.col("count"))).alias("blanks"),
        F.expr("max(length(value)) AS max_length"),
    )
    metadata_rows = [
        {"table_name": name, "column_name": column, "is_text": dtype == "string"}
        for name, df in tables.items()
        for column, dtype in df.dtypes
    ]
    column_metadata = create_small_df(
        value_counts.sparkSession, metadata_rows, _COLUMN_METADATA_SCHEMA
    )
    return lookup_join(
        column_metadata, column_stats, ["table_name", "column_name"]
    ).selectExpr(
        "table_name",
        "column_name",
        *[
            f"coalesce({name}, 0) AS {name}"
            for name in ("row_count", "null_count", "distinct_values")
        ],
        "IF(is_text, coalesce(blanks, 0), NULL) AS blanks",
        "IF(is_text, CAST(max_length AS BIGINT), NULL) AS max_length",
    )


def reconcile_keys(records: DataFrame, staging_df: DataFrame, key: str) -> DataFrame:
    """Return every id in the source or staging with its row count on each side and its reconciliation state."""
    source_df = decode(records, "doc", "struct<id: string>").filter(
        "record IS NOT NULL"
    )
    all_keys = source_df.selectExpr(
        "record.id AS entity_id", "true AS delivered"
    ).union(staging_df.selectExpr(key, "false"))
    counts = (
        string_keys(all_keys, ["entity_id"])
        .groupBy("entity_id")
        .agg(
            F.expr("count_if(delivered) AS source_rows"),
            F.expr("count_if(NOT delivered) AS stored_rows"),
        )
    )
    return counts.selectExpr(
        "*",
        """CASE WHEN stored_rows = 0 THEN 'source_only'
                WHEN stored_rows > 1 THEN 'stored_repeatedly'
                WHEN source_rows = 0 THEN 'stored_only'
                ELSE 'matched' END AS state""",
    )


def find_stale_values(
    records: DataFrame, staging_df: DataFrame, entity: Entity
) -> DataFrame:
    """Count staging rows that differ from the latest source version, by id and column, with their earliest load time."""
    key = entity.key
    value_columns = [name for name in entity.layout.names if name != key]
    versions = entity.flatten(records).filter(F.col(key) != MISSING_KEY)
    latest_versions = get_latest_per_key(
        versions.selectExpr(
            key, *RECENCY_ORDER, f"struct({', '.join(value_columns)}) AS source"
        ),
        [key],
    )
    diff_sql = ", ".join(
        f"IF({name} <=> source.{name}, NULL, '{name}')" for name in value_columns
    )
    diffs = lookup_join(staging_df, latest_versions, [key], "inner").selectExpr(
        "*", f"explode(array({diff_sql})) AS column_name"
    )
    counts = (
        diffs.filter("column_name IS NOT NULL")
        .groupBy(key, "column_name", *RECENCY_ORDER)
        .agg(
            F.expr("count(1) AS stale_rows"),
            F.expr("min(loaded_at) AS first_loaded_at"),
        )
    )
    return counts.select(
        key, "column_name", "stale_rows", "first_loaded_at", "record_id", "fetched_at"
    )


def orphan_references(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find customer ids and product codes in ``lines`` that are missing from staging, with the affected revenue.

    ``loose_match`` indicates whether the value would match after trimming spaces and ignoring case.
    """
    join_keys = ["kind", "orphan_value"]
    known_keys = customers.selectExpr("'customer'", "customer_id").union(
        products.selectExpr("'product'", "product_code")
    )
    known_keys = known_keys.toDF(*join_keys)
    references = lines.selectExpr(
        "invoice_id",
        "item_total",
        "stack(2, 'customer', customer_id, 'product', product_id) AS (kind, orphan_value)",
    )
    orphans = (
        anti_join(references.filter("orphan_value IS NOT NULL"), known_keys, join_keys)
        .groupBy(*join_keys)
        .agg(
            F.expr("count(1) AS lines"),
            F.expr("count(DISTINCT invoice_id) AS invoices"),
            money_sum("item_total").cast("double").alias("revenue"),
        )
    )
    normalize_expr = "lower(trim(orphan_value)) AS loose"
    normalized_keys = known_keys.selectExpr(
        "kind", normalize_expr, "true AS found"
    ).distinct()
    matched = lookup_join(
        orphans.selectExpr("*", normalize_expr), normalized_keys, ["kind", "loose"]
    )
    return matched.selectExpr(*orphans.columns, "found IS NOT NULL AS loose_match")
