"""Approximate aggregations using mergeable sketches, for metrics where an exact result would shuffle every key."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start, parse_date
from ledgerloom.functions.numbers import money_sum

# 2 ** 14 registers give a standard error of 0.8% in 16 KB.
HLL_PRECISION = 14
# Per-partition sketches are first merged into this many buckets, so that no single task receives them all.
SKETCH_MERGE_BUCKETS = 256


def build_customer_sketches(staged_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of active customers per month and warehouse. Duplicate rows have no effect."""
    activity_df = staged_df.select(
        month_start(parse_date("invoice_date")).alias("month"),
        "warehouse_name",
        "customer_id",
    )
    by_month_warehouse = activity_df.filter(
        "month IS NOT NULL AND customer_id IS NOT NULL"
    ).groupBy("month", "warehouse_name")
    # Hash the id first, because the sketch ignores empty strings.
    return by_month_warehouse.agg(
        F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_PRECISION).alias("sketch")
    )


def estimate_active_customers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers at ``level`` 0 (month and warehouse), 1 (month), 2 (warehouse) and 3 (overall)."""
    estimates_df = sketches_df.cube("month", "warehouse_name").agg(
        F.expr("CAST(grouping_id() AS INT) AS level"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS customers"),
    )
    return estimates_df.select("level", "month", "warehouse_name", "customers")


def estimate_invoice_quantiles(lines_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimate the p50, p90 and p99 invoice value per warehouse, with a rank error of at most ``1 / accuracy``."""
    by_invoice = lines_df.filter("document_type = 'invoice'").groupBy(
        "warehouse_name", "invoice_id"
    )
    invoice_totals_df = by_invoice.agg(
        money_sum("item_total").cast("double").alias("value")
    )
    summary_df = invoice_totals_df.groupBy("warehouse_name").agg(
        F.expr("count(1) AS invoices"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("at"),
    )
    return summary_df.selectExpr(
        "warehouse_name", "invoices", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )


def find_frequent_keys(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of a column's non-null rows, in one scan with no key shuffle.

    Counts are accurate to ``max_error`` times the non-null row count, so values just below the threshold may appear.
    """
    # The sketch's count error is at most 3.5 / max_items_tracked of its input size.
    max_items_tracked = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    values_df = df.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    by_bucket = values_df.selectExpr(
        "*", f"spark_partition_id() % {SKETCH_MERGE_BUCKETS} AS lane"
    ).groupBy("column_name", "lane")
    partial_df = by_bucket.agg(
        F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
        F.expr("count(1) AS size"),
    )
    merged_df = partial_df.groupBy("column_name").agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(size) AS size"),
    )
    candidates_df = merged_df.selectExpr(
        "column_name", "size", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    frequent_df = candidates_df.filter(f"count >= size * ({min_share} - {max_error})")
    return frequent_df.selectExpr(
        "column_name", "item AS key_value", "count AS estimated_rows"
    )
