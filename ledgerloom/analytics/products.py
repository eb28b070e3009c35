"""Product rankings, ABC classification, stock cover and market basket analysis."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.numbers import money_sum, quantity_sum
from ledgerloom.operators.invoices import extract_quantities_sold
from ledgerloom.operators.keyed import lookup_join
from ledgerloom.operators.ordered import (
    assign_range_blocks,
    add_window_measures,
    sum_before,
)
from ledgerloom.operators.pairs import co_occurrences
from ledgerloom.operators.products import latest_products
from ledgerloom.workspace import materialize, materialize_with_metric


def rank_top_products_by_month(lines_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` products by net revenue. Tasks keep only a local top N before the final shuffle."""
    sales_df = lines_df.filter("day IS NOT NULL AND product_id IS NOT NULL")
    totals_df = sales_df.groupBy(month_start("day").alias("month"), "product_id").agg(
        money_sum("item_total").alias("revenue"),
        quantity_sum("item_quantity").alias("quantity"),
    )
    revenue_rank = F.row_number().over(
        Window.partitionBy("month").orderBy(F.desc("revenue"), "product_id")
    )
    top_products_df = totals_df.withColumn("position", revenue_rank).filter(
        f"position <= {top_n}"
    )
    return top_products_df.selectExpr(
        "month", "position", "product_id", "double(revenue) AS revenue", "quantity"
    )


def classify_products_abc(
    lines_df: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    revenue_df = (
        lines_df.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(money_sum("item_total").alias("amount"))
    )
    positive_revenue_df, total_revenue = materialize_with_metric(
        revenue_df.filter("amount > 0"), "CAST(coalesce(sum(amount), 1) AS STRING)"
    )
    order_by = [F.desc("amount"), "product_id"]
    ranked_df = add_window_measures(
        assign_range_blocks(positive_revenue_df, *order_by),
        [],
        order_by,
        ahead=sum_before(F.lit(1)),
        held=sum_before("amount"),
    )
    return ranked_df.selectExpr(
        "product_id",
        "double(amount) AS revenue",
        "ahead + 1 AS position",
        f"double(held + amount) / {total_revenue}D AS cumulative_share",
        f"""CASE WHEN held * 100 < {total_revenue} * {a_percent} THEN 'A'
                 WHEN held * 100 < {total_revenue} * {b_percent} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def compute_stock_cover(
    product_records_df: DataFrame,
    invoice_records_df: DataFrame,
    end_date: datetime.date,
    lookback_days: int = 90,
) -> DataFrame:
    """Compute days of cover per stock-controlled product from sales in the ``lookback_days`` ending on ``end_date``.

    Invoices are deduplicated to the latest record that has lines. Products sharing a code each get that code's full sales.
    """
    recent_sales_df = extract_quantities_sold(
        invoice_records_df, end_date - datetime.timedelta(lookback_days - 1), end_date
    )
    units_sold_df = (
        recent_sales_df.filter("product_code != ''")
        .groupBy("product_code")
        .agg(quantity_sum("quantity").alias("units"))
    )
    products_df = latest_products(
        product_records_df, "product_code", "product_stock", "has_stock_control"
    )
    inventory_df = products_df.filter(
        "has_stock_control = 1 AND product_stock IS NOT NULL"
    )
    return lookup_join(inventory_df, units_sold_df, ["product_code"]).selectExpr(
        "product_id",
        "product_code",
        "product_stock",
        "coalesce(units, 0) AS units_sold",
        "CASE WHEN product_stock <= 0 THEN 'out_of_stock' WHEN units > 0 THEN 'selling' ELSE 'no_sales' END AS state",
        f"IF(product_stock > 0 AND units > 0, {lookback_days}D * product_stock / units, NULL) AS days_of_cover",
    )


def build_baskets(lines_df: DataFrame) -> DataFrame:
    """Return the distinct products (``item``) purchased on each invoice (``group``), materialized for reuse."""
    purchases_df = lines_df.filter("product_id IS NOT NULL AND item_quantity > 0")
    return materialize(
        purchases_df.selectExpr("invoice_id AS group", "product_id AS item").distinct()
    )


def mine_association_rules(lines_df: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute confidence and lift in both directions for product pairs found on at least ``min_baskets`` invoices."""
    baskets_df = build_baskets(lines_df)
    basket_count = baskets_df.select("group").distinct().count()
    support_df = baskets_df.groupBy("item").count()
    pairs_df = lookup_join(
        co_occurrences(baskets_df, min_baskets),
        support_df.toDF("item", "support"),
        ["item"],
    )
    rules_df = lookup_join(
        pairs_df, support_df.toDF("other", "other_support"), ["other"]
    ).selectExpr(
        "stack(2, item, other, support, other, item, other_support) AS (product_id, other_product_id, holding)",
        "shared",
        f"{basket_count}D * shared / (double(support) * other_support) AS lift",
    )
    return rules_df.selectExpr(
        "product_id",
        "other_product_id",
        "shared AS baskets",
        "shared / holding AS confidence",
        "lift",
    )
