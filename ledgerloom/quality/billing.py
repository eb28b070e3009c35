"""Billing audits: invoice number gaps, double billing and price anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.numbers import to_money, money_sum
from ledgerloom.functions.text import content_fingerprint
from ledgerloom.operators.keyed import lookup_join
from ledgerloom.operators.ordered import (
    assign_range_blocks,
    lag_value,
    add_window_measures,
    sum_before,
)
from ledgerloom.workspace import materialize

# Matches the trailing digits of an invoice number, unless there are enough to risk overflowing a bigint.
SERIAL_PATTERN = r"(?<![0-9])[0-9]{1,18}\z"


def number_gaps(staged: DataFrame) -> DataFrame:
    """Find ranges of missing serials between the minimum and maximum. All prefixes share one sequence."""
    serials = staged.select(
        F.regexp_substr("invoice_number", F.lit(SERIAL_PATTERN))
        .cast("bigint")
        .alias("serial")
    )
    blocks = assign_range_blocks(serials.dropna().distinct(), "serial")
    return (
        add_window_measures(blocks, [], ["serial"], before=lag_value("serial"))
        .filter("serial > before + 1")
        .selectExpr(
            "before + 1 AS gap_start",
            "serial - 1 AS gap_end",
            "serial - before - 1 AS missing",
        )
    )


def find_double_billed_invoices(lines: DataFrame) -> DataFrame:
    """Find invoices with the same multiset of lines, compared on customer, day, product, quantity and total.

    An invoice's fingerprint is the sum of its lines' 128-bit fingerprints, which avoids collecting them into a list.
    """
    valid_lines = lines.filter(
        "day IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL"
    )
    fingerprint = content_fingerprint(
        "customer_id", "day", "product_id", "item_quantity", "item_total"
    ).alias("content")
    amount = money_sum("item_total").cast("double").alias("amount")
    invoices = materialize(valid_lines.groupBy("invoice_id").agg(fingerprint, amount))
    groups = invoices.groupBy("content").agg(
        F.expr("min(invoice_id) AS group_id"), F.expr("count(1) AS group_size")
    )
    duplicates = lookup_join(
        invoices, groups.filter("group_size > 1"), ["content"], "inner"
    )
    return duplicates.select("invoice_id", "group_id", "group_size", "amount")


def list_price_at_sale(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Join each priced, dated line to its product code's latest list price fetched on or before the sale date.

    The as-of join runs on one row per code and day, so window size is bounded by the date range, not sales volume.
    """
    day = parse_date("invoice_date").alias("invoice_day")
    dated_lines = lines.select("record_id", "item_pos", "product_id", day, "item_price")
    sales = materialize(
        dated_lines.filter(
            "product_id IS NOT NULL AND invoice_day IS NOT NULL AND item_price > 0"
        )
    )
    join_keys = ["product_id", "invoice_day"]
    price_history = products.filter(
        "product_price > 0 AND product_code IS NOT NULL"
    ).selectExpr(
        "product_code AS product_id",
        "CAST(fetched_at AS DATE) AS invoice_day",
        "struct(fetched_at, record_id, product_price) AS listed",
    )
    by_product_day = price_history.unionByName(
        sales.select(*join_keys), allowMissingColumns=True
    ).groupBy(*join_keys)
    as_of_prices = by_product_day.agg(F.max("listed").alias("listed")).withColumn(
        "listed",
        F.max("listed").over(Window.partitionBy("product_id").orderBy("invoice_day")),
    )
    return lookup_join(sales, as_of_prices, join_keys).selectExpr(
        *sales.columns,
        "listed.product_price AS list_price",
        "listed.fetched_at AS observed_at",
        "item_price / listed.product_price AS price_ratio",
    )


def price_outliers(lines: DataFrame, factor: int = 3, min_lines: int = 5) -> DataFrame:
    """Find lines priced above ``median * factor`` or below ``median / factor``, using each product's exact median.

    Prices are compared to the cent; 0 marks an unparsed price and is excluded. The median is computed from
    cumulative counts of distinct prices, which avoids collecting a product's lines in one place.
    """
    priced_lines = lines.select(
        "invoice_id", "item_id", "product_id", to_money("item_price").alias("price")
    )
    priced_lines = materialize(
        priced_lines.filter("product_id IS NOT NULL AND price > 0")
    )
    price_counts = assign_range_blocks(
        priced_lines.groupBy("product_id", "price").count(), "product_id", "price"
    )
    line_counts = (
        price_counts.groupBy("product_id")
        .agg(F.expr("sum(count) AS size"))
        .filter(f"size >= {min_lines}")
    )
    ranked = add_window_measures(
        price_counts, ["product_id"], ["price"], below=sum_before("count")
    )
    median_rows = lookup_join(ranked, line_counts, ["product_id"], "inner").filter(
        "size BETWEEN 2 * below AND 2 * (below + count)"
    )
    medians = median_rows.groupBy("product_id").agg(
        F.expr("min(price) + max(price) AS twice")
    )
    return (
        lookup_join(priced_lines, medians, ["product_id"], "inner")
        .filter(f"2 * price > {factor} * twice OR 2 * {factor} * price < twice")
        .selectExpr(
            "* EXCEPT (price, twice)",
            "double(price) AS item_price",
            "double(twice) / 2 AS median_price",
        )
        .selectExpr("*", "item_price / median_price AS price_ratio")
    )
