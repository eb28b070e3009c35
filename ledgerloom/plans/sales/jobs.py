"""Sales reporting jobs. Those that read staging count each invoice once, using its latest load."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import customers, estimates, products, receivables, sales
from ledgerloom.functions.dates import month_label
from ledgerloom.operators.lines import get_distinct_lines
from ledgerloom.plans.outputs import open_output_target
from ledgerloom.sources.tables import read_lines, read_table

SCORING_DAY = datetime.date(2023, 7, 1)
LAST_SALES_DAY = datetime.date(2024, 3, 31)
AGING_DAY = datetime.date(2024, 4, 1)


def _build_fact(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    lines = read_lines(
        spark,
        data_dir,
        "invoice_id",
        "day",
        "customer_id",
        "product_id",
        "item_total",
        *extra_columns
    )
    dimensions = (
        read_table(spark, data_dir, name) for name in ("stg_customers", "stg_products")
    )
    return sales.sales_fact(lines, *dimensions)


def build_sales_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the three staging tables into a typed sales fact table, and write it partitioned by invoice month."""
    attributes = ("item_id", "document_type", "seller_name", "warehouse_name")
    measures = ("item_quantity", "item_tax", "item_discount")
    fact = _build_fact(spark, data_dir, *attributes, *measures).withColumn(
        "month", month_label("invoice_day")
    )
    return (
        open_output_target(spark, out_dir, "sales_fact")
        .replace(fact, ["month"])
        .drop("month")
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of month, product category and customer state, with subtotals."""
    return sales.build_sales_cube(_build_fact(spark, data_dir))


def tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly sales, tax and discounts by document type and tax classification."""
    lines = read_lines(
        spark,
        data_dir,
        "day",
        "document_type",
        "product_id",
        "item_total",
        "item_tax",
        "item_discount",
    )
    return sales.summarize_taxes(lines, read_table(spark, data_dir, "stg_products"))


def seller_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's monthly revenue, share of the monthly total and year-to-date revenue."""
    return sales.compute_seller_monthly_sales(
        read_lines(spark, data_dir, "invoice_id", "seller_name", "day", "item_total")
    )


def correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace credit and debit notes back to the original invoice, and net the amounts of each chain."""
    return sales.resolve_correction_chains(
        read_lines(spark, data_dir, "invoice_number", "reference_number", "item_total")
    )


def restated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the invoices whose late or repeated loads changed a month's sales after that month was closed."""
    return sales.find_restated_sales(
        get_distinct_lines(
            read_table(spark, data_dir, "stg_invoices"), "day", "item_total"
        )
    )


def top_products_by_month(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Rank the best-selling products of each month by net revenue."""
    lines = read_lines(
        spark, data_dir, "day", "product_id", "item_total", "item_quantity"
    )
    return products.rank_top_products_by_month(lines, top)


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.classify_products_abc(
        read_lines(spark, data_dir, "product_id", "item_total")
    )


def stock_cover(
    spark: SparkSession, data_dir: str, last_day: datetime.date = LAST_SALES_DAY
) -> DataFrame:
    """Compute each product's days of stock cover at its recent sales rate, to identify stock-outs and dead stock."""
    records = (
        read_table(spark, data_dir, name)
        for name in ("product_records", "invoice_records")
    )
    return products.compute_stock_cover(*records, last_day)


def basket_rules(spark: SparkSession, data_dir: str, min_baskets: int = 3) -> DataFrame:
    """Mine association rules for products bought on the same invoice, with confidence and lift."""
    return products.mine_association_rules(
        read_lines(spark, data_dir, "invoice_id", "product_id", "item_quantity"),
        min_baskets,
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: datetime.date = SCORING_DAY
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        read_lines(spark, data_dir, "customer_id", "invoice_id", "day", "item_total"),
        as_of,
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first-purchase month."""
    return customers.compute_cohort_retention(
        read_lines(spark, data_dir, "customer_id", "day", "item_quantity")
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AGING_DAY
) -> DataFrame:
    """Report each customer's outstanding balance by invoice age."""
    balances = receivables.compute_invoice_balances(
        read_table(spark, data_dir, "invoice_records")
    )
    return receivables.compute_receivables_aging(balances, as_of)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly payments by method, and report what is missed by reading only each invoice's first payment."""
    return receivables.compute_payment_method_mix(
        read_table(spark, data_dir, "payment_responses")
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write customer sketches by month and warehouse, and use them to estimate distinct customers at every level."""
    sketches = estimates.build_customer_sketches(
        read_table(spark, data_dir, "stg_invoices")
    )
    return estimates.estimate_active_customers(
        open_output_target(spark, out_dir, "customer_sketches").replace(sketches)
    )


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice value per warehouse."""
    lines = read_lines(
        spark, data_dir, "invoice_id", "warehouse_name", "document_type", "item_total"
    )
    return estimates.estimate_invoice_quantiles(lines)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent customer and product ids in invoice staging, such as the counter-sale account."""
    return estimates.find_frequent_keys(
        read_table(spark, data_dir, "stg_invoices"), ["customer_id", "product_id"]
    )
