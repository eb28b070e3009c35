"""The sales fact table and its aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.numbers import to_money, money_sum
from ledgerloom.operators.graph import trace_roots
from ledgerloom.operators.keyed import (
    get_earliest_per_key,
    semi_join,
    get_latest_per_key,
    lookup_join,
)
from ledgerloom.workspace import materialize

FACT_COLUMNS = (
    *("invoice_id", "item_id", "invoice_day", "document_type"),
    *("customer_id", "customer_found", "customer_state_name", "customer_city_name"),
    *("product_code", "product_found", "category_name", "brand"),
    *(
        "seller_name",
        "warehouse_name",
        "item_quantity",
        "item_total",
        "item_tax",
        "item_discount",
    ),
)

CUBE_DIMENSIONS = ("month", "category_name", "customer_state_name")

# Every grouping set is a prefix of one of these sort orders, so three sorts cover all eight levels.
_ROLLUP_ORDERS = (
    CUBE_DIMENSIONS,
    ("category_name", "customer_state_name"),
    ("customer_state_name", "month"),
)


def _deduplicate_dimension(
    dimension_df: DataFrame, key_col: str, match_flag_col: str, *attributes: str
) -> DataFrame:
    """Keep one row per key from its latest load, breaking ties by ``attributes`` ascending, nulls last."""
    sort_expr = ", ".join(f"{name} IS NULL, {name}" for name in attributes)
    candidates_df = dimension_df.selectExpr(
        key_col, "loaded_at", *attributes, f"struct({sort_expr}) AS preference"
    )
    deduplicated_df = get_latest_per_key(
        get_earliest_per_key(candidates_df, [key_col, "loaded_at"], ["preference"]),
        [key_col],
        ["loaded_at"],
    )
    return deduplicated_df.selectExpr(key_col, *attributes, f"true AS {match_flag_col}")


def sales_fact(
    lines_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Enrich each invoice line with the customer's location and the product's category and brand.

    Duplicate or missing join keys in the staging tables never duplicate or drop a line.
    """
    lines_df = lines_df.withColumnsRenamed(
        {"day": "invoice_day", "product_id": "product_code"}
    )
    customers_df = customers_df.filter("customer_id IS NOT NULL")
    customer_dim_df = _deduplicate_dimension(
        customers_df,
        "customer_id",
        "customer_found",
        "customer_state_name",
        "customer_city_name",
    )
    products_df = products_df.filter("product_code != ''")
    product_dim_df = _deduplicate_dimension(
        products_df, "product_code", "product_found", "category_name", "brand"
    )
    joined_df = lookup_join(
        lookup_join(lines_df, customer_dim_df, ["customer_id"]),
        product_dim_df,
        ["product_code"],
    )
    output_cols = [name for name in FACT_COLUMNS if name in joined_df.columns]
    return joined_df.fillna(False, ["customer_found", "product_found"]).selectExpr(
        *output_cols
    )


def _grouping_id(dimensions: Sequence[str]) -> int:
    return sum(
        2**bit
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
        if name not in dimensions
    )


def build_sales_cube(fact_df: DataFrame) -> DataFrame:
    """Build a cube of line counts, revenue and exact distinct invoices and customers by month, category and state.

    ``level`` is the grouping id: it adds 4 if month is rolled up, 2 for category and 1 for state.

    A plain cube with two distinct counts would shuffle every line 24 times. Instead, each invoice and customer is
    pre-aggregated to the finest grain, so its row count is bounded by the cube size. Its first row in each group at
    each level is then flagged, and summing the flags gives the distinct counts.
    """
    members_df = fact_df.withColumns(
        {"month": month_start("invoice_day"), "amount": to_money("item_total")}
    ).selectExpr(
        *CUBE_DIMENSIONS,
        "stack(2, true, invoice_id, 1, amount, false, customer_id, 0, NULL) AS (is_invoice, member, lines, revenue)",
    )
    sum_exprs = [F.expr("sum(lines) AS lines"), F.expr("sum(revenue) AS revenue")]
    by_member_cell = members_df.filter("is_invoice OR member IS NOT NULL").groupBy(
        "is_invoice", "member", *CUBE_DIMENSIONS
    )
    member_window = Window.partitionBy("is_invoice", "member")
    first_row_flags = {
        _grouping_id([]): F.row_number().over(member_window.orderBy(*_ROLLUP_ORDERS[0]))
        == 1
    }
    for sort_cols in _ROLLUP_ORDERS:
        for depth in range(1, len(sort_cols) + 1):
            group_key = F.struct(*sort_cols[:depth])
            first_row_flags[_grouping_id(sort_cols[:depth])] = ~F.equal_null(
                group_key, F.lag(group_key).over(member_window.orderBy(*sort_cols))
            )
    flag_cols = [f"first_{level}" for level in sorted(first_row_flags)]
    flagged_df = by_member_cell.agg(*sum_exprs).withColumns(
        {f"first_{level}": flag for level, flag in first_row_flags.items()}
    )
    cells_df = flagged_df.groupBy("is_invoice", *CUBE_DIMENSIONS).agg(
        *sum_exprs, *[F.count_if(name).alias(name) for name in flag_cols]
    )

    def count_distinct_members(condition: str) -> Column:
        return F.expr(
            f"array({', '.join(f'sum(IF({condition}, {name}, 0))' for name in flag_cols)})[grouping_id()]"
        )

    cube_df = cells_df.cube(*CUBE_DIMENSIONS).agg(
        F.expr("CAST(grouping_id() AS INT) AS level"),
        count_distinct_members("is_invoice").alias("invoices"),
        count_distinct_members("NOT is_invoice").alias("customers"),
        *sum_exprs,
    )
    return cube_df.selectExpr(
        "level",
        *CUBE_DIMENSIONS,
        "lines",
        "invoices",
        "customers",
        "double(coalesce(revenue, 0)) AS revenue",
    )


def summarize_taxes(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Aggregate revenue, tax, discounts and untaxed line counts by month, document type and tax classification."""
    by_product = products_df.filter("product_code != ''").groupBy(
        F.expr("product_code AS product_id")
    )
    classified_df = lookup_join(
        lines_df,
        by_product.agg(F.expr("min(tax_classification) AS tax_classification")),
        ["product_id"],
    )
    return classified_df.groupBy(
        month_start("day").alias("month"), "document_type", "tax_classification"
    ).agg(
        F.expr("count(1) AS lines"),
        money_sum("item_total").cast("double").alias("revenue"),
        money_sum("item_tax").cast("double").alias("tax"),
        money_sum("item_discount").cast("double").alias("discount"),
        F.expr("count_if(item_tax = 0 AND item_total != 0) AS untaxed_lines"),
    )


def compute_seller_monthly_sales(lines_df: DataFrame) -> DataFrame:
    """Compute each seller's monthly revenue, share of the monthly total, and prior-month and year-to-date revenue."""
    by_seller_month = lines_df.filter("day IS NOT NULL").groupBy(
        "seller_name", month_start("day").alias("month")
    )
    monthly_df = materialize(
        by_seller_month.agg(
            F.expr("count(DISTINCT invoice_id) AS invoices"),
            money_sum("item_total").alias("revenue"),
        )
    )
    totals_df = monthly_df.groupBy("month").agg(F.expr("sum(revenue) AS total"))
    month_window = Window.partitionBy("seller_name").orderBy(
        F.expr("year(month) * 12 + month(month)")
    )
    previous_revenue = F.sum("revenue").over(month_window.rangeBetween(-1, -1))
    ytd_window = Window.partitionBy("seller_name", F.year("month")).orderBy("month")
    return lookup_join(monthly_df, totals_df, ["month"]).select(
        "seller_name",
        "month",
        "invoices",
        F.expr("double(revenue) AS revenue"),
        F.expr("try_divide(double(revenue), double(total)) AS share"),
        F.coalesce(previous_revenue, F.lit(0)).cast("double").alias("previous_revenue"),
        F.sum("revenue").over(ytd_window).cast("double").alias("year_to_date"),
    )


def resolve_correction_chains(lines_df: DataFrame) -> DataFrame:
    """Follow each document's references back to the original invoice and compute the net amount of each chain.

    A document consists of all lines with the same invoice number. If its references lead to a cycle, it has no root.
    """
    by_edge = lines_df.filter("invoice_number IS NOT NULL").groupBy(
        F.expr("invoice_number AS node"), F.expr("reference_number AS parent")
    )
    edges_df = materialize(by_edge.agg(money_sum("item_total").alias("amount")))
    valid_edges_df = semi_join(
        edges_df.filter("parent IS NOT NULL"),
        edges_df.selectExpr("node AS parent"),
        ["parent"],
    )
    roots_df = trace_roots(
        valid_edges_df.groupBy("node").agg(F.expr("min(parent) AS parent"))
    )
    documents_df = edges_df.groupBy("node").agg(F.expr("sum(amount) AS amount"))
    resolved_df = lookup_join(
        documents_df,
        roots_df.selectExpr("node", "struct(root, depth) AS walk"),
        ["node"],
    ).selectExpr(
        "node AS invoice_number",
        "IF(walk IS NULL, node, walk.root) AS root_number",
        "CAST(IF(walk IS NULL, 0, walk.depth) AS INT) AS depth",
        "walk IS NOT NULL AND walk.root IS NULL AS looped",
        "amount",
    )
    chain_totals_df = (
        resolved_df.filter("NOT looped")
        .groupBy("root_number")
        .agg(F.expr("double(sum(amount)) AS chain_amount"))
    )
    return lookup_join(resolved_df, chain_totals_df, ["root_number"]).withColumn(
        "amount", F.expr("double(amount)")
    )


def find_restated_sales(lines_df: DataFrame) -> DataFrame:
    """Find invoices whose line count or revenue for a month has changed since that month closed.

    ``lines_df`` holds the distinct lines of all loads. A month closes at the start of the second day of the next month.
    ``change`` is ``added`` if the invoice was not in the month at close, ``moved`` if it no longer is, else ``edited``.
    """
    versions = lines_df.groupBy(
        "invoice_id", "loaded_at", month_start("day").alias("month")
    )
    versions = materialize(
        versions.agg(
            F.struct(
                F.expr("count(1) AS lines"), money_sum("item_total").alias("revenue")
            ).alias("sales")
        )
    )
    # Only an invoice's last load between two closes matters, which limits the join fan-out to one load per period.
    load_period = month_start(F.date_sub(F.to_date("loaded_at"), 1))
    latest_loads_df = (
        versions.groupBy("invoice_id", load_period)
        .agg(F.expr("max(loaded_at) AS loaded_at"))
        .select("invoice_id", "loaded_at")
    )
    invoice_months_df = (
        versions.filter("month IS NOT NULL").select("month", "invoice_id").distinct()
    )
    comparison_df = (
        lookup_join(invoice_months_df, latest_loads_df, ["invoice_id"])
        .groupBy("month", "invoice_id")
        .agg(
            F.expr(
                "max(loaded_at) FILTER (WHERE to_date(loaded_at) <= add_months(month, 1)) AS closed_at"
            ),
            F.expr("max(loaded_at) AS current_at"),
        )
    )
    for snapshot in ("closed", "current"):
        snapshot_df = versions.withColumnsRenamed(
            {"loaded_at": f"{snapshot}_at", "sales": f"{snapshot}_sales"}
        )
        comparison_df = lookup_join(
            comparison_df, snapshot_df, ["month", "invoice_id", f"{snapshot}_at"]
        )
    return comparison_df.filter("NOT closed_sales <=> current_sales").selectExpr(
        "month",
        "invoice_id",
        "coalesce(closed_sales.lines, 0) AS closed_lines",
        "coalesce(current_sales.lines, 0) AS current_lines",
        "coalesce(double(closed_sales.revenue), 0) AS closed_revenue",
        "coalesce(double(current_sales.revenue), 0) AS current_revenue",
        "CASE WHEN closed_lines = 0 THEN 'added' WHEN current_lines = 0 THEN 'moved' ELSE 'edited' END AS change",
    )
