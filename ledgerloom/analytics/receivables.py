"""Accounts receivable: invoice balances, reconciliation, aging and payment method mix."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import variants
from ledgerloom.functions.dates import month_start, parse_date
from ledgerloom.functions.numbers import to_money, money_sum, money_array_sum
from ledgerloom.functions.text import trim_to_null
from ledgerloom.operators.documents import decode
from ledgerloom.operators.keyed import RECENCY_ORDER, get_latest_per_key
from ledgerloom.operators.paging import HTTP_OK

_BALANCE_SCHEMA = """struct<
    id: string, date: string, total: variant, customer: struct<id: string>,
    items: array<struct<total: variant>>, payments: array<struct<value: variant>>>"""

_PAYMENTS_SCHEMA = """struct<
    results: array<struct<id: string, date: string, payments: array<struct<name: string, value: variant>>>>>"""

AGE_BUCKETS = {
    "due_30": "age <= 30",
    "due_60": "age BETWEEN 31 AND 60",
    "due_90": "age BETWEEN 61 AND 90",
    "due_older": "age > 90",
    "undated": "age IS NULL",
}


def _sum_amounts(array_col: str) -> Column:
    return money_array_sum(F.transform(array_col, variants.amount))


def compute_invoice_balances(records_df: DataFrame) -> DataFrame:
    """Compute header, line item and payment totals, exact to the cent, from the latest record per non-null invoice id."""
    versions_df = decode(records_df, "doc", _BALANCE_SCHEMA).select(
        trim_to_null("record.id").alias("invoice_id"),
        F.expr("record.customer.id AS customer_id"),
        parse_date("record.date").alias("day"),
        to_money(variants.amount("record.total")).alias("invoice_total"),
        _sum_amounts("record.items.total").alias("items_total"),
        _sum_amounts("record.payments.value").alias("paid_total"),
        *RECENCY_ORDER,
    )
    return get_latest_per_key(
        versions_df.filter("invoice_id IS NOT NULL"), ["invoice_id"]
    )


def reconcile_invoice_totals(balances_df: DataFrame) -> DataFrame:
    """Reconcile each invoice's header total against its line items and payments, reporting the first discrepancy."""
    differences_df = balances_df.selectExpr(
        "*",
        "invoice_total - items_total AS items_gap",
        "invoice_total - paid_total AS balance",
    )
    amount_cols = ("invoice_total", "items_total", "paid_total", "items_gap", "balance")
    return differences_df.selectExpr(
        "invoice_id",
        *[f"double({name}) AS {name}" for name in amount_cols],
        """CASE WHEN invoice_total IS NULL THEN 'no_total'
                WHEN items_gap != 0 THEN 'items_differ'
                WHEN balance != 0 THEN 'balance_open'
                ELSE 'ok' END AS finding""",
    )


def compute_receivables_aging(
    balances_df: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Sum each customer's outstanding balances into aging buckets, by invoice age in days on ``as_of``."""
    receivables_df = balances_df.selectExpr(
        "customer_id",
        f"datediff(DATE '{as_of}', day) AS age",
        "coalesce(invoice_total, 0) - paid_total AS balance",
    )
    bucket_sums = [
        F.expr(f"double(sum(IF({condition}, balance, 0))) AS {name}")
        for name, condition in AGE_BUCKETS.items()
    ]
    return (
        receivables_df.filter("balance > 0")
        .groupBy("customer_id")
        .agg(F.expr("count(1) AS open_invoices"), *bucket_sums)
    )


def compute_payment_method_mix(responses_df: DataFrame) -> DataFrame:
    """Aggregate payments on each invoice's latest version by month and method, with a subtotal for first payments."""
    pages_df = decode(
        responses_df.filter(f"status = {HTTP_OK}"), "body", _PAYMENTS_SCHEMA, "content"
    )
    versions_df = pages_df.selectExpr(
        "*", "posexplode(content.results) AS (pos, invoice)"
    ).select(
        trim_to_null("invoice.id").alias("invoice_id"),
        month_start(parse_date("invoice.date")).alias("month"),
        "invoice.payments",
        "fetched_at",
        "response_id",
        "pos",
    )
    latest_df = get_latest_per_key(
        versions_df.filter("invoice_id IS NOT NULL"),
        ["invoice_id"],
        ["fetched_at", "response_id", "pos"],
    )
    payments_df = latest_df.selectExpr(
        "month", "posexplode(payments) AS (place, payment)"
    ).filter("payment IS NOT NULL")
    payment_amounts_df = payments_df.withColumn(
        "value", variants.amount("payment.value")
    )
    return payment_amounts_df.groupBy(
        "month", F.lower(trim_to_null("payment.name")).alias("method")
    ).agg(
        F.expr("count(1) AS payments"),
        money_sum("value").cast("double").alias("amount"),
        money_sum(F.expr("IF(place = 0, value, NULL)"))
        .cast("double")
        .alias("first_amount"),
    )
