"""Extract payments from standalone invoice responses, flattening each invoice with its first payment and no defaults."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import evaluate_once, variants
from ledgerloom.operators import cleaning
from ledgerloom.operators.documents import decode, select_rejects
from ledgerloom.operators.paging import HTTP_OK
from ledgerloom.sources.target import REJECTS, Target
from ledgerloom.workspace import cached, run_concurrently

FAILED_RESPONSES = "failed_responses"

INVOICE_SCHEMA = """struct<
    id: string, number: string, date: string, total: variant, seller: string,
    customer: variant, payments: variant, items: variant>"""

ITEMS_SCHEMA = """array<struct<
    id: string, code: string, description: string, quantity: variant, price: variant, total: variant>>"""

AMOUNT_COLUMNS = (
    "invoice_total",
    "payment_value",
    "item_quantity",
    "item_price",
    "item_total",
)


def check_responses(responses: DataFrame) -> DataFrame:
    """Add ``results`` and ``problem``, which is null for a 200 with a results array and a pagination field."""
    return decode(
        responses,
        "body",
        "struct<results: array<variant>, pagination: variant>",
        "content",
    ).selectExpr(
        "* EXCEPT (content)",
        "content.results",
        f"""CASE WHEN status != {HTTP_OK} THEN 'http_error'
                 WHEN content IS NULL THEN 'bad_body'
                 WHEN content.results IS NULL THEN 'no_results'
                 WHEN content.pagination IS NULL THEN 'no_pagination' END AS problem""",
    )


def _is_invalid_array(field: str) -> Column:
    return F.isnull(variants.array_length(f"record.{field}")) & variants.truthy(
        f"record.{field}"
    )


def check_payment_invoices(validated_responses: DataFrame) -> DataFrame:
    """Parse valid responses into one row per invoice, flagging malformed ones with ``reason`` and ``item_pos``."""
    invoices = validated_responses.filter("problem IS NULL").selectExpr(
        "response_id", "fetched_at", "posexplode(results) AS (pos, doc)"
    )
    parsed = (
        decode(invoices, "doc", INVOICE_SCHEMA)
        .withColumn("payment", variants.get_path("record.payments", "$[0]"))
        .withColumn(
            "items", evaluate_once(variants.try_cast("record.items", ITEMS_SCHEMA))
        )
    )
    is_incomplete = F.isnull(variants.get_path("payment", "$.name")) | F.isnull(
        variants.get_path("payment", "$.value")
    )
    reject_reason = (
        F.when(F.isnull("record"), "not_object")
        .when(
            F.isnotnull("record.customer") & ~variants.is_object("record.customer"),
            "bad_customer",
        )
        .when(_is_invalid_array("payments"), "bad_payments")
        .when(F.isnotnull("payment") & is_incomplete, "bad_payment")
        .when(F.isnull("items") & variants.truthy("record.items"), "bad_items")
        .when(F.isnotnull("item_pos"), "bad_item")
    )
    invalid_item_pos = F.expr(
        "CAST(nullif(array_position(transform(items, i -> i IS NULL), true), 0) - 1 AS INT)"
    )
    return parsed.withColumn("item_pos", invalid_item_pos).withColumn(
        "reason", reject_reason
    )


def _flatten(with_item: DataFrame, *leading_columns: str) -> DataFrame:
    flattened = with_item.selectExpr(
        *leading_columns,
        "record.id AS invoice_id",
        "record.number AS invoice_number",
        "record.date AS invoice_date",
        "record.total AS invoice_total",
        "record.seller AS seller_id",
        "try_variant_get(record.customer, '$.id', 'string') AS customer_id",
        "try_variant_get(record.customer, '$.identification', 'string') AS customer_identification",
        "try_variant_get(payment, '$.name', 'string') AS payment_method",
        "try_variant_get(payment, '$.value', 'variant') AS payment_value",
        "item.id AS item_id",
        "item.code AS item_code",
        "item.quantity AS item_quantity",
        "item.price AS item_price",
        "item.description AS item_description",
        "item.total AS item_total",
    )
    return flattened.withColumns(
        {name: variants.number(name) for name in AMOUNT_COLUMNS}
    )


def invoice_payment_last_item(invoices: DataFrame) -> DataFrame:
    """Return one row per invoice that passed validation, with its first payment and last item."""
    with_item = invoices.filter("reason IS NULL").selectExpr(
        "*", "try_element_at(items, -1) AS item"
    )
    return _flatten(with_item, "response_id", "pos", "fetched_at")


def invoice_payment_lines(invoices: DataFrame) -> DataFrame:
    """Return one row per item of each valid invoice, or a single row with ``item_pos`` -1 if it has no items.

    The invoice's total and first payment repeat on each of its rows, so they must not be summed.
    """
    with_item = invoices.filter("reason IS NULL").selectExpr(
        "*", "posexplode_outer(items) AS (place, item)"
    )
    return _flatten(with_item, "response_id", "pos", "coalesce(place, -1) AS item_pos")


def payments_until_yesterday(invoices: DataFrame) -> DataFrame:
    """Return :func:`invoice_payment_last_item` rows for invoices dated before their fetch date."""
    with_dates = cleaning.parse_dates(
        invoice_payment_last_item(invoices), {"day": "invoice_date"}
    )
    return cleaning.filter_created_until(with_dates, "day", F.col("fetched_at")).drop(
        "day", "fetched_at"
    )


def extract_payments(
    responses: DataFrame,
    target: Target,
    flatten: Callable[[DataFrame], DataFrame] = payments_until_yesterday,
) -> None:
    """Overwrite the extract in ``target`` with the result of applying ``flatten`` to the validated invoices.

    Invalid responses go to ``failed_responses`` with their status and body, and malformed invoices go to ``rejects``.
    """
    validated = check_responses(responses).withColumn(
        "body", F.expr("IF(problem IS NULL, NULL, body)")
    )
    with cached(validated), target.begin() as change:
        failed_count = change.overwrite(
            validated.filter("problem IS NOT NULL").drop("results"), FAILED_RESPONSES
        )
        invoices = check_payment_invoices(validated)
        rejected_count, row_count = run_concurrently(
            target.spark,
            lambda: change.overwrite(select_rejects(invoices), REJECTS),
            lambda: change.overwrite(flatten(invoices)),
        )
        change.report(
            failed_responses=failed_count, rejected=rejected_count, rows=row_count
        )
