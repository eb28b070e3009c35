"""Validate invoice records and flatten them into headers and lines."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import ColumnOrName, evaluate_once, variants
from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.numbers import money_array_sum
from ledgerloom.functions.text import trim_to_null
from ledgerloom.operators import cleaning
from ledgerloom.operators.documents import (
    get_passthrough_columns,
    decode,
    get_lineage_columns,
)
from ledgerloom.operators.keyed import RECENCY_ORDER, get_latest_per_key
from ledgerloom.schemas import INVOICE_LINES

_HEADER_FIELDS = """
    id: string, document_number: variant, number: string, date: string, created_at: variant,
    state: variant, status: string, reference_number: string, document_type: string, observations: string,
    customer: struct<id: string, name: string, email: string, phone: string>,
    seller: struct<name: string>, warehouse: struct<name: string>"""

HEADER_SCHEMA = f"struct<{_HEADER_FIELDS}>"

_ITEM_SCHEMA = """struct<
    id: string, code: string, description: string, quantity: variant, total: variant, discount: variant,
    price: variant, taxes: array<struct<value: variant>>>"""

RECORD_SCHEMA = f"struct<{_HEADER_FIELDS}, items: array<{_ITEM_SCHEMA}>>"

AMOUNTS_SCHEMA = "struct<items: array<struct<code: string, price: variant, discount: variant, taxes: array<variant>>>>"

HEADER_COLUMNS = [
    name
    for name in INVOICE_LINES.names
    if not name.startswith(("invoice_id", "item_", "product_"))
]

_WRAPPED_AMOUNT_SCHEMA = "struct<value: variant>"
_VALID_ITEMS_EXPR = (
    "IF(item_pos IS NULL, record.items, slice(record.items, 1, item_pos))"
)


def _unwrap_amount(amount: ColumnOrName) -> Column:
    return variants.try_cast(amount, _WRAPPED_AMOUNT_SCHEMA)["value"]


def _item_error(item: Column) -> Column:
    return (
        F.when(F.isnull(item), "bad_item")
        .when(
            variants.is_non_empty_container(_unwrap_amount(item["price"])), "bad_price"
        )
        .when(
            variants.is_non_empty_container(F.get(item["taxes"], 0)["value"]), "bad_tax"
        )
    )


def check_invoices(records: DataFrame) -> DataFrame:
    """Parse ``doc`` into ``record`` and add the rejection ``reason`` and failing ``item_pos``, both null if valid.

    An item is invalid if it is not an object, or if the value of its price or first tax is a non-empty array or object.
    Only the first invalid item is reported. Already validated records are returned unchanged.
    """
    if "record" in records.columns:
        return records
    return (
        decode(records, "doc", RECORD_SCHEMA)
        .withColumn("_faults", F.transform("record.items", _item_error))
        .selectExpr(
            "* EXCEPT (_faults)",
            "IF(record IS NULL, 'not_object', get(array_compact(_faults), 0)) AS reason",
            "CAST(array_position(_faults, get(array_compact(_faults), 0)) - 1 AS INT) AS item_pos",
        )
    )


def extract_source_ids(records: DataFrame) -> DataFrame:
    """Return each record's trimmed ID as ``source_id``, dropping null and blank IDs."""
    return (
        decode(records, "doc", "struct<id: string>")
        .select(trim_to_null("record.id").alias("source_id"))
        .dropna()
    )


def _with_header(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    header_df = parsed_df.filter("record IS NOT NULL").selectExpr(
        *extra_columns,
        "record.id AS source_id",
        "record.date AS invoice_date",
        "record.customer.id AS customer_id",
        "record.customer.name AS customer_name",
        "record.customer.email AS customer_email",
        "record.customer.phone AS customer_phone",
        "record.seller.name AS seller_name",
        "record.warehouse.name AS warehouse_name",
        "record.reference_number",
        "record.document_type",
        "record.observations AS notes",
        "record.document_number",
        "record.number",
        "record.state",
        "record.status",
        "record.created_at",
    )
    fallback_fields = {
        "invoice_number": ("document_number", "number"),
        "status": ("state", "status"),
        "created_date": ("created_at", "invoice_date"),
    }
    return cleaning.add_fallback_fields(header_df, fallback_fields).withColumn(
        "source_id", trim_to_null("source_id")
    )


def extract_invoice_headers(records: DataFrame) -> DataFrame:
    """Return one header per JSON object record, ignoring its items. ``source_id`` is the trimmed ID, null if blank."""
    passthrough_columns = get_passthrough_columns(records)
    return _with_header(
        decode(records, "doc", HEADER_SCHEMA), *passthrough_columns
    ).selectExpr(*passthrough_columns, "source_id", *HEADER_COLUMNS)


def explode_invoice_items(records: DataFrame, scalar_price: bool = False) -> DataFrame:
    """Return :func:`invoice_lines` rows before missing IDs are filled, with the raw ``item`` (null for placeholders)."""
    validated_df = check_invoices(records).selectExpr(
        "*", f"{_VALID_ITEMS_EXPR} AS _items"
    )
    price_expr = f"TRY_CAST(item.price AS {_WRAPPED_AMOUNT_SCHEMA}).value"
    items_df = (
        _with_header(
            validated_df,
            *get_passthrough_columns(records),
            "_items",
            "item_pos AS _bad_pos",
        )
        .selectExpr("* EXCEPT (_items)", "posexplode_outer(_items) AS (_place, item)")
        # An invoice whose first item is invalid has no lines and must not get the placeholder row for empty invoices.
        .filter("_place IS NOT NULL OR _bad_pos IS NULL")
        .selectExpr(
            "* EXCEPT (_place, _bad_pos)",
            "coalesce(_place, -1) AS item_pos",
            "source_id AS invoice_id",
            "item.id AS item_id",
            "item.code AS product_id",
            "item.description AS item_description",
            "item.quantity AS item_quantity",
            (
                f"coalesce({price_expr}, item.price) AS item_price"
                if scalar_price
                else f"{price_expr} AS item_price"
            ),
            "item.total AS item_total",
            "get(item.taxes, 0).value AS item_tax",
            "item.discount AS item_discount",
        )
    )
    filled_df = cleaning.fill_defaults(
        items_df, {"item_quantity": 0.0, "item_total": 0.0, "item_discount": 0.0}
    )
    return cleaning.numeric_amounts(filled_df, ["item_price", "item_tax"])


def invoice_lines(records: DataFrame, scalar_price: bool = False) -> DataFrame:
    """Return one row per item with the passthrough columns, ``item_pos``, ``source_id`` and the 22 staging columns.

    An invoice without items gets one placeholder line at ``item_pos`` -1. The first invalid item and all later items
    are dropped. If an invoice has no ID, each of its lines gets its own surrogate ID, stable across reruns.
    ``product_id`` holds the item's code. Prices are read from ``price.value``; a scalar price is treated as 0
    unless ``scalar_price`` is set. No shuffle is required.
    """
    return (
        explode_invoice_items(records, scalar_price)
        .transform(
            cleaning.fill_surrogate_ids,
            "invoice_id",
            [*get_lineage_columns(records), "item_pos"],
        )
        .transform(cleaning.fill_sentinel_ids, "item_id")
        .selectExpr(
            *get_passthrough_columns(records),
            "item_pos",
            "source_id",
            *INVOICE_LINES.names,
        )
    )


def recover_lines(rejects: DataFrame) -> DataFrame:
    """Recover the valid lines after each rejected invoice's first invalid item, preserving their positions."""
    invalid_df = check_invoices(rejects).filter("item_pos IS NOT NULL")
    empty_item = variants.try_cast(F.parse_json(F.lit("{}")), _ITEM_SCHEMA)
    padded_record = F.col("record").withField(
        "items", F.transform("record.items", lambda item: F.coalesce(item, empty_item))
    )
    recoverable_mask = F.transform(
        "record.items",
        lambda item, i: (i > F.col("item_pos")) & F.isnull(_item_error(item)),
    )
    # Use a separate projection, or the lambda would read the cleared ``item_pos`` instead of the original.
    flagged_df = invalid_df.withColumn("_held_back", recoverable_mask)
    repaired_df = flagged_df.withColumns(
        {"record": padded_record, "item_pos": F.lit(None).cast("int")}
    )
    return (
        invoice_lines(repaired_df)
        .filter("get(_held_back, item_pos)")
        .drop("_held_back")
    )


def extract_quantities_sold(
    records: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return ``product_code`` and ``quantity`` for invoice lines in the inclusive date range.

    Each invoice is deduplicated to its latest record that has lines.
    """
    invoices_df = check_invoices(records).select(
        trim_to_null("record.id").alias("source_id"),
        *RECENCY_ORDER,
        F.when(
            parse_date("record.date").between(start_date, end_date),
            F.expr(_VALID_ITEMS_EXPR),
        ).alias("items"),
        evaluate_once(F.expr("NOT item_pos <=> 0")).alias("has_lines"),
    )
    versions_df = invoices_df.filter("has_lines AND source_id IS NOT NULL").selectExpr(
        "source_id",
        *RECENCY_ORDER,
        "transform(items, item -> struct(item.code AS product_code, item.quantity)) AS sold",
    )
    sales_df = get_latest_per_key(versions_df, ["source_id"]).selectExpr("inline(sold)")
    return sales_df.withColumn("quantity", variants.number("quantity"))


def _parse_amount(value: ColumnOrName) -> Column:
    return variants.amount(F.coalesce(_unwrap_amount(value), value))


def extract_line_amounts(records: DataFrame) -> DataFrame:
    """Extract the amounts lost in staging for each object item: scalar or nested prices and discounts, and all taxes."""
    passthrough_columns = get_passthrough_columns(records)
    return (
        decode(records, "doc", AMOUNTS_SCHEMA)
        .selectExpr(
            *passthrough_columns, "posexplode(record.items) AS (item_pos, item)"
        )
        .filter("item IS NOT NULL")
        .select(
            *passthrough_columns,
            "item_pos",
            F.expr("item.code AS product_id"),
            _parse_amount("item.price").alias("unit_price"),
            _parse_amount("item.discount").alias("discount"),
            F.expr("coalesce(array_size(item.taxes), 0L) AS tax_count"),
            money_array_sum(F.transform("item.taxes", _parse_amount))
            .cast("double")
            .alias("tax_total"),
        )
    )
