"""Jobs that each apply one cleaning step to a full table, to inspect its effect on real data."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import cleaning, payments
from ledgerloom.operators.archive import with_created_day
from ledgerloom.operators.documents import decode
from ledgerloom.operators.entities import INVOICES, PRODUCTS
from ledgerloom.plans.sync.jobs import BACKFILL_START
from ledgerloom.schemas import INVOICE_LINES
from ledgerloom.sources.tables import read_table

PRODUCT_PATHS = {
    "raw_id": ("id", "string"),
    "description": ("description", "string"),
    "extra_fields": ("additional_fields", "string"),
    "second_currency": ("prices[1].currency_code", "string"),
    "second_price": ("prices[0].price_list[1].value", "double"),
    "first_warehouse_quantity": ("warehouses[0].quantity", "double"),
    "available": ("available_quantity", "double"),
}

FIRST_PRICE = "prices[0].price_list[0].value"


def _read_json_fields(
    spark: SparkSession, data_dir: str, table: str, **paths: str
) -> DataFrame:
    """Return ``record_id`` and the raw variant values at ``paths`` for every record in ``table``."""
    variant_paths = {name: (path, "variant") for name, path in paths.items()}
    return cleaning.extract_paths(
        read_table(spark, data_dir, table), "doc", variant_paths
    ).select("record_id", *paths)


def _read_invoice_items(
    spark: SparkSession, data_dir: str, item_schema: str
) -> DataFrame:
    """Return ``record_id``, ``item_pos`` and the ``item_schema`` fields for every invoice item that is a JSON object."""
    records = decode(
        read_table(spark, data_dir, "invoice_records"),
        "doc",
        f"struct<items: array<struct<{item_schema}>>>",
    )
    items = records.selectExpr(
        "record_id", "posexplode(record.items) AS (item_pos, item)"
    )
    return items.filter("item IS NOT NULL").select("record_id", "item_pos", "item.*")


def extract_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the configured JSON paths from every product record as typed columns."""
    extracted = cleaning.extract_paths(
        read_table(spark, data_dir, "product_records"), "doc", PRODUCT_PATHS
    )
    return extracted.select("record_id", *PRODUCT_PATHS)


def first_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each customer record's first phone number and first fiscal responsibility."""
    raw = _read_json_fields(
        spark,
        data_dir,
        "customer_records",
        phones="phones",
        duties="fiscal_responsibilities",
    )
    element_fields = {
        "phone_number": ("phones", "number"),
        "fiscal_responsibility": ("duties", "name"),
    }
    return cleaning.first_elements(raw, element_fields).select(
        "record_id", *element_fields
    )


def fallback_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each invoice record's number and status, using a fallback field when the primary field is falsy."""
    fallbacks = {
        "invoice_number": ("document_number", "number"),
        "invoice_status": ("state", "status"),
    }
    raw = _read_json_fields(
        spark,
        data_dir,
        "invoice_records",
        **{name: name for pair in fallbacks.values() for name in pair},
    )
    return cleaning.add_fallback_fields(raw, fallbacks).select("record_id", *fallbacks)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default a missing product code to an empty string, and a missing or null quantity to 0."""
    raw = _read_json_fields(
        spark, data_dir, "product_records", code="code", quantity="available_quantity"
    )
    return cleaning.fill_defaults(
        cleaning.fill_defaults(raw, {"code": ""}, on="missing"), {"quantity": 0.0}
    )


def numeric_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each invoice item's price and first tax as staging does: keep numbers and replace anything else with 0."""
    items = _read_invoice_items(
        spark,
        data_dir,
        "price: struct<value: variant>, taxes: array<struct<value: variant>>",
    )
    raw = items.selectExpr(
        "record_id", "item_pos", "price.value AS price", "get(taxes, 0).value AS tax"
    )
    return cleaning.numeric_amounts(raw, ["price", "tax"])


def join_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each customer record's name parts into a single string."""
    return cleaning.join_names(
        _read_json_fields(spark, data_dir, "customer_records", name="name"), ["name"]
    )


def count_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items and payments in each invoice record."""
    raw = _read_json_fields(
        spark, data_dir, "invoice_records", items="items", payments="payments"
    )
    return cleaning.count_children(raw, {"items": "items", "payments": "payments"})


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each product record's first price with ``try_cast`` and replace any resulting NaN with null."""
    raw = _read_json_fields(spark, data_dir, "product_records", price=FIRST_PRICE)
    return cleaning.nan_to_null(
        raw.withColumn("price", F.col("price").try_cast("double"))
    )


def round_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product record's price and quantity to numbers rounded to two decimals, or null if invalid."""
    raw = _read_json_fields(
        spark,
        data_dir,
        "product_records",
        price=FIRST_PRICE,
        quantity="available_quantity",
    )
    return cleaning.round_amounts(raw, ["price", "quantity"])


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each product record's available quantity to an integer."""
    return cleaning.coerce_integers(
        _read_json_fields(
            spark, data_dir, "product_records", stock="available_quantity"
        ),
        ["stock"],
    )


def coerce_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each product record's ``tax_included`` and ``stock_control`` flags to 1, 0 or null."""
    raw = _read_json_fields(
        spark,
        data_dir,
        "product_records",
        tax_included="tax_included",
        stock_control="stock_control",
    )
    return cleaning.coerce_bits(raw, ["tax_included", "stock_control"])


def coerce_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each customer record's ``active`` and ``vat_responsible`` flags to non-null booleans."""
    raw = _read_json_fields(
        spark,
        data_dir,
        "customer_records",
        active="active",
        vat_responsible="vat_responsible",
    )
    return cleaning.coerce_flags(raw, ["active", "vat_responsible"])


def string_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each customer record's id to the string key used for matching in staging."""
    return cleaning.string_keys(
        _read_json_fields(spark, data_dir, "customer_records", customer_id="id"),
        ["customer_id"],
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date strings of the staged invoice lines, returning null for unparseable values."""
    raw = read_table(spark, data_dir, "stg_invoices").select(
        "invoice_id", "item_id", "invoice_date", "created_date"
    )
    return cleaning.parse_dates(
        raw, {"invoice_day": "invoice_date", "created_day": "created_date"}
    )


def fill_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each invoice record's id and fill missing ids with a deterministic surrogate key."""
    raw = _read_json_fields(spark, data_dir, "invoice_records", invoice_id="id")
    return cleaning.fill_surrogate_ids(raw, "invoice_id", ["record_id"])


def fill_sentinel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each invoice item's id and fill missing ids with the sentinel ``'0'``."""
    items = _read_invoice_items(spark, data_dir, "id: string").withColumnRenamed(
        "id", "item_id"
    )
    return cleaning.fill_sentinel_ids(items, "item_id")


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the payment extract's lines to the invoice staging schema so they can be appended to that table."""
    responses = payments.check_responses(
        read_table(spark, data_dir, "payment_responses")
    )
    lines = payments.invoice_payment_lines(payments.check_payment_invoices(responses))
    return cleaning.conform_columns(lines, INVOICE_LINES)


def created_since(
    spark: SparkSession, data_dir: str, start: datetime.date = BACKFILL_START
) -> DataFrame:
    """List the product records created on or after ``start``."""
    records = with_created_day(read_table(spark, data_dir, "product_records"), PRODUCTS)
    return cleaning.filter_created_since(records, "created_day", start).select(
        "record_id", "raw_id", "created_day"
    )


def created_until(spark: SparkSession, data_dir: str, lag_days: int = 1) -> DataFrame:
    """List the invoice records created at least ``lag_days`` before their fetch date."""
    records = with_created_day(read_table(spark, data_dir, "invoice_records"), INVOICES)
    filtered = cleaning.filter_created_until(
        records, "created_day", F.col("fetched_at"), lag_days
    )
    return filtered.select("record_id", "raw_id", "created_day")
