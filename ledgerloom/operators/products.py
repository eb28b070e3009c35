"""Validate, flatten and clean product records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import variants
from ledgerloom.operators import cleaning
from ledgerloom.operators.documents import get_passthrough_columns, decode
from ledgerloom.operators.keyed import RECENCY_ORDER, get_latest_per_key
from ledgerloom.schemas import MISSING_KEY, PRODUCTS

PRODUCT_SCHEMA = """struct<
    id: string, code: variant, name: variant, type: string, tax_classification: string,
    active: variant, stock_control: variant, tax_included: variant, available_quantity: variant,
    account_group: struct<name: string>, unit: struct<unit_label: string>, additional_fields: struct<brand: string>,
    metadata: struct<created: string, last_updated: string>,
    prices: array<struct<price_list: array<struct<value: variant>>>>, warehouses: variant>"""

PRICES_SCHEMA = """struct<
    id: string,
    prices: array<struct<currency_code: string, price_list: array<struct<name: string, value: variant>>>>>"""


def check_products(records: DataFrame) -> DataFrame:
    """Parse ``doc`` into ``record`` and add a rejection ``reason``, which is null for valid records.

    ``warehouses`` must be an array if present. Input that has already been validated is returned unchanged.
    """
    if "record" in records.columns:
        return records
    bad_warehouses = F.isnotnull("record.warehouses") & F.isnull(
        variants.array_length("record.warehouses")
    )
    reason = F.when(F.isnull("record"), "not_object").when(
        bad_warehouses, "bad_warehouses"
    )
    return decode(records, "doc", PRODUCT_SCHEMA).withColumn("reason", reason)


def product_fields(records: DataFrame) -> DataFrame:
    """Project each valid record onto the staging columns, leaving the id, amounts and bit flags uncleaned.

    The price is the first value of the first price list. The source API does not provide a cost.
    """
    passthrough_columns = get_passthrough_columns(records)
    fields = (
        check_products(records)
        .filter("reason IS NULL")
        .selectExpr(
            *passthrough_columns,
            "record.id AS product_id",
            "record.code AS product_code",
            "record.name AS product_name",
            "get(get(record.prices, 0).price_list, 0).value AS product_price",
            "CAST(NULL AS DOUBLE) AS product_cost",
            "record.available_quantity AS product_stock",
            "record.active AS product_status",
            "record.account_group.name AS category_name",
            "record.type AS product_type",
            "record.tax_classification",
            "record.tax_included",
            "record.unit.unit_label",
            "record.additional_fields.brand",
            "record.metadata.created AS created_date",
            "record.metadata.last_updated",
            "record.stock_control AS has_stock_control",
            "record.warehouses",
        )
    )
    return (
        fields.withColumn("product_status", variants.strict_boolean("product_status"))
        .transform(
            cleaning.fill_defaults,
            {"product_code": "", "product_name": ""},
            on="missing",
        )
        .transform(cleaning.count_children, {"warehouse_count": "warehouses"})
        .selectExpr(*passthrough_columns, *PRODUCTS.names)
    )


def clean_products(df: DataFrame) -> DataFrame:
    """Coerce flattened products to staging types: string id, two-decimal amounts, integer counts and bit flags."""
    return (
        df.transform(cleaning.string_keys, ["product_id"])
        .transform(cleaning.round_amounts, ["product_price", "product_cost"], default=0)
        .transform(cleaning.coerce_integers, ["product_stock", "warehouse_count"])
        .transform(cleaning.coerce_bits, ["tax_included", "has_stock_control"])
    )


def flatten_products(records: DataFrame) -> DataFrame:
    """Flatten each valid record into its passthrough columns followed by the 17 staging columns, without a shuffle."""
    return clean_products(product_fields(records))


def recover_products(rejects: DataFrame) -> DataFrame:
    """Recover staging rows from rejected records by nulling their invalid ``warehouses`` field."""
    recoverable = check_products(rejects).filter("reason = 'bad_warehouses'")
    repaired_record = F.col("record").withField(
        "warehouses", F.lit(None).cast("variant")
    )
    return flatten_products(
        recoverable.withColumns({"record": repaired_record, "reason": F.lit(None)})
    )


def latest_products(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and the recency columns from the latest valid record of each product that has an id."""
    products_with_id = flatten_products(records).filter(
        F.col("product_id") != MISSING_KEY
    )
    return get_latest_per_key(
        products_with_id.selectExpr("product_id", *columns, *RECENCY_ORDER),
        ["product_id"],
    )


def price_lists(records: DataFrame) -> DataFrame:
    """Explode each product's latest record into one row per price, with its ``prices`` and ``price_list`` positions."""
    versions = decode(records, "doc", PRICES_SCHEMA).selectExpr(
        "record.id AS product_id", "record.prices", *RECENCY_ORDER
    )
    return (
        get_latest_per_key(versions.filter("product_id IS NOT NULL"), ["product_id"])
        .selectExpr("product_id", "posexplode(prices) AS (price_pos, offer)")
        .selectExpr("*", "posexplode(offer.price_list) AS (list_pos, entry)")
        .filter("entry IS NOT NULL")
        .withColumn("price", variants.amount("entry.value"))
        .selectExpr(
            "product_id",
            "price_pos",
            "list_pos",
            "offer.currency_code",
            "entry.name AS list_name",
            "price",
        )
    )
