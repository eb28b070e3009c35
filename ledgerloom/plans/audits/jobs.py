"""Jobs that detect invalid, missing, stale or duplicate data."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import duplicates, receivables
from ledgerloom.operators.entities import (
    CUSTOMERS,
    ENTITIES,
    INVOICES,
    PRODUCTS,
    Entity,
    union_entities,
)
from ledgerloom.plans.outputs import open_output_target
from ledgerloom.quality import billing, drift, payloads, staging
from ledgerloom.sources.tables import read_lines, read_table


def validate_invoice_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write invoices that match the declared schema to a typed table and return all type violations."""
    target = open_output_target(spark, out_dir, "typed_invoices")
    payloads.validate_records(
        read_table(spark, data_dir, "invoice_records"), payloads.INVOICE_SCHEMA, target
    )
    return target.read(payloads.VIOLATIONS).select(
        "record_id", "path", "expected", "found"
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every JSON path and type in the raw records by month, to detect new fields and type changes."""
    return drift.schema_drift(
        union_entities(
            ENTITIES, lambda entity: read_table(spark, data_dir, entity.record_table)
        )
    )


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoice amounts that flattening silently coerces to zero or null, by column and JSON type."""
    return payloads.coercion_losses(read_table(spark, data_dir, "invoice_records"))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column for nulls, blanks, distinct values and maximum string length."""
    table_names = [entity.staging_table for entity in ENTITIES]
    return staging.profile(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def reconcile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and staging ids to find those not yet loaded, no longer in the source, or duplicated in staging."""

    def reconcile_entity(entity: Entity) -> DataFrame:
        records, staged = (
            read_table(spark, data_dir, name)
            for name in (entity.record_table, entity.staging_table)
        )
        return staging.reconcile_keys(records, staged, entity.key)

    return union_entities([CUSTOMERS, PRODUCTS], reconcile_entity)


def ignored_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product values that are stale in staging because the sync is insert-only."""
    records = read_table(spark, data_dir, "product_records")
    staged = read_table(spark, data_dir, "stg_products")
    return staging.find_stale_values(records, staged, PRODUCTS)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and product codes referenced by invoice lines but missing from staging, with the revenue affected."""
    lines = read_lines(
        spark, data_dir, "invoice_id", "customer_id", "product_id", "item_total"
    )
    customers = read_table(spark, data_dir, "stg_customers")
    products = read_table(spark, data_dir, "stg_products")
    return staging.orphan_references(lines, customers, products)


def invoice_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each invoice's stated total against the sum of its items and the sum of its payments."""
    balances = receivables.compute_invoice_balances(
        read_table(spark, data_dir, "invoice_records")
    )
    return receivables.reconcile_invoice_totals(balances)


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the invoice number sequence, which indicate documents that were never loaded."""
    return billing.number_gaps(read_table(spark, data_dir, "stg_invoices"))


def double_billed_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct invoices that bill the same customer for the same items on the same day."""
    lines = read_lines(
        spark,
        data_dir,
        "invoice_id",
        "customer_id",
        "day",
        "product_id",
        "item_quantity",
        "item_total",
    )
    return billing.find_double_billed_invoices(lines)


def list_price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each invoiced price with the latest known list price as of the sale date."""
    lines = INVOICES.flatten(read_table(spark, data_dir, "invoice_records"))
    return billing.list_price_at_sale(
        lines, PRODUCTS.flatten(read_table(spark, data_dir, "product_records"))
    )


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    """Flag invoice lines whose unit price is an outlier for the product, e.g. due to a misplaced decimal point."""
    lines = read_lines(
        spark, data_dir, "invoice_id", "item_id", "product_id", "item_price"
    )
    return billing.price_outliers(lines, factor)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts that are linked, directly or transitively, by identification, phone or email."""
    return duplicates.identity_groups(read_table(spark, data_dir, "stg_customers"))


def similar_product_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find likely duplicate products by name similarity."""
    return duplicates.similar_product_names(
        read_table(spark, data_dir, "stg_products"), threshold
    )
