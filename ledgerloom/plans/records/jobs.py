"""Jobs that flatten raw JSON records into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import (
    customers,
    entities,
    invoices,
    payments,
    products,
    quarantine,
)
from ledgerloom.plans.outputs import open_output_target
from ledgerloom.sources.tables import read_table


def _read_documents(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table).select("record_id", "doc")


def _refresh_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    def read_rejected(entity: entities.Entity) -> DataFrame:
        return entities.get_rejected_records(
            read_table(spark, data_dir, entity.record_table), entity
        )

    return open_output_target(spark, out_dir, "quarantine").replace(
        entities.union_entities(entities.ENTITIES, read_rejected)
    )


def reject_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the malformed records of all entities to a quarantine table, with lineage and rejection reason."""
    return _refresh_quarantine(spark, data_dir, out_dir).drop("doc")


def replay_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reprocess quarantined records: close those superseded by a newer valid record, and repair the rest.

    The quarantine table is refreshed first. Recovered rows are written alongside the outcomes.
    """
    records = {
        entity.name: read_table(spark, data_dir, entity.record_table)
        for entity in entities.ENTITIES
    }
    target = open_output_target(spark, out_dir, "quarantine_outcomes")
    quarantine.replay(_refresh_quarantine(spark, data_dir, out_dir), records, target)
    return quarantine.read_replay_results(target)


def flatten_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and clean the well-formed customer records into the 13 staging columns."""
    return customers.flatten_customers(
        _read_documents(spark, data_dir, "customer_records")
    )


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and clean the well-formed product records into the 17 staging columns."""
    return products.flatten_products(
        _read_documents(spark, data_dir, "product_records")
    )


def product_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current prices across all currencies and price lists."""
    return products.price_lists(read_table(spark, data_dir, "product_records"))


def invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each invoice record to one header row, falling back to alternative JSON fields where needed."""
    return invoices.extract_invoice_headers(
        _read_documents(spark, data_dir, "invoice_records")
    )


def invoice_lines(
    spark: SparkSession, data_dir: str, scalar_price: bool = False
) -> DataFrame:
    """Explode invoices into lines with the 22 staging columns, keeping invoices that have no items."""
    return invoices.invoice_lines(
        _read_documents(spark, data_dir, "invoice_records"), scalar_price
    )


def invoice_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the line amounts that staging drops: scalar prices, object-valued discounts and taxes after the first."""
    return invoices.extract_line_amounts(
        _read_documents(spark, data_dir, "invoice_records")
    )


def invoice_payment_last_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the payment extract to one row per invoice with its first payment and last item, with no date filter."""
    responses = payments.check_responses(
        read_table(spark, data_dir, "payment_responses")
    )
    return payments.invoice_payment_last_item(
        payments.check_payment_invoices(responses)
    ).drop("fetched_at")


def invoice_payment_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the payment extract with one row per item, each with its invoice's first payment."""
    target = open_output_target(spark, out_dir, "invoice_payment_lines")
    payments.extract_payments(
        read_table(spark, data_dir, "payment_responses"),
        target,
        payments.invoice_payment_lines,
    )
    return target.read()
