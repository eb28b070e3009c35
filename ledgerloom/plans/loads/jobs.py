"""Jobs that load, merge and deduplicate the staging tables from record-level raw data."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import money_sum
from ledgerloom.operators import customers, lines, loads, merges, payments, products
from ledgerloom.operators.entities import (
    CUSTOMERS,
    ENTITIES,
    INVOICES,
    PRODUCTS,
    Entity,
    union_entities,
)
from ledgerloom.operators.invoices import extract_source_ids
from ledgerloom.operators.key_screen import save_bloom_filter, probe_bloom_filter
from ledgerloom.operators.keyed import lookup_join
from ledgerloom.plans.outputs import open_output_target, staging
from ledgerloom.sources.database import DatabaseTable
from ledgerloom.sources.tables import MONTHLY_LINES, read_table, table_version

INCREMENT_START = datetime.date(2023, 6, 1)
# Columns that identify a raw record's source. Sorting by them gives the delivery order within a run.
LINEAGE_COLUMNS = ("page", "pos", "record_id")


def _read_records(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return read_table(spark, data_dir, entity.record_table)


def _read_staging(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return read_table(spark, data_dir, entity.staging_table)


def scan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids in each staging table."""
    return union_entities(
        ENTITIES,
        lambda entity: loads.scan_keys(
            _read_staging(spark, data_dir, entity), [entity.key]
        ).toDF("entity_id"),
    )


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened customer records whose id is not in staging, including duplicates."""
    batch = CUSTOMERS.flatten(
        _read_records(spark, data_dir, CUSTOMERS).select("record_id", "doc")
    )
    return loads.filter_new_rows(
        batch, _read_staging(spark, data_dir, CUSTOMERS), CUSTOMERS.load_keys
    )


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cleaned id, amounts and flags of each well-formed product record before loading."""
    cleaned = products.clean_products(
        products.product_fields(_read_records(spark, data_dir, PRODUCTS))
    )
    return cleaned.select(
        "record_id",
        "product_id",
        "product_price",
        "product_cost",
        "product_stock",
        "tax_included",
        "has_stock_control",
    )


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cleaned id and flags of each well-formed customer record before loading."""
    cleaned = customers.clean_customers(
        customers.customer_fields(_read_records(spark, data_dir, CUSTOMERS))
    )
    return cleaned.select(
        "record_id", "customer_id", "customer_active", "customer_vat_responsible"
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each run's load without writing: counts of extracted rows, rows to insert and new keys."""
    return union_entities(
        ENTITIES,
        lambda entity: loads.preview_load_counts(
            _read_records(spark, data_dir, entity),
            _read_staging(spark, data_dir, entity),
            entity,
        ),
    )


def append_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the payment extract's lines to invoice staging by column name, and return the full staging table."""
    responses = payments.check_responses(
        read_table(spark, data_dir, "payment_responses")
    )
    payment_lines = payments.invoice_payment_lines(
        payments.check_payment_invoices(responses)
    )
    target = staging(spark, data_dir, out_dir, INVOICES)
    loads.append_table(payment_lines, target, INVOICES.layout)
    return target.read().selectExpr(*INVOICES.layout.names)


def load_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the product records with new ids in a single batch, and return the full staging table."""
    target = staging(spark, data_dir, out_dir, PRODUCTS)
    loads.load_products(
        products.product_fields(_read_records(spark, data_dir, PRODUCTS)), target
    )
    return target.read().selectExpr(*PRODUCTS.layout.names)


def load_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the customer records with new ids in a single batch, and return the full staging table."""
    target = staging(spark, data_dir, out_dir, CUSTOMERS)
    loads.load_customers(
        customers.customer_fields(_read_records(spark, data_dir, CUSTOMERS)), target
    )
    return target.read().selectExpr(*CUSTOMERS.layout.names)


def load_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    skip_existing: bool = False,
) -> DataFrame:
    """Append the lines of all invoice records in a single batch, and return the full staging table."""
    target = staging(spark, data_dir, out_dir, INVOICES)
    batch = INVOICES.flatten(
        _read_records(spark, data_dir, INVOICES).select("record_id", "doc")
    )
    loads.load_invoices(batch, target, ["record_id", "item_pos"], skip_existing)
    return target.read().selectExpr(*INVOICES.layout.names)


def _copy_to_database(staged: DataFrame, entity: Entity) -> DatabaseTable:
    table = DatabaseTable.from_settings(
        staged.sparkSession, entity.staging_table, entity.key
    )
    table.create_if_missing(staged.select(entity.layout.names))
    return table


def _load_new_rows_to_database(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    staged = _read_staging(spark, data_dir, entity)
    lineage_columns = ["run_id", *LINEAGE_COLUMNS]
    table = _copy_to_database(staged, entity)
    batch = entity.flatten(_read_records(spark, data_dir, entity)).select(
        *entity.layout.names, *lineage_columns
    )
    table.load_new_rows(batch, origin=lineage_columns)
    existing_keys = loads.scan_keys(staged, entity.load_keys).withColumn(
        "is_new", F.lit(False)
    )
    return lookup_join(table.read(), existing_keys, entity.load_keys).fillna(
        True, ["is_new"]
    )


def load_products_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the products with new ids into a database table in one transaction, and return that table.

    The table is configured by the session's ``spark.ledgerloom.jdbc.*`` settings and created from staging if missing.
    """
    return _load_new_rows_to_database(spark, data_dir, PRODUCTS)


def load_customers_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the customers with new ids into a database table in one transaction, and return that table."""
    return _load_new_rows_to_database(spark, data_dir, CUSTOMERS)


def load_invoices_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all invoice lines to a database table in one transaction, with no key check, and return that table.

    ``source_id`` equals the invoice id, or is null where this load generated a surrogate id.
    """
    table = _copy_to_database(_read_staging(spark, data_dir, INVOICES), INVOICES)
    lineage_columns = ["record_id", "item_pos"]
    batch = INVOICES.flatten(
        _read_records(spark, data_dir, INVOICES).select("record_id", "doc")
    )
    table.append(
        batch.select(*INVOICES.layout.names, *lineage_columns), lineage_columns
    )
    surrogate_ids = batch.filter("source_id IS NULL").selectExpr(
        "invoice_id", "true AS made_up"
    )
    stored_lines = lookup_join(table.read(), surrogate_ids, ["invoice_id"])
    return stored_lines.selectExpr(
        "IF(made_up, NULL, invoice_id) AS source_id", *INVOICES.layout.names
    )


def name_refused_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each run's products into a database table atomically, and report the row that caused each rollback.

    A missing table is created with a check constraint against negative stock. The loader is unaware of the
    constraint: it finds the row through trial inserts that it rolls back. Rejected rows are also written in full.
    """
    records = _read_records(spark, data_dir, PRODUCTS)
    rows = PRODUCTS.flatten(records).select(
        *PRODUCTS.layout.names, "run_id", *LINEAGE_COLUMNS
    )
    table = DatabaseTable.from_settings(spark, "product_runs", PRODUCTS.key)
    table.create_if_missing(
        rows.drop(*LINEAGE_COLUMNS).limit(0), checks={"product_stock": ">= 0"}
    )
    rejected = open_output_target(spark, out_dir, "refused_products").replace(
        table.append_loads(rows, ["run_id"], LINEAGE_COLUMNS)[1]
    )
    stored_counts = lookup_join(
        records.select("run_id").distinct(),
        table.read().groupBy("run_id").count(),
        ["run_id"],
    )
    report = lookup_join(stored_counts, rejected, ["run_id"])
    return report.selectExpr(
        "run_id",
        "coalesce(count, 0) AS rows_stored",
        "record_id",
        "page",
        "pos",
        "product_id",
        "error",
    )


def append_all_or_nothing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_name_length: int = 255,
) -> DataFrame:
    """Append each run's products atomically and report its outcome. Any name over the limit rolls back its run."""
    target = open_output_target(spark, out_dir, "product_runs")
    return loads.append_runs(
        _read_records(spark, data_dir, PRODUCTS),
        target,
        PRODUCTS,
        {"product_name": max_name_length},
    )


def _run_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None, entity: Entity
) -> DataFrame:
    target = staging(spark, data_dir, out_dir, entity)
    merges.upsert_latest(_read_records(spark, data_dir, entity), target, entity)
    return merges.with_actions(target, entity).selectExpr(
        *entity.layout.names, "action"
    )


def upsert_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each product into staging to apply price and stock changes."""
    return _run_upsert(spark, data_dir, out_dir, PRODUCTS)


def upsert_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each customer into staging to apply address and contact changes."""
    return _run_upsert(spark, data_dir, out_dir, CUSTOMERS)


def replace_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace all staged lines of re-fetched invoices to apply updates and line deletions."""
    target = staging(spark, data_dir, out_dir, INVOICES)
    merges.replace_invoices(_read_records(spark, data_dir, INVOICES), target)
    return merges.with_actions(target, INVOICES).selectExpr(
        *INVOICES.layout.names, "action"
    )


def customer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each customer with its validity period (SCD Type 2)."""
    history = merges.version_history(
        _read_records(spark, data_dir, CUSTOMERS), CUSTOMERS
    )
    return open_output_target(spark, out_dir, "customer_history").replace(history)


def dedupe_invoice_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write invoice staging without the duplicates from reruns, keeping the latest load of each invoice."""
    target = open_output_target(spark, out_dir, "current_invoice_lines")
    lines.dedupe_lines(_read_staging(spark, data_dir, INVOICES), target)
    return target.read()


def regroup_split_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regroup invoices that were split because each line was assigned its own surrogate id."""
    return lines.regroup_fragments(_read_staging(spark, data_dir, INVOICES))


def refresh_monthly_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    increment_start: datetime.date = INCREMENT_START,
) -> DataFrame:
    """Refresh the month-partitioned table of current invoice lines, and return monthly totals with a rewritten flag.

    A missing table is first bootstrapped from the loads before ``increment_start``.
    """
    version = table_version(spark, data_dir, INVOICES.staging_table)
    staged = _read_staging(spark, data_dir, INVOICES)
    target = open_output_target(spark, out_dir, MONTHLY_LINES)
    if not target.begin().has(lines.LOADS_TABLE):
        lines.refresh_monthly_lines(
            staged.filter(F.col("loaded_at") < increment_start), target
        )
    rewritten_months = lines.refresh_monthly_lines(staged, target, version)
    totals = (
        target.read()
        .groupBy("month")
        .agg(
            F.expr("count(1) AS lines"),
            F.expr("count(DISTINCT invoice_id) AS invoices"),
            money_sum("item_total").cast("double").alias("revenue"),
        )
    )
    return totals.withColumn(
        "rewritten",
        (
            F.lit(True)
            if rewritten_months is None
            else F.col("month").isin(rewritten_months)
        ),
    )


def approx_new_key_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the staged invoice ids, and use it alone to flag incoming ids that are definitely new."""
    bloom_target = open_output_target(spark, out_dir, "invoice_id_summary")
    save_bloom_filter(
        _read_staging(spark, data_dir, INVOICES), "invoice_id", bloom_target
    )
    incoming = (
        extract_source_ids(_read_records(spark, data_dir, INVOICES))
        .groupBy("source_id")
        .agg(F.expr("count(1) AS records"))
    )
    return probe_bloom_filter(incoming, "source_id", bloom_target)
