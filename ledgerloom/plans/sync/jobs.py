"""End-to-end jobs that load logged responses into output tables."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import archive, paging, payments, sync
from ledgerloom.operators.entities import (
    CUSTOMERS,
    ENTITIES,
    INVOICES,
    PRODUCTS,
    UNSEEN_INVOICE_LINES,
    Entity,
    union_entities,
)
from ledgerloom.operators.keyed import lookup_join
from ledgerloom.plans.outputs import open_output_target, staging
from ledgerloom.sources.fetch_log import landed_before
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.target import Target
from ledgerloom.workspace import new_folder, run_concurrently

BACKFILL_START = datetime.date(2021, 2, 17)
FIRST_SYNC_DAY = datetime.date(2023, 12, 1)


def _run_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None, entity: Entity
) -> Target:
    target = staging(spark, data_dir, out_dir, entity)
    sync.sync_entity(read_table(spark, data_dir, "fetch_log"), entity, target)
    return target


def _read_synced_lines(target: Target) -> DataFrame:
    appended = target.read().filter("run_id IS NOT NULL")
    return appended.selectExpr(
        "run_id", "page", "pos", "item_pos", "source_id", *INVOICES.layout.names
    )


def sync_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new products from the accepted pages to staging, run by run, and return the full staging table.

    ``run_id`` identifies the run that appended a row. Stop reasons, rejects and counts are committed with the rows.
    """
    return (
        _run_sync(spark, data_dir, out_dir, PRODUCTS)
        .read()
        .selectExpr(*PRODUCTS.layout.names, "run_id")
    )


def sync_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new customers from the accepted pages to staging, run by run, and return the full staging table.

    ``run_id`` identifies the run that appended a row. Stop reasons, rejects and counts are committed with the rows.
    """
    return (
        _run_sync(spark, data_dir, out_dir, CUSTOMERS)
        .read()
        .selectExpr(*CUSTOMERS.layout.names, "run_id")
    )


def sync_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append every invoice line from the accepted pages to staging, and return those lines with their lineage."""
    return _read_synced_lines(_run_sync(spark, data_dir, out_dir, INVOICES))


def sync_invoices_skip_existing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append only the invoice lines whose invoice and item ids are not yet in staging, and return those lines.

    The sync is then rerun to check idempotency, and the job fails if the rerun appends any rows.
    """
    target = _run_sync(spark, data_dir, out_dir, UNSEEN_INVOICE_LINES)
    rerun_report = sync.sync_entity(
        read_table(spark, data_dir, "fetch_log"), UNSEEN_INVOICE_LINES, target
    )
    if rerun_report.rows_inserted:
        raise RuntimeError(
            f"The second sync appended {rerun_report.rows_inserted} lines"
        )
    return _read_synced_lines(target)


def sync_entities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync customers, products and invoices, each atomically, then write and return one report row per entity."""
    report = sync.sync_entities(
        read_table(spark, data_dir, "fetch_log"),
        partial(staging, spark, data_dir, out_dir),
    )
    report_target = open_output_target(spark, out_dir, "sync_report")
    return report_target.replace(report).drop("rows_skipped", "error")


def sync_restart_after_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: stop a sync just before its invoice commit, then restart it twice.

    The restarts rely only on persisted state. Returns one row per entity and loaded run.
    """
    out_dir = out_dir or new_folder(spark, "recovery")
    log = read_table(spark, data_dir, "fetch_log")
    get_target = partial(staging, spark, data_dir, out_dir)
    uncommitted_transaction = get_target(INVOICES).begin()
    run_concurrently(
        spark,
        lambda: sync.sync_entities(log, get_target, [CUSTOMERS, PRODUCTS]),
        lambda: sync.stage_entity(
            log, INVOICES, uncommitted_transaction, sync.SyncReport(INVOICES.name)
        ),
    )
    for _ in range(2):
        sync.sync_entities(log, get_target)
    return union_entities(ENTITIES, lambda entity: sync.loaded_runs(get_target(entity)))


def sync_late_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_sync: datetime.date = FIRST_SYNC_DAY,
) -> DataFrame:
    """Sync the log entries that arrived before ``first_sync``, then the full log, and return all loaded pages.

    Each page is loaded once, and a late-arriving page never supersedes an invoice from a newer run. A page is marked
    ``withdrawn`` if the pagination rule excludes it given attempts that arrived after its load; its rows are retained.
    """
    log = read_table(spark, data_dir, "fetch_log")
    get_target = partial(
        staging, spark, data_dir, out_dir or new_folder(spark, "late-pages")
    )
    for log_snapshot in (
        landed_before(log, read_table(spark, data_dir, "fetch_landings"), first_sync),
        log,
    ):
        if (
            failure := sync.sync_entities(log_snapshot, get_target)
            .filter("outcome = 'failed'")
            .first()
        ):
            raise RuntimeError(f"The sync of {failure.entity} failed: {failure.error}")
    loaded_pages = union_entities(
        ENTITIES, lambda entity: sync.loaded_pages(get_target(entity), entity)
    )
    joined = lookup_join(loaded_pages, paging.accepted_pages(log), paging.ATTEMPT_KEYS)
    return joined.selectExpr(*loaded_pages.columns, "records IS NULL AS withdrawn")


def extract_invoice_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the payment extract: invoices dated up to yesterday, each with its first payment and its last item."""
    target = open_output_target(spark, out_dir, "invoice_payments")
    payments.extract_payments(read_table(spark, data_dir, "payment_responses"), target)
    return target.read()


def backfill_created_since(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: datetime.date = BACKFILL_START,
) -> DataFrame:
    """Backfill every entity's records created on or after ``start``, partitioned by entity and month."""
    target = open_output_target(spark, out_dir, "backfill")
    records = {
        entity.name: read_table(spark, data_dir, entity.record_table)
        for entity in ENTITIES
    }
    archive.backfill(records, target, start)
    return target.read().select("entity", "record_id", "raw_id", "created_day")
