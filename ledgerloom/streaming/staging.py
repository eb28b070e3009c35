"""Continuously load incoming records into the staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators import paging
from ledgerloom.operators.documents import (
    nullify_valid_docs,
    get_lineage_columns,
    select_rejects,
)
from ledgerloom.operators.entities import INVOICES, Entity
from ledgerloom.operators.keyed import get_earliest_per_key, find_existing_keys
from ledgerloom.operators.load_order import next_load_timestamp
from ledgerloom.operators.loads import filter_new_rows_incremental
from ledgerloom.operators.products import latest_products
from ledgerloom.schemas import REJECT_DETAILS, TIMESTAMP_NTZ, layout
from ledgerloom.sources.target import REJECTS, ROWS, Change, Target
from ledgerloom.streaming.runner import AVAILABLE_NOW, Schedule, commit_batches
from ledgerloom.workspace import cached, run_concurrently

DELIVERIES = "deliveries"
DELIVERY_KEYS = ("run_id", "page", "pos")


def _declare_tables(target: Target, records_df: DataFrame, entity: Entity) -> None:
    with target.begin() as change:
        change.declare(
            layout(
                entity.layout,
                entity.details,
                records_df.drop("doc").schema,
                loaded_at=TIMESTAMP_NTZ,
            )
        )
        change.declare(
            layout(
                records_df.select(get_lineage_columns(records_df)).schema,
                REJECT_DETAILS,
            ),
            REJECTS,
        )


def stream_new_rows(
    source_df: DataFrame,
    entity: Entity,
    target: Target,
    config: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the first valid record to arrive for each customer or product ID not already in ``target``.

    ``source_df`` holds either individual records, ordered by ``record_id``, or the entity's accepted pages, ordered
    by ``fetched_at``. The target is the only state, so late records load normally and replays are idempotent.
    """
    records_df, order_by = source_df, ["record_id"]
    if "body" in source_df.columns:
        records_df = paging.explode_results(
            paging.with_results(
                source_df.select("run_id", "page", "fetched_at", "body")
            )
        )
        order_by = ["fetched_at", *get_lineage_columns(records_df)]
    _declare_tables(target, records_df, entity)

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        with cached(nullify_valid_docs(entity.check(batch_df))) as checked_df:
            earliest_df = get_earliest_per_key(
                entity.flatten(checked_df), [entity.key], order_by
            ).withColumn("loaded_at", next_load_timestamp(change))
            new_df = filter_new_rows_incremental(
                earliest_df, change.read(ROWS), [entity.key]
            )
            rejected_count, inserted_count = run_concurrently(
                target.spark,
                lambda: change.append_unlisted(
                    select_rejects(checked_df), get_lineage_columns(batch_df), REJECTS
                ),
                lambda: change.append(new_df),
            )
        change.report(rejected=rejected_count, rows_inserted=inserted_count)

    return commit_batches(records_df, target, process_batch, config)


def stream_invoice_lines(
    records_df: DataFrame, target: Target, config: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Append the lines of each invoice record exactly once, regardless of how often or how late it is redelivered.

    Records are deduplicated by run, page and position, keeping the first delivery to arrive. These keys are stored
    in the ``deliveries`` table, even for records that produce no lines.
    """
    _declare_tables(target, records_df, INVOICES)

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        existing_keys_df = find_existing_keys(
            batch_df,
            change.read(DELIVERIES, batch_df.select(*DELIVERY_KEYS).schema),
            DELIVERY_KEYS,
        )
        new_df = get_earliest_per_key(batch_df, DELIVERY_KEYS, ["record_id"]).join(
            existing_keys_df, list(DELIVERY_KEYS), "left_anti"
        )
        with cached(nullify_valid_docs(INVOICES.check(new_df))) as checked_df:
            record_count, rejected_count, inserted_count = run_concurrently(
                target.spark,
                lambda: change.append(checked_df.select(*DELIVERY_KEYS), DELIVERIES),
                lambda: change.append(select_rejects(checked_df), REJECTS),
                lambda: change.append(
                    INVOICES.flatten(checked_df).withColumn(
                        "loaded_at", next_load_timestamp(change)
                    )
                ),
            )
        change.report(
            records=record_count, rejected=rejected_count, rows_inserted=inserted_count
        )

    return commit_batches(records_df, target, process_batch, config)


def stream_current_stock(
    records_df: DataFrame, target: Target, config: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each product's latest price and stock by fetch time, so a late record never overwrites newer data."""
    latest_df = latest_products(
        records_df,
        "product_code",
        "product_price",
        "product_stock",
        "has_stock_control",
    )
    stock_df = latest_df.selectExpr(
        "product_id",
        "product_code",
        "product_price",
        "product_stock",
        "coalesce(has_stock_control = 1 AND product_stock <= 0, false) AS out_of_stock",
        "record_id",
        "fetched_at",
    )
    target.declare(stock_df.schema)
    return commit_batches(
        stock_df,
        target,
        lambda batch_df, change: change.upsert(batch_df, ["product_id"]),
        config,
    )
