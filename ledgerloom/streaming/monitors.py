"""Streaming metrics for extracts and sales. Their final values do not depend on the order or batching of the input."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.numbers import money_sum
from ledgerloom.operators import paging
from ledgerloom.operators.documents import decode
from ledgerloom.operators.invoices import check_invoices, invoice_lines
from ledgerloom.operators.keyed import (
    RECENCY_ORDER,
    anti_join,
    get_latest_per_key,
    lookup_join,
)
from ledgerloom.schemas import DATE, LONG, TEXT, TIMESTAMP_NTZ, layout
from ledgerloom.sources.target import Change, Target
from ledgerloom.streaming.runner import AVAILABLE_NOW, Schedule, commit_batches
from ledgerloom.workspace import cached, cached_with, run_concurrently

BLOCKS = "blocks"
INVOICES = "invoices"
SEEN_CUSTOMERS = "sighted"
EARLY_INVOICES = "waits"

# Extract progress is tracked in blocks of this many pages, so a micro-batch re-evaluates only the blocks it updates.
PAGES_PER_BLOCK = 256

PROGRESS_SCHEMA = layout(
    run_id=TEXT,
    entity=TEXT,
    pages_kept=LONG,
    records=LONG,
    stop_reason=TEXT,
    last_fetched_at=TIMESTAMP_NTZ,
)
DAILY_SALES_SCHEMA = layout(
    invoice_day=DATE, invoices=LONG, lines=LONG, revenue=DecimalType(38, 2)
)
LATE_CUSTOMERS_SCHEMA = layout(
    customer_id=TEXT,
    first_invoice_at=TIMESTAMP_NTZ,
    known_at=TIMESTAMP_NTZ,
    waiting_records=LONG,
)


def _summarize_blocks(blocks_df: DataFrame) -> DataFrame:
    """Apply the paging rule to each block as if it were an extract. ``failure`` is null if all its pages are accepted."""
    attempts_df = blocks_df.selectExpr(
        "struct(run_id, block, last_fetched_at) AS run_id", "entity", "inline(attempts)"
    )
    pages_df = paging.with_stops(paging.resolve_page_responses(attempts_df))
    return (
        pages_df.groupBy("run_id", "entity", "stop_reason")
        .agg(
            F.expr("count_if(kept) AS pages_kept"),
            F.expr("sum(IF(kept, records, 0)) AS records"),
        )
        .selectExpr(
            "run_id.*",
            "entity",
            "pages_kept",
            "records",
            f"IF(pages_kept < {PAGES_PER_BLOCK}, stop_reason, NULL) AS failure",
        )
    )


def _combine_block_summaries(summaries_df: DataFrame) -> DataFrame:
    """Apply the paging rule to each extract, treating blocks as pages. Accepted pages in the stopping block also count."""
    attempts_df = summaries_df.selectExpr(
        "* EXCEPT (block)",
        "block + 1 AS page",
        "1 AS attempt",
        f"{paging.HTTP_OK} AS status",
        "last_fetched_at AS fetched_at",
    )
    included_df = paging.with_stops(
        paging.resolve_page_responses(attempts_df.drop("last_fetched_at"))
    ).filter("page <= stop_page")
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("pages_kept", "records")
    ]
    return (
        included_df.groupBy(*paging.EXTRACT_KEYS, "stop_reason", "last_fetched_at")
        .agg(*sum_exprs)
        .select(PROGRESS_SCHEMA.names)
    )


def stream_extract_progress(
    log_df: DataFrame, target: Target, config: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each extract's accepted page count, record count and stop reason according to the paging rule.

    A late attempt may fill a gap so that later pages are accepted, or change a response so that they are retracted.
    The state store holds the attempts by block, without their bodies; the ``blocks`` table holds one summary per block.
    """
    target.declare(PROGRESS_SCHEMA)
    attempt_expr = f"struct((page - 1) % {PAGES_PER_BLOCK} + 1 AS page, attempt, status, fetched_at, records, failure)"
    by_block = paging.read_attempts(log_df).groupBy(
        *paging.EXTRACT_KEYS, F.expr(f"int((page - 1) DIV {PAGES_PER_BLOCK}) AS block")
    )
    blocks_df = by_block.agg(
        F.expr(f"collect_set({attempt_expr}) AS attempts"),
        F.expr("max(fetched_at) AS last_fetched_at"),
    )
    keys = [*paging.EXTRACT_KEYS, "block"]

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        with cached(batch_df), cached(_summarize_blocks(batch_df)) as summaries_df:
            unchanged_df = anti_join(
                change.read(
                    BLOCKS,
                    summaries_df.schema,
                    matching=summaries_df.select(*paging.EXTRACT_KEYS),
                ),
                summaries_df,
                keys,
            )
            run_concurrently(
                target.spark,
                lambda: change.upsert(summaries_df, keys, BLOCKS),
                lambda: change.upsert(
                    _combine_block_summaries(summaries_df.unionByName(unchanged_df)),
                    paging.EXTRACT_KEYS,
                ),
            )

    return commit_batches(blocks_df, target, process_batch, config)


def stream_fetch_health(
    log_df: DataFrame, target: Target, config: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain total, successful, throttled and failed request counts per entity and clock hour, ignoring duplicates."""

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    # Streaming deduplication does not reduce its input before the shuffle, so deduplicate each Arrow batch first.
    attempts_df = log_df.drop("body")
    hourly_df = (
        attempts_df.mapInArrow(deduplicate_within_batches, attempts_df.schema)
        .dropDuplicates(list(paging.ATTEMPT_KEYS))
        .groupBy("entity", F.window("fetched_at", "1 hour"))
        .agg(
            F.expr("count(1) AS requests"),
            F.expr(f"count_if(status = {paging.HTTP_OK}) AS succeeded"),
            F.expr(f"count_if(status = {paging.HTTP_TOO_MANY_REQUESTS}) AS throttled"),
        )
        .selectExpr(
            "entity",
            "window.start AS window_start",
            "requests",
            "succeeded",
            "throttled",
            "requests - succeeded - throttled AS failed",
            "throttled / requests AS throttle_rate",
        )
    )
    target.declare(hourly_df.schema)
    keys = ["entity", "window_start"]
    return commit_batches(
        hourly_df,
        target,
        lambda batch_df, change: change.upsert(batch_df, keys),
        config,
    )


def _get_latest_versions(records_df: DataFrame) -> DataFrame:
    lines_df = invoice_lines(
        check_invoices(records_df).filter("reason IS NULL")
    ).filter("source_id IS NOT NULL")
    versions_df = lines_df.groupBy(
        "source_id", *RECENCY_ORDER, parse_date("invoice_date").alias("invoice_day")
    ).agg(F.expr("count(1) AS lines"), money_sum("item_total").alias("revenue"))
    return get_latest_per_key(versions_df, ["source_id"])


def stream_daily_sales(
    records_df: DataFrame, target: Target, config: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain daily invoice counts, line counts and revenue, using only the latest valid version of each invoice.

    The ``invoices`` table stores each invoice's contribution. A newer version retracts that contribution and adds
    its own, so a micro-batch updates the totals incrementally for only the invoices it contains.
    """
    target.declare(DAILY_SALES_SCHEMA)

    def filter_newer_versions(incoming_df: DataFrame, change: Change) -> DataFrame:
        existing_df = change.read(
            INVOICES, incoming_df.schema, matching=incoming_df
        ).selectExpr("source_id", "struct(*) AS old")
        return lookup_join(incoming_df, existing_df, ["source_id"]).filter(
            "old IS NULL OR (fetched_at, record_id) > (old.fetched_at, old.record_id)"
        )

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        with cached(_get_latest_versions(batch_df)) as incoming_df, cached(
            filter_newer_versions(incoming_df, change)
        ) as newer_df:
            additions_df = newer_df.selectExpr("invoice_day", "1", "lines", "revenue")
            retractions_df = newer_df.filter("old IS NOT NULL").selectExpr(
                "old.invoice_day", "-1", "-old.lines", "-old.revenue"
            )
            sum_exprs = [
                F.sum(name).alias(name) for name in DAILY_SALES_SCHEMA.names[1:]
            ]
            totals_df = (
                change.read()
                .union(additions_df)
                .union(retractions_df)
                .groupBy("invoice_day")
                .agg(*sum_exprs)
            )
            run_concurrently(
                target.spark,
                lambda: change.overwrite(totals_df.filter("invoices > 0")),
                lambda: change.upsert(newer_df.drop("old"), ["source_id"], INVOICES),
            )

    return commit_batches(records_df, target, process_batch, config)


def _update_late_customers(events_df: DataFrame, change: Change) -> None:
    """Update the metrics of the customers in one micro-batch.

    The ``waits`` table stores the timestamps of invoices fetched before their customer. It is read only when a
    customer's ``known_at`` is set or moves earlier, since some of those invoices may then no longer count.
    """
    keys = ["customer_id"]
    first_seen_df = events_df.groupBy(*keys).agg(
        F.expr("min(IF(billed, fetched_at, NULL)) AS billed_at"),
        F.expr("min(IF(billed, NULL, fetched_at)) AS named_at"),
    )
    customers_df = lookup_join(
        first_seen_df,
        change.read(SEEN_CUSTOMERS, LATE_CUSTOMERS_SCHEMA, matching=first_seen_df),
        keys,
    ).selectExpr(
        *keys,
        "waiting_records > 0 AND NOT least(known_at, named_at) <=> known_at AS recount",
        "least(first_invoice_at, billed_at) AS first_invoice_at",
        "least(known_at, named_at) AS known_at",
        "IF(recount, 0, coalesce(waiting_records, 0)) AS counted",
    )

    def filter_early_invoices(
        invoices_df: DataFrame, lookup_df: DataFrame
    ) -> DataFrame:
        return (
            lookup_join(invoices_df, lookup_df, keys, "inner")
            .filter("known_at IS NULL OR fetched_at < known_at")
            .select(invoices_df.columns)
        )

    with cached_with(customers_df, "bool_or(recount)") as needs_recount:
        early_df = new_early_df = filter_early_invoices(
            events_df.filter("billed").groupBy(*keys, "fetched_at").count(),
            customers_df,
        )
        if needs_recount:
            early_df = new_early_df.union(
                filter_early_invoices(
                    change.read(EARLY_INVOICES), customers_df.filter("recount")
                )
            )
        totals_df = lookup_join(
            customers_df,
            early_df.groupBy(*keys).agg(F.expr("sum(count) AS added")),
            keys,
        )
        metrics_df = totals_df.selectExpr(
            *LATE_CUSTOMERS_SCHEMA.names[:-1],
            "counted + coalesce(added, 0) AS waiting_records",
        )
        run_concurrently(
            events_df.sparkSession,
            lambda: change.append(new_early_df, EARLY_INVOICES),
            lambda: change.upsert(metrics_df, keys, SEEN_CUSTOMERS),
            lambda: change.upsert(
                metrics_df.filter("first_invoice_at IS NOT NULL"), keys
            ),
        )


def stream_late_customers(
    invoices_df: DataFrame,
    customers_df: DataFrame,
    staged_customers_df: DataFrame,
    target: Target,
    config: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """For each invoiced customer missing from staging, track when it was first fetched and how many invoices preceded it."""
    target.declare(LATE_CUSTOMERS_SCHEMA)
    invoice_events_df = decode(
        invoices_df, "doc", "struct<customer: struct<id: string>>"
    ).selectExpr("record.customer.id AS customer_id", "true AS billed", *RECENCY_ORDER)
    customer_events_df = decode(customers_df, "doc", "struct<id: string>").selectExpr(
        "record.id AS customer_id", "false AS billed", *RECENCY_ORDER
    )

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        with cached(
            anti_join(batch_df, staged_customers_df, ["customer_id"]).distinct()
        ) as events_df:
            _update_late_customers(events_df, change)

    return commit_batches(
        invoice_events_df.unionByName(customer_events_df).filter(
            "customer_id IS NOT NULL"
        ),
        target,
        process_batch,
        config,
    )
