"""Tests for entity sync across reruns, late-arriving pages, interruptions and failures."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import merges, paging, sync
from ledgerloom.operators.entities import (
    CUSTOMERS,
    ENTITIES,
    INVOICES,
    PRODUCTS,
    UNSEEN_INVOICE_LINES,
)
from ledgerloom.operators.lines import current_lines, refresh_monthly_lines
from ledgerloom.operators.loads import load_invoices
from ledgerloom.plans.sync import jobs
from ledgerloom.sources.fetch_log import append_attempts
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.target import REJECTS, Target
from tests.support import (
    timestamp_at,
    make_attempt,
    make_df,
    make_fetch_log,
    records,
    table,
    values,
    write_tables,
)


def invoice_page(
    page: int, *item_ids: str, invoice_id: str | None = "i1", **columns
) -> dict:
    invoice = {"id": invoice_id, "items": [{"id": item_id} for item_id in item_ids]}
    return make_attempt(page, [invoice], entity="invoices", **columns)


def test_new_id_is_loaded_from_earliest_run_containing_it(spark, target):
    target.replace(table(spark, "stg_products", {"product_id": "a"}))
    fetch_log_df = make_fetch_log(
        spark,
        make_attempt(
            1,
            [{"id": "a"}, {"id": "b"}, {"id": "b"}, {"id": "A"}, 5],
            run_id="z-early",
            fetched_at=timestamp_at(0),
        ),
        make_attempt(2, [], run_id="z-early"),
        make_attempt(1, [{"id": "b"}, {}], run_id="a-late", fetched_at=timestamp_at(1)),
        make_attempt(2, run_id="a-late", status=500),
        make_attempt(3, [{"id": "stranded"}], run_id="a-late"),
    )
    report = sync.sync_entity(fetch_log_df, PRODUCTS, target)

    expected_rows = [
        ("A", "z-early"),
        ("None", "a-late"),
        ("a", None),
        ("b", "z-early"),
        ("b", "z-early"),
    ]
    assert values(target.read(), "product_id", "run_id") == expected_rows
    rejected_rows = values(
        target.read(REJECTS), "run_id", "page", "pos", "reason", "doc"
    )
    assert rejected_rows == [("z-early", 1, 4, "not_object", "5")]
    assert values(target.read(sync.RUNS), "run_id", "stop_reason") == [
        ("a-late", "http_error"),
        ("z-early", "end"),
    ]
    assert (
        report.records,
        report.rows_extracted,
        report.rows_skipped,
        report.rows_inserted,
    ) == (7, 6, 2, 4)
    assert target.marks["report"]["target_rows"] == 5


def test_no_rows_are_written_when_nothing_is_new(spark, target):
    target.replace(table(spark, "stg_products", {"product_id": "a"}))
    paths_before = set(Path(target.path, "rows").iterdir())
    assert (
        sync.sync_entity(
            make_fetch_log(spark, make_attempt(1, [{"id": "a"}])), PRODUCTS, target
        ).rows_extracted
        == 1
    )
    assert set(Path(target.path, "rows").iterdir()) == paths_before


def test_late_pages_complete_run_without_duplicates(spark, target):
    initial_pages = [invoice_page(1, "a"), invoice_page(3, "c")]
    uncommitted_change = target.begin()
    sync.stage_entity(
        make_fetch_log(spark, *initial_pages),
        INVOICES,
        uncommitted_change,
        sync.SyncReport("invoices"),
    )
    assert (
        uncommitted_change.read().count() == 1
        and target.read(schema=INVOICES.layout).count() == 0
    )

    logs = [
        initial_pages,
        initial_pages,
        [*initial_pages, invoice_page(2, "b")],
        [*initial_pages, *initial_pages, invoice_page(2, "b")],
    ]
    assert [
        sync.sync_entity(make_fetch_log(spark, *rows), INVOICES, target).rows_inserted
        for rows in logs
    ] == [1, 0, 2, 0]
    assert values(target.read(), "item_id") == ["a", "b", "c"]
    assert values(sync.loaded_runs(target)) == [("run", 3, 3)]


def test_incremental_sync_skips_response_bodies_from_earlier_days(
    spark, target, tmp_path
):
    fetch_log_target = Target(spark, tmp_path / "fetch_log")

    def append_and_sync(attempt: dict) -> int:
        with fetch_log_target.begin() as change:
            append_attempts(change, make_fetch_log(spark, attempt))
        return sync.sync_entity(
            read_table(spark, tmp_path, "fetch_log"), INVOICES, target
        ).rows_inserted

    assert append_and_sync(invoice_page(1, "a", run_id="monday")) == 1
    # Deliberately rewrite the first day's body column as integers so that any read of it fails.
    (monday_file,) = Path(fetch_log_target.path).rglob("*.parquet")
    corrupted_table = (
        spark.read.parquet(str(monday_file)).withColumn("body", F.lit(1)).toArrow()
    )
    monday_file.with_name(f".{monday_file.name}.crc").unlink()
    pq.write_table(corrupted_table, monday_file)
    assert (
        append_and_sync(
            invoice_page(1, "b", run_id="tuesday", fetched_at=timestamp_at(86400))
        )
        == 1
    )


def test_runs_in_one_sync_are_treated_as_separate_loads(spark, target):
    fetch_log_df = make_fetch_log(
        spark,
        invoice_page(1, "a", "b", run_id="r1"),
        invoice_page(1, "c", run_id="r2", fetched_at=timestamp_at(60)),
    )
    sync.sync_entity(fetch_log_df, INVOICES, target)
    assert values(current_lines(target.read(), "item_id"), "item_id") == ["c"]


def make_priced_invoice_page(
    run_id: str, offset_seconds: float, page: int = 1, number: int = 1, **totals: int
) -> dict:
    """Build a page of single-line invoices from ``totals`` (invoice ID to total), or an HTTP 429 attempt if empty."""
    invoices = [
        {"id": invoice_id, "date": "2024-01-05", "items": [{"total": total}]}
        for invoice_id, total in totals.items()
    ]
    columns = {
        "run_id": run_id,
        "attempt": number,
        "status": 200 if totals else 429,
        "fetched_at": timestamp_at(offset_seconds),
    }
    return make_attempt(page, invoices, entity="invoices", **columns)


SECONDS_PER_YEAR = 365 * 86400

# Each case holds the fetch log rows that arrive before each sync and the expected final total per invoice.
INGESTION_CASES = {
    "runs within one second": (
        [
            [
                make_priced_invoice_page("b", 0, x=100),
                make_priced_invoice_page("a", 0.5, x=120),
                make_priced_invoice_page("c", 0.5, y=1),
            ],
            [make_priced_invoice_page("d", 0.5, y=2)],
        ],
        {"x": 120, "y": 2},
    ),
    "a backfill of years": (
        [
            [
                make_priced_invoice_page("a", -4 * SECONDS_PER_YEAR, x=90),
                make_priced_invoice_page("b", 0, x=100),
            ],
            [make_priced_invoice_page("c", 60, x=120, y=1)],
        ],
        {"x": 120, "y": 1},
    ),
    "a late page of an older run": (
        [
            [
                make_priced_invoice_page("a", 0, y=1),
                make_priced_invoice_page("b", 60, x=120),
            ],
            [make_priced_invoice_page("a", 1, page=2, x=100, z=3)],
        ],
        {"x": 120, "y": 1, "z": 3},
    ),
    "whole runs that land late": (
        [
            [
                make_priced_invoice_page("b", 10, x=2),
                make_priced_invoice_page("e", 90, z=5),
            ],
            [
                make_priced_invoice_page("a", 0, w=1, x=1),
                make_priced_invoice_page("d", 10, y=4, z=4),
                make_priced_invoice_page("f", 99, v=6),
            ],
            [make_priced_invoice_page("c", 10, x=3, y=3)],
        ],
        {"v": 6, "w": 1, "x": 3, "y": 4, "z": 5},
    ),
    "a late attempt that reorders two runs": (
        [
            [
                make_priced_invoice_page("a", 70, number=2, x=100, y=1),
                make_priced_invoice_page("b", 60, x=120),
            ],
            [make_priced_invoice_page("a", 10)],
        ],
        {"x": 120, "y": 1},
    ),
}


@pytest.mark.parametrize("case", INGESTION_CASES)
def test_latest_run_takes_precedence_regardless_of_arrival_order(
    spark, target, tmp_path, case
):
    batches, expected = INGESTION_CASES[case]
    monthly_target = Target(spark, tmp_path / "monthly")
    log_rows = []
    for batch in batches:
        log_rows += batch
        sync.sync_entity(make_fetch_log(spark, *log_rows), INVOICES, target)
        refresh_monthly_lines(target.read(), monthly_target)
    assert values(current_lines(target.read(), "invoice_id", "item_total")) == sorted(
        expected.items()
    )
    assert values(monthly_target.read(), "invoice_id", "item_total") == sorted(
        expected.items()
    )


def test_syncs_and_other_loads_supersede_each_other_regardless_of_timestamps(
    spark, target
):
    def get_current_totals() -> list[float]:
        return values(current_lines(target.read(), "item_total"), "item_total")

    merges.replace_invoices(
        records(spark, {"id": "x", "items": [{"total": 1}]}), target
    )
    sync.sync_entity(
        make_fetch_log(spark, make_priced_invoice_page("a", 0, x=2)), INVOICES, target
    )
    assert get_current_totals() == [2]
    sync.sync_entity(
        make_fetch_log(
            spark, make_priced_invoice_page("b", 100 * SECONDS_PER_YEAR, x=3)
        ),
        INVOICES,
        target,
    )
    load_invoices(
        make_df(spark, "invoice_id string, item_total double", ("x", 4.0)),
        target,
        ["invoice_id"],
    )
    assert get_current_totals() == [4]


def test_new_page_is_detected_after_log_deduplication(spark, target):
    first_page = invoice_page(1, "a")
    second_page = invoice_page(2, "b")
    assert [
        sync.sync_entity(
            make_fetch_log(spark, first_page, page), INVOICES, target
        ).pages
        for page in (first_page, second_page)
    ] == [1, 1]
    assert values(target.read(sync.PAGES), "page", "sync") == [(1, 1), (2, 2)]


def test_only_runs_with_new_attempts_are_parsed(spark, target, monkeypatch):
    synced_pages = [
        make_priced_invoice_page(run_id, i, x=i) for i, run_id in enumerate("abc")
    ]
    sync.sync_entity(make_fetch_log(spark, *synced_pages), INVOICES, target)
    parsed_run_ids = []
    original_read_attempts = paging.read_attempts
    monkeypatch.setattr(
        paging,
        "read_attempts",
        lambda df: parsed_run_ids.extend(values(df, "run_id"))
        or original_read_attempts(df),
    )
    sync.sync_entity(
        make_fetch_log(
            spark,
            *synced_pages,
            synced_pages[1],
            make_priced_invoice_page("a", 1, page=2, y=1),
            make_priced_invoice_page("d", 9, x=9),
        ),
        INVOICES,
        target,
    )
    assert parsed_run_ids == ["a", "a", "d"]


def test_existing_keys_make_rerun_idempotent_without_sync_history(
    spark, target, tmp_path
):
    fetch_log_df = make_fetch_log(
        spark, invoice_page(1, "a", "a"), invoice_page(2, "a", invoice_id=None)
    )
    assert (
        sync.sync_entity(fetch_log_df, UNSEEN_INVOICE_LINES, target).rows_inserted == 3
    )
    target_without_history = Target(spark, tmp_path / "copy")
    target_without_history.replace(target.read())
    report = sync.sync_entity(
        fetch_log_df, UNSEEN_INVOICE_LINES, target_without_history
    )
    assert (report.rows_extracted, report.rows_skipped, report.rows_inserted) == (
        3,
        3,
        0,
    )


def test_failing_entity_does_not_block_other_entities(spark, tmp_path):
    def flatten_with_error(records_df):
        return PRODUCTS.flatten(records_df).withColumn(
            "brand", F.raise_error("disk full").cast("string")
        )

    targets = {
        entity.name: Target(spark, tmp_path / entity.name) for entity in ENTITIES
    }
    fetch_log_df = make_fetch_log(
        spark, make_attempt(1, [{"id": "p"}]), invoice_page(1, "a")
    )
    report_df = sync.sync_entities(
        fetch_log_df,
        targets,
        [CUSTOMERS, replace(PRODUCTS, flatten=flatten_with_error), INVOICES],
    )
    assert values(
        report_df, "entity", "outcome", "runs", "rows_inserted", "target_rows"
    ) == [
        ("customers", "ok", 0, 0, 0),
        ("invoices", "ok", 1, 1, 1),
        ("products", "failed", 1, 0, 0),
    ]
    assert "disk full" in values(report_df, "error")[-1]
    retry_report_df = sync.sync_entities(fetch_log_df, targets)
    assert values(retry_report_df, "entity", "rows_inserted") == [
        ("customers", 0),
        ("invoices", 0),
        ("products", 1),
    ]


def test_unreadable_target_and_schema_mismatch_are_isolated_and_reported(
    spark, tmp_path
):
    pages = [
        make_attempt(1, [{"id": "x"}, 5], entity=entity.name) for entity in ENTITIES
    ]
    lake_path = write_tables(tmp_path, fetch_log=pages)
    Target(spark, tmp_path / "stg_customers").replace(
        make_df(spark, "customer_id int", (1,), (2,))
    )
    # Write a deliberately corrupt commit file.
    (tmp_path / "stg_products" / "_commits").mkdir(parents=True)
    (tmp_path / "stg_products" / "_commits" / "0000000001.json").write_text("{cut off")
    report_df = jobs.sync_entities(spark, lake_path, lake_path)
    assert values(
        report_df,
        "entity",
        "outcome",
        "runs",
        "rejected",
        "rows_extracted",
        "rows_inserted",
        "target_rows",
    ) == [
        ("customers", "failed", 1, 1, 1, 0, 2),
        ("invoices", "ok", 1, 1, 1, 1, 1),
        ("products", "failed", 1, 1, 1, 0, None),
    ]
