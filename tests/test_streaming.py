"""Tests for the streaming queries, restarting each query after every batch of input files."""

import datetime
import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.operators.entities import PRODUCTS
from ledgerloom.schemas import FETCH_LOG, TABLES
from ledgerloom.sources.target import MAX_SMALL_APPENDS, REJECTS, Change, Target
from ledgerloom.streaming import landing, monitors, staging
from ledgerloom.streaming.runner import Schedule, commit_batches, read_landing
from ledgerloom.workspace import new_folder
from tests.support import timestamp_at, make_attempt, make_record, table, values


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that appends rows to a table's landing directory and reads that directory as a stream."""

    def append_and_read_stream(table_name: str, *rows: dict):
        table(spark, table_name, *rows).coalesce(1).write.parquet(
            str(tmp_path / table_name), "append"
        )
        return read_landing(spark, tmp_path / table_name, TABLES[table_name])

    return append_and_read_stream


def test_new_ids_are_inserted_once_even_on_replay(spark, land, target, tmp_path):
    target.replace(table(spark, "stg_products", {"product_id": "old"}))
    docs = [
        {"id": "a", "warehouses": 1},
        {"id": "a"},
        {"id": "a"},
        {"id": "old"},
        {"id": "a"},
        {"id": "b"},
    ]
    rows = [make_record(record_id, doc) for record_id, doc in enumerate(docs)]
    for batch in (rows[3::-1], rows[4:]):
        staging.stream_new_rows(
            land("product_records", *batch), PRODUCTS, target
        ).awaitTermination()
    assert values(target.read(REJECTS), "record_id", "reason") == [
        (0, "bad_warehouses")
    ]

    replay_config = Schedule(checkpoint=str(tmp_path / "replay"))
    staging.stream_new_rows(
        land("product_records"), PRODUCTS, target, replay_config
    ).awaitTermination()
    assert values(target.read(), "product_id", "record_id") == [
        ("a", 1),
        ("b", 5),
        ("old", None),
    ]


def test_stream_new_rows_accepts_fetch_log_pages(land, target):
    first_batch = [
        make_attempt(2, [{"id": "a"}, {"id": "b"}]),
        make_attempt(1, [5, {"id": "a"}]),
    ]
    for pages in (first_batch, [make_attempt(3, [{"id": "b"}, {"id": "c"}])]):
        staging.stream_new_rows(
            land("fetch_log", *pages), PRODUCTS, target
        ).awaitTermination()
    assert values(target.read(), "product_id", "page", "pos") == [
        ("a", 1, 1),
        ("b", 2, 1),
        ("c", 3, 1),
    ]
    assert values(target.read(REJECTS), "page", "pos") == [(1, 0)]


def test_small_micro_batch_appends_are_compacted(spark, target, tmp_path):
    spark.range(0, 50, 1, 50).write.parquet(str(tmp_path / "landing"))
    stream = read_landing(
        spark, tmp_path / "landing", spark.range(0).schema, max_files=1
    )
    folder_counts = []

    def append_batch(batch_df, change):
        change.append(batch_df)
        folder_counts.append(len(change.paths()))

    commit_batches(stream, target, append_batch).awaitTermination()
    assert (
        len(folder_counts) == 50
        and max(folder_counts) <= MAX_SMALL_APPENDS
        and values(target.read(), "id") == list(range(50))
    )


def test_micro_batches_clean_up_scratch_tables(spark, land, tmp_path):
    scratch_dir = Path(new_folder(spark, "any").removeprefix("file:")).parent
    paths_before = set(scratch_dir.glob("*"))
    invoices = land(
        "invoice_records", make_record(1, {"id": "i1", "customer": {"id": "c"}})
    )
    customers = land("customer_records")
    staged_df = table(spark, "stg_customers")
    queries = [
        monitors.stream_extract_progress(
            land("fetch_log", make_attempt(1, [1])),
            Target(spark, tmp_path / "progress"),
        ),
        monitors.stream_daily_sales(invoices, Target(spark, tmp_path / "sales")),
        monitors.stream_late_customers(
            invoices, customers, staged_df, Target(spark, tmp_path / "late")
        ),
    ]
    for query in queries:
        query.awaitTermination()
    assert set(scratch_dir.glob("*")) == paths_before


def test_extract_progress_spans_blocks_and_recomputes_only_changed_block(
    spark, land, target
):
    gap_page = monitors.PAGES_PER_BLOCK + 1
    last_page = 3 * monitors.PAGES_PER_BLOCK
    steps = [
        (
            [
                make_attempt(page, [1, 2])
                for page in range(1, last_page + 1)
                if page != gap_page
            ],
            (gap_page - 1, 2 * gap_page - 2, "gap"),
        ),
        ([make_attempt(gap_page, [1])], (last_page, 2 * last_page - 1, "gap")),
        ([make_attempt(last_page + 1, [])], (last_page, 2 * last_page - 1, "end")),
    ]
    for batch, expected in steps:
        monitors.stream_extract_progress(
            land("fetch_log", *batch), target
        ).awaitTermination()
        assert values(target.read(), "pages_kept", "records", "stop_reason") == [
            expected
        ]
    assert [
        spark.read.parquet(path).count()
        for path in target.begin().paths(monitors.BLOCKS)
    ] == [3, 1, 1]


def test_redelivered_invoices_are_deduplicated(land, target):
    invoice = {"id": "i1", "items": [{"id": "a"}]}
    first_batch = [make_record(1, invoice, pos=0), make_record(2, "[", pos=1)]
    second_batch = [
        make_record(3, invoice, pos=0),
        make_record(4, invoice, pos=1),
        make_record(5, invoice, pos=2),
    ]
    for batch in (first_batch, second_batch):
        staging.stream_invoice_lines(
            land("invoice_records", *batch), target
        ).awaitTermination()
    assert values(target.read(), "record_id") == [1, 5]
    assert values(target.read(REJECTS), "record_id") == [2]


def test_late_record_does_not_overwrite_newer_stock(land, target):
    for record_id, offset_seconds, stock in [(1, 10, 5), (2, 30, 0), (3, 20, 7)]:
        doc = {"id": "a", "stock_control": True, "available_quantity": stock}
        stream = land(
            "product_records",
            make_record(record_id, doc, fetched_at=timestamp_at(offset_seconds)),
        )
        staging.stream_current_stock(stream, target).awaitTermination()
    assert values(target.read(), "record_id", "product_stock", "out_of_stock") == [
        (2, 0, True)
    ]


def test_late_attempts_advance_and_roll_back_extract_progress(land, target):
    steps = [
        ([make_attempt(1, [1]), make_attempt(3, [1, 2])], (1, 1, "gap")),
        (
            [
                make_attempt(2, [1], attempt=2),
                make_attempt(4, []),
                make_attempt(1, [1]),
            ],
            (3, 4, "end"),
        ),
        ([make_attempt(2, status=500)], (1, 1, "http_error")),
    ]
    for batch, expected in steps:
        monitors.stream_extract_progress(
            land("fetch_log", *batch), target
        ).awaitTermination()
        assert values(target.read(), "pages_kept", "records", "stop_reason") == [
            expected
        ]


def test_crash_after_commit_does_not_double_count(land, target, monkeypatch):
    original_commit = Change.commit

    def commit_and_crash(change):
        original_commit(change)
        if change.marks:
            raise RuntimeError("crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Change, "commit", commit_and_crash)
        monitors.stream_fetch_health(
            land("fetch_log", make_attempt(1), make_attempt(2, status=429)), target
        ).awaitTermination()
    late_attempts = [
        make_attempt(1),
        make_attempt(3, status=500, fetched_at=timestamp_at(3599.9)),
        make_attempt(4, fetched_at=timestamp_at(-86400 * 400)),
    ]
    query = monitors.stream_fetch_health(land("fetch_log", *late_attempts), target)
    query.awaitTermination()
    assert values(
        target.read(), "window_start", "requests", "succeeded", "throttled", "failed"
    ) == [
        (timestamp_at(-86400 * 400), 1, 1, 0, 0),
        (timestamp_at(0), 3, 1, 1, 1),
    ]
    assert "rocksdb" in str(query.lastProgress["stateOperators"])
    assert [
        operator["operatorName"] for operator in query.lastProgress["stateOperators"]
    ].count("dedupe") == 1


def test_newer_invoice_version_retracts_older_from_daily_sales(land, target):
    def make_invoice_version(record_id, offset_seconds, date, *totals):
        doc = {
            "id": "i1",
            "date": date,
            "items": [{"total": total} for total in totals],
        }
        return make_record(record_id, doc, fetched_at=timestamp_at(offset_seconds))

    updated_sales = [(datetime.date(2024, 1, 6), 1, 1, 7)]
    steps = [
        (make_invoice_version(1, 10, "soon", 1, 2), [(None, 1, 2, 3)]),
        (make_invoice_version(2, 30, "2024-01-06", 7), updated_sales),
    ]
    for record, expected in [
        *steps,
        (make_invoice_version(3, 20, "2024-01-07", 9), updated_sales),
    ]:
        monitors.stream_daily_sales(
            land("invoice_records", record), target
        ).awaitTermination()
        assert values(target.read()) == expected


def test_out_of_order_customer_record_moves_known_at_earlier(spark, land, target):
    staged_df = table(spark, "stg_customers", {"customer_id": "old"})
    invoice_records = [
        make_record(offset_seconds, {"customer": {"id": customer_id}})
        for offset_seconds, customer_id in [(10, 7), (20, "7"), (30, 7), (5, "old")]
    ]
    steps = [
        (invoice_records, [], None, 3),
        ([], [make_record(30, {"id": "7"})], timestamp_at(30), 2),
        ([], [make_record(15, {"id": 7})], timestamp_at(15), 1),
    ]
    for invoices, customers, known_at, early_invoice_count in steps:
        streams = land("invoice_records", *invoices), land(
            "customer_records", *customers
        )
        monitors.stream_late_customers(*streams, staged_df, target).awaitTermination()
        assert values(target.read()) == [
            ("7", timestamp_at(10), known_at, early_invoice_count)
        ]


def test_ingestion_deduplicates_valid_lines_and_rejects_malformed_lines(
    spark, target, tmp_path
):
    attempts = [
        make_attempt(1, body='é "x"\n😀', fetched_at=timestamp_at(0.000001)),
        make_attempt(2, body=""),
        make_attempt(3, body=None),
    ]
    lines = [json.dumps(row, default=datetime.datetime.isoformat) for row in attempts]
    # Synthetic lines that do not match the schema.
    malformed_lines = [
        "{cut off",
        lines[0].replace('"page": 1', '"page": "one"'),
        '{"run_id": "run"}',
        "",
    ]
    folder = tmp_path / "landing" / "products"
    folder.mkdir(parents=True)
    for name, content in [
        ("first", lines[:2] * 2 + malformed_lines),
        ("second", lines),
        ("second", lines),
    ]:
        (folder / f"{name}.json").write_text("\n".join(content))
        landing.ingest_landed_files(spark, folder.parent, target).awaitTermination()
    assert values(target.read(), *FETCH_LOG.names) == [
        tuple(row[name] for name in FETCH_LOG.names) for row in attempts
    ]
    assert values(target.read(REJECTS), "reason") == [
        "bad_line",
        "bad_line",
        "missing_value",
    ]
    assert all(
        "/entity=products/day=2024-01-01/" in path
        for path in target.read().inputFiles()
    )
