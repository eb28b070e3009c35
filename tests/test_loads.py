"""Tests for load and merge idempotency, and for side outputs such as rejects and metadata."""

import datetime

from ledgerloom.operators import archive, lines, loads, merges, sync
from ledgerloom.operators.entities import CUSTOMERS, INVOICES, PRODUCTS
from ledgerloom.operators.products import product_fields
from ledgerloom.plans.loads import jobs
from ledgerloom.plans.records.jobs import replay_quarantine
from ledgerloom.sources.tables import read_lines
from ledgerloom.sources.target import REJECTS, Target
from tests.support import (
    timestamp_at,
    make_attempt,
    make_df,
    make_fetch_log,
    get_executed_plan,
    make_record,
    records,
    settings,
    count_shuffled_rows,
    table,
    values,
    write_tables,
)


def test_filter_new_rows_compares_keys_as_exact_strings(spark):
    existing_df = make_df(spark, "key int", (1,), (None,))
    batch_df = make_df(spark, "key string", ("1",), ("1 ",), (None,), ("2",), ("2",))
    assert values(loads.filter_new_rows(batch_df, existing_df, ["key"]), "key") == [
        "1 ",
        "2",
        "2",
    ]


def test_load_products_is_idempotent(spark, target):
    batch_df = product_fields(records(spark, {"id": "a"}, {"id": "a"}, {}))
    assert [
        loads.load_products(df, target)
        for df in (batch_df.limit(0), batch_df, batch_df)
    ] == [(0, 0), (3, 3), (3, 0)]


def test_load_invoices_appends_duplicates_unless_skip_existing(spark, target):
    batch_df = make_df(
        spark,
        "line int, invoice_id string, item_id string",
        (1, " i1 ", "a"),
        (2, " ", "a"),
    )
    inserted_counts = [
        loads.load_invoices(batch_df, target, ["line"], skip).rows_inserted
        for skip in (False, True, False)
    ]
    assert inserted_counts == [2, 0, 2]
    assert values(target.read(), "invoice_id")[:2] == [" i1 "] * 2


def test_duplicate_lines_get_unique_surrogate_ids_and_keep_null_item_ids(spark, target):
    batch_df = make_df(
        spark,
        "line int, invoice_id string, item_id string",
        (1, None, None),
        (2, None, None),
    )
    assert [
        loads.load_invoices(batch_df, target, ["line"], skip_existing=True)
        for _ in range(2)
    ] == [(2, 2), (2, 0)]
    assert len(set(values(target.read(), "invoice_id"))) == 2 and values(
        target.read(), "item_id"
    ) == [None, None]


def test_rejected_row_rolls_back_only_its_run(spark, target):
    docs = [
        ("good", {"name": "😀" * 3}),
        ("good", {"name": None}),
        ("bad", {}),
        ("bad", {"name": "long"}),
        ("none", 5),
    ]
    raw_df = table(
        spark,
        "product_records",
        *[make_record(n, doc, run_id=run) for n, (run, doc) in enumerate(docs)],
    )
    expected = [
        ("bad", 2, 1, 0, "rolled_back"),
        ("good", 2, 0, 2, "committed"),
        ("none", 0, 0, 0, "empty"),
    ]
    for _ in range(2):
        assert (
            values(loads.append_runs(raw_df, target, PRODUCTS, {"product_name": 3}))
            == expected
        )
    assert values(target.read(REJECTS), "record_id", "reason") == [
        (3, "product_name_too_long")
    ]


def test_run_is_reprocessed_after_new_records_or_rollback(spark, target):
    raw_records = [
        make_record(0, {"name": "abc"}),
        make_record(1, {"name": "abcd"}),
        make_record(2, {"name": "abcde"}),
    ]
    steps = [
        (1, 4, (1, 0, 1, "committed")),
        (2, 4, (2, 0, 2, "committed")),
        (3, 4, (3, 1, 0, "rolled_back")),
    ]
    for count, max_length, expected in [*steps, (3, 5, (3, 0, 3, "committed"))]:
        batch_df = table(spark, "product_records", *raw_records[:count])
        assert values(
            loads.append_runs(batch_df, target, PRODUCTS, {"product_name": max_length})
        ) == [("run", *expected)]
    assert values(target.read(REJECTS)) == []


def test_upsert_preserves_rejects_and_unchanged_rows_from_sync(spark, target):
    sync.sync_entity(
        make_fetch_log(spark, make_attempt(1, [{"id": "same"}, {"id": "edited"}, 5])),
        PRODUCTS,
        target,
    )
    original_lineage = values(
        target.read().filter("product_id = 'same'"), "run_id", "loaded_at"
    )
    merges.upsert_latest(
        records(spark, {"id": "same"}, {"id": "edited", "code": "new"}, {}),
        target,
        PRODUCTS,
    )
    assert values(target.read(REJECTS), "reason") == ["no_id", "not_object"]
    assert values(target.read(), "product_id", "product_code", "record_id") == [
        ("edited", "new", 2),
        ("same", "", None),
    ]
    assert (
        values(target.read().filter("product_id = 'same'"), "run_id", "loaded_at")
        == original_lineage
    )


def test_merge_rewrites_only_files_with_matching_invoices(spark, tmp_path):
    target = Target(spark, tmp_path / "with space")
    shared_path = str(tmp_path / "shared 100%")
    existing_dfs = [
        table(
            spark, "stg_invoices", *({"invoice_id": f"{prefix}{n}"} for n in range(9))
        )
        for prefix in "ab"
    ]
    existing_dfs[0].repartition(3).write.parquet(shared_path)
    with target.start_from(shared_path, existing_dfs[0].schema).begin() as transaction:
        transaction.append(existing_dfs[1].repartition(3))
    for invoice_id in ("a4", "b4"):
        files_before = set(target.read().inputFiles())
        counts = merges.replace_invoices(
            records(spark, {"id": invoice_id, "items": [{"id": "new"}]}), target
        )
        assert counts == {"inserted": 0, "replaced": 1, "kept": 17}
        assert len(files_before - set(target.read().inputFiles())) == 1
    assert values(target.read().filter("item_id = 'new'"), "invoice_id") == ["a4", "b4"]
    assert len(set(values(target.read(), "invoice_id"))) == 18


def test_upsert_latest_is_idempotent(spark, target):
    existing_rows = [
        {"customer_id": key, "customer_email": "old"} for key in ("a", "a", "b", "b")
    ]
    target.replace(table(spark, "stg_customers", *existing_rows))
    raw_df = records(
        spark,
        {"id": "a", "email": "older"},
        {"id": "a"},
        {"id": "c"},
        {},
        {"id": "a", "city": 1},
    )
    merge_counts = [merges.upsert_latest(raw_df, target, CUSTOMERS) for _ in range(2)]
    assert [tuple(counts.values()) for counts in merge_counts] == [
        (1, 1, 0, 2),
        (0, 0, 2, 2),
    ]
    actual = values(target.read(), "customer_id", "customer_email")
    assert actual == [("a", None), ("b", "old"), ("b", "old"), ("c", None)]
    assert values(target.read(REJECTS), "record_id", "reason") == [
        (4, "no_id"),
        (5, "bad_city"),
    ]


def test_replace_invoices_deletes_lines_removed_at_source(spark, target):
    existing_rows = [
        {"invoice_id": invoice, "item_id": item}
        for invoice, item in [("i1", "a"), ("i1", "b"), ("I1", "z")]
    ]
    target.replace(table(spark, "stg_invoices", *existing_rows))
    raw_df = records(
        spark,
        {"id": " i1", "items": [{"id": "a"}]},
        {"id": "i1", "items": [{"id": "c"}, 4]},
        {"id": " "},
    )
    for _ in range(2):
        merges.replace_invoices(raw_df, target)
        actual = values(
            merges.with_actions(target, INVOICES), "invoice_id", "item_id", "action"
        )
        assert actual == [("I1", "z", "kept"), ("i1", "a", "replaced")]
    assert values(target.read(REJECTS), "reason") == ["bad_item", "no_id"]


def test_refresh_rewrites_only_affected_month_partitions(spark, target):
    def make_line(invoice_id, invoice_date, offset_seconds):
        return {
            "invoice_id": invoice_id,
            "invoice_date": invoice_date,
            "loaded_at": timestamp_at(offset_seconds),
        }

    def list_partition_files(month):
        return [path for path in target.read().inputFiles() if f"month={month}" in path]

    initial_rows = [
        make_line("stays", "2023-01-09", 0),
        make_line("moves", "2023-02-09", 0.5),
    ]
    assert (
        lines.refresh_monthly_lines(table(spark, "stg_invoices", *initial_rows), target)
        is None
    )
    january_files = list_partition_files("2023-01")

    updated_df = table(
        spark,
        "stg_invoices",
        *initial_rows,
        make_line("moves", "2023-03-01", 0.75),
        make_line("new", "soon", 1),
    )
    assert lines.refresh_monthly_lines(updated_df, target) == [
        "2023-02",
        "2023-03",
        "unknown",
    ]
    assert lines.refresh_monthly_lines(updated_df, target) == []
    actual = values(target.read(), "month", "invoice_id")
    assert actual == [("2023-01", "stays"), ("2023-03", "moves"), ("unknown", "new")]
    assert list_partition_files(
        "2023-01"
    ) == january_files and not list_partition_files("2023-02")


def test_monthly_lines_shuffle_only_duplicate_invoices(spark):
    unique_rows = [{"invoice_id": f"i{n:03}", "notes": "first"} for n in range(500)]
    staged_df = table(
        spark,
        "stg_invoices",
        *unique_rows,
        unique_rows[1],
        unique_rows[0] | {"notes": "again", "loaded_at": timestamp_at(1)},
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        current_df = lines._build_typed_lines(staged_df)
        assert 0 < count_shuffled_rows(current_df, "notes") <= 10
    assert values(current_df, "invoice_id", "notes") == [
        (f"i{n:03}", "first" if n else "again") for n in range(500)
    ]


def test_read_lines_uses_materialized_monthly_lines_only_when_up_to_date(
    spark, tmp_path
):
    def merge_invoice(date: str) -> None:
        merges.replace_invoices(
            records(spark, {"id": "i1", "date": date}),
            Target(spark, tmp_path / "stg_invoices"),
        )

    for month in (1, 2):
        merge_invoice(f"2024-{month}-05")
        recomputed_df = read_lines(spark, tmp_path, "invoice_id", "day")
        jobs.refresh_monthly_lines(spark, tmp_path, tmp_path)
        materialized_df = read_lines(spark, tmp_path, "invoice_id", "day")
        assert (
            values(recomputed_df)
            == values(materialized_df)
            == [("i1", datetime.date(2024, month, 5))]
        )
        assert "Exchange" in get_executed_plan(
            recomputed_df
        ) and "Exchange" not in get_executed_plan(materialized_df)


def test_replay_quarantine_recovers_rows_idempotently(spark, tmp_path):
    items = [
        {"id": "a"},
        7,
        {"id": "b"},
        {"id": "bad", "price": {"value": [1]}},
        {"id": "c"},
    ]
    customer = {
        "id": "c",
        "phones": ["1"],
        "city": None,
        "address": {"address": "Street 1"},
    }
    lake = write_tables(
        tmp_path,
        invoice_records=[make_record(1, {"items": items})],
        customer_records=[make_record(1, customer)],
    )
    for _ in range(2):
        assert values(
            replay_quarantine(spark, lake, lake), "outcome", "rows_recovered"
        ) == [("repaired", 1), ("repaired", 2)]
    outcomes = Target(spark, tmp_path / "quarantine_outcomes")
    assert values(outcomes.read("recovered_invoices"), "item_pos", "item_id") == [
        (2, "b"),
        (4, "c"),
    ]
    assert values(
        outcomes.read("recovered_customers"),
        "customer_address",
        "customer_phone_number",
    ) == [("Street 1", None)]


def test_backfill_preserves_raw_json_and_counts_undated_records(spark, target):
    docs = [
        '{ "date" : "2021-03-01" }',
        '{"created_at": "2021-02-28", "date": "2022-01-01"}',
        '{"date": 5}',
        "[",
    ]
    archive.backfill(
        {"invoices": records(spark, *docs)}, target, datetime.date(2021, 3, 1)
    )
    assert values(target.read(), "doc") == docs[:1]
    assert all(
        "/entity=invoices/month=2021-03/" in path for path in target.read().inputFiles()
    )
    assert target.marks["report"] == {"records_kept": 1, "records_undated": 2}
