"""Tests for JDBC table loads, run against an in-memory Derby database."""

import pytest

from ledgerloom.plans.loads.jobs import name_refused_rows
from ledgerloom.sources.database import (
    JDBC_CONFIG_PREFIX,
    DatabaseTable,
    RejectedRowError,
    _first_refused,
)
from tests.support import make_df, select, settings, values

SCHEMA_DDL = "id string, name string"


@pytest.fixture
def products(spark) -> DatabaseTable:
    db_table = DatabaseTable.from_settings(spark, "products", "id")
    db_table.create_if_missing(
        make_df(spark, SCHEMA_DDL, ("a", "stored")), key_length=8
    )
    return db_table


def test_load_matches_keys_exactly_and_preserves_text(spark, products):
    new_rows = [("", None), ("A", "ñ😀\n" * 20000), ("a ", ""), ("é", "x"), ("é", "x")]
    batch_df = make_df(spark, SCHEMA_DDL, ("a", "changed"), *new_rows).select(
        "name", "id"
    )
    assert [products.load_new_rows(batch_df) for _ in range(2)] == [(6, 5), (6, 0)]
    assert values(products.read()) == sorted([("a", "stored"), *new_rows])


def test_rejected_row_aborts_entire_batch(spark, products):
    batch_df = make_df(
        spark,
        SCHEMA_DDL,
        *[(f"k{n}", "fits") for n in range(20)],
        ("far too long", "refused"),
    )
    with pytest.raises(Exception, match="truncation"):
        products.load_new_rows(batch_df)
    assert values(products.read(), "id") == ["a"]
    assert values(
        spark.read.jdbc(products.url, "SYS.SYSTABLES").filter("TABLETYPE = 'T'"),
        "TABLENAME",
    ) == ["PRODUCTS"]


def test_error_reports_first_rejected_row_with_lineage(spark, products):
    rows = [
        (f"{n} is too long" if n in (170, 290) else f"k{n}", "name", n)
        for n in range(300)
    ]
    with pytest.raises(RejectedRowError, match="truncation") as exc_info:
        products.append(
            make_df(spark, f"{SCHEMA_DDL}, line int", *rows).repartition(4),
            origin=["line"],
        )
    assert (exc_info.value.row["id"], exc_info.value.row["line"]) == (
        "170 is too long",
        170,
    )
    assert values(products.read(), "id") == ["a"]


@pytest.mark.parametrize("dataset", ["realistic", "odd", "empty"])
def test_each_run_loads_atomically(spark, datasets, dataset):
    expected = select(
        datasets[dataset],
        """WITH offered AS @products, refused AS (
               FROM offered WHERE product_stock < 0
               QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page, pos, record_id) = 1)
           SELECT run_id, IF(record_id IS NULL, (SELECT count(*) FROM offered WHERE run_id = runs.run_id), 0),
                  record_id, page, pos, product_id, record_id IS NOT NULL
           FROM (SELECT DISTINCT run_id FROM product_records) AS runs LEFT JOIN refused USING (run_id)""",
    )
    actual = [
        (*row, "check constraint" in (error or ""))
        for *row, error in values(name_refused_rows(spark, datasets[dataset]))
    ]
    assert actual == sorted(expected)


@pytest.mark.parametrize("partitions", ["1", "3"])
def test_failed_trial_inserts_are_bounded_per_rejected_load(
    spark, products, monkeypatch, partitions
):
    errors = {}

    def spy_search(try_insert, low, high):
        return _first_refused(
            lambda *bounds: errors.setdefault(bounds, try_insert(*bounds)), low, high
        )

    monkeypatch.setattr("ledgerloom.sources.database._first_refused", spy_search)
    first_invalid_by_run = {
        run: 25 * run + run % 25 for run in range(50) if run % 7 in (0, 1, 3)
    }
    invalid_lines = {
        line
        for run in first_invalid_by_run
        for line in (first_invalid_by_run[run], 25 * run + 24)
    }
    rows = [
        (f"{n} is too long" if n in invalid_lines else f"k{n}", f"run {n // 25}", n)
        for n in range(1250)
    ]
    conf = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        inserted_count, rejected_df = products.append_loads(
            make_df(spark, f"{SCHEMA_DDL}, line int", *rows), ["name"], ["line"]
        )

    expected_keys = [
        key for key, _, line in rows if line // 25 not in first_invalid_by_run
    ]
    assert inserted_count == len(expected_keys) and values(
        products.read(), "id"
    ) == sorted(["a", *expected_keys])
    assert values(rejected_df, "line") == sorted(first_invalid_by_run.values())
    assert all(key in error for key, error in values(rejected_df, "id", "error"))
    assert sum(map(bool, errors.values())) <= 2 * len(first_invalid_by_run)


def test_unique_violation_within_batch_inserts_nothing(spark, products):
    products._execute('CREATE UNIQUE INDEX unique_ids ON products ("id")')
    with pytest.raises(RuntimeError, match="only together.*duplicate key"):
        products.append(
            make_df(spark, SCHEMA_DDL, ("b", "first"), ("b", "second"), ("c", "third"))
        )
    assert values(products.read(), "id") == ["a"]


def test_task_retry_after_commit_adds_no_duplicates(spark, products, monkeypatch):
    original_write = DatabaseTable._write
    retries = [1]

    def write_with_one_retry(self, df, mode):
        for _ in range(1 + (retries.pop() if retries and mode == "append" else 0)):
            original_write(self, df, mode)

    monkeypatch.setattr(DatabaseTable, "_write", write_with_one_retry)
    products.append(make_df(spark, SCHEMA_DDL, ("b", "once")))
    assert values(products.read(), "id") == ["a", "b"] and not retries


def test_reads_connection_settings_from_session_conf(spark):
    # Dummy URL and credentials; no connection is opened.
    options = {
        "url": "jdbc:postgresql://db.example/staging",
        "table": "stg.products",
        "user": "u",
        "password": "made-up",
    }
    with settings(
        spark, {JDBC_CONFIG_PREFIX + name: value for name, value in options.items()}
    ):
        db_table = DatabaseTable.from_settings(spark, "products", "id")
    assert {
        "url": db_table.url,
        "table": db_table.name,
        **db_table.properties,
    } == options
    assert "made-up" not in repr(db_table)
