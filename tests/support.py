"""Helpers for building small test inputs and comparing results."""

import datetime
import json
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.plans.statements import expand_macros, statement_for
from ledgerloom.schemas import FETCH_LOG, RECORDS, TABLES
from ledgerloom.sources.frames import create_small_df
from ledgerloom.sources.tables import table_path

START = datetime.datetime(2024, 1, 1)


def timestamp_at(seconds: float) -> datetime.datetime:
    return START + datetime.timedelta(seconds=seconds)


def make_df(spark: SparkSession, ddl: str, *rows: tuple) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return create_small_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Build a DataFrame for an input table. Omitted columns are null, except always-populated ones, which get defaults."""
    defaults = {
        "loaded_at": START,
        "item_price": 0.0,
        "item_tax": 0.0,
        "customer_name": "",
    }
    return create_small_df(spark, [{**defaults, **row} for row in rows], TABLES[name])


def make_record(record_id: int, doc, **overrides) -> dict:
    """Build a landed record. A string ``doc`` is treated as already serialized JSON."""
    text = doc if isinstance(doc, str) else json.dumps(doc)
    lineage = {
        "record_id": record_id,
        "run_id": "run",
        "page": 1,
        "pos": record_id,
        "fetched_at": timestamp_at(record_id),
    }
    return {**lineage, "doc": text, **overrides}


def records(spark: SparkSession, *docs) -> DataFrame:
    return create_small_df(
        spark,
        [make_record(record_id, doc) for record_id, doc in enumerate(docs, 1)],
        RECORDS,
    )


def make_attempt(page: int, results=None, **overrides) -> dict:
    """Build a fetch log row, defaulting to a successful first attempt for products."""
    row = {
        "run_id": "run",
        "entity": "products",
        "page": page,
        "attempt": 1,
        "status": 200,
        "fetched_at": timestamp_at(page),
    }
    return {**row, "body": json.dumps({"results": results}), **overrides}


def make_fetch_log(spark: SparkSession, *attempts: dict) -> DataFrame:
    return create_small_df(spark, attempts, FETCH_LOG)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect sorted results, nulls first: scalars if one column is given, otherwise tuples."""
    collected = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


@contextmanager
def settings(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(rows: DataFrame, *columns: str) -> int:
    """Execute ``rows`` and count the records written by shuffles whose schema includes all of ``columns``."""
    rows.collect()
    count = 0
    nodes = [rows._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange" and set(columns) <= set(
            node.schema().fieldNames()
        ):
            count += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return count


def write_tables(output_dir, **rows: list[dict]) -> str:
    """Write all input tables to ``output_dir``. Each table is empty unless rows are given for it."""
    for name, schema in TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), to_arrow_schema(schema)),
            table_path(output_dir, name),
        )
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may use the jobs' shared SQL macros."""
    return list(
        zip(
            *(
                column.to_pylist()
                for column in query_duckdb(data_dir, expand_macros(query)).columns
            ),
            strict=True,
        )
    )


def _multiset(rows: pa.Table) -> Counter:
    columns = [
        [
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in rows.columns
    ]
    return Counter(zip(*columns, strict=True))


def assert_matches_statement(spark: SparkSession, job: Callable, data_dir: str) -> None:
    """Assert that the job returns the same columns, types and rows as its DuckDB reference query."""
    actual = job(spark, data_dir).toArrow()
    expected = query_duckdb(data_dir, statement_for(job))
    schemas = [
        [(field.name, field.type) for field in rows.schema]
        for rows in (actual, expected)
    ]
    assert schemas[0] == schemas[1], set(schemas[0]) ^ set(schemas[1]) or schemas
    extra = _multiset(actual) - _multiset(expected)
    missing = _multiset(expected) - _multiset(actual)
    assert (
        not extra and not missing
    ), f"extra: {sorted(extra, key=str)[:2]}\nmissing: {sorted(missing, key=str)[:2]}"


def compare_selected(
    request, spark: SparkSession, jobs: dict, datasets: dict
) -> dict[tuple[str, str], Future]:
    """Compare jobs with their reference queries for the ``name`` and ``dataset`` of each selected test using the fixture.

    On small tables, Spark scheduling overhead dominates, so running the jobs concurrently is several times faster.
    """
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        item.callspec.params
        for item in selected
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (name, dataset): pool.submit(
                assert_matches_statement, spark, jobs[name], datasets[dataset]
            )
            for name, dataset in ((case["name"], case["dataset"]) for case in cases)
        }
