"""Check jobs that have no DuckDB reference query against plain Python implementations on the same tables."""

import json
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.archive import UNREADABLE_TABLE
from ledgerloom.operators.entities import ENTITIES
from ledgerloom.operators.key_screen import save_bloom_filter, probe_bloom_filter
from ledgerloom.plans.audits import jobs as audits
from ledgerloom.plans.cleaning.jobs import nan_to_null
from ledgerloom.plans.extracts.jobs import scan_records
from ledgerloom.plans.loads.jobs import approx_new_key_screen
from ledgerloom.plans.sales import jobs as sales
from ledgerloom.quality.drift import schema_drift
from ledgerloom.sources.target import Target
from tests.support import read_rows, records, select, values

INVALID = object()
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}
JSON_TYPES |= {type(None): "null", object: "invalid"}

EXPECTED_TYPES = {
    "object": "customer seller warehouse items[] items[].price items[].taxes[]",
    "array": "items items[].taxes",
    "number": "number items[].quantity items[].total items[].discount items[].price.value items[].taxes[].value",
    "string": """id document_number date created_at state status reference_number document_type observations
        customer.id customer.name customer.email customer.phone seller.name warehouse.name
        items[].id items[].code items[].description""",
}


@pytest.fixture(params=["realistic", "odd", "empty"])
def data_dir(request, datasets) -> str:
    return datasets[request.param]


def parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return INVALID


def get_record_id_string(doc) -> str | None:
    value = doc.get("id") if isinstance(doc, dict) else None
    return (
        value
        if isinstance(value, str | None)
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def children(path, value) -> list:
    if isinstance(value, dict):
        return [(f"{path}.{name}", child) for name, child in value.items()]
    return (
        [(f"{path}[{index}]", child) for index, child in enumerate(value)]
        if isinstance(value, list)
        else []
    )


def strip_array_indices(path: str) -> str:
    return re.sub(r"\[\d+]", "[]", path)


def test_scan_records(spark, data_dir, tmp_path):
    expected, unreadable = {}, set()
    for row in read_rows(data_dir, "fetch_log"):
        key, page = (
            row["run_id"],
            row["entity"],
            row["page"],
            row["attempt"],
        ), parse_json(row["body"])
        if row["status"] == 200 and not isinstance(page, dict):
            unreadable.add((*key, row["body"]))
        elif row["status"] == 200 and isinstance(page.get("results"), list):
            expected |= {
                (*key, pos): (JSON_TYPES[type(doc)], get_record_id_string(doc), doc)
                for pos, doc in enumerate(page["results"])
            }
    actual = values(scan_records(spark, data_dir, tmp_path))
    assert len(actual) == len(expected)
    assert {row[:5]: (*row[5:7], json.loads(row[7])) for row in actual} == expected
    assert (
        set(values(Target(spark, tmp_path / "raw_records").read(UNREADABLE_TABLE)))
        == unreadable
    )


def test_validate_invoice_schema(spark, data_dir, tmp_path):
    schema = {"$": "object"} | {
        f"$.{path}": json_type
        for json_type, paths in EXPECTED_TYPES.items()
        for path in paths.split()
    }

    def find_violations(path, value):
        expected_type = schema.get(strip_array_indices(path))
        actual_type = JSON_TYPES[type(value)]
        if expected_type == actual_type:
            return [
                violation
                for child in children(path, value)
                for violation in find_violations(*child)
            ]
        return (
            [(path, expected_type, actual_type)]
            if expected_type and (actual_type != "null" or path == "$")
            else []
        )

    docs = {
        row["record_id"]: parse_json(row["doc"])
        for row in read_rows(data_dir, "invoice_records")
    }
    expected = sorted(
        (record_id, *violation)
        for record_id, doc in docs.items()
        for violation in find_violations("$", doc)
    )
    assert values(audits.validate_invoice_schema(spark, data_dir, tmp_path)) == expected
    valid_ids = {
        record_id: doc.get("id")
        for record_id, doc in docs.items()
        if not find_violations("$", doc)
    }
    assert (
        dict(
            values(Target(spark, tmp_path / "typed_invoices").read(), "record_id", "id")
        )
        == valid_ids
    )


def test_payload_schema_drift(spark, data_dir):
    occurrences = defaultdict(list)
    for entity in ENTITIES:
        for row in read_rows(data_dir, entity.record_table):
            stack = [("$", parse_json(row["doc"]))]
            while stack and stack[-1][1] is not INVALID:
                path, value = stack.pop()
                month = row["fetched_at"].date().replace(day=1)
                occurrences[
                    entity.name,
                    month,
                    strip_array_indices(path),
                    JSON_TYPES[type(value)],
                ].append(row["record_id"])
                stack += children(path, value)

    def is_new(entity, month, *typed_path):
        earlier_paths = [
            list(key[2:]) for key in occurrences if key[0] == entity and key[1] < month
        ]
        return bool(earlier_paths) and list(typed_path) not in earlier_paths

    expected = sorted(
        (*key, len(record_ids), len(set(record_ids)), is_new(*key))
        for key, record_ids in occurrences.items()
    )
    assert values(audits.payload_schema_drift(spark, data_dir)) == expected


def test_schema_drift_handles_deep_nesting_without_python_udfs(spark):
    nested_df = records(
        spark, '{"a": [' * 10 + "null" + "]}" * 10, {"a[].a": 1, "a": [{"a": 2}]}
    )
    actual = values(
        schema_drift(nested_df.withColumn("entity", F.lit("e"))),
        "path",
        "kind",
        "occurrences",
        "records",
    )
    assert (
        ("$" + ".a[]" * 10, "null", 1, 1) in actual
        and ("$.a[].a", "number", 2, 1) in actual
        and len(actual) == 22
    )


def test_staging_profile(spark, data_dir):
    expected = []
    for entity in ENTITIES:
        rows = read_rows(data_dir, entity.staging_table)
        for name, data_type, *_ in select(data_dir, f"DESCRIBE {entity.staging_table}"):
            non_null = [row[name] for row in rows if row[name] is not None]
            string_stats = (None, None)
            if data_type == "VARCHAR":
                string_stats = (
                    sum(not text.strip() for text in non_null),
                    max(map(len, non_null), default=None),
                )
            expected.append(
                (
                    entity.staging_table,
                    name,
                    len(rows),
                    len(rows) - len(non_null),
                    len(set(non_null)),
                    *string_stats,
                )
            )
    assert values(audits.staging_profile(spark, data_dir)) == sorted(expected)


def test_nan_to_null(spark, data_dir):
    prices = dict(values(nan_to_null(spark, data_dir)))
    raw_prices_query = "SELECT record_id, doc ->> '$.prices[0].price_list[0].value' FROM @records{product_records}"
    for record_id, text in select(data_dir, raw_prices_query):
        if text is None or text.lower() == "nan":
            assert prices[record_id] is None
        elif re.fullmatch(r"-?\d+\.?\d*", text):
            assert prices[record_id] == float(text)


def test_similar_product_names(spark, data_dir):
    trigrams = {}
    for product_id, name in select(
        data_dir, "SELECT product_id, min(product_name) FROM stg_products GROUP BY ALL"
    ):
        text = re.sub(r"[ \t\r\n]+", " ", (name or "").lower()).strip(" ")
        if len(text) >= 3:
            trigrams[product_id] = {
                text[start : start + 3] for start in range(len(text) - 2)
            }
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    ]
    assert values(audits.similar_product_names(spark, data_dir)) == [
        pair for pair in scored_pairs if pair[2] >= 0.8
    ]


def test_approx_active_customers(spark, data_dir):
    exact_counts = select(
        data_dir,
        """SELECT grouping(month, warehouse_name), month, warehouse_name, count(DISTINCT customer_id)
           FROM (SELECT *, @month{@day{invoice_date}} AS month FROM stg_invoices)
           WHERE month IS NOT NULL AND customer_id IS NOT NULL
           GROUP BY CUBE (month, warehouse_name) HAVING count(*) > 0""",
    )
    expected = {row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact_counts}
    assert {
        row[:3]: row[3]
        for row in values(sales.approx_active_customers(spark, data_dir))
    } == expected


def test_approx_invoice_quantiles(spark, data_dir):
    totals_query = """SELECT warehouse_name, list(total ORDER BY total)
                FROM (SELECT warehouse_name, invoice_id, @money{item_total} AS total
                      FROM @lines WHERE document_type = 'invoice' GROUP BY ALL)
                GROUP BY ALL"""
    totals_by_warehouse = dict(select(data_dir, totals_query))
    for warehouse, count, *estimates in values(
        sales.approx_invoice_quantiles(spark, data_dir)
    ):
        sorted_totals = totals_by_warehouse.pop(warehouse)
        assert count == len(sorted_totals)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in sorted_totals
            assert bisect_left(sorted_totals, estimate) / count <= quantile + 0.005
            assert bisect_right(sorted_totals, estimate) / count >= quantile - 0.005
    assert not totals_by_warehouse


def test_approx_frequent_keys(spark, data_dir):
    rows = read_rows(data_dir, "stg_invoices")
    actual = values(sales.approx_frequent_keys(spark, data_dir))
    for column in ("customer_id", "product_id"):
        counts = Counter(row[column] for row in rows if row[column] is not None)
        estimates = {key: estimate for name, key, estimate in actual if name == column}
        assert {
            key for key, count in counts.items() if count >= 0.005 * counts.total()
        } <= estimates.keys()
        for key, estimate in estimates.items():
            assert (
                counts[key] >= 0.004 * counts.total()
                and abs(estimate - counts[key]) <= 0.001 * counts.total()
            )


def test_approx_new_key_screen(spark, data_dir):
    incoming_counts = Counter(
        (get_record_id_string(parse_json(row["doc"])) or "").strip()
        for row in read_rows(data_dir, "invoice_records")
    )
    stored_keys = {row["invoice_id"] for row in read_rows(data_dir, "stg_invoices")}
    actual = values(approx_new_key_screen(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        item for item in incoming_counts.items() if item[0]
    )
    assert all(maybe_stored for key, _, maybe_stored in actual if key in stored_keys)
    assert (
        sum(maybe_stored for key, _, maybe_stored in actual if key not in stored_keys)
        <= 3
    )


def test_sharded_bloom_filter_is_compact_with_low_false_positive_rate(spark, target):
    keys_df = spark.range(200_000).selectExpr(
        "string(id) AS key", "id < 100000 AS stored"
    )
    save_bloom_filter(keys_df.filter("stored"), "key", target)
    hits = dict(
        probe_bloom_filter(keys_df, "key", target)
        .groupBy("stored")
        .agg({"maybe_stored": "count_if"})
        .collect()
    )
    assert hits[True] == 100_000 and hits[False] < 100
    assert (
        sum(
            path.stat().st_size
            for path in Path(target.path).rglob("*")
            if path.is_file()
        )
        < 3 * 100_000
    )
