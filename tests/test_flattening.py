"""Tests for flattening handwritten customer, product, invoice and payment records. Names and contacts are synthetic."""

import json

from ledgerloom.operators import payments
from ledgerloom.operators.customers import customer_fields, flatten_customers
from ledgerloom.operators.entities import (
    CUSTOMERS,
    INVOICES,
    PRODUCTS,
    get_rejected_records,
)
from ledgerloom.operators.invoices import invoice_lines
from ledgerloom.operators.products import flatten_products
from ledgerloom.sources.target import REJECTS
from tests.support import timestamp_at, records, table, values


def test_flattens_customers_and_rejects_malformed_records(spark):
    raw_df = records(
        spark,
        {
            "id": "c1",
            "name": ["Ana", None, "Peña"],
            "active": True,
            "phones": [{"number": 111}, {"number": "222"}],
        },
        {"id": "c2"},
        {
            "id": "c3",
            "name": "Solo",
            "active": "false",
            "phones": [""],
            "address": {"city": {"city_name": "X"}},
        },
        {"name": "No id", "phones": {"number": "1"}, "city": {"city_name": "A"}},
        {"id": "c5", "city": None},
        {"id": "c6", "phones": ["555"], "id_type": 13},
        "[]",
    )
    columns = (
        "customer_id",
        "customer_name",
        "customer_active",
        "customer_phone_number",
        "customer_city_name",
    )
    assert values(flatten_customers(raw_df), *columns) == [
        ("None", "No id", False, None, "A"),
        ("c1", "Ana Peña", True, "111", None),
        ("c2", "", False, None, None),
        ("c3", "Solo", True, None, None),
    ]
    assert values(customer_fields(raw_df), "customer_id")[0] is None
    assert values(
        get_rejected_records(raw_df, CUSTOMERS), "record_id", "reason", "doc"
    ) == [
        (5, "bad_city", '{"id": "c5", "city": null}'),
        (6, "bad_phones", '{"id": "c6", "phones": ["555"], "id_type": 13}'),
        (7, "not_object", "[]"),
    ]


def test_flattens_products_and_rejects_malformed_records(spark):
    def make_prices(value):
        return {"prices": [{"price_list": [{"value": value}, {"value": 9}]}]}

    raw_df = records(
        spark,
        {
            "id": "p1",
            "code": "A1",
            "available_quantity": 3.7,
            "tax_included": False,
            "warehouses": [1, 2],
        }
        | make_prices(2.675),
        {"id": "p2", "active": 1},
        {
            "id": "p3",
            "code": None,
            "available_quantity": "3.7",
            "tax_included": "false",
            "active": False,
        },
        {"id": "p4", "available_quantity": -3.7} | make_prices("12.5"),
        {"id": "p5", "available_quantity": "12"} | make_prices("nan"),
        {"id": "p6", "warehouses": None},
    )
    columns = (
        "product_code",
        "product_price",
        "product_stock",
        "product_status",
        "tax_included",
        "warehouse_count",
    )
    assert values(flatten_products(raw_df), "product_id", *columns) == [
        ("p1", "A1", 2.67, 3, None, 0, 2),
        ("p2", "", 0, None, None, None, 0),
        ("p3", None, 0, None, False, 1, 0),
        ("p4", "", 12.5, -3, None, None, 0),
        ("p5", "", None, 12, None, None, 0),
    ]
    assert values(get_rejected_records(raw_df, PRODUCTS), "record_id", "reason") == [
        (6, "bad_warehouses")
    ]


def test_explodes_invoice_lines_and_rejects_malformed_items(spark):
    first_item = {
        "id": "a",
        "quantity": 2,
        "price": {"value": 10.5},
        "taxes": [{"value": 3.99}, {"value": 1}],
    }
    raw_df = records(
        spark,
        {
            "id": " i1 ",
            "document_number": "",
            "number": 7,
            "items": [first_item, {"quantity": None, "price": 8}],
        },
        {"id": "i2", "document_number": "0", "number": 9, "items": []},
        {"id": "i3", "document_number": 0, "number": 0, "items": "none"},
        {
            "id": "i4",
            "items": [
                {
                    "quantity": "many",
                    "price": {"value": "12.5"},
                    "taxes": [{"value": True}],
                }
            ],
        },
        {"id": "i5", "items": [{"id": "a"}, None, {"id": "c"}]},
        {"id": "i6", "items": [{"id": "a", "price": {"value": [1]}}]},
    )
    columns = (
        "invoice_id",
        "item_pos",
        "item_id",
        "invoice_number",
        "item_quantity",
        "item_price",
        "item_tax",
    )
    assert values(invoice_lines(raw_df), *columns) == [
        ("i1", 0, "a", "7", 2, 10.5, 3.99),
        ("i1", 1, "0", "7", 0, 0, 0),
        ("i2", -1, "0", "0", 0, 0, 0),
        ("i3", -1, "0", "0", 0, 0, 0),
        ("i4", 0, "0", None, None, 0, 1),
        ("i5", 0, "a", None, 0, 0, 0),
    ]
    assert values(
        invoice_lines(raw_df, scalar_price=True).filter("invoice_id = 'i1'"),
        "item_price",
    ) == [8, 10.5]
    rejected = values(
        get_rejected_records(raw_df, INVOICES), "record_id", "reason", "item_pos"
    )
    assert rejected == [(5, "bad_item", 1), (6, "bad_price", 0)]


def test_lines_without_invoice_id_get_unique_surrogate_ids(spark):
    blank_id_invoice = {"id": "  ", "items": [{"id": "a"}, {"id": "a"}]}
    lines_df = invoice_lines(records(spark, blank_id_invoice, blank_id_invoice))
    assert values(lines_df, "source_id") == [None] * 4
    assert len(set(values(lines_df, "invoice_id"))) == 4


def test_extract_payments_quarantines_rejects_and_failed_responses(spark, target):
    payment_fields = {
        "payments": [{"name": "Cash", "value": 20}, {"name": "Card", "value": 10}],
        "seller": 629,
    }
    results = [
        {
            "id": "v1",
            "date": "2023-12-31",
            "items": [{"id": "a", "price": 10}, {"id": "b", "price": 20}],
            **payment_fields,
        },
        {"id": "v2", "date": "2023-12-31", "payments": None, "items": []},
        {"id": "today", "date": "2024-01-01"},
        {"id": "v4", "payments": [{"name": "Cash"}]},
    ]
    responses = [
        (200, json.dumps({"results": results, "pagination": None})),
        (200, '{"results": []}'),
        (500, "down"),
    ]
    rows = [
        {
            "response_id": n,
            "fetched_at": timestamp_at(0),
            "status": status,
            "body": body,
        }
        for n, (status, body) in enumerate(responses)
    ]
    payments.extract_payments(table(spark, "payment_responses", *rows), target)

    assert values(
        target.read(),
        "invoice_id",
        "seller_id",
        "payment_method",
        "item_id",
        "item_price",
    ) == [
        ("v1", "629", "Cash", "b", 20),
        ("v2", None, None, None, None),
    ]
    assert values(target.read(REJECTS), "response_id", "pos", "reason") == [
        (0, 3, "bad_payment")
    ]
    failed_responses = values(
        target.read(payments.FAILED_RESPONSES), "status", "body", "problem"
    )
    assert failed_responses == [
        (200, '{"results": []}', "no_pagination"),
        (500, "down", "http_error"),
    ]
