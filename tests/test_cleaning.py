"""Value-level tests for the cleaning transforms. JSON inputs are synthetic, and some are deliberately malformed."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.text import char_ngrams
from ledgerloom.operators import cleaning
from ledgerloom.operators.documents import decode
from ledgerloom.schemas import DOUBLE, TEXT, layout
from tests.support import make_df, settings, values

MISSING = None
SAMPLE_DATE = datetime.date(2024, 1, 5)

CLEANING_RULE_CASES = {
    "numeric_amounts": (
        lambda df: cleaning.numeric_amounts(df, ["value"]),
        {
            "10.505": 10.505,
            "true": 1,
            "false": 0,
            '"12.5"': 0,
            "null": 0,
            MISSING: 0,
            "[1]": 0,
        },
    ),
    "join_names": (
        lambda df: cleaning.join_names(df, ["value"]),
        {
            '["Ana",null,"Peña"]': "Ana Peña",
            '["a","","b"]': "a  b",
            '[2,["x"]]': '2 ["x"]',
            '" S "': " S ",
        }
        | {"7": "7", "[]": "", "null": "", MISSING: ""},
    ),
    "round_amounts": (
        lambda df: cleaning.round_amounts(df, ["value"]),
        {
            "2.675": 2.67,
            "0.125": 0.12,
            "0.375": 0.38,
            '"\\u00a0+1.5e1 "': 15,
            '".5"': 0.5,
            "true": 1,
            "1e20": 1e20,
        }
        | dict.fromkeys(
            [
                '""',
                '"nan"',
                '"inf"',
                '"1e999"',
                '"12,5"',
                '"1d"',
                '"0x1p3"',
                '"true"',
                "{}",
                MISSING,
            ]
        ),
    ),
    "round_amounts_with_default": (
        lambda df: cleaning.round_amounts(df, ["value"], default=0),
        {'"12.5"': 12.5, '"abc"': 0, '"inf"': 0, '"NaN"': None, "null": 0, MISSING: 0},
    ),
    "coerce_integers": (
        lambda df: cleaning.coerce_integers(df, ["value"]),
        {
            "3.7": 3,
            "-3.7": -3,
            '" 12 "': 12,
            '"-0"': 0,
            "true": 1,
            "9007199254740993": 9007199254740993,
        }
        | dict.fromkeys(['"3.7"', '""', '"1e2"', "1e30", "null", "[1]"]),
    ),
    "coerce_bits": (
        lambda df: cleaning.coerce_bits(df, ["value"]),
        {
            '"false"': 1,
            "[0]": 1,
            "false": 0,
            "0.0": 0,
            '""': 0,
            "null": None,
            MISSING: None,
        },
    ),
    "coerce_flags": (
        lambda df: cleaning.coerce_flags(df, ["value"]),
        dict.fromkeys(
            [MISSING, "null", "false", "0", "-0.00", "0e0", "-0e3", '""', "[ ]", "{ }"],
            False,
        )
        | dict.fromkeys(
            ['"0"', '"false"', '" "', '"null"', "[null]", "0.001", "true"], True
        ),
    ),
    "string_keys": (
        lambda df: cleaning.string_keys(df, ["value"]),
        {"7": "7", '" a "': " a ", '""': "", "null": "None", MISSING: "None"},
    ),
    "fill_missing": (
        lambda df: cleaning.fill_defaults(df, {"value": ""}, on="missing"),
        {MISSING: "", "null": None, "5": "5"},
    ),
    "fill_null": (
        lambda df: cleaning.fill_defaults(df, {"value": 0.0}),
        {MISSING: 0, "null": 0, '"2"': 2, '"many"': None},
    ),
    "fill_sentinel_ids": (
        lambda df: cleaning.fill_sentinel_ids(df, "value"),
        {'"\\u00a0a b\\t\\u3000"': "a b", '" \\n"': "0", "15": "15", "null": "0"},
    ),
    "parse_dates": (
        lambda df: cleaning.parse_dates(df, {"value": "value"}),
        {'"2024-1-5"': SAMPLE_DATE, '"2024-01-05T23:30:00-05:00"': SAMPLE_DATE}
        | dict.fromkeys(
            [
                '"2024-02-30"',
                '"05/01/2024"',
                "2024",
                '"2024-1-5 08:00"',
                '"0000-01-01"',
                '"2024-1-5\\n"',
            ]
        ),
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", CLEANING_RULE_CASES)
def test_cleaning_rule_returns_expected_values(spark, rule, ansi):
    transform, expected = CLEANING_RULE_CASES[rule]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = decode(
            make_df(spark, "json string", *[(text,) for text in expected]),
            "json",
            into="value",
        )
        assert dict(transform(df).collect()) == expected


def test_round_amounts_matches_python_round(spark):
    rng = random.Random(1)
    numbers = [n / 1000 for n in range(-20000, 20000)]
    numbers += [
        round(rng.uniform(-1, 1) * 10**digits, 3)
        for digits in range(13)
        for _ in range(1000)
    ]
    df = make_df(spark, "given double", *[(number,) for number in numbers]).selectExpr(
        "given", "given AS rounded"
    )
    assert [
        row
        for row in cleaning.round_amounts(df, ["rounded"]).collect()
        if row[1] != round(row[0], 2)
    ] == []


def test_decode_accepts_only_complete_valid_json(spark):
    expected = {
        ' {"b":1, "a":"\\u00e9"}\n': '{"a":"é","b":1}',
        '{"a":1,"a":2}': '{"a":2}',
        "null": "null",
    }
    expected |= dict.fromkeys(
        [
            "",
            '{"a":1} x',
            '{"a":1}]',
            '{"a":1},{"b":2}',
            "{'a':1}",
            "NaN",
            "[1,]",
            '{"a":',
            None,
        ]
    )
    df = decode(make_df(spark, "json string", *[(text,) for text in expected]), "json")
    assert dict(df.select("json", F.to_json("record")).collect()) == expected


def test_extract_paths_is_case_sensitive_and_returns_null_on_mismatch(spark):
    df = make_df(
        spark,
        "doc string",
        ('{"A": [5], "a": [{"b": "1.5"}, true]}',),
        ('{"a": {"0": 1}}',),
        ("[",),
    )
    paths = {
        "b": ("a[0].b", "double"),
        "flag": ("a[1]", "boolean"),
        "upper": ("A[0]", "bigint"),
        "far": ("a[9]", "date"),
    }
    assert values(cleaning.extract_paths(df, "doc", paths), *paths) == [
        (None,) * 4
    ] * 2 + [(1.5, True, 5, None)]
    with pytest.raises(ValueError, match="Unsupported"):
        cleaning.extract_paths(df, "doc", {"a": ("a", "binary")})


def test_transforms_accept_primitive_column_types(spark):
    df = make_df(
        spark,
        "price double, stock string, flag int",
        (math.nan, "4", 0),
        (2.675, "x", None),
    )
    cleaned_df = cleaning.coerce_bits(cleaning.coerce_integers(df, ["stock"]), ["flag"])
    assert values(cleaning.round_amounts(cleaned_df, ["price"], default=0)) == [
        (0, 4, 0),
        (2.67, None, None),
    ]
    assert values(cleaning.nan_to_null(df), "price") == [None, 2.675]


def test_surrogate_ids_are_unique_and_deterministic(spark):
    df = make_df(spark, "pos int, id string", (1, " a "), (2, " "), (3, None))
    ids_by_pos = dict(cleaning.fill_surrogate_ids(df, "id", ["pos"]).collect())
    assert ids_by_pos[1] == "a" and len({ids_by_pos[2], ids_by_pos[3], None, " "}) == 4
    untrimmed_df = cleaning.fill_surrogate_ids(
        df.repartition(3), "id", ["pos"], trim=False
    )
    assert dict(untrimmed_df.collect()) == ids_by_pos | {1: " a "}


def test_conform_columns_is_case_sensitive(spark):
    df = make_df(spark, "extra int, total int, Status string", (1, 2, "open"))
    target_schema = layout(status=TEXT, total=DOUBLE)
    assert values(cleaning.conform_columns(df, target_schema)) == [(None, 2.0)]
    assert cleaning.conform_columns(df.limit(0), target_schema).schema == target_schema


def test_date_filters_include_boundary_days(spark):
    timestamps = [
        datetime.datetime(2024, 1, *parts)
        for parts in [(4, 23, 59), (5, 0, 0), (5, 23, 59), (6, 0, 0)]
    ]
    df = make_df(
        spark, "created timestamp_ntz", *[(timestamp,) for timestamp in timestamps]
    )
    assert (
        values(cleaning.filter_created_since(df, "created", SAMPLE_DATE), "created")
        == timestamps[1:]
    )
    assert (
        values(
            cleaning.filter_created_until(df, "created", datetime.date(2024, 1, 6)),
            "created",
        )
        == timestamps[:3]
    )


def test_char_ngrams_splits_on_code_points(spark):
    df = make_df(spark, "text string", ("a😀\n😀\n😀",), ("ab",))
    assert values(df.select(char_ngrams("text").alias("grams")), "grams") == [
        [],
        ["a😀\n", "😀\n😀", "\n😀\n"],
    ]
