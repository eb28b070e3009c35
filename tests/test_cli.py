"""Tests for the CLI workflow, from landed responses to the sync report."""

import datetime
import json
import re
import shutil

import pytest
from ledgerloom.plans.streams import Streams
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.sources.target import Target
from tests.support import make_attempt, values, write_tables


def test_initializing_fetch_log_target_preserves_existing_rows(spark, tmp_path):
    lake = write_tables(tmp_path, fetch_log=[make_attempt(1), make_attempt(2)])
    (tmp_path / "responses").mkdir()
    for _ in range(2):
        Streams(spark, lake, lake).responses().awaitTermination()
        assert values(read_table(spark, lake, "fetch_log"), "page") == [1, 2]


def test_each_stream_populates_its_target(spark, datasets, tmp_path):
    for name in ("fetch_log", "customer_records", "product_records", "invoice_records"):
        (tmp_path / "landing" / name).mkdir(parents=True)
        shutil.copy(table_path(datasets["odd"], name), tmp_path / "landing" / name)
    shutil.copy(table_path(datasets["odd"], "stg_customers"), tmp_path)
    streams = Streams(spark, tmp_path / "landing", tmp_path)
    for query in [
        start_stream(streams)
        for name, start_stream in Streams.by_name().items()
        if name != "responses"
    ]:
        query.awaitTermination()
    targets = [
        Target(spark, commits_dir.parent) for commits_dir in tmp_path.glob("*/_commits")
    ]
    assert len(targets) == 8 and all(target.read().count() for target in targets)
