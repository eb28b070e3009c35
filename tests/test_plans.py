"""Tests for physical plans: scans, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import paging
from ledgerloom.operators.keyed import anti_join, lookup_join, find_existing_keys
from ledgerloom.operators.lines import current_lines
from tests.support import (
    make_attempt,
    make_fetch_log,
    get_executed_plan,
    settings,
    values,
)

# Simulate large tables by scaling AQE thresholds down to the test data and disabling automatic broadcast joins.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}

SKEWED_KEY_QUERIES = {
    "join to own aggregate, then aggregate": lambda df: (
        lookup_join(df, df.groupBy("invoice_id").count(), ["invoice_id"])
        .groupBy("invoice_id")
        .agg(F.max("notes"), F.max("count"))
    ),
    "anti-join": lambda df: anti_join(df, df.filter("loaded_at = 1"), ["invoice_id"]),
    "current lines": lambda df: current_lines(df, "invoice_id")
    .groupBy("invoice_id")
    .count(),
}


def count_shuffled_payload_records(df) -> int:
    """Execute ``df`` and count the records written by shuffles with string columns beyond run ID and entity."""
    df.collect()
    count = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if (
            node.nodeName() == "Exchange"
            and node.schema().simpleString().count(":string") > 2
        ):
            count += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return count


def test_only_duplicate_or_discarded_response_bodies_are_shuffled(spark, tmp_path):
    pages = [make_attempt(page, [page]) for page in range(1, 201)]
    make_fetch_log(spark, *pages, pages[0], make_attempt(201, [])).write.parquet(
        str(tmp_path / "log")
    )
    log_df = spark.read.parquet(str(tmp_path / "log"))
    with settings(spark, LARGE_TABLE_CONF):
        accepted_df = paging.get_response_bodies(
            log_df, paging.apply_paging_rule(paging.read_attempts(log_df)), "kept"
        )
        for responses_df, last_page in (
            (accepted_df, 200),
            (paging.successful_responses(log_df), 201),
        ):
            assert 0 < count_shuffled_payload_records(responses_df) <= 5 and values(
                responses_df, "page"
            ) == list(range(1, last_page + 1))


def test_small_batch_is_broadcast_to_filter_existing_keys_before_shuffle(spark):
    plan = get_executed_plan(
        find_existing_keys(
            spark.range(5), spark.range(10**12).selectExpr("id DIV 2 AS id"), ["id"]
        )
    )
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("BroadcastHashJoin")
        < plan.index("Range")
    )


@pytest.mark.parametrize("use", SKEWED_KEY_QUERIES)
def test_aqe_splits_skewed_join_partition(spark, use):
    skewed_df = spark.range(0, 90_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id DIV 60)) AS invoice_id",
        "id % 2 AS loaded_at",
        "md5(string(id)) AS notes",
    )
    with settings(spark, LARGE_TABLE_CONF):
        result_df = SKEWED_KEY_QUERIES[use](skewed_df)
        result_df.collect()
        assert "skew=true" in get_executed_plan(result_df)
