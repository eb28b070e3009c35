"""Check ordered scans, graph traversals and pair searches against brute force, using inputs that force their partitioned code paths."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators import ordered
from tests.support import settings, values


def test_range_partitioned_measures_match_single_window(spark):
    df = spark.range(600).selectExpr(
        "IF(id % 3 = 0, NULL, id % 7) AS key",
        "id * 37 % 601 AS place",
        "id - 99 AS value",
    )
    key_window = Window.partitionBy("key").orderBy("place")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    running_aggs = [
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        F.max("value").over(preceding_window),
    ]
    expected_df = df.select(
        "*",
        *running_aggs,
        F.lag("place").over(key_window),
        F.lead("place").over(key_window)
    )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitioned_df = ordered.assign_range_blocks(df, "key", "place")
    assert partitioned_df.filter("key IS NULL").select("block").distinct().count() > 1
    measures = {
        "total": ordered.sum_before("value"),
        "peak": ordered.max_before("value"),
    }
    measures |= {
        "before": ordered.lag_value("place"),
        "after": ordered.lead_value("place"),
    }
    assert values(
        ordered.add_window_measures(
            partitioned_df, ["key"], ["place"], **measures
        ).drop("block")
    ) == values(expected_df)
