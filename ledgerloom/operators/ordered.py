"""Running aggregates, lag and lead without sorting an entire group in a single task.

Each group is split into consecutive blocks. One window runs within each block, a second runs over one summary row
per block, and the two results are combined.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions import ColumnOrName
from ledgerloom.workspace import materialize


class WindowMeasure(NamedTuple):
    """A value with its per-block aggregate, window function, and combiner for within-block and cross-block results."""

    value: ColumnOrName
    summarize: Callable[[ColumnOrName], Column]
    scan: Callable[[ColumnOrName, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the sum over all preceding rows in the group, or 0 for the first row."""
    return WindowMeasure(
        value,
        F.sum,
        lambda x, window: F.coalesce(F.sum(x).over(_preceding_rows(window)), F.lit(0)),
        operator.add,
    )


def max_before(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the maximum over all preceding rows in the group."""
    return WindowMeasure(
        value,
        F.max,
        lambda x, window: F.max(x).over(_preceding_rows(window)),
        F.greatest,
    )


def lag_value(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the previous row's ``value``, which must be non-null and increase with the sort order."""
    return WindowMeasure(
        value, F.max, lambda x, window: F.lag(x).over(window), F.coalesce
    )


def lead_value(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the next row's ``value``, which must be non-null and increase with the sort order."""
    return WindowMeasure(
        value, F.min, lambda x, window: F.lead(x).over(window), F.coalesce
    )


def assign_range_blocks(rows: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Range-partition ``rows`` by ``order`` and add the shuffle partition id as ``block``.

    Range boundaries are sampled, so the result is materialized to keep blocks stable across readers and retries.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )


def add_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned by ``keys`` and sorted by ``order``.

    ``rows`` must have a ``block`` column that is non-decreasing in the sort order. Use :func:`assign_range_blocks`, or
    derive it from naturally bounded ranges such as page numbers. The input is read twice, so it should be cheap to read.
    """
    # Use a single struct as the join key so that null keys match and the window reuses the join's partitioning.
    join_key = F.struct(*keys, "block").alias("_unit")
    across_blocks = Window.partitionBy(*keys).orderBy("block")
    within_block = Window.partitionBy("_unit").orderBy(*order)
    summaries = rows.groupBy(*keys, "block").agg(
        *[m.summarize(m.value).alias(name) for name, m in measures.items()]
    )
    cross_block_values = summaries.select(
        join_key,
        *[m.scan(name, across_blocks).alias(name) for name, m in measures.items()]
    )
    measure_columns = {
        name: m.combine(m.scan(m.value, within_block), F.col(name))
        for name, m in measures.items()
    }
    return (
        rows.select("*", join_key)
        .join(cross_block_values, "_unit", "left")
        .withColumns(measure_columns)
        .drop("_unit")
    )
