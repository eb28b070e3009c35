"""The fetch log table, partitioned by entity and day so that a sync reads only the partitions it needs."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keyed import lookup_join, split_by_bloom_filter
from ledgerloom.operators.paging import ATTEMPT_KEYS
from ledgerloom.schemas import DATE, FETCH_LOG, layout
from ledgerloom.sources.target import Change
from ledgerloom.workspace import materialize

LOG_TABLE = layout(FETCH_LOG, day=DATE)


def append_attempts(change: Change, attempts: DataFrame) -> int:
    """Append ``attempts`` to the fetch log as part of ``change``, and return the row count."""
    attempts_with_day = attempts.selectExpr(
        *FETCH_LOG.names, "to_date(fetched_at) AS day"
    )
    return change.append(attempts_with_day, partition_by=["entity", "day"])


def fetched_since(fetch_log: DataFrame, start_time: str) -> DataFrame:
    """Return attempts fetched at or after ``start_time``, pruning earlier partitions if the log is partitioned by day."""
    start = F.lit(start_time).cast("timestamp_ntz")
    pruned_log = (
        fetch_log.filter(F.col("day") >= start.cast("date"))
        if "day" in fetch_log.columns
        else fetch_log
    )
    return pruned_log.filter(F.col("fetched_at") >= start)


def landed_before(
    fetch_log: DataFrame, landings: DataFrame, day: datetime.date
) -> DataFrame:
    """Return the log as of the start of ``day``, using each row's earliest ``landed_at``, or ``fetched_at`` if it has none."""
    cutoff = F.lit(day).cast("timestamp_ntz")
    first_landings = landings.groupBy(*ATTEMPT_KEYS).agg(
        F.expr("min(landed_at) AS landed_at")
    )
    attempt_times = lookup_join(
        fetch_log.select(*ATTEMPT_KEYS, "fetched_at").distinct(),
        first_landings,
        ATTEMPT_KEYS,
        "inner",
    )
    # Only the few rows fetched and landed on opposite sides of the cutoff need their landing time joined in.
    boundary_attempts = materialize(
        attempt_times.filter(
            (F.col("fetched_at") < cutoff) != (F.col("landed_at") < cutoff)
        ).drop("fetched_at")
    )
    candidate_df, unmatched_df = split_by_bloom_filter(
        fetch_log, boundary_attempts, ATTEMPT_KEYS
    )
    landed_df = lookup_join(candidate_df, boundary_attempts, ATTEMPT_KEYS).filter(
        F.coalesce("landed_at", "fetched_at") < cutoff
    )
    return unmatched_df.filter(F.col("fetched_at") < cutoff).union(
        landed_df.drop("landed_at")
    )
