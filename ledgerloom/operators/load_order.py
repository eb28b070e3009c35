"""Assign the ``loaded_at`` timestamps that determine each invoice's latest load.

A target stores its maximum timestamp as a high-water mark, and each new load gets a later one regardless of the
system clock. The sync treats every run as a separate load, ordered by start time. A late-arriving page gets its run's
timestamp, and a late-arriving run gets one between those of the adjacent runs, so neither supersedes data loaded by
a newer run.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keyed import semi_join, lookup_join
from ledgerloom.operators.ordered import max_before, add_window_measures, sum_before
from ledgerloom.schemas import TIMESTAMP_NTZ, layout
from ledgerloom.sources.target import ROWS, Change
from ledgerloom.workspace import materialize, materialize_with_metric

# Metadata keys for the high-water mark and for its value before the first sync.
LAST_TIMESTAMP_KEY = "last_stamp"
PRE_SYNC_TIMESTAMP_KEY = "stamp_before_sync"
# Minimum gap between run timestamps, in microseconds. Leaves room for late-arriving runs.
RUN_SPACING = 1000

_EPOCH = datetime(1970, 1, 1)


def next_load_timestamp(change: Change) -> Column:
    """Advance the high-water mark and return it as a literal shared by all rows of a load.

    The new value is the current UTC time or one microsecond after the previous value, whichever is later.
    """
    last_timestamp = datetime.fromisoformat(
        change.marks.get(LAST_TIMESTAMP_KEY, _EPOCH.isoformat())
    )
    change.marks[LAST_TIMESTAMP_KEY] = max(
        datetime.now(UTC).replace(tzinfo=None),
        last_timestamp + timedelta(microseconds=1),
    ).isoformat()
    return F.lit(change.marks[LAST_TIMESTAMP_KEY]).cast(TIMESTAMP_NTZ)


def assign_run_timestamps(runs: DataFrame, change: Change) -> DataFrame:
    """Return ``run_id`` and ``loaded_at`` for all ``runs`` of a target.

    Timestamps increase by ``started_at``, then ``run_id``. Runs that have already loaded rows keep their input
    ``loaded_at``. A new run gets a timestamp just after its start or the high-water mark, whichever is later. Only
    when a late attempt shifts a loaded run's start past another's are the runs flagged as ``moved`` given new
    timestamps, which also updates their stored rows.
    """
    if PRE_SYNC_TIMESTAMP_KEY not in change.marks:
        existing = change.read(ROWS, layout(loaded_at=TIMESTAMP_NTZ))
        max_timestamp = (
            existing.agg(F.max("loaded_at")).first()[0]
            if "loaded_at" in existing.columns
            else None
        )
        change.marks[PRE_SYNC_TIMESTAMP_KEY] = change.marks[LAST_TIMESTAMP_KEY] = (
            max_timestamp or _EPOCH
        ).isoformat()

    sequenced_runs, (is_out_of_order, has_late_runs, max_timestamp) = _sequence_runs(
        runs, change.marks[LAST_TIMESTAMP_KEY]
    )
    if is_out_of_order:
        reset_runs = runs.withColumn("loaded_at", F.expr("IF(moved, NULL, loaded_at)"))
        sequenced_runs, (_, has_late_runs, max_timestamp) = _sequence_runs(
            reset_runs, change.marks[LAST_TIMESTAMP_KEY]
        )
    timestamps = (
        _interpolate_late_runs(sequenced_runs, change.marks[PRE_SYNC_TIMESTAMP_KEY])
        if has_late_runs
        else sequenced_runs.selectExpr("run_id", "stamp AS loaded_at")
    )
    change.marks[LAST_TIMESTAMP_KEY] = max(
        datetime.fromisoformat(ts)
        for ts in (max_timestamp, change.marks[LAST_TIMESTAMP_KEY])
    ).isoformat()

    if is_out_of_order:
        moved_runs = runs.filter("moved")
        updated_rows = lookup_join(
            semi_join(change.read(), moved_runs, ["run_id"]).drop("loaded_at"),
            timestamps,
            ["run_id"],
        )
        change.delete(moved_runs, ["run_id"])
        change.append(updated_rows)
    return timestamps


def _sequence_runs(
    runs: DataFrame, last_timestamp: str
) -> tuple[DataFrame, tuple[bool, bool, str]]:
    """Number the runs and assign each a provisional timestamp in ``stamp``.

    The timestamp is final unless the run is late, meaning that it is new and precedes an already loaded run. Also
    returns whether the existing timestamps are out of order, whether any run is late, and the maximum timestamp.
    """
    runs_by_day = runs.withColumn("block", F.to_date("started_at"))
    windowed = add_window_measures(
        runs_by_day,
        [],
        ["started_at", "run_id"],
        stamped_before=sum_before(F.isnotnull("loaded_at").cast("int")),
        new_before=sum_before(F.isnull("loaded_at").cast("int")),
        latest_before=max_before("loaded_at"),
    )
    base_expr = f"greatest(started_at, TIMESTAMP_NTZ '{last_timestamp}')"
    timestamp_expr = f"coalesce(loaded_at, {base_expr} + (new_before + 1) * INTERVAL {RUN_SPACING} MICROSECOND) AS stamp"
    metrics_expr = """array(
        string(bool_or(loaded_at <= latest_before)),
        string(bool_or(loaded_at IS NOT NULL AND new_before > 0)),
        string(max(stamp)))"""
    sequenced_runs, (is_out_of_order, has_late_runs, max_timestamp) = (
        materialize_with_metric(windowed.selectExpr("*", timestamp_expr), metrics_expr)
    )
    return sequenced_runs, (
        is_out_of_order == "true",
        has_late_runs == "true",
        max_timestamp,
    )


def _interpolate_late_runs(sequenced_runs: DataFrame, min_timestamp: str) -> DataFrame:
    """Interpolate timestamps for late runs between those of the adjacent loaded runs, based on start time."""
    loaded_runs = sequenced_runs.filter("loaded_at IS NOT NULL").selectExpr(
        "stamped_before", "struct(started_at, loaded_at, new_before) AS above"
    )
    with_bounds = lookup_join(
        lookup_join(sequenced_runs, loaded_runs, ["stamped_before"]),
        loaded_runs.selectExpr(
            "stamped_before + 1 AS stamped_before", "above AS below"
        ),
        ["stamped_before"],
    ).selectExpr(
        "*",
        f"coalesce(below.loaded_at, TIMESTAMP_NTZ '{min_timestamp}') AS low",
        f"coalesce(below.started_at, TIMESTAMP_NTZ '{min_timestamp}') AS low_start",
        "new_before - coalesce(below.new_before, 0) + 1 AS place",
        "above.new_before - coalesce(below.new_before, 0) + 1 AS places",
        "timestampdiff(MICROSECOND, low, above.loaded_at) AS room",
        f"least({RUN_SPACING}, room DIV places) AS step",
        """try_divide(timestampdiff(MICROSECOND, low_start, greatest(started_at, low_start)),
                      timestampdiff(MICROSECOND, low_start, above.started_at)) AS share""",
    )
    interpolated_expr = "low + (place * step + floor((room - places * step) * coalesce(share, 0))) * INTERVAL 1 MICROSECOND"
    timestamp_expr = f"""CASE WHEN loaded_at IS NOT NULL OR above IS NULL THEN stamp
                     WHEN step > 0 THEN {interpolated_expr}
                     ELSE raise_error('No stamp is left between those of the neighbours of run ' || run_id) END"""
    return materialize(
        with_bounds.selectExpr("run_id", f"{timestamp_expr} AS loaded_at")
    )
