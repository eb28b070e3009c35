"""Derive current invoice lines by deduplicating reruns in the append-only staging table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_label, parse_date
from ledgerloom.functions.text import content_fingerprint, fingerprint
from ledgerloom.operators.cleaning import parse_dates
from ledgerloom.operators.keyed import (
    semi_join,
    anti_join,
    bloom_anti_join,
    lookup_join,
    split_by_bloom_filter,
)
from ledgerloom.sources.target import Target
from ledgerloom.workspace import materialize

# State for the monthly lines: the table of per-load fingerprints and the metadata key that identifies the source.
LOADS_TABLE = "loads"
SOURCE_KEY = "source"


def filter_latest_load(df: DataFrame, staged: DataFrame) -> DataFrame:
    """Filter ``df``, which is derived from ``staged``, to each invoice's latest load in ``staged``.

    Only invoices with multiple loads are joined back. There are few of them, so the join can often avoid a shuffle.
    """
    loads = staged.groupBy("invoice_id").agg(
        F.expr("max(loaded_at) AS _last"), F.expr("min(loaded_at) AS _first")
    )
    reloaded = loads.filter("_first < _last").drop("_first")
    return (
        lookup_join(df, reloaded, ["invoice_id"])
        .filter("_last IS NULL OR loaded_at = _last")
        .drop("_last")
    )


def get_distinct_lines(staged: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate ``staged`` and select ``invoice_id``, ``loaded_at`` and ``columns``.

    Request ``day`` to get the parsed ``invoice_date``. Rows are compared on all columns, but unselected columns are
    shuffled only as a 128-bit fingerprint.
    """
    output_columns = [
        "invoice_id",
        "loaded_at",
        *(name for name in columns if name not in ("invoice_id", "loaded_at")),
    ]
    hash_high, hash_low = fingerprint(
        *(name for name in staged.columns if name not in output_columns)
    )
    projection = [
        parse_date("invoice_date").alias(name) if name == "day" else name
        for name in output_columns
    ]
    return (
        staged.select(*projection, hash_high.alias("_high"), hash_low.alias("_low"))
        .distinct()
        .select(*output_columns)
    )


def current_lines(staged: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from :func:`get_distinct_lines` for each invoice's latest load."""
    return filter_latest_load(get_distinct_lines(staged, *columns), staged).select(
        *columns
    )


def dedupe_lines(staged: DataFrame, target: Target) -> None:
    """Write the current lines with all columns, and ``copies``, the equal rows that each one stands for."""
    current_lines = filter_latest_load(
        staged.groupBy(*staged.columns).agg(F.expr("count(1) AS copies")), staged
    )
    with target.begin() as change:
        change.report(
            rows_before=staged.count(), rows_after=change.overwrite(current_lines)
        )


def regroup_fragments(staged: DataFrame) -> DataFrame:
    """Find invoices that were split because each line was assigned its own surrogate id.

    A fragment is a single-row invoice with an invoice number. Two or more with the same number, dates and customer
    are grouped under their minimum id. ``is_current`` flags the fragments from the merged invoice's latest load.
    """
    header_columns = ["invoice_number", "invoice_date", "created_date", "customer_id"]
    invoices = staged.groupBy("invoice_id").agg(
        F.expr("count(1) AS size"),
        F.any_value(F.struct(*header_columns, "loaded_at")).alias("row"),
    )
    fragments = materialize(
        invoices.filter("size = 1 AND row.invoice_number IS NOT NULL").select(
            "invoice_id", "row.*"
        )
    )
    groups = fragments.groupBy(*header_columns).agg(
        F.expr("min(invoice_id) AS merged_id"),
        F.expr("count(1) AS fragments"),
        F.expr("max(loaded_at) AS last_load"),
    )
    return lookup_join(
        fragments, groups.filter("fragments > 1"), header_columns, "inner"
    ).selectExpr(
        "invoice_id",
        "invoice_number",
        "merged_id",
        "fragments",
        "loaded_at = last_load AS is_current",
    )


def _find_duplicated_invoices(staged: DataFrame) -> DataFrame:
    """Return the ``invoice_id`` of every invoice with multiple loads or duplicate row hashes."""
    hash_counts = staged.groupBy(
        "invoice_id", "loaded_at", F.xxhash64(*staged.columns)
    ).count()
    has_duplicates = F.expr(
        "min(loaded_at) < max(loaded_at) OR max(count) > 1 AS repeated"
    )
    return (
        hash_counts.groupBy("invoice_id")
        .agg(has_duplicates)
        .filter("repeated")
        .select("invoice_id")
    )


def _build_typed_lines(staged: DataFrame) -> DataFrame:
    """The current lines with their days and month. Only the lines of repeated invoices are shuffled to find them."""
    date_columns = {"invoice_day": "invoice_date", "created_day": "created_date"}
    candidates, passthrough = split_by_bloom_filter(
        staged, materialize(_find_duplicated_invoices(staged)), ["invoice_id"]
    )
    current_lines = passthrough.unionByName(
        filter_latest_load(candidates, candidates).distinct()
    )
    return parse_dates(current_lines, date_columns).withColumn(
        "month", month_label("invoice_day")
    )


def refresh_monthly_lines(
    staged: DataFrame, target: Target, source: str | None = None
) -> list[str] | None:
    """Bring a table of current lines, with real dates and divided by month, up to date with ``staged``.

    The target remembers which invoices each load held. The invoices of loads that are new or have changed since,
    however old their ``loaded_at``, are derived afresh, and only the months in which they ever had a line are written
    again. Returns those months, or None after a first, full build. An invoice must not leave ``staged`` altogether.
    ``source`` is saved as a mark, by which readers can tell that the table is up to date.
    """
    loads = materialize(
        staged.groupBy("loaded_at").agg(
            content_fingerprint("invoice_id").alias("content")
        )
    )
    with target.begin() as change:
        change.marks[SOURCE_KEY] = source
        if not change.has(LOADS_TABLE):
            change.overwrite(_build_typed_lines(staged), partition_by=["month"])
            change.overwrite(loads, LOADS_TABLE)
            return None
        increment = semi_join(
            staged,
            anti_join(loads, change.read(LOADS_TABLE), loads.columns),
            ["loaded_at"],
        )
        changed_ids = materialize(increment.select("invoice_id").distinct())
        affected = materialize(
            semi_join(
                split_by_bloom_filter(staged, changed_ids, ["invoice_id"])[0],
                changed_ids,
                ["invoice_id"],
            )
        )
        staged_months = affected.select(
            month_label(parse_date("invoice_date")).alias("month")
        )
        # Safe to collect: there is at most one row per calendar month, regardless of the size of the increment.
        month_rows = (
            staged_months.union(
                semi_join(change.read(), changed_ids, ["invoice_id"]).select("month")
            )
            .distinct()
            .collect()
        )
        months = sorted(row.month for row in month_rows)
        if months:
            unaffected = bloom_anti_join(
                change.read().filter(F.col("month").isin(months)),
                changed_ids,
                ["invoice_id"],
            )
            change.replace_partitions(
                unaffected.unionByName(_build_typed_lines(affected)), "month", months
            )
            change.overwrite(loads, LOADS_TABLE)
    return months
