"""Insert-only loads of flattened rows into staging, with dry-run previews."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.functions.text import content_fingerprint
from ledgerloom.operators import cleaning
from ledgerloom.operators.customers import clean_customers
from ledgerloom.operators.documents import get_lineage_columns
from ledgerloom.operators.entities import (
    CUSTOMERS,
    INVOICES,
    PRODUCTS,
    UNSEEN_INVOICE_LINES,
    Entity,
)
from ledgerloom.operators.keyed import (
    semi_join,
    anti_join,
    lookup_join,
    find_existing_keys,
)
from ledgerloom.operators.load_order import next_load_timestamp
from ledgerloom.operators.products import clean_products
from ledgerloom.sources.target import REJECTS, ROWS, Target
from ledgerloom.workspace import cached, cached_with

RUNS_TABLE = "runs"


class LoadCounts(NamedTuple):
    """Extracted and inserted row counts for a load."""

    rows_extracted: int
    rows_inserted: int


def scan_keys(existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct existing keys as strings, with nulls as ``'None'``. Only the key columns are read."""
    return cleaning.string_keys(existing.select(*keys), keys).distinct()


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch``, unchanged, whose key is not in ``existing``.

    Keys are compared as exact strings. Duplicates within the batch are preserved.
    """
    join_keys = {f"_key_{key}": F.col(key) for key in keys}
    keyed_batch = cleaning.string_keys(batch.withColumns(join_keys), list(join_keys))
    return lookup_join(
        keyed_batch,
        scan_keys(existing, keys).toDF(*join_keys),
        list(join_keys),
        "left_anti",
    ).drop(*join_keys)


def scan_matching_keys(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys from :func:`scan_keys` that are also in ``batch``.

    The existing keys are not shuffled if the batch is small.
    """
    return find_existing_keys(
        *(cleaning.string_keys(df.select(*keys), keys) for df in (batch, existing)),
        keys,
    )


def filter_new_rows_incremental(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply :func:`filter_new_rows`, optimized for a batch that is usually small and cheap to read twice."""
    return filter_new_rows(batch, scan_matching_keys(batch, existing, keys), keys)


def append_table(df: DataFrame, target: Target, schema: StructType) -> int:
    """Conform ``df`` to the columns of ``schema``, append it atomically and return the row count."""
    with target.begin() as change:
        return change.append(
            cleaning.conform_columns(df, schema).withColumn(
                "loaded_at", next_load_timestamp(change)
            )
        )


def _load(df: DataFrame, target: Target, entity: Entity) -> LoadCounts:
    with cached(
        cleaning.conform_columns(df, entity.layout)
    ) as batch, target.begin() as change:
        extracted_count = batch.count()
        existing = change.read(ROWS, entity.layout)
        new_rows = (
            filter_new_rows_incremental(batch, existing, entity.load_keys)
            if entity.load_keys
            else batch
        )
        counts = LoadCounts(
            extracted_count,
            change.append(
                new_rows.withColumn("loaded_at", next_load_timestamp(change))
            ),
        )
        change.report(**counts._asdict())
    return counts


def load_products(df: DataFrame, target: Target) -> LoadCounts:
    """Clean flattened product rows and append those with a new id. Nothing is updated or deleted."""
    return _load(clean_products(df), target, PRODUCTS)


def load_customers(df: DataFrame, target: Target) -> LoadCounts:
    """Clean flattened customer rows and append those with a new id. Nothing is updated or deleted."""
    return _load(clean_customers(df), target, CUSTOMERS)


def load_invoices(
    lines: DataFrame,
    target: Target,
    lineage_columns: Sequence[str],
    skip_existing: bool = False,
) -> LoadCounts:
    """Append invoice lines, replacing blank ids with surrogate ids and leaving other ids untrimmed.

    Surrogate ids are derived from ``lineage_columns``, which must uniquely identify each line, even among duplicates.
    A rerun appends everything again unless ``skip_existing`` is set, which skips existing (invoice id, item id) pairs.
    """
    lines_with_ids = cleaning.fill_surrogate_ids(
        lines, "invoice_id", lineage_columns, trim=False
    )
    return _load(
        lines_with_ids, target, UNSEEN_INVOICE_LINES if skip_existing else INVOICES
    )


def preview_load_counts(
    records: DataFrame, existing: DataFrame, entity: Entity
) -> DataFrame:
    """Compute each run's load counts against ``existing``, independently of other runs and without writing.

    Lines of an invoice without an id count as inserts but not as new keys, because their ids are surrogates.
    """
    flattened = entity.flatten(records)
    source_key = "source_id" if "source_id" in flattened.columns else entity.key
    key_counts = flattened.groupBy(
        "run_id", F.col(source_key).alias(entity.key)
    ).count()
    existing_keys = scan_keys(existing, [entity.key]).withColumn("known", F.lit(True))
    row_counts = lookup_join(key_counts, existing_keys, [entity.key]).selectExpr(
        "run_id",
        "count AS rows_extracted",
        (
            "IF(known, 0, count) AS rows_to_insert"
            if entity.load_keys
            else "count AS rows_to_insert"
        ),
        f"IF(known IS NULL AND {entity.key} IS NOT NULL, 1, 0) AS new_keys",
    )
    record_counts = records.selectExpr("run_id", "1 AS records")
    return _sum_by_run(record_counts, row_counts)


def _sum_by_run(*dfs: DataFrame) -> DataFrame:
    """Sum every column of ``dfs`` by ``run_id``, defaulting to 0 where a DataFrame has no rows for a run."""
    combined = dfs[0]
    for df in dfs[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    totals = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in combined.columns
        if name != "run_id"
    ]
    return combined.groupBy("run_id").agg(*totals)


def append_runs(
    records: DataFrame, target: Target, entity: Entity, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Append each run atomically, without checking for existing keys, and return each run's outcome.

    A row is rejected if a string exceeds its column's limit in ``max_lengths``. A rejected row rolls back its entire
    run and is written to the ``rejects`` table with its lineage. All runs are validated before any is written, so
    they share one commit without affecting each other. A run is reprocessed if it was rolled back or its records
    have changed, and the new result replaces the previous one.
    """
    reject_reason = F.coalesce(
        *[
            F.when(F.length(name) > limit, f"{name}_too_long")
            for name, limit in max_lengths.items()
        ]
    )
    runs = records.groupBy("run_id").agg(
        content_fingerprint(*get_lineage_columns(records), "doc").alias("content")
    )
    with target.begin() as change:
        previous_runs = change.read(
            RUNS_TABLE, schemas.layout(runs.schema, rows_refused=schemas.LONG)
        )
        pending = anti_join(
            runs, previous_runs.filter("rows_refused = 0"), runs.columns
        )
        validated = entity.flatten(semi_join(records, pending, ["run_id"])).withColumn(
            "reason", reject_reason
        )
        with cached_with(pending, "count(1)") as pending_count, cached(validated):
            if pending_count:
                change.delete(pending, ["run_id"])
                change.delete(pending, ["run_id"], REJECTS)
            row_counts = validated.selectExpr(
                "run_id",
                "1 AS rows_offered",
                "IF(reason IS NULL, 0, 1) AS rows_refused",
            )
            change.upsert(
                pending.join(
                    _sum_by_run(pending.select("run_id"), row_counts), "run_id"
                ),
                ["run_id"],
                RUNS_TABLE,
            )
            rejected = validated.filter("reason IS NOT NULL")
            change.append(
                rejected.select(
                    *get_lineage_columns(validated), "reason", entity.key, *max_lengths
                ),
                REJECTS,
            )
            change.append(
                anti_join(validated, rejected, ["run_id"]).selectExpr(
                    *entity.layout.names, "run_id"
                )
            )
    stored_counts = target.read().selectExpr("run_id", "1 AS rows_stored")
    return _sum_by_run(
        target.read(RUNS_TABLE).drop("content"), stored_counts
    ).selectExpr(
        "*",
        """CASE WHEN rows_offered = 0 THEN 'empty'
                WHEN rows_refused > 0 THEN 'rolled_back'
                ELSE 'committed' END AS outcome""",
    )
