"""Merge loads that apply newer versions of a record, unlike the insert-only sync."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import trim_to_null
from ledgerloom.operators.documents import (
    nullify_valid_docs,
    get_lineage_columns,
    select_rejects,
)
from ledgerloom.operators.entities import INVOICES, Entity
from ledgerloom.operators.keyed import (
    RECENCY_ORDER,
    get_latest_per_key,
    lookup_join,
    split_by_bloom_filter,
)
from ledgerloom.operators.load_order import next_load_timestamp
from ledgerloom.operators.ordered import (
    lead_value,
    assign_range_blocks,
    lag_value,
    add_window_measures,
    sum_before,
)
from ledgerloom.schemas import MISSING_KEY, TIMESTAMP_NTZ, layout
from ledgerloom.sources.target import REJECTS, ROWS, Change, Target
from ledgerloom.workspace import cached, cached_with, materialize, run_concurrently

# Records the action that the latest merge took for each incoming id.
ACTIONS_TABLE = "actions"


def _reject_missing_ids(validated: DataFrame, id_column: Column) -> DataFrame:
    """Mark otherwise valid records as rejected where ``id_column`` is null."""
    return nullify_valid_docs(
        validated.withColumn(
            "reason", F.coalesce("reason", F.when(F.isnull(id_column), "no_id"))
        )
    )


def _stored_versions(change: Change, entity: Entity, incoming: DataFrame) -> DataFrame:
    """Return the row count (``copies``) and an arbitrary stored row for each ``incoming`` id in the target."""
    grouped = change.read(ROWS, layout(entity.layout, loaded_at=TIMESTAMP_NTZ)).groupBy(
        entity.key
    )
    existing = grouped.agg(
        F.expr("count(1) AS copies"),
        F.any_value(F.struct(*entity.layout.names)).alias("stored_row"),
    )
    return existing.join(
        incoming.select(entity.key).distinct(), entity.key, "left_semi"
    )


def _merge(
    change: Change,
    entity: Entity,
    validated: DataFrame,
    incoming: DataFrame,
    *actions: str,
) -> dict[str, int]:
    """Upsert the ``incoming`` rows by id, skipping those whose ``action`` is ``unchanged``.

    Only files containing a replaced row are rewritten. New rows reference their source in ``record_id``, and
    rejected records in ``validated`` are appended to the existing rejects.
    """
    incoming = incoming.select(*entity.layout.names, "record_id", "action")
    changed = incoming.filter("action != 'unchanged'").withColumn(
        "loaded_at", next_load_timestamp(change)
    )

    def replace_rows() -> int:
        change.delete(changed.filter("action != 'inserted'"), [entity.key])
        change.append(changed.drop("action"))
        return change.read().count()

    counts_expr = ", ".join(
        f"count_if(action = '{action}') AS {action}" for action in actions
    )
    with cached_with(incoming, f"struct({counts_expr})") as action_counts:
        total_count, rejected_count, _ = run_concurrently(
            incoming.sparkSession,
            replace_rows,
            lambda: change.append_unlisted(
                select_rejects(validated), get_lineage_columns(validated), REJECTS
            ),
            lambda: change.overwrite(
                incoming.select(entity.key, "action").distinct(), ACTIONS_TABLE
            ),
        )
    counts = {**action_counts.asDict(), "kept": total_count - sum(action_counts)}
    change.report(rejected=rejected_count, **counts)
    return counts


def upsert_latest(records: DataFrame, target: Target, entity: Entity) -> dict[str, int]:
    """Atomically upsert the latest version of each customer or product into ``target``.

    The latest version replaces all existing rows with its id, and its nulls overwrite existing values. Returns row
    counts for ``inserted``, ``updated``, ``unchanged`` (the id's only existing row is identical and is left as is)
    and ``kept`` (the id is not in the input). Malformed records and those without an id go to ``rejects``.
    """
    key, columns = entity.key, entity.layout.names
    validated = _reject_missing_ids(
        entity.check(records), F.nullif("record.id", F.lit(MISSING_KEY))
    )
    with cached(validated), target.begin() as change:
        versions = entity.flatten(validated).selectExpr(*columns, *RECENCY_ORDER)
        classified = lookup_join(
            get_latest_per_key(versions, [key]),
            _stored_versions(change, entity, versions),
            [key],
        ).selectExpr(
            "*",
            f"""CASE WHEN copies IS NULL THEN 'inserted'
                     WHEN copies = 1 AND stored_row <=> struct({', '.join(columns)}) THEN 'unchanged'
                     ELSE 'updated' END AS action""",
        )
        return _merge(
            change, entity, validated, classified, "inserted", "updated", "unchanged"
        )


def replace_invoices(records: DataFrame, target: Target) -> dict[str, int]:
    """Atomically replace all existing lines of each incoming invoice with those of its latest version.

    Returns line counts for ``inserted`` (new invoices), ``replaced`` (incoming lines of existing invoices) and
    ``kept`` (untouched lines). Malformed invoices and those without an id go to ``rejects``.
    """
    id_column = trim_to_null("record.id")
    with cached(
        _reject_missing_ids(INVOICES.check(records), id_column)
    ) as validated, target.begin() as change:
        versions = validated.filter("reason IS NULL").withColumn(
            "invoice_id", id_column
        )
        existing = _stored_versions(change, INVOICES, versions)
        # Both sides have one row per id and are already partitioned by it, so a plain join adds no shuffle.
        latest = get_latest_per_key(versions, ["invoice_id"]).join(
            existing, "invoice_id", "left"
        )
        classified = latest.selectExpr(
            "* EXCEPT (invoice_id, copies, stored_row)",
            "IF(copies IS NULL, 'inserted', 'replaced') AS action",
        )
        return _merge(
            change,
            INVOICES,
            validated,
            INVOICES.flatten(classified),
            "inserted",
            "replaced",
        )


def with_actions(target: Target, entity: Entity) -> DataFrame:
    """Return the rows of a merged ``target`` with the ``action`` that the latest merge took for each id."""
    snapshot = target.begin()
    actions = snapshot.read(ACTIONS_TABLE)
    candidates, passthrough = split_by_bloom_filter(
        snapshot.read(), actions, [entity.key]
    )
    annotated = lookup_join(candidates, actions, [entity.key]).unionByName(
        passthrough, allowMissingColumns=True
    )
    return annotated.fillna("kept", ["action"])


def version_history(records: DataFrame, entity: Entity) -> DataFrame:
    """Build an SCD Type 2 history of customers or products with ``version``, ``valid_from`` and exclusive ``valid_to``.

    A new version starts whenever a record differs from the previous one in ``fetched_at`` order; ties go to the record
    ingested last. Frequently fetched ids are range-partitioned by time to avoid skew.
    """
    key, columns = entity.key, entity.layout.names
    rows_with_ids = entity.flatten(records).filter(F.col(key) != MISSING_KEY)
    snapshots = rows_with_ids.selectExpr(
        key, *RECENCY_ORDER, f"struct({', '.join(columns)}) AS state"
    )
    timeline = assign_range_blocks(
        get_latest_per_key(snapshots, [key, "fetched_at"], ["record_id"]),
        key,
        "fetched_at",
    )
    with_previous = add_window_measures(
        timeline,
        [key],
        ["fetched_at"],
        before=lag_value(F.struct("fetched_at", "state")),
    )
    changes = materialize(
        with_previous.filter("NOT state <=> before.state").drop("before", "record_id")
    )
    versions = add_window_measures(
        changes,
        [key],
        ["fetched_at"],
        earlier=sum_before(F.lit(1)),
        valid_to=lead_value("fetched_at"),
    )
    return versions.selectExpr(
        "state.*",
        "CAST(earlier + 1 AS INT) AS version",
        "fetched_at AS valid_from",
        "valid_to",
    )
