"""Reprocess quarantined records: mark those superseded by a newer record and repair the rest where possible."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import trim_to_null
from ledgerloom.operators.documents import get_lineage_columns
from ledgerloom.operators.entities import ENTITIES, INVOICES, Entity, union_entities
from ledgerloom.operators.keyed import anti_join, lookup_join
from ledgerloom.schemas import LONG, TEXT, layout
from ledgerloom.sources.target import Target
from ledgerloom.workspace import materialize, run_concurrently

_REJECT_KEY_SCHEMA = layout(entity=TEXT, record_id=LONG)


def recovered_table(entity: Entity) -> str:
    """Return the name of the table that stores the entity's recovered rows, with staging and lineage columns."""
    return f"recovered_{entity.name}"


def _entity_id(entity: Entity) -> Column:
    return (
        trim_to_null("record.id")
        if entity.name == INVOICES.name
        else F.col("record.id")
    ).alias("entity_id")


def classify_rejects(
    rejects: DataFrame, records: DataFrame, entity: Entity
) -> DataFrame:
    """Add ``entity_id`` and ``outcome`` to the ``rejects`` of one entity's ``records``.

    The outcome is ``unrepairable`` if the reject is not a JSON object, ``superseded`` if a newer valid record has the
    same id, and ``repaired`` otherwise.
    """
    valid_records = entity.check(records).filter("reason IS NULL")
    latest_valid = valid_records.groupBy(_entity_id(entity)).agg(
        F.expr("max(struct(fetched_at, record_id)) AS newest")
    )
    parsed = entity.check(rejects.select("record_id", "doc")).select(
        "record_id", _entity_id(entity), F.isnull("record")
    )
    timestamped = parsed.toDF("record_id", "entity_id", "unreadable").join(
        records.select("record_id", "fetched_at"), "record_id", "left"
    )
    outcomes = lookup_join(
        timestamped, latest_valid.filter("entity_id IS NOT NULL"), ["entity_id"]
    ).selectExpr(
        "record_id",
        "entity_id",
        """CASE WHEN unreadable THEN 'unrepairable'
                WHEN newest > struct(fetched_at, record_id) THEN 'superseded'
                ELSE 'repaired' END AS outcome""",
    )
    return rejects.join(outcomes, "record_id")


def replay(
    quarantine: DataFrame, records: Mapping[str, DataFrame], target: Target
) -> None:
    """Classify the rejects not yet in ``target`` and write the rows recovered by repairing them.

    ``records`` maps each entity name to its records. The main table stores every reject with its outcome and original
    ``doc``. All tables are committed atomically, so replaying is idempotent.
    """
    with target.begin() as change:
        pending = anti_join(
            quarantine, change.read(schema=_REJECT_KEY_SCHEMA), _REJECT_KEY_SCHEMA.names
        )

        def filter_by_entity(rejects: DataFrame, entity: Entity) -> DataFrame:
            return rejects.filter(F.col("entity") == entity.name).drop("entity")

        def append_recovered_rows(entity: Entity) -> int:
            repaired = filter_by_entity(classified, entity).filter(
                "outcome = 'repaired'"
            )
            return change.append(
                entity.recover(repaired.select(*get_lineage_columns(repaired), "doc")),
                recovered_table(entity),
            )

        classified = materialize(
            union_entities(
                ENTITIES,
                lambda e: classify_rejects(
                    filter_by_entity(pending, e), records[e.name], e
                ),
            )
        )
        recovered_counts = run_concurrently(
            target.spark,
            *[partial(append_recovered_rows, entity) for entity in ENTITIES],
        )
        change.report(
            rejects_judged=change.append(classified),
            rows_recovered=sum(recovered_counts),
        )


def read_replay_results(target: Target) -> DataFrame:
    """Return every reject in ``target`` with its outcome and its row count in the recovered tables."""
    snapshot = target.begin()
    recovered_counts = union_entities(
        ENTITIES,
        lambda entity: snapshot.read(recovered_table(entity))
        .groupBy("record_id")
        .count(),
    )
    return lookup_join(
        snapshot.read(), recovered_counts, _REJECT_KEY_SCHEMA.names
    ).selectExpr(
        *_REJECT_KEY_SCHEMA.names,
        "reason",
        "entity_id",
        "outcome",
        "coalesce(count, 0) AS rows_recovered",
    )
