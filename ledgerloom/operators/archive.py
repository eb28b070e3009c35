"""Archive raw records to tables without flattening them."""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import variants
from ledgerloom.functions.dates import month_label
from ledgerloom.operators import cleaning, paging
from ledgerloom.operators.documents import decode
from ledgerloom.operators.entities import ENTITIES, INVOICES, Entity, union_entities
from ledgerloom.sources.target import Target
from ledgerloom.workspace import cached

UNREADABLE_TABLE = "unreadable_responses"

_CREATION_SCHEMA = "struct<id: string, created_at: variant, date: string, metadata: struct<created: string>>"


def archive_records(response_log: DataFrame, target: Target) -> None:
    """Write all records from successful responses, partitioned by entity, with their JSON type, ID and lineage.

    HTTP 200 bodies that are not JSON objects are written to the ``unreadable_responses`` table.
    """
    pages_df = paging.with_results(
        paging.successful_responses(response_log)
    ).withColumn("body", F.expr("IF(readable, NULL, body)"))
    records = paging.explode_results(pages_df).select(
        *paging.ATTEMPT_KEYS,
        "pos",
        F.when(variants.is_object("doc"), "object")
        .otherwise(variants.json_type("doc"))
        .alias("kind"),
        variants.get_path("doc", "$.id", "string").alias("raw_id"),
        F.to_json("doc").alias("doc"),
    )
    with cached(pages_df), target.begin() as txn:
        unreadable_count = txn.overwrite(
            pages_df.filter("NOT readable").select(*paging.ATTEMPT_KEYS, "body"),
            UNREADABLE_TABLE,
        )
        written_count = txn.overwrite(records, partition_by=["entity"], regroup=False)
        txn.report(records=written_count, unreadable_responses=unreadable_count)


def with_created_day(records: DataFrame, entity: Entity) -> DataFrame:
    """Add ``raw_id`` and ``created_day``, which is null if the record has no valid creation date.

    Invoices use ``created_at``, falling back to ``date`` if it is falsy. Other entities use ``metadata.created``.
    """
    parsed_df = decode(records, "doc", _CREATION_SCHEMA).selectExpr(
        "*",
        "record.id AS raw_id",
        "record.created_at",
        "record.date",
        "record.metadata.created",
    )
    if entity.name == INVOICES.name:
        parsed_df = cleaning.add_fallback_fields(
            parsed_df, {"created": ("created_at", "date")}
        )
    return cleaning.parse_dates(parsed_df, {"created_day": "created"}).select(
        *records.columns, "raw_id", "created_day"
    )


def backfill(
    records_by_entity: Mapping[str, DataFrame],
    target: Target,
    start_date: datetime.date,
) -> None:
    """Write the raw records created on or after ``start_date``, partitioned by entity and creation month.

    ``records_by_entity`` is keyed by entity name. The report includes the number of records with no valid creation date.
    """
    entities = [entity for entity in ENTITIES if entity.name in records_by_entity]
    dated_df = union_entities(
        entities,
        lambda entity: with_created_day(records_by_entity[entity.name], entity),
    )
    with cached(dated_df), target.begin() as txn:
        filtered_df = cleaning.filter_created_since(
            dated_df, "created_day", start_date
        ).withColumn("month", month_label("created_day"))
        written_count = txn.overwrite(filtered_df, partition_by=["entity", "month"])
        txn.report(
            records_kept=written_count,
            records_undated=dated_df.filter("created_day IS NULL").count(),
        )
