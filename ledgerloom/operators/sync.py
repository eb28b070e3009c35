"""Incremental, restartable sync from the fetch log to staging.

Each entity has its own target with four tables that are committed atomically: ``rows``, ``rejects``, ``pages``, which
lists every loaded page, and ``runs``, which checkpoints each run's load progress and records why pagination stopped.
A sync loads only pages past the checkpoint, so it can be interrupted and restarted at any point, and late-arriving
pages are picked up by a later sync.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, fields
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import paging
from ledgerloom.operators.documents import nullify_valid_docs, select_rejects
from ledgerloom.operators.entities import ENTITIES, INVOICES, Entity
from ledgerloom.operators.keyed import anti_join, lookup_join, split_by_bloom_filter
from ledgerloom.operators.lines import filter_latest_load
from ledgerloom.operators.load_order import next_load_timestamp, assign_run_timestamps
from ledgerloom.operators.loads import LoadCounts, scan_matching_keys
from ledgerloom.schemas import REJECT_DETAILS, INT, LONG, TEXT, TIMESTAMP_NTZ, layout
from ledgerloom.sources.fetch_log import fetched_since
from ledgerloom.sources.frames import create_empty_df, create_small_df
from ledgerloom.sources.target import REJECTS, Change, Target
from ledgerloom.workspace import cached_with, materialize_with_metric, run_concurrently

RUNS = "runs"
PAGES = "pages"
# Key in ``Change.marks`` for the number of committed syncs.
SYNCS = "syncs"

RUN_SCHEMA = layout(
    run_id=TEXT,
    started_at=TIMESTAMP_NTZ,
    loaded_at=TIMESTAMP_NTZ,
    log_fingerprint=LONG,
    pages_loaded=LONG,
    stop_page=INT,
    stop_reason=TEXT,
    stop_status=INT,
)
PAGE_SCHEMA = layout(run_id=TEXT, page=INT, sync=INT, attempt=INT)
LINEAGE_SCHEMA = layout(run_id=TEXT, page=INT, pos=INT)

_PAGE_COUNTS = """array(
    count_if(has_news AND page = stop_page),
    count_if(has_news AND page = stop_page AND stop_reason != 'end'),
    count_if(due),
    sum(IF(due, records, 0)))"""

logger = logging.getLogger(__name__)

LoadTimestamper = Callable[[DataFrame], DataFrame]


@dataclass
class SyncReport:
    """Metrics for one sync of one entity. Runs whose attempts are unchanged since the last sync are not counted.

    ``target_rows`` is the target's actual row count, or None if the target cannot be read.
    """

    entity: str
    runs: int = 0
    truncated_runs: int = 0
    pages: int = 0
    records: int = 0
    rejected: int = 0
    rows_extracted: int = 0
    rows_skipped: int = 0
    rows_inserted: int = 0
    target_rows: int | None = 0
    outcome: str = "ok"
    error: str | None = None


REPORT_SCHEMA = layout(
    **{field.name: LONG if field.default == 0 else TEXT for field in fields(SyncReport)}
)


def sync_entity(
    log: DataFrame,
    entity: Entity,
    target: Target,
    max_retries: int = paging.MAX_RETRIES,
) -> SyncReport:
    """Atomically load the accepted pages of ``entity`` that are not yet in ``target``. Raises if the load fails."""
    report = SyncReport(entity.name)
    with target.begin() as change:
        stage_entity(log, entity, change, report, max_retries)
    return report


def sync_entities(
    log: DataFrame,
    targets: Mapping[str, Target] | Callable[[Entity], Target],
    entities: Sequence[Entity] = ENTITIES,
    max_retries: int = paging.MAX_RETRIES,
) -> DataFrame:
    """Sync several entities concurrently and return one report row per entity.

    ``targets`` is either a mapping from entity name to target or a function that opens an entity's target. If opening
    or loading raises, that entity inserts nothing and is reported as ``failed`` with its error; the others continue.
    """

    def try_sync(entity: Entity) -> dict:
        open_target = (
            partial(targets, entity)
            if callable(targets)
            else lambda: targets[entity.name]
        )
        try:
            return asdict(sync_entity(log, entity, open_target(), max_retries))
        except Exception as error:
            logger.exception("The sync of %s failed", entity.name)
            return asdict(
                _build_failure_report(log, entity, open_target, error, max_retries)
            )

    spark = log.sparkSession
    return create_small_df(
        spark,
        run_concurrently(spark, *[partial(try_sync, entity) for entity in entities]),
        REPORT_SCHEMA,
    )


def loaded_runs(target: Target) -> DataFrame:
    """Return the checkpointed page count and the actual row count for each run in ``target``."""
    row_counts = target.read().groupBy("run_id").agg(F.expr("count(1) AS rows_loaded"))
    return lookup_join(
        target.read(RUNS).select("run_id", "pages_loaded"), row_counts, ["run_id"]
    ).fillna(0, ["rows_loaded"])


def loaded_pages(target: Target, entity: Entity) -> DataFrame:
    """Return each loaded page with its ``sync`` number, ``attempt`` and row count in ``target``.

    For invoices, ``current_lines`` counts the lines whose invoice has not been reloaded by a later run.
    """
    page_keys = ["run_id", "page"]
    synced_rows = target.read().filter("run_id IS NOT NULL")
    pages = lookup_join(
        target.read(PAGES),
        synced_rows.groupBy(*page_keys).agg(F.expr("count(1) AS rows_loaded")),
        page_keys,
    )
    if entity.name != INVOICES.name:
        return pages.fillna(0).withColumn("current_lines", F.lit(None).cast(LONG))
    current_counts = (
        filter_latest_load(synced_rows, synced_rows)
        .groupBy(*page_keys)
        .agg(F.expr("count(1) AS current_lines"))
    )
    return lookup_join(pages, current_counts, page_keys).fillna(0)


def stage_entity(
    log: DataFrame,
    entity: Entity,
    change: Change,
    report: SyncReport,
    max_retries: int = paging.MAX_RETRIES,
) -> None:
    """Write one entity's sync to ``change`` without committing, and update ``report`` in place."""
    change.declare(
        layout(entity.layout, entity.details, LINEAGE_SCHEMA, loaded_at=TIMESTAMP_NTZ)
    )
    change.declare(layout(LINEAGE_SCHEMA, REJECT_DETAILS), REJECTS)
    change.declare(RUN_SCHEMA, RUNS)
    change.declare(PAGE_SCHEMA, PAGES)
    change.marks[SYNCS] = change.marks.get(SYNCS, 0) + 1
    if increment := _find_changed_runs(log, entity, change.read(RUNS)):
        recent_log, changed_runs = increment
        pages, add_loaded_at = run_concurrently(
            log.sparkSession,
            lambda: _flag_pending_pages(recent_log, changed_runs, report, max_retries),
            lambda: _make_load_timestamper(changed_runs, entity, change),
        )
        run_states = pages.filter("has_news AND page = stop_page").selectExpr(
            "*", "greatest(pages_before, page - 1) AS pages_loaded"
        )
        pending_pages = pages.filter("due").withColumn(
            "sync", F.lit(change.marks[SYNCS])
        )
        run_concurrently(
            log.sparkSession,
            lambda: _stage_records(
                _extract_pending_records(recent_log, pages),
                changed_runs,
                add_loaded_at,
                entity,
                change,
                report,
            ),
            lambda: change.upsert(
                add_loaded_at(run_states).select(RUN_SCHEMA.names), ["run_id"], RUNS
            ),
            lambda: change.append(pending_pages.select(PAGE_SCHEMA.names), PAGES),
        )
    report.target_rows = change.read().count()
    change.report(**asdict(report))


def _find_changed_runs(
    log: DataFrame, entity: Entity, known_runs: DataFrame
) -> tuple[DataFrame, DataFrame] | None:
    """Return the log rows to parse and the runs whose attempts differ from ``known_runs``, or None if none differ.

    Response bodies are not read.
    """
    log = log.filter(F.col("entity") == entity.name)
    attempts = log.select("run_id", "page", "attempt", "fetched_at").distinct()
    logged_runs = attempts.groupBy("run_id").agg(
        F.expr("min(fetched_at) AS first_logged"),
        F.expr("bit_xor(xxhash64(page, attempt)) AS logged"),
    )
    run_diff = (
        lookup_join(logged_runs, known_runs, ["run_id"])
        .filter("NOT logged <=> log_fingerprint")
        .selectExpr(
            "run_id",
            "least(first_logged, started_at) AS started_at",
            "first_logged < started_at AND pages_loaded > 0 AS moved",
            "logged AS log_fingerprint",
            "coalesce(pages_loaded, 0) AS pages_before",
            "IF(pages_loaded > 0, loaded_at, NULL) AS stamped_at",
        )
    )
    changed_runs, min_start = materialize_with_metric(
        run_diff, "string(min(started_at))"
    )
    return (
        (
            split_by_bloom_filter(
                fetched_since(log, min_start), changed_runs, ["run_id"]
            )[0],
            changed_runs,
        )
        if min_start
        else None
    )


def _flag_pending_pages(
    recent_log: DataFrame, changed_runs: DataFrame, report: SyncReport, max_retries: int
) -> DataFrame:
    """Return all pages in ``recent_log``, flagging as ``due`` the accepted pages past each changed run's checkpoint."""
    pages = lookup_join(
        paging.apply_paging_rule(paging.read_attempts(recent_log), max_retries),
        changed_runs,
        ["run_id"],
    ).selectExpr(
        "*",
        "pages_before IS NOT NULL AS has_news",
        "has_news AND kept AND page > pages_before AS due",
    )
    pages, (report.runs, report.truncated_runs, report.pages, report.records) = (
        materialize_with_metric(pages, _PAGE_COUNTS)
    )
    return pages


def _extract_pending_records(recent_log: DataFrame, pages: DataFrame) -> DataFrame:
    bodies = paging.get_response_bodies(recent_log, pages, "due").drop(
        "attempt", "entity"
    )
    return paging.explode_results(paging.with_results(bodies))


def _make_load_timestamper(
    changed_runs: DataFrame, entity: Entity, change: Change
) -> LoadTimestamper:
    """Return a function that adds ``loaded_at`` by ``run_id``.

    Only invoices can be loaded by multiple runs, so only they need timestamps that preserve run order.
    """
    if entity.name != INVOICES.name:
        loaded_at = next_load_timestamp(change)
        return lambda df: df.withColumn("loaded_at", loaded_at)
    unchanged_runs = anti_join(
        change.read(RUNS).filter("pages_loaded > 0"), changed_runs, ["run_id"]
    )
    runs = unchanged_runs.selectExpr(
        "run_id", "started_at", "loaded_at", "false AS moved"
    )
    run_timestamps = assign_run_timestamps(
        runs.union(changed_runs.select("run_id", "started_at", "stamped_at", "moved")),
        change,
    )
    return lambda df: lookup_join(df, run_timestamps, ["run_id"])


def _stage_records(
    records: DataFrame,
    changed_runs: DataFrame,
    add_loaded_at: LoadTimestamper,
    entity: Entity,
    change: Change,
    report: SyncReport,
) -> None:
    validated = nullify_valid_docs(entity.check(records))
    with cached_with(validated, "count(reason)") as report.rejected:
        (extracted, inserted), _ = run_concurrently(
            records.sparkSession,
            lambda: _append_rows(
                entity.flatten(validated),
                changed_runs,
                add_loaded_at,
                entity.load_keys,
                change,
            ),
            lambda: report.rejected
            and change.append(select_rejects(validated), REJECTS),
        )
    report.rows_extracted, report.rows_skipped, report.rows_inserted = (
        extracted,
        extracted - inserted,
        inserted,
    )


def _append_rows(
    df: DataFrame,
    changed_runs: DataFrame,
    add_loaded_at: LoadTimestamper,
    keys: Sequence[str],
    change: Change,
) -> LoadCounts:
    """Append rows as if the runs were loaded sequentially, ordered by ``started_at`` and ``run_id``.

    For each key not yet in the target, insert all its rows from the earliest run that contains it. This takes one
    aggregation and three joins, regardless of the number of runs.
    """
    if not keys:
        inserted = change.append(add_loaded_at(df))
        return LoadCounts(inserted, inserted)
    grouped_by_key = lookup_join(
        df.select(*keys, "run_id"),
        changed_runs.select("run_id", "started_at"),
        ["run_id"],
    ).groupBy(*keys)
    first_runs = grouped_by_key.agg(
        F.expr("min(struct(started_at, run_id)).run_id AS run_id"),
        F.expr("count(1) AS offered"),
    )
    flagged_keys = lookup_join(
        first_runs,
        scan_matching_keys(df, change.read(), keys).withColumn("known", F.lit(True)),
        keys,
    )
    with cached_with(
        flagged_keys, "array(coalesce(sum(offered), 0), count_if(known IS NULL))"
    ) as (extracted, new_key_count):
        new_rows = lookup_join(
            df, flagged_keys.filter("known IS NULL"), [*keys, "run_id"], "left_semi"
        )
        return LoadCounts(
            extracted, change.append(add_loaded_at(new_rows)) if new_key_count else 0
        )


def _build_failure_report(
    log: DataFrame,
    entity: Entity,
    open_target: Callable[[], Target],
    error: Exception,
    max_retries: int,
) -> SyncReport:
    """Build the report for a failed sync, with best-effort counts of the target's rows and the pending input."""
    report = SyncReport(
        entity.name,
        target_rows=None,
        outcome="failed",
        error=f"{type(error).__name__}: {error}",
    )
    known_runs = create_empty_df(log.sparkSession, RUN_SCHEMA)
    with suppress(Exception):
        snapshot = open_target().begin()
        report.target_rows = snapshot.read(schema=entity.layout).count()
        known_runs = snapshot.read(RUNS, RUN_SCHEMA)
    with suppress(Exception):
        if increment := _find_changed_runs(log, entity, known_runs):
            validated = entity.check(
                _extract_pending_records(
                    increment[0], _flag_pending_pages(*increment, report, max_retries)
                )
            )
            report.rejected = validated.filter("reason IS NOT NULL").count()
            report.rows_extracted = entity.flatten(validated).count()
    return report
