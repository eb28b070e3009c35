"""Fetch log audits: extract outcomes, pagination progress and missing records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import paging
from ledgerloom.operators.documents import decode
from ledgerloom.operators.keyed import lookup_join
from ledgerloom.operators.ordered import (
    max_before,
    lag_value,
    add_window_measures,
    sum_before,
)
from ledgerloom.operators.paging import (
    ATTEMPT_KEYS,
    EXTRACT_KEYS,
    MAX_RETRIES,
    PAGE_KEYS,
    RETRY_WAIT_SECONDS,
)
from ledgerloom.workspace import materialize

PAGES_PER_BLOCK = 65536


def classify_response_bodies(fetch_log: DataFrame) -> DataFrame:
    """Return each attempt with its body length and body state: a JSON ``object``, ``corrupt`` or ``none``."""
    return decode(fetch_log, "body", "struct<>", "content").selectExpr(
        *ATTEMPT_KEYS,
        "status",
        "fetched_at",
        "CAST(length(body) AS BIGINT) AS body_chars",
        "CASE WHEN content IS NOT NULL THEN 'object' WHEN body != '' THEN 'corrupt' ELSE 'none' END AS body_state",
    )


def extract_outcomes(
    fetch_log: DataFrame,
    max_retries: int = MAX_RETRIES,
    wait_seconds: int = RETRY_WAIT_SECONDS,
) -> DataFrame:
    """Return each extract's resume page, stop reason, total retry wait time and logged but unused pages."""
    return paging.summarize_extracts(
        paging.read_attempts(fetch_log), max_retries
    ).selectExpr(
        *EXTRACT_KEYS,
        "stop_page",
        "stop_reason",
        "stop_status",
        f"waits * {wait_seconds} AS wait_seconds",
        "stranded_pages",
    )


def page_running_total(pages: DataFrame) -> DataFrame:
    """Return each accepted page's record count and the running total within its extract."""
    bucketed_pages = materialize(
        pages.selectExpr(*PAGE_KEYS, "records", f"page DIV {PAGES_PER_BLOCK} AS block")
    )
    totals = add_window_measures(
        bucketed_pages, EXTRACT_KEYS, ["page"], earlier=sum_before("records")
    )
    return totals.selectExpr(
        *PAGE_KEYS, "records", "earlier + records AS running_total"
    )


def first_page_shortfall(fetch_log: DataFrame) -> DataFrame:
    """Report the result of a single request per extract and how many declared records it leaves ``unread``."""
    requests = paging.read_attempts(paging.limit_log_pages(fetch_log)).select(
        *EXTRACT_KEYS, "status", "records", "declared_total"
    )
    return requests.distinct().selectExpr(
        "*", "IF(declared_total < records, 0, declared_total - records) AS unread"
    )


def pagination_completeness(fetch_log: DataFrame) -> DataFrame:
    """Reconcile the ids on each extract's accepted pages with its declared total.

    ``repeats`` counts duplicate records and ``shortfall`` counts missing records.
    """
    accepted_pages = paging.apply_paging_rule(
        paging.read_attempts(fetch_log, with_ids=True)
    ).filter("kept")
    received_ids = accepted_pages.selectExpr(
        *EXTRACT_KEYS,
        "explode(ids) AS id",
        "IF(declared_total IS NULL, NULL, page) AS page",
        "declared_total",
    )
    first_declared_total = F.expr("min_by(declared_total, page) AS declared_total")
    id_counts = received_ids.groupBy(*EXTRACT_KEYS, "id").agg(
        F.expr("count(1) AS copies"), F.expr("min(page) AS page"), first_declared_total
    )
    totals = id_counts.groupBy(*EXTRACT_KEYS).agg(
        F.expr("sum(copies) AS records"),
        F.expr("sum(IF(id IS NULL, copies, 0)) AS without_id"),
        F.expr("count(id) AS distinct_ids"),
        first_declared_total,
    )
    return totals.selectExpr(
        "* EXCEPT (declared_total)",
        "records - without_id - distinct_ids AS repeats",
        "declared_total",
        "try_subtract(declared_total, distinct_ids + without_id) AS shortfall",
    )


def throttle_episodes(
    fetch_log: DataFrame, gap_seconds: int = 2 * RETRY_WAIT_SECONDS
) -> DataFrame:
    """Sessionize HTTP 429 responses across all runs into episodes with gaps of at most ``gap_seconds``.

    Attempts in the same tumbling window of that length always share an episode, so only the windows are sorted.
    The attempts are then joined to their window's episode.
    """
    throttled = fetch_log.filter(f"status = {paging.HTTP_TOO_MANY_REQUESTS}").select(
        *ATTEMPT_KEYS,
        "fetched_at",
        F.window("fetched_at", f"{gap_seconds} seconds")["start"].alias("slot"),
    )
    slot_bounds = throttled.groupBy("slot").agg(
        F.expr("min(fetched_at) AS first"), F.expr("max(fetched_at) AS last")
    )
    slots = materialize(slot_bounds.selectExpr("*", "CAST(slot AS DATE) AS block"))
    episode_starts = add_window_measures(
        slots, [], ["slot"], before=lag_value("last")
    ).selectExpr(
        "slot",
        "block",
        f"IF(first <= before + INTERVAL {gap_seconds} SECONDS, NULL, first) AS start",
    )
    episodes = add_window_measures(
        materialize(episode_starts), [], ["slot"], earlier=max_before("start")
    ).selectExpr("slot", "coalesce(start, earlier) AS started_at")
    attempts = lookup_join(throttled.distinct(), episodes, ["slot"])
    return attempts.groupBy("started_at").agg(
        F.expr("max(fetched_at) AS ended_at"),
        F.expr("count(1) AS attempts"),
        F.expr("count(DISTINCT run_id) AS runs"),
        F.expr("count(DISTINCT run_id, entity, page) AS pages"),
    )
