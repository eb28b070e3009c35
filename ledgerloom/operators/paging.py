"""Apply the pagination rule to a log of HTTP attempts.

An extract is one entity within one run. A page's resolved response is its first non-throttled attempt within the
retry limit. The page is valid if that response is a 200 with records. An extract accepts consecutive pages from 1
until the first invalid or missing page, which determines the stop reason:

``end``                the service had no more records
``http_error``         the service returned a non-200 status
``bad_body``           a 200 whose body is not a valid page
``over_limit``         a 200 whose body is valid JSON but exceeds the size limits of Spark's parser
``retries_exhausted``  every allowed attempt was throttled
``gap``                the log has no resolved response yet

Bodies are reduced to a few metrics map-side, and only those metrics are shuffled. An extract is never sorted in a
single task, so a backfill can make up any share of the log without causing skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import variants
from ledgerloom.operators.documents import OVER_LIMIT, decode, is_over_limit
from ledgerloom.operators.keyed import lookup_join, split_by_bloom_filter
from ledgerloom.workspace import materialize

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429
MAX_RETRIES = 5
RETRY_WAIT_SECONDS = 60

EXTRACT_KEYS = ("run_id", "entity")
PAGE_KEYS = (*EXTRACT_KEYS, "page")
ATTEMPT_KEYS = (*PAGE_KEYS, "attempt")


def read_attempts(log: DataFrame, with_ids: bool = False) -> DataFrame:
    """Summarize each log row's body as ``records``, ``declared_total`` and ``failure`` (null for a valid page).

    If ``with_ids`` is set, also return the record ids in the string array ``ids``.
    """
    record_schema = "struct<id: string>" if with_ids else "struct<>"
    body_schema = f"struct<results: array<{record_schema}>, pagination: struct<total_results: variant>>"
    parsed = decode(
        log.withColumn("body", F.expr(f"IF(status = {HTTP_OK}, body, NULL)")),
        "body",
        body_schema,
        "content",
    )
    # Reparse only the few bodies without a results array, to distinguish the end of the data from a malformed page.
    to_reparse = parsed.withColumn(
        "body", F.expr("IF(content.results IS NULL, body, NULL)")
    )
    failure = (
        F.when(F.expr("array_size(content.results) > 0"), None)
        .when(F.expr(f"status != {HTTP_OK}"), "http_error")
        .when(F.isnull("content") & is_over_limit("body"), OVER_LIMIT)
        .when(F.isnull("content") | variants.truthy("odd.results"), "bad_body")
        .otherwise("end")
    )
    return decode(to_reparse, "body", "struct<results: variant>", "odd").select(
        *ATTEMPT_KEYS,
        "status",
        "fetched_at",
        F.expr("coalesce(array_size(content.results), 0L) AS records"),
        variants.strict_integer("content.pagination.total_results").alias(
            "declared_total"
        ),
        failure.alias("failure"),
        *([F.expr("content.results.id AS ids")] if with_ids else []),
    )


def resolve_page_responses(
    attempts: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Return one row per page with its resolved response and its potential stop reason in ``failure``.

    Page 1 and the page after each logged page always get a row, even if not logged. This includes an extract's first
    missing page, so a simple minimum finds it. Duplicate log rows affect only ``responses``, the page's count of rows
    with status 200.
    """
    response_columns = [name for name in attempts.columns if name not in PAGE_KEYS]
    is_eligible = f"own AND attempt <= {max_retries + 1}"
    expanded = attempts.selectExpr(
        "* EXCEPT (page)",
        "stack(3, page, true, try_add(page, 1), false, 1, false) AS (page, own)",
    ).filter("page IS NOT NULL")
    pages = (
        expanded.selectExpr(
            *PAGE_KEYS,
            f"IF({is_eligible} AND status != {HTTP_TOO_MANY_REQUESTS}, struct({', '.join(response_columns)}), NULL) AS answer",
            f"IF({is_eligible} AND status = {HTTP_TOO_MANY_REQUESTS}, attempt, NULL) AS throttled",
            "IF(own, fetched_at, NULL) AS logged_at",
            f"own AND status = {HTTP_OK} AS successful",
        )
        .groupBy(*PAGE_KEYS)
        .agg(
            F.expr("min_by(answer, answer.attempt) AS answer"),
            F.expr("collect_set(throttled) AS throttled"),
            F.expr("max(logged_at) AS logged_at"),
            F.expr("count_if(successful) AS responses"),
        )
    )
    return pages.selectExpr(
        *PAGE_KEYS,
        *[f"answer.{name}" for name in response_columns if name != "failure"],
        f"""CASE WHEN answer IS NOT NULL THEN answer.failure
                 WHEN size(throttled) > {max_retries} THEN 'retries_exhausted'
                 ELSE 'gap' END AS failure""",
        "size(filter(throttled, n -> answer IS NULL OR n < answer.attempt)) AS waits",
        "logged_at",
        "responses",
    )


def find_stops(pages: DataFrame) -> DataFrame:
    """Return each extract's stop page, stop reason and last fetch time from :func:`resolve_page_responses` output."""
    stops = pages.groupBy(*EXTRACT_KEYS).agg(
        F.expr(
            "min(struct(page, failure, status)) FILTER (WHERE failure IS NOT NULL) AS stop"
        ),
        F.expr("max(logged_at) AS last_fetched_at"),
    )
    return stops.selectExpr(
        "* EXCEPT (stop)",
        "stop.page AS stop_page",
        "stop.failure AS stop_reason",
        "stop.status AS stop_status",
    )


def with_stops(pages: DataFrame) -> DataFrame:
    """Add the stop columns and a ``kept`` flag to :func:`resolve_page_responses` output. Reads ``pages`` twice."""
    return lookup_join(pages, find_stops(pages), EXTRACT_KEYS).selectExpr(
        "*", "page < stop_page AS kept"
    )


def apply_paging_rule(attempts: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Resolve ``attempts`` into pages and apply :func:`with_stops`, reading the response bodies only once."""
    return with_stops(materialize(resolve_page_responses(attempts, max_retries)))


def accepted_pages(log: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Return the accepted pages with the attempt number, fetch time and record count of each resolved response."""
    pages = apply_paging_rule(read_attempts(log), max_retries)
    return pages.filter("kept").select(*ATTEMPT_KEYS, "fetched_at", "records")


def summarize_extracts(
    attempts: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Summarize each extract: stop details, accepted pages and records, retry waits, and pages logged past the stop."""
    stop_columns = ["stop_page", "stop_reason", "stop_status", "last_fetched_at"]
    return (
        apply_paging_rule(attempts, max_retries)
        .groupBy(*EXTRACT_KEYS, *stop_columns)
        .agg(
            F.expr("count_if(kept) AS pages_kept"),
            F.expr("sum(IF(kept, records, 0)) AS records"),
            F.expr("sum(IF(page <= stop_page, waits, 0)) AS waits"),
            F.expr(
                "count_if(logged_at IS NOT NULL AND page > stop_page) AS stranded_pages"
            ),
        )
    )


def successful_responses(log: DataFrame) -> DataFrame:
    """Return attempts with status 200, deduplicated by key. Only the bodies of possible duplicates are shuffled."""
    responses = _select_ok_responses(log)
    candidates, passthrough = split_by_bloom_filter(
        responses,
        responses.groupBy(*ATTEMPT_KEYS).count().filter("count > 1"),
        ATTEMPT_KEYS,
    )
    return passthrough.union(candidates.dropDuplicates(list(ATTEMPT_KEYS)))


def get_response_bodies(log: DataFrame, pages: DataFrame, predicate: str) -> DataFrame:
    """Return the resolved response body for each page matching ``predicate``.

    ``pages`` must contain every page in the log with its resolved response. Most pages match and have a single
    successful response, so their bodies are not shuffled.
    """
    candidates, passthrough = split_by_bloom_filter(
        _select_ok_responses(log),
        pages.filter(f"responses > IF({predicate}, 1, 0)"),
        PAGE_KEYS,
    )
    matched = candidates.join(pages.filter(predicate), list(ATTEMPT_KEYS), "left_semi")
    return passthrough.union(matched.dropDuplicates(list(ATTEMPT_KEYS)))


def _select_ok_responses(log: DataFrame) -> DataFrame:
    return log.filter(f"status = {HTTP_OK}").select(*ATTEMPT_KEYS, "body")


def with_results(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into ``results``, an array of VARIANT records, and set ``readable`` if the body is an object."""
    parsed = decode(responses, "body", "struct<results: array<variant>>", "content")
    return parsed.selectExpr(
        "* EXCEPT (content)", "content.results", "content IS NOT NULL AS readable"
    )


def explode_results(pages: DataFrame) -> DataFrame:
    """Explode :func:`with_results` output into one row per record, as ``doc`` with its zero-based index ``pos``."""
    return pages.selectExpr(
        "* EXCEPT (body, results, readable)", "posexplode(results) AS (pos, doc)"
    )


def scan_records(log: DataFrame) -> DataFrame:
    """Return all records from successful responses with their lineage, ignoring the pagination rule."""
    return explode_results(with_results(successful_responses(log)))


def limit_log_pages(
    log: DataFrame, max_pages: int = 1, max_retries: int = 0
) -> DataFrame:
    """Filter the log to simulate limiting each extract to ``max_pages`` pages and ``max_retries`` retries."""
    return log.filter(f"page <= {max_pages} AND attempt <= {max_retries + 1}")
