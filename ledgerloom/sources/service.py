"""Fetch pages from the accounting service on the executors and record every attempt in the fetch log.

A sequential client cannot know whether the next page exists until it has the current one. This module requests
pages in batches instead: the first page gives the expected total, and the rest are fetched in parallel. A wrong or
missing total only affects the number of batches, since the paging rule alone determines where an extract ends.
"""

import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.operators import paging
from ledgerloom.operators.keyed import anti_join, lookup_join
from ledgerloom.operators.paging import (
    EXTRACT_KEYS,
    MAX_RETRIES,
    RETRY_WAIT_SECONDS,
    HTTP_TOO_MANY_REQUESTS,
)
from ledgerloom.schemas import FETCH_LOG, INT, LONG, TEXT, layout
from ledgerloom.session import by_default
from ledgerloom.sources.fetch_log import LOG_TABLE, append_attempts
from ledgerloom.sources.frames import create_small_df
from ledgerloom.sources.target import Change, Target
from ledgerloom.workspace import materialize, materialize_with_metric, run_concurrently

# Serialize this module's code with each task, so the package need not be installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXTRACTS = "extracts"
NEW_EXTRACT_SCHEMA = layout(run_id=TEXT, entity=TEXT, first_page=INT, query=TEXT)
EXTRACT_STATE_SCHEMA = layout(
    NEW_EXTRACT_SCHEMA,
    stop_page=INT,
    wave_end=INT,
    stop_reason=TEXT,
    requests=LONG,
    records=LONG,
)

# Status logged for a request that received no HTTP response.
NO_RESPONSE_STATUS = 0
# Cap each batch at this multiple of the pages fetched so far, in case the declared total is far too high.
MAX_BATCH_GROWTH = 256
# Arrow batch size limit. A task sends requests sequentially, so buffering more of them has no benefit.
REQUEST_BATCH_BYTES = 1 << 20

RequestSender = Callable[[Mapping[str, Any]], tuple[int, str | None]]


@dataclass(frozen=True)
class HttpService:
    """Sends ``GET <base_url>/<entity>?<the extract's query>&page=<n>``. ``headers`` carry the bearer token."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 120

    def __call__(self, request: Mapping[str, Any]) -> tuple[int, str | None]:
        query = "&".join(
            filter(None, [request["query"], f"page={request['service_page']}"])
        )
        http_request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/{request['entity']}?{query}"
        )
        for name, value in self.headers.items():
            http_request.add_unredirected_header(name, value)
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            return NO_RESPONSE_STATUS, None


@dataclass(frozen=True)
class Fetcher:
    """Fetches pages across ``connections`` tasks, retrying rate-limited requests after a delay."""

    send: RequestSender
    connections: int = 8
    max_retries: int = MAX_RETRIES
    wait_seconds: float = RETRY_WAIT_SECONDS

    def request(self, requests_df: DataFrame) -> DataFrame:
        """Return one log row per attempt for the pages in ``requests_df``. Evaluating the result sends the requests."""
        schema = to_arrow_schema(FETCH_LOG)
        send = self.send
        max_retries = self.max_retries
        wait_seconds = self.wait_seconds

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for page in (
                row.as_py() for batch in batches for row in batch.to_struct_array()
            ):
                yield pa.RecordBatch.from_pylist(
                    list(_fetch_with_retries(page, send, max_retries, wait_seconds)),
                    schema,
                )

        return requests_df.repartition(self.connections, *paging.PAGE_KEYS).mapInArrow(
            fetch_partition, FETCH_LOG
        )


def _fetch_with_retries(
    page: dict, send: RequestSender, max_retries: int, wait_seconds: float
) -> Iterator[dict]:
    for attempt in range(1, max_retries + 2):
        if attempt > 1:
            time.sleep(wait_seconds)
        request = {**page, "attempt": attempt}
        status, body = send(request)
        yield {
            **request,
            "status": status,
            "body": body,
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        }
        if status != HTTP_TOO_MANY_REQUESTS:
            return


def new_extracts(
    spark: SparkSession,
    run_id: str,
    entities: Sequence[str],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Create one extract per entity, each starting at the service's first page.

    ``parameters``, such as a page size or date filters, are sent with every request. A prefixed name such as
    ``invoices:page_size`` applies only to that entity. They are saved with the extract so that it resumes with the
    same pagination.
    """

    def build_query(entity: str) -> str:
        scoped_params = [
            (*name.rpartition(":"), value) for name, value in (parameters or {}).items()
        ]
        entity_params = {
            name: value
            for prefix in ("", entity)
            for scope, _, name, value in scoped_params
            if scope == prefix
        }
        return urllib.parse.urlencode(entity_params)

    rows = [
        {"run_id": run_id, "entity": name, "first_page": 1, "query": build_query(name)}
        for name in entities
    ]
    return create_small_df(spark, rows, NEW_EXTRACT_SCHEMA)


def resumed_extracts(stops_df: DataFrame) -> DataFrame:
    """Create a follow-up for each incomplete extract in ``stops_df``, starting at the page where it stopped.

    A response is final within its run, so the follow-up is a new run, named ``<run_id>+<stop_page>``, whose log
    numbers pages from 1. ``stops_df`` comes from :func:`paging.find_stops` or from a log's ``extracts`` table.
    """
    first_page_expr = "first_page" if "first_page" in stops_df.columns else "1"
    query_expr = "query" if "query" in stops_df.columns else "'' AS query"
    return stops_df.where("stop_reason != 'end'").selectExpr(
        "concat(run_id, '+', stop_page) AS run_id",
        "entity",
        f"{first_page_expr} + stop_page - 1 AS first_page",
        query_expr,
    )


def fetch_extracts(
    extracts_df: DataFrame, fetcher: Fetcher, log_target: Target
) -> DataFrame:
    """Fetch each extract until it stops, append every attempt to ``log_target``, and return the final extract state.

    Each batch is committed together with the ``extracts`` table, where an active extract has a null ``stop_reason``.
    A later call resumes the active extracts and never starts an extract twice.
    """
    change = log_target.begin()
    change.declare(LOG_TABLE)
    existing_df = change.read(EXTRACTS, EXTRACT_STATE_SCHEMA)
    new_df = anti_join(extracts_df, existing_df, EXTRACT_KEYS).selectExpr(
        *NEW_EXTRACT_SCHEMA.names,
        "1 AS stop_page",
        "1 AS wave_end",
        "CAST(NULL AS STRING) AS stop_reason",
        "0L AS requests",
        "0L AS records",
    )
    state_df, active_count = _materialize_state(
        new_df.unionByName(existing_df.where("stop_reason IS NULL"))
    )
    while active_count:
        state_df, active_count = _fetch_batch(
            state_df.where("stop_reason IS NULL"), fetcher, change
        )
        change.upsert(state_df, EXTRACT_KEYS, EXTRACTS)
        change.commit()
    return change.read(EXTRACTS, EXTRACT_STATE_SCHEMA).drop("wave_end")


def _materialize_state(state_df: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_metric(state_df, "count_if(stop_reason IS NULL)")


def _fetch_batch(
    active_df: DataFrame, fetcher: Fetcher, change: Change
) -> tuple[DataFrame, int]:
    """Send one batch of requests once and log the attempts. Return the new state and the number of active extracts."""
    with by_default(
        active_df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": REQUEST_BATCH_BYTES},
    ):
        attempts_df = materialize(fetcher.request(_build_page_requests(active_df)))
    _, state_and_count = run_concurrently(
        active_df.sparkSession,
        lambda: append_attempts(change, attempts_df),
        lambda: _materialize_state(
            _advance_extract_state(active_df, attempts_df, fetcher.max_retries)
        ),
    )
    return state_and_count


def _build_page_requests(active_df: DataFrame) -> DataFrame:
    chunks_df = active_df.selectExpr(
        "*", "explode(sequence(stop_page, wave_end, 1000)) AS chunk"
    )
    pages_df = chunks_df.selectExpr(
        "*", "explode(sequence(chunk, least(chunk + 999, wave_end))) AS page"
    )
    return pages_df.selectExpr(
        *paging.PAGE_KEYS, "query", "first_page + page - 1 AS service_page"
    )


def _advance_extract_state(
    active_df: DataFrame, attempts_df: DataFrame, max_retries: int
) -> DataFrame:
    """Apply the paging rule to one batch. An extract stays active if only the page after the batch is missing."""
    batch_df = lookup_join(
        paging.read_attempts(attempts_df),
        active_df.select(*EXTRACT_KEYS, "stop_page"),
        EXTRACT_KEYS,
    )
    renumbered_df = batch_df.withColumn("page", F.expr("page - stop_page + 1")).drop(
        "stop_page"
    )
    pages_df = paging.apply_paging_rule(renumbered_df, max_retries)
    outcomes_df = pages_df.groupBy(*EXTRACT_KEYS, F.expr("stop_reason AS outcome")).agg(
        F.expr("CAST(count_if(kept) AS INT) AS new_pages"),
        F.expr("sum(IF(kept, records, 0)) AS new_records"),
        F.expr("sum(waits) + count(status) AS new_requests"),
        F.expr("ceil(try_divide(max(declared_total), max(records))) AS declared_pages"),
    )
    updated_df = lookup_join(active_df, outcomes_df, EXTRACT_KEYS).withColumn(
        "stop_page", F.expr("stop_page + new_pages")
    )
    # Request one page past the declared total, because only an empty page ends an extract.
    expected_end_expr = "try_add(declared_pages, 2 - first_page)"
    batch_end_expr = f"IF({expected_end_expr} >= stop_page, least({expected_end_expr}, stop_page * {MAX_BATCH_GROWTH}L), stop_page * 3)"
    return updated_df.selectExpr(
        *NEW_EXTRACT_SCHEMA.names,
        "stop_page",
        f"CAST({batch_end_expr} AS INT) AS wave_end",
        "nullif(outcome, 'gap') AS stop_reason",
        "requests + new_requests AS requests",
        "records + new_records AS records",
    )
