"""Tests for batched page fetching against fake services. No network requests are made."""

import gc
import io
import json
import urllib.error
import urllib.request
import urllib.response

import pyarrow as pa

from ledgerloom.operators import paging
from ledgerloom.sources import service
from tests.support import values


def make_fake_fetcher(
    last_page: int, declared: int | None = None, refusals: dict | None = None
) -> service.Fetcher:
    """Build a fetcher that returns two records per page up to ``last_page``.

    ``refusals`` maps a page to the HTTP error statuses returned on its first attempts.
    """

    def send(request):
        page = request["service_page"]
        error_statuses = (refusals or {}).get(page, [])
        if request["attempt"] <= len(error_statuses):
            return error_statuses[request["attempt"] - 1], None
        results = [{"id": 2 * page - 1}, {"id": 2 * page}] if page <= last_page else []
        return 200, json.dumps(
            {"results": results, "pagination": {"total_results": declared}}
        )

    return service.Fetcher(send, connections=3, wait_seconds=0)


def fetched_ids(fetch_log) -> list[int]:
    accepted_df = fetch_log.read().join(
        paging.accepted_pages(fetch_log.read()), list(paging.ATTEMPT_KEYS), "left_semi"
    )
    return values(
        paging.scan_records(accepted_df).selectExpr(
            "variant_get(doc, '$.id', 'int') AS id"
        ),
        "id",
    )


def test_total_results_avoids_unnecessary_requests(spark, target):
    fetcher = make_fake_fetcher(30, declared=60, refusals={7: [429] * 5})
    for _ in range(2):
        outcomes_df = service.fetch_extracts(
            service.new_extracts(spark, "run", ["products"]), fetcher, target
        )
        assert values(
            outcomes_df, "stop_page", "stop_reason", "requests", "records"
        ) == [(31, "end", 36, 60)]
    assert target.read().count() == 36
    assert fetched_ids(target) == list(range(1, 61))


def test_failed_extract_resumes_from_stop_page(spark, target):
    failing_fetcher = make_fake_fetcher(9, declared=3, refusals={5: [429] * 6})
    outcomes_df = service.fetch_extracts(
        service.new_extracts(spark, "run", ["products"]), failing_fetcher, target
    )
    assert values(outcomes_df, "stop_page", "stop_reason") == [(5, "retries_exhausted")]

    outcomes_df = service.fetch_extracts(
        service.resumed_extracts(outcomes_df), make_fake_fetcher(9), target
    )
    assert values(
        outcomes_df.filter("stop_reason = 'end'"), "run_id", "first_page", "records"
    ) == [("run+5", 5, 10)]
    assert fetched_ids(target) == list(range(1, 19))


def test_resume_preserves_per_entity_query_params(spark, target):
    def echo_query(request):
        return 500, request["query"]

    query_params = {"invoices:page_size": 100, "page_size": 5, "since": "2021-02-17"}
    extracts_df = service.new_extracts(
        spark, "run", ["invoices", "products"], query_params
    )
    outcomes_df = service.fetch_extracts(
        extracts_df, service.Fetcher(echo_query), target
    )
    service.fetch_extracts(
        service.resumed_extracts(outcomes_df), service.Fetcher(echo_query), target
    )
    expected_queries = [
        ("invoices", "page_size=100&since=2021-02-17"),
        ("products", "page_size=5&since=2021-02-17"),
    ]
    assert values(target.read(), "run_id", "entity", "body") == [
        (run, *row) for run in ("run", "run+1") for row in expected_queries
    ]


def test_request_arrow_batch_size_is_bounded(spark, target):
    class PaddedFetcher(service.Fetcher):
        def request(self, requests_df):
            return super().request(
                requests_df.selectExpr("*", "rpad(string(page), 50000, '.') AS padding")
            )

    def send(request):
        if request["page"] == 100:
            return 500, str(
                max(
                    obj.nbytes
                    for obj in gc.get_objects()
                    if type(obj) is pa.RecordBatch
                )
            )
        return 200, json.dumps(
            {"results": [{"id": request["page"]}], "pagination": {"total_results": 300}}
        )

    service.fetch_extracts(
        service.new_extracts(spark, "run", ["products"]),
        PaddedFetcher(send, connections=1),
        target,
    )
    [max_batch_bytes] = values(target.read().filter("page = 100"), "body")
    assert 50_000 < int(max_batch_bytes) < 2_000_000 and target.read().count() == 301


def test_http_service_returns_status_and_body_on_success_error_and_timeout(monkeypatch):
    calls = []

    def fake_urlopen(request, timeout):
        calls.append((request.full_url, request.get_header("Authorization")))
        if len(calls) == 2:
            raise urllib.error.HTTPError(
                request.full_url, 429, "slow down", {}, io.BytesIO(b"wait")
            )
        if len(calls) == 3:
            raise TimeoutError(timeout)
        return urllib.response.addinfourl(
            io.BytesIO("é".encode()), {}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # Dummy URL and token.
    send = service.HttpService(
        "https://service.example/v1/", {"Authorization": "Bearer made-up"}
    )
    responses = [
        send({"entity": "invoices", "query": "page_size=100", "service_page": 3})
        for _ in range(3)
    ]
    assert responses == [(200, "é"), (429, "wait"), (service.NO_RESPONSE_STATUS, None)]
    assert calls[0] == (
        "https://service.example/v1/invoices?page_size=100&page=3",
        "Bearer made-up",
    )
