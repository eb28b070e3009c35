"""Tests for pagination logic and the related extract reports. Malformed response bodies are synthetic."""

from ledgerloom.operators import paging
from ledgerloom.quality import extracts
from tests.support import timestamp_at, make_attempt, make_fetch_log, values

SUCCESS_RESPONSE = {"results": [{"id": 1}]}
THROTTLED_RESPONSE = {"status": 429}

# Each case lists the page 2 responses in attempt order, then the expected accepted pages, stop reason and wait seconds.
SECOND_PAGE_CASES = {
    "good": ([SUCCESS_RESPONSE], 3, "end", 0),
    "five retries": ([THROTTLED_RESPONSE] * 5 + [SUCCESS_RESPONSE], 3, "end", 300),
    "six retries": (
        [THROTTLED_RESPONSE] * 6 + [SUCCESS_RESPONSE],
        1,
        "retries_exhausted",
        360,
    ),
    "throttled after the answer": ([SUCCESS_RESPONSE, THROTTLED_RESPONSE], 3, "end", 0),
    "error, later good": ([{"status": 500}, SUCCESS_RESPONSE], 1, "http_error", 0),
    "empty": ([{"results": []}], 1, "end", 0),
    "null results": ([{"results": None}], 1, "end", 0),
    "no results": ([{"body": "{}"}], 1, "end", 0),
    "text results": ([{"results": "soon"}], 1, "bad_body", 0),
    "cut off": ([{"body": '{"results": [{"id"'}], 1, "bad_body", 0),
    "huge string": ([{"results": ["x" * 20_000_001]}], 1, "over_limit", 0),
    "huge name": ([{"results": [{"x" * 50_001: 1}]}], 1, "over_limit", 0),
    "huge number": ([{"results": [10**1100]}], 1, "over_limit", 0),
    "huge number, cut off": (
        [{"body": '{"results": [' + "1" * 1100}],
        1,
        "bad_body",
        0,
    ),
    "deep": (
        [{"body": '{"results": ' + "[" * 1100 + "]" * 1100 + "}"}],
        1,
        "over_limit",
        0,
    ),
    "second value": ([{"body": '{"results": [1]}, 0'}], 1, "bad_body", 0),
    "no body": ([{"body": None}], 1, "bad_body", 0),
    "still throttled": ([THROTTLED_RESPONSE] * 2, 1, "gap", 120),
    "not logged": ([], 1, "gap", 0),
}


def test_second_page_responses_determine_extract_outcome(spark):
    rows = []
    for run_id, (responses, *_) in SECOND_PAGE_CASES.items():
        rows += [
            make_attempt(1, run_id=run_id, **SUCCESS_RESPONSE),
            make_attempt(3, run_id=run_id, **SUCCESS_RESPONSE),
            make_attempt(4, [], run_id=run_id),
        ]
        rows += [
            make_attempt(2, run_id=run_id, attempt=attempt, **response)
            for attempt, response in enumerate(responses, 1)
        ]
    outcomes = extracts.extract_outcomes(make_fetch_log(spark, *rows, *rows)).collect()
    actual = {
        row.run_id: (row.stop_page - 1, row.stop_reason, row.wait_seconds)
        for row in outcomes
    }
    assert actual == {run_id: case[1:] for run_id, case in SECOND_PAGE_CASES.items()}


def test_extract_missing_first_page_accepts_no_pages(spark):
    log_df = make_fetch_log(
        spark,
        make_attempt(2, **SUCCESS_RESPONSE),
        make_attempt(2**31 - 1, **SUCCESS_RESPONSE),
    )
    assert values(
        extracts.extract_outcomes(log_df), "stop_page", "stop_reason", "stranded_pages"
    ) == [(1, "gap", 2)]


def test_max_retries_is_configurable(spark):
    log_df = make_fetch_log(
        spark,
        make_attempt(1, **THROTTLED_RESPONSE),
        make_attempt(1, attempt=2, **SUCCESS_RESPONSE),
    )
    assert [
        paging.accepted_pages(log_df, max_retries).count() for max_retries in (0, 1)
    ] == [0, 1]


def test_running_totals_continue_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(extracts, "PAGES_PER_BLOCK", 4)
    pages_df = paging.accepted_pages(
        make_fetch_log(
            spark, *[make_attempt(page, [None] * page) for page in range(1, 15)]
        )
    )
    assert values(extracts.page_running_total(pages_df), "running_total") == [
        n * (n + 1) // 2 for n in range(1, 15)
    ]


def test_throttle_episode_can_span_multiple_days(spark):
    end_offset = 120 * 2000
    offsets = [*range(0, end_offset + 1, 120), end_offset, end_offset + 120.000001]
    log_df = make_fetch_log(
        spark,
        *[
            make_attempt(page, fetched_at=timestamp_at(seconds), **THROTTLED_RESPONSE)
            for page, seconds in enumerate(offsets, 1)
        ],
    )
    episodes = values(
        extracts.throttle_episodes(log_df), "started_at", "ended_at", "attempts"
    )
    assert episodes == [
        (timestamp_at(0), timestamp_at(end_offset), 2002),
        (timestamp_at(offsets[-1]), timestamp_at(offsets[-1]), 1),
    ]
