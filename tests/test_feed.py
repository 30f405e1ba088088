"""Tests for fetching from a mock price service and storing the results. All responses are synthetic."""

import io
import threading
import urllib.error
import urllib.request
from datetime import timedelta
from pathlib import Path

import pytest

from fundloom.feed import nav_files, replies
from fundloom.feed.client import HttpTransport, PriceService, Reply, Request
from fundloom.feed.policy import RetryPolicy
from fundloom.feed.price_store import PriceStore
from fundloom.sources.datasets import NAV_REPLIES
from fundloom.sources.parquet import literal_table
from tests.deliveries import LATE_RUN, payload, reply
from tests.support import assert_rows_equal, day, make_df

SUCCESS_RESPONSE = (200, payload("Fund", ("01-02-2024", "1.5")))


def make_requests_df(spark, *codes):
    return literal_table(spark, [(code,) for code in codes], "scheme_code bigint")


def make_reply_log_df(spark, *attempts):
    return make_df(spark, NAV_REPLIES.raw_types, attempts)


@pytest.mark.parametrize(
    "answers",
    [
        [SUCCESS_RESPONSE],
        [(200, '{"data": []}')],
        [TimeoutError(), SUCCESS_RESPONSE],
        [ValueError(), KeyError(), SUCCESS_RESPONSE],
        [(503, SUCCESS_RESPONSE[1]), (200, SUCCESS_RESPONSE[1][:-1]), SUCCESS_RESPONSE],
        [(200, "[]"), (200, '{"a": NaN}'), ConnectionError()],
    ],
)
def test_retries_until_success_or_max_attempts(answers):
    timeouts, delays = [], []

    def transport(request):
        timeouts.append(request.timeout)
        response = answers[request.attempt - 1]
        if isinstance(response, Exception):
            raise response
        return response

    assert len(
        PriceService(transport, sleep=delays.append).fetch_one({"scheme_code": 1})
    ) == len(answers)
    assert timeouts == [20, 30, 40][: len(answers)]
    assert delays == [5] * (len(answers) - 1)


def test_client_and_spark_agree_on_response_body_validity(spark):
    valid = [
        "{}",
        f" {SUCCESS_RESPONSE[1]}\n",
        '{"data": "[1]", "meta": 5}',
        '{"data": [{"nav": 1e400}]}',
    ]
    invalid = [
        "",
        "null",
        "5",
        "[{}]",
        "{}}",
        "{} x",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
    ]
    valid += ['{"a": 1, "a": 2}', '{"seal": 1, "a": {"b": 1, "b": 1}}']
    invalid += [
        '{"data": []},"complete":true} junk',
        '{},{"seal":"x"}] junk',
        "{},{}",
        '{"a": [1',
        "1,{}",
    ]
    invalid += [
        f'{{"a": 1, "a": {value}}}'
        for value in ("NaN", "'x'", "01", '"\t"', "[1,]", "2} {", '{"b": tru}')
    ]
    expected = [(body, body in valid) for body in valid + invalid]
    bodies_df = literal_table(spark, expected, "body string, usable boolean")
    assert_rows_equal(
        bodies_df.select("body", replies.parse_payload(bodies_df.body).isNotNull()),
        expected,
    )
    assert [
        (body, Reply(1, 1, None, 0, 200, body).succeeded(1)) for body, _ in expected
    ] == expected


def test_duplicate_json_keys_use_last_value(spark):
    body = '{"data": [], "meta": {"scheme_name": "A", "scheme_name": "B"}, "data": [{"nav": 1, "nav": 2.5}, 7]}'
    payloads_df = replies.extract_payloads(
        make_requests_df(spark, 1), make_reply_log_df(spark, reply(1, body))
    )
    assert_rows_equal(
        replies.nav_records(payloads_df).select("attempt", "scheme_name", "nav"),
        [(1, "B", 2.5), (1, "B", None)],
    )


def test_fetch_many_sends_requests_concurrently():
    barrier = threading.Barrier(6, timeout=30)

    def transport(request):
        barrier.wait()
        return SUCCESS_RESPONSE

    logs = PriceService(transport).fetch_many(
        {"scheme_code": code} for code in range(600)
    )
    assert [log[0].scheme_code for log in logs] == list(range(600))


def test_transport_returns_http_error_status_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        assert (url, timeout) == ("https://prices.invalid/7?plan=a%2Fb", 30)
        raise urllib.error.HTTPError(url, 429, "too many requests", None, io.BytesIO())

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    transport = HttpTransport("https://prices.invalid/{scheme_code}?plan={plan}")
    assert transport(Request({"scheme_code": 7, "plan": "a/b"}, 2, 30)) == (429, None)


def test_fetch_deduplicates_scheme_codes_and_isolates_failures(spark, tmp_path):
    (tmp_path / "1.json").write_text(SUCCESS_RESPONSE[1])
    (tmp_path / "2.json").write_text("{}")
    (tmp_path / "3.json").write_text("<html>busy</html>")
    service = PriceService(
        HttpTransport(f"{tmp_path.as_uri()}/{{scheme_code}}.json"),
        RetryPolicy(pause=0),
        tasks=2,
    )
    log_df = service.fetch(
        make_requests_df(spark, 1, 1, 2, 3, 4, None), LATE_RUN, f"{tmp_path}/log"
    )
    assert log_df.count() == 1 + 1 + 3 + 3
    status_df = replies.fetch_status(make_requests_df(spark, 1, 2, 3, 4), log_df).drop(
        "run_date"
    )
    assert_rows_equal(
        status_df,
        [(1, "ok", 1, 1), (2, "empty", 1, 0), (3, "failed", 3, 0), (4, "failed", 3, 0)],
    )


def test_run_overwrites_only_fetched_scheme_files(spark, tmp_path):
    output_dir = str(tmp_path)
    next_run_date = LATE_RUN + timedelta(7)

    def run_fetch(*attempts):
        return nav_files.fetch_to_files(
            make_requests_df(spark, 1, 2),
            nav_files.replay_source(make_reply_log_df(spark, *attempts)),
            output_dir,
        )

    assert (
        run_fetch(
            reply(1, payload("One", ("a", "1"), ("b", "2"))),
            reply(2, payload(' "Two", ', ("a", "x"))),
        )
        == 2
    )
    second_run = [
        reply(1, payload(None, ("c", "5")), run=next_run_date),
        reply(2, "{}", run=next_run_date),
    ]
    assert run_fetch(*second_run) == run_fetch(*second_run) == 1
    assert run_fetch(reply(1, None, status=None)) == 0

    expected = [(1, next_run_date, "", 1, 1, 5.0), (2, LATE_RUN, '"Two",', 1, 0, None)]
    assert_rows_equal(nav_files.summarise_scheme_files(spark, output_dir), expected)
    assert_rows_equal(nav_files.read_combined(spark, output_dir), [(1, "", "c", 5.0)])
    (scheme_file,) = Path(output_dir).glob("schemes/scheme=1/*.csv")
    assert (
        scheme_file.read_text().splitlines()[0]
        == "scheme_code,scheme_name,date,nav,run_date"
    )


def test_upsert_is_atomic_and_idempotent(spark, tmp_path, stop_before_commit):
    store = PriceStore(spark, str(tmp_path))
    requests_df = make_requests_df(spark, 1)
    initial_rows = [
        (1, day("2023-01-02"), 1.0),
        (1, day("2024-01-02"), 2.0),
        (1, day("2024-01-03"), 3.0),
    ]
    store.start_from(
        literal_table(spark, initial_rows, "amfi_code bigint, date date, nav double")
    )
    prices = [
        ("02-01-2023", "1"),
        ("02-01-2024", "2.5"),
        ("03-01-2024", "8"),
        ("03-01-2024", "9"),
        ("04-01-2024", 4),
    ]
    log_df = make_reply_log_df(spark, reply(1, payload("Fund", *prices)))

    stop_before_commit()
    with pytest.raises(InterruptedError):
        store.upsert_run(requests_df, log_df)
    assert_rows_equal(store.read(), [(*row, "kept") for row in initial_rows])

    store.upsert_run(requests_df, log_df)
    written_paths = set(tmp_path.rglob("*"))
    store.upsert_run(requests_df, log_df)
    upserted_rows = [
        (1, day("2024-01-02"), 2.5, "updated"),
        (1, day("2024-01-04"), 4.0, "inserted"),
    ]
    assert_rows_equal(
        store.read(),
        [(*initial_rows[0], "kept"), (*initial_rows[2], "kept"), *upserted_rows],
    )
    assert set(tmp_path.rglob("*")) == written_paths
