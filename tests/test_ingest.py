"""Landed-response handling on small payloads.

Every response body, ticker and error text in this module is made up for the tests.
"""

import datetime as dt
import os
import shutil
from decimal import Decimal as D

import pytest

from fundbars.operators import ingest
from fundbars.operators.ingest import bar_upsert, cursor_advance, upsert_counts
from fundbars.functions.payload import parse_date
from tests import brute
from tests.fixtures import bars_df
from tests.payloads import MISSING, as_dicts, bar, cursors_df, payloads_df, row, series_body

GOOD = {"2024-04-01": bar(), "2024-04-02": bar(c="101")}


def _run(statuses_bodies, run=1):
    return [row(run, i + 1, sym, body, status) for i, (sym, status, body) in enumerate(statuses_bodies)]


def _good(sym):
    return (sym, 200, series_body(sym, GOOD))


@pytest.mark.parametrize(
    "bad, label",
    [
        ('{"Note": null}', "rate_limited"),
        ('{"Information": "slow down"}', "rate_limited"),
        ('{"Error Message": "bad call"}', "api_error"),
        ("{}", "invalid"),
        ('{"Meta Data": {"2. Symbol": "X"}', "invalid"),
        ("<html>busy</html>", "invalid"),
        ("[1, 2]", "invalid"),
        ('{"Note": 1} and more', "invalid"),
        ('{"Note": 1}{"Note": 2}', "invalid"),
        ("{'Note': 1}", "invalid"),
        ('{"Note": "a\tb\x01"}', "invalid"),
        ("", "invalid"),
    ],
)
def test_third_request_failure(spark, bad, label):
    rows = _run([_good("AAAA"), _good("BBBB"), ("CCCC", 200, bad), _good("DDDD"), _good("EEEE")])
    p = payloads_df(spark, rows)
    c = cursors_df(spark, {})
    status = {r.request_seq: r.status for r in ingest.payload_classify(p).collect()}
    assert status[3] == label and status[1] == "ok"
    kept = sorted(r.request_seq for r in ingest.run_cutoff(p, c).collect())
    assert kept == [1, 2]
    rep = ingest.run_status_report(p, c).first()
    assert (rep.requests, rep.kept, rep.first_failure_seq, rep.first_failure_status) == (5, 2, 3, label)
    assert rep.outcome == ("rate_limited" if label == "rate_limited" else "failed")


def test_http_error_and_null_body(spark):
    rows = _run([_good("AAAA"), ("BBBB", 503, "<html>503</html>"), ("CCCC", 200, None)])
    status = {r.request_seq: r.status for r in ingest.payload_classify(payloads_df(spark, rows)).collect()}
    assert status == {1: "ok", 2: "http_error", 3: "invalid"}


def test_empty_series_is_ok_and_loads_nothing(spark):
    rows = _run([("AAAA", 200, series_body("AAAA", {}))])
    p = payloads_df(spark, rows)
    c = cursors_df(spark, {"AAAA": "2024-01-01"})
    assert ingest.payload_classify(p).first().status == "ok"
    assert ingest.payload_explode(p).count() == 0
    assert ingest.load_batch(p, c).count() == 0
    assert ingest.run_status_report(p, c).first().outcome == "complete"


def test_bad_number_after_cursor_fails_the_request(spark):
    body = series_body("AAAA", {"2024-04-01": bar(), "2024-04-02": bar(v="1.5")})
    rows = _run([_good("BBBB"), ("AAAA", 200, body), _good("CCCC")])
    p = payloads_df(spark, rows)
    c = cursors_df(spark, {"AAAA": "2024-03-29"})
    rep = ingest.run_status_report(p, c).first()
    assert (rep.first_failure_seq, rep.first_failure_status, rep.outcome) == (2, "bad_record", "failed")
    assert {r.symbol for r in ingest.load_batch(p, c).collect()} == {"BBBB"}


def test_bad_number_on_cursor_date_is_ignored(spark):
    body = series_body("AAAA", {"2024-04-01": bar(v="1.5"), "2024-04-02": bar()})
    p = payloads_df(spark, _run([("AAAA", 200, body)]))
    c = cursors_df(spark, {"AAAA": "2024-04-01"})
    assert ingest.run_status_report(p, c).first().outcome == "complete"
    got = [(r.symbol, str(r.price_date)) for r in ingest.load_batch(p, c).collect()]
    assert got == [("AAAA", "2024-04-02")]


def test_cursor_filter_is_strict(spark):
    days = {f"2024-03-{d}": bar() for d in (27, 28, 29)} | {"2024-04-01": bar(), "2024-04-02": bar()}
    p = payloads_df(spark, _run([("SPY", 200, series_body("SPY", days))]))
    c = cursors_df(spark, {"SPY": "2024-04-01"})
    got = [str(r.price_date) for r in ingest.cursor_filter(p, c).collect()]
    assert got == ["2024-04-02"]
    batch = ingest.load_batch(p, c)
    moved = {r.symbol: r for r in cursor_advance(c, batch, "2024-04-03 00:00:00").collect()}
    assert str(moved["SPY"].last_loaded_date) == "2024-04-02"
    assert moved["SPY"].updated_at == dt.datetime(2024, 4, 3)


def test_quarantine_reasons_and_unpadded_dates(spark):
    body = series_body(
        "AAAA",
        {
            "2024-02-30": bar(),
            "2024-4-3": bar(v=MISSING),
            "2024-04-04": bar(v="N/A"),
            "2024-04-05": bar(o=None),
            "2024-4-8": bar(),
        },
    )
    p = payloads_df(spark, _run([("AAAA", 200, body)]))
    reasons = {r.date_text: r.reason for r in ingest.bad_record_quarantine(p).collect()}
    assert reasons == {
        "2024-02-30": "bad_date",
        "2024-4-3": "missing_field",
        "2024-04-04": "bad_number",
        "2024-04-05": "bad_number",
    }
    good = {r.date_text: r for r in ingest.payload_explode(p).collect() if not r.bad}
    assert str(good["2024-4-8"].price_date) == "2024-04-08"


def test_prices_round_half_away_from_zero(spark):
    body = series_body("AAAA", {"2024-04-02": ("12.00005", "12.00015", "-0.00005", "1e1", " 7 ")})
    r = ingest.payload_explode(payloads_df(spark, _run([("AAAA", 200, body)]))).first()
    assert (r.open, r.high, r.low, r.close, r.volume) == (D("12.0001"), D("12.0002"), D("-0.0001"), D("10.0000"), 7)


def test_latest_response_wins_in_batch(spark):
    rows = [
        row(1, 1, "AAAA", series_body("AAAA", {"2024-04-02": bar(c="100")})),
        row(2, 1, "AAAA", series_body("AAAA", {"2024-04-02": bar(c="105"), "2024-04-03": bar()})),
    ]
    batch = ingest.load_batch(payloads_df(spark, rows), cursors_df(spark, {}))
    got = {str(r.price_date): (r.close, r.run_id) for r in batch.collect()}
    assert got == {"2024-04-02": (D("105"), 2), "2024-04-03": (D("100.5"), 2)}


def test_upsert_one_update_one_insert(spark):
    target = bars_df(spark, [("SPY", "2024-04-01", "1", "2", "1", "1.5", 10), ("QQQ", "2024-04-01", "1", "2", "1", "1.5", 10)])
    rows = [row(1, 1, "SPY", series_body("SPY", {"2024-04-01": bar(c="9"), "2024-04-02": bar()}))]
    batch = ingest.load_batch(payloads_df(spark, rows), cursors_df(spark, {}))
    counts = {r.symbol: (r.inserted, r.updated) for r in upsert_counts(target, batch).collect()}
    assert counts == {"SPY": (1, 1)}
    out = {(r.symbol, str(r.price_date)): r for r in bar_upsert(target, batch, "2024-04-03 00:00:00").collect()}
    assert len(out) == 3
    assert out[("SPY", "2024-04-01")].id == 1 and out[("SPY", "2024-04-01")].close == D("9")
    assert out[("QQQ", "2024-04-01")].fetched_at is None
    assert out[("SPY", "2024-04-02")].id not in (1, 2)
    again = bar_upsert(target, ingest.load_batch(payloads_df(spark, rows), cursors_df(spark, {})).limit(0))
    assert again.count() == 2


def _scenario():
    """Three runs over two funds: a late file, a retry, a rate limit and a bad record."""
    t = dt.datetime(2024, 4, 1, 22)
    a1 = series_body("AAAA", {"2024-03-28": bar(), "2024-04-01": bar(c="101")})
    a2 = series_body("AAAA", {"2024-04-01": bar(c="102"), "2024-04-02": bar(c="103")})
    a3 = series_body("AAAA", {"2024-04-02": bar(c="104"), "2024-04-03": bar(v="")})
    b1 = series_body("BBBB", {"2024-04-01": bar(), "2024-04-02": bar(c="99")})
    b3 = series_body("BBBB", {"2024-04-03": bar(c="98")})
    return [
        (1, 1, "AAAA", 200, a1, t),
        (1, 2, "BBBB", 200, b1, t + dt.timedelta(days=3)),  # lands after later runs
        (2, 1, "AAAA", 200, a2, t + dt.timedelta(days=1)),
        (2, 2, "BBBB", 200, '{"Note": "wait"}', t + dt.timedelta(days=1, minutes=1)),
        (2, 3, "BBBB", 200, b1, t + dt.timedelta(days=1, minutes=2)),
        (3, 1, "AAAA", 200, a3, t + dt.timedelta(days=2)),
        (3, 2, "BBBB", 200, b3, t + dt.timedelta(days=2, minutes=1)),
        (3, 2, "BBBB", 200, b3, t + dt.timedelta(days=2, minutes=1)),  # landed twice
    ]


def test_odd_series_shapes_match_a_json_reader(spark):
    bodies = [
        '{"Time Series (Daily)": {"2024-04-02": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "1.5",'
        ' "5. volume": "10"}, "2024-04-03": "oops"}}',
        '{"Time Series (Daily)": {"2024-04-02": {"1. open": "1"}, "2024-04-01": {"1. open": "7"},'
        ' "2024-04-02": {"1. open": "2", "2. high": "3", "3. low": "1", "4. close": "2", "5. volume": "5"}}}',
        '{"Time Series (Daily)": {"2024-04-02": {"1. open": 5, "2. high": 6.25, "3. low": {"x": 1},'
        ' "4. close": "5", "5. volume": 1400}}}',
        '{"Time Series (Daily)": [1, 2]}',
    ]
    rows = [row(1, i + 1, "AAAA", b) for i, b in enumerate(bodies)]
    p = payloads_df(spark, rows)
    got = sorted(
        (r.request_seq, r.date_text, r.price_date, r.open, r.high, r.low, r.close, r.volume)
        for r in ingest.payload_explode(p).collect()
    )
    exp = []
    for r in as_dicts(rows):
        status, recs = brute.summarize(r)
        exp += [(r["request_seq"], t, d, *vals) for t, d, *vals, _p in recs]
    assert got == sorted(exp)
    reasons = {(r.request_seq, r.date_text): r.reason for r in ingest.bad_record_quarantine(p).collect()}
    assert reasons[(1, "2024-04-03")] == "missing_field"
    assert reasons[(3, "2024-04-02")] == "bad_number"
    assert (2, "2024-04-02") not in reasons


def test_new_ids_are_unique_for_every_date_that_parses(spark):
    days = [dt.date(1, 1, 1), dt.date(1899, 12, 31), dt.date(1900, 1, 11), dt.date(2447, 8, 11), dt.date(9999, 12, 31)]
    price = D("1.0000")
    stored = bars_df(spark, [])
    batch = spark.createDataFrame(
        [(s, d, price, price, price, price, 1) for s in ("AAAA", "BBBB", "CCCC") for d in days],
        "symbol string, price_date date, open decimal(12,4), high decimal(12,4), low decimal(12,4), close decimal(12,4), volume bigint",
    )
    ids = [r.id for r in bar_upsert(stored, batch, "2024-04-05 00:00:00").collect()]
    assert len(set(ids)) == 15 and min(ids) > 0


def test_signed_and_five_digit_years_are_no_dates(spark):
    texts = spark.createDataFrame([("+12024-4-2",), ("12024-04-02",), ("2024-4-2",), ("-2024-4-2",)], "t string")
    assert [r[0] for r in texts.select(parse_date(texts.t)).collect()] == [None, None, dt.date(2024, 4, 2), None]


def test_text_around_json_is_invalid(spark):
    good = series_body("AAAA", {"2024-04-01": bar()})
    wrong = [good + "]", good + "] any text", good + "]," + good, good + "}", "[" + good + "]", good + good, good + ",", good[:-1] + ', "x": NaN}', good[:-1] + ", 'x': 1}"]
    right = [good, f" {good}\n", good[:-1] + ', "x": [1, {"y": "]"}]}', good[:-1] + ', "x": "]} text"}']
    rows = _run([("AAAA", 200, b) for b in wrong + right])
    found = {r.request_seq: r.status for r in ingest.payload_classify(payloads_df(spark, rows)).collect()}
    assert [found[i + 1] for i in range(len(rows))] == ["invalid"] * len(wrong) + ["ok"] * len(right)
