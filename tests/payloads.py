"""Builders for small landed-payload tables (all responses are made up for tests)."""

from __future__ import annotations

import datetime as dt
import json

from fundbars.sources.schemas import LOAD_CURSORS, QUOTE_PAYLOADS

BASE = dt.datetime(2024, 4, 2, 22, 0, 0)


def series_body(symbol: str, bars: dict[str, tuple]) -> str:
    """A good response body; each bar is (open, high, low, close, volume) as given (None drops a field)."""
    names = ("1. open", "2. high", "3. low", "4. close", "5. volume")
    series = {}
    for day, values in bars.items():
        rec = {}
        for name, v in zip(names, values):
            if v is not _MISSING:
                rec[name] = v
        series[day] = rec
    return json.dumps({"Meta Data": {"2. Symbol": symbol.lower()}, "Time Series (Daily)": series})


class _Missing:
    pass


_MISSING = _Missing()
MISSING = _MISSING


def bar(o="100", h="101", lo="99", c="100.5", v="1000"):
    return (o, h, lo, c, v)


def row(run, seq, symbol, body, status=200, landed=None):
    landed = landed or BASE + dt.timedelta(days=run, minutes=seq)
    return (run, seq, symbol, status, body, landed)


def payloads_df(spark, rows):
    return spark.createDataFrame(rows, QUOTE_PAYLOADS)


def cursors_df(spark, cursors: dict[str, str]):
    rows = [(s, dt.date.fromisoformat(d), None) for s, d in cursors.items()]
    return spark.createDataFrame(rows, LOAD_CURSORS)


def as_dicts(rows):
    cols = ("run_id", "request_seq", "symbol", "http_status", "body", "landed_at")
    return [dict(zip(cols, r)) for r in rows]
