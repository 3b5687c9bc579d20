"""Straightforward single-machine models of the warehouse rules.

Tests compare the Spark operators with these: plain Python, one request at
a time, written for clarity rather than speed.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

SERIES = "Time Series (Daily)"
FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
_DATE = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})$")
_INT = re.compile(r"^\s*[+-]?\d+\s*$")
Q4 = Decimal("0.0001")


def classify(http_status, body):
    if http_status >= 400:
        return "http_error", None
    if body is None:
        return "invalid", None
    try:
        obj = json.loads(body)
    except ValueError:
        return "invalid", None
    if not isinstance(obj, dict):
        return "invalid", None
    if "Note" in obj or "Information" in obj:
        return "rate_limited", None
    if "Error Message" in obj:
        return "api_error", None
    if SERIES not in obj:
        return "invalid", None
    series = obj[SERIES]
    return "ok", series if isinstance(series, dict) else {}


def parse_date(text):
    m = _DATE.match(text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def _text(v):
    """A field as the text a JSON reader sees: strings as is, numbers as written."""
    if isinstance(v, bool) or v is None:
        return None if v is None else json.dumps(v)
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return v if isinstance(v, str) else json.dumps(v)


def parse_price(v):
    v = _text(v)
    if not isinstance(v, str) or not v.strip():
        return None
    try:
        d = Decimal(v.strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    d = d.quantize(Q4, rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal("100000000") else None


def parse_volume(v):
    v = _text(v)
    if not isinstance(v, str) or not _INT.match(v):
        return None
    return int(v)


def records(series):
    """(date_text, price_date, open, high, low, close, volume, fields_present) per entry."""
    out = []
    for text, rec in series.items():
        rec = rec if isinstance(rec, dict) else {}
        vals = [parse_price(rec.get(f)) for f in FIELDS[:4]] + [parse_volume(rec.get(FIELDS[4]))]
        out.append((text, parse_date(text), *vals, all(f in rec for f in FIELDS)))
    return out


def distinct_requests(payload_rows):
    """One row per (run_id, request_seq) from dicts with the payload columns."""
    seen = {}
    for r in payload_rows:
        seen.setdefault((r["run_id"], r["request_seq"]), r)
    return seen


def summarize(r):
    status, series = classify(r["http_status"], r["body"])
    recs = records(series) if status == "ok" else []
    return status, recs


def fails(status, recs, cursor):
    if status != "ok":
        return True
    for text, d, *vals, _present in recs:
        if d is None:
            return True
        if any(v is None for v in vals) and (cursor is None or d > cursor):
            return True
    return False


def run_cutoff(payload_rows, cursors):
    """Kept (run_id, request_seq) -> symbol with static cursors, plus per-run status."""
    reqs = distinct_requests(payload_rows)
    by_run = defaultdict(list)
    for key, r in reqs.items():
        by_run[key[0]].append(r)
    kept, status_rows = {}, {}
    for run, rs in by_run.items():
        rs.sort(key=lambda r: r["request_seq"])
        first = None
        for r in rs:
            status, recs = summarize(r)
            if fails(status, recs, cursors.get(r["symbol"])):
                first = (r["request_seq"], "bad_record" if status == "ok" else status)
                break
            kept[(run, r["request_seq"])] = r["symbol"]
        outcome = "complete" if first is None else ("rate_limited" if first[1] == "rate_limited" else "failed")
        status_rows[run] = (len(rs), sum(1 for k in kept if k[0] == run), first, outcome)
    return kept, status_rows


def load_batch(payload_rows, cursors):
    kept, _ = run_cutoff(payload_rows, cursors)
    reqs = distinct_requests(payload_rows)
    best = {}
    for key in sorted(kept):
        r = reqs[key]
        status, recs = summarize(r)
        cur = cursors.get(r["symbol"])
        for text, d, *vals, _present in recs:
            if d is None or any(v is None for v in vals):
                continue
            if cur is not None and d <= cur:
                continue
            best[(r["symbol"], d)] = (tuple(vals), key)
    return best


def replay(payload_rows, bars, cursors, order="run"):
    """Apply requests one at a time; returns (bars, cursors, per-run stats)."""
    reqs = distinct_requests(payload_rows)
    if order == "run":
        keys = sorted(reqs)
    else:
        keys = sorted(reqs, key=lambda k: (reqs[k]["landed_at"], k[0], k[1]))
    bars = dict(bars)
    original = set(bars)
    cursors = dict(cursors)
    failed_runs = {}
    stats = defaultdict(lambda: [0, 0, 0, 0, None])
    for key in keys:
        run, seq = key
        r = reqs[key]
        st = stats[run]
        st[0] += 1
        if run in failed_runs and failed_runs[run] < seq:
            continue
        status, recs = summarize(r)
        cur = cursors.get(r["symbol"])
        if fails(status, recs, cur):
            failed_runs[run] = min(failed_runs.get(run, seq), seq)
            if st[4] is None or seq < st[4][0]:
                st[4] = (seq, status)
            continue
        st[1] += 1
        loaded = [rec for rec in recs if cur is None or rec[1] > cur]
        for text, d, *vals, _p in loaded:
            k = (r["symbol"], d)
            if k in original:
                st[3] += 1
            else:
                st[2] += 1
            bars[k] = tuple(vals)
        if loaded:
            cursors[r["symbol"]] = max(rec[1] for rec in loaded)
    return bars, cursors, stats


def scd2_apply(versions, snapshot_rows):
    """versions: list of dicts; snapshot_rows: list of (date, symbol, attrs tuple)."""
    versions = [dict(v) for v in versions]
    attrs = ("etf_name", "category", "index_tracked", "currency")
    by_date = defaultdict(dict)
    for d, sym, a in snapshot_rows:
        prev = by_date[d].get(sym)
        by_date[d][sym] = a if prev is None else min(prev, a, key=lambda t: tuple((x is not None, x) for x in t))
    key = max((v["etf_key"] for v in versions), default=0)
    for d in sorted(by_date):
        added = []
        for sym in sorted(by_date[d]):
            a = by_date[d][sym]
            cur = [v for v in versions if v["symbol"] == sym and v["is_current"] is True]
            if not cur:
                added.append((sym, a))
            elif any(tuple(v[x] for x in attrs) != a for v in cur):
                for v in cur:
                    v["valid_to"], v["is_current"] = d, False
                added.append((sym, a))
        for sym, a in added:
            key += 1
            versions.append(
                {"etf_key": key, "symbol": sym, **dict(zip(attrs, a)), "valid_from": d, "valid_to": None, "is_current": True}
            )
    return versions


def late_landings(payload_rows):
    reqs = distinct_requests(payload_rows)
    out = {}
    for key, r in reqs.items():
        later = {
            k[0]
            for k, o in reqs.items()
            if o["symbol"] == r["symbol"] and k[0] > key[0] and o["landed_at"] < r["landed_at"]
        }
        if later:
            out[key] = len(later)
    return out


def complete_landed(payload_rows):
    """Latest complete record per (symbol, date) over all 'ok' responses: values and (run, seq)."""
    best = {}
    reqs = distinct_requests(payload_rows)
    for key in sorted(reqs):
        status, recs = summarize(reqs[key])
        if status != "ok":
            continue
        for text, d, *vals, _p in recs:
            if d is not None and all(v is not None for v in vals):
                best[(reqs[key]["symbol"], d)] = (tuple(vals), key)
    return best
