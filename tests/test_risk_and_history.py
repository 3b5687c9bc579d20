"""Falls, correlations, groups, bar versions and placeholder funds; all rows are made up."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from fundbars import catalog
from fundbars.operators import dimensions, history
from fundbars.sources.schemas import FUND_VERSIONS
from tests import brute
from tests.payloads import bar, payloads_df, row, series_body

DAY = dt.date(2026, 1, 1)


def _bars(spark, closes):
    """Bars with these (symbol, day, close)."""
    rows = [(s, DAY + dt.timedelta(d), Decimal(c)) for s, d, c in closes]
    return spark.createDataFrame(rows, "symbol string, price_date date, close decimal(12,4)")


def _fall(days):
    """The deepest fall of one fund, day by day."""
    days = [(d, Decimal(c)) for d, c in sorted(days) if Decimal(c) > 0]
    worst, peak, peak_day = (Decimal(1), None, None, None), Decimal(0), None
    for d, c in days:
        if c >= peak:
            peak, peak_day = c, d
        elif c / peak < worst[0]:
            worst = (c / peak, peak_day, d, peak)
    if worst[1] is None:
        return (Decimal("0.0000"), None, None, None)
    back = next((d for d, c in days if d > worst[2] and c >= worst[3]), None)
    pct = (100 * (worst[0] - 1)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return (pct, *(None if d is None else DAY + dt.timedelta(d) for d in (worst[1], worst[2], back)))


def _index(bars, versions):
    """Category index of (symbol, date, close) and (symbol, category, from, to), bar by bar."""
    last, returns, level = {}, defaultdict(list), defaultdict(lambda: 100.0)
    for day, symbol, close in sorted((d, s, c) for s, d, c in bars if c > 0):
        if symbol in last:
            for category in {c for s, c, low, high in versions if s == symbol and low <= day and (high is None or day < high)}:
                returns[category, day].append(float(close / last[symbol]) - 1)
        last[symbol] = close
    found = {}
    for (category, day), of_day in sorted(returns.items()):
        level[category] *= 1 + sum(of_day) / len(of_day)
        found[category, day] = (len(of_day), pytest.approx(level[category], rel=1e-9))
    return found


def _as_index(rows):
    return {(r.category, r.price_date): (r.members, r.index_level) for r in rows.collect()}


def test_category_index_of_stored_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    bars = con.execute(f"SELECT symbol, price_date, close FROM read_parquet('{root}/price_bars.parquet')").fetchall()
    versions = con.execute(f"SELECT symbol, category, valid_from, valid_to FROM read_parquet('{root}/fund_versions.parquet')").fetchall()
    assert _as_index(catalog.category_index(spark, root)) == _index(bars, versions)


def _versions(rows):
    """Versions of every session, one response after the other."""
    seen = defaultdict(list)
    for key, r in sorted(brute.distinct_requests(rows).items()):
        for _, d, *values, _ in brute.summarize(r)[1]:
            if d is not None and None not in values and (key, tuple(values)) not in seen[r["symbol"], d]:
                seen[r["symbol"], d].append((key, tuple(values)))
    out = set()
    for session, records in seen.items():
        runs = []
        for (run, _), values in records:
            if runs and runs[-1][0] == values:
                runs[-1][2], runs[-1][3] = run, runs[-1][3] + 1
            else:
                runs.append([values, run, run, 1])
        out |= {(*session, i, *v, a, b, n, i == len(runs)) for i, (v, a, b, n) in enumerate(runs, 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bar_versions_equal_a_walk_through_all_responses(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    cursor = duckdb.connect().execute(f"SELECT * FROM read_parquet('{root}/quote_payloads.parquet')")
    names = [d[0] for d in cursor.description]
    expected = _versions([dict(zip(names, r)) for r in cursor.fetchall()])
    found = catalog.bar_version_history(spark, root).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_return_to_earlier_values_is_a_new_version_and_copies_count_once(spark):
    prices = [1, 1, 2, 2, 1, 3, 1]
    rows = [row(run, 1, "AAAA", series_body("AAAA", {"2026-01-05": bar(c=str(p))})) for run, p in enumerate(prices)]
    found = history.bar_version_history(payloads_df(spark, rows + rows[2:5])).orderBy("version_no").collect()
    assert [(r.version_no, int(r.close), r.first_run_id, r.last_run_id, r.responses, r.is_latest) for r in found] == [
        (1, 1, 0, 1, 2, False), (2, 2, 2, 3, 2, False), (3, 1, 4, 4, 1, False), (4, 3, 5, 5, 1, False), (5, 1, 6, 6, 1, True),
    ]


def test_placeholders_take_defaults_and_are_inserted_once(spark):
    known = spark.createDataFrame([(7, "AAAA", "A", "Bonds", None, None, DAY, None, False)], FUND_VERSIONS)
    bars = spark.createDataFrame([(s, DAY + dt.timedelta(d)) for s, d in [("ZZZZ", 3), ("ZZZZ", 1), ("aaaa", 0), ("AAAA", 0)]], "symbol string, price_date date")
    new = dimensions.placeholder_funds(bars, known)
    assert [tuple(r) for r in new.orderBy("etf_key").collect()] == [
        (8, "ZZZZ", "ZZZZ", "Unknown", None, "USD", DAY + dt.timedelta(1), None, True),
        (9, "aaaa", "aaaa", "Unknown", None, "USD", DAY, None, True),
    ]
    assert dimensions.placeholder_funds(bars, known.union(new)).count() == 0
    assert dimensions.placeholder_funds(bars, known.limit(0)).agg(F.max("etf_key")).first()[0] == 3


def test_new_keys_need_no_window_over_all_rows(spark):
    known = spark.createDataFrame([], FUND_VERSIONS)
    rows = spark.range(10).select(F.col("id").cast("string").alias("symbol"))
    plan = dimensions.with_new_keys(rows, known, "etf_key", ["symbol"])._jdf.queryExecution().executedPlan().toString()
    assert "row_number" not in plan


def test_backfill_impact_compares_both_rankings(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = {tuple(r)[:3]: r for r in catalog.backfill_impact(spark, root).collect()}
    stored = {tuple(r)[:3]: r for r in catalog.volatility_ranking(spark, root).collect()}
    assert stored.keys() <= found.keys() and any(r.changed for r in found.values())
    for key, r in found.items():
        was = stored.get(key)
        assert (r.trading_days_stored, r.stability_rank_stored) == ((was.trading_days, was.stability_rank) if was else (None, None))
        assert r.changed == any(r[i] != r[i + 1] for i in range(3, 11, 2))
