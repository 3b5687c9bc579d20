"""Calendar, market and versioned fund dimension."""

import datetime as dt

import pytest

from fundbars.operators import dimensions as dims
from fundbars.operators import models
from fundbars.sources.schemas import FUND_SNAPSHOTS, FUND_VERSIONS
from tests import brute
from tests.fixtures import bars_df, funds_df, markets_df

ATTRS = ("etf_name", "category", "index_tracked", "currency")


def test_calendar_rows_and_edges(spark):
    cal = dims.calendar_dim(spark)
    assert cal.count() == 4018
    days = {str(r.full_date): r for r in cal.filter("full_date in ('2021-01-03', '2024-12-30')").collect()}
    a = days["2021-01-03"]
    assert (a.date_key, a.week, a.day_of_week, a.is_weekend, a.is_trading_day, a.year) == (20210103, 53, 0, True, True, 2021)
    assert a.day_name == "Sunday   " and a.month_name == "January  "
    b = days["2024-12-30"]
    assert (b.week, b.year, b.quarter, b.day_of_week, b.is_weekend) == (1, 2024, 4, 1, False)


def test_market_pick_any_case_lowest_key(spark):
    m = markets_df(spark, [
        (7, "xNySe-2", "n", "c", "t", "09:30:00", "16:00:00", "USD"),
        (3, "NYSEC", "n", "c", "t", "09:30:00", "16:00:00", "USD"),
        (1, "LNX", "n", "c", "t", "09:30:00", "16:00:00", "USD"),
    ])
    assert [tuple(r) for r in dims.market_pick(m).collect()] == [(3, "NYSEC")]


def _snap(spark, rows):
    data = [(dt.date.fromisoformat(d), s, n, c, i, cur) for d, s, n, c, i, cur in rows]
    return spark.createDataFrame(data, FUND_SNAPSHOTS)


def test_scd2_change_closes_and_opens(spark):
    funds = funds_df(spark)
    snap = _snap(spark, [("2024-04-01", "QQQ", "Tech Fund", "Growth", "Tech 100", "USD")])
    assert {r.symbol: r.change for r in dims.scd2_changes(funds, snap).collect()} == {"QQQ": "changed"}
    merged = {r.etf_key: r for r in dims.scd2_merge(funds, snap).collect()}
    assert len(merged) == 6
    assert (merged[2].valid_to, merged[2].is_current) == (dt.date(2024, 4, 1), False)
    assert (merged[6].symbol, merged[6].category, merged[6].valid_from, merged[6].valid_to, merged[6].is_current) == (
        "QQQ", "Growth", dt.date(2024, 4, 1), None, True)
    # The full fact repeats QQQ's bars per version; the point-in-time fact does not.
    dim = dims.scd2_merge(funds, snap)
    stg = models.staging_measures(bars_df(spark))
    m = dims.market_pick(markets_df(spark))
    assert models.fact_build(stg, dim, m).count() == 20
    assert models.fact_build_pit(stg, dim, m).count() == 16


@pytest.mark.parametrize(
    "row, expected",
    [
        (("2024-04-01", "QQQ", "Tech Fund", "Technology", "Tech 100", "USD"), "unchanged"),
        (("2024-04-01", "QQQ", "Tech Fund ", "Technology", "Tech 100", "USD"), "changed"),
        (("2024-04-01", "QQQ", "TECH FUND", "Technology", "Tech 100", "USD"), "changed"),
        (("2024-04-01", "QQQ", "Tech Fund", "Technology", None, "USD"), "changed"),
        (("2024-04-01", "NEWW", "New Fund", "Bonds", None, None), "new"),
    ],
)
def test_scd2_labels(spark, row, expected):
    assert dims.scd2_changes(funds_df(spark), _snap(spark, [row])).first().change == expected


def test_scd2_null_equals_null_and_reapply_is_noop(spark):
    funds = funds_df(spark, [(1, "AAAA", "A", "Bonds", None, None)])
    snap = _snap(spark, [("2024-04-01", "AAAA", "A", "Bonds", None, None), ("2024-04-01", "AAAA", "A", "Bonds", None, None)])
    assert dims.scd2_changes(funds, snap).first().change == "unchanged"
    changed = _snap(spark, [("2024-04-01", "AAAA", "A", "Equity", None, None)])
    once = dims.scd2_merge(funds, changed)
    twice = dims.scd2_merge(once, changed)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_scd2_replay_matches_sequential_model(spark):
    funds = funds_df(spark, [(1, "AAAA", "A", "Bonds", None, "USD"), (2, "BBBB", "B", "Tech", "X", "USD")])
    rows = [
        ("2024-01-01", "AAAA", "A", "Bonds", None, "USD"),
        ("2024-02-01", "AAAA", "A", "Equity", None, "USD"),
        ("2024-03-01", "AAAA", "A", "Bonds", None, "USD"),  # change back opens a version
        ("2024-02-01", "BBBB", "B", "Tech", "X", "USD"),
        ("2024-04-01", "BBBB", "B ", "Tech", "X", "USD"),  # trailing space is a change
        ("2024-03-01", "CCCC", "C", "Gold", None, None),  # new fund
        ("2024-04-01", "CCCC", "C", "Gold", None, None),
    ]
    got = sorted((r.asDict() for r in dims.scd2_replay(funds, _snap(spark, rows)).collect()), key=lambda v: v["etf_key"])
    start = [r.asDict() for r in funds.collect()]
    exp = brute.scd2_apply(start, [(dt.date.fromisoformat(d), s, (n, c, i, cur)) for d, s, n, c, i, cur in rows])
    assert got == sorted(exp, key=lambda v: v["etf_key"])
    assert len(got) == 6


def test_fund_seed_insert_adds_missing_funds_once(spark):
    funds = funds_df(spark, [(10, "AAAA", "A", "Bonds", None, "USD")])
    snap = _snap(spark, [
        ("2024-02-01", "ZZZZ", "Z", "Gold", None, None),
        ("2024-01-01", "ZZZZ", "Z first", "Gold", None, None),
        ("2024-01-01", "MMMM", "M", "Tech", "Idx", "USD"),
        ("2024-01-01", "AAAA", "A2", "Bonds", None, "USD"),
    ])
    out = {r.symbol: r for r in dims.fund_seed_insert(funds, snap).collect()}
    assert (out["MMMM"].etf_key, out["ZZZZ"].etf_key) == (11, 12)
    assert (out["ZZZZ"].etf_name, out["ZZZZ"].valid_from, out["ZZZZ"].is_current) == ("Z first", dt.date(2024, 1, 1), True)
    assert out["AAAA"].etf_name == "A"
    again = dims.fund_seed_insert(dims.fund_seed_insert(funds, snap), snap)
    assert again.count() == 3


def test_fund_version_asof_half_open(spark):
    dim = spark.createDataFrame(
        [
            (1, "AAAA", "A", "Bonds", None, None, dt.date(2024, 1, 1), dt.date(2024, 3, 1), False),
            (2, "AAAA", "A", "Equity", None, None, dt.date(2024, 3, 1), dt.date(2024, 3, 1), False),
            (3, "AAAA", "A", "Gold", None, None, dt.date(2024, 3, 1), None, True),
        ],
        FUND_VERSIONS,
    )
    bars = bars_df(spark, [("AAAA", "2024-02-29", "1", "1", "1", "1", 1), ("AAAA", "2024-03-01", "1", "1", "1", "1", 1),
                           ("BBBB", "2024-03-01", "1", "1", "1", "1", 1)])
    got = sorted((r.symbol, str(r.price_date), r.etf_key) for r in dims.fund_version_asof(bars, dim).collect())
    assert got == [("AAAA", "2024-02-29", 1), ("AAAA", "2024-03-01", 3), ("BBBB", "2024-03-01", None)]
