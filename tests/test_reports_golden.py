"""Reports on a 16-bar fixture with hand-computed expected values."""

from decimal import Decimal as D

import datetime as dt
import pytest

from fundbars.operators import dimensions, models, reports, serving
from tests.fixtures import bars_df, funds_df, markets_df

AS_OF = dt.date(2024, 4, 2)
NOW = dt.datetime(2024, 4, 3, 0, 0, 0)


@pytest.fixture(scope="module")
def star(spark):
    bars = bars_df(spark)
    funds = funds_df(spark)
    stg = models.staging_measures(bars)
    fact = models.fact_build(stg, funds, dimensions.market_pick(markets_df(spark)), NOW)
    return stg, fact, funds


def test_staging_measures(star):
    stg, _, _ = star
    got = {(r.symbol, str(r.price_date)): (r.daily_change_pct, r.daily_spread_pct) for r in stg.collect()}
    assert got[("SPY", "2023-12-29")] == (D("0.5000"), D("1.9900"))
    assert got[("GLD", "2024-03-28")] == (None, D("102.0408"))
    assert got[("IVV", "2024-04-02")] == (D("0.0313"), D("1.8744"))
    assert got[("SPY", "2024-01-03")] == (D("1.0000"), D("2.9703"))
    assert dict(stg.dtypes)["daily_change_pct"] == "decimal(18,4)"


def test_daily_rank_nulls_first_and_ties(star):
    _, fact, funds = star
    daily = reports.daily_performance(fact, funds)
    rank = {(r.symbol, str(r.full_date)): r.daily_rank for r in daily.collect()}
    assert rank[("GLD", "2024-03-28")] == 1
    assert rank[("SPY", "2024-04-02")] == 1 and rank[("QQQ", "2024-04-02")] == 1
    assert rank[("VOO", "2024-04-02")] == 3
    assert rank[("IVV", "2024-04-02")] == 4
    assert rank[("GLD", "2024-04-02")] == 5
    row = daily.filter("symbol = 'SPY' and full_date = '2024-04-02'").first()
    assert row.month_name == "April    " and row.day_name == "Tuesday  "


def test_volatility_ranking(star):
    _, fact, funds = star
    vol = {r.symbol: r for r in reports.volatility_ranking(fact, funds, AS_OF).collect()}
    expect = {
        "VOO": (2, "90.9000", "80.8000", "90.9000", "12.5000", "0.0000", "2.3377", 801, 1),
        "SPY": (3, "103.0200", "100.9800", "103.0200", "1.0000", "1.7321", "3.5950", 1300, 2),
        "GLD": (3, "49.7500", "49.0000", "49.9800", "1.5306", "1.7678", "35.6840", 520, 3),
        "QQQ": (3, "206.0400", "201.8800", "206.0400", "0.0194", "2.6458", "3.5828", 2200, 4),
        "IVV": (1, "32.0100", "32.0100", "32.0100", "0.0000", None, "1.8744", 300, 5),
    }
    for sym, e in expect.items():
        r = vol[sym]
        got = (
            r.trading_days,
            str(r.latest_close),
            str(r.period_low),
            str(r.period_high),
            str(r.return_30d_pct),
            None if r.volatility_stddev is None else str(r.volatility_stddev),
            str(r.avg_spread_pct),
            int(r.avg_daily_volume),
            r.stability_rank,
        )
        assert got == e, sym


def test_benchmark_correlation(star):
    _, fact, funds = star
    corr = {r.symbol: r for r in reports.benchmark_correlation(fact, funds, AS_OF, benchmark="SPY").collect()}
    assert set(corr) == {"IVV", "VOO", "QQQ", "GLD"}
    assert (corr["IVV"].observations, corr["IVV"].correlation_vs_spy, corr["IVV"].correlation_label) == (1, None, "Ujemna")
    assert corr["IVV"].avg_daily_return == D("0.0313") and corr["IVV"].return_stddev is None
    assert (corr["VOO"].correlation_vs_spy, corr["VOO"].return_stddev) == (None, D("0.0000"))
    q = corr["QQQ"]
    assert (q.observations, q.correlation_vs_spy, q.avg_daily_return, q.return_stddev, q.correlation_label) == (
        4, D("0.9755"), D("1.1250"), D("2.1747"), "Bardzo wysoka")
    g = corr["GLD"]
    assert (g.observations, g.correlation_vs_spy, g.avg_daily_return, g.return_stddev, g.correlation_label) == (
        4, D("-0.8825"), D("0.1667"), D("1.6073"), "Ujemna")


def test_risk_vs_correlation_adds_benchmark(star):
    _, fact, funds = star
    vol = reports.volatility_ranking(fact, funds, AS_OF)
    corr = reports.benchmark_correlation(fact, funds, AS_OF, benchmark="SPY")
    rows = serving.risk_vs_correlation(vol, corr, "SPY").collect()
    spy = [r for r in rows if r.symbol == "SPY"][0]
    assert (spy.risk, spy.correlation, spy.return_size, spy.correlation_label) == (
        D("1.7321"), D("1.0000"), D("0.010000"), "Benchmark")
    assert rows[0].correlation is None  # NULL sorts first


def test_cube(star):
    _, fact, funds = star
    cube = reports.olap_cube(fact, funds)
    rows = cube.collect()
    assert len(rows) == 88
    cells = {(r.symbol, r.category, r.year, r.quarter): r for r in rows}
    a = "(wszystkie)"
    g = cells[(a, a, a, a)]
    assert (g.trading_days, g.avg_close, g.min_close, g.max_close, g.total_volume, g.avg_return_pct, g.volatility_stddev) == (
        16, D("107.8975"), D("32.0100"), D("206.0400"), D("18562"), D("0.7688"), D("1.4113"))
    b = cells[(a, "Broad Market", "2024", "2")]
    assert (b.trading_days, b.avg_close, b.total_volume, b.avg_return_pct, b.volatility_stddev) == (
        5, D("81.5420"), D("4602"), D("0.6063"), D("1.1361"))
    c = cells[("GLD", "Commodity", "2024", "1")]
    assert (c.trading_days, c.avg_close, c.avg_return_pct, c.volatility_stddev) == (2, D("49.2500"), D("-1.0000"), None)
    s = cells[("SPY", a, a, "4")]
    assert (s.trading_days, s.avg_close, s.total_volume) == (1, D("100.5000"), D("1000"))


def test_empty_fact_gives_one_grand_total(spark, star):
    _, fact, funds = star
    empty = fact.limit(0)
    rows = reports.olap_cube(empty, funds).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.trading_days, r.avg_close, r.total_volume, r.is_symbol_subtotal) == (0, None, None, 1)
    assert reports.daily_performance(empty, funds).count() == 0


def test_fact_needs_a_market(spark, star):
    stg, _, funds = star
    no_market = dimensions.market_pick(markets_df(spark), pattern="nowhere")
    assert models.fact_build(stg, funds, no_market).count() == 0


def test_cube_takes_another_label(star):
    _, fact, funds = star
    cube = reports.olap_cube(fact, funds, all_label="all")
    assert {r.symbol for r in cube.where("is_symbol_subtotal = 1").select("symbol").distinct().collect()} == {"all"}
