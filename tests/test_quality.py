"""Data-quality checks on clean and seeded-defect inputs."""

import datetime as dt
import itertools
import os

from fundbars.operators import dimensions, models, quality, reports
from fundbars.sources.schemas import FUND_VERSIONS, LOAD_CURSORS
from tests.fixtures import GOLDEN_BARS, bars_df, funds_df, markets_df


def _star(spark, rows=GOLDEN_BARS):
    bars = bars_df(spark, rows)
    funds = funds_df(spark)
    stg = models.staging_measures(bars)
    fact = models.fact_build(stg, funds, dimensions.market_pick(markets_df(spark)), "2024-04-03 00:00:00")
    return bars, funds, stg, fact


def test_column_tests_pass_on_clean_data(spark):
    _, funds, stg, fact = _star(spark)
    rows = quality.dq_column_tests(stg, fact, funds.select("symbol")).collect()
    assert len(rows) == 9 and all(r.passed for r in rows)


def test_orphans_and_accepted_values(spark):
    rows = GOLDEN_BARS + [("SPY", "2019-12-31", "1", "1", "1", "1", 1), ("XXX", "2024-04-02", "1", "1", "1", "1", 1)]
    bars, funds, stg, fact = _star(spark, rows)
    assert fact.count() == 16
    orphans = {(r.symbol, str(r.price_date)): (r.outside_calendar, r.unknown_symbol) for r in quality.orphan_bars(bars, funds).collect()}
    assert orphans == {("SPY", "2019-12-31"): (True, False), ("XXX", "2024-04-02"): (False, True)}
    tests = {(r.column_name, r.test): r.failures for r in quality.dq_column_tests(stg, fact, ["SPY", "QQQ", "VOO", "IVV", "GLD"]).collect()}
    assert tests[("symbol", "accepted_values")] == 1


def catalog_constraints(spark, data_dir):
    from fundbars import catalog

    return catalog.dq_constraints(spark, os.path.join(data_dir, "sf0.001"))


def test_constraints_count_seeded_defects(spark):
    bars, funds, _, _ = _star(spark)
    dup_funds = funds.unionByName(funds.limit(1)).unionByName(
        spark.createDataFrame([(9, "TOOLONGSYMBOL", "x" * 101, "c", None, None, dt.date(2024, 1, 1), None, True)], FUND_VERSIONS)
    )
    cursors = spark.createDataFrame([("SPY", dt.date(2024, 4, 2), None), ("SPY", None, None)], LOAD_CURSORS)
    fact = models.fact_build(models.staging_measures(bars), dup_funds, dimensions.market_pick(markets_df(spark)))
    out = {(r.table_name, r.rule, r.column_name): r.violations
           for r in quality.dq_constraints(bars, cursors, dup_funds, markets_df(spark), fact).collect()}
    assert out[("fund_versions", "primary_key", "etf_key")] == 1
    assert out[("fund_versions", "max_length_10", "symbol")] == 1
    assert out[("fund_versions", "max_length_100", "etf_name")] == 1
    assert out[("load_cursors", "primary_key", "symbol")] == 1
    assert out[("load_cursors", "not_null", "last_loaded_date")] == 1
    assert out[("fact_prices", "unique", "date_key,etf_key")] == 5  # the duplicated SPY version repeats its 5 bars
    assert out[("fact_prices", "precision_8_4", "daily_spread_pct")] == 0
    assert out[("price_bars", "unique", "symbol,price_date")] == 0


def test_constraints_follow_the_references_of_the_fact(spark):
    bars, funds, _, fact = _star(spark)
    keys = [(20240402, 1, 1), (20240402, 77, 1), (20240403, 77, 8), (20241399, 2, None), (20391231, None, 1), (None, 3, 1)]
    rows = spark.createDataFrame(keys, "date_key int, etf_key bigint, market_key bigint")
    fact = rows.join(fact.drop("date_key", "etf_key", "market_key").limit(1))
    cursors = spark.createDataFrame([], LOAD_CURSORS)
    out = {r.column_name: (r.violations, r.passed) for r in quality.dq_constraints(bars, cursors, funds, markets_df(spark), fact).where("rule = 'foreign_key'").collect()}
    assert out == {"etf_key": (2, False), "market_key": (1, False), "date_key": (2, False)}


def test_constraints_read_each_table_once_and_shuffle_once_per_row(spark, data_dir):
    df = catalog_constraints(spark, data_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 5 and plan.count("Aggregate [rule") == 2


def test_cursor_consistency_states(spark):
    bars = bars_df(spark, [("AAAA", "2024-04-02", "1", "1", "1", "1", 1), ("BBBB", "2024-04-02", "1", "1", "1", "1", 1),
                           ("CCCC", "2024-04-02", "1", "1", "1", "1", 1), ("DDDD", "2024-04-02", "1", "1", "1", "1", 1)])
    cursors = spark.createDataFrame(
        [(s, dt.date.fromisoformat(d), None) for s, d in
         [("AAAA", "2024-04-02"), ("BBBB", "2024-04-05"), ("CCCC", "2024-04-01"), ("EEEE", "2024-04-01")]],
        LOAD_CURSORS,
    )
    got = {r.symbol: (r.state, r.bars) for r in quality.cursor_consistency(cursors, bars).collect()}
    assert got == {"AAAA": ("aligned", 1), "BBBB": ("behind", 1), "CCCC": ("ahead", 1), "DDDD": ("no_cursor", 1), "EEEE": ("no_bars", 0)}


def _pairs_overlap(vs):
    def span(v):
        f, t = v
        return f, t or dt.date(9999, 12, 31)
    n = 0
    for a, b in itertools.combinations(vs, 2):
        (fa, ta), (fb, tb) = span(a), span(b)
        if fa < ta and fb < tb and max(fa, fb) < min(ta, tb):
            n += 1
    return n


def test_version_integrity_overlaps_match_pairwise_count(spark):
    d = dt.date
    versions = {
        "AAAA": [(d(2024, 1, 1), d(2024, 2, 1)), (d(2024, 2, 1), None)],
        "BBBB": [(d(2024, 1, 1), None), (d(2024, 3, 1), None), (d(2024, 2, 1), d(2024, 2, 1)), (d(2024, 1, 15), d(2024, 4, 1))],
        "CCCC": [(d(2024, 1, 1), d(2024, 3, 1)), (d(2024, 1, 1), d(2024, 2, 1)), (d(2024, 5, 1), d(2024, 4, 1))],
    }
    rows, key = [], 0
    for sym, vs in versions.items():
        for f, t in vs:
            key += 1
            rows.append((key, sym, "n", "c", None, None, f, t, t is None))
    dim = spark.createDataFrame(rows, FUND_VERSIONS)
    got = {r.symbol: r for r in quality.fund_version_integrity(dim).collect()}
    for sym, vs in versions.items():
        assert got[sym].overlaps == _pairs_overlap(vs), sym
    assert got["AAAA"].ok and not got["BBBB"].ok
    assert got["CCCC"].backwards == 1 and got["BBBB"].open_versions == 2


def test_cube_levels_sum_to_grand_total(spark):
    _, funds, _, fact = _star(spark)
    rows = quality.cube_consistency(reports.olap_cube(fact, funds)).collect()
    assert len(rows) == 16 and all(r.matches_total for r in rows)


def test_constraints_on_stored_tables_match_direct_counts(spark, data_dir):
    import os

    import duckdb

    from fundbars import catalog

    root = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    for t in ("price_bars", "load_cursors", "fund_versions", "markets"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")

    def one(sql):
        return con.execute(sql).fetchone()[0]

    got = {(r.table_name, r.rule, r.column_name): r.violations for r in catalog.dq_constraints(spark, root).collect()}
    assert got[("price_bars", "unique", "symbol,price_date")] == one(
        "SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) n FROM price_bars GROUP BY symbol, price_date)")
    assert got[("price_bars", "primary_key", "id")] == one("SELECT count(*) - count(DISTINCT id) FROM price_bars")
    assert got[("price_bars", "max_length_10", "symbol")] == one("SELECT count(*) FROM price_bars WHERE length(symbol) > 10")
    assert got[("fund_versions", "max_length_100", "etf_name")] == one(
        "SELECT count(*) FROM fund_versions WHERE length(etf_name) > 100")
    assert got[("fund_versions", "not_null", "category")] == one("SELECT count(*) FROM fund_versions WHERE category IS NULL")
    assert got[("markets", "unique", "market_code")] == one("SELECT count(*) - count(DISTINCT market_code) FROM markets")
    fact_rows = catalog.fact_build(spark, root).count()
    assert got[("fact_prices", "not_null", "close")] == 0 and fact_rows > 0
    assert got[("fact_prices", "foreign_key", "market_key")] == 0


def test_bar_sanity_counts_each_anomaly(spark):
    rows = [
        ("AAAA", "2024-04-01", "0", "2", "0", "1", 10),  # zero open
        ("AAAA", "2024-04-02", "1", "1.5", "1", "2", 0),  # high below close, zero volume
        ("AAAA", "2024-04-03", "2", "3", "2.5", "2.2", 5),  # low above open and close
        ("AAAA", "2024-04-04", "2", "1", "3", "2", 5),  # high below low (and below body, low above body)
        ("BBBB", "2024-04-01", "1", "2", "0.5", "1.5", 5),
    ]
    got = {r.symbol: tuple(r)[1:] for r in quality.bar_sanity(bars_df(spark, rows)).collect()}
    assert got == {"AAAA": (4, 1, 1, 2, 2, 1), "BBBB": (1, 0, 0, 0, 0, 0)}
