"""The whole jobs: model refresh and the weekday run."""

import os

import pytest

from fundbars import catalog
from pyspark.sql import functions as F

from fundbars.operators import dimensions, models, quality
from fundbars.plans.refresh import DataTestsFailed, mart_path, read_fact, refresh_changed_months, warehouse_refresh
from fundbars.sources.tables import Tables
from tests.fixtures import bars_df, funds_df, markets_df


def test_refresh_publishes_marts_then_tests(spark, scratch_dir):
    bars, funds, markets = bars_df(spark), funds_df(spark), markets_df(spark)
    result = warehouse_refresh(spark, bars, funds, markets, scratch_dir, "2024-04-02", "2024-04-03 00:00:00", "SPY")
    rows = {r.name: r for r in result.summary.collect()}
    assert rows["fact_prices"].rows == 16 and rows["olap_cube"].rows == 88
    assert rows["volatility_ranking"].rows == 5 and rows["benchmark_correlation"].rows == 4
    assert rows["daily_performance"].rows == 16
    tests = [r for r in rows.values() if r.kind == "test"]
    assert len(tests) == 9 and all(r.passed for r in tests)
    result.raise_for_failures()
    assert read_fact(spark, scratch_dir).select("month").distinct().count() == 4
    # Replaced in full: a second refresh over fewer bars leaves no trace of the first.
    again = warehouse_refresh(spark, bars.filter("symbol = 'SPY'"), funds, markets, scratch_dir, "2024-04-02", None, "SPY")
    assert {r.name: r.rows for r in again.summary.collect()}["fact_prices"] == 5
    assert spark.read.parquet(mart_path(scratch_dir, "daily_performance")).count() == 5


def test_refresh_reports_failed_tests_after_writing(spark, scratch_dir):
    from tests.fixtures import GOLDEN_BARS

    bars = bars_df(spark, GOLDEN_BARS + [("XXX", "2024-04-02", "1", "1", "1", "1", 1)])
    result = warehouse_refresh(spark, bars, funds_df(spark), markets_df(spark), scratch_dir, "2024-04-02", None, "SPY")
    assert os.path.isdir(mart_path(scratch_dir, "olap_cube"))
    with pytest.raises(DataTestsFailed):
        result.raise_for_failures()


def test_refresh_on_stored_tables_matches_the_queries(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    summary = {r.name: r for r in catalog.warehouse_refresh(spark, root).collect()}
    assert summary["fact_prices"].rows == catalog.fact_build(spark, root).count()
    assert summary["olap_cube"].rows == catalog.olap_cube(spark, root).count()
    assert summary["volatility_ranking"].rows == catalog.volatility_ranking(spark, root).count()
    tests = {f"{r.model}.{r.column_name}.{r.test}": r.failures for r in catalog.dq_column_tests(spark, root).collect()}
    assert {n: r.rows for n, r in summary.items() if r.kind == "test"} == tests


def test_daily_run_equals_merge_load_and_refresh(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    summary = {r.name: r for r in catalog.daily_warehouse_run(spark, root).collect()}
    loaded = catalog.incremental_bar_load(spark, root)
    dim = catalog.scd2_merge(spark, root)
    t = Tables(spark, root)
    fact = models.fact_build(models.staging_measures(loaded.withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))),
                             dim, dimensions.market_pick(t.markets))
    assert summary["fact_prices"].rows == fact.count()
    runs = sum(r.rows for n, r in summary.items() if n.startswith("runs."))
    assert runs == catalog.run_load_summary(spark, root).count()
    unknown = quality.orphan_bars(loaded, dim).filter("unknown_symbol").select("symbol").distinct().count()
    assert summary["stg_prices.symbol.accepted_values"].rows == unknown


REPORTS = ("daily_performance", "volatility_ranking", "benchmark_correlation", "olap_cube")


def _marts(spark, root):
    found = {n: sorted(map(str, spark.read.parquet(mart_path(root, n)).collect())) for n in REPORTS}
    return found | {"fact_prices": sorted(map(str, read_fact(spark, root).drop("loaded_at").collect()))}


def _files(root):
    """Stored files of each month of the fact, with the time they were written."""
    found = {}
    for folder, _, names in os.walk(mart_path(root, "fact_prices")):
        for n in names:
            if n.endswith(".parquet"):
                found.setdefault(os.path.basename(folder), set()).add((n, os.stat(os.path.join(folder, n)).st_mtime_ns))
    return found


@pytest.mark.parametrize("months", [None, [202403, 202404]])
def test_refresh_of_changed_months_equals_a_full_one(spark, scratch_dir, months):
    from tests.fixtures import GOLDEN_BARS

    dims = funds_df(spark), markets_df(spark)
    args = ("2024-04-02", "2024-04-03 00:00:00", "SPY")
    one, full = f"{scratch_dir}/one", f"{scratch_dir}/full"
    warehouse_refresh(spark, bars_df(spark), *dims, one, *args)
    before = _files(one)
    assert len(before) == 4

    # One more session, one changed close in the last month, and one bar of an unknown fund.
    last = max(i for i, b in enumerate(GOLDEN_BARS) if b[0] == "SPY")
    symbol, day, o, h, lo, c, v = GOLDEN_BARS[last]
    rows = [b for i, b in enumerate(GOLDEN_BARS) if i != last]
    rows += [(symbol, day, o, h, lo, o, v), ("SPY", "2024-04-03", "5", "7", "4", "6", 9), ("XXX", "2024-03-01", "1", "1", "1", "1", 1)]
    bars = bars_df(spark, rows)
    result = refresh_changed_months(spark, bars, *dims, one, *args, months=months)
    versions = dims[0].where("symbol = 'SPY'").count()
    got = {str(r.month): (r.added, r.changed) for r in result.months.collect()}
    month = f"{day[:7]}-01"
    assert got.pop("2024-04-01") == (versions, versions if month == "2024-04-01" else 0)
    assert set(got.values()) <= {(0, 0), (0, versions)} and len(got) == 3
    assert result.failed_tests == 1

    warehouse_refresh(spark, bars, *dims, full, *args)
    assert _marts(spark, one) == _marts(spark, full)
    after = _files(one)
    same = {m for m in before if before[m] == after[m]}
    assert same == set(before) - {f"month={m}" for m in result.rewritten}

    again = refresh_changed_months(spark, bars, *dims, one, *args, months=months)
    assert not again.rewritten and _files(one) == after
    assert {(r.added, r.changed) for r in again.months.collect()} == {(0, 0)}
    # Another reporting date renews the lookback reports only.
    later = ("2024-05-20", *args[1:])
    refresh_changed_months(spark, bars, *dims, one, *later, months=[])
    warehouse_refresh(spark, bars, *dims, full, *later)
    assert _marts(spark, one) == _marts(spark, full) and _files(one) == after


def test_refresh_of_months_needs_a_complete_one(spark, scratch_dir):
    with pytest.raises(ValueError, match="no complete refresh"):
        refresh_changed_months(spark, bars_df(spark), funds_df(spark), markets_df(spark), scratch_dir)


def test_refresh_after_a_load_counts_new_and_changed_facts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    key = ["date_key", "etf_key"]

    def fact(bars):
        bars = bars.withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))
        built = models.fact_build(models.staging_measures(bars), t.fund_versions, dimensions.market_pick(t.markets))
        return {tuple(r[:2]): tuple(r[2:]) for r in built.select(*key, *models.BAR_VALUES).collect()}

    before, after = fact(t.price_bars), fact(catalog.incremental_bar_load(spark, root))
    expected = {}
    for k, values in after.items():
        line = expected.setdefault(k[0] // 100, [0, 0, 0])
        line[0] += 1
        line[1] += k not in before
        line[2] += k in before and before[k] != values
    got = {r.month.year * 100 + r.month.month: [r.fact_rows, r.added, r.changed] for r in catalog.incremental_warehouse_refresh(spark, root).collect()}
    assert got == expected and any(n for _, n, _ in got.values())
