"""Jobs and reports on empty inputs."""

from fundbars.operators import audit, dimensions, ingest, models, quality, reports
from fundbars.plans.refresh import warehouse_refresh
from tests.fixtures import bars_df, funds_df, markets_df
from tests.payloads import cursors_df, payloads_df


def test_empty_tables_give_empty_reports_and_one_cube_row(spark, scratch_dir):
    empty_bars = bars_df(spark, [])
    result = warehouse_refresh(spark, empty_bars, funds_df(spark), markets_df(spark), scratch_dir, "2024-04-02", None, "SPY")
    rows = {r.name: r.rows for r in result.summary.collect()}
    assert rows["fact_prices"] == 0 and rows["daily_performance"] == 0 and rows["olap_cube"] == 1
    result.raise_for_failures()


def test_operators_accept_empty_frames(spark):
    p = payloads_df(spark, [])
    c = cursors_df(spark, {})
    for df in (ingest.payload_classify(p), ingest.payload_explode(p), ingest.run_status_report(p, c),
               ingest.load_batch(p, c), audit.late_landings(p), audit.payload_status_counts(p)):
        assert df.count() == 0
    no_funds = funds_df(spark, [])
    stg = models.staging_measures(bars_df(spark))
    fact = models.fact_build(stg, no_funds, dimensions.market_pick(markets_df(spark)))
    assert fact.count() == 0
    assert reports.volatility_ranking(fact, no_funds, "2024-04-02").count() == 0
    assert quality.fund_version_integrity(no_funds).count() == 0
    assert dimensions.scd2_replay(no_funds, spark.createDataFrame([], "snapshot_date date, symbol string, etf_name string, category string, index_tracked string, currency string")).count() == 0
