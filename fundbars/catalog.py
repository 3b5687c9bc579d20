"""Named queries over one warehouse folder.

Each function takes a Spark session and the folder holding the stored
tables (``quote_payloads``, ``price_bars``, ``load_cursors``,
``fund_versions``, ``fund_snapshots``, ``markets``; see
:mod:`fundbars.sources`) and returns a DataFrame.  Report parameters default
to the warehouse's reporting date and load time below; pass others to
report as of another day.  Queries that must persist their result (fact,
dimension versions, quarantine, run status, loads) write under a fresh
folder inside the session's checkpoint directory and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from fundbars.operators import audit, dimensions, history, ingest, models, quality, reports, risk, serving
from fundbars.plans import storage
from fundbars.plans.batch_load import apply_load_batch
from fundbars.plans.daily_run import daily_warehouse_run as _daily_run
from fundbars.plans.incremental import incremental_load
from fundbars.plans.refresh import refresh_changed_months
from fundbars.plans.refresh import warehouse_refresh as _refresh
from fundbars.plans.storage import Layout
from fundbars.sources.tables import Tables

# Reporting date and load time of the warehouse snapshot the queries describe.
REPORT_AS_OF = dt.date(2026, 11, 30)
LOAD_TIME = dt.datetime(2026, 12, 1, 0, 0, 0)
BENCHMARK = "BMX"


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder for one query's written tables, inside the checkpoint directory."""
    return f"{storage.checkpoint_dir(spark).rstrip('/')}/fundbars/{name}-{uuid.uuid4().hex}"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --------------------------------------------------------------------------
# Landing and loading
# --------------------------------------------------------------------------


def payload_classify(spark: SparkSession, root: str) -> DataFrame:
    """Outcome label of every landed response (ok, rate_limited, api_error, http_error, invalid)."""
    return ingest.payload_classify(_t(spark, root).quote_payloads)


def payload_explode(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily records of every good response, flagged when a date or value does not parse."""
    return ingest.payload_explode(_t(spark, root).quote_payloads)


def bad_record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot become bars, with the reason, written to their own table."""
    bad = ingest.bad_record_quarantine(_t(spark, root).quote_payloads)
    return storage.materialize(bad, scratch(spark, "quarantine"))


def run_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Requests of each loader run that come before the run's first failed request."""
    t = _t(spark, root)
    return ingest.run_cutoff(t.quote_payloads, t.load_cursors)


def run_status_report(spark: SparkSession, root: str) -> DataFrame:
    """One outcome line per loader run, written as the run-status table."""
    t = _t(spark, root)
    report = ingest.run_status_report(t.quote_payloads, t.load_cursors)
    return storage.materialize(report, scratch(spark, "run_status"))


def cursor_filter(spark: SparkSession, root: str) -> DataFrame:
    """Records dated strictly after their fund's load cursor."""
    t = _t(spark, root)
    return ingest.cursor_filter(t.quote_payloads, t.load_cursors)


def load_batch(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated new bars one load would write (kept requests, after the cursor, latest wins).

    Every response is parsed once, into a stored table that all steps read.
    """
    t = _t(spark, root)
    landed = storage.materialize(ingest.landed_records(t.quote_payloads), scratch(spark, "landed"))
    return ingest.batch_of(landed, t.load_cursors)


def _applied_batch(spark: SparkSession, root: str, now: dt.datetime) -> Layout:
    t = _t(spark, root)
    layout = Layout(scratch(spark, "warehouse"))
    apply_load_batch(spark, layout, load_batch(spark, root), t.price_bars, t.load_cursors, now)
    return layout


def bar_upsert(spark: SparkSession, root: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Stored bars after merging one load batch, rewriting only the touched months."""
    layout = _applied_batch(spark, root, now)
    return storage.read_bars(spark, layout).drop("month")


def cursor_advance(spark: SparkSession, root: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Load cursors after one batch, written after the bars."""
    layout = _applied_batch(spark, root, now)
    return storage.read_cursors(spark, layout, storage.last_load(spark, layout))


def upsert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per fund, bars one load batch inserts and updates."""
    return ingest.upsert_counts(_t(spark, root).price_bars, load_batch(spark, root))


def bar_backfill(spark: SparkSession, root: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Stored bars after merging every good landed record regardless of cursors."""
    t = _t(spark, root)
    return ingest.bar_backfill(t.price_bars, t.quote_payloads, now)


def _incremental(spark: SparkSession, root: str, now: dt.datetime):
    t = _t(spark, root)
    return incremental_load(
        spark, t.quote_payloads, scratch(spark, "incremental"), now, t.price_bars, t.load_cursors
    )


def incremental_bar_load(spark: SparkSession, root: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Stored bars after replaying every landed response run by run."""
    r = _incremental(spark, root, now)
    return r.bars.select("symbol", "price_date", *ingest.BAR_VALUES)


def incremental_cursor_state(spark: SparkSession, root: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Load cursors left by the whole incremental replay."""
    return _incremental(spark, root, now).cursors.select("symbol", "last_loaded_date")


def run_load_summary(spark: SparkSession, root: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Per run of the replay: requests, kept, inserted, updated and outcome."""
    return _incremental(spark, root, now).run_status.select(
        "run_id", "requests", "kept", "inserted", "updated", "outcome"
    )


def payload_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses per landing day and outcome."""
    return audit.payload_status_counts(_t(spark, root).quote_payloads)


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    """Responses that arrived after a response of a later run for the same fund."""
    return audit.late_landings(_t(spark, root).quote_payloads)


def bar_revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars contradicted by the latest landed record for the same session."""
    t = _t(spark, root)
    return audit.bar_revision_audit(t.price_bars, t.quote_payloads)


def bar_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every set of prices that the source ever reported for a session, and the runs that did."""
    return history.bar_version_history(_t(spark, root).quote_payloads)


def load_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per fund, landed sessions not yet stored and the newest landed and stored dates."""
    t = _t(spark, root)
    return audit.load_backlog(t.quote_payloads, t.price_bars)


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------


def calendar_dim(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension, one row per day from 2020 to 2030."""
    return dimensions.calendar_dim(spark)


def market_pick(spark: SparkSession, root: str) -> DataFrame:
    """The market stamped on every fact row."""
    return dimensions.market_pick(_t(spark, root).markets)


def current_funds(spark: SparkSession, root: str) -> DataFrame:
    """Fund versions flagged current."""
    return dimensions.current_funds(_t(spark, root).fund_versions)


def fund_seed_insert(spark: SparkSession, root: str) -> DataFrame:
    """The fund dimension with never-seen funds added from their first snapshot."""
    t = _t(spark, root)
    return dimensions.fund_seed_insert(t.fund_versions, t.fund_snapshots)


def unknown_fund_insert(spark: SparkSession, root: str) -> DataFrame:
    """A placeholder version for every fund with bars but no dimension row.

    The dimension with these rows is written to a new folder; the new rows are returned.
    """
    funds = storage.materialize(fund_seed_insert(spark, root), scratch(spark, "seeded_funds"))
    new = storage.materialize(dimensions.placeholder_funds(_t(spark, root).price_bars, funds), scratch(spark, "unknown_funds"))
    storage.materialize(funds.unionByName(new), scratch(spark, "fund_versions"))
    return new


def fund_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions of each fund in order, with the attributes that changed at each step."""
    return dimensions.dimension_history(_t(spark, root).fund_versions)


def scd2_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each fund of the latest snapshot labelled new, changed or unchanged."""
    t = _t(spark, root)
    return dimensions.scd2_changes(t.fund_versions, t.fund_snapshots)


def scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    """The fund dimension after applying the latest snapshot, written to a new folder."""
    t = _t(spark, root)
    merged = dimensions.scd2_merge(t.fund_versions, t.fund_snapshots)
    return storage.materialize(merged, scratch(spark, "fund_versions"))


def scd2_replay(spark: SparkSession, root: str) -> DataFrame:
    """The fund dimension rebuilt by applying every monthly snapshot in order."""
    t = _t(spark, root)
    return dimensions.scd2_replay(t.fund_versions, t.fund_snapshots)


def fund_version_asof(spark: SparkSession, root: str) -> DataFrame:
    """For every stored bar, the fund version valid on its date."""
    t = _t(spark, root)
    return dimensions.fund_version_asof(t.price_bars, t.fund_versions)


def restatement_diff(spark: SparkSession, root: str) -> DataFrame:
    """Bars reported under current attributes that differ from those valid on their date."""
    t = _t(spark, root)
    return audit.restatement_diff(t.price_bars, t.fund_versions)


def fund_version_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Per fund, version counts, flags, overlaps and an ok verdict."""
    return quality.fund_version_integrity(_t(spark, root).fund_versions)


# --------------------------------------------------------------------------
# Models and reports
# --------------------------------------------------------------------------


def staging_measures(spark: SparkSession, root: str) -> DataFrame:
    """Every stored bar with daily change, change %, spread and spread %."""
    return models.staging_measures(_t(spark, root).price_bars)


def _fact(spark: SparkSession, root: str, now: dt.datetime, pit: bool = False, with_month: bool = False) -> DataFrame:
    t = _t(spark, root)
    build = models.fact_build_pit if pit else models.fact_build
    return build(
        models.staging_measures(t.price_bars),
        t.fund_versions,
        dimensions.market_pick(t.markets),
        now,
        with_month=with_month,
    )


def fact_build(spark: SparkSession, root: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """The price fact (one row per bar and fund version), written partitioned by month."""
    fact = storage.by_month(_fact(spark, root, now, with_month=True), "etf_key", "date_key")
    return storage.materialize(fact, scratch(spark, "fact_prices"), partition_by="month").select(*models.FACT_COLUMNS)


def fact_build_pit(spark: SparkSession, root: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """The price fact with each bar tied to the version valid on its date."""
    return _fact(spark, root, now, pit=True)


def daily_performance(spark: SparkSession, root: str) -> DataFrame:
    """Current funds per day with prices and changes, ranked by change %."""
    return reports.daily_performance(_fact(spark, root, LOAD_TIME), _t(spark, root).fund_versions)


def daily_performance_pit(spark: SparkSession, root: str) -> DataFrame:
    """The daily ranking described by the versions valid on each date."""
    return reports.daily_performance_pit(_fact(spark, root, LOAD_TIME, pit=True), _t(spark, root).fund_versions)


def volatility_ranking(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Per current fund over 30 days: range, return, volatility, spread, volume, rank."""
    return reports.volatility_ranking(_fact(spark, root, LOAD_TIME), _t(spark, root).fund_versions, as_of)


def volatility_ranking_history(spark: SparkSession, root: str) -> DataFrame:
    """The 30-day volatility ranking as of every month end."""
    return reports.volatility_ranking_history(_fact(spark, root, LOAD_TIME), _t(spark, root).fund_versions)


def benchmark_correlation(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Per current fund over 90 days: correlation with the benchmark fund."""
    return reports.benchmark_correlation(
        _fact(spark, root, LOAD_TIME), _t(spark, root).fund_versions, as_of, benchmark=BENCHMARK
    )


def quarterly_benchmark_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation with the benchmark fund per calendar quarter."""
    return reports.quarterly_benchmark_correlation(
        _fact(spark, root, LOAD_TIME), _t(spark, root).fund_versions, BENCHMARK
    )


def period_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly, monthly, quarterly and yearly price bars of every fund."""
    return risk.period_bars(_t(spark, root).price_bars)


def backfill_impact(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """What a backfill of all landed records would change in the volatility ranking; nothing stored is touched."""
    t = _t(spark, root)
    bars = bar_backfill(spark, root)
    fact = models.fact_build(models.staging_measures(bars), t.fund_versions, dimensions.market_pick(t.markets), LOAD_TIME)
    return risk.ranking_changes(volatility_ranking(spark, root, as_of), reports.volatility_ranking(fact, t.fund_versions, as_of))


def fund_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Each fund's deepest fall from an earlier closing high, with its dates and recovery."""
    return risk.fund_drawdown(_t(spark, root).price_bars)


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily equal-weight index of every fund category, with the funds it had on each day."""
    t = _t(spark, root)
    return risk.category_index(t.price_bars, t.fund_versions)


def fund_correlation_matrix(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """How strongly every two current funds moved together over 90 days."""
    return risk.fund_correlation_matrix(_fact(spark, root, LOAD_TIME), _t(spark, root).fund_versions, as_of)


def fund_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of funds that move so closely together that one of each is enough."""
    return risk.fund_groups(fund_correlation_matrix(spark, root), BENCHMARK)


def olap_cube(spark: SparkSession, root: str) -> DataFrame:
    """All 16 groupings of symbol, category, year and quarter over current funds."""
    return reports.olap_cube(_fact(spark, root, LOAD_TIME), _t(spark, root).fund_versions)


def olap_cube_pit(spark: SparkSession, root: str) -> DataFrame:
    """The 16-level cube over the point-in-time fact."""
    return reports.olap_cube_pit(_fact(spark, root, LOAD_TIME, pit=True), _t(spark, root).fund_versions)


# --------------------------------------------------------------------------
# Dashboards
# --------------------------------------------------------------------------


def latest_bars(spark: SparkSession, root: str) -> DataFrame:
    """The 20 newest stored bars."""
    return serving.latest_bars(_t(spark, root).price_bars)


def close_series(spark: SparkSession, root: str) -> DataFrame:
    """Closing price per day and current fund, oldest first."""
    return serving.close_series(_fact(spark, root, LOAD_TIME), _t(spark, root).fund_versions)


def volatility_board(spark: SparkSession, root: str) -> DataFrame:
    """Funds by 30-day volatility, most volatile first."""
    return serving.volatility_board(volatility_ranking(spark, root))


def correlation_board(spark: SparkSession, root: str) -> DataFrame:
    """Funds by benchmark correlation, highest first."""
    return serving.correlation_board(benchmark_correlation(spark, root))


def risk_vs_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Risk against correlation per fund, plus the benchmark itself."""
    return serving.risk_vs_correlation(volatility_ranking(spark, root), benchmark_correlation(spark, root), BENCHMARK)


def cube_slice(spark: SparkSession, root: str) -> DataFrame:
    """The (category, year) level of the cube."""
    return serving.cube_slice(olap_cube(spark, root), ("category", "year"))


def best_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The best fund(s) of each day by change %."""
    return serving.best_per_day(daily_performance(spark, root))


def best_per_quarter(spark: SparkSession, root: str) -> DataFrame:
    """The best fund(s) of each quarter by mean change %."""
    return serving.best_per_quarter(olap_cube(spark, root))


def volatility_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each fund's volatility quarter by quarter."""
    return serving.volatility_trend(olap_cube(spark, root))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each fund's change %."""
    return serving.approx_return_quantiles(models.staging_measures(_t(spark, root).price_bars))


# --------------------------------------------------------------------------
# Quality
# --------------------------------------------------------------------------


def dq_column_tests(spark: SparkSession, root: str) -> DataFrame:
    """The nine column tests on staging and fact."""
    t = _t(spark, root)
    return quality.dq_column_tests(
        models.staging_measures(t.price_bars), _fact(spark, root, LOAD_TIME), t.fund_versions.select("symbol")
    )


def dq_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the schema's key, uniqueness, reference, not-null, length and precision rules."""
    t = _t(spark, root)
    return quality.dq_constraints(
        t.price_bars, t.load_cursors, t.fund_versions, t.markets, _fact(spark, root, LOAD_TIME)
    )


def orphan_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars that never reach the fact (outside the calendar or unknown fund)."""
    t = _t(spark, root)
    return quality.orphan_bars(t.price_bars, t.fund_versions)


def cursor_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Each fund's load cursor against its stored bars."""
    t = _t(spark, root)
    return quality.cursor_consistency(t.load_cursors, t.price_bars)


def bar_sanity(spark: SparkSession, root: str) -> DataFrame:
    """Per fund, stored bars with zero opens or volumes and inconsistent highs and lows."""
    return quality.bar_sanity(_t(spark, root).price_bars)


def cube_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Whether every cube level adds up to the grand total."""
    return quality.cube_consistency(olap_cube(spark, root))


# --------------------------------------------------------------------------
# Whole jobs
# --------------------------------------------------------------------------


def warehouse_refresh(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Write fact, reports and cube, then run the column tests; one line per table and test."""
    t = _t(spark, root)
    result = _refresh(spark, t.price_bars, t.fund_versions, t.markets, scratch(spark, "marts"), as_of, now, BENCHMARK)
    return result.summary


def incremental_warehouse_refresh(
    spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF, now: dt.datetime = LOAD_TIME
) -> DataFrame:
    """Load all landed responses into a built warehouse and rewrite the months whose facts changed:
    per month, its fact rows and how many of them were added or changed."""
    t = _t(spark, root)
    marts = scratch(spark, "marts")
    _refresh(spark, t.price_bars, t.fund_versions, t.markets, marts, as_of, now, BENCHMARK)
    load = _incremental(spark, root, now)
    bars = storage.read_bars(spark, load.layout)
    return refresh_changed_months(
        spark, bars, t.fund_versions, t.markets, marts, as_of, now, BENCHMARK, months=load.months
    ).months


def daily_warehouse_run(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """The weekday job: dimension update, load, model rebuild and tests."""
    t = _t(spark, root)
    result = _daily_run(
        spark,
        t.quote_payloads,
        t.price_bars,
        t.load_cursors,
        t.fund_versions,
        t.fund_snapshots,
        t.markets,
        scratch(spark, "daily"),
        as_of,
        now,
        BENCHMARK,
    )
    return result.summary
