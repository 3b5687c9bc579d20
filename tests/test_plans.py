"""Physical-plan properties: no Python in the hot path, broadcast dimensions,
pushed filters, pruned columns and month pruning on the written fact."""

import os

import pytest
from pyspark.sql import functions as F

from fundbars import catalog
from fundbars.functions.payload import response_status
from fundbars.operators import reports
from fundbars.plans import storage
from fundbars.plans.refresh import read_fact
from fundbars.sources.tables import Tables
from tests.fixtures import GOLDEN_BARS, bars_df
from tests.payloads import cursors_df

PURE = [
    "payload_classify",
    "payload_explode",
    "run_cutoff",
    "load_batch",
    "staging_measures",
    "fact_build_pit",
    "daily_performance",
    "volatility_ranking",
    "benchmark_correlation",
    "olap_cube",
    "late_landings",
    "scd2_replay",
    "fund_version_integrity",
    "approx_return_quantiles",
    "dq_constraints",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", PURE)
def test_no_python_udfs(spark, root, name):
    p = plan(getattr(catalog, name)(spark, root))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in p


def test_dimension_joins_are_broadcast(spark, root):
    p = plan(catalog.daily_performance(spark, root))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p


def test_calendar_range_is_pushed_to_the_scan(spark, root):
    p = plan(catalog.fact_build_pit(spark, root))
    assert "PushedFilters" in p and "price_date" in p.split("PushedFilters")[1].split("]")[0]


def test_scans_read_only_needed_columns(spark, root):
    p = plan(catalog.latest_bars(spark, root))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "id:" not in schema.replace("_id", "")
    p = plan(catalog.payload_status_counts(spark, root))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "symbol" not in schema


def test_lookback_prunes_fact_months(spark, root, scratch_dir):
    fact = catalog._fact(spark, root, catalog.LOAD_TIME, with_month=True)
    fact.write.partitionBy("month").parquet(os.path.join(scratch_dir, "marts", "fact_prices"))
    written = read_fact(spark, scratch_dir)
    p = plan(reports.volatility_ranking(written, catalog._t(spark, root).fund_versions, catalog.REPORT_AS_OF))
    assert "PartitionFilters: [isnotnull(month" in p and "(month" in p


def _files_read(df):
    """Names of the folders whose files a plan reads."""
    return {part for r in df.select(F.input_file_name().alias("f")).distinct().collect() for part in r.f.split("/") if "=" in part}


def test_a_load_reads_only_touched_months_and_runs(spark, data_dir, scratch_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    layout = storage.Layout(scratch_dir)
    storage.initialize(spark, layout, t.price_bars, t.load_cursors)
    last = t.price_bars.agg(F.max("price_date")).first()[0]
    batch = t.price_bars.where(F.col("price_date") == F.lit(last))
    touched = storage.touched_bars(spark, layout, batch)
    assert _files_read(touched) == {f"month={last:%Y%m}"}
    scan = next(x for x in touched._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in x)
    assert f"{last:%Y%m}" in scan.split("PartitionFilters")[1].split("]")[0]

    ledger = spark.range(5000).select(F.col("id").alias("run_id"), storage.run_range("id").alias("runs"))
    ledger.write.partitionBy("runs").parquet(f"{scratch_dir}/requests")
    found = storage.of_same_runs(spark.read.parquet(f"{scratch_dir}/requests"), spark.createDataFrame([(4999,), (17,)], "run_id bigint"))
    assert _files_read(found) == {"runs=0", "runs=4"}


def test_run_ids_that_are_times_share_ledger_folders(spark, scratch_dir):
    # Three years of daily runs, named by their start in milliseconds.
    runs = spark.range(1000).select((F.lit(849_391_201_000) - F.col("id") * 86_400_000).alias("run_id"))
    ledger = runs.withColumn("runs", storage.run_range("run_id"))
    assert ledger.select("runs").distinct().count() <= 12
    ledger.write.partitionBy("runs").parquet(f"{scratch_dir}/new")
    # A ledger of narrower ranges is still found.
    runs.limit(3).withColumn("runs", F.floor(F.col("run_id") / 1000)).write.partitionBy("runs").parquet(f"{scratch_dir}/old")
    newest = runs.limit(1)
    for name in ("new", "old"):
        found = storage.of_same_runs(spark.read.parquet(f"{scratch_dir}/{name}"), newest)
        assert found.join(newest, "run_id").count() == 1
    assert _files_read(storage.of_same_runs(spark.read.parquet(f"{scratch_dir}/new"), newest)) == {"runs=840000000"}


def test_a_response_is_parsed_once_for_all_its_rules(spark, data_dir):
    payloads = Tables(spark, os.path.join(data_dir, "sf0.001")).quote_payloads
    labels = payloads.select(response_status(F.col("http_status"), F.col("body")).alias("status"))
    # One parse as an array's element, and one that only bodies with a bracket need.
    assert labels._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 2


def test_bar_ids_are_not_given_out_twice_after_a_load_that_died(spark, scratch_dir):
    layout = storage.Layout(scratch_dir)
    storage.initialize(spark, layout, bars_df(spark), cursors_df(spark, {}))
    one, other = (bars_df(spark, [("SPY", day, "1", "1", "1", "1", 1)]) for day in ("2024-05-02", "2024-06-03"))
    storage.upsert_touched_months(spark, layout, 1, one, "2024-06-04 00:00:00")
    # The first load left no commit, so the next has its number.
    storage.upsert_touched_months(spark, layout, 1, other, "2024-06-04 00:00:00")
    ids = [r.id for r in storage.read_bars(spark, layout).select("id").collect()]
    assert len(set(ids)) == len(ids) == len(GOLDEN_BARS) + 2
    assert storage.greatest_id(spark, layout, 1) == storage.greatest_id(spark, layout, 2) == max(ids)
