"""Sources: landed JSON files, stored tables as views, seeding dimensions."""

import datetime as dt
import json
import os

from fundbars.operators import dimensions, ingest
from fundbars.sources import read_landed_json, register_views
from tests.fixtures import markets_df


def test_read_landed_json_files(spark, scratch_dir):
    # Response bodies below are made up for the test.
    landing = os.path.join(scratch_dir, "landing")
    good = {"Time Series (Daily)": {"2024-04-02": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "1.5", "5. volume": "10"}}}
    files = {
        "run_id=100/1_AAAA.json": json.dumps(good),
        "run_id=100/2_BBBB.json": '{"Note": "slow down"}',
        "run_id=100/3_CCCC.503.json": "<html>busy</html>",
        "run_id=101/1_aaaa.json": '{"Time Series (Daily)": {"2024-04-03": {"1. open": "1"',
    }
    for i, (name, body) in enumerate(files.items()):
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(body)
        os.utime(path, (1_712_000_000 + i, 1_712_000_000 + i))
    p = read_landed_json(spark, landing)
    rows = {(r.run_id, r.request_seq): r for r in p.collect()}
    assert set(rows) == {(100, 1), (100, 2), (100, 3), (101, 1)}
    assert rows[(101, 1)].symbol == "AAAA" and rows[(100, 3)].http_status == 503
    assert isinstance(rows[(100, 1)].landed_at, dt.datetime)
    status = {(r.run_id, r.request_seq): r.status for r in ingest.payload_classify(p).collect()}
    assert status == {(100, 1): "ok", (100, 2): "rate_limited", (100, 3): "http_error", (101, 1): "invalid"}


def test_register_views_for_sql(spark, data_dir):
    register_views(spark, os.path.join(data_dir, "sf0.001"), ("markets", "price_bars"))
    n = spark.sql("SELECT count(*) AS n FROM markets WHERE lower(market_code) LIKE '%nyse%'").first().n
    assert n == 2


def test_insert_missing_seeds_markets_once(spark):
    existing = markets_df(spark, [(4, "NYSE", "Big Board", "US", "America/New_York", "09:30:00", "16:00:00", "USD")])
    seed = markets_df(spark).drop("market_key")
    once = dimensions.insert_missing(existing, seed, ["market_code"], "market_key")
    got = {r.market_code: r.market_key for r in once.collect()}
    assert got == {"NYSE": 4, "NASDAQ": 5}
    twice = dimensions.insert_missing(once, seed, ["market_code"], "market_key")
    assert twice.count() == 2


def test_insert_missing_keeps_listed_order(spark):
    existing = markets_df(spark, [])
    seed = spark.createDataFrame(
        [(i, *r[1:]) for i, r in enumerate(markets_df(spark).orderBy("market_key").collect())],
        "position int, market_code string, market_name string, country string, timezone string, "
        "market_open string, market_close string, currency string",
    )
    out = dimensions.insert_missing(existing, seed, ["market_code"], "market_key", order_by=["position"])
    assert {r.market_code: r.market_key for r in out.collect()} == {"NYSE": 1, "NASDAQ": 2}
