"""Small hand-built inputs shared by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fundbars.sources.schemas import FUND_VERSIONS, MARKETS, PRICE_BARS

D = Decimal

# (symbol, date, open, high, low, close, volume): five funds around 2024-04-02,
# with a zero open, a constant-return fund and a single-bar fund.
GOLDEN_BARS = [
    ("SPY", "2023-12-29", "100", "101", "99", "100.5", 1000),
    ("SPY", "2024-01-03", "100", "102", "99", "101", 1100),
    ("SPY", "2024-03-28", "100", "103", "98", "102", 1200),
    ("SPY", "2024-04-01", "102", "103", "100", "100.98", 1300),
    ("SPY", "2024-04-02", "101", "104", "101", "103.02", 1401),
    ("QQQ", "2024-01-03", "200", "205", "199", "203", 2000),
    ("QQQ", "2024-03-28", "200", "207", "198", "206", 2100),
    ("QQQ", "2024-04-01", "206", "207", "200", "201.88", 2200),
    ("QQQ", "2024-04-02", "202", "207", "201", "206.04", 2300),
    ("GLD", "2024-01-03", "50", "51", "49", "49.5", 500),
    ("GLD", "2024-03-28", "0", "50", "0", "49", 510),
    ("GLD", "2024-04-01", "49", "50.5", "49", "49.98", 520),
    ("GLD", "2024-04-02", "50", "50", "49", "49.75", 530),
    ("VOO", "2024-04-01", "80", "81", "79", "80.8", 800),
    ("VOO", "2024-04-02", "90", "91", "89", "90.9", 801),
    ("IVV", "2024-04-02", "32", "32.5", "31.9", "32.01", 300),
]

# The five seed funds, all current since 2020-01-01 (names are made up for tests).
SEED_FUNDS = [
    (1, "SPY", "Broad Fund A", "Broad Market", "Index 500", "USD"),
    (2, "QQQ", "Tech Fund", "Technology", "Tech 100", "USD"),
    (3, "VOO", "Broad Fund B", "Broad Market", "Index 500", "USD"),
    (4, "IVV", "Broad Fund C", "Broad Market", "Index 500", "USD"),
    (5, "GLD", "Gold Fund", "Commodity", "Gold Spot", "USD"),
]

SEED_MARKETS = [
    (1, "NYSE", "Big Board", "United States", "America/New_York", "09:30:00", "16:00:00", "USD"),
    (2, "NASDAQ", "Tech Board", "United States", "America/New_York", "09:30:00", "16:00:00", "USD"),
]


def bars_df(spark, rows=GOLDEN_BARS, fetched_at=None):
    data = [
        (i + 1, s, dt.date.fromisoformat(d), D(o), D(h), D(lo), D(c), v, fetched_at)
        for i, (s, d, o, h, lo, c, v) in enumerate(rows)
    ]
    return spark.createDataFrame(data, PRICE_BARS)


def funds_df(spark, rows=SEED_FUNDS, valid_from=dt.date(2020, 1, 1)):
    data = [(k, s, n, c, i, cur, valid_from, None, True) for k, s, n, c, i, cur in rows]
    return spark.createDataFrame(data, FUND_VERSIONS)


def markets_df(spark, rows=SEED_MARKETS):
    return spark.createDataFrame(rows, MARKETS)
