"""Models: staging measures and the price fact.

The fact replaces date and symbol with dimension keys and stamps one market
on every row.  Two variants exist:

* :func:`fact_build` joins a bar to *every* version of its fund, so a fund
  with three versions repeats each bar three times; the reports then keep
  current versions, which restates history under today's attributes.
* :func:`fact_build_pit` joins a bar only to the version valid on its date.

Calendar membership is a range predicate (the calendar holds every day of
its range), so the fact needs no join against the date dimension and the
predicate is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundbars.functions.clock import DateLike, TimestampLike, now_lit
from fundbars.functions.joins import small_side
from fundbars.functions.numeric import pct_of
from fundbars.operators.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    date_key,
    holds,
    in_calendar,
    month_of,
    versions_for_join,
)

BAR_VALUES = ["open", "high", "low", "close", "volume"]
MEASURES = ["daily_change", "daily_change_pct", "daily_spread", "daily_spread_pct"]
STAGING_COLUMNS = ["symbol", "price_date", *BAR_VALUES, *MEASURES, "fetched_at"]
FACT_COLUMNS = ["date_key", "etf_key", "market_key", *BAR_VALUES, *MEASURES, "loaded_at"]


def staging_measures(bars: DataFrame) -> DataFrame:
    """Every stored bar with change, change %, spread and spread % (nothing filtered).

    Change is open to close.  Percentages are rounded once from the exact
    quotient and are NULL on a zero divisor.
    """
    change = (F.col("close") - F.col("open")).cast("decimal(13,4)")
    spread = (F.col("high") - F.col("low")).cast("decimal(13,4)")
    return bars.select(
        "symbol",
        "price_date",
        *BAR_VALUES,
        change.alias("daily_change"),
        pct_of(change, F.col("open")).alias("daily_change_pct"),
        spread.alias("daily_spread"),
        pct_of(spread, F.col("close")).alias("daily_spread_pct"),
        "fetched_at",
    )


def _fact(
    staging: DataFrame,
    fund_versions: DataFrame,
    market: DataFrame,
    now: TimestampLike,
    point_in_time: bool,
    start: DateLike,
    end: DateLike,
    with_month: bool,
) -> DataFrame:
    bars = staging.filter(in_calendar(F.col("price_date"), start, end))
    v = small_side(versions_for_join(fund_versions))
    cond: Column = F.col("symbol") == F.col("v_symbol")
    if point_in_time:
        cond = cond & holds(F.col("price_date"), F.col("v_from"), F.col("v_to"))
    # market_pick returns at most one row, so broadcasting it is bounded.
    joined = bars.join(v, cond, "inner").crossJoin(F.broadcast(market.select("market_key")))
    cols = [
        date_key(F.col("price_date")).alias("date_key"),
        F.col("etf_key").cast("bigint").alias("etf_key"),
        F.col("market_key").cast("bigint").alias("market_key"),
        *BAR_VALUES,
        *MEASURES,
        now_lit(now).alias("loaded_at"),
    ]
    if with_month:
        cols.append(month_of(F.col("price_date")).alias("month"))
    return joined.select(*cols)


def fact_build(
    staging: DataFrame,
    fund_versions: DataFrame,
    market: DataFrame,
    now: TimestampLike = None,
    start: DateLike = CALENDAR_START,
    end: DateLike = CALENDAR_END,
    with_month: bool = False,
) -> DataFrame:
    """Price fact with each bar repeated once per version of its fund.

    ``market`` is the output of ``market_pick``; an empty market gives an
    empty fact.  ``with_month`` adds the ``yyyymm`` partition column used
    when the fact is written.
    """
    return _fact(staging, fund_versions, market, now, False, start, end, with_month)


def fact_build_pit(
    staging: DataFrame,
    fund_versions: DataFrame,
    market: DataFrame,
    now: TimestampLike = None,
    start: DateLike = CALENDAR_START,
    end: DateLike = CALENDAR_END,
    with_month: bool = False,
) -> DataFrame:
    """Price fact with each bar tied only to the version(s) valid on its date."""
    return _fact(staging, fund_versions, market, now, True, start, end, with_month)


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month, how ``after`` differs from ``before``; both are facts with ``month``.

    ``fact_rows`` counts the rows afterwards, ``added`` those with a new key,
    ``changed`` those whose key had other prices or volumes, and ``gone`` the
    keys that are missing afterwards.  Equal values are no change, whenever
    they were loaded.
    """
    values = F.struct(*BAR_VALUES)
    sides = [f.select("month", "date_key", "etf_key", F.lit(n).alias("side"), values.alias("v")) for n, f in enumerate((before, after))]
    per_key = sides[0].unionByName(sides[1]).groupBy("month", "date_key", "etf_key").agg(
        F.count_if(F.col("side") == 0).alias("old"),
        F.count_if(F.col("side") == 1).alias("new"),
        *(agg(F.when(F.col("side") == n, F.col("v"))).alias(f"{name}_{n}") for n in (0, 1) for name, agg in (("least", F.min), ("most", F.max))),
    )
    same = F.col("least_0").eqNullSafe(F.col("least_1")) & F.col("most_0").eqNullSafe(F.col("most_1"))
    return per_key.groupBy("month").agg(
        F.sum("new").alias("fact_rows"),
        F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias("added"),
        F.sum(F.when((F.col("old") > 0) & ~same, F.col("new")).otherwise(0)).alias("changed"),
        F.count_if(F.col("new") == 0).alias("gone"),
    )
