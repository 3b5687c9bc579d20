"""Data-quality checks: column tests, schema constraints and consistency audits.

Each check returns counts, never the offending rows' payloads, and every
count is one aggregate pass (uniqueness needs one shuffle on its key).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundbars.functions.clock import DateLike
from fundbars.functions.joins import small_side
from fundbars.operators.dimensions import CALENDAR_END, CALENDAR_START, in_calendar, is_current
from fundbars.operators.reports import CUBE_FLAGS

# --------------------------------------------------------------------------
# Column tests on staging and fact
# --------------------------------------------------------------------------

STAGING_NOT_NULL = ("symbol", "price_date", "open", "close", "volume")
FACT_NOT_NULL = ("date_key", "etf_key", "market_key")
TEST_COLUMNS = ["model", "column_name", "test", "failures", "passed"]


def _long(rows: DataFrame, specs: list[tuple[str, str, str, str]]) -> DataFrame:
    """Turn one wide row of counts into one row per test (model, column, test, failures)."""
    stack = ", ".join(f"'{m}', '{c}', '{t}', `{col}`" for m, c, t, col in specs)
    out = rows.selectExpr(f"stack({len(specs)}, {stack}) as (model, column_name, test, failures)")
    return out.withColumn("failures", F.col("failures").cast("bigint")).withColumn(
        "passed", F.col("failures") == 0
    )


def dq_column_tests(staging: DataFrame, fact: DataFrame, accepted_symbols: DataFrame | Iterable[str]) -> DataFrame:
    """The nine column tests: five not-null tests on staging, three on the fact, and
    accepted values of the staging symbol (distinct non-NULL symbols outside the list).

    ``accepted_symbols`` is a one-column DataFrame (``symbol``) or a list.
    """
    spark = staging.sparkSession
    if not isinstance(accepted_symbols, DataFrame):
        accepted_symbols = spark.createDataFrame([(s,) for s in accepted_symbols], "symbol string")
    accepted = accepted_symbols.select("symbol").distinct()
    s = staging.agg(*[F.count_if(F.col(c).isNull()).alias(f"s_{c}") for c in STAGING_NOT_NULL])
    f = fact.agg(*[F.count_if(F.col(c).isNull()).alias(f"f_{c}") for c in FACT_NOT_NULL])
    outside = (
        staging.select("symbol")
        .filter(F.col("symbol").isNotNull())
        .distinct()
        .join(small_side(accepted), "symbol", "left_anti")
        .agg(F.count("*").alias("s_accepted"))
    )
    wide = s.crossJoin(f).crossJoin(outside)
    specs = [("stg_prices", c, "not_null", f"s_{c}") for c in STAGING_NOT_NULL]
    specs.append(("stg_prices", "symbol", "accepted_values", "s_accepted"))
    specs += [("fact_prices", c, "not_null", f"f_{c}") for c in FACT_NOT_NULL]
    return _long(wide, specs).select(*TEST_COLUMNS)


# --------------------------------------------------------------------------
# Schema constraints
# --------------------------------------------------------------------------

CONSTRAINT_COLUMNS = ["table_name", "rule", "column_name", "violations", "passed"]
# Maximum text lengths declared by the warehouse schema.
TEXT_LIMITS = {
    "price_bars": {"symbol": 10},
    "load_cursors": {"symbol": 10},
    "fund_versions": {"symbol": 10, "etf_name": 100, "category": 50, "index_tracked": 100, "currency": 10},
    "markets": {"market_code": 10, "market_name": 100, "country": 50, "timezone": 50, "currency": 10},
}
NOT_NULL = {
    "price_bars": ("id", "symbol", "price_date", "open", "high", "low", "close", "volume"),
    "load_cursors": ("symbol", "last_loaded_date"),
    "fund_versions": ("etf_key", "symbol", "etf_name", "category", "valid_from"),
    "markets": (
        "market_key",
        "market_code",
        "market_name",
        "country",
        "timezone",
        "market_open",
        "market_close",
        "currency",
    ),
    "fact_prices": ("date_key", "etf_key", "market_key", "open", "high", "low", "close", "volume"),
}
# Numeric precision of measure columns: (column, digits before the point).
PRECISION = {
    "price_bars": (("open", 8), ("high", 8), ("low", 8), ("close", 8)),
    "fact_prices": (
        ("daily_change", 8),
        ("daily_change_pct", 4),
        ("daily_spread", 8),
        ("daily_spread_pct", 4),
    ),
}
UNIQUE = {
    "price_bars": (("id",), ("symbol", "price_date")),
    "load_cursors": (("symbol",),),
    "fund_versions": (("etf_key",),),
    "markets": (("market_key",), ("market_code",)),
    "fact_prices": (("date_key", "etf_key"),),
}


# References of the fact: child column and the table that holds its key.
REFERENCES = {"etf_key": "fund_versions", "market_key": "markets"}


def _row_rules(name: str, start: DateLike, end: DateLike) -> list[tuple[str, str, Column]]:
    """(rule, column, violated) of the rules that a row of a table breaks by itself."""
    rules = [("not_null", c, F.col(c).isNull()) for c in NOT_NULL[name]]
    rules += [(f"max_length_{limit}", c, F.length(c) > limit) for c, limit in TEXT_LIMITS.get(name, {}).items()]
    rules += [(f"precision_{digits + 4}_4", c, F.abs(c) >= F.lit(10**digits)) for c, digits in PRECISION.get(name, ())]
    if name == "fact_prices":
        key = F.col("date_key")
        day = F.try_to_date(F.lpad(key.cast("string"), 8, "0"), "yyyyMMdd")
        rules.append(("foreign_key", "date_key", key.isNotNull() & ~F.coalesce(in_calendar(day, start, end), F.lit(False))))
    return rules


def dq_constraints(
    bars: DataFrame,
    cursors: DataFrame,
    fund_versions: DataFrame,
    markets: DataFrame,
    fact: DataFrame,
    start: DateLike = CALENDAR_START,
    end: DateLike = CALENDAR_END,
) -> DataFrame:
    """Violations of the warehouse schema's rules across raw, dimension and fact tables.

    Rules: primary keys and unique keys (extra rows per key, NULL keys
    excluded), not-null columns, maximum text lengths, numeric precision of
    prices and fact measures, and the fact's references to calendar, fund and
    market.

    Each table is read once.  A row tells the keys it holds or refers to, each
    with the number of its rule, and the rules it breaks by itself; all of them
    are counted in one shuffle, and before it within each task.
    """
    tables = {
        "price_bars": bars,
        "load_cursors": cursors,
        "fund_versions": fund_versions,
        "markets": markets,
        "fact_prices": fact,
    }
    rules: list[tuple[str, str, str]] = []
    unique: list[int] = []
    told: dict[str, list[Column]] = {name: [] for name in tables}

    def tell(table: str, rule: int, when: Column, keys: Sequence[str] = (), rows: int = 1) -> None:
        key = F.array(*(F.col(k).cast("string") for k in keys)).cast("array<string>")
        entry = F.struct(F.lit(rule).alias("rule"), key.alias("key"), F.lit(rows).alias("rows"), F.lit(rows == 0).alias("known"))
        told[table].append(F.when(when, entry))

    for name in tables:
        for rule, column, violated in _row_rules(name, start, end):
            tell(name, len(rules), violated)
            rules.append((name, rule, column))
        for keys in UNIQUE[name]:
            present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
            tell(name, len(rules), present, keys)
            unique.append(len(rules))
            primary = len(keys) == 1 and keys[0] in ("id", "etf_key", "market_key", "symbol")
            rules.append((name, "primary_key" if primary else "unique", ",".join(keys)))
    for column, parent in REFERENCES.items():
        tell("fact_prices", len(rules), F.col(column).isNotNull(), [column])
        tell(parent, len(rules), F.col(column).isNotNull(), [column], rows=0)
        rules.append(("fact_prices", "foreign_key", column))

    entries = [df.select(F.explode(F.array_compact(F.array(*told[name]))).alias("e")).select("e.*") for name, df in tables.items()]
    per_key = reduce(DataFrame.unionByName, entries).groupBy("rule", "key").agg(F.sum("rows").alias("n"), F.max("known").alias("known"))
    excess = F.when(F.col("known"), 0).when(F.col("rule").isin(unique), F.col("n") - 1).otherwise(F.col("n"))
    counts = per_key.groupBy("rule").agg(F.sum(excess).alias("violations"))
    names = bars.sparkSession.createDataFrame([(i, *r) for i, r in enumerate(rules)], "n int, table_name string, rule string, column_name string")
    # Both sides have one row per rule.
    found = names.join(F.broadcast(counts.withColumnRenamed("rule", "n")), "n", "left")
    violations = F.coalesce("violations", F.lit(0)).cast("bigint")
    return found.select("table_name", "rule", "column_name", violations.alias("violations"), (violations == 0).alias("passed"))


# --------------------------------------------------------------------------
# Consistency audits
# --------------------------------------------------------------------------


def orphan_bars(bars: DataFrame, fund_versions: DataFrame, start: DateLike = CALENDAR_START, end: DateLike = CALENDAR_END) -> DataFrame:
    """Stored bars that never reach the fact: date outside the calendar or fund unknown."""
    known = fund_versions.select("symbol").distinct().withColumn("known", F.lit(True))
    j = bars.select("symbol", "price_date").join(small_side(known), "symbol", "left")
    out = j.select(
        "symbol",
        "price_date",
        (~in_calendar(F.col("price_date"), start, end)).alias("outside_calendar"),
        F.col("known").isNull().alias("unknown_symbol"),
    )
    return out.filter(F.col("outside_calendar") | F.col("unknown_symbol"))


def cursor_consistency(cursors: DataFrame, bars: DataFrame) -> DataFrame:
    """Each fund's load cursor against its stored bars: aligned, behind, ahead, no_cursor, no_bars."""
    stored = bars.groupBy("symbol").agg(F.max("price_date").alias("max_price_date"), F.count("*").alias("bars"))
    j = cursors.select("symbol", "last_loaded_date").join(stored, "symbol", "full_outer")
    c, m = F.col("last_loaded_date"), F.col("max_price_date")
    state = (
        F.when(c.isNull(), F.lit("no_cursor"))
        .when(m.isNull(), F.lit("no_bars"))
        .when(m < c, F.lit("behind"))
        .when(m > c, F.lit("ahead"))
        .otherwise(F.lit("aligned"))
    )
    return j.select(
        "symbol",
        "last_loaded_date",
        "max_price_date",
        F.coalesce(F.col("bars"), F.lit(0)).cast("bigint").alias("bars"),
        state.alias("state"),
    )


def bar_sanity(bars: DataFrame) -> DataFrame:
    """Per fund, stored bars whose prices or volume cannot be right as stored.

    Counts zero opens (no daily return can be computed), zero volumes, highs
    below the open or close, lows above the open or close, and highs below
    lows.  Corrections that a cursor kept from loading often show up here.
    One aggregation pass with partial aggregation per fund.
    """
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    return bars.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.count_if(o == 0).alias("zero_open"),
        F.count_if(F.col("volume") == 0).alias("zero_volume"),
        F.count_if(h < F.greatest(o, c)).alias("high_below_body"),
        F.count_if(lo > F.least(o, c)).alias("low_above_body"),
        F.count_if(h < lo).alias("high_below_low"),
    )


def cube_consistency(cube: DataFrame) -> DataFrame:
    """Per grouping level: cells, summed trading days and volume, and whether both match the grand total."""
    levels = cube.groupBy(*CUBE_FLAGS).agg(
        F.count("*").alias("cells"),
        F.sum("trading_days").cast("bigint").alias("trading_days"),
        F.sum("total_volume").cast("decimal(38,0)").alias("total_volume"),
    )
    grand_cond = reduce(lambda a, b: a & b, [F.col(f) == 1 for f in CUBE_FLAGS])
    grand = cube.filter(grand_cond).select(
        F.col("trading_days").alias("g_days"), F.col("total_volume").alias("g_volume")
    )
    # The grand-total level has exactly one row.
    j = levels.crossJoin(F.broadcast(grand.limit(1)))
    matches = (F.col("trading_days") == F.col("g_days")) & F.col("total_volume").eqNullSafe(F.col("g_volume"))
    return j.select(*CUBE_FLAGS, "cells", "trading_days", "total_volume", F.coalesce(matches, F.lit(False)).alias("matches_total"))


_FAR_FUTURE = "9999-12-31"


def fund_version_integrity(fund_versions: DataFrame) -> DataFrame:
    """Per fund: version counts, flags, overlapping and backwards intervals, and an ok verdict.

    Overlaps count pairs of non-empty half-open intervals sharing a day,
    computed by a sweep instead of pairing versions: ordering a fund's
    intervals by start, interval i overlaps every later-starting interval
    that starts before i ends, so its share is (starts before its end) minus
    (its own position).
    """
    v = fund_versions
    nonempty = F.col("valid_from").isNotNull() & (
        F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))
    )
    ne = v.filter(nonempty).select("symbol", "etf_key", "valid_from", "valid_to")
    ne = ne.withColumn(
        "pos", F.row_number().over(Window.partitionBy("symbol").orderBy("valid_from", "etf_key"))
    )
    ends = ne.select(
        "symbol",
        F.coalesce(F.col("valid_to"), F.lit(_FAR_FUTURE).cast("date")).alias("t"),
        F.lit(0).alias("kind"),
        "pos",
        F.col("valid_to").isNull().alias("open_end"),
    )
    starts = ne.select(
        "symbol", F.col("valid_from").alias("t"), F.lit(1).alias("kind"), F.lit(None).cast("int").alias("pos"),
        F.lit(False).alias("open_end"),
    )
    sweep = Window.partitionBy("symbol").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("symbol")
    ev = ends.unionByName(starts).withColumn("started", F.sum("kind").over(sweep)).withColumn(
        "all_starts", F.sum("kind").over(total)
    )
    per_interval = ev.filter(F.col("kind") == 0).select(
        "symbol",
        (F.when(F.col("open_end"), F.col("all_starts")).otherwise(F.col("started")) - F.col("pos")).alias("o"),
    )
    overlaps = per_interval.groupBy("symbol").agg(F.sum("o").cast("bigint").alias("overlaps"))
    counts = v.groupBy("symbol").agg(
        F.count("*").alias("versions"),
        F.count_if(is_current()).alias("current_versions"),
        F.count_if(F.col("is_current").isNull()).alias("null_flags"),
        F.count_if(F.col("valid_to").isNull()).alias("open_versions"),
        F.count_if(F.col("valid_to") < F.col("valid_from")).alias("backwards"),
    )
    j = counts.join(overlaps, "symbol", "left").withColumn("overlaps", F.coalesce(F.col("overlaps"), F.lit(0)).cast("bigint"))
    ok = (
        (F.col("current_versions") == 1)
        & (F.col("open_versions") == 1)
        & (F.col("overlaps") == 0)
        & (F.col("null_flags") == 0)
        & (F.col("backwards") == 0)
    )
    return j.select(
        "symbol", "versions", "current_versions", "null_flags", "open_versions", "overlaps", "backwards", ok.alias("ok")
    )
