"""Dimensions: calendar, market, and the versioned (type-2) fund dimension.

The fund dimension keeps one row per fund version with half-open validity
``[valid_from, valid_to)`` and an ``is_current`` flag.  Applying monthly
metadata snapshots closes changed versions and opens successors.  The whole
replay of many snapshots is one set-based job: a fund's version changes
exactly where its snapshot attributes differ from its previous snapshot (or,
for its first snapshot, from its current versions), so a ``lag`` window per
symbol replaces the month-by-month loop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundbars.functions.clock import DateLike, date_lit
from fundbars.functions.joins import small_side
from fundbars.functions.ordering import with_positions
from fundbars.sources.schemas import FUND_VERSION_DEFAULTS, TRACKED_ATTRIBUTES

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
DIMENSION_COLUMNS = [
    "etf_key",
    "symbol",
    "etf_name",
    "category",
    "index_tracked",
    "currency",
    "valid_from",
    "valid_to",
    "is_current",
]


# --------------------------------------------------------------------------
# Calendar
# --------------------------------------------------------------------------


def date_key(d: Column) -> Column:
    """``yyyymmdd`` integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(k: Column) -> Column:
    """Date of a ``yyyymmdd`` integer key."""
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def month_of(d: Column) -> Column:
    """``yyyymm`` integer of a date: the partition column of bars and facts."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def calendar_attributes(d: Column) -> list[Column]:
    """The calendar's columns for a date, in table order.

    Month and day names are English, blank-padded to nine characters; the
    week is the ISO week while the year is the calendar year; weekdays count
    from Sunday = 0; every day is flagged as a trading day.
    """
    dow = (F.dayofweek(d) - 1).cast("int")
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.weekofyear(d).cast("int").alias("week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.lit(True).alias("is_trading_day"),
    ]


def calendar_dim(spark: SparkSession, start: DateLike = CALENDAR_START, end: DateLike = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = spark.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias("d"))
    return days.select(*calendar_attributes(F.col("d")))


def in_calendar(d: Column, start: DateLike = CALENDAR_START, end: DateLike = CALENDAR_END) -> Column:
    """True when a date lies in the calendar's range.

    The calendar has every day of its range, so membership is a range test;
    as a plain predicate it reaches the Parquet scan as a pushed filter.
    """
    return d.between(date_lit(start), date_lit(end))


# --------------------------------------------------------------------------
# Market
# --------------------------------------------------------------------------


def market_pick(markets: DataFrame, pattern: str = "nyse") -> DataFrame:
    """The market stamped on every fact row: lowest key whose code contains ``pattern`` (any case)."""
    hit = F.lower(F.col("market_code")).contains(pattern.lower())
    return markets.filter(hit).orderBy("market_key").limit(1).select("market_key", "market_code")


# --------------------------------------------------------------------------
# Fund dimension
# --------------------------------------------------------------------------


def is_current(col: str = "is_current") -> Column:
    """Current-version predicate; a NULL flag is not current."""
    return F.coalesce(F.col(col), F.lit(False))


def current_funds(fund_versions: DataFrame) -> DataFrame:
    """Versions flagged current, copied as stored (duplicates kept)."""
    return fund_versions.filter(is_current()).select(*DIMENSION_COLUMNS)


def _same_attributes(left: str, right: str) -> Column:
    """Null-safe, exact equality of all tracked attributes of two prefixed column sets."""
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left}{a}").eqNullSafe(F.col(f"{right}{a}")) for a in TRACKED_ATTRIBUTES],
    )


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """One row per ``(symbol, snapshot_date)``.

    Identical rows collapse; among differing rows of one fund and month the
    smallest attribute tuple is used, so the choice is deterministic.
    """
    attrs = F.struct(*TRACKED_ATTRIBUTES)
    return (
        snapshots.groupBy("symbol", "snapshot_date")
        .agg(F.min(attrs).alias("a"))
        .select("symbol", "snapshot_date", *[F.col(f"a.{c}").alias(c) for c in TRACKED_ATTRIBUTES])
    )


def _label_against_current(first: DataFrame, fund_versions: DataFrame) -> DataFrame:
    """Label snapshot rows against the stored current versions of their fund.

    'new' without a current version, 'changed' when some current version
    differs in a tracked attribute (NULL equals NULL, text compares exactly),
    else 'unchanged'.
    """
    cur = current_funds(fund_versions).select(
        "symbol", F.lit(True).alias("c_present"), *[F.col(a).alias(f"c_{a}") for a in TRACKED_ATTRIBUTES]
    )
    j = first.select("symbol", "snapshot_date", *TRACKED_ATTRIBUTES).join(small_side(cur), "symbol", "left")
    has_cur = F.coalesce(F.col("c_present"), F.lit(False))
    agg = j.groupBy("symbol", "snapshot_date").agg(
        F.count_if(has_cur).alias("n_current"),
        F.bool_or(has_cur & ~_same_attributes("", "c_")).alias("differs"),
    )
    change = (
        F.when(F.col("n_current") == 0, F.lit("new"))
        .when(F.coalesce(F.col("differs"), F.lit(False)), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return agg.select("symbol", "snapshot_date", change.alias("change"))


def _latest_snapshot(snapshots: DataFrame) -> DataFrame:
    latest = snapshots.agg(F.max("snapshot_date").alias("snapshot_date"))
    return snapshots.join(F.broadcast(latest), "snapshot_date")


def scd2_changes(fund_versions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Label each fund of the latest snapshot 'new', 'changed' or 'unchanged'."""
    rows = snapshot_rows(_latest_snapshot(snapshots))
    return _label_against_current(rows, fund_versions).select("symbol", "change")


def scd2_apply(fund_versions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Apply snapshots to the dimension in date order, as one set-based job.

    Each ``(symbol, snapshot_date)`` is one step.  A fund's first step is
    judged against its stored current versions; a later step changes the
    fund exactly when its attributes differ from the previous step's, because
    after any step the current attributes are that step's.  Every 'new' or
    'changed' step opens a version valid from the snapshot date until the
    fund's next change; the stored current versions of a changed fund close
    on its first change.  New keys continue from the greatest stored key in
    ``(snapshot_date, symbol)`` order.
    """
    rows = snapshot_rows(snapshots)
    by_symbol = Window.partitionBy("symbol").orderBy("snapshot_date")
    rows = rows.withColumn("step", F.row_number().over(by_symbol))
    for a in TRACKED_ATTRIBUTES:
        rows = rows.withColumn(f"p_{a}", F.lag(a).over(by_symbol))

    first_labels = _label_against_current(rows.filter(F.col("step") == 1), fund_versions)
    labelled = rows.join(first_labels, ["symbol", "snapshot_date"], "left")
    change = F.when(F.col("step") == 1, F.col("change")).when(
        _same_attributes("", "p_"), F.lit("unchanged")
    ).otherwise(F.lit("changed"))
    events = labelled.withColumn("change", change).filter(F.col("change") != "unchanged")

    next_change = F.lead("snapshot_date").over(Window.partitionBy("symbol").orderBy("snapshot_date"))
    opened = events.select("symbol", "snapshot_date", *TRACKED_ATTRIBUTES, next_change.alias("valid_to"))
    opened = with_new_keys(opened, fund_versions, "etf_key", ["snapshot_date", "symbol"]).select(
        "etf_key",
        "symbol",
        *TRACKED_ATTRIBUTES,
        F.col("snapshot_date").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )

    first_change = events.groupBy("symbol").agg(F.min("snapshot_date").alias("closed_on"))
    stored = fund_versions.select(*DIMENSION_COLUMNS).join(small_side(first_change), "symbol", "left")
    closes = F.col("closed_on").isNotNull() & is_current()
    kept = stored.select(
        "etf_key",
        "symbol",
        *TRACKED_ATTRIBUTES,
        "valid_from",
        F.when(closes, F.col("closed_on")).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(closes, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    return kept.unionByName(opened).select(*DIMENSION_COLUMNS)


def scd2_merge(fund_versions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Apply the latest snapshot (dated ``as_of`` = its snapshot_date) to the dimension."""
    return scd2_apply(fund_versions, _latest_snapshot(snapshots))


def scd2_replay(fund_versions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Rebuild the dimension by applying every snapshot in date order."""
    return scd2_apply(fund_versions, snapshots)


def with_new_keys(new: DataFrame, existing: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add ``key`` to new rows: the greatest existing key (0 without any) plus 1, 2, ... in ``order``."""
    greatest = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("_greatest"))
    placed = with_positions(new, order, "_place").crossJoin(F.broadcast(greatest))
    number = (F.col("_greatest") + F.col("_place") + 1).cast(existing.schema[key].dataType)
    return placed.withColumn(key, number).drop("_greatest", "_place")


def missing_rows(
    existing: DataFrame,
    seed: DataFrame,
    natural_key: list[str],
    surrogate_key: str | None = None,
    order_by: list[str] | None = None,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """The rows that :func:`insert_missing` adds, with the columns of ``existing``."""
    new = seed.join(existing.select(*natural_key).distinct(), natural_key, "left_anti")
    if surrogate_key is not None:
        new = with_new_keys(new, existing, surrogate_key, [*(order_by or []), *natural_key])
    given = defaults or {}
    return new.select(
        *(
            F.col(c) if c in new.columns else F.lit(given.get(c)).cast(existing.schema[c].dataType).alias(c)
            for c in existing.columns
        )
    )


def insert_missing(
    existing: DataFrame,
    seed: DataFrame,
    natural_key: list[str],
    surrogate_key: str | None = None,
    order_by: list[str] | None = None,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Insert seed rows whose natural key is absent; existing rows stay untouched.

    With ``surrogate_key``, inserted rows are numbered from the greatest
    existing key plus one, in ``order_by`` order (a seed list's position
    column keeps its listed order; the natural key by default), so reruns
    assign the same keys and a second run inserts nothing.  Columns missing
    from ``seed`` (other than the surrogate key) take their value in
    ``defaults``, or else NULL; a NULL that the seed gives stays.
    """
    return existing.unionByName(missing_rows(existing, seed, natural_key, surrogate_key, order_by, defaults))


def fund_seed_insert(fund_versions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add funds that have no dimension row, from their earliest snapshot.

    Keys continue from the greatest stored key in symbol order; stored rows
    are untouched, so a second run inserts nothing.
    """
    attrs = F.struct(*TRACKED_ATTRIBUTES)
    seeds = snapshots.groupBy("symbol").agg(
        F.min_by(F.struct("snapshot_date", *TRACKED_ATTRIBUTES), F.struct("snapshot_date", attrs)).alias("s")
    )
    seeds = seeds.select(
        "symbol",
        *[F.col(f"s.{a}").alias(a) for a in TRACKED_ATTRIBUTES],
        F.col("s.snapshot_date").alias("valid_from"),
        F.lit(True).alias("is_current"),
    )
    return insert_missing(fund_versions.select(*DIMENSION_COLUMNS), seeds, ["symbol"], "etf_key", defaults=FUND_VERSION_DEFAULTS)


def placeholder_funds(bars: DataFrame, fund_versions: DataFrame, category: str = "Unknown") -> DataFrame:
    """A new version for each fund that has bars but no dimension row, current or not.

    It is valid from the fund's first bar, named after its symbol, and takes the
    table's defaults for what isn't known; appended to the dimension, it lets the
    fund's bars reach the fact.
    """
    seeds = bars.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.min("price_date").alias("valid_from"))
    seeds = seeds.select("symbol", F.col("symbol").alias("etf_name"), F.lit(category).alias("category"), "valid_from")
    return missing_rows(fund_versions.select(*DIMENSION_COLUMNS), seeds, ["symbol"], "etf_key", defaults=FUND_VERSION_DEFAULTS)


def dimension_history(fund_versions: DataFrame) -> DataFrame:
    """Every stored version of a fund in order of its start, with the attributes that changed.

    ``changed`` joins the names of the attributes that differ from the version
    before by a comma; it is empty if none does, and NULL for a fund's first version.
    """
    order = Window.partitionBy("symbol").orderBy("valid_from", "etf_key")
    differs = [F.when(~F.col(a).eqNullSafe(F.lag(a).over(order)), F.lit(a)) for a in TRACKED_ATTRIBUTES]
    number = F.row_number().over(order)
    return fund_versions.select(
        "symbol",
        number.cast("int").alias("version_no"),
        "etf_key",
        "valid_from",
        "valid_to",
        "is_current",
        F.when(number > 1, F.concat_ws(",", *differs)).alias("changed"),
    )


def holds(date_col: Column, valid_from: Column, valid_to: Column) -> Column:
    """A version holds a date when ``valid_from <= date`` and (``valid_to`` NULL or ``date < valid_to``)."""
    return (valid_from <= date_col) & (valid_to.isNull() | (date_col < valid_to))


def versions_for_join(fund_versions: DataFrame) -> DataFrame:
    """Fund versions renamed for joining onto bars by symbol."""
    return fund_versions.select(
        F.col("symbol").alias("v_symbol"),
        "etf_key",
        F.col("valid_from").alias("v_from"),
        F.col("valid_to").alias("v_to"),
    )


def fund_version_asof(bars: DataFrame, fund_versions: DataFrame) -> DataFrame:
    """For each bar, the version(s) holding its date; NULL key when none does."""
    v = small_side(versions_for_join(fund_versions))
    cond = (F.col("symbol") == F.col("v_symbol")) & holds(F.col("price_date"), F.col("v_from"), F.col("v_to"))
    return bars.select("symbol", "price_date").join(v, cond, "left").select("symbol", "price_date", "etf_key")
