"""Audits of the landing and of stored history.

These answer operational questions: how healthy is the landing per day,
which files arrived late, which stored bars contradict the latest landed
data, how far storage lags the landing, and which bars are reported under
attributes that were not valid on their date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundbars.functions.joins import small_side
from fundbars.functions.scans import BLOCK, block_count, blocked_running, with_order_blocks
from fundbars.operators.dimensions import holds, is_current, versions_for_join
from fundbars.operators.ingest import (
    BAR_KEY,
    BAR_VALUES,
    REQUEST_KEY,
    classify_payloads,
    complete_records,
    good_landed_records,
    landed_records,
    records_of,
)


def payload_status_counts(payloads: DataFrame) -> DataFrame:
    """Responses per landing day and outcome; copies of a file count once."""
    c = classify_payloads(payloads).select(
        *REQUEST_KEY, F.to_date("landed_at").alias("landed_date"), "status"
    ).dropDuplicates(REQUEST_KEY)
    return c.groupBy("landed_date", "status").agg(F.count("*").alias("payloads"))


def late_landings(payloads: DataFrame, rows_per_block: int = 1_000_000) -> DataFrame:
    """Responses that arrived after a response of a later run for the same fund.

    For a response of run ``a`` landed at ``L`` this counts the later runs of
    its symbol that landed strictly before ``L``.  A fund's runs are numbered
    in run order, and a suffix minimum of landing times finds the late
    responses.  The runs after a position are a union of at most one aligned
    range of 1, 2, 4, ... runs each; in every such range a running count in
    landing order tells how many landed before ``L``.  So n runs take about
    n log n steps, however late they are, and only ranges that a late response
    asks for are counted.  The scans are blocked
    (:mod:`fundbars.functions.scans`), so the fund that appears in every run
    is spread over many tasks.
    """
    req = payloads.select(*REQUEST_KEY, "symbol", "landed_at").dropDuplicates(REQUEST_KEY)
    runs = req.groupBy("symbol", "run_id").agg(F.min("landed_at").alias("m"))
    blocks = block_count(runs, rows_per_block)
    fwd = with_order_blocks(runs, ["run_id"], blocks)
    runs = blocked_running(fwd, ["symbol"], ["run_id"], F.lit(1), "sum", "pos", True, blocks).drop(BLOCK)
    back = [F.col("run_id").desc()]
    runs = blocked_running(with_order_blocks(runs, back, blocks), ["symbol"], back, F.col("m"), "min", "later_min", False, blocks)
    runs = runs.drop(BLOCK)
    q = req.join(runs.select("symbol", "run_id", "pos", "later_min"), ["symbol", "run_id"])
    late = q.filter(F.col("later_min") < F.col("landed_at"))

    # Range r of level k holds the positions from r * 2**k on.  Those after p are the ranges
    # that follow p's own wherever p lies in the first half of a pair of ranges.
    pos = F.col("pos").cast("bigint")
    levels = F.sequence(F.lit(0), F.lit(62))
    second_half = F.explode(F.filter(levels, lambda k: F.call_function("getbit", pos, k) == 1)).alias("level")
    first_half = F.explode(F.filter(levels, lambda k: F.call_function("getbit", pos, k) == 0)).alias("level")
    range_of = F.call_function("shiftright", pos, F.col("level"))
    counted = runs.select("symbol", "pos", F.col("m").alias("t"), second_half).withColumn("range", range_of)
    asked = late.select("symbol", "pos", F.col("landed_at").alias("t"), *REQUEST_KEY, first_half).withColumn("range", range_of + 1)
    key = ["symbol", "level", "range"]
    counted = counted.join(asked.select(*key).distinct(), key, "left_semi").select(*key, "t", F.lit(1).alias("is_run"))
    events = asked.select(*key, "t", F.lit(0).alias("is_run"), *REQUEST_KEY).unionByName(counted, allowMissingColumns=True)
    # At the same time a response comes before the runs, which so don't count as earlier.
    order = ["t", "is_run"]
    placed = with_order_blocks(events, order, blocks)
    found = blocked_running(placed, key, order, F.col("is_run"), "sum", "earlier", False, blocks).filter("is_run = 0")
    sums = found.groupBy(*REQUEST_KEY).agg(F.sum("earlier").alias("later_runs_before"))
    return late.join(sums, REQUEST_KEY).select(*REQUEST_KEY, "symbol", "landed_at", "later_runs_before")


def bar_revision_audit(bars: DataFrame, payloads: DataFrame) -> DataFrame:
    """Stored bars contradicted by the latest complete landed record for the same session."""
    landed = good_landed_records(payloads)
    j = bars.select(*BAR_KEY, *BAR_VALUES).join(
        landed.select(*BAR_KEY, *[F.col(c).alias(f"l_{c}") for c in BAR_VALUES], *REQUEST_KEY), BAR_KEY
    )
    differs = F.lit(False)
    for c in BAR_VALUES:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"l_{c}"))
    return j.filter(differs).select(
        *BAR_KEY,
        F.col("close").alias("stored_close"),
        F.col("l_close").alias("landed_close"),
        F.col("volume").alias("stored_volume"),
        F.col("l_volume").alias("landed_volume"),
        *REQUEST_KEY,
    )


def load_backlog(payloads: DataFrame, bars: DataFrame) -> DataFrame:
    """Per fund: landed sessions, stored bars, landed sessions not stored, newest of each."""
    landed = (
        complete_records(records_of(landed_records(payloads)))
        .select(*BAR_KEY)
        .distinct()
        .withColumn("is_landed", F.lit(True))
    )
    stored = bars.select(*BAR_KEY).withColumn("is_stored", F.lit(True))
    j = landed.join(stored, BAR_KEY, "full_outer")
    lnd = F.coalesce(F.col("is_landed"), F.lit(False))
    sto = F.coalesce(F.col("is_stored"), F.lit(False))
    return j.groupBy("symbol").agg(
        F.count_if(lnd).alias("landed"),
        F.count_if(sto).alias("stored"),
        F.count_if(lnd & ~sto).alias("missing"),
        F.max(F.when(lnd, F.col("price_date"))).alias("newest_landed"),
        F.max(F.when(sto, F.col("price_date"))).alias("newest_stored"),
    )


def restatement_diff(bars: DataFrame, fund_versions: DataFrame) -> DataFrame:
    """Bars whose current-version name or category differs from the version valid on their date."""
    v = small_side(
        versions_for_join(fund_versions).join(
            fund_versions.select(
                F.col("etf_key"), F.col("etf_name").alias("name_then"), F.col("category").alias("category_then")
            ),
            "etf_key",
        )
    )
    cond = (F.col("symbol") == F.col("v_symbol")) & holds(F.col("price_date"), F.col("v_from"), F.col("v_to"))
    then = bars.select("symbol", "price_date").join(v, cond).select(
        "symbol", "price_date", F.col("etf_key").alias("etf_key_then"), "name_then", "category_then"
    )
    now = fund_versions.filter(is_current()).select(
        "symbol",
        F.col("etf_key").alias("etf_key_now"),
        F.col("etf_name").alias("name_now"),
        F.col("category").alias("category_now"),
    )
    j = then.join(small_side(now), "symbol")
    differs = (F.col("category_then") != F.col("category_now")) | (F.col("name_then") != F.col("name_now"))
    return j.filter(differs).select(
        "symbol",
        "price_date",
        "etf_key_then",
        "etf_key_now",
        "category_then",
        "category_now",
        "name_then",
        "name_now",
    )
