"""Ingestion: from landed API responses to a deduplicated batch of new bars.

The loader receives one landed file per API request.  These operators label
each response, explode good series into typed records, decide which requests
of a run count (a run stops at its first failure), filter records by the
per-fund load cursor and pick the winning record per ``(symbol, price_date)``.
They run over all runs and funds at once; nothing loops over symbols.

Identical copies of a landed file are tolerated everywhere: the per-request
summary and the batch are built from copy-insensitive aggregates (``max``,
``bool_or``, ``max_by``), and only the record-level outputs deduplicate
explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundbars.functions import payload as P
from fundbars.functions.clock import TimestampLike, now_lit
from fundbars.functions.joins import small_side

REQUEST_KEY = ["run_id", "request_seq"]
BAR_KEY = ["symbol", "price_date"]
BAR_VALUES = ["open", "high", "low", "close", "volume"]
# Ids of inserted bars are spread over this many days per symbol slot: more than
# there are from the epoch to the last day of the year 9999, the latest that parses.
_ID_DAY_SPAN = 4_000_000
_ID_EPOCH = "0000-01-01"


def spread_requests(payloads: DataFrame) -> DataFrame:
    """Spread landed rows over the cluster when the scan is too coarse for it.

    JSON parsing is the costly step; a landing stored as a few large files
    would otherwise parse in a few tasks.  Rows are dealt round-robin, not by
    key, so many copies of one file cannot pile up in one task (the copy
    deduplications aggregate partially before their own shuffle).  A scan
    that already yields enough splits is left alone.
    """
    spark = payloads.sparkSession
    try:
        parallelism = spark.sparkContext.defaultParallelism
        splits = payloads.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the scan's own splits.
        return payloads
    if splits >= parallelism:
        return payloads
    return payloads.repartition(parallelism)


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Landed rows (copies kept) with ``status`` and the parsed ``series`` of good ones.

    Status, raw series and the final series are separate projections, so
    each costly parse runs once and is then referenced as a column.
    """
    keep = ["run_id", "request_seq", "symbol", "landed_at"]
    labelled = spread_requests(payloads).select(
        *keep, "body", P.response_status(F.col("http_status"), F.col("body")).alias("status")
    )
    parsed = labelled.select(
        *keep, "status", F.when(F.col("status") == P.OK, P.series_map(F.col("body"))).alias("series_raw")
    )
    return parsed.select(*keep, "status", P.last_value_per_key(F.col("series_raw")).alias("series"))


def payload_classify(payloads: DataFrame) -> DataFrame:
    """One outcome label per distinct request ``(run_id, request_seq)``."""
    return (
        classify_payloads(payloads)
        .select("run_id", "request_seq", "symbol", "status")
        .dropDuplicates(REQUEST_KEY)
    )


def landed_records(payloads: DataFrame) -> DataFrame:
    """Every landed row exploded into its series records, typed (copies kept).

    A row without records (failed response, empty series) keeps one row
    with NULL ``date_text``, so request-level facts survive the explode.
    This is the only place response bodies are parsed; jobs materialize it
    once and derive summaries, batches and quarantine from it.
    """
    c = classify_payloads(payloads)
    exploded = c.select(
        *REQUEST_KEY,
        "symbol",
        "landed_at",
        "status",
        F.explode_outer(F.col("series")).alias("date_text", "record"),
    )
    values = P.parsed_values(F.col("record"))
    out = exploded.select(
        *REQUEST_KEY,
        "symbol",
        "landed_at",
        "status",
        "date_text",
        P.parse_date(F.col("date_text")).alias("price_date"),
        *[v.alias(n) for v, n in zip(values, BAR_VALUES)],
        P.fields_present(F.col("record")).alias("fields_present"),
    )
    bad = F.col("price_date").isNull()
    for n in BAR_VALUES:
        bad = bad | F.col(n).isNull()
    return out.withColumn("bad", F.col("date_text").isNotNull() & bad)


def records_of(landed: DataFrame) -> DataFrame:
    """The series records of good responses (rows with a ``date_text``).

    Only 'ok' responses carry a parsed series, so the record test alone
    selects them; testing the status here would let the optimizer push the
    response classification below the request spreading, into the scan.
    """
    return landed.filter(F.col("date_text").isNotNull())


def summaries_of(landed: DataFrame) -> DataFrame:
    """One row per distinct request with what the cutoff and cursor rules need.

    ``null_date``: some record key is not a calendar date; ``max_date``:
    latest record date; ``bad_max``: latest date of a record with an
    unreadable value.  All aggregates ignore copies of a file, and a
    request's records sit in one partition, so partial aggregation leaves
    one row per request before any shuffle.  Symbol, status and landing
    time are the same for every copy of a request, so they are grouping
    columns; the aggregates then fit a hash aggregation.
    """
    rec = F.col("date_text").isNotNull()
    return landed.groupBy(*REQUEST_KEY, "symbol", "status", "landed_at").agg(
        F.coalesce(F.bool_or(rec & F.col("price_date").isNull()), F.lit(False)).alias("null_date"),
        F.max("price_date").alias("max_date"),
        F.max(F.when(rec & F.col("bad"), F.col("price_date"))).alias("bad_max"),
    )


def request_summaries(payloads: DataFrame) -> DataFrame:
    """Per-request summary straight from landed payloads (see :func:`summaries_of`)."""
    return summaries_of(landed_records(payloads))


EXPLODE_COLUMNS = [*REQUEST_KEY, "symbol", "date_text", "price_date", *BAR_VALUES, "bad"]


def payload_explode(payloads: DataFrame) -> DataFrame:
    """Typed daily records of every good response, one per series entry, with a ``bad`` flag."""
    return records_of(landed_records(payloads)).dropDuplicates([*REQUEST_KEY, "date_text"]).select(*EXPLODE_COLUMNS)


def bad_record_quarantine(payloads: DataFrame) -> DataFrame:
    """Records of good responses that cannot become bars, with the reason."""
    return quarantine_of(landed_records(payloads))


def quarantine_of(landed: DataFrame) -> DataFrame:
    """Bad records with the reason.

    ``bad_date`` when the key is not a calendar date, ``missing_field`` when a
    field is absent, else ``bad_number``.  Cursors are not consulted.
    """
    recs = records_of(landed).filter(F.col("bad")).dropDuplicates([*REQUEST_KEY, "date_text"])
    reason = (
        F.when(F.col("price_date").isNull(), F.lit("bad_date"))
        .when(~F.col("fields_present"), F.lit("missing_field"))
        .otherwise(F.lit("bad_number"))
    )
    return recs.select(*REQUEST_KEY, "symbol", "date_text", reason.alias("reason"))


def _with_cursor(df: DataFrame, cursors: DataFrame) -> DataFrame:
    """Attach each row's load cursor (exact symbol match) as ``cursor``."""
    c = cursors.select("symbol", F.col("last_loaded_date").alias("cursor"))
    return df.join(small_side(c), "symbol", "left")


def after_cursor(date_col: Column, cursor_col: Column) -> Column:
    """True when a date lies strictly after the cursor; every date passes without one."""
    return date_col.isNotNull() & (cursor_col.isNull() | (date_col > cursor_col))


def request_failed(cursor_col: Column) -> Column:
    """Whether a summarized request fails given its symbol's cursor.

    Not 'ok', a record whose date does not parse, or a record after the
    cursor with an unreadable value.  Bad values at or before the cursor are
    ignored, as the loader never parses them.
    """
    return (
        (F.col("status") != P.OK)
        | F.col("null_date")
        | after_cursor(F.col("bad_max"), cursor_col)
    )


def judged_requests(payloads: DataFrame, cursors: DataFrame) -> DataFrame:
    """Request summaries with ``failed``, the run's ``first_failure_seq`` and ``kept``.

    Cursors are taken as given (they do not move within this judgement).
    The run-level minimum is a window over ``run_id``; a run holds a handful
    of requests, so its partitions stay small.
    """
    return judged_of(landed_records(payloads), cursors)


def judged_of(landed: DataFrame, cursors: DataFrame) -> DataFrame:
    """:func:`judged_requests` of responses that are already parsed."""
    s = _with_cursor(summaries_of(landed), cursors)
    s = s.withColumn("failed", request_failed(F.col("cursor")))
    run = Window.partitionBy("run_id")
    s = s.withColumn("first_failure_seq", F.min(F.when(F.col("failed"), F.col("request_seq"))).over(run))
    kept = F.col("first_failure_seq").isNull() | (F.col("request_seq") < F.col("first_failure_seq"))
    return s.withColumn("kept", kept)


def run_cutoff(payloads: DataFrame, cursors: DataFrame) -> DataFrame:
    """Requests of each run that come before the run's first failed request."""
    return judged_requests(payloads, cursors).filter("kept").select(*REQUEST_KEY, "symbol")


def run_outcome(first_status: Column) -> Column:
    """'complete' without a failure, 'rate_limited' if throttled first, else 'failed'."""
    return (
        F.when(first_status.isNull(), F.lit("complete"))
        .when(first_status == P.RATE_LIMITED, F.lit("rate_limited"))
        .otherwise(F.lit("failed"))
    )


def run_status_report(payloads: DataFrame, cursors: DataFrame) -> DataFrame:
    """One outcome line per run: requests, kept, first failure and outcome."""
    j = judged_requests(payloads, cursors)
    fail_status = F.when(F.col("status") == P.OK, F.lit("bad_record")).otherwise(F.col("status"))
    first_is = F.col("request_seq") == F.col("first_failure_seq")
    agg = j.groupBy("run_id").agg(
        F.count("*").alias("requests"),
        F.count_if("kept").alias("kept"),
        F.min("first_failure_seq").alias("first_failure_seq"),
        F.max(F.when(first_is, fail_status)).alias("first_failure_status"),
    )
    return agg.select(
        "run_id",
        "requests",
        "kept",
        "first_failure_seq",
        "first_failure_status",
        run_outcome(F.col("first_failure_status")).alias("outcome"),
    )


CURSOR_FILTER_COLUMNS = [*REQUEST_KEY, "symbol", "date_text", "price_date", *BAR_VALUES]


def cursor_filter(payloads: DataFrame, cursors: DataFrame) -> DataFrame:
    """Records dated strictly after their symbol's cursor (all dated records without one)."""
    recs = _with_cursor(payload_explode(payloads), cursors)
    return recs.filter(after_cursor(F.col("price_date"), F.col("cursor"))).select(*CURSOR_FILTER_COLUMNS)


def latest_per_bar(records: DataFrame) -> DataFrame:
    """Per ``(symbol, price_date)`` the record of the greatest ``(run_id, request_seq)``.

    ``max_by`` aggregates partially on the map side, so the many repeats of a
    session across overlapping responses collapse before the shuffle.
    """
    order = F.struct("run_id", "request_seq")
    payload = F.struct(*BAR_VALUES, "run_id", "request_seq")
    return (
        records.groupBy(*BAR_KEY)
        .agg(F.max_by(payload, order).alias("w"))
        .select(*BAR_KEY, *[F.col(f"w.{c}").alias(c) for c in [*BAR_VALUES, "run_id", "request_seq"]])
    )


def complete_records(records: DataFrame) -> DataFrame:
    """Records with a date and all five values."""
    cond = F.col("price_date").isNotNull()
    for n in BAR_VALUES:
        cond = cond & F.col(n).isNotNull()
    return records.filter(cond)


def load_batch(payloads: DataFrame, cursors: DataFrame) -> DataFrame:
    """Deduplicated new bars of one load: kept requests, after the cursor, latest response wins."""
    return batch_of(landed_records(payloads), cursors)


def batch_of(landed: DataFrame, cursors: DataFrame) -> DataFrame:
    """:func:`load_batch` of responses that are already parsed; jobs pass a stored table, as it is read repeatedly."""
    kept = judged_of(landed, cursors).filter("kept").select(*REQUEST_KEY)
    recs = records_of(landed).join(small_side(kept), REQUEST_KEY, "left_semi")
    recs = _with_cursor(complete_records(recs), cursors)
    recs = recs.filter(after_cursor(F.col("price_date"), F.col("cursor")))
    return latest_per_bar(recs)


def _new_ids(inserted: DataFrame, max_id: DataFrame) -> DataFrame:
    """Deterministic, collision-free ids for inserted bars.

    ``max stored id + 1 + symbol slot * span + days since year 0``: unique per
    ``(symbol, price_date)``, above every stored id and independent of
    partitioning, so a recomputed task yields the same ids.  Only the
    distinct inserted symbols are ranked, never the rows.
    """
    symbols = inserted.select("symbol").distinct()
    symbols = symbols.withColumn("slot", F.dense_rank().over(Window.orderBy("symbol")) - 1)
    days = F.datediff(F.col("price_date"), F.lit(_ID_EPOCH).cast("date"))
    return (
        inserted.join(symbols, "symbol")
        .crossJoin(F.broadcast(max_id))
        .withColumn("id", F.col("max_id") + 1 + F.col("slot") * _ID_DAY_SPAN + days)
        .drop("slot", "max_id")
    )


def bar_upsert(
    target: DataFrame, batch: DataFrame, now: TimestampLike = None, id_floor: DataFrame | None = None
) -> DataFrame:
    """Merge a batch into stored bars: insert new keys, overwrite existing ones.

    Stored ids are kept; overwritten and inserted rows get ``fetched_at = now``.
    Rows the batch does not touch pass through unchanged.  ``id_floor`` (one
    row, ``max_id``) is the greatest id in use when ``target`` is only part
    of the stored table.
    """
    b = batch.select(*BAR_KEY, *[F.col(c).alias(f"b_{c}") for c in BAR_VALUES], F.lit(True).alias("in_batch"))
    t = target.select("id", *BAR_KEY, *BAR_VALUES, "fetched_at")
    j = t.join(b, BAR_KEY, "full_outer")
    hit = F.coalesce(F.col("in_batch"), F.lit(False))
    merged = j.select(
        "id",
        *BAR_KEY,
        *[F.when(hit, F.col(f"b_{c}")).otherwise(F.col(c)).alias(c) for c in BAR_VALUES],
        F.when(hit, now_lit(now)).otherwise(F.col("fetched_at")).alias("fetched_at"),
    )
    max_id = id_floor if id_floor is not None else target.agg(F.coalesce(F.max("id"), F.lit(0)).alias("max_id"))
    stored = merged.filter(F.col("id").isNotNull())
    inserted = _new_ids(merged.filter(F.col("id").isNull()).drop("id"), max_id)
    cols = ["id", *BAR_KEY, *BAR_VALUES, "fetched_at"]
    return stored.select(*cols).unionByName(inserted.select(*cols))


def upsert_counts(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Per symbol of the batch: keys inserted (new) and updated (already stored)."""
    stored = target.select(*BAR_KEY, F.lit(True).alias("stored"))
    j = batch.select(*BAR_KEY).join(stored, BAR_KEY, "left")
    return j.groupBy("symbol").agg(
        F.count_if(F.col("stored").isNull()).alias("inserted"),
        F.count_if(F.col("stored").isNotNull()).alias("updated"),
    )


def cursor_advance(cursors: DataFrame, batch: DataFrame, now: TimestampLike = None) -> DataFrame:
    """Loaded symbols move to their latest batch date (stamped ``now``); the rest stay."""
    latest = batch.groupBy("symbol").agg(F.max("price_date").alias("new_date"))
    j = cursors.select("symbol", "last_loaded_date", "updated_at").join(latest, "symbol", "full_outer")
    moved = F.col("new_date").isNotNull()
    return j.select(
        "symbol",
        F.when(moved, F.col("new_date")).otherwise(F.col("last_loaded_date")).alias("last_loaded_date"),
        F.when(moved, now_lit(now)).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def good_landed_records(payloads: DataFrame) -> DataFrame:
    """Latest complete landed record per ``(symbol, price_date)`` over all good responses."""
    return latest_per_bar(complete_records(records_of(landed_records(payloads))))


def bar_backfill(target: DataFrame, payloads: DataFrame, now: TimestampLike = None) -> DataFrame:
    """Upsert every good landed record regardless of cursors and run failures."""
    return bar_upsert(target, good_landed_records(payloads), now)
