"""Explicit schemas for every stored table.

Reads never infer a schema: a wrong type in a stored file fails the read
instead of silently changing a report.  Timestamps are wall-clock UTC values
without a zone, so they are ``timestamp_ntz``.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)

QUOTE_PAYLOADS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("request_seq", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

PRICE_BARS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price_date", T.DateType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

LOAD_CURSORS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("last_loaded_date", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

FUND_VERSIONS = T.StructType(
    [
        T.StructField("etf_key", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("etf_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("index_tracked", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)

FUND_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("etf_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("index_tracked", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)

MARKETS = T.StructType(
    [
        T.StructField("market_key", T.LongType()),
        T.StructField("market_code", T.StringType()),
        T.StructField("market_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("market_open", T.StringType()),
        T.StructField("market_close", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)

SCHEMAS = {
    "quote_payloads": QUOTE_PAYLOADS,
    "price_bars": PRICE_BARS,
    "load_cursors": LOAD_CURSORS,
    "fund_versions": FUND_VERSIONS,
    "fund_snapshots": FUND_SNAPSHOTS,
    "markets": MARKETS,
}

# Fund attributes that the versioned dimension tracks.
TRACKED_ATTRIBUTES = ("etf_name", "category", "index_tracked", "currency")

# What a fund version holds in columns that its source leaves out.
FUND_VERSION_DEFAULTS = {"currency": "USD", "is_current": True}
