"""Expressions that read a landed quote API response.

A good response body is a JSON object with a ``Time Series (Daily)`` member
mapping a date text to a record of string fields ``1. open`` ... ``5. volume``.
Everything here is a built-in Spark expression, evaluated inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundbars.sources.schemas import PRICE

# Top-level member holding the daily series.
SERIES_KEY = "Time Series (Daily)"
# Top-level members that mark a throttled response (value irrelevant).
RATE_LIMIT_KEYS = ("Note", "Information")
# Top-level member that marks an API error.
ERROR_KEY = "Error Message"
# Record fields, in the order open, high, low, close, volume.
FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
PRICE_COLUMNS = ("open", "high", "low", "close")

# Response outcomes, in the order their rules are tried.
HTTP_ERROR, INVALID, RATE_LIMITED, API_ERROR, OK = (
    "http_error",
    "invalid",
    "rate_limited",
    "api_error",
    "ok",
)

_SERIES_SCHEMA = f"struct<`{SERIES_KEY}`: map<string, map<string, string>>>"
_SERIES_TEXT_SCHEMA = f"struct<`{SERIES_KEY}`: map<string, string>>"
_RECORD_SCHEMA = "map<string, string>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def response_status(http_status: Column, body: Column) -> Column:
    """Outcome label of one response; the first matching rule wins.

    The body is read as the only element of an array, so text after the
    object counts as an error, as do single quotes, raw control characters
    and numbers like NaN.  A bracket in the body could close that array early,
    so such a body must also read as the only member of an object.  The keys
    are NULL for a NULL body, text that is not JSON (truncated files included)
    and JSON that is not an object.  Each body is parsed once for all rules.
    """
    strict = {"allowSingleQuotes": "false", "allowUnquotedControlChars": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string, string>>", strict)
    member = F.from_json(F.concat(F.lit('{"r":'), body, F.lit("}")), "map<string, string>", strict)
    whole = ~F.contains(body, F.lit("]")) | (F.size(member) == 1)
    keys = _once(parsed, lambda p: F.when((F.size(p) == 1) & whole, F.map_keys(F.get(p, 0))))

    def label(k: Column) -> Column:
        return (
            F.when(k.isNull(), F.lit(INVALID))
            .when(F.array_contains(k, RATE_LIMIT_KEYS[0]) | F.array_contains(k, RATE_LIMIT_KEYS[1]), F.lit(RATE_LIMITED))
            .when(F.array_contains(k, ERROR_KEY), F.lit(API_ERROR))
            .when(~F.array_contains(k, SERIES_KEY), F.lit(INVALID))
            .otherwise(F.lit(OK))
        )

    return F.when(http_status >= 400, F.lit(HTTP_ERROR)).otherwise(_once(keys, label))


def series_map(body: Column) -> Column:
    """The daily series as ``map<date text, map<field, text>>`` (NULL if absent).

    The direct parse fails as a whole when one entry is not an object; only
    then is the series re-read entry by entry, so such an entry becomes a
    record without fields while the others survive.  A date key written
    twice appears twice here; :func:`last_value_per_key` resolves it.
    """
    direct = F.from_json(body, _SERIES_SCHEMA)[SERIES_KEY]
    per_entry = F.transform_values(
        F.from_json(body, _SERIES_TEXT_SCHEMA)[SERIES_KEY], lambda _k, v: F.from_json(v, _RECORD_SCHEMA)
    )
    return F.coalesce(direct, per_entry)


def last_value_per_key(m: Column) -> Column:
    """The map with a key written twice keeping its last value, as JSON readers do.

    Repeated keys are detected in one pass; only then are the (key,
    position) pairs sorted and the last position per key kept.
    """
    entries = F.map_entries(m)
    positions = F.array_sort(F.transform(entries, lambda e, i: F.struct(e["key"].alias("k"), i.alias("i"))))
    last = F.filter(
        positions,
        lambda e, i: (i == F.size(positions) - 1) | (F.element_at(positions, i + 2)["k"] != e["k"]),
    )
    deduped = F.map_from_entries(
        F.transform(last, lambda e: F.struct(e["k"], F.element_at(entries, e["i"] + 1)["value"]))
    )
    return F.when(F.size(F.array_distinct(F.map_keys(m))) < F.size(m), deduped).otherwise(m)


def parse_date(text: Column) -> Column:
    """Year-month-day with or without zero padding; NULL unless a real calendar date.

    Years have four digits and no sign.
    """
    return F.when(text.rlike(r"^\d{4}-"), F.try_to_date(text, "yyyy-M-d"))


def parse_price(text: Column) -> Column:
    """Decimal text rounded half away from zero to four places; NULL if unreadable."""
    return text.try_cast(PRICE)


def parse_volume(text: Column) -> Column:
    """Whole-number text; ``'1.5'``, ``''`` and ``'N/A'`` are NULL."""
    return text.try_cast("bigint")


def parsed_values(record: Column) -> list[Column]:
    """Parsed open, high, low, close and volume of one record map."""
    return [parse_price(record[f]) for f in FIELDS[:4]] + [parse_volume(record[FIELDS[4]])]


def values_complete(record: Column) -> Column:
    """True when all five fields of a record parse (false for a NULL record)."""
    ok = F.lit(True)
    for v in parsed_values(record):
        ok = ok & v.isNotNull()
    return F.coalesce(ok, F.lit(False))


def fields_present(record: Column) -> Column:
    """True when all five field names are present in the record."""
    ok = F.lit(True)
    for f in FIELDS:
        ok = ok & F.map_contains_key(record, f)
    return F.coalesce(ok, F.lit(False))
