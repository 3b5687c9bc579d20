"""Landed API responses stored as one raw JSON file per request.

A poller that saves each response body as it arrives writes::

    <landing>/run_id=<run id>/<request_seq>_<SYMBOL>.json

This reader turns such a folder into the ``quote_payloads`` table: one row
per file, the body as text (whatever it holds, truncated or not), the run
and request from the path, and the file's modification time as
``landed_at``.  The HTTP status is not in the file, so it is taken as 200
unless a ``<request_seq>_<SYMBOL>.<status>.json`` suffix records another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundbars.sources.schemas import QUOTE_PAYLOADS

_NAME = r"^(\d+)_([^./]+?)(?:\.(\d{3}))?\.json$"


def read_landed_json(spark: SparkSession, landing: str) -> DataFrame:
    """Read a folder of landed JSON responses as payload rows with the declared schema."""
    files = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", False)
        .text(landing)
        .select(
            F.col("value").alias("body"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("mtime"),
        )
    )
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    run = F.regexp_extract(F.col("path"), r"run_id=(\d+)/", 1)
    status = F.regexp_extract(name, _NAME, 3)
    out = files.select(
        run.cast("bigint").alias("run_id"),
        F.regexp_extract(name, _NAME, 1).cast("int").alias("request_seq"),
        F.upper(F.regexp_extract(name, _NAME, 2)).alias("symbol"),
        F.when(status == "", F.lit(200)).otherwise(status.cast("int")).alias("http_status"),
        F.when(F.length("body") > 0, F.col("body")).alias("body"),
        F.col("mtime").cast("timestamp_ntz").alias("landed_at"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in QUOTE_PAYLOADS.fields])
