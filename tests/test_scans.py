"""Blocked running aggregates equal the plain per-key window."""

import random

import pytest
from pyspark.sql import functions as F

from fundbars.operators import audit


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for i in range(400):
        key = "HOT" if rnd.random() < 0.6 else rnd.choice(["A", "B", "C"])
        value = None if rnd.random() < 0.2 else rnd.randint(-50, 50)
        data.append((key, i // 3, i % 3, value))  # (run, seq) order with ties broken by seq
    return spark.createDataFrame(data, "k string, run long, seq int, v int")


def test_late_landings_are_the_same_for_any_number_of_blocks(spark):
    # Made-up requests, enough for range bounds to be sampled; every 97th lands weeks late.
    late = F.when(F.col("id") % 97 == 0, 20_000_000).otherwise(0)
    landed = F.timestamp_seconds(1_700_000_000 + F.col("id") * 60 + late).cast("timestamp_ntz")
    requests = spark.range(60_000).select(
        (F.col("id") / 10).cast("bigint").alias("run_id"),
        (F.col("id") % 10).cast("int").alias("request_seq"),
        F.concat(F.lit("S"), F.col("id") % 10 * F.when(F.col("id") % 3 == 0, 0).otherwise(1)).alias("symbol"),
        landed.alias("landed_at"),
    )
    one, many = (
        audit.late_landings(requests.where("run_id % 20 = 0 or run_id > 5900"), n).agg(F.count("*"), F.sum("later_runs_before")).first()
        for n in (1_000_000, 200)
    )
    assert one == many and one[0] > 0
