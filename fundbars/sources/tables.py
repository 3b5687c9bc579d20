"""Reading the stored tables of one warehouse folder."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundbars.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the six stored tables of one warehouse folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def register_views(spark: SparkSession, root: str, names: tuple[str, ...] | None = None) -> list[str]:
    """Register stored tables of ``root`` as temporary views for ``spark.sql`` users.

    Views are lazy: a dashboard query over them is planned by Catalyst like
    any DataFrame query, with filters and column pruning pushed into the scans.
    """
    names = names or tuple(SCHEMAS)
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return list(names)
