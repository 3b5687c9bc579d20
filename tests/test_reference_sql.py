"""Spark queries against their DuckDB reference SQL on the stored tables."""

import os
from collections import Counter

import duckdb
import pytest

from fundbars import catalog
from fundbars.operators import reference_sql

TABLES = ("quote_payloads", "price_bars", "load_cursors", "fund_versions", "fund_snapshots", "markets")
ORDERED = {"latest_bars"}
SQL = reference_sql()


def _duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    cur = _duck(root).execute(SQL[name])
    expected_cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    df = getattr(catalog, name)(spark, root)
    assert df.columns == expected_cols
    got = [tuple(r) for r in df.collect()]
    if name in ORDERED:
        assert got == expected
    else:
        diff_missing = Counter(expected) - Counter(got)
        diff_extra = Counter(got) - Counter(expected)
        assert not diff_missing and not diff_extra, (list(diff_missing)[:3], list(diff_extra)[:3])
