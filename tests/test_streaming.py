"""Streaming load and counts over a landing folder, with a restart in between."""

import datetime as dt
import os
from collections import Counter

from fundbars.operators import audit
from fundbars.plans import storage
from fundbars.streaming.bar_stream import start_bar_stream
from fundbars.streaming.status_stream import latest_counts, start_status_stream
from tests import brute
from tests.fixtures import bars_df
from tests.payloads import as_dicts, cursors_df, payloads_df, row
from tests.test_ingest import _scenario


def _land(spark, rows, folder, name, stamp):
    """Write one landing file (Parquet) and stamp its arrival time."""
    tmp = os.path.join(folder, f"_tmp_{name}")
    payloads_df(spark, rows).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    target = os.path.join(folder, f"{name}.parquet")
    os.replace(os.path.join(tmp, part), target)
    os.utime(target, (stamp, stamp))


def _files(rows):
    ordered = sorted(rows, key=lambda r: (r[5], r[0], r[1]))
    return [ordered[:3], ordered[3:6], ordered[6:]]


def test_bar_stream_survives_restart_and_matches_arrival_order(spark, scratch_dir):
    rows = _scenario()
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    files = _files(rows)
    args = dict(
        root=os.path.join(scratch_dir, "wh"),
        checkpoint=os.path.join(scratch_dir, "ckpt"),
        initial_bars=bars_df(spark, []),
        initial_cursors=cursors_df(spark, {}),
        now="2024-04-05 00:00:00",
        max_files_per_trigger=1,
    )
    for i, chunk in enumerate(files[:2]):
        _land(spark, chunk, landing, f"f{i}", 1_700_000_000 + i)
    start_bar_stream(spark, landing, **args).awaitTermination()
    _land(spark, files[2], landing, "f2", 1_700_000_002)
    start_bar_stream(spark, landing, **args).awaitTermination()
    # Replaying the same landing again is a no-op.
    start_bar_stream(spark, landing, **args).awaitTermination()

    got = storage.read_bars(spark, storage.Layout(args["root"])).collect()
    got = {(r.symbol, r.price_date): (r.open, r.high, r.low, r.close, r.volume) for r in got}
    expected, _, _ = brute.replay(as_dicts(rows), {}, {}, order="arrival")
    assert got == expected


def test_status_stream_counts_copies_once_across_batches(spark, scratch_dir):
    rows = _scenario()
    copy = rows[0]
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    files = _files(rows)
    # The same file lands again later, and another weeks behind the newest.
    rows.append(row(9, 1, "AAAA", "{}", landed=dt.datetime(2024, 3, 1)))
    files[2] = files[2] + [copy, rows[-1]]
    root, ckpt = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ckpt")
    _land(spark, files[0], landing, "f0", 1_700_000_000)
    start_status_stream(spark, landing, root, ckpt, max_files_per_trigger=1).awaitTermination()
    for i in (1, 2):
        _land(spark, files[i], landing, f"f{i}", 1_700_000_000 + i)
    start_status_stream(spark, landing, root, ckpt, max_files_per_trigger=1).awaitTermination()
    got = Counter({(r.landed_date, r.status): r.payloads for r in latest_counts(spark, root).collect()})
    exp = Counter({(r.landed_date, r.status): r.payloads for r in audit.payload_status_counts(payloads_df(spark, rows)).collect()})
    assert got == exp
    assert sum(got.values()) == len({(r[0], r[1]) for r in rows})
    assert dt.date(2024, 4, 4) in {d for d, _ in got}
