"""The incremental jobs: late rows, re-sent rows and restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from optrisk.operators import prices as P
from optrisk.operators import volume as V
from optrisk.streaming.price_loader import read_price_table, start_price_history_load
from optrisk.streaming.silent_venues import SIGN_SCHEMA, changed_signs, read_silences, start_silence_alerts
from optrisk.streaming.volume_stream import (
    RAW_VOLUME_SCHEMA,
    read_daily_spikes,
    start_volume_spike_stream,
)

T0 = dt.datetime(2026, 2, 1, 20, 0)


def _volume_rows():
    rows = []
    for d in range(25):
        day = dt.date(2026, 1, 1) + dt.timedelta(days=d)
        text = f"{day.month}/{day.day}/{day.year}"
        for ex, v in [("CBOE", 10 + d), ("BATS", 5)]:
            rows.append((text, "TKA", "TKA", "S", ex, str(v * (4 if d == 21 else 1)), T0 + dt.timedelta(days=d)))
        rows.append((text, "TKB", "TKB", "S", "C2", "3", T0 + dt.timedelta(days=d)))
    rows.append(("1/3/2026", "TKA", "TKA", "S", "EDGX", "50", T0 + dt.timedelta(days=40)))  # weeks late
    rows.append(("N/A", "TKA", "TKA", "S", "EDGX", "50", T0))
    rows.append(("1/4/2026", "TKA", "TKA", "S", "EDGX", "n/a", T0))
    return rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_volume_stream_equals_batch_after_restart(spark, scratch):
    rows = _volume_rows()
    src, table, ck = f"{scratch}/src", f"{scratch}/daily", f"{scratch}/ck"
    rows.sort(key=lambda r: r[-1])
    parts = [rows[:20], rows[20:45] + rows[:5], rows[45:], rows[-3:]]  # re-sent rows in later deliveries
    for i, part in enumerate(parts):
        spark.createDataFrame(part, RAW_VOLUME_SCHEMA).coalesce(1).write.parquet(f"{src}/delivery_{i}")
        if i in (1, 3):
            start_volume_spike_stream(spark, f"{src}/*", table, ck, max_files_per_trigger=1).awaitTermination()
    batch = V.volume_spikes(V.daily_volume(V.ingest_exchange_volume(spark.createDataFrame(rows, RAW_VOLUME_SCHEMA))))
    assert _rows(read_daily_spikes(spark, table)) == _rows(batch)
    assert read_daily_spikes(spark, table).where("weird_vol = 1").count() >= 1


def test_a_late_row_is_added_without_reading_earlier_days_again(spark, scratch):
    src, table, ck = f"{scratch}/src", f"{scratch}/daily", f"{scratch}/ck"
    for i, volume in enumerate(("10", "7")):
        row = ("1/5/2026", "TKA", "TKA", "S", "C2", volume, T0 + dt.timedelta(days=30 * i))
        spark.createDataFrame([row], RAW_VOLUME_SCHEMA).write.parquet(f"{src}/delivery_{i}")
        start_volume_spike_stream(spark, f"{src}/*", table, ck).awaitTermination()
        for stored in Path(f"{table}-rows").rglob("*.parquet"):
            stored.write_text("not a table")  # made up for the test: whoever reads it fails
    assert [r.tot_vol for r in read_daily_spikes(spark, table).collect()] == [17.0]


def test_price_loads_merge_to_clean_prices(spark, scratch):
    schema = "ticker string, bar_date date, open double, high double, low double, close double, adj_close double, volume double, loaded_at timestamp"
    d0 = dt.date(2026, 3, 2)
    first = [("TKA", d0 + dt.timedelta(days=i), 1.0, 1.0, 1.0, 10.0 + i, 10.0 + i, 100.0, T0) for i in range(5)]
    correction = [("TKA", d0 + dt.timedelta(days=2), 1.0, 1.0, 1.0, 99.0, 99.0, 100.0, T0 + dt.timedelta(days=9))]
    stale = [("TKA", d0 + dt.timedelta(days=2), 1.0, 1.0, 1.0, 55.0, 55.0, 100.0, T0 + dt.timedelta(days=1))]
    loads = [first, correction, stale + first[:2], [("TKB", None, 1.0, 1.0, 1.0, 5.0, 5.0, 1.0, T0)]]
    src, table, ck = f"{scratch}/src", f"{scratch}/prices", f"{scratch}/ck"
    for i, load in enumerate(loads):
        spark.createDataFrame(load, schema).coalesce(1).write.parquet(f"{src}/load_{i}")
        if i in (1, 3):
            start_price_history_load(spark, f"{src}/*", table, ck, max_files_per_trigger=1).awaitTermination()
    everything = spark.createDataFrame([r for load in loads for r in load], schema)
    got = _rows(read_price_table(spark, table))
    assert got == _rows(P.clean_prices(everything))
    assert [r for r in got if r[1] == d0 + dt.timedelta(days=2)][0][5] == 99.0


def silences(rows, hours):
    """Each feed's last sign of life before a silence, found by walking its sorted times."""
    times, clock = {}, max(r[-1] for r in rows)
    for r in rows:
        times.setdefault((r[2], r[4]), set()).add(r[-1])
    limit = dt.timedelta(hours=hours)
    return sorted(
        (*feed, at, at + limit) for feed, seen in times.items() for at, after in zip(sorted(seen), [*sorted(seen)[1:], clock], strict=True) if after - at > limit
    )


def test_silent_venues_are_reported_once_however_the_rows_arrive(spark, scratch):
    feeds = {  # hours of the signs of life
        ("TKA", "CBOE"): range(0, 400, 5),
        ("TKA", "BATS"): [0, 10, 60, 61, 200],  # silent, back, silent, back, silent
        ("TKB", "C2"): [3, 27],  # never returns
        ("TKB", "EDGX"): [0, 24, 48, 72],  # exactly a day apart: not silent until the end
        ("TKC", "C2"): [371],  # a day before the clock's last reading, to the hour
    }
    rows = [("1/3/2026", t, t, "S", x, "5", T0 + dt.timedelta(hours=h)) for (t, x), hours in feeds.items() for h in hours]
    rows.sort(key=lambda r: r[-1])
    expected = silences(rows, 24)
    assert len(expected) == 5
    for name, cuts in {"one": [0], "many": [0, 9, 10, 40, 90]}.items():
        src, table, ck = (f"{scratch}/{name}-{part}" for part in ("src", "alerts", "ck"))
        for i, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(rows)], strict=True)):
            part = rows[a:b] + rows[a : a + 2]  # some rows twice
            spark.createDataFrame(part, RAW_VOLUME_SCHEMA).coalesce(1).write.parquet(f"{src}/delivery_{i}")
            if i in (1, 2, len(cuts) - 1):
                start_silence_alerts(spark, f"{src}/*", table, ck, 24, max_files_per_trigger=1, state_partitions=2).awaitTermination()
        assert _rows(read_silences(spark, table)) == expected


def test_signs_of_life_change_only_their_own_feed(spark):
    def hour(h):
        return T0 + dt.timedelta(hours=h)

    known = [("T", "back", hour(0), hour(24), True), ("T", "gone", hour(1), hour(25), False), ("T", "told", hour(2), hour(26), True)]
    signs = [("T", "back", hour(60)), ("T", "back", hour(0)), ("T", "new", hour(59)), ("T", "gone", hour(-90))]
    got = changed_signs(
        spark.createDataFrame(signs, "ticker string, exch string, last_at timestamp"), spark.createDataFrame(known, SIGN_SCHEMA), 24
    )
    assert sorted((r.exch, r.last_at, r.raised) for r in got.collect()) == [("back", hour(60), False), ("gone", hour(1), True), ("new", hour(59), False)]
