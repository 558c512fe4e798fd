"""Percentiles from stored summaries, against the rows themselves."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from optrisk.operators import volume_summaries as S
from optrisk.operators.volume import ingest_exchange_volume
from optrisk.plans import quality_jobs
from optrisk.sources.tables import read_raw_volume

ERROR = 0.005


def off_rank(volumes: list[float], row) -> list[str]:
    """The percentiles of a result row that are no volume of these or miss their rank."""
    ordered = sorted(volumes)
    assert row.n == len(ordered)
    return [
        p for p, share in S.SHARES.items()
        if row[p] not in ordered
        or bisect_left(ordered, row[p]) > (share + ERROR) * row.n + 1e-9
        or bisect_right(ordered, row[p]) < (share - ERROR) * row.n - 1e-9
    ]


def test_months_keep_the_error_bound(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = ingest_exchange_volume(read_raw_volume(spark, f"{data_root}/{folder}")).where("dt is not null and vol is not null")
        volumes = {(r.exch, r.month): r.v for r in rows.groupBy("exch", F.trunc("dt", "month").alias("month")).agg(F.collect_list("vol").alias("v")).collect()}
        got = quality_jobs.report_size_percentiles(spark, f"{data_root}/{folder}").collect()
        assert {(r.exch, r.month) for r in got} == set(volumes) and len(got) == len(volumes)
        assert [r for r in got if off_rank(volumes[r.exch, r.month], r)] == []


def test_late_rows_join_their_day_in_any_order(spark, scratch):
    rng, day = np.random.default_rng(5), dt.date(2026, 1, 30)
    n = 60_000  # made-up reports: far more a day than a sketch keeps
    rows = pd.DataFrame({
        "exch": rng.choice(["CBOE", "C2", None], n, p=[0.8, 0.1, 0.1]),
        "dt": [day + dt.timedelta(days=int(d)) for d in rng.integers(0, 4, n)],
        "vol": np.floor(rng.lognormal(5, 2, n)),
    }).astype({"exch": object})
    rows["exch"] = rows["exch"].where(rows["exch"].notna(), None)
    deliveries = np.array_split(np.arange(n), [100, 30_000, 30_001])
    frames = [spark.createDataFrame(list(rows.iloc[d].itertuples(index=False, name=None)), "exch string, dt date, vol double") for d in deliveries]
    unread = spark.createDataFrame([("CBOE", None, 1.0), ("CBOE", day, None)], "exch string, dt date, vol double")
    for name, order in {"forward": frames, "backward": frames[::-1]}.items():
        table = f"{scratch}/{name}"
        for i, frame in enumerate(order):
            S.add_delivery(frame.union(unread), table, i)
        S.add_delivery(order[-1].union(unread), table, len(order) - 1)  # runs again after a stop
        stored = S.read_summaries(spark, table)
        assert stored.count() == 12
        period = S.days_between(day, day + dt.timedelta(days=2))
        chosen = rows[rows["dt"] <= day + dt.timedelta(days=2)]
        got = S.period_percentiles(stored, period, "since").collect()
        assert sorted(str(r.exch) for r in got) == ["C2", "CBOE", "None"]
        for r in got:
            mine = chosen[chosen["exch"].isna() if r.exch is None else chosen["exch"] == r.exch]
            assert off_rank(mine["vol"].tolist(), r) == []
