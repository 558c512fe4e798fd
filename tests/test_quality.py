"""Delivery reports against plain Python versions on the small tables."""

from __future__ import annotations

import datetime as dt

import pytest

from optrisk.operators import quality, reports
from optrisk.plans import jobs, quality_jobs
from optrisk.sources.workbooks import date_text

D = [dt.date(2026, 3, d) for d in range(1, 13)]


def test_venue_states(spark):
    rows = [("A", D[1], "X", 5.0), ("A", D[1], "Y", 0.0), ("A", D[2], "Y", None), ("B", D[2], "X", 1.0), ("A", None, "Z", 1.0), ("B", D[3], "Y", 2.0)]
    volume = spark.createDataFrame(rows, "ticker string, dt date, exch string, vol double")
    prices = spark.createDataFrame([(D[0],), (D[4],)], "dt date")
    got = {(r.ticker, r.dt): (r.reported, r.quiet, r.missing) for r in quality.volume_coverage(volume, prices).collect()}
    assert got == {
        ("A", D[1]): (["X", "Y"], [], []),
        ("A", D[2]): ([], ["X"], ["Y"]),
        ("A", D[3]): ([], ["Y"], ["X"]),
        ("A", D[4]): ([], [], ["X", "Y"]),
        ("B", D[2]): (["X"], [], ["Y"]),
        ("B", D[3]): (["Y"], [], ["X"]),
        ("B", D[4]): ([], [], ["X", "Y"]),
    }


def test_days_since_the_last_trade(spark):
    days = [D[i] for i in (0, 1, 3, 4, 6, 7, 8, 9)]  # not every day is a trading day
    prices = spark.createDataFrame([(d,) for d in days], "dt date")
    trades = {"before": dt.date(2025, 1, 1), "closed": D[2], "edge": D[3], "day": D[1], "late": D[11], "never": None}
    rows = [(n, "T", "call", t, D[9], 1.0, 2, "review") for n, t in trades.items()]
    scored = spark.createDataFrame(rows, "name string, ticker string, type string, last_trade date, val_dt date, mid double, score int, risk string")
    got = {r.name: r.days_since for r in quality.stale_quotes(scored, prices).collect()}
    expected = {n: sum(t < d <= D[9] for d in days) for n, t in trades.items() if t}
    assert got == {n: k for n, k in expected.items() if k > 5}
    assert got == {"before": 8, "closed": 6, "day": 6}


def test_parse_report_counts_every_row(spark, data_root):
    folder = f"{data_root}/sf0.001"
    report = quality_jobs.chain_parse_report(spark, folder).collect()
    grid = spark.read.parquet(f"{folder}/chain_cells.parquet")
    assert {r.file: r.rows_read for r in report} == {r.file: r["count"] for r in grid.groupBy("file").count().collect()}
    assert sum(r.contract_rows for r in report) == jobs.parse_chain_sections(spark, folder).count()
    assert all(min(r[1:]) >= 0 for r in report)


def test_fitted_values_keep_the_mean(spark):
    rows = [("A", D[i], c) for i, c in enumerate([3.0, None, 5.0, 4.0, 9.0])] + [("B", D[0], 1.0)]
    got = reports.linear_fit_values(spark.createDataFrame(rows, "ticker string, dt date, close double")).collect()
    a = [r for r in got if r.ticker == "A"]
    assert len(a) == 4 and sum(r.pred for r in a) == pytest.approx(sum(r.close for r in a))
    assert [r.pred for r in got if r.ticker == "B"] == [None]


def test_date_cells():
    assert date_text("46023", False) == "2026-01-01"
    assert date_text("44561", True) == "2026-01-01"
    assert date_text("1", False) == "1900-01-01" and date_text("61", False) == "1900-03-01"
    assert date_text("46023.75", False) == "2026-01-01 18:00:00"
