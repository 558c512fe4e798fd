"""Exchange volume, spikes, risk flags and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from optrisk.operators import risk as Rk
from optrisk.operators import volume as V
from optrisk.operators.valuation import attach_market_inputs

RAW = "trade_date string, options_class string, underlying string, product_type string, exchange string, volume string, received_at timestamp"
T0 = dt.datetime(2026, 1, 5, 18, 0)


def _daily(spark, totals, ticker="TKA"):
    rows = [(ticker, dt.date(2026, 1, 1) + dt.timedelta(days=i), float(v) if v is not None else None) for i, v in enumerate(totals)]
    return spark.createDataFrame(rows, "ticker string, dt date, tot_vol double")


def test_moving_average_and_spikes(spark):
    rows = V.volume_spikes(_daily(spark, [10, 10, 100])).orderBy("dt").collect()
    assert [r.ma20 for r in rows] == [10, 10, 40] and [r.weird_vol for r in rows] == [0, 0, 1]
    rows = V.volume_spikes(_daily(spark, [10, 10, 40])).orderBy("dt").collect()
    assert rows[-1].ma20 == 20 and rows[-1].weird_vol == 0
    rows = V.volume_spikes(_daily(spark, [10, None, 100])).orderBy("dt").collect()
    assert rows[1].weird_vol == 0 and rows[2].ma20 == 55
    long = V.volume_spikes(_daily(spark, [1] * 25 + [1000])).orderBy("dt").collect()
    assert long[-1].ma20 == (19 + 1000) / 20


def test_ingest_dedupes_and_keeps_unreadable_dates(spark):
    rows = [
        ("1/5/2026", "TKA", "TKA", "S", "CBOE", "10", T0),
        ("1/5/2026", "TKA", "TKA", "S", "CBOE", "10", T0),  # re-sent copy
        ("1/5/2026", "TKA", "TKA", "S", "CBOE", "10", T0 + dt.timedelta(days=1)),  # differs in arrival: kept
        ("1/5/2026", "TKA1", "TKA", "S", "BATS", "n/a", T0),
        ("2/30/2026", "TKA", "TKA", "S", "EDGX", "7", T0),
        ("N/A", "TKA", "TKA", "S", "EDGX", "7", T0),
    ]
    raw = spark.createDataFrame(rows, RAW)
    assert V.clean_volume(raw).count() == 6
    ex = V.ingest_exchange_volume(raw)
    assert ex.count() == 5 and ex.where(F.col("dt").isNull()).count() == 2
    daily = V.daily_volume(ex).collect()
    assert len(daily) == 1 and daily[0].tot_vol == 20.0


def test_busiest_and_latest(spark):
    spikes = V.volume_spikes(_daily(spark, [5, 9, None, 9, 1]))
    top = V.busiest_volume_days(spikes).orderBy("rank").collect()
    assert [r.tot_vol for r in top] == [9, 9, 5, 1, None]
    assert top[0].dt < top[1].dt
    latest = V.latest_volume(spikes).first()
    assert latest.vol_dt == dt.date(2026, 1, 5) and latest.tot_vol == 1


def _flags(spark, row):
    cols = "spr double, oi double, opt_vol double, be_dist double, itm_prob double, prem double, iv double, hist_vol double"
    return Rk.score_contracts(spark.createDataFrame([row], cols)).first()


def test_flags_are_strict_and_null_safe(spark):
    at_threshold = _flags(spark, (0.30, 25.0, 10.0, 0.15, 0.25, 0.50, 0.26, 0.2))
    assert at_threshold.score == 0 and at_threshold.risk == "review"
    beyond = _flags(spark, (0.31, 24.0, 9.0, 0.16, 0.24, 0.51, 0.27, 0.2))
    assert beyond.score == 7 and beyond.risk == "avoid"
    missing = _flags(spark, (None, None, None, None, None, None, None, None))
    assert missing.score == 0 and all(missing[f] == 0 for f in Rk.FLAG_COLUMNS)


def test_labels(spark):
    df = spark.createDataFrame([(s,) for s in range(8)], "score int")
    got = [r.risk for r in df.select(Rk.risk_label(F.col("score")).alias("risk")).orderBy("score").collect()]
    assert got == ["review", "review", "review", "caution", "caution", "avoid", "avoid", "avoid"]


def test_received_at_is_a_session_timestamp(spark, scratch):
    ntz = "trade_date string, options_class string, underlying string, product_type string, exchange string, volume string, received_at timestamp_ntz"
    raw = spark.createDataFrame([("1/5/2026", "TKA", "TKA", "S", "CBOE", "10", T0)], ntz)
    raw.write.parquet(f"{scratch}/ov")
    typed = V.clean_volume(spark.read.parquet(f"{scratch}/ov"))
    assert dict(typed.dtypes)["received_at"] == "timestamp"
    assert typed.first().received_at == T0


def test_contracts_are_not_gathered_by_underlying_to_look_up_its_figures(spark):
    chain = spark.range(4).selectExpr("'TKA' AS ticker", "cast(id AS string) AS name")
    market = spark.range(1).selectExpr("'TKA' AS ticker", "9D AS spot", "DATE'2026-06-26' AS val_dt", "0.2D AS hist_vol")
    latest = spark.range(1).selectExpr("'TKA' AS ticker", "5D AS tot_vol")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # tables that Spark takes for large
    try:
        for joined in (attach_market_inputs(chain, market), V.attach_latest_volume(chain, latest)):
            assert "SortMergeJoin" not in joined._jdf.queryExecution().executedPlan().toString()
            assert joined.count() == 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
