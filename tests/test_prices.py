"""Price cleaning, returns, volatility and the per-ticker market inputs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from optrisk.operators import prices as P
from optrisk.operators import reports as R

BARS = "ticker string, bar_date date, open double, high double, low double, close double, adj_close double, volume double, loaded_at timestamp"


def _bars(spark, rows):
    return spark.createDataFrame(rows, BARS)


def _day(n):
    return dt.date(2026, 1, 1) + dt.timedelta(days=n)


def _load(n):
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=n)


def _series(spark, closes, ticker="TKA"):
    closes = [None if c is None else float(c) for c in closes]
    return _bars(spark, [(ticker, _day(i), c, c, c, c, c, 1000.0, _load(i)) for i, c in enumerate(closes)])


def test_returns_and_volatility_known_values(spark):
    prices = P.clean_prices(_series(spark, [100, 110, 99, 108.9]))
    rets = P.log_returns(prices)
    rows = P.rolling_volatility(rets).orderBy("dt").collect()
    assert [round(r.ret, 6) for r in rows] == [0.09531, -0.105361, 0.09531]
    assert rows[0].vol20 is None
    assert [round(r.vol20, 6) for r in rows[1:]] == [2.252523, 1.839177]
    summary = P.return_summary(rets).first()
    assert round(summary.avg_ret, 6) == 0.02842 and round(summary.day_vol, 6) == 0.115857
    assert summary.start_dt == _day(1) and summary.n == 3
    ann = P.annualized_volatility(rets).first()
    assert round(ann.ann_vol, 6) == 1.839177
    market = P.market_inputs(prices).first()
    assert market.val_dt == _day(3) and market.spot == 108.9 and market.rf == 0.045
    assert abs(market.hist_vol - ann.ann_vol) < 1e-15


def test_latest_load_wins_and_copies_change_nothing(spark):
    d = _day(0)
    rows = [
        ("TKA", d, 1.0, 1.0, 1.0, 10.0, 10.0, 5.0, _load(0)),
        ("TKA", d, 2.0, 2.0, 2.0, 20.0, 20.0, 5.0, _load(5)),  # corrected later
        ("TKA", d, 3.0, 3.0, 3.0, None, None, 9.0, _load(5)),  # tie on load time, NULL close is lowest
        ("TKA", None, 4.0, 4.0, 4.0, 40.0, 40.0, 5.0, _load(9)),  # corrupt row without a date
        ("TKB", d, 1.0, 1.0, 1.0, 0.0, 0.0, None, _load(1)),
    ]
    once = {tuple(r) for r in P.clean_prices(_bars(spark, rows)).collect()}
    twice = {tuple(r) for r in P.clean_prices(_bars(spark, rows + rows[::-1])).collect()}
    assert once == twice
    got = {r[0]: r for r in once}
    assert got["TKA"][5] == 20.0 and got["TKA"][2] == 2.0
    assert got["TKB"][5] == 0.0 and got["TKB"][7] is None
    assert len(once) == 2


def test_zero_and_null_closes_drop_returns(spark):
    prices = P.clean_prices(_series(spark, [100, 0, 50, None, 60, 66]))
    prev = {r.dt: r.prev for r in P.previous_close(prices).collect()}
    assert prev[_day(1)] == 100 and prev[_day(2)] == 0 and prev[_day(4)] is None
    rets = P.log_returns(prices).orderBy("dt").collect()
    assert [r.dt for r in rets] == [_day(5)]
    assert abs(rets[0].ret - math.log(66 / 60)) < 1e-15


def test_gaps_are_skipped_not_filled(spark):
    bars = _bars(spark, [("TKA", _day(i), c, c, c, c, c, 1.0, _load(i)) for i, c in [(0, 10.0), (5, 11.0), (6, 12.1)]])
    rows = P.previous_close(P.clean_prices(bars)).orderBy("dt").collect()
    assert [r.prev for r in rows] == [None, 10.0, 11.0]


def test_returns_sum_to_log_of_price_ratio(spark):
    closes = [100 * (1 + 0.01 * math.sin(i)) for i in range(50)]
    rets = P.log_returns(P.clean_prices(_series(spark, closes)))
    total = rets.agg(F.sum("ret")).first()[0]
    assert abs(total - math.log(closes[-1] / closes[0])) < 1e-12


def test_price_summary_rounds_half_away_from_zero(spark):
    s = P.price_summary(P.clean_prices(_series(spark, [1.005, 1.005, None]))).first()
    assert s.n == 3 and s.avg_close == 1.01 and s.min_close == 1.01 and s.max_close == 1.01


def test_spot_is_the_newest_close_even_when_null(spark):
    m = P.latest_spot(P.clean_prices(_series(spark, [10.0, 11.0, None]))).first()
    assert m.val_dt == _day(2) and m.spot is None


def test_histogram_bins_and_constant_series(spark):
    rets = P.log_returns(P.clean_prices(_series(spark, [100 * 1.01 ** (i % 7) for i in range(60)])))
    hist = R.return_histogram(rets).orderBy("bin").collect()
    assert [h.bin for h in hist] == list(range(1, 36))
    assert sum(h.n for h in hist) == rets.count()
    lo, hi = rets.agg(F.min("ret"), F.max("ret")).first()
    for h in hist:
        inside = [r.ret for r in rets.collect() if h.lo <= r.ret < h.hi or (h.bin == 35 and r.ret == hi)]
        assert len(inside) == h.n
    flat = P.log_returns(P.clean_prices(_series(spark, [100.0, 100.0, 100.0])))
    fh = R.return_histogram(flat).orderBy("bin").collect()
    assert fh[0].lo == -0.5 and abs(fh[-1].hi - 0.5) < 1e-15 and sum(h.n for h in fh) == 2


def test_linear_fit(spark):
    closes = [3.0 + 2.0 * i for i in range(10)]
    fit = R.linear_fit(P.clean_prices(_series(spark, closes))).first()
    assert abs(fit.slope - 2) < 1e-12 and abs(fit.intercept - 3) < 1e-12 and abs(fit.r2 - 1) < 1e-12
    flat = R.linear_fit(P.clean_prices(_series(spark, [5.0] * 4))).first()
    assert flat.slope == 0 and flat.r2 is None
    one = R.linear_fit(P.clean_prices(_series(spark, [5.0]))).first()
    assert one.n == 1 and one.slope is None and one.r2 is None


def test_tickers_are_independent(spark):
    a = _series(spark, [100, 101, 99, 103], "TKA")
    b = _series(spark, [50, 40, 45, 47], "TKB")
    alone = {tuple(r) for r in P.market_inputs(P.clean_prices(a)).collect()}
    both = {tuple(r) for r in P.market_inputs(P.clean_prices(a.unionByName(b))).where("ticker = 'TKA'").collect()}
    assert alone == both
