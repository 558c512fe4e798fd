"""Daily prices: cleaning, returns, volatility and the per-ticker market inputs.

Every window is partitioned by ``ticker`` and ordered by ``dt``; a ticker's
rows are bounded by its trading days, so no window partition grows with the
number of underlyings. The windows of one chain share a single exchange and
sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optrisk.config import DEFAULT_PARAMS, RiskParams

PRICE_COLUMNS = ["ticker", "dt", "open", "high", "low", "close", "adj", "stk_vol"]


def _by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("dt")


def clean_prices(bars: DataFrame) -> DataFrame:
    """One price row per ticker and day from the vendor's daily bars.

    Rows without a date are dropped. Of several loads of a day the one with
    the latest ``loaded_at`` wins; ties go to the greater close (NULL
    lowest), then the greater volume, then the other prices, so the result
    never depends on row order and re-delivered copies change nothing. The
    pick is a ``max`` over a struct, which Spark combines map-side before the
    shuffle, so a day delivered many times costs one row per partition.
    """
    winner = F.max(
        F.struct(
            F.col("loaded_at"),
            F.col("close"),
            F.col("volume"),
            F.col("open"),
            F.col("high"),
            F.col("low"),
            F.col("adj_close"),
        )
    ).alias("w")
    return (
        bars.where(F.col("bar_date").isNotNull())
        .groupBy("ticker", F.col("bar_date").alias("dt"))
        .agg(winner)
        .select(
            "ticker",
            "dt",
            F.col("w.open").alias("open"),
            F.col("w.high").alias("high"),
            F.col("w.low").alias("low"),
            F.col("w.close").alias("close"),
            F.col("w.adj_close").alias("adj"),
            F.col("w.volume").alias("stk_vol"),
        )
    )


def previous_close(prices: DataFrame, price_col: str = "close") -> DataFrame:
    """Add ``prev``: the price of the ticker's previous row present (gaps are skipped)."""
    return prices.withColumn("prev", F.lag(price_col).over(_by_ticker()))


def log_returns(prices: DataFrame, price_col: str = "close") -> DataFrame:
    """Daily log returns ``ln(close / prev)``.

    Rows whose price or previous price is NULL or not positive have no
    return and are dropped, which also drops each ticker's first row.
    """
    with_prev = previous_close(prices, price_col)
    return with_prev.where((F.col(price_col) > 0) & (F.col("prev") > 0)).withColumn(
        "ret", F.log(F.col(price_col) / F.col("prev"))
    )


def annualise(c: Column, params: RiskParams = DEFAULT_PARAMS) -> Column:
    """Scale a daily volatility to a yearly one with the trading-day count."""
    return c * math.sqrt(params.trading_days)


def rolling_volatility(returns: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Add ``vol20`` and ``vol60``: annualised sample deviation of the last 20 and 60 returns.

    Frames count rows, the current one included; a frame with one value gives NULL.
    """
    w = _by_ticker()
    short = w.rowsBetween(-(params.vol_short_rows - 1), Window.currentRow)
    long = w.rowsBetween(-(params.vol_long_rows - 1), Window.currentRow)
    return returns.withColumns(
        {
            "vol20": annualise(F.stddev_samp("ret").over(short), params),
            "vol60": annualise(F.stddev_samp("ret").over(long), params),
        }
    )


def return_summary(returns: DataFrame) -> DataFrame:
    """Per ticker: mean and sample deviation of returns, their date range and count."""
    return returns.groupBy("ticker").agg(
        F.avg("ret").alias("avg_ret"),
        F.stddev_samp("ret").alias("day_vol"),
        F.min("dt").alias("start_dt"),
        F.max("dt").alias("end_dt"),
        F.count(F.lit(1)).alias("n"),
    )


def annualized_volatility(returns: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Per ticker, historical volatility of the whole history, ``day_vol * sqrt(252)``."""
    return (
        returns.groupBy("ticker")
        .agg(F.stddev_samp("ret").alias("day_vol"))
        .withColumn("ann_vol", annualise(F.col("day_vol"), params))
    )


def price_summary(prices: DataFrame) -> DataFrame:
    """Per ticker: date range, row count, and mean, lowest and highest close to cents."""
    return prices.groupBy("ticker").agg(
        F.min("dt").alias("start_dt"),
        F.max("dt").alias("end_dt"),
        F.count(F.lit(1)).alias("n"),
        F.round(F.avg("close"), 2).alias("avg_close"),
        F.round(F.min("close"), 2).alias("min_close"),
        F.round(F.max("close"), 2).alias("max_close"),
    )


def latest_spot(prices: DataFrame) -> DataFrame:
    """Per ticker, the valuation date (newest day) and the close on that day as spot."""
    newest = F.max(F.struct("dt", "close")).alias("newest")
    return prices.groupBy("ticker").agg(newest).select(
        "ticker", F.col("newest.dt").alias("val_dt"), F.col("newest.close").alias("spot")
    )


def market_inputs(prices: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Per ticker: valuation date, spot, risk-free rate and historical volatility.

    Every ticker with prices has a row; ``hist_vol`` is NULL with fewer than
    two returns. Spot and volatility come out of one aggregation over the
    previous-close window, so the prices are shuffled once.
    """
    with_prev = previous_close(prices)
    has_ret = (F.col("close") > 0) & (F.col("prev") > 0)
    ret = F.when(has_ret, F.log(F.col("close") / F.col("prev")))
    return (
        with_prev.groupBy("ticker")
        .agg(
            F.max(F.struct("dt", "close")).alias("newest"),
            F.stddev_samp(ret).alias("day_vol"),
        )
        .select(
            "ticker",
            F.col("newest.dt").alias("val_dt"),
            F.col("newest.close").alias("spot"),
            F.lit(params.rf).alias("rf"),
            annualise(F.col("day_vol"), params).alias("hist_vol"),
        )
    )


def _inputs_by_load_date(trading_days: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The function that replays one ticker's loads in order; it works out the inputs after each."""

    def replay(loads: pd.DataFrame) -> pd.DataFrame:
        loads = loads.sort_values("as_of")
        dated = loads["dt"].notna().to_numpy()
        days, at = np.unique(loads["dt"][dated].to_numpy(), return_inverse=True)
        bar_close = loads["close"][dated].to_numpy(dtype=float)
        load_dates, ends = np.unique(loads["as_of"].to_numpy(), return_index=True)
        ends = np.append(np.concatenate([[0], np.cumsum(dated)])[ends[1:]], len(at))  # dated bars known by each date
        present = np.zeros(len(days), dtype=bool)
        close = np.full(len(days), np.nan)
        rows, start = [], 0
        for as_of, end in zip(load_dates, ends):
            present[at[start:end]] = True
            close[at[start:end]] = bar_close[start:end]
            start = end
            if end == 0:
                continue
            places = np.flatnonzero(present)
            known = close[places]
            priced = known > 0  # False for a missing close
            has_return = priced[1:] & priced[:-1]
            returns = np.log(known[1:][has_return] / known[:-1][has_return])
            vol = returns.std(ddof=1) * math.sqrt(trading_days) if len(returns) > 1 else np.nan
            rows.append((loads["ticker"].iloc[0], as_of, days[places[-1]], known[-1], vol))
        return pd.DataFrame(rows, columns=["ticker", "as_of", "val_dt", "spot", "hist_vol"])

    return replay


def market_inputs_history(bars: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Per ticker and load date: the spot and volatility that the bars loaded until then give.

    A late bar or a correction counts from its load date on. Load dates
    before a ticker's first dated bar have no row. Repeated deliveries are
    folded into one row per ticker, day and load date before the shuffle, so
    a ticker's group is bounded by its trading days and their corrections.
    """
    loads = (
        bars.groupBy("ticker", F.col("bar_date").alias("dt"), F.to_date("loaded_at").alias("as_of"))
        .agg(F.max(F.struct("loaded_at", "close")).alias("kept"))
        .select("ticker", "dt", "as_of", F.col("kept.close").alias("close"))
    )
    return loads.groupBy("ticker").applyInPandas(
        _inputs_by_load_date(params.trading_days),
        "ticker string, as_of date, val_dt date, spot double, hist_vol double",
    )
