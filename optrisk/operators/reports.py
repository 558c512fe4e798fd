"""Reports over prices, chains and scored contracts, keyed by underlying.

Group-bys aggregate partially before their shuffle; per-ticker top-n uses a
ranking window that Spark limits per group before the shuffle, so a busy
underlying sends at most n rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optrisk.config import DEFAULT_PARAMS, RiskParams

RISKIEST_COLUMNS = [
    "ticker",
    "rank",
    "name",
    "type",
    "k",
    "mid",
    "bs",
    "iv",
    "spr",
    "oi",
    "opt_vol",
    "be_dist",
    "itm_prob",
    "score",
    "risk",
]


def contracts_by_type(chain: DataFrame) -> DataFrame:
    """Contracts per underlying and type."""
    return chain.groupBy("ticker", "type").agg(F.count(F.lit(1)).alias("n"))


def chain_summary_by_type(chain: DataFrame) -> DataFrame:
    """Mean strike, bid, ask, IV and open interest per underlying and type; NULLs skipped."""
    return chain.groupBy("ticker", "type").agg(
        F.avg("k").alias("avg_strike"),
        F.avg("bid").alias("avg_bid"),
        F.avg("ask").alias("avg_ask"),
        F.avg("iv").alias("avg_iv"),
        F.avg("oi").alias("avg_oi"),
        F.count(F.lit(1)).alias("n"),
    )


def risk_counts(scored: DataFrame) -> DataFrame:
    """Scored contracts per underlying, type and label."""
    return scored.groupBy("ticker", "type", "risk").agg(F.count(F.lit(1)).alias("n"))


def risk_averages_by_type(scored: DataFrame) -> DataFrame:
    """Unrounded mean risk measures per underlying and type."""
    return scored.groupBy("ticker", "type").agg(
        F.avg("score").alias("avg_score"),
        F.avg("spr").alias("avg_spread"),
        F.avg("iv").alias("avg_iv"),
        F.avg("be_dist").alias("avg_be_dist"),
        F.avg("itm_prob").alias("avg_itm_prob"),
        F.count(F.lit(1)).alias("n"),
    )


def risk_summary(scored: DataFrame) -> DataFrame:
    """Count, mean score to 2 places and mean spread and ITM probability to 3, per label."""
    return scored.groupBy("ticker", "type", "risk").agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.avg("score"), 2).alias("avg_score"),
        F.round(F.avg("spr"), 3).alias("avg_spread"),
        F.round(F.avg("itm_prob"), 3).alias("avg_itm_prob"),
    )


def risk_label_distribution(scored: DataFrame) -> DataFrame:
    """Label counts keyed as ``'<type> - <risk>'``."""
    return risk_counts(scored).select(
        "ticker", F.concat_ws(" - ", "type", "risk").alias("label"), "n"
    )


def riskiest_order() -> list[Column]:
    """Score descending, spread descending with NULLs last, then name."""
    return [F.col("score").desc(), F.col("spr").desc_nulls_last(), F.col("name").asc()]


def riskiest_contracts(scored: DataFrame, n: int = DEFAULT_PARAMS.top_contracts) -> DataFrame:
    """Per ticker the n riskiest contracts: score, then wider spread, then name."""
    w = Window.partitionBy("ticker").orderBy(*riskiest_order())
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(*RISKIEST_COLUMNS)
    )


def market_vs_model(scored: DataFrame) -> DataFrame:
    """Calls only: strike, market mid and model value."""
    return scored.where(F.col("type") == "call").select("name", "ticker", "exp", "k", "mid", "bs")


def iv_by_strike(scored: DataFrame) -> DataFrame:
    """Implied volatility by type and strike next to historical volatility."""
    return scored.select("name", "ticker", "type", "exp", "k", "iv", "hist_vol")


def break_even_vs_itm(scored: DataFrame) -> DataFrame:
    """Break-even distance and ITM probability of every contract."""
    return scored.select("name", "ticker", "type", "be_dist", "itm_prob")


def ticker_risk_overview(scored: DataFrame, latest: DataFrame) -> DataFrame:
    """One line per underlying: risk mix, mean score, market inputs and latest spike state."""
    def label_count(label: str) -> Column:
        return F.count(F.when(F.col("risk") == label, F.lit(1))).alias(f"n_{label}")

    mix = scored.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        label_count("avoid"),
        label_count("caution"),
        label_count("review"),
        F.avg("score").alias("avg_score"),
        F.max("s").alias("s"),
        F.max("hist_vol").alias("hist_vol"),
    )
    return mix.join(latest.select("ticker", "vol_dt", "weird_vol"), "ticker", "left")


def spike_risk_watchlist(with_volume: DataFrame) -> DataFrame:
    """Contracts labelled avoid or caution whose underlying's latest volume is a spike.

    The test is one condition over both sides of the volume join, so the
    optimizer keeps it above the join, where ``risk`` is a finished column,
    instead of pushing it down and inlining the whole valuation into a filter.
    """
    flagged_risk = F.when(F.col("weird_vol") == 1, F.col("risk"))
    return with_volume.where(flagged_risk.isin("avoid", "caution")).select(
        "name", "ticker", "score", "risk", "vol_dt", "tot_vol", "ma20"
    )


def replicate_rows(df: DataFrame, m: int = 10) -> DataFrame:
    """Each row m times with ``dup`` 0 to m - 1, generated in place without a join."""
    return df.withColumn("dup", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))


def return_histogram(returns: DataFrame, bins: int = DEFAULT_PARAMS.histogram_bins) -> DataFrame:
    """Per ticker, equal-width bins of returns from the smallest to the largest, empty bins too.

    Bin b spans ``[lo0 + (b-1) w, lo0 + b w)``; the last bin also holds the
    largest return, and a constant series widens the range by 0.5 each
    way. The range comes from a window over the ticker's rows, so binning,
    counting and filling empty bins all reuse one partitioning by ticker.
    """
    whole = Window.partitionBy("ticker")
    lo_raw = F.min("ret").over(whole)
    hi_raw = F.max("ret").over(whole)
    ranged = returns.select(
        "ticker",
        "ret",
        F.when(lo_raw == hi_raw, lo_raw - 0.5).otherwise(lo_raw).alias("lo0"),
        F.when(lo_raw == hi_raw, hi_raw + 0.5).otherwise(hi_raw).alias("hi0"),
    ).withColumn("w", (F.col("hi0") - F.col("lo0")) / bins)
    guess = F.floor((F.col("ret") - F.col("lo0")) / F.col("w")).cast("int") + 1
    binned = ranged.withColumn("b0", F.least(F.greatest(guess, F.lit(1)), F.lit(bins)))
    # Correct the guess against the bin edges exactly as they are reported.
    lo_edge = F.col("lo0") + (F.col("b0") - 1) * F.col("w")
    hi_edge = F.col("lo0") + F.col("b0") * F.col("w")
    fixed = (
        F.when((F.col("ret") < lo_edge) & (F.col("b0") > 1), F.col("b0") - 1)
        .when((F.col("ret") >= hi_edge) & (F.col("b0") < bins), F.col("b0") + 1)
        .otherwise(F.col("b0"))
    )
    counts = (
        binned.withColumn("bin", fixed)
        .groupBy("ticker", "lo0", "w", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_ticker = counts.groupBy("ticker", "lo0", "w").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts")
    )
    return per_ticker.select(
        "ticker", "lo0", "w", "counts", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    ).select(
        "ticker",
        "bin",
        (F.col("lo0") + (F.col("bin") - 1) * F.col("w")).alias("lo"),
        (F.col("lo0") + F.col("bin") * F.col("w")).alias("hi"),
        F.coalesce(F.try_element_at(F.col("counts"), F.col("bin")), F.lit(0).cast("long")).alias("n"),
    )


def _fit_points(prices: DataFrame) -> DataFrame:
    """``ticker, dt, x, y``: every close, with the calendar days since the ticker's first one."""
    first_dt = F.min("dt").over(Window.partitionBy("ticker"))
    return prices.where(F.col("close").isNotNull()).select(
        "ticker", "dt", F.datediff("dt", first_dt).cast("double").alias("x"), F.col("close").alias("y")
    )


def linear_fit(prices: DataFrame) -> DataFrame:
    """Per ticker, least squares of close on calendar days since the first day with a close.

    ``r2`` is NULL when the closes are constant or the slope is undefined.
    """
    return (
        _fit_points(prices)
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.regr_r2("y", "x").alias("r2_raw"),
            F.regr_syy("y", "x").alias("ss_tot"),
        )
        .select(
            "ticker",
            "n",
            "slope",
            "intercept",
            F.when((F.col("ss_tot") > 0) & F.col("slope").isNotNull(), F.col("r2_raw")).alias("r2"),
        )
    )


def linear_fit_values(prices: DataFrame) -> DataFrame:
    """Every close beside its value on the ticker's fitted line; NULL where the line has no slope."""
    pred = F.col("slope") * F.col("x") + F.col("intercept")
    return _fit_points(prices).join(linear_fit(prices), "ticker").select("ticker", "dt", F.col("y").alias("close"), pred.alias("pred"))


def risk_cube(scored: DataFrame) -> DataFrame:
    """Contract counts and mean scores at all 16 levels of underlying, expiry month, type and label.

    An ``all_`` column is 1 where its column is totalled, so a NULL month with ``all_month`` 0 stands for
    contracts without an expiry. The contracts are summed up once; the levels come from those sums.
    """
    levels = ["ticker", "month", "type", "risk"]
    groups = scored.withColumn("month", F.trunc("exp", "month")).groupBy(*levels)
    cells = groups.agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    return cells.cube(*levels).agg(
        *(F.grouping(c).cast("int").alias(f"all_{c}") for c in levels),
        F.sum("n").alias("n"),
        (F.sum("total") / F.sum("n")).alias("avg_score"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, zero counts included."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table"), "n") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
