"""Exchange option volume: typing, daily totals, moving averages and spikes.

Daily totals are summed per ``(ticker, dt)`` with map-side partial
aggregation, so a day reported by many venues and re-sent many times
shuffles one row per partition. The moving-average window is partitioned by
ticker; a ticker holds one row per trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optrisk.config import DEFAULT_PARAMS, RiskParams
from optrisk.functions.text import parse_us_date, parse_volume_text

RAW_VOLUME_COLUMNS = [
    "trade_date",
    "options_class",
    "underlying",
    "product_type",
    "exchange",
    "volume",
    "received_at",
]
EXCHANGE_VOLUME_COLUMNS = ["dt", "cls", "ticker", "prod", "exch", "vol", "received_at"]
DAILY_SPIKE_COLUMNS = ["ticker", "dt", "tot_vol", "ma20", "weird_vol"]


def clean_volume(raw: DataFrame) -> DataFrame:
    """Typed exchange rows; rows whose date cannot be read keep a NULL ``dt``.

    ``received_at`` is typed as a session-time-zone timestamp whether the
    source stored it with or without a time zone.
    """
    return raw.select(
        parse_us_date(F.col("trade_date")).alias("dt"),
        F.col("options_class").alias("cls"),
        F.col("underlying").alias("ticker"),
        F.col("product_type").alias("prod"),
        F.col("exchange").alias("exch"),
        parse_volume_text(F.col("volume")).alias("vol"),
        F.col("received_at").cast("timestamp").alias("received_at"),
    )


def ingest_exchange_volume(raw: DataFrame) -> DataFrame:
    """Typed exchange volume with re-sent rows (equal in all seven raw columns) counted once."""
    return clean_volume(raw.select(*RAW_VOLUME_COLUMNS).dropDuplicates())


def daily_volume(exchange_volume: DataFrame) -> DataFrame:
    """Total volume per underlying and day over classes and venues; undated rows left out."""
    return (
        exchange_volume.where(F.col("dt").isNotNull())
        .groupBy("ticker", "dt")
        .agg(F.sum("vol").alias("tot_vol"))
    )


def volume_moving_average(daily: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Add ``ma20``: mean of this and up to 19 earlier daily totals of the ticker."""
    w = (
        Window.partitionBy("ticker")
        .orderBy("dt")
        .rowsBetween(-(params.volume_ma_rows - 1), Window.currentRow)
    )
    return daily.withColumn("ma20", F.avg("tot_vol").over(w))


def volume_spikes(daily: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Daily totals with ``ma20`` and ``weird_vol``: 1 if the total exceeds twice ``ma20``."""
    with_ma = volume_moving_average(daily, params)
    spike = F.when(F.col("tot_vol") > params.spike_multiple * F.col("ma20"), F.lit(1)).otherwise(F.lit(0))
    return with_ma.withColumn("weird_vol", spike).select(*DAILY_SPIKE_COLUMNS)


def busiest_volume_days(spikes: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Per ticker, the days with the largest totals, ties by earlier day."""
    w = Window.partitionBy("ticker").orderBy(F.col("tot_vol").desc_nulls_last(), F.col("dt").asc())
    return (
        spikes.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= params.top_volume_days)
        .select("ticker", "rank", "dt", "tot_vol", "ma20", "weird_vol")
    )


def latest_volume(spikes: DataFrame) -> DataFrame:
    """Per ticker, the reading of its newest day."""
    newest = F.max(F.struct("dt", "tot_vol", "ma20", "weird_vol")).alias("r")
    return spikes.groupBy("ticker").agg(newest).select(
        "ticker",
        F.col("r.dt").alias("vol_dt"),
        F.col("r.tot_vol").alias("tot_vol"),
        F.col("r.ma20").alias("ma20"),
        F.col("r.weird_vol").alias("weird_vol"),
    )


def volume_series(spikes: DataFrame) -> DataFrame:
    """The spike days, with total and moving average."""
    return spikes.where(F.col("weird_vol") == 1).select("ticker", "dt", "tot_vol", "ma20")


def attach_latest_volume(scored: DataFrame, latest: DataFrame) -> DataFrame:
    """Give each contract its underlying's latest reading, sent to them as in ``attach_market_inputs``; contracts are never dropped."""
    return scored.join(F.broadcast(latest), "ticker", "left")


def spike_return_study(spikes: DataFrame, returns: DataFrame, reach: int = 5) -> DataFrame:
    """Per ticker and place from ``-reach`` to ``reach``: the mean absolute return around volume spikes.

    Place 0 is the return row of the spike's day and the others count return rows from it. ``all_abs_ret``
    is the ticker's mean over all days. Tickers whose spikes all lack a return have no rows.
    """
    spike_days = spikes.where("weird_vol = 1").select("ticker", "dt", F.lit(True).alias("spike"))
    moves = returns.select("ticker", "dt", F.abs("ret").alias("move")).join(spike_days, ["ticker", "dt"], "left")
    by_ticker = Window.partitionBy("ticker").orderBy("dt")
    places = range(-reach, reach + 1)
    around = [F.when(F.col("spike"), F.lead("move", p).over(by_ticker)).alias(f"move_{i}") for i, p in enumerate(places)]
    stats = [
        F.struct(F.lit(p).alias("rel_day"), F.count(f"move_{i}").alias("n"), F.avg(f"move_{i}").alias("avg_abs_ret"))
        for i, p in enumerate(places)
    ]
    per_ticker = moves.select("ticker", "move", "spike", *around).groupBy("ticker")
    study = per_ticker.agg(F.count("spike").alias("spikes"), F.avg("move").alias("all_abs_ret"), F.array(*stats).alias("stats"))
    return study.where("spikes > 0").select("ticker", "all_abs_ret", F.inline("stats")).select(
        "ticker", "rel_day", "n", "avg_abs_ret", "all_abs_ret"
    )
