"""Reports on the vendors' deliveries: what did not parse, who did not report, which quotes are old."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optrisk.config import DEFAULT_PARAMS, RiskParams
from optrisk.functions.text import clean_cell, parse_last_trade
from optrisk.operators import chain as chain_ops

#: A quote older than this many trading days is stale.
STALE_DAYS = 5


def _unread(raw: Column, value: Column) -> Column:
    """1 if a cell holds something other than a placeholder and still has no value."""
    cleaned = clean_cell(raw)
    return F.when(value.isNull() & cleaned.isNotNull() & ~cleaned.isin("", "-"), 1).otherwise(0)


def chain_parse_report(grid: DataFrame, sections: DataFrame) -> DataFrame:
    """Per chain file: rows read, contracts kept and lost, and cells of contracts that did not parse.

    ``sections`` are the contract rows of ``grid``. A row is lost if it looks like a contract but no marker or
    no header precedes it.
    """
    looks = clean_cell(F.get("cells", F.lit(0))).rlike(chain_ops.CONTRACT_NAME_PATTERN)
    read = grid.groupBy("file").agg(F.count(F.lit(1)).alias("rows_read"), F.count(F.when(looks, 1)).alias("named"))
    numbers = [
        _unread(cell, chain_ops.parse_number_cell(cell)) for cell in map(chain_ops.cell_under, chain_ops.NUMERIC_HEADERS)
    ]
    dates = [
        _unread(cell, parse_last_trade(clean_cell(cell))) for cell in map(chain_ops.cell_under, chain_ops.LAST_TRADE_HEADERS)
    ]
    bad = sections.select(
        "file",
        sum(numbers, F.lit(0)).alias("bad_numbers"),
        sum(dates, F.lit(0)).alias("bad_dates"),
        F.when(chain_ops.expiry_of(F.col("name")).isNull(), 1).otherwise(0).alias("bad_expiries"),
    )
    counts = ["bad_numbers", "bad_dates", "bad_expiries"]
    kept = bad.groupBy("file").agg(F.count(F.lit(1)).alias("contract_rows"), *(F.sum(c).alias(c) for c in counts))
    none = F.lit(0).cast("long")
    contract_rows = F.coalesce("contract_rows", none)
    return read.join(kept, "file", "left").select(
        "file",
        "rows_read",
        contract_rows.alias("contract_rows"),
        (F.col("named") - contract_rows).alias("lost_rows"),
        *(F.coalesce(c, none).alias(c) for c in counts),
    )


def volume_coverage(exchange_volume: DataFrame, prices: DataFrame) -> DataFrame:
    """Per underlying and trading day, the venues that reported, were quiet, or are missing.

    A venue is quiet if it sent nothing for the underlying that day but volume for another. Every
    venue that ever reported volume for the underlying is in one of the lists.
    """
    rows = exchange_volume.where(F.col("dt").isNotNull()).select("ticker", "dt", "exch", "vol")
    filled = rows.where(F.col("vol").isNotNull())
    days = rows.select("dt").union(prices.select("dt")).distinct()
    calendar = days.agg(F.sort_array(F.collect_set("dt")).alias("days"))  # one row: a few hundred days a year
    venues = filled.groupBy("ticker", "exch").agg(F.min("dt").alias("since"))
    first = venues.groupBy("ticker").agg(F.min("since").alias("first"))
    expected = (
        venues.join(first, "ticker")
        .join(F.broadcast(calendar))
        .select("ticker", "exch", F.explode(F.filter("days", lambda d: d >= F.col("first"))).alias("dt"))
    )
    sent = rows.groupBy("ticker", "dt", "exch").agg(F.max(F.col("vol").isNotNull()).alias("has_volume"))
    active = filled.select("dt", "exch").distinct().withColumn("active", F.lit(True))
    state = (
        F.when(F.col("has_volume"), "reported")
        .when(F.col("has_volume").isNull() & F.col("active"), "quiet")
        .otherwise("missing")
    )
    states = expected.join(sent, ["ticker", "dt", "exch"], "left").join(active, ["dt", "exch"], "left")
    lists = [
        F.sort_array(F.collect_set(F.when(F.col("state") == s, F.col("exch")))).alias(s) for s in ("reported", "quiet", "missing")
    ]
    return states.withColumn("state", state).groupBy("ticker", "dt").agg(*lists)


def stale_quotes(scored: DataFrame, prices: DataFrame, stale_days: int = STALE_DAYS) -> DataFrame:
    """Contracts whose last trade lies more than ``stale_days`` trading days before the valuation date.

    ``scored`` holds the contracts' ``last_trade`` too. A trading day is one on which any underlying has a price, so a
    missing bar makes no quote look fresher.
    """
    days = prices.select("dt").distinct()
    span = days.agg(F.explode(F.sequence(F.min("dt"), F.max("dt"))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per calendar day
    ranks = span.join(days, F.col("day") == F.col("dt"), "left").select("day", F.count("dt").over(so_far).alias("rank"))
    at_trade = ranks.select(F.col("day").alias("last_trade"), F.col("rank").alias("trade_rank"))
    at_value = ranks.select(F.col("day").alias("val_dt"), F.col("rank").alias("value_rank"))
    since = (F.col("value_rank") - F.coalesce("trade_rank", F.lit(0))).cast("int")  # no rank: before the first price
    return (
        scored.where(F.col("last_trade") < F.col("val_dt"))
        .join(at_value, "val_dt")
        .join(at_trade, "last_trade", "left")
        .withColumn("days_since", since)
        .where(F.col("days_since") > stale_days)
        .select("name", "ticker", "type", "last_trade", "val_dt", "days_since", "mid", "score", "risk")
    )


def price_delivery_check(bars: DataFrame) -> DataFrame:
    """Per ticker, how late, incomplete, unusable and corrected its daily bars are.

    A trading day is one on which any ticker has a bar. A day counts as corrected if its loads disagree
    on the close; a missing close differs from every number.
    """
    filled = F.count("close")
    corrected = (F.min("close") != F.max("close")) | ((filled > 0) & (filled < F.count(F.lit(1))))
    days = (
        bars.where(F.col("bar_date").isNotNull())
        .groupBy("ticker", F.col("bar_date").alias("dt"))
        .agg(
            F.max(F.struct("loaded_at", "close")).alias("kept"),  # the load that the cleaned prices keep
            F.coalesce(corrected, F.lit(False)).alias("corrected"),
        )
    )
    per_ticker = days.groupBy("ticker").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.coalesce("kept.close", F.lit(0.0)) <= 0, 1)).alias("n_no_close"),
        F.count_if("corrected").alias("n_corrected"),
    )
    calendar = bars.where(F.col("bar_date").isNotNull()).select(F.col("bar_date").alias("day")).distinct()
    ranks = calendar.select(  # one row per trading day of the market
        "day",
        F.row_number().over(Window.orderBy("day")).alias("rank"),
        F.row_number().over(Window.orderBy(F.desc("day"))).alias("rank_from_end"),
    )
    first = ranks.select(F.col("day").alias("first_dt"), F.col("rank").alias("first_rank"))
    last = ranks.select(F.col("day").alias("last_dt"), F.col("rank").alias("last_rank"), "rank_from_end")
    return (
        per_ticker.join(first, "first_dt")
        .join(last, "last_dt")
        .select(
            "ticker",
            "last_dt",
            (F.col("rank_from_end") - 1).cast("long").alias("days_behind"),
            (F.col("last_rank") - F.col("first_rank") + 1 - F.col("n")).alias("n_missing"),
            "n_no_close",
            "n_corrected",
        )
    )


def _months(start: str, end: str) -> Column:
    return F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))


def spike_report_gaps(spikes: DataFrame, coverage: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Spells of volume spikes beside the gaps in venue reports that may have caused them.

    A spell is a run of successive spike days, a gap a run of successive trading days on which a venue is
    missing. They meet if they share a day, counting the days that the spell's first average looks back on.
    Both are spread over the months that they touch, and a pair is joined in the first month that it shares.
    """
    c = F.col
    by_day = Window.partitionBy("ticker").orderBy("dt")
    averaged = by_day.rowsBetween(-(params.volume_ma_rows - 1), Window.currentRow)
    placed = spikes.withColumn("place", F.row_number().over(by_day)).withColumn("base", F.min(F.when(c("tot_vol").isNotNull(), c("dt"))).over(averaged))
    spells = (
        placed.where("weird_vol = 1")
        .withColumn("spell", c("place") - F.row_number().over(by_day))
        .groupBy("ticker", "spell")
        .agg(F.min("dt").alias("spell_start"), F.max("dt").alias("spell_end"), F.min("base").alias("base_start"))
        .withColumn("month", F.explode(_months("base_start", "spell_end")))
    )
    by_venue = Window.partitionBy("ticker", "exch").orderBy("dt")
    gaps = (
        coverage.withColumn("place", F.row_number().over(by_day))
        .select("ticker", "dt", "place", F.explode("missing").alias("exch"))
        .withColumn("gap", c("place") - F.row_number().over(by_venue))
        .groupBy("ticker", "exch", "gap")
        .agg(F.min("dt").alias("gap_start"), F.max("dt").alias("gap_end"), F.collect_list("dt").alias("days"))
        .withColumn("month", F.explode(_months("gap_start", "gap_end")))
    )
    shared = F.filter("days", lambda d: (d >= c("base_start")) & (d <= c("spell_end")))
    return (
        spells.join(gaps, ["ticker", "month"])
        .where((c("gap_start") <= c("spell_end")) & (c("gap_end") >= c("base_start")))
        .where(c("month") == F.trunc(F.greatest("gap_start", "base_start"), "month"))
        .select("ticker", "spell_start", "spell_end", "base_start", "exch", "gap_start", "gap_end", F.size(shared).cast("long").alias("n_days"))
    )


def delivery_bursts(typed_volume: DataFrame, pause_minutes: int = 120) -> DataFrame:
    """Per exchange, each burst of arriving rows: when, how many, of how many underlyings, and for which trading days.

    A burst goes on while each row arrives at most ``pause_minutes`` after the one before. Rows that arrive in the same slot of that
    length belong together in any case, so only one row per exchange and slot is put in order. ``typed_volume`` holds no repeated rows.
    """
    c, pause = F.col, pause_minutes * 60_000_000
    slots = typed_volume.groupBy("exch", F.floor(F.unix_micros("received_at") / pause).alias("slot"), "ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("received_at").alias("start_at"),
        F.max("received_at").alias("end_at"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    in_order = Window.partitionBy("exch").orderBy("slot")
    spans = slots.groupBy("exch", "slot").agg(F.min("start_at").alias("start_at"), F.max("end_at").alias("end_at"))
    waited = F.unix_micros("start_at") - F.unix_micros(F.lag("end_at").over(in_order))
    bursts = spans.withColumn("starts", F.when(waited > pause, 1).otherwise(0)).select(
        "exch", "slot", F.sum("starts").over(in_order).alias("burst")
    )
    return (
        slots.join(bursts, ["exch", "slot"])
        .groupBy("exch", "burst")
        .agg(
            F.min("start_at").alias("start_at"),
            F.max("end_at").alias("end_at"),
            F.sum("n").alias("n"),
            F.count_distinct("ticker").alias("n_tickers"),
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
        )
        .drop("burst")
    )
