"""Entry points: one function of ``(spark, data_dir)`` per query.

``data_dir`` holds the raw tables ``daily_bars``, ``chain_cells`` and
``option_volume`` as Parquet. Each function returns a lazy DataFrame with
the query's columns; jobs that write files put them under the session's
shared work folder (see ``optrisk.session.shared_work_dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optrisk.config import DEFAULT_PARAMS
from optrisk.operators import chain as chain_ops
from optrisk.operators import prices as price_ops
from optrisk.operators import reports
from optrisk.operators import valuation as val_ops
from optrisk.operators import volume as vol_ops
from optrisk.plans import daily_run
from optrisk.plans.pipeline import SCORED_SCHEMA, RiskPipeline
from optrisk.session import METHOD_LIMIT, shared_work_dir
from optrisk.sources import sinks
from optrisk.sources.tables import read_bars, read_grid, read_raw_volume
from optrisk.streaming.upsert import session_setting


def _pipe(spark: SparkSession, data_dir: str, bars=False, grid=False, volume=False) -> RiskPipeline:
    return RiskPipeline(
        bars=read_bars(spark, data_dir) if bars else None,
        grid=read_grid(spark, data_dir) if grid else None,
        raw_volume=read_raw_volume(spark, data_dir) if volume else None,
    )


def _market(spark, data_dir) -> RiskPipeline:
    return _pipe(spark, data_dir, bars=True, grid=True)


# ---- prices -------------------------------------------------------------


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price row per ticker and day, the latest vendor load winning."""
    return _pipe(spark, data_dir, bars=True).prices


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each price row with the close of the ticker's previous row present."""
    prices = _pipe(spark, data_dir, bars=True).prices
    return price_ops.previous_close(prices).select("ticker", "dt", "close", "prev")


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily log returns of the close; rows without a positive close and previous close are dropped."""
    return _pipe(spark, data_dir, bars=True).returns.select("ticker", "dt", "close", "prev", "ret")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised sample volatility over the last 20 and 60 returns of each ticker."""
    return _pipe(spark, data_dir, bars=True).rolling.select("ticker", "dt", "ret", "vol20", "vol60")


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: close, return and rolling volatility for every day with a return."""
    return _pipe(spark, data_dir, bars=True).rolling.select(
        "ticker", "dt", "close", "ret", "vol20", "vol60"
    )


def return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: mean and sample deviation of returns, their date range and count."""
    return price_ops.return_summary(_pipe(spark, data_dir, bars=True).returns)


def annualized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: daily volatility and its annualised value over the whole history."""
    return price_ops.annualized_volatility(_pipe(spark, data_dir, bars=True).returns)


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: date range, row count and mean, lowest and highest close to cents."""
    return price_ops.price_summary(_pipe(spark, data_dir, bars=True).prices)


def latest_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: the valuation date (newest day) and the close on it."""
    return price_ops.latest_spot(_pipe(spark, data_dir, bars=True).prices)


def market_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: valuation date, spot, risk-free rate and historical volatility."""
    return _pipe(spark, data_dir, bars=True).market


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: 35 equal-width bins of daily returns, empty bins included."""
    return reports.return_histogram(_pipe(spark, data_dir, bars=True).returns)


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: least-squares line of close on days elapsed, with R squared."""
    return reports.linear_fit(_pipe(spark, data_dir, bars=True).prices)


# ---- chain sheets -------------------------------------------------------


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain sheets' header rows with every cell cleaned."""
    return chain_ops.normalize_headers(read_grid(spark, data_dir))


def parse_chain_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract rows tagged call or put with the header that applies to them."""
    return _pipe(spark, data_dir, grid=True).sections


def clean_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract row's numeric cells, raw text and parsed number, one row per field."""
    return chain_ops.clean_numeric_text(_pipe(spark, data_dir, grid=True).sections)


def normalize_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied volatility of each contract row as a fraction."""
    return chain_ops.normalize_iv(_pipe(spark, data_dir, grid=True).sections)


def contract_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Underlying and expiry date read from each contract symbol."""
    return chain_ops.contract_expiry(_pipe(spark, data_dir, grid=True).sections)


def canonical_chain_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header cell's position, vendor text and canonical chain column."""
    return chain_ops.canonical_chain_columns(chain_ops.normalize_headers(read_grid(spark, data_dir)))


def clean_chain_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-trade and expiry dates of each contract row."""
    return chain_ops.clean_chain_dates(_pipe(spark, data_dir, grid=True).sections)


def chain_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed option chain of the whole market, one row per contract."""
    return _pipe(spark, data_dir, grid=True).chain


def contracts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of contracts per underlying and option type."""
    return reports.contracts_by_type(_pipe(spark, data_dir, grid=True).chain)


def chain_summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean strike, bid, ask, IV and open interest per underlying and type."""
    return reports.chain_summary_by_type(_pipe(spark, data_dir, grid=True).chain)


def replicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract table ten times over, copies numbered, for scaling runs."""
    chain = _pipe(spark, data_dir, grid=True).chain.select("name", "ticker", "type", "k")
    return reports.replicate_rows(chain, 10).select("name", "dup", "ticker", "type", "k")


# ---- valuation ----------------------------------------------------------


def attach_market_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract with its underlying's spot, valuation date, volatility and rate."""
    return _market(spark, data_dir).with_market.select("name", "ticker", "s", "val_dt", "rf", "hist_vol")


def time_to_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years from valuation date to expiry for each contract (calendar days / 365)."""
    return _market(spark, data_dir).valued.select("name", "exp", "val_dt", "t")


def mid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market mid of each contract, halfway between bid and ask."""
    chain = _pipe(spark, data_dir, grid=True).chain
    return chain.select("name", "bid", "ask", val_ops.mid_price(F.col("bid"), F.col("ask")).alias("mid"))


def d1_d2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Black-Scholes distances d1 and d2 of each contract."""
    return _market(spark, data_dir).valued.select("name", "s", "k", "t", "hist_vol", "d1", "d2")


def normal_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phi at each contract's d1 and d2."""
    valued = _market(spark, data_dir).valued
    return val_ops.phi_of_d(valued).select("name", "d1", "d2", "phi_d1", "phi_d2")


def black_scholes_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Black-Scholes model value of each contract with historical volatility."""
    return _market(spark, data_dir).valued.select("name", "type", "bs")


def option_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Black-Scholes delta of each contract."""
    return _market(spark, data_dir).valued.select("name", "type", "delta")


def itm_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-neutral probability that each contract finishes in the money."""
    return _market(spark, data_dir).valued.select("name", "type", "itm_prob")


def break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Underlying price at expiry where buying at mid breaks even."""
    chain = _pipe(spark, data_dir, grid=True).chain
    mid = val_ops.mid_price(F.col("bid"), F.col("ask"))
    return chain.select("name", "type", "k", mid.alias("mid")).withColumn(
        "be", val_ops.break_even(F.col("type"), F.col("k"), F.col("mid"))
    )


def break_even_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed move of spot, as a fraction, needed to reach break-even."""
    return _market(spark, data_dir).valued.select("name", "type", "be", "s", "be_dist")


def spot_shock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model values with spot 10% higher and 10% lower."""
    return _market(spark, data_dir).valued.select("name", "s_up10", "s_dn10", "bs_up10", "bs_dn10")


def vol_shock_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model value with historical volatility a quarter higher."""
    return _market(spark, data_dir).valued.select("name", "vol_up25", "bs_vol_up")


def scenario_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on a contract bought at mid if spot moves 10% up or down."""
    return _market(spark, data_dir).valued.select("name", "mid", "up10_ret", "dn10_ret")


def relative_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid-ask spread as a fraction of mid."""
    chain = _pipe(spark, data_dir, grid=True).chain
    mid = val_ops.mid_price(F.col("bid"), F.col("ask"))
    return chain.select("name", "bid", "ask", mid.alias("mid")).withColumn(
        "spr", val_ops.relative_spread(F.col("bid"), F.col("ask"), F.col("mid"))
    )


def model_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the market mid lies above the model value, as a fraction of it."""
    return _market(spark, data_dir).valued.select("name", "mid", "bs", "prem")


def iv_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied volatility minus historical volatility."""
    return _market(spark, data_dir).valued.select("name", "iv", "hist_vol", "iv_gap")


# ---- scoring and reports ------------------------------------------------


def _run_folder(spark: SparkSession, name: str) -> str:
    """A folder for this run alone, so that earlier results stay readable."""
    return f"{shared_work_dir(spark)}/optrisk-runs/{name}-{uuid.uuid4().hex}"


def contract_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every contract valued, stressed and scored on the seven risk flags; returns the written table."""
    target = _run_folder(spark, "scored")
    with session_setting(spark, *METHOD_LIMIT):
        _market(spark, data_dir).scored.write.parquet(target)
    return spark.read.schema(SCORED_SCHEMA).parquet(target)


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven 0/1 risk flags of each contract."""
    return _market(spark, data_dir).scored.select(
        "name", "f_spread", "f_oi", "f_vol", "f_be", "f_prob", "f_prem", "f_iv"
    )


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract's risk score, the count of its raised flags."""
    return _market(spark, data_dir).scored.select("name", "score")


def risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract's label: avoid, caution or review."""
    return _market(spark, data_dir).scored.select("name", "score", "risk")


def riskiest_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying, the 30 riskiest contracts by score, then spread."""
    return reports.riskiest_contracts(_market(spark, data_dir).scored, DEFAULT_PARAMS.top_contracts)


def riskiest_contracts_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 10 riskiest contracts per underlying, as SQL over the opts view."""
    pipe = _market(spark, data_dir)
    daily_run.register_views(pipe)
    return spark.sql(daily_run.RISKIEST_CONTRACTS_SQL)


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the opts, prices and rets views and counts their rows with SQL."""
    pipe = _market(spark, data_dir)
    daily_run.register_views(pipe)
    return daily_run.view_counts(spark)


def risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of scored contracts per underlying, type and label."""
    return reports.risk_counts(_market(spark, data_dir).scored)


def risk_averages_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score, spread, IV, break-even distance and ITM probability per underlying and type."""
    return reports.risk_averages_by_type(_market(spark, data_dir).scored)


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rounded means of score, spread and ITM probability per underlying, type and label."""
    return reports.risk_summary(_market(spark, data_dir).scored)


def risk_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: contract counts under labels such as 'call - avoid'."""
    return reports.risk_label_distribution(_market(spark, data_dir).scored)


def market_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: market mid against model value by strike, calls only."""
    return reports.market_vs_model(_market(spark, data_dir).scored)


def iv_by_strike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: implied volatility by type and strike against historical volatility."""
    return reports.iv_by_strike(_market(spark, data_dir).scored)


def break_even_vs_itm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: break-even distance against ITM probability."""
    return reports.break_even_vs_itm(_market(spark, data_dir).scored)


def scores_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the scored contracts as header CSV per underlying; returns rows written per ticker."""
    target = _run_folder(spark, "scores-csv")
    with session_setting(spark, *METHOD_LIMIT):
        sinks.write_scores_csv(_market(spark, data_dir).scored_by_ticker(), target, arranged=True)
    return sinks.count_exported(spark, target, SCORED_SCHEMA)


# ---- volume -------------------------------------------------------------


def clean_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed exchange volume rows; unreadable dates become NULL and the rows stay."""
    return vol_ops.clean_volume(read_raw_volume(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total option volume per underlying and trading day."""
    return _pipe(spark, data_dir, volume=True).daily


def volume_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals with their 20-row moving average."""
    return _pipe(spark, data_dir, volume=True).spikes.select("ticker", "dt", "tot_vol", "ma20")


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals flagged when above twice the moving average."""
    return _pipe(spark, data_dir, volume=True).spikes


def busiest_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying, the ten days with the most option volume."""
    return vol_ops.busiest_volume_days(_pipe(spark, data_dir, volume=True).spikes)


def latest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying, the newest daily volume reading and its spike flag."""
    return _pipe(spark, data_dir, volume=True).latest


def volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: the spike days with total volume and moving average."""
    return vol_ops.volume_series(_pipe(spark, data_dir, volume=True).spikes)


# ---- whole market -------------------------------------------------------


def _everything(spark: SparkSession, data_dir: str) -> RiskPipeline:
    return _pipe(spark, data_dir, bars=True, grid=True, volume=True)


def attach_latest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored contract with its underlying's latest volume reading."""
    return _everything(spark, data_dir).with_volume


def spike_risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Avoid and caution contracts whose underlying's latest volume is a spike."""
    return reports.spike_risk_watchlist(_everything(spark, data_dir).with_volume)


def ticker_risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying: risk mix, mean score, market inputs and latest spike state."""
    pipe = _everything(spark, data_dir)
    return reports.ticker_risk_overview(pipe.scored, pipe.latest)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the price, return, contract and daily-volume tables."""
    pipe = _everything(spark, data_dir)
    return reports.row_counts(
        {"prices": pipe.prices, "returns": pipe.returns, "contracts": pipe.chain, "daily_volume": pipe.daily}
    )


def daily_risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end run; writes its tables under the work folder and returns contracts with volume."""
    out_dir = _run_folder(spark, "daily")
    return daily_run.run_daily_risk(
        spark,
        bars=read_bars(spark, data_dir),
        grid=read_grid(spark, data_dir),
        raw_volume=read_raw_volume(spark, data_dir),
        out_dir=out_dir,
    )
