"""The risk pipeline as lazy DataFrames, from the three raw inputs.

``RiskPipeline`` builds each intermediate table once per instance, so a job
that needs several reports plans them over the same lineage. Nothing here
runs an action; callers write or collect what they need.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optrisk.config import DEFAULT_PARAMS, RiskParams
from optrisk.operators import chain as chain_ops
from optrisk.operators import prices as price_ops
from optrisk.operators import risk as risk_ops
from optrisk.operators import valuation as val_ops
from optrisk.operators import volume as vol_ops

SCORED_COLUMNS = [
    "name",
    "ticker",
    "type",
    "k",
    "exp",
    "iv",
    "bid",
    "ask",
    "opt_vol",
    "oi",
    "s",
    "rf",
    "hist_vol",
    "val_dt",
    "t",
    "mid",
    "bs",
    "delta",
    "itm_prob",
    "be",
    "be_dist",
    "s_up10",
    "s_dn10",
    "bs_up10",
    "bs_dn10",
    "vol_up25",
    "bs_vol_up",
    "up10_ret",
    "dn10_ret",
    "spr",
    "prem",
    "iv_gap",
    *risk_ops.FLAG_COLUMNS,
    "score",
    "risk",
]

_SCORED_TYPES = {
    "name": T.StringType(),
    "ticker": T.StringType(),
    "type": T.StringType(),
    "exp": T.DateType(),
    "val_dt": T.DateType(),
    "score": T.IntegerType(),
    "risk": T.StringType(),
    **{f: T.IntegerType() for f in risk_ops.FLAG_COLUMNS},
}
# Schema of the scored contract table, for reading exports back; the
# columns not listed are doubles.
SCORED_SCHEMA = T.StructType(
    [T.StructField(c, _SCORED_TYPES.get(c, T.DoubleType())) for c in SCORED_COLUMNS]
)

WITH_VOLUME_COLUMNS = ["name", "ticker", "score", "risk", "vol_dt", "tot_vol", "ma20", "weird_vol"]


@dataclass
class RiskPipeline:
    """Lazy tables of one risk run.

    ``bars`` are raw daily bars, ``grid`` the chain sheets as text cells and
    ``raw_volume`` the exchange option-volume rows as text. Any of them may be
    ``None`` when a job does not need it.
    """

    bars: DataFrame | None = None
    grid: DataFrame | None = None
    raw_volume: DataFrame | None = None
    params: RiskParams = field(default=DEFAULT_PARAMS)

    # prices
    @cached_property
    def prices(self) -> DataFrame:
        assert self.bars is not None, "daily bars are needed"
        return price_ops.clean_prices(self.bars)

    @cached_property
    def returns(self) -> DataFrame:
        return price_ops.log_returns(self.prices)

    @cached_property
    def rolling(self) -> DataFrame:
        return price_ops.rolling_volatility(self.returns, self.params)

    @cached_property
    def market(self) -> DataFrame:
        return price_ops.market_inputs(self.prices, self.params)

    # chain
    @cached_property
    def sections_with_layout(self) -> DataFrame:
        assert self.grid is not None, "chain sheets are needed"
        return chain_ops.sections_with_layout(self.grid, chain_ops.CHUNK_ROWS)

    @cached_property
    def sections(self) -> DataFrame:
        return self.sections_with_layout.drop("layout")

    @cached_property
    def chain(self) -> DataFrame:
        return chain_ops.chain_ingest(self.sections_with_layout, self.params)

    @cached_property
    def with_market(self) -> DataFrame:
        return val_ops.attach_market_inputs(self.chain, self.market, self.params)

    @cached_property
    def valued(self) -> DataFrame:
        return val_ops.value_contracts(self.with_market, self.params)

    @cached_property
    def scored_quotes(self) -> DataFrame:
        """Scored contracts with all columns of their quotes."""
        return risk_ops.score_contracts(self.valued, self.params)

    @cached_property
    def scored(self) -> DataFrame:
        return self.scored_quotes.select(*SCORED_COLUMNS)

    def scored_by_ticker(self) -> DataFrame:
        """``scored`` in ranges of ticker and name, to be written and then exported per ticker.

        The contracts are arranged before they are valued, when they have a third of the columns.
        """
        arranged = self.chain.repartitionByRange("ticker", "name")
        contracts = val_ops.attach_market_inputs(arranged, self.market, self.params)
        valued = val_ops.value_contracts(contracts, self.params)
        return risk_ops.score_contracts(valued, self.params).select(*SCORED_COLUMNS)

    # volume
    @cached_property
    def exchange_volume(self) -> DataFrame:
        assert self.raw_volume is not None, "exchange volume is needed"
        return vol_ops.ingest_exchange_volume(self.raw_volume)

    @cached_property
    def daily(self) -> DataFrame:
        return vol_ops.daily_volume(self.exchange_volume)

    @cached_property
    def spikes(self) -> DataFrame:
        return vol_ops.volume_spikes(self.daily, self.params)

    @cached_property
    def latest(self) -> DataFrame:
        return vol_ops.latest_volume(self.spikes)

    @cached_property
    def with_volume(self) -> DataFrame:
        joined = vol_ops.attach_latest_volume(self.scored, self.latest)
        return joined.select(*WITH_VOLUME_COLUMNS)


def scored_with_volume(scored: DataFrame, latest: DataFrame) -> DataFrame:
    """Scored contracts with their underlying's latest volume reading."""
    return vol_ops.attach_latest_volume(scored, latest).select(*WITH_VOLUME_COLUMNS)


def typed(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select and cast columns to the given Spark SQL types, in that order."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])
