"""Valuation of option contracts: market inputs, Black-Scholes and scenarios.

Contracts get their underlying's market row by an equi-join on ``ticker``.
The market table has one row per underlying, so adaptive execution turns
the join into a broadcast at run time once it has measured that side; the
contract side is never skewed by a busy underlying then. All arithmetic is
native Spark expressions inside whole-stage code generation; ``d1`` and
``d2`` of every scenario are staged as columns before Phi is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optrisk.config import DEFAULT_PARAMS, RiskParams
from optrisk.functions import pricing
from optrisk.functions.normal import normal_tail_expr, phi_from_tail


def attach_market_inputs(
    chain: DataFrame, market: DataFrame, params: RiskParams = DEFAULT_PARAMS
) -> DataFrame:
    """Add ``s``, ``val_dt``, ``rf`` and ``hist_vol``; contracts are never dropped.

    ``s``, ``val_dt`` and ``hist_vol`` are NULL for an underlying without
    prices; ``rf`` is the run's rate for every contract. ``market`` has one row per underlying and is
    sent to the contracts, so that a busy underlying's contracts don't gather in one task.
    """
    m = market.select("ticker", F.col("spot").alias("s"), "val_dt", "hist_vol")
    return chain.join(F.broadcast(m), "ticker", "left").withColumn("rf", F.lit(params.rf))


def time_to_maturity(exp: Column, val_dt: Column, params: RiskParams = DEFAULT_PARAMS) -> Column:
    """Calendar days from valuation to expiry over 365; zero on expiry day, negative after."""
    return F.datediff(exp, val_dt) / params.calendar_days


def mid_price(bid: Column, ask: Column) -> Column:
    """``(bid + ask) / 2``."""
    return (bid + ask) / 2


def break_even(typ: Column, k: Column, mid: Column) -> Column:
    """Call ``k + mid``; put ``k - mid``."""
    return F.when(typ == "call", k + mid).when(typ == "put", k - mid)


def break_even_distance(typ: Column, be: Column, s: Column) -> Column:
    """Signed move of spot, as a fraction of spot, to reach break-even."""
    return F.when(typ == "call", F.try_divide(be - s, s)).when(
        typ == "put", F.try_divide(s - be, s)
    )


def relative_spread(bid: Column, ask: Column, mid: Column) -> Column:
    """``(ask - bid) / mid`` when mid is positive."""
    return F.when(mid > 0, (ask - bid) / mid)


def model_premium(mid: Column, bs: Column) -> Column:
    """``(mid - bs) / bs`` when the model value is positive."""
    return F.when(bs > 0, (mid - bs) / bs)


def scenario_return(shocked: Column, mid: Column) -> Column:
    """``(shocked - mid) / mid`` when mid is positive."""
    return F.when(mid > 0, (shocked - mid) / mid)


# The four pricing cases: base, spot up, spot down, volatility up; each names
# its spot and volatility columns.
_CASES = {
    "": ("s", "hist_vol"),
    "_up10": ("s_up10", "hist_vol"),
    "_dn10": ("s_dn10", "hist_vol"),
    "_vol_up": ("s", "vol_up25"),
}


_STAGE_CACHE: dict[tuple[str, RiskParams], list[dict[str, Column]]] = {}


def _valuation_stages(params: RiskParams) -> list[dict[str, Column]]:
    """The valuation as successive column stages; each stage reads the ones before."""
    c = F.col
    stages: list[dict[str, Column]] = [
        {
            "t": time_to_maturity(c("exp"), c("val_dt"), params),
            "mid": mid_price(c("bid"), c("ask")),
            "s_up10": c("s") * params.spot_up,
            "s_dn10": c("s") * params.spot_down,
            "vol_up25": c("hist_vol") * params.vol_up,
        },
        {f"d1{tag}": pricing.d1(c(s), c("k"), c("t"), c("rf"), c(v)) for tag, (s, v) in _CASES.items()},
        {f"d2{tag}": pricing.d2(c(f"d1{tag}"), c("t"), c(v)) for tag, (_, v) in _CASES.items()},
        {f"tail_{d}{tag}": normal_tail_expr(f"{d}{tag}") for tag in _CASES for d in ("d1", "d2")},
    ]
    prices = {
        f"bs{tag}": pricing.price_from_tails(
            c("type"),
            c(s),
            c("k"),
            c("t"),
            c("rf"),
            c(f"d1{tag}"),
            c(f"d2{tag}"),
            c(f"tail_d1{tag}"),
            c(f"tail_d2{tag}"),
        )
        for tag, (s, _) in _CASES.items()
    }
    stages.append(
        {
            **prices,
            "delta": pricing.delta_from_tail(c("type"), c("d1"), c("tail_d1")),
            "itm_prob": pricing.itm_from_tail(c("type"), c("d2"), c("tail_d2")),
            "be": break_even(c("type"), c("k"), c("mid")),
        }
    )
    stages.append(
        {
            "be_dist": break_even_distance(c("type"), c("be"), c("s")),
            "up10_ret": scenario_return(c("bs_up10"), c("mid")),
            "dn10_ret": scenario_return(c("bs_dn10"), c("mid")),
            "spr": relative_spread(c("bid"), c("ask"), c("mid")),
            "prem": model_premium(c("mid"), c("bs")),
            "iv_gap": c("iv") - c("hist_vol"),
        }
    )
    return stages


def value_contracts(
    contracts: DataFrame, params: RiskParams = DEFAULT_PARAMS
) -> DataFrame:
    """Add valuation and stress columns to contracts that carry market inputs.

    Adds ``t, mid, bs, delta, itm_prob, be, be_dist, s_up10, s_dn10,
    bs_up10, bs_dn10, vol_up25, bs_vol_up, up10_ret, dn10_ret, spr, prem,
    iv_gap`` plus the staged helpers ``d1*``, ``d2*`` and ``tail_*``. Pricing
    uses historical volatility, never the quoted ``iv``.

    The column expressions name their inputs and do not depend on the
    DataFrame, so they are built once per Spark application and parameter
    set: building them issues thousands of calls to the JVM.
    """
    key = (contracts.sparkSession.sparkContext.applicationId, params)
    stages = _STAGE_CACHE.get(key)
    if stages is None:
        stages = _STAGE_CACHE.setdefault(key, _valuation_stages(params))
    out = contracts
    for stage in stages:
        out = out.withColumns(stage)
    return out


def phi_of_d(valued: DataFrame) -> DataFrame:
    """Phi at each contract's base ``d1`` and ``d2``, from their staged tails."""
    return valued.withColumns(
        {
            "phi_d1": phi_from_tail(F.col("d1"), F.col("tail_d1")),
            "phi_d2": phi_from_tail(F.col("d2"), F.col("tail_d2")),
        }
    )
