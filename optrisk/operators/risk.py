"""Risk flags, score and label of valued contracts.

Each flag is 1 when its strict comparison holds and 0 otherwise, 0 also
when an operand is NULL, so a contract without a valuation (t <= 0) or
without a volume figure scores as safer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optrisk.config import DEFAULT_PARAMS, RiskParams

FLAG_COLUMNS = ["f_spread", "f_oi", "f_vol", "f_be", "f_prob", "f_prem", "f_iv"]


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def flag_wide_spread(spr: Column, params: RiskParams = DEFAULT_PARAMS) -> Column:
    """Bid-ask spread wider than 30% of mid."""
    return _flag(spr > params.max_spread)


def flag_low_open_interest(oi: Column, params: RiskParams = DEFAULT_PARAMS) -> Column:
    """Fewer than 25 contracts open."""
    return _flag(oi < params.min_open_interest)


def flag_low_volume(opt_vol: Column, params: RiskParams = DEFAULT_PARAMS) -> Column:
    """Fewer than 10 contracts traded; a missing volume is not low."""
    return _flag(opt_vol < params.min_volume)


def flag_far_break_even(be_dist: Column, params: RiskParams = DEFAULT_PARAMS) -> Column:
    """Spot must move more than 15% to break even."""
    return _flag(be_dist > params.max_break_even_dist)


def flag_low_itm_probability(itm_prob: Column, params: RiskParams = DEFAULT_PARAMS) -> Column:
    """Less than a 25% chance of finishing in the money."""
    return _flag(itm_prob < params.min_itm_prob)


def flag_high_premium(prem: Column, params: RiskParams = DEFAULT_PARAMS) -> Column:
    """Market mid more than 50% above the model value."""
    return _flag(prem > params.max_premium)


def flag_high_iv(iv: Column, hist_vol: Column, params: RiskParams = DEFAULT_PARAMS) -> Column:
    """Implied volatility more than 30% above historical volatility."""
    return _flag(iv > hist_vol * params.max_iv_ratio)


def risk_flags(valued: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Add the seven 0/1 flags ``f_spread`` ... ``f_iv``."""
    c = F.col
    return valued.withColumns(
        {
            "f_spread": flag_wide_spread(c("spr"), params),
            "f_oi": flag_low_open_interest(c("oi"), params),
            "f_vol": flag_low_volume(c("opt_vol"), params),
            "f_be": flag_far_break_even(c("be_dist"), params),
            "f_prob": flag_low_itm_probability(c("itm_prob"), params),
            "f_prem": flag_high_premium(c("prem"), params),
            "f_iv": flag_high_iv(c("iv"), c("hist_vol"), params),
        }
    )


def risk_score(flagged: DataFrame) -> DataFrame:
    """Add ``score``, the sum of the seven flags."""
    total: Column = F.lit(0)
    for f in FLAG_COLUMNS:
        total = total + F.col(f)
    return flagged.withColumn("score", total)


def risk_label(score: Column, params: RiskParams = DEFAULT_PARAMS) -> Column:
    """``avoid`` from 5 flags, ``caution`` from 3, else ``review``."""
    return (
        F.when(score >= params.avoid_score, F.lit("avoid"))
        .when(score >= params.caution_score, F.lit("caution"))
        .otherwise(F.lit("review"))
    )


def score_contracts(valued: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Flags, ``score`` (their sum, 0 to 7) and ``risk`` label."""
    scored = risk_score(risk_flags(valued, params))
    return scored.withColumn("risk", risk_label(F.col("score"), params))
