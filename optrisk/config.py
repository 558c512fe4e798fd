"""Parameters of a risk run.

Every constant that changes a result lives here, with the desk's defaults, so
that one frozen object describes a run and can be logged next to its output.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RiskParams:
    """Market, scenario and scoring parameters.

    Defaults: a 4.5% risk-free rate, spot shocks of +10% and -10%, a
    volatility shock of +25%, 252 trading days a year for volatility and
    365 calendar days a year for maturity.
    """

    # market inputs
    rf: float = 0.045
    trading_days: int = 252
    calendar_days: int = 365
    # rolling windows, counted in rows
    vol_short_rows: int = 20
    vol_long_rows: int = 60
    volume_ma_rows: int = 20
    spike_multiple: float = 2.0
    # implied volatility quoted above this value is read as a percentage
    iv_percent_cutoff: float = 3.0
    # scenarios
    spot_up: float = 1.10
    spot_down: float = 0.90
    vol_up: float = 1.25
    # risk flag thresholds; each comparison is strict
    max_spread: float = 0.30
    min_open_interest: float = 25.0
    min_volume: float = 10.0
    max_break_even_dist: float = 0.15
    min_itm_prob: float = 0.25
    max_premium: float = 0.50
    max_iv_ratio: float = 1.30
    # risk labels by score
    avoid_score: int = 5
    caution_score: int = 3
    # reports
    top_contracts: int = 30
    top_volume_days: int = 10
    histogram_bins: int = 35


DEFAULT_PARAMS = RiskParams()
