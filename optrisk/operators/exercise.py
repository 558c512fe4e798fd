"""What the right to exercise early adds to a put.

A put is exercised as soon as the stock falls to a boundary, which depends on
the time left. The boundary solves an integral equation; all puts of one underlying and
expiry share it, as a fraction of their strikes. It is found at a few times by
fixed-point steps, for all expiries of a batch at once. The right's value is then the interest on the strike
that exercise earns early, integrated over the times at which the stock lies below the boundary.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optrisk.functions.normal import array_normal_cdf

#: Times at which the boundary is solved, points of each integral, and fixed-point steps.
BOUNDARY_TIMES = 8
INTEGRAL_POINTS = 20
STEPS = 10


def _early_exercise_solver() -> Callable[..., pd.Series]:
    """The vectorised value of the right, from spot, strike, maturity, rate and volatility."""
    phi = array_normal_cdf()
    steps = STEPS
    # Square roots of time make the boundary smooth: 0 is expiry, 1 the whole time left.
    angles = np.pi * np.arange(BOUNDARY_TIMES + 1) / BOUNDARY_TIMES
    roots = (1 - np.cos(angles)) / 2
    points, weights = np.polynomial.legendre.leggauss(INTEGRAL_POINTS)
    back, weights = (1 + points) / 2, weights / 2  # the root of the share of time between two moments

    def interpolation(at: np.ndarray) -> np.ndarray:
        """The matrix that turns values at ``roots`` into those of their polynomial at other roots of time."""
        order = np.arange(len(roots))
        known = np.cos(order * angles[:, None])
        return np.cos(order * np.arccos(np.clip(1 - 2 * at[..., None], -1, 1))) @ np.linalg.inv(known)

    earlier = np.sqrt(1 - back**2)
    to_inner, to_whole = interpolation(roots[1:, None] * earlier), interpolation(earlier)

    def boundary(t: np.ndarray, rf: np.ndarray, vol: np.ndarray) -> np.ndarray:
        """The squared logarithm of boundary / strike, for each row at ``roots``."""
        t, rf, vol = (x[:, None] for x in (t, rf, vol))
        time = t * roots[1:] ** 2
        span = time[:, :, None] * back**2
        spread, drift = vol[:, :, None] * np.sqrt(span), (rf - vol**2 / 2)[:, :, None] * span
        paid = 2 * rf[:, :, None] * time[:, :, None] * back * weights * np.exp(rf[:, :, None] * (time[:, :, None] - span))
        lowest = np.log(2 * rf / (2 * rf + vol**2))  # the boundary with endless time
        log_b = lowest * (1 - np.exp(-2 * vol * np.sqrt(time) / np.maximum(-lowest, 1e-12)))
        for _ in range(steps):
            squares = np.concatenate([np.zeros_like(t), log_b**2], axis=1)
            inner = -np.sqrt(np.maximum((squares @ to_inner.reshape(-1, len(roots)).T).reshape(len(squares), -1, len(back)), 0))
            d2 = (log_b + (rf - vol**2 / 2) * time) / (vol * np.sqrt(time))
            kept = phi(d2) + (paid * phi((log_b[:, :, None] - inner + drift) / spread)).sum(axis=2)
            new = np.log(kept / phi(d2 + vol * np.sqrt(time))) - rf * time
            log_b = np.clip(np.where(np.isfinite(new), new, log_b), lowest, 0)
        return np.concatenate([np.zeros_like(t), log_b**2], axis=1)

    def solve(spot: pd.Series, strike: pd.Series, maturity: pd.Series, rate: pd.Series, volatility: pd.Series, european: pd.Series) -> pd.Series:
        columns = [c.to_numpy(dtype=float) for c in (spot, strike, maturity, rate, volatility, european)]
        known = np.isfinite(columns).all(axis=0)
        early = np.where(known, 0.0, np.nan)
        known &= columns[3] > 0  # without interest, waiting costs nothing
        if not known.any():
            return pd.Series(early)
        s, k, t, rf, vol, value = (c[known] for c in columns)
        kinds, which = np.unique(np.stack([t, rf, vol], axis=1), axis=0, return_inverse=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            squares = boundary(*kinds.T)[which.ravel()]
            span = t[:, None] * back**2
            ratio = np.log(s / k)[:, None] + np.sqrt(np.maximum(squares @ to_whole.T, 0))
            d2 = (ratio + (rf - vol**2 / 2)[:, None] * span) / (vol[:, None] * np.sqrt(span))
            interest = 2 * (rf * t)[:, None] * back * weights * np.exp(-rf[:, None] * span)
            right = k * (interest * phi(-d2)).sum(axis=1)
        now = np.log(s / k) <= -np.sqrt(squares[:, -1])
        right = np.where(now, k - s - value, np.maximum(right, k - s - value))
        early[known] = np.clip(right, 0, np.maximum(k - value, 0))
        return pd.Series(early)

    return solve


def early_exercise_value(valued: DataFrame) -> DataFrame:
    """``name, ticker, k, bs, am, early`` of each put: its value with and without early exercise, and the difference.

    ``am`` and ``early`` are NULL where ``bs`` is. Both are exact to a hundred-thousandth of the strike or better.
    """
    solver = F.pandas_udf(_early_exercise_solver(), "double")
    puts = valued.where("type = 'put'").select("name", "ticker", "exp", "s", "k", "t", "rf", "hist_vol", "bs")
    # An expiry's puts stand together, so that its boundary is solved once.
    puts = puts.repartition("ticker", "exp").sortWithinPartitions("ticker", "exp")
    early = F.nanvl(solver("s", "k", "t", "rf", "hist_vol", "bs"), F.lit(None).cast("double"))
    return puts.withColumn("early", early).select("name", "ticker", "k", "bs", (F.col("bs") + F.col("early")).alias("am"), "early")
