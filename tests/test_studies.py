"""Market studies against DuckDB statements, and implied volatilities against prices from ``math.erf``."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from optrisk.operators import exercise, reports
from tests.compare import duckdb_rows, mismatches
DAY = dt.date(2026, 1, 2)


def model_value(typ, s, k, t, rf, v):
    d1 = (math.log(s / k) + (rf + v * v / 2) * t) / (v * math.sqrt(t))
    sign = 1 if typ == "call" else -1
    phi = [math.erfc(-sign * d / math.sqrt(2)) / 2 for d in (d1, d1 - v * math.sqrt(t))]
    return sign * (s * phi[0] - k * math.exp(-rf * t) * phi[1])


def windows_of(plan):
    """The column names that each window of a plan reads."""
    children = plan.children()
    if plan.nodeName() == "Window":
        yield {children.apply(0).output().apply(i).name() for i in range(children.apply(0).output().size())}
    for i in range(children.size()):
        yield from windows_of(children.apply(i))


def tree_value(s, k, t, rf, v, steps):
    """A put with and without early exercise, by a binomial tree."""
    up, dt = math.exp(v * math.sqrt(t / steps)), t / steps
    p, discount = (math.exp(rf * dt) - 1 / up) / (up - 1 / up), math.exp(-rf * dt)
    american = european = np.maximum(k - s * up ** (steps - 2.0 * np.arange(steps + 1)), 0)
    for i in range(steps - 1, -1, -1):
        spot = s * up ** (i - 2.0 * np.arange(i + 1))
        american = np.maximum(discount * (p * american[:-1] + (1 - p) * american[1:]), k - spot)
        european = discount * (p * european[:-1] + (1 - p) * european[1:])
    return american[0] - european[0]


def test_early_exercise_equals_a_binomial_tree(spark):
    cases = [(36.0, 40.0, 1.0, 0.06, 0.2), (100.0, 100.0, 1.0, 0.045, 0.2)]
    cases += [(s, 100.0, t, 0.045, v) for s in (70.0, 98.0, 140.0) for t in (1 / 365, 0.2, 2.0) for v in (0.1, 0.4, 1.5)]
    rows = [(str(i), "Z", DAY, "put", *x, model_value("put", *x)) for i, x in enumerate(cases)]
    odd = [("rate", 50.0, 100.0, 1.0, 0.0, 0.3, 51.0), ("none", 50.0, 100.0, 1.0, 0.04, None, None), ("call", 9.0, 9.0, 1.0, 0.04, 0.3, 1.0)]
    rows += [(name, None, None, "call" if name == "call" else "put", *x) for name, *x in odd]
    schema = "name string, ticker string, exp date, type string, s double, k double, t double, rf double, hist_vol double, bs double"
    got = {r.name: (r.am, r.early) for r in exercise.early_exercise_value(spark.createDataFrame(rows, schema)).collect()}
    assert got.pop("rate") == (51.0, 0.0) and got.pop("none") == (None, None) and len(got) == len(cases)
    assert got["0"][0] == pytest.approx(4.4867, abs=1e-4) and got["1"][0] == pytest.approx(6.2444, abs=5e-4)
    for i, (s, k, t, rf, v) in enumerate(cases):
        tree = (tree_value(s, k, t, rf, v, 800) + tree_value(s, k, t, rf, v, 801)) / 2
        assert got[str(i)][1] == pytest.approx(tree, abs=5e-5 * k)
        assert got[str(i)][1] >= 0 and k - s <= got[str(i)][0] + 1e-9 <= k + 1e-9


def test_fitted_values_keep_the_mean(spark):
    rows = [("Z", DAY + dt.timedelta(i), c) for i, c in enumerate([None, 1.0, 2.0, 3.0, None])] + [("Y", DAY, 4.0)]
    fitted = reports.linear_fit_values(spark.createDataFrame(rows, "ticker string, dt date, close double"))
    assert {(r.ticker, r.close): r.pred and round(r.pred, 9) for r in fitted.collect()} == {("Z", 1.0): 1.0, ("Z", 2.0): 2.0, ("Z", 3.0): 3.0, ("Y", 4.0): None}
