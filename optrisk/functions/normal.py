"""The standard normal distribution function as a native Spark expression.

Spark has no ``erf``. Phi is built from Hart's double-precision
approximation of the normal tail, in the form given by West, "Better
approximations to cumulative normal functions" (2005), and finished as
``0.5 * (1 + sign(x) * (1 - 2 * tail))``. That finish rounds the way
``0.5 * (1 + erf(x / sqrt 2))`` does, so Phi is exactly 0 from about
x = -8.37 down, like the erf form, and far out-of-the-money prices are
exactly 0.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's rational approximation of the normal tail for |x| < 7.07106781186547:
# numerator and denominator coefficients, highest power first.
HART_NUMERATOR = (
    3.52624965998911e-02,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
HART_DENOMINATOR = (
    8.83883476483184e-02,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# Where the rational form hands over to the continued fraction, and where
# the tail is taken as 0.
HART_SWITCH = 7.07106781186547
TAIL_END = 37.0
# sqrt(2 pi) as used by the continued-fraction tail.
SQRT_TWO_PI = 2.506628274631


def _horner(a: Column, coefficients: tuple[float, ...]) -> Column:
    acc: Column = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * a + F.lit(c)
    return acc


def normal_tail(x: Column) -> Column:
    """P(Z > |x|) for a standard normal Z."""
    a = F.abs(x)
    gauss = F.exp(-a * a / 2)
    rational = gauss * _horner(a, HART_NUMERATOR) / _horner(a, HART_DENOMINATOR)
    fraction = gauss / (a + 1 / (a + 2 / (a + 3 / (a + 4 / (a + 0.65))))) / SQRT_TWO_PI
    return (
        F.when(a < HART_SWITCH, rational)
        .when(a < TAIL_END, fraction)
        .when(a >= TAIL_END, F.lit(0.0))
    )


def _sql_horner(a: str, coefficients: tuple[float, ...]) -> str:
    acc = f"{coefficients[0]!r}D"
    for c in coefficients[1:]:
        acc = f"({acc} * {a} + {c!r}D)"
    return acc


def normal_tail_expr(column: str) -> Column:
    """``normal_tail`` of a named column, built from SQL text in a single call.

    The Column-API form issues one JVM call per operator; a valuation with
    eight tails spends about a second just building them. The SQL text is
    the same expression.
    """
    a = f"abs(`{column}`)"
    gauss = f"exp(-{a} * {a} / 2D)"
    rational = f"{gauss} * {_sql_horner(a, HART_NUMERATOR)} / {_sql_horner(a, HART_DENOMINATOR)}"
    fraction = f"{gauss} / ({a} + 1D / ({a} + 2D / ({a} + 3D / ({a} + 4D / ({a} + 0.65D))))) / {SQRT_TWO_PI!r}D"
    return F.expr(
        f"CASE WHEN {a} < {HART_SWITCH!r}D THEN {rational} WHEN {a} < {TAIL_END!r}D THEN {fraction} "
        f"WHEN {a} >= {TAIL_END!r}D THEN 0D END"
    )


def phi_from_tail(x: Column, tail: Column) -> Column:
    """Phi(x) given ``tail = normal_tail(x)``; ``phi_from_tail(-x, tail)`` is Phi(-x).

    The tail depends on |x| only, so a staged tail column serves both signs.
    """
    return 0.5 * (1 + F.signum(x) * (1 - 2 * tail))


def normal_cdf(x: Column) -> Column:
    """Phi(x); NULL stays NULL."""
    return phi_from_tail(x, normal_tail(x))


def array_normal_cdf() -> Callable[[np.ndarray], np.ndarray]:
    """Phi for numpy arrays. Functions that use it carry it to the tasks, which then need no copy of this package."""
    numerator, denominator, switch, root = HART_NUMERATOR, HART_DENOMINATOR, HART_SWITCH, SQRT_TWO_PI

    def phi(x: np.ndarray) -> np.ndarray:
        a = np.minimum(np.abs(x), 38.0)
        gauss = np.exp(-a * a / 2)
        fraction = gauss / (a + 1 / (a + 2 / (a + 3 / (a + 4 / (a + 0.65))))) / root
        tail = np.where(a < switch, gauss * np.polyval(numerator, a) / np.polyval(denominator, a), fraction)
        return np.where(x > 0, 1 - tail, tail)

    return phi
