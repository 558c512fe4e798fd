"""Black-Scholes terms for European options without dividends, as Column functions.

Inputs are spot ``s``, strike ``k``, years to expiry ``t``, rate ``r`` and
volatility ``v``. ``d1`` and ``d2`` are NULL when an input is NULL or any of
``s, k, t, v`` is not positive; the rate may be zero or negative. Option
type is the text ``call`` or ``put``; any other type values to NULL.

Callers stage ``d1``, ``d2`` and their normal tails as columns: Phi
mentions its argument many times, and staging keeps each expression small
enough for whole-stage code generation (a fully inlined valuation with four
scenarios exceeds the JVM's 64 KB method limit and runs interpreted).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from optrisk.functions.normal import phi_from_tail


def d1(s: Column, k: Column, t: Column, r: Column, v: Column) -> Column:
    """``(ln(s/k) + (r + v^2/2) t) / (v sqrt t)``; NULL for missing or non-positive inputs."""
    valid = (s > 0) & (k > 0) & (t > 0) & (v > 0) & r.isNotNull()
    return F.when(valid, (F.log(s / k) + (r + v * v / 2) * t) / (v * F.sqrt(t)))


def d2(d1_col: Column, t: Column, v: Column) -> Column:
    """``d1 - v sqrt t``."""
    return d1_col - v * F.sqrt(t)


def price_from_tails(
    typ: Column,
    s: Column,
    k: Column,
    t: Column,
    r: Column,
    d1_col: Column,
    d2_col: Column,
    tail1: Column,
    tail2: Column,
) -> Column:
    """Call ``s Phi(d1) - k e^(-rt) Phi(d2)``; put ``k e^(-rt) Phi(-d2) - s Phi(-d1)``.

    ``tail1`` and ``tail2`` are the staged normal tails of ``d1`` and ``d2``.
    """
    disc = k * F.exp(-r * t)
    call = s * phi_from_tail(d1_col, tail1) - disc * phi_from_tail(d2_col, tail2)
    put = disc * phi_from_tail(-d2_col, tail2) - s * phi_from_tail(-d1_col, tail1)
    return F.when(typ == "call", call).when(typ == "put", put)


def delta_from_tail(typ: Column, d1_col: Column, tail1: Column) -> Column:
    """Call ``Phi(d1)``; put ``Phi(d1) - 1``."""
    phi = phi_from_tail(d1_col, tail1)
    return F.when(typ == "call", phi).when(typ == "put", phi - 1)


def itm_from_tail(typ: Column, d2_col: Column, tail2: Column) -> Column:
    """Risk-neutral probability of finishing in the money: call ``Phi(d2)``, put ``Phi(-d2)``."""
    return F.when(typ == "call", phi_from_tail(d2_col, tail2)).when(
        typ == "put", phi_from_tail(-d2_col, tail2)
    )
