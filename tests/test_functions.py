"""Column functions: normal distribution, Black-Scholes terms and text cleaning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from optrisk.functions import pricing
from optrisk.functions.normal import normal_cdf, normal_tail
from optrisk.functions.text import (
    clean_cell,
    parse_last_trade,
    parse_number_cell,
    parse_us_date,
    parse_volume_text,
)


def _erf_phi(x: float) -> float:
    return 0.5 * (1 + math.erf(x / math.sqrt(2)))


def test_normal_cdf_matches_erf_form(spark):
    xs = [i / 40.0 for i in range(-1600, 1601)] + [-8.374, -8.375, -8.38, 0.325, 1e-9, -1e-9]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select("x", normal_cdf(F.col("x")).alias("p")).collect()
    for row in got:
        want = _erf_phi(row.x)
        assert abs(row.p - want) <= max(1e-15, 1e-12 * abs(want)), row


def test_normal_cdf_laws(spark):
    df = spark.createDataFrame([(x / 8.0,) for x in range(-80, 81)] + [(None,)], "x double")
    rows = df.select(
        "x", normal_cdf(F.col("x")).alias("p"), normal_cdf(-F.col("x")).alias("q")
    ).orderBy("x").collect()
    assert rows[0].x is None and rows[0].p is None
    vals = [r for r in rows if r.x is not None]
    for r in vals:
        assert abs(r.p + r.q - 1) <= 1e-15
    assert all(a.p <= b.p for a, b in zip(vals, vals[1:]))
    zero = [r for r in vals if r.x == 0][0]
    assert zero.p == 0.5
    assert round(spark.range(1).select(normal_cdf(F.lit(0.325))).first()[0], 6) == 0.627409
    assert spark.range(1).select(normal_cdf(F.lit(-8.375))).first()[0] == 0.0
    assert spark.range(1).select(normal_tail(F.lit(40.0))).first()[0] == 0.0


# s, k, t, r, v, d1, d2, call, put, call delta, call ITM (textbook values)
VECTORS = [
    (42, 40, 0.5, 0.10, 0.20, 0.769263, 0.627841, 4.759422, 0.808599, 0.779131, 0.734946),
    (100, 100, 1, 0.045, 0.20, 0.325000, 0.125000, 10.186111, 5.785859, 0.627409, 0.549738),
    (110, 100, 1, 0.045, 0.20, 0.801551, 0.601551, 17.314695, 2.914443, 0.788594, 0.726263),
    (90, 100, 1, 0.045, 0.20, -0.201803, -0.401803, 4.925043, 10.524791, 0.420036, 0.343915),
    (100, 100, 1, 0.045, 0.25, 0.305000, 0.055000, 12.085242, 7.684991, 0.619817, 0.521931),
]


def _priced(spark, rows):
    df = spark.createDataFrame(rows, "typ string, s double, k double, t double, r double, v double")
    c = F.col
    d1 = pricing.d1(c("s"), c("k"), c("t"), c("r"), c("v"))
    staged = df.withColumn("d1", d1).withColumn("d2", pricing.d2(c("d1"), c("t"), c("v")))
    staged = staged.withColumns({"t1": normal_tail(c("d1")), "t2": normal_tail(c("d2"))})
    return staged.select(
        "*",
        pricing.price_from_tails(c("typ"), c("s"), c("k"), c("t"), c("r"), c("d1"), c("d2"), c("t1"), c("t2")).alias("bs"),
        pricing.delta_from_tail(c("typ"), c("d1"), c("t1")).alias("delta"),
        pricing.itm_from_tail(c("typ"), c("d2"), c("t2")).alias("itm"),
    )


@pytest.mark.parametrize("vec", VECTORS)
def test_black_scholes_known_values(spark, vec):
    s, k, t, r, v, d1, d2, call, put, cdelta, citm = vec
    s, k, t, r, v = map(float, (s, k, t, r, v))
    rows = _priced(spark, [("call", s, k, t, r, v), ("put", s, k, t, r, v)]).orderBy("typ").collect()
    c, p = rows
    assert round(c.d1, 6) == d1 and round(c.d2, 6) == d2
    assert round(c.bs, 6) == call and round(p.bs, 6) == put
    assert round(c.delta, 6) == cdelta and round(c.itm, 6) == citm
    # put-call parity, delta and probability laws
    assert abs((c.bs - p.bs) - (s - k * math.exp(-r * t))) < 1e-9
    assert abs((c.delta - p.delta) - 1) < 1e-12
    assert abs(c.itm + p.itm - 1) < 1e-12


def test_invalid_terms_value_to_null(spark):
    bad = [
        ("call", 0.0, 100.0, 1.0, 0.045, 0.2),
        ("call", 100.0, -1.0, 1.0, 0.045, 0.2),
        ("call", 100.0, 100.0, 0.0, 0.045, 0.2),
        ("put", 100.0, 100.0, -0.1, 0.045, 0.2),
        ("call", 100.0, 100.0, 1.0, 0.045, 0.0),
        ("call", 100.0, 100.0, 1.0, None, 0.2),
        ("call", None, 100.0, 1.0, 0.045, 0.2),
        ("straddle", 100.0, 100.0, 1.0, 0.045, 0.2),
    ]
    for row in _priced(spark, bad).collect():
        assert row.bs is None and row.delta is None and row.itm is None, row
    neg_rate = _priced(spark, [("call", 100.0, 100.0, 1.0, -0.01, 0.2)]).first()
    assert neg_rate.bs is not None and neg_rate.bs > 0


def test_far_out_of_the_money_is_exactly_zero(spark):
    row = _priced(spark, [("call", 100.0, 1000.0, 0.01, 0.045, 0.2)]).first()
    assert row.bs == 0.0


def test_price_rises_with_volatility(spark):
    rows = _priced(spark, [("call", 100.0, 110.0, 0.5, 0.03, v / 100) for v in range(5, 100, 5)]).orderBy("v").collect()
    assert all(a.bs <= b.bs for a, b in zip(rows, rows[1:]))


def test_text_cleaning_edge_cases(spark):
    # Invented vendor cells, padded with tabs, CR/LF and U+00A0.
    cells = ["1,204", "45.31%", "-", None, "nan", "-0.25", "1e-05", "  12\t", "1.5d", "0x1p3", "Infinity", "", "+3", ".5"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.v for r in df.select(parse_number_cell(F.col("c")).alias("v")).collect()]
    assert got == [1204.0, 45.31, None, None, None, -0.25, 1e-05, 12.0, None, None, None, None, 3.0, 0.5]
    heads = spark.createDataFrame([(" \tContract Name \r\n",), (None,), ("Last  Price",)], "c string")
    clean = [r.v for r in heads.select(clean_cell(F.col("c")).alias("v")).collect()]
    assert clean == ["Contract Name", None, "Last  Price"]
    twice = heads.select(clean_cell(clean_cell(F.col("c"))).alias("v")).collect()
    assert [r.v for r in twice] == clean


def test_dates(spark):
    df = spark.createDataFrame(
        [("6/23/2025",), ("06/01/2026",), ("2/30/2026",), ("N/A",), ("2026-13-01",), (None,), ("12/31/20260",)], "d string"
    )
    got = [r.v for r in df.select(parse_us_date(F.col("d")).alias("v")).collect()]
    assert [str(x) if x else None for x in got] == ["2025-06-23", "2026-06-01", None, None, None, None, None]
    stamps = spark.createDataFrame(
        [("6/22/2026 3:59 PM",), ("2026-06-22 15:59:00",), ("6/22/2026 12:05 AM",), ("6/22/2026 13:05 PM",), ("-",), (None,)],
        "d string",
    )
    got = [r.v for r in stamps.select(parse_last_trade(F.col("d")).alias("v")).collect()]
    assert [str(x) if x else None for x in got] == ["2026-06-22", "2026-06-22", "2026-06-22", None, None, None]
    vols = spark.createDataFrame([(" 12 ",), ("n/a",), ("-",), ("",), (None,), ("1,204",)], "v string")
    got = [r.v for r in vols.select(parse_volume_text(F.col("v")).alias("v")).collect()]
    assert got == [12.0, None, None, None, None, None]


def test_sql_text_tail_equals_column_tail(spark):
    from optrisk.functions.normal import normal_tail_expr

    df = spark.createDataFrame([(x / 16.0,) for x in range(-700, 701)] + [(None,), (40.0,)], "x double")
    rows = df.select(normal_tail(F.col("x")).alias("a"), normal_tail_expr("x").alias("b")).collect()
    assert all(r.a == r.b for r in rows)
