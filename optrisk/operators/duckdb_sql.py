"""The queries' results stated in DuckDB SQL, over the raw tables as views.

The views are ``daily_bars``, ``chain_cells`` and ``option_volume``. These
statements are written from the definitions of the results, not from the
Spark plans: they use plain windows over whole files and tickers, so
comparing them with the Spark jobs checks the chunked scans, the struct
picks and the staged pricing columns. Each constant is a single ``SELECT``.
"""

from __future__ import annotations

from optrisk.operators.chain import HEADER_FIRST_CELL
from optrisk.functions.normal import (
    HART_DENOMINATOR,
    HART_NUMERATOR,
    HART_SWITCH,
    SQRT_TWO_PI,
    TAIL_END,
)

# ---- expression builders ---------------------------------------------------


def _clean(x: str) -> str:
    return f"regexp_replace(replace({x}, chr(160), ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"


_DECIMAL_RE = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _decimal(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{_DECIMAL_RE}') THEN TRY_CAST({x} AS DOUBLE) END"


def _number_cell(x: str) -> str:
    return _decimal(f"replace(replace({_clean(x)}, ',', ''), '%', '')")


def _cell(header: str) -> str:
    return f"cells[list_position(header, '{header}')]"


def _last_trade(x: str) -> str:
    cx = _clean(x)
    us = (
        f"CASE WHEN regexp_matches({cx}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}} [AaPp][Mm]$') "
        f"THEN try_strptime({cx}, '%m/%d/%Y %I:%M %p') END"
    )
    iso = (
        f"CASE WHEN regexp_matches({cx}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN try_strptime({cx}, '%Y-%m-%d %H:%M:%S') END"
    )
    return f"CAST(coalesce({us}, {iso}) AS DATE)"


def _expiry(x: str) -> str:
    return f"CAST(try_strptime('20' || regexp_extract({x}, '^[A-Z]+([0-9]{{6}})', 1), '%Y%m%d') AS DATE)"


def _horner(a: str, coefficients: tuple[float, ...]) -> str:
    acc = repr(coefficients[0])
    for c in coefficients[1:]:
        acc = f"({acc} * {a} + {c!r})"
    return acc


def _phi(x: str) -> str:
    a = f"abs({x})"
    gauss = f"exp(-{a} * {a} / 2)"
    rational = f"{gauss} * {_horner(a, HART_NUMERATOR)} / {_horner(a, HART_DENOMINATOR)}"
    fraction = f"{gauss} / ({a} + 1 / ({a} + 2 / ({a} + 3 / ({a} + 4 / ({a} + 0.65))))) / {SQRT_TWO_PI!r}"
    tail = (
        f"(CASE WHEN {a} < {HART_SWITCH!r} THEN {rational} WHEN {a} < {TAIL_END!r} THEN {fraction} "
        f"WHEN {a} >= {TAIL_END!r} THEN 0.0 END)"
    )
    return f"(0.5 * (1 + sign({x}) * (1 - 2 * {tail})))"


def _d1(s: str, v: str) -> str:
    return (
        f"CASE WHEN {s} > 0 AND k > 0 AND t > 0 AND {v} > 0 AND rf IS NOT NULL "
        f"THEN (ln({s} / k) + (rf + {v} * {v} / 2) * t) / ({v} * sqrt(t)) END"
    )


def _price(s: str, d1: str, d2: str) -> str:
    disc = "(k * exp(-rf * t))"
    return (
        f"CASE WHEN type = 'call' THEN {s} * {_phi(d1)} - {disc} * {_phi(d2)} "
        f"WHEN type = 'put' THEN {disc} * {_phi('-' + d2)} - {s} * {_phi('-' + d1)} END"
    )


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# ---- prices ------------------------------------------------------------------

PRICES_CTE = """prices AS (
    SELECT ticker, bar_date AS dt, open, high, low, close, adj_close AS adj, volume AS stk_vol
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, bar_date
            ORDER BY loaded_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                     open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                     adj_close DESC NULLS LAST
        ) AS pick
        FROM daily_bars
        WHERE bar_date IS NOT NULL
    )
    WHERE pick = 1
)"""
WITH_PREV_CTE = """with_prev AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY dt) AS prev FROM prices
)"""
RETURNS_CTE = """rets AS (
    SELECT *, ln(close / prev) AS ret FROM with_prev WHERE close > 0 AND prev > 0
)"""
ROLLING_CTE = """rolling AS (
    SELECT *,
        stddev_samp(ret) OVER (PARTITION BY ticker ORDER BY dt ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) * sqrt(252) AS vol20,
        stddev_samp(ret) OVER (PARTITION BY ticker ORDER BY dt ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) * sqrt(252) AS vol60
    FROM rets
)"""
MARKET_CTE = """market AS (
    SELECT l.ticker, l.dt AS val_dt, l.close AS spot, CAST(0.045 AS DOUBLE) AS rf, v.hist_vol
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY dt DESC) AS newest FROM prices
    ) l
    LEFT JOIN (SELECT ticker, stddev_samp(ret) * sqrt(252) AS hist_vol FROM rets GROUP BY ticker) v
        ON l.ticker = v.ticker
    WHERE l.newest = 1
)"""

_PRICE_BASE = (PRICES_CTE,)
_RETURN_BASE = (PRICES_CTE, WITH_PREV_CTE, RETURNS_CTE)

CLEAN_PRICES_SQL = _with(*_PRICE_BASE) + "SELECT * FROM prices"
PREVIOUS_CLOSE_SQL = _with(PRICES_CTE, WITH_PREV_CTE) + "SELECT ticker, dt, close, prev FROM with_prev"
LOG_RETURNS_SQL = _with(*_RETURN_BASE) + "SELECT ticker, dt, close, prev, ret FROM rets"
ROLLING_VOLATILITY_SQL = _with(*_RETURN_BASE, ROLLING_CTE) + "SELECT ticker, dt, ret, vol20, vol60 FROM rolling"
PRICE_SERIES_SQL = _with(*_RETURN_BASE, ROLLING_CTE) + "SELECT ticker, dt, close, ret, vol20, vol60 FROM rolling"
RETURN_SUMMARY_SQL = _with(*_RETURN_BASE) + """SELECT ticker, avg(ret) AS avg_ret, stddev_samp(ret) AS day_vol,
    min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS n
FROM rets GROUP BY ticker"""
ANNUALIZED_VOLATILITY_SQL = _with(*_RETURN_BASE) + """SELECT ticker, stddev_samp(ret) AS day_vol,
    stddev_samp(ret) * sqrt(252) AS ann_vol
FROM rets GROUP BY ticker"""


def _round_shortest(x: str, places: int) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), {places}) AS DOUBLE)"


PRICE_SUMMARY_SQL = _with(*_PRICE_BASE) + f"""SELECT ticker, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS n,
    {_round_shortest('avg(close)', 2)} AS avg_close,
    {_round_shortest('min(close)', 2)} AS min_close,
    {_round_shortest('max(close)', 2)} AS max_close
FROM prices GROUP BY ticker"""
LATEST_SPOT_SQL = _with(*_RETURN_BASE, MARKET_CTE) + "SELECT ticker, val_dt, spot FROM market"
MARKET_INPUTS_SQL = _with(*_RETURN_BASE, MARKET_CTE) + "SELECT ticker, val_dt, spot, rf, hist_vol FROM market"
LINEAR_FIT_SQL = _with(*_PRICE_BASE) + """SELECT ticker, count(*) AS n,
    regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    CASE WHEN regr_syy(y, x) > 0 AND regr_slope(y, x) IS NOT NULL THEN regr_r2(y, x) END AS r2
FROM (
    SELECT ticker, CAST(dt - min(dt) OVER (PARTITION BY ticker) AS DOUBLE) AS x, close AS y
    FROM prices WHERE close IS NOT NULL
)
GROUP BY ticker"""
RETURN_HISTOGRAM_SQL = _with(
    *_RETURN_BASE,
    """ranges AS (
    SELECT ticker,
        CASE WHEN min(ret) = max(ret) THEN min(ret) - 0.5 ELSE min(ret) END AS lo0,
        CASE WHEN min(ret) = max(ret) THEN max(ret) + 0.5 ELSE max(ret) END AS hi0
    FROM rets GROUP BY ticker
)""",
    """bins AS (
    SELECT r.ticker, b.bin, r.lo0 + (b.bin - 1) * ((r.hi0 - r.lo0) / 35) AS lo,
        r.lo0 + b.bin * ((r.hi0 - r.lo0) / 35) AS hi, r.hi0
    FROM ranges r CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 36)) b
)""",
) + """SELECT b.ticker, b.bin, b.lo, b.hi,
    (SELECT count(*) FROM rets x WHERE x.ticker = b.ticker
        AND x.ret >= b.lo AND (x.ret < b.hi OR (b.bin = 35 AND x.ret <= b.hi0))) AS n
FROM bins b"""

# ---- chain sheets ------------------------------------------------------------

GRID_CTE = f"""grid AS (
    SELECT file, row_no, cells, {_clean('cells[1]')} AS first FROM chain_cells
)"""
SECTIONS_CTE = f"""marked AS (
    SELECT file, row_no, cells, first AS name,
        CASE WHEN first = 'Calls' THEN 'call' WHEN first = 'Puts' THEN 'put' END AS type_ev,
        CASE WHEN first = '{HEADER_FIRST_CELL}' THEN list_transform(cells, lambda x: {_clean('x')}) END AS hdr_ev
    FROM grid
),
carried AS (
    SELECT *,
        last_value(type_ev IGNORE NULLS) OVER w AS type,
        last_value(hdr_ev IGNORE NULLS) OVER w AS header
    FROM marked
    WINDOW w AS (PARTITION BY file ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
sections AS (
    SELECT file, row_no, type, name, header, cells FROM carried
    WHERE regexp_matches(name, '^[A-Z]+[0-9]{{6}}') AND type IS NOT NULL AND header IS NOT NULL
)"""


def _iv(num: str) -> str:
    return f"CASE WHEN {num} > 3 THEN {num} / 100 ELSE {num} END"


CHAIN_CTE = f"""typed AS (
    SELECT file, row_no, regexp_extract(name, '^([A-Z]+)', 1) AS ticker, name, type,
        {_expiry('name')} AS exp,
        coalesce({_last_trade(_cell('Last Trade Date'))}, {_last_trade(_cell('Last Trade Date (EDT)'))}) AS last_trade,
        {_number_cell(_cell('Strike'))} AS k,
        {_number_cell(_cell('Last Price'))} AS last_px,
        {_number_cell(_cell('Bid'))} AS bid,
        {_number_cell(_cell('Ask'))} AS ask,
        {_number_cell(_cell('Change'))} AS chg,
        {_number_cell(_cell('% Change'))} AS pct_chg,
        {_number_cell(_cell('Volume'))} AS opt_vol,
        {_number_cell(_cell('Open Interest'))} AS oi,
        {_iv(_number_cell(_cell('Implied Volatility')))} AS iv
    FROM sections
),
chain AS (
    SELECT ticker, name, type, exp, last_trade, k, last_px, bid, ask, chg, pct_chg, opt_vol, oi, iv
    FROM (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY file DESC, row_no DESC) AS pick FROM typed
    )
    WHERE pick = 1
)"""

_SECTION_BASE = (GRID_CTE, SECTIONS_CTE)
_CHAIN_BASE = (*_SECTION_BASE, CHAIN_CTE)

NORMALIZE_HEADERS_SQL = _with(GRID_CTE) + f"""SELECT file, row_no, list_transform(cells, lambda x: {_clean('x')}) AS headers
FROM grid WHERE first = '{HEADER_FIRST_CELL}'"""
PARSE_CHAIN_SECTIONS_SQL = _with(*_SECTION_BASE) + "SELECT * FROM sections"
CONTRACT_EXPIRY_SQL = _with(*_SECTION_BASE) + f"""SELECT name, regexp_extract(name, '^([A-Z]+)', 1) AS ticker, {_expiry('name')} AS exp
FROM (SELECT DISTINCT name FROM sections)"""
NORMALIZE_IV_SQL = _with(*_SECTION_BASE) + f"""SELECT file, row_no, iv_num, {_iv('iv_num')} AS iv
FROM (
    SELECT file, row_no, {_number_cell(_cell('Implied Volatility'))} AS iv_num
    FROM sections WHERE list_position(header, 'Implied Volatility') IS NOT NULL
)"""
CLEAN_CHAIN_DATES_SQL = _with(*_SECTION_BASE) + f"""SELECT file, row_no,
    coalesce({_last_trade(_cell('Last Trade Date'))}, {_last_trade(_cell('Last Trade Date (EDT)'))}) AS last_trade,
    {_expiry('name')} AS exp
FROM sections"""
_NUMERIC_FIELDS = ["Strike", "Last Price", "Bid", "Ask", "Change", "% Change", "Volume", "Open Interest", "Implied Volatility"]
CLEAN_NUMERIC_TEXT_SQL = _with(*_SECTION_BASE) + f"""SELECT file, row_no, field, raw, {_number_cell('raw')} AS value
FROM (
    SELECT s.file, s.row_no, f.field, s.cells[list_position(s.header, f.field)] AS raw
    FROM sections s
    JOIN (VALUES {', '.join("('" + h + "')" for h in _NUMERIC_FIELDS)}) AS f(field)
        ON list_position(s.header, f.field) IS NOT NULL
)"""
CANONICAL_CHAIN_COLUMNS_SQL = _with(GRID_CTE) + f"""SELECT file, row_no, CAST(pos AS INTEGER) AS pos, vendor,
    CASE vendor
        WHEN 'Contract Name' THEN 'name' WHEN 'Last Trade Date' THEN 'last_trade'
        WHEN 'Last Trade Date (EDT)' THEN 'last_trade' WHEN 'Strike' THEN 'k'
        WHEN 'Last Price' THEN 'last_px' WHEN 'Bid' THEN 'bid' WHEN 'Ask' THEN 'ask'
        WHEN 'Change' THEN 'chg' WHEN '% Change' THEN 'pct_chg' WHEN 'Volume' THEN 'opt_vol'
        WHEN 'Open Interest' THEN 'oi' WHEN 'Implied Volatility' THEN 'iv'
    END AS "column"
FROM (
    SELECT file, row_no, generate_subscripts(headers, 1) AS pos, unnest(headers) AS vendor
    FROM (
        SELECT file, row_no, list_transform(cells, lambda x: {_clean('x')}) AS headers
        FROM grid WHERE first = '{HEADER_FIRST_CELL}'
    )
)"""
CHAIN_INGEST_SQL = _with(*_CHAIN_BASE) + "SELECT * FROM chain"
CONTRACTS_BY_TYPE_SQL = _with(*_CHAIN_BASE) + "SELECT ticker, type, count(*) AS n FROM chain GROUP BY ticker, type"
CHAIN_SUMMARY_BY_TYPE_SQL = _with(*_CHAIN_BASE) + """SELECT ticker, type, avg(k) AS avg_strike, avg(bid) AS avg_bid,
    avg(ask) AS avg_ask, avg(iv) AS avg_iv, avg(oi) AS avg_oi, count(*) AS n
FROM chain GROUP BY ticker, type"""
MID_PRICE_SQL = _with(*_CHAIN_BASE) + "SELECT name, bid, ask, (bid + ask) / 2 AS mid FROM chain"
BREAK_EVEN_SQL = _with(*_CHAIN_BASE) + """SELECT name, type, k, mid,
    CASE WHEN type = 'call' THEN k + mid WHEN type = 'put' THEN k - mid END AS be
FROM (SELECT *, (bid + ask) / 2 AS mid FROM chain)"""
RELATIVE_SPREAD_SQL = _with(*_CHAIN_BASE) + """SELECT name, bid, ask, mid, CASE WHEN mid > 0 THEN (ask - bid) / mid END AS spr
FROM (SELECT *, (bid + ask) / 2 AS mid FROM chain)"""
REPLICATE_ROWS_SQL = _with(*_CHAIN_BASE) + """SELECT name, CAST(d.dup AS BIGINT) AS dup, ticker, type, k
FROM chain CROSS JOIN (SELECT range AS dup FROM range(0, 10)) d"""

# ---- valuation and scoring ---------------------------------------------------

VALUED_CTE = f"""inputs AS (
    SELECT c.*, m.spot AS s, m.val_dt, CAST(0.045 AS DOUBLE) AS rf, m.hist_vol,
        (c.exp - m.val_dt) / 365 AS t, (c.bid + c.ask) / 2 AS mid,
        m.spot * 1.1 AS s_up10, m.spot * 0.9 AS s_dn10, m.hist_vol * 1.25 AS vol_up25
    FROM chain c LEFT JOIN market m ON c.ticker = m.ticker
),
staged AS (
    SELECT *,
        {_d1('s', 'hist_vol')} AS d1,
        {_d1('s_up10', 'hist_vol')} AS d1_up10,
        {_d1('s_dn10', 'hist_vol')} AS d1_dn10,
        {_d1('s', 'vol_up25')} AS d1_vol_up
    FROM inputs
),
staged2 AS (
    SELECT *,
        d1 - hist_vol * sqrt(t) AS d2,
        d1_up10 - hist_vol * sqrt(t) AS d2_up10,
        d1_dn10 - hist_vol * sqrt(t) AS d2_dn10,
        d1_vol_up - vol_up25 * sqrt(t) AS d2_vol_up
    FROM staged
),
valued AS (
    SELECT *,
        {_price('s', 'd1', 'd2')} AS bs,
        {_price('s_up10', 'd1_up10', 'd2_up10')} AS bs_up10,
        {_price('s_dn10', 'd1_dn10', 'd2_dn10')} AS bs_dn10,
        {_price('s', 'd1_vol_up', 'd2_vol_up')} AS bs_vol_up,
        CASE WHEN type = 'call' THEN {_phi('d1')} WHEN type = 'put' THEN {_phi('d1')} - 1 END AS delta,
        CASE WHEN type = 'call' THEN {_phi('d2')} WHEN type = 'put' THEN {_phi('-d2')} END AS itm_prob,
        CASE WHEN type = 'call' THEN k + mid WHEN type = 'put' THEN k - mid END AS be,
        {_phi('d1')} AS phi_d1, {_phi('d2')} AS phi_d2
    FROM staged2
),
measured AS (
    SELECT *,
        CASE WHEN type = 'call' AND s <> 0 THEN (be - s) / s WHEN type = 'put' AND s <> 0 THEN (s - be) / s END AS be_dist,
        CASE WHEN mid > 0 THEN (bs_up10 - mid) / mid END AS up10_ret,
        CASE WHEN mid > 0 THEN (bs_dn10 - mid) / mid END AS dn10_ret,
        CASE WHEN mid > 0 THEN (ask - bid) / mid END AS spr,
        CASE WHEN bs > 0 THEN (mid - bs) / bs END AS prem,
        iv - hist_vol AS iv_gap
    FROM valued
),
flagged AS (
    SELECT *,
        CASE WHEN spr > 0.3 THEN 1 ELSE 0 END AS f_spread,
        CASE WHEN oi < 25 THEN 1 ELSE 0 END AS f_oi,
        CASE WHEN opt_vol < 10 THEN 1 ELSE 0 END AS f_vol,
        CASE WHEN be_dist > 0.15 THEN 1 ELSE 0 END AS f_be,
        CASE WHEN itm_prob < 0.25 THEN 1 ELSE 0 END AS f_prob,
        CASE WHEN prem > 0.5 THEN 1 ELSE 0 END AS f_prem,
        CASE WHEN iv > hist_vol * 1.3 THEN 1 ELSE 0 END AS f_iv
    FROM measured
),
scored AS (
    SELECT *,
        CAST(f_spread + f_oi + f_vol + f_be + f_prob + f_prem + f_iv AS INTEGER) AS score,
        CASE WHEN f_spread + f_oi + f_vol + f_be + f_prob + f_prem + f_iv >= 5 THEN 'avoid'
             WHEN f_spread + f_oi + f_vol + f_be + f_prob + f_prem + f_iv >= 3 THEN 'caution'
             ELSE 'review' END AS risk
    FROM flagged
)"""

_SCORED_BASE = (*_RETURN_BASE, MARKET_CTE, *_CHAIN_BASE, VALUED_CTE)
SCORED_COLUMNS_SQL = (
    "name, ticker, type, k, exp, iv, bid, ask, opt_vol, oi, s, rf, hist_vol, val_dt, t, mid, bs, delta, "
    "itm_prob, be, be_dist, s_up10, s_dn10, bs_up10, bs_dn10, vol_up25, bs_vol_up, up10_ret, dn10_ret, "
    "spr, prem, iv_gap, f_spread, f_oi, f_vol, f_be, f_prob, f_prem, f_iv, score, risk"
)


def _scored(select: str) -> str:
    return _with(*_SCORED_BASE) + select


ATTACH_MARKET_INPUTS_SQL = _scored("SELECT name, ticker, s, val_dt, rf, hist_vol FROM scored")
TIME_TO_MATURITY_SQL = _scored("SELECT name, exp, val_dt, t FROM scored")
D1_D2_SQL = _scored("SELECT name, s, k, t, hist_vol, d1, d2 FROM scored")
NORMAL_CDF_SQL = _scored("SELECT name, d1, d2, phi_d1, phi_d2 FROM scored")
BLACK_SCHOLES_PRICE_SQL = _scored("SELECT name, type, bs FROM scored")
OPTION_DELTA_SQL = _scored("SELECT name, type, delta FROM scored")
ITM_PROBABILITY_SQL = _scored("SELECT name, type, itm_prob FROM scored")
BREAK_EVEN_DISTANCE_SQL = _scored("SELECT name, type, be, s, be_dist FROM scored")
SPOT_SHOCK_PRICES_SQL = _scored("SELECT name, s_up10, s_dn10, bs_up10, bs_dn10 FROM scored")
VOL_SHOCK_PRICE_SQL = _scored("SELECT name, vol_up25, bs_vol_up FROM scored")
SCENARIO_RETURNS_SQL = _scored("SELECT name, mid, up10_ret, dn10_ret FROM scored")
MODEL_PREMIUM_SQL = _scored("SELECT name, mid, bs, prem FROM scored")
IV_GAP_SQL = _scored("SELECT name, iv, hist_vol, iv_gap FROM scored")
RISK_FLAGS_SQL = _scored("SELECT name, f_spread, f_oi, f_vol, f_be, f_prob, f_prem, f_iv FROM scored")
RISK_SCORE_SQL = _scored("SELECT name, score FROM scored")
RISK_LABEL_SQL = _scored("SELECT name, score, risk FROM scored")
CONTRACT_SCORING_SQL = _scored(f"SELECT {SCORED_COLUMNS_SQL} FROM scored")
_RISKIEST = """SELECT ticker, CAST(rank AS INTEGER) AS rank, name, type, k, mid, bs, iv, spr, oi, opt_vol,
    be_dist, itm_prob, score, risk
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker ORDER BY score DESC, spr DESC NULLS LAST, name ASC
    ) AS rank
    FROM scored
)
WHERE rank <= {n}"""
RISKIEST_CONTRACTS_SQL = _scored(_RISKIEST.format(n=30))
RISKIEST_CONTRACTS_TOP10_SQL = _scored(_RISKIEST.format(n=10))
RISK_COUNTS_SQL = _scored("SELECT ticker, type, risk, count(*) AS n FROM scored GROUP BY ticker, type, risk")
RISK_AVERAGES_BY_TYPE_SQL = _scored("""SELECT ticker, type, avg(score) AS avg_score, avg(spr) AS avg_spread,
    avg(iv) AS avg_iv, avg(be_dist) AS avg_be_dist, avg(itm_prob) AS avg_itm_prob, count(*) AS n
FROM scored GROUP BY ticker, type""")
RISK_SUMMARY_SQL = _scored(f"""SELECT ticker, type, risk, count(*) AS n,
    {_round_shortest('avg(score)', 2)} AS avg_score,
    {_round_shortest('avg(spr)', 3)} AS avg_spread,
    {_round_shortest('avg(itm_prob)', 3)} AS avg_itm_prob
FROM scored GROUP BY ticker, type, risk""")
RISK_LABEL_DISTRIBUTION_SQL = _scored(
    "SELECT ticker, type || ' - ' || risk AS label, count(*) AS n FROM scored GROUP BY ticker, type, risk"
)
MARKET_VS_MODEL_SQL = _scored("SELECT name, ticker, exp, k, mid, bs FROM scored WHERE type = 'call'")
IV_BY_STRIKE_SQL = _scored("SELECT name, ticker, type, exp, k, iv, hist_vol FROM scored")
BREAK_EVEN_VS_ITM_SQL = _scored("SELECT name, ticker, type, be_dist, itm_prob FROM scored")
SQL_VIEWS_SQL = _scored("""SELECT 'opts' AS view, count(*) AS n FROM scored
UNION ALL SELECT 'prices', count(*) FROM prices
UNION ALL SELECT 'rets', count(*) FROM rets""")
SCORES_CSV_SINK_SQL = _scored("SELECT ticker, count(*) AS n FROM scored GROUP BY ticker")

# ---- exchange volume ---------------------------------------------------------

_VOLUME_TYPED = """SELECT
    CASE WHEN regexp_matches(trade_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
         THEN CAST(try_strptime(trade_date, '%m/%d/%Y') AS DATE) END AS dt,
    options_class AS cls, underlying AS ticker, product_type AS prod, exchange AS exch,
    """ + _decimal("regexp_replace(volume, '^\\s+|\\s+$', '', 'g')") + """ AS vol,
    received_at"""
EXCHANGE_VOLUME_CTE = f"""exchange_volume AS (
    {_VOLUME_TYPED}
    FROM (SELECT DISTINCT * FROM option_volume)
)"""
SPIKES_CTE = """daily AS (
    SELECT ticker, dt, sum(vol) AS tot_vol FROM exchange_volume WHERE dt IS NOT NULL GROUP BY ticker, dt
),
spikes AS (
    SELECT ticker, dt, tot_vol, ma20, CASE WHEN tot_vol > 2 * ma20 THEN 1 ELSE 0 END AS weird_vol
    FROM (
        SELECT *, avg(tot_vol) OVER (PARTITION BY ticker ORDER BY dt ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20
        FROM daily
    )
),
latest AS (
    SELECT ticker, dt AS vol_dt, tot_vol, ma20, weird_vol
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY dt DESC) AS newest FROM spikes)
    WHERE newest = 1
)"""
_VOLUME_BASE = (EXCHANGE_VOLUME_CTE, SPIKES_CTE)

CLEAN_VOLUME_SQL = _VOLUME_TYPED + "\nFROM option_volume"
VOLUME_CSV_INGEST_SQL = _with(EXCHANGE_VOLUME_CTE) + "SELECT * FROM exchange_volume"
DAILY_VOLUME_SQL = _with(*_VOLUME_BASE) + "SELECT ticker, dt, tot_vol FROM daily"
VOLUME_MOVING_AVERAGE_SQL = _with(*_VOLUME_BASE) + "SELECT ticker, dt, tot_vol, ma20 FROM spikes"
VOLUME_SPIKES_SQL = _with(*_VOLUME_BASE) + "SELECT * FROM spikes"
BUSIEST_VOLUME_DAYS_SQL = _with(*_VOLUME_BASE) + """SELECT ticker, CAST(rank AS INTEGER) AS rank, dt, tot_vol, ma20, weird_vol
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY tot_vol DESC NULLS LAST, dt ASC) AS rank FROM spikes)
WHERE rank <= 10"""
LATEST_VOLUME_SQL = _with(*_VOLUME_BASE) + "SELECT * FROM latest"
VOLUME_SERIES_SQL = _with(*_VOLUME_BASE) + "SELECT ticker, dt, tot_vol, ma20 FROM spikes WHERE weird_vol = 1"

# ---- the whole market --------------------------------------------------------

_WITH_VOLUME_CTE = """with_volume AS (
    SELECT o.name, o.ticker, o.score, o.risk, l.vol_dt, l.tot_vol, l.ma20, l.weird_vol
    FROM scored o LEFT JOIN latest l ON o.ticker = l.ticker
)"""
_ALL_BASE = (*_SCORED_BASE, *_VOLUME_BASE, _WITH_VOLUME_CTE)
ATTACH_LATEST_VOLUME_SQL = _with(*_ALL_BASE) + "SELECT * FROM with_volume"
DAILY_RISK_RUN_SQL = ATTACH_LATEST_VOLUME_SQL
SPIKE_RISK_WATCHLIST_SQL = _with(*_ALL_BASE) + """SELECT name, ticker, score, risk, vol_dt, tot_vol, ma20
FROM with_volume WHERE risk IN ('avoid', 'caution') AND weird_vol = 1"""
TICKER_RISK_OVERVIEW_SQL = _with(*_ALL_BASE) + """SELECT o.ticker, count(*) AS n,
    count(*) FILTER (WHERE risk = 'avoid') AS n_avoid,
    count(*) FILTER (WHERE risk = 'caution') AS n_caution,
    count(*) FILTER (WHERE risk = 'review') AS n_review,
    avg(score) AS avg_score, max(s) AS s, max(hist_vol) AS hist_vol,
    any_value(l.vol_dt) AS vol_dt, any_value(l.weird_vol) AS weird_vol
FROM scored o LEFT JOIN latest l ON o.ticker = l.ticker
GROUP BY o.ticker"""
ROW_COUNTS_SQL = _with(*_RETURN_BASE, *_CHAIN_BASE, *_VOLUME_BASE) + """SELECT 'prices' AS "table", count(*) AS n FROM prices
UNION ALL SELECT 'returns', count(*) FROM rets
UNION ALL SELECT 'contracts', count(*) FROM chain
UNION ALL SELECT 'daily_volume', count(*) FROM daily"""


# ---- studies -----------------------------------------------------------------

ARBITRAGE_SCAN_SQL = _scored("""SELECT name, rule, ticker, ask, gap FROM (
    SELECT a.name, 'floor' AS rule, a.ticker, a.ask,
        CASE a.type WHEN 'call' THEN 1 WHEN 'put' THEN -1 END * (a.s - a.k * exp(-a.rf * a.t)) - a.ask AS gap
    FROM scored a WHERE a.t > 0
    UNION ALL
    SELECT a.name, 'parity', any_value(a.ticker), any_value(a.ask),
        any_value(CASE a.type WHEN 'call' THEN 1 WHEN 'put' THEN -1 END * (a.s - a.k * exp(-a.rf * a.t)) - a.ask) + max(b.bid)
    FROM scored a JOIN scored b ON a.ticker = b.ticker AND a.exp = b.exp AND a.k = b.k AND a.type <> b.type
    WHERE a.t > 0 AND b.bid > 0 GROUP BY a.name
    UNION ALL
    SELECT a.name, 'vertical', any_value(a.ticker), any_value(a.ask), max(b.bid) - any_value(a.ask)
    FROM scored a JOIN scored b ON a.ticker = b.ticker AND a.exp = b.exp AND a.type = b.type
        AND CASE a.type WHEN 'call' THEN b.k > a.k ELSE b.k < a.k END
    WHERE b.bid > 0 GROUP BY a.name
) WHERE ask > 0 AND gap > 0""")
OPEN_INTEREST_STRESS_SQL = _with(*_SCORED_BASE, f"""shocked AS (
    SELECT ticker, type, oi, bs, k, t, rf, s_mult, v_mult, s * s_mult AS s2, hist_vol * v_mult AS v2
    FROM scored, (SELECT unnest([0.9, 1.0, 1.1])::DOUBLE AS s_mult), (SELECT unnest([1.0, 1.25])::DOUBLE AS v_mult)
    WHERE oi IS NOT NULL AND bs IS NOT NULL
),
shocked_d AS (SELECT *, {_d1('s2', 'v2')} AS e1, {_d1('s2', 'v2')} - v2 * sqrt(t) AS e2 FROM shocked)""") + f"""SELECT ticker, s_mult, v_mult,
    count(*) AS n, sum(oi * bs) AS base_value, sum(oi * {_price('s2', 'e1', 'e2')}) AS value
FROM shocked_d GROUP BY ticker, s_mult, v_mult"""
MARKET_INPUTS_HISTORY_SQL = """WITH known AS (
    SELECT a.as_of, b.* FROM (SELECT DISTINCT ticker, CAST(loaded_at AS DATE) AS as_of FROM daily_bars) a
    JOIN daily_bars b ON a.ticker = b.ticker AND CAST(b.loaded_at AS DATE) <= a.as_of
    WHERE b.bar_date IS NOT NULL
),
kept AS (
    SELECT ticker, as_of, bar_date, close FROM known
    QUALIFY row_number() OVER (PARTITION BY ticker, as_of, bar_date ORDER BY loaded_at DESC, close DESC NULLS LAST) = 1
),
moves AS (SELECT *, lag(close) OVER (PARTITION BY ticker, as_of ORDER BY bar_date) AS prev FROM kept)
SELECT ticker, as_of, max(bar_date) AS val_dt, last(close ORDER BY bar_date) AS spot,
    stddev_samp(CASE WHEN close > 0 AND prev > 0 THEN ln(close / prev) END) * sqrt(252) AS hist_vol
FROM moves GROUP BY ticker, as_of"""
PRICE_DELIVERY_CHECK_SQL = _with(*_PRICE_BASE) + """SELECT p.ticker, max(p.dt) AS last_dt,
    (SELECT count(DISTINCT dt) FROM prices d WHERE d.dt > max(p.dt)) AS days_behind,
    (SELECT count(DISTINCT dt) FROM prices d WHERE d.dt BETWEEN min(p.dt) AND max(p.dt)) - count(*) AS n_missing,
    count(*) FILTER (p.close IS NULL OR p.close <= 0) AS n_no_close,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM daily_bars b WHERE b.ticker = p.ticker AND b.bar_date = p.dt AND b.close IS DISTINCT FROM p.close
    )) AS n_corrected
FROM prices p GROUP BY p.ticker"""
SPIKE_RETURN_STUDY_SQL = _with(*_RETURN_BASE, *_VOLUME_BASE, """placed AS (
    SELECT ticker, dt, abs(ret) AS move, row_number() OVER (PARTITION BY ticker ORDER BY dt) AS place FROM rets
),
hits AS (SELECT p.ticker, p.place FROM placed p JOIN spikes s ON p.ticker = s.ticker AND p.dt = s.dt WHERE s.weird_vol = 1)""") + """SELECT h.ticker, CAST(r.rel_day AS INTEGER) AS rel_day, count(p.move) AS n, avg(p.move) AS avg_abs_ret, any_value(a.all_abs_ret) AS all_abs_ret
FROM hits h CROSS JOIN (SELECT unnest(range(-5, 6)) AS rel_day) r
LEFT JOIN placed p ON p.ticker = h.ticker AND p.place = h.place + r.rel_day
JOIN (SELECT ticker, avg(move) AS all_abs_ret FROM placed GROUP BY ticker) a ON a.ticker = h.ticker
GROUP BY h.ticker, r.rel_day"""
LINEAR_FIT_VALUES_SQL = _with(*_PRICE_BASE) + """SELECT p.ticker, p.dt, p.close, l.mean_y + l.slope * (CAST(p.dt - DATE '2000-01-01' AS DOUBLE) - l.mean_x) AS pred
FROM prices p JOIN (
    SELECT ticker, avg(close) AS mean_y, avg(dt - DATE '2000-01-01') AS mean_x,
        CASE WHEN count(DISTINCT dt) > 1 THEN regr_slope(close, dt - DATE '2000-01-01') END AS slope
    FROM prices WHERE close IS NOT NULL GROUP BY ticker
) l ON p.ticker = l.ticker WHERE p.close IS NOT NULL"""
IMPLIED_DIVIDEND_YIELD_SQL = _scored("""SELECT ticker, exp, t, n, s, net_s, CASE WHEN net_s > 0 THEN -ln(net_s / s) / t END AS div_yield
FROM (
    SELECT a.ticker, a.exp, any_value(a.t) AS t, count(*) AS n, any_value(a.s) AS s, median(a.mid - b.mid + a.k * exp(-a.rf * a.t)) AS net_s
    FROM scored a JOIN scored b ON a.ticker = b.ticker AND a.exp = b.exp AND a.k = b.k
    WHERE a.type = 'call' AND b.type = 'put' AND a.bid > 0 AND b.bid > 0 AND a.mid IS NOT NULL AND b.mid IS NOT NULL AND a.s > 0 AND a.t > 0
    GROUP BY a.ticker, a.exp
)""")
LAST_TRADE_SPOT_SQL = _with(*_SCORED_BASE, f"history AS ({MARKET_INPUTS_HISTORY_SQL})") + """SELECT c.name, c.ticker, c.last_trade, c.last_px,
    h.val_dt AS known_dt, h.spot AS known_s, c.s, CASE WHEN h.spot <> 0 THEN c.s / h.spot - 1 END AS move
FROM scored c ASOF LEFT JOIN history h ON c.ticker = h.ticker AND c.last_trade >= h.as_of"""
RISK_CUBE_SQL = _scored("""SELECT ticker, month, type, risk, CAST(grouping(ticker) AS INTEGER) AS all_ticker, CAST(grouping(month) AS INTEGER) AS all_month,
    CAST(grouping(type) AS INTEGER) AS all_type, CAST(grouping(risk) AS INTEGER) AS all_risk, count(*) AS n, avg(score) AS avg_score
FROM (SELECT *, CAST(date_trunc('month', exp) AS DATE) AS month FROM scored) GROUP BY CUBE (ticker, month, type, risk)""")
SPIKE_REPORT_GAPS_SQL = _with(*_PRICE_BASE, *_VOLUME_BASE, """venues AS (
    SELECT ticker, exch, min(min(dt)) OVER (PARTITION BY ticker) AS first
    FROM exchange_volume WHERE dt IS NOT NULL AND vol IS NOT NULL GROUP BY ticker, exch
),
days AS (
    SELECT dt, row_number() OVER (ORDER BY dt) AS place
    FROM (SELECT dt FROM prices UNION SELECT dt FROM exchange_volume) WHERE dt IS NOT NULL
),
missing AS (
    SELECT v.ticker, v.exch, d.dt, d.place - row_number() OVER (PARTITION BY v.ticker, v.exch ORDER BY d.dt) AS gap
    FROM venues v JOIN days d ON d.dt >= v.first
    WHERE NOT EXISTS (SELECT 1 FROM exchange_volume e WHERE e.ticker = v.ticker AND e.exch = v.exch AND e.dt = d.dt AND e.vol IS NOT NULL)
    AND (
        EXISTS (SELECT 1 FROM exchange_volume e WHERE e.ticker = v.ticker AND e.exch = v.exch AND e.dt = d.dt)
        OR NOT EXISTS (SELECT 1 FROM exchange_volume e WHERE e.exch = v.exch AND e.dt = d.dt AND e.vol IS NOT NULL)
    )
),
based AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY dt) AS place,
        min(CASE WHEN tot_vol IS NOT NULL THEN dt END) OVER (PARTITION BY ticker ORDER BY dt ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS base
    FROM spikes
),
spells AS (
    SELECT ticker, min(dt) AS spell_start, max(dt) AS spell_end, min(base) AS base_start
    FROM (SELECT *, place - row_number() OVER (PARTITION BY ticker ORDER BY dt) AS spell FROM based WHERE weird_vol = 1)
    GROUP BY ticker, spell
)""") + """SELECT s.ticker, s.spell_start, s.spell_end, s.base_start, m.exch, min(m.dt) AS gap_start, max(m.dt) AS gap_end,
    count(*) FILTER (m.dt BETWEEN s.base_start AND s.spell_end) AS n_days
FROM spells s JOIN missing m ON s.ticker = m.ticker
GROUP BY s.ticker, s.spell_start, s.spell_end, s.base_start, m.exch, m.gap
HAVING n_days > 0"""
DELIVERY_BURSTS_SQL = _with(EXCHANGE_VOLUME_CTE) + """SELECT exch, min(received_at) AS start_at, max(received_at) AS end_at, count(*) AS n,
    count(DISTINCT ticker) AS n_tickers, min(dt) AS first_dt, max(dt) AS last_dt
FROM (
    SELECT *, count(*) FILTER (late) OVER (PARTITION BY exch ORDER BY received_at) AS burst
    FROM (
        SELECT *, received_at - lag(received_at) OVER (PARTITION BY exch ORDER BY received_at) > INTERVAL 2 HOUR AS late
        FROM exchange_volume
    )
)
GROUP BY exch, burst"""
