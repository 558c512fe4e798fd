"""Every batch job against its DuckDB statement, on the small and the dirty tables.

The statements define the results with plain whole-file and whole-ticker
windows, so agreement checks the chunked section scan, the struct picks,
the staged pricing columns and the pushdown-safe filters.
"""

from __future__ import annotations

import inspect

import pytest

from optrisk.operators import duckdb_sql
from optrisk.plans import jobs
from tests.compare import duckdb_rows, mismatches

JOBS = {
    name: fn
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
}
# The top-10 SQL report is stated by its own constant.
SQL_NAMES = {"riskiest_contracts_sql": "RISKIEST_CONTRACTS_TOP10_SQL"}
PAIRS = sorted(
    (name, SQL_NAMES.get(name, f"{name.upper()}_SQL"))
    for name in JOBS
    if hasattr(duckdb_sql, SQL_NAMES.get(name, f"{name.upper()}_SQL"))
)


# On the dirty tables, one job per distinct computation (the others are
# projections of these).
DIRTY = {
    "clean_prices", "rolling_volatility", "return_summary", "price_summary", "market_inputs",
    "return_histogram", "linear_fit", "normalize_headers", "parse_chain_sections",
    "clean_numeric_text", "canonical_chain_columns", "clean_chain_dates", "contract_expiry",
    "chain_ingest", "contract_scoring", "riskiest_contracts", "risk_summary", "clean_volume",
    "volume_spikes", "busiest_volume_days", "ticker_risk_overview", "spike_risk_watchlist",
    "row_counts",
}
CASES = [("sf0.001", n, c) for n, c in PAIRS] + [("odd", n, c) for n, c in PAIRS if n in DIRTY]


def test_every_job_has_a_statement():
    assert {name for name, _ in PAIRS} == set(JOBS)


@pytest.mark.parametrize("folder,name,const", CASES)
def test_job_matches_statement(spark, data_root, folder, name, const):
    data_dir = f"{data_root}/{folder}"
    df = JOBS[name](spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(data_dir, getattr(duckdb_sql, const))
    # Premiums explode when the model value is tiny; compare them where it is not.
    skip = {"prem": lambda r: r.get("bs") is None or r["bs"] < 0.01}
    assert mismatches(df.columns, rows, cols, want, skip=skip) == []
