"""Chain sheets: sections, headers, numbers, dates and the one-row-per-contract table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from optrisk.operators import chain as C
from optrisk.plans.pipeline import RiskPipeline

GRID = "file string, row_no bigint, cells array<string>"
NBSP = "\u00a0"
HEADER = [f" \t{NBSP}Contract Name", "Strike  \t", "Bid", "Ask", "Volume", "Open Interest", "Implied Volatility", "Last Trade Date (EDT)"]


def _sheet(file, rows):
    return [(file, i, cells) for i, cells in enumerate(rows)]


def _grid(spark, rows):
    return spark.createDataFrame(rows, GRID)


def _sample(spark):
    a = _sheet(
        "chains/TKA/TKA_20260717.xlsx",
        [
            ["TKA option chain, expiry 2026-07-17", None, None, None, None, None, None, None],
            ["TKA260717C00090000", "90", "1", "2", "3", "4", "0.5", "-"],  # before any marker: dropped
            ["Calls", None, None, None, None, None, None, None],
            ["TKA260717C00095000", "95", "1", "2", "3", "4", "0.5", "-"],  # marker but no header yet: dropped
            HEADER,
            ["TKA260717C00100000", "100", "4.90", "5.30", "12", "1,204", "45.31%", "6/22/2026 3:59 PM"],
            ["TKA260717C00100000", "100", "4.90", "5.30", "12", "1,204", "45.31%", "6/22/2026 3:59 PM"],
            [None] * 8,
            [f"  Puts{NBSP}", None, None, None, None, None, None, None],
            ["TKA260717P00090000", "90", "0.80", "1.40", "-", "7", "0.52", "2026-06-18 10:02:00"],
            ["TKA261340P00080000", "80", "0", "0", "1", "2", "3", "-"],
            ["Footer text", None, None, None, None, None, None, None],
        ],
    )
    b = _sheet(
        "chains/TKB/TKB_20260619.xlsx",
        [
            ["Puts", None, None],
            ["Contract Name", "Strike", "Bid"],
            ["TKB260619P00010000", "10", "0.1"],
            ["calls", None, None],  # markers are case-sensitive: not a marker
            ["TKB260619P00012000", "12", "0.2"],
        ],
    )
    return _grid(spark, a + b)


def test_sections_carry_type_and_header(spark):
    rows = C.parse_chain_sections(_sample(spark)).orderBy("file", "row_no").collect()
    got = [(r.file.split("/")[-1], r.row_no, r.type, r.name) for r in rows]
    assert got == [
        ("TKA_20260717.xlsx", 5, "call", "TKA260717C00100000"),
        ("TKA_20260717.xlsx", 6, "call", "TKA260717C00100000"),
        ("TKA_20260717.xlsx", 9, "put", "TKA260717P00090000"),
        ("TKA_20260717.xlsx", 10, "put", "TKA261340P00080000"),
        ("TKB_20260619.xlsx", 2, "put", "TKB260619P00010000"),
        ("TKB_20260619.xlsx", 4, "put", "TKB260619P00012000"),
    ]
    assert rows[0].header[0] == "Contract Name" and rows[0].header[1] == "Strike"
    assert rows[2].header == rows[0].header  # the Calls header carries over to Puts


def test_chunked_scan_equals_whole_file_scan(spark):
    grid = _sample(spark)
    whole = {tuple(map(str, r)) for r in C.parse_chain_sections(grid).collect()}
    for chunk in (1, 2, 3, 5):
        assert {tuple(map(str, r)) for r in C.parse_chain_sections(grid, chunk_rows=chunk).collect()} == whole


def test_chunks_take_over_markers_and_headers_in_files_without_names(spark):
    header = ["Contract Name", "Strike"]
    rows = [["Calls"], header, ["TKA260717C00001000", "1"], ["TKA260717C00002000", "2"], ["Puts"], ["TKA260717P00001000", "1"]]
    grid = _grid(spark, _sheet(None, rows) + [(None, None, header[::-1]), (None, 9, ["TKA260717P00002000", "2"])])
    whole = sorted(map(str, C.parse_chain_sections(grid).collect()))
    assert len(whole) == 4
    assert sorted(map(str, C.parse_chain_sections(grid, chunk_rows=2).collect())) == whole


def test_a_long_sheet_does_not_fill_one_task(spark):
    n = 4 * C.CHUNK_ROWS
    head = _grid(spark, _sheet("long.xlsx", [["Puts"], ["Contract Name", "Strike"]]))
    contract = F.array(F.format_string("TKA260717P%08d", "id"), F.col("id").cast("string"))
    body = spark.range(2, n).select(F.lit("long.xlsx").alias("file"), F.col("id").alias("row_no"), contract.alias("cells"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sections = RiskPipeline(grid=head.union(body)).sections.where("type = 'put' AND header[1] = 'Strike'")
        tasks = [r["count"] for r in sections.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(tasks) == n - 2
    assert max(tasks) <= n / 2


def test_chain_ingest_types_and_dedupes(spark):
    chain = {r.name: r for r in C.chain_ingest(C.parse_chain_sections(_sample(spark))).collect()}
    assert set(chain) == {"TKA260717C00100000", "TKA260717P00090000", "TKA261340P00080000", "TKB260619P00010000", "TKB260619P00012000"}
    c = chain["TKA260717C00100000"]
    assert (c.ticker, c.type, c.k, c.bid, c.ask, c.opt_vol, c.oi) == ("TKA", "call", 100.0, 4.9, 5.3, 12.0, 1204.0)
    assert abs(c.iv - 0.4531) < 1e-15 and c.exp == dt.date(2026, 7, 17) and c.last_trade == dt.date(2026, 6, 22)
    p = chain["TKA260717P00090000"]
    assert p.opt_vol is None and p.iv == 0.52 and p.last_trade == dt.date(2026, 6, 18)
    bad = chain["TKA261340P00080000"]
    assert bad.exp is None and bad.iv == 3.0 and bad.k == 80.0
    b = chain["TKB260619P00010000"]
    assert b.ask is None and b.oi is None and b.iv is None and b.last_trade is None


def test_greatest_file_and_row_wins(spark):
    hdr = ["Contract Name", "Strike"]
    rows = _sheet("a.xlsx", [["Calls", None], hdr, ["TKA260717C00001000", "1"]]) + _sheet(
        "b.xlsx", [["Calls", None], hdr, ["TKA260717C00001000", "2"], ["TKA260717C00001000", "3"]]
    )
    got = C.chain_ingest(C.parse_chain_sections(_grid(spark, rows))).collect()
    assert len(got) == 1 and got[0].k == 3.0


def test_headers_numbers_and_canonical_names(spark):
    grid = _sample(spark)
    heads = C.normalize_headers(grid).collect()
    assert len(heads) == 2 and heads[0].headers[0] == "Contract Name"
    canon = {(r.pos, r.vendor): r.column for r in C.canonical_chain_columns(C.normalize_headers(grid)).collect()}
    assert canon[(1, "Contract Name")] == "name" and canon[(8, "Last Trade Date (EDT)")] == "last_trade"
    nums = {(r.row_no, r.field): (r.raw, r.value) for r in C.clean_numeric_text(C.parse_chain_sections(grid)).collect()}
    assert nums[(5, "Open Interest")] == ("1,204", 1204.0)
    assert nums[(9, "Volume")] == ("-", None)
    assert (5, "Last Price") not in nums
    iv = {r.row_no: (r.iv_num, r.iv) for r in C.normalize_iv(C.parse_chain_sections(grid)).collect()}
    assert iv[5] == (45.31, 0.4531) and iv[9] == (0.52, 0.52)
    exp = {r.name: (r.ticker, r.exp) for r in C.contract_expiry(C.parse_chain_sections(grid)).collect()}
    assert exp["TKA260717C00100000"] == ("TKA", dt.date(2026, 7, 17))
    assert exp["TKA261340P00080000"] == ("TKA", None)


def test_columns_that_a_report_leaves_out_are_not_parsed(spark):
    chain = C.chain_ingest(C.sections_with_layout(_sample(spark)))
    assert "M/d/yyyy" in chain._jdf.queryExecution().optimizedPlan().toString()
    assert "M/d/yyyy" not in chain.select("name", "k")._jdf.queryExecution().optimizedPlan().toString()
