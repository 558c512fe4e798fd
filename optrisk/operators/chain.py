"""Option-chain sheets: from positional text cells to one typed row per contract.

A chain sheet arrives as rows of text cells (``file``, ``row_no``,
``cells``): a title, a ``Calls`` marker, a header row, call rows, a ``Puts``
marker, maybe its own header, put rows and perhaps a footer. Markers and
headers carry over to later rows of the same file until replaced.

The carry-over is a running "last value" per file in row order. Long files are
cut into chunks (see ``sections_with_layout``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optrisk.config import DEFAULT_PARAMS, RiskParams
from optrisk.functions.text import clean_cell, number_text, parse_decimal, parse_last_trade, parse_number_cell

# A contract row's first cell: capital letters, then six expiry digits.
CONTRACT_NAME_PATTERN = r"^[A-Z]+[0-9]{6}"
TICKER_PATTERN = r"^([A-Z]+)"
EXPIRY_PATTERN = r"^[A-Z]+([0-9]{6})"

# Section markers and the first header cell, as the vendor writes them.
CALLS_MARKER = "Calls"
PUTS_MARKER = "Puts"
HEADER_FIRST_CELL = "Contract Name"
# First cells of the rows that matter: markers, headers and contracts, told by one search per row.
SHEET_ROW_PATTERN = rf"^(?:{CALLS_MARKER}|{PUTS_MARKER}|{HEADER_FIRST_CELL})\z|{CONTRACT_NAME_PATTERN}"

# Files of a table with more rows than this are split for the section scan, so that none fills one task's memory.
CHUNK_ROWS = 16_384

# Vendor header names and the chain column each maps to.
CANONICAL_COLUMNS = {
    "Contract Name": "name",
    "Last Trade Date": "last_trade",
    "Last Trade Date (EDT)": "last_trade",
    "Strike": "k",
    "Last Price": "last_px",
    "Bid": "bid",
    "Ask": "ask",
    "Change": "chg",
    "% Change": "pct_chg",
    "Volume": "opt_vol",
    "Open Interest": "oi",
    "Implied Volatility": "iv",
}

# Vendor headers holding numbers, in the order the vendor usually prints them.
NUMERIC_HEADERS = [
    "Strike",
    "Last Price",
    "Bid",
    "Ask",
    "Change",
    "% Change",
    "Volume",
    "Open Interest",
    "Implied Volatility",
]

LAST_TRADE_HEADERS = ["Last Trade Date", "Last Trade Date (EDT)"]

CHAIN_COLUMNS = [
    "ticker",
    "name",
    "type",
    "exp",
    "last_trade",
    "k",
    "last_px",
    "bid",
    "ask",
    "chg",
    "pct_chg",
    "opt_vol",
    "oi",
    "iv",
]


def _first_cell() -> Column:
    return clean_cell(F.get(F.col("cells"), 0))


def _clean_cells(c: Column) -> Column:
    return F.transform(c, clean_cell)


def normalize_headers(grid: DataFrame) -> DataFrame:
    """Header rows of the chain sheets with every cell cleaned, order and length kept."""
    return grid.where(_first_cell() == HEADER_FIRST_CELL).select(
        "file", "row_no", _clean_cells(F.col("cells")).alias("headers")
    )


# Header fields whose cell positions travel with each header, so contract
# rows pick their cells without searching the header again.
LAYOUT_FIELDS = {
    "last_trade": "Last Trade Date",
    "last_trade_edt": "Last Trade Date (EDT)",
    "k": "Strike",
    "last_px": "Last Price",
    "bid": "Bid",
    "ask": "Ask",
    "chg": "Change",
    "pct_chg": "% Change",
    "opt_vol": "Volume",
    "oi": "Open Interest",
    "iv": "Implied Volatility",
}


def _header_event(clean_header: Column) -> Column:
    """A header and the 1-based position of each known field in it (0 if absent)."""
    layout = F.struct(*[F.array_position(clean_header, h).cast("int").alias(c) for c, h in LAYOUT_FIELDS.items()])
    return F.struct(clean_header.alias("names"), layout.alias("layout"))


def parse_chain_sections(grid: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Contract rows tagged ``call`` or ``put``, each with the header that applies to it.

    A row counts as a contract when its clean first cell starts with capital
    letters and six digits and some marker and some header precede it in the
    same file; everything else is dropped.
    """
    return sections_with_layout(grid, chunk_rows).select(
        "file", "row_no", "type", "name", "header", "cells"
    )


def sections_with_layout(grid: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """``parse_chain_sections`` plus ``layout``: the header's field positions.

    A window per file gives each row the latest marker and header before it, so that one task holds a whole file.
    With ``chunk_rows`` longer files are split into chunks of that many row numbers, each of which begins with
    the marker and header that it takes over. The result is the same; for long files ``grid`` is read again.
    """
    rows = _sheet_rows(grid, chunk_rows)
    if chunk_rows is not None:
        rows = rows.unionByName(_taken_over(grid, chunk_rows), allowMissingColumns=True)
    running = (
        Window.partitionBy("file", "chunk")
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tagged = rows.select(
        "file",
        "row_no",
        "cells",
        "name",
        F.last("type_ev", ignorenulls=True).over(running).alias("type"),
        F.last("hdr_ev", ignorenulls=True).over(running).alias("header"),
    ).where(F.col("name").rlike(CONTRACT_NAME_PATTERN))
    return tagged.where(F.col("type").isNotNull() & F.col("header").isNotNull()).select(
        "file",
        "row_no",
        "type",
        "name",
        F.col("header.names").alias("header"),
        "cells",
        F.col("header.layout").alias("layout"),
    )


def _chunk(chunk_rows: int | None) -> Column:
    """The row's chunk of its file, from 0; rows without a number come first."""
    return F.lit(0).cast("long") if chunk_rows is None else F.greatest(F.floor(F.col("row_no") / chunk_rows), F.lit(0))


def _sheet_rows(grid: DataFrame, chunk_rows: int | None) -> DataFrame:
    """Markers, headers and contracts; ``type_ev`` and ``hdr_ev`` hold what a marker or header sets."""
    first = _first_cell()
    marker = F.when(first == CALLS_MARKER, F.lit("call")).when(first == PUTS_MARKER, F.lit("put"))
    return grid.where(first.rlike(SHEET_ROW_PATTERN)).select(
        "file",
        "row_no",
        "cells",
        first.alias("name"),
        _chunk(chunk_rows).alias("chunk"),
        marker.alias("type_ev"),
        F.when(first == HEADER_FIRST_CELL, _header_event(_clean_cells(F.col("cells")))).alias("hdr_ev"),
    )


def _taken_over(grid: DataFrame, chunk_rows: int) -> DataFrame:
    """For every chunk but a file's first, a row with the last marker and header before it.

    It has no row number and so sorts before the chunk's own rows. Only files with several chunks are searched
    for markers and headers; the list of their chunks is short enough to be sent to all tasks.
    """
    later = grid.where(F.col("row_no") >= chunk_rows).select("file", _chunk(chunk_rows).alias("chunk")).distinct()
    long_files = F.broadcast(later.select(F.col("file").alias("long_file")))
    long_sheets = grid.join(long_files, F.col("file").eqNullSafe(F.col("long_file")), "left_semi")
    place = F.struct("row_no")
    events = (
        _sheet_rows(long_sheets, chunk_rows)
        .where(F.col("type_ev").isNotNull() | F.col("hdr_ev").isNotNull())
        .groupBy("file", "chunk")
        .agg(
            F.max_by("type_ev", F.when(F.col("type_ev").isNotNull(), place)).alias("type_ev"),
            F.max_by("hdr_ev", F.when(F.col("hdr_ev").isNotNull(), place)).alias("hdr_ev"),
        )
    )
    before = Window.partitionBy("file").orderBy("chunk").rangeBetween(Window.unboundedPreceding, -1)
    return (
        later.withColumn("begins", F.lit(True))
        .unionByName(events, allowMissingColumns=True)
        .select(
            "file",
            "chunk",
            "begins",
            F.last("type_ev", ignorenulls=True).over(before).alias("type_ev"),
            F.last("hdr_ev", ignorenulls=True).over(before).alias("hdr_ev"),
        )
        .where("begins")
        .drop("begins")
    )


def cell_under(header_name: str) -> Column:
    """The cell of a contract row under ``header_name``; NULL if the header lacks it."""
    pos = F.array_position(F.col("header"), header_name)
    return F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int")))


def _iv_from_number(num: Column, params: RiskParams) -> Column:
    return F.when(num > params.iv_percent_cutoff, num / 100).otherwise(num)


def clean_numeric_text(sections: DataFrame) -> DataFrame:
    """One row per contract row and numeric header it has: the raw text and its number."""
    present = [
        F.when(
            F.array_position(F.col("header"), h) > 0,
            F.struct(F.lit(h).alias("field"), cell_under(h).alias("raw")),
        )
        for h in NUMERIC_HEADERS
    ]
    return (
        sections.select("file", "row_no", F.explode(F.array_compact(F.array(*present))).alias("f"))
        .select("file", "row_no", F.col("f.field").alias("field"), F.col("f.raw").alias("raw"))
        .withColumn("value", parse_number_cell(F.col("raw")))
    )


def normalize_iv(sections: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Implied volatility as a fraction; quotes above the cutoff are read as percentages."""
    num = parse_number_cell(cell_under("Implied Volatility"))
    return (
        sections.where(F.array_position(F.col("header"), "Implied Volatility") > 0)
        .select("file", "row_no", num.alias("iv_num"))
        .withColumn("iv", _iv_from_number(F.col("iv_num"), params))
    )


def ticker_of(name: Column) -> Column:
    """The underlying: the symbol's leading capital letters."""
    return F.regexp_extract(name, TICKER_PATTERN, 1)


def expiry_of(name: Column) -> Column:
    """The six digits after the ticker as ``yyMMdd`` in 20yy; impossible dates give NULL."""
    digits = F.regexp_extract(name, EXPIRY_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyMMdd"))


def contract_expiry(sections: DataFrame) -> DataFrame:
    """Underlying and expiry date of every distinct contract name."""
    return (
        sections.select("name")
        .distinct()
        .select("name", ticker_of(F.col("name")).alias("ticker"), expiry_of(F.col("name")).alias("exp"))
    )


def canonical_chain_columns(headers: DataFrame) -> DataFrame:
    """One row per header cell: its 1-based position, vendor text and canonical column."""
    mapping = F.create_map(*[F.lit(x) for pair in CANONICAL_COLUMNS.items() for x in pair])
    return headers.select("file", "row_no", F.posexplode("headers").alias("pos0", "vendor")).select(
        "file",
        "row_no",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        "vendor",
        F.when(F.col("vendor").isNotNull(), F.try_element_at(mapping, F.col("vendor"))).alias("column"),
    )


def last_trade_of() -> Column:
    """Last-trade date from whichever last-trade header the row's sheet uses."""
    return F.coalesce(*[parse_last_trade(clean_cell(cell_under(h))) for h in LAST_TRADE_HEADERS])


def clean_chain_dates(sections: DataFrame) -> DataFrame:
    """Last-trade date and expiry of every contract row."""
    return sections.select(
        "file", "row_no", last_trade_of().alias("last_trade"), expiry_of(F.col("name")).alias("exp")
    )


def _cell_at(position: Column) -> Column:
    return F.get(F.col("cells"), position - 1)


def typed_contract_rows(sections: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Every contract row typed, before de-duplication by name.

    ``sections`` comes from ``sections_with_layout`` (or ``parse_chain_sections``,
    whose headers are then searched here). Cells are picked by the
    header's carried positions, cleaned, then parsed, in three projections:
    a single projection holding all the text work generates a method too
    large for the JVM to compile, and runs several times slower.
    """
    if "layout" not in sections.columns:
        sections = sections.withColumn("layout", _header_event(F.col("header")).getField("layout"))
    numeric = [c for c in LAYOUT_FIELDS if not c.startswith("last_trade")]
    picked = sections.select(
        "file",
        "row_no",
        "name",
        "type",
        *[_cell_at(F.col(f"layout.{c}")).alias(f"raw_{c}") for c in LAYOUT_FIELDS],
    )
    cleaned = picked.select(
        "file",
        "row_no",
        "name",
        "type",
        *[number_text(F.col(f"raw_{c}")).alias(f"txt_{c}") for c in numeric],
        *[clean_cell(F.col(f"raw_{c}")).alias(f"txt_{c}") for c in ("last_trade", "last_trade_edt")],
    )
    iv_num = parse_decimal(F.col("txt_iv"))
    return cleaned.select(
        "file",
        "row_no",
        ticker_of(F.col("name")).alias("ticker"),
        "name",
        "type",
        expiry_of(F.col("name")).alias("exp"),
        F.coalesce(parse_last_trade(F.col("txt_last_trade")), parse_last_trade(F.col("txt_last_trade_edt"))).alias(
            "last_trade"
        ),
        *[parse_decimal(F.col(f"txt_{c}")).alias(c) for c in numeric if c != "iv"],
        _iv_from_number(iv_num, params).alias("iv"),
    )


def chain_ingest(sections: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """One clean, typed row per contract name for the whole market.

    When a name occurs more than once (re-sent rows, or the contract in two
    sheets), the row with the greatest ``(file, row_no)`` wins. The rows of a name are ranked,
    not folded into one value, so that columns that a report leaves out are neither parsed nor shuffled.
    """
    newest = Window.partitionBy("name").orderBy(F.desc("file"), F.desc("row_no"))
    ranked = typed_contract_rows(sections, params).withColumn("place", F.row_number().over(newest))
    return ranked.where(F.col("place") == 1).select(*CHAIN_COLUMNS)
