"""Cleaning of vendor text cells.

All functions map a Column to a Column and stay inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a cell: space, tab, CR and LF.
_EDGE_SPACE = " \t\r\n"
# A plain decimal number with an optional sign and exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Trade dates such as 6/23/2025 or 06/23/2025.
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Last-trade stamps in the two vendor spellings.
_US_STAMP = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2} [AaPp][Mm]$"
_ISO_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def clean_cell(c: Column) -> Column:
    """Delete every U+00A0, then strip space, tab, CR and LF from both ends.

    Spark's plain ``trim`` removes neither tabs nor U+00A0, so the space is
    deleted with a literal replace and the ends are trimmed of the listed
    characters; neither needs a regular expression. NULL stays NULL.
    """
    return F.btrim(F.replace(c, F.lit("\u00a0"), F.lit("")), F.lit(_EDGE_SPACE))


def parse_decimal(c: Column) -> Column:
    """Read text as a signed decimal number; anything else gives NULL.

    Spark's own cast also accepts ``NaN``, ``Infinity``, hex floats and a
    trailing ``d`` or ``f``; the pattern keeps only plain decimals.
    """
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def number_text(c: Column) -> Column:
    """A vendor number cell, clean and without ``,`` and ``%``."""
    return F.replace(F.replace(clean_cell(c), F.lit(","), F.lit("")), F.lit("%"), F.lit(""))


def parse_number_cell(c: Column) -> Column:
    """A vendor number cell: clean it, drop ``,`` and ``%``, read it with its sign.

    ``1,204`` gives 1204, ``45.31%`` 45.31, ``-0.25`` -0.25, ``-`` NULL.
    """
    return parse_decimal(number_text(c))


def parse_volume_text(c: Column) -> Column:
    """An exchange volume field: strip outer white space and read it as a number."""
    return parse_decimal(F.regexp_replace(c, r"^\s+|\s+$", ""))


def parse_us_date(c: Column) -> Column:
    """Month/day/year with one- or two-digit month and day; impossible dates give NULL."""
    return F.when(c.rlike(_US_DATE), F.try_to_date(c, "M/d/yyyy"))


def parse_last_trade(c: Column) -> Column:
    """Date part of a last-trade stamp, ``M/d/yyyy h:mm a`` or ``yyyy-MM-dd HH:mm:ss``.

    The stamp is validated in full, then only its date is kept; no time zone
    conversion takes place.
    """
    us = F.when(
        c.rlike(_US_STAMP), F.try_to_timestamp(c, F.lit("M/d/yyyy h:mm a"))
    )
    iso = F.when(
        c.rlike(_ISO_STAMP), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))
    )
    return F.to_date(F.coalesce(us, iso))
