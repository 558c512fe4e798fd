"""The three raw inputs as Parquet tables in one folder.

``daily_bars`` (vendor daily bars), ``chain_cells`` (chain sheets as text
cells) and ``option_volume`` (exchange volume as text). Columns are listed
so scans read only what the jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BARS_COLUMNS = ["ticker", "bar_date", "open", "high", "low", "close", "adj_close", "volume", "loaded_at"]
GRID_COLUMNS = ["file", "row_no", "cells"]
VOLUME_COLUMNS = [
    "trade_date",
    "options_class",
    "underlying",
    "product_type",
    "exchange",
    "volume",
    "received_at",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of ``data_dir`` by name."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars, only the columns the jobs use."""
    return read_table(spark, data_dir, "daily_bars").select(*BARS_COLUMNS)


def read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain sheet cells."""
    return read_table(spark, data_dir, "chain_cells").select(*GRID_COLUMNS)


def read_raw_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange volume rows as text."""
    return read_table(spark, data_dir, "option_volume").select(*VOLUME_COLUMNS)
