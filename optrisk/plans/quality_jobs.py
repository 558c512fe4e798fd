"""Entry points of the reports on deliveries and fits: one function of ``(spark, data_dir)`` per query."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from optrisk.operators import quality, reports, volume_summaries
from optrisk.plans.pipeline import RiskPipeline
from optrisk.session import shared_work_dir
from optrisk.sources.tables import read_bars, read_grid, read_raw_volume


def chain_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chain file, what was read, kept, lost and not parsed."""
    pipe = RiskPipeline(grid=read_grid(spark, data_dir))
    return quality.chain_parse_report(pipe.grid, pipe.sections)


def volume_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per underlying and trading day, which venues reported option volume."""
    pipe = RiskPipeline(bars=read_bars(spark, data_dir), raw_volume=read_raw_volume(spark, data_dir))
    return quality.volume_coverage(pipe.exchange_volume, pipe.prices)


def stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts last traded more than five trading days before the valuation date."""
    pipe = RiskPipeline(bars=read_bars(spark, data_dir), grid=read_grid(spark, data_dir))
    return quality.stale_quotes(pipe.scored_quotes, pipe.prices)


def linear_fit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: each close beside its value on the fitted line."""
    return reports.linear_fit_values(RiskPipeline(bars=read_bars(spark, data_dir)).prices)


def report_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and month, its usual and extreme volume reports, from daily summaries that it stores."""
    pipe = RiskPipeline(raw_volume=read_raw_volume(spark, data_dir))
    table = f"{shared_work_dir(spark)}/volume-summaries-{uuid.uuid4().hex}"
    volume_summaries.add_delivery(pipe.exchange_volume, table, 0)
    return volume_summaries.period_percentiles(volume_summaries.read_summaries(spark, table))
