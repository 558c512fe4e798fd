"""Percentiles of exchanges' volume reports for any period, from one small summary per exchange and day.

A summary is a KLL sketch of the day's volumes. Sketches merge in any order within the same error, so months, quarters or any other
days are answered from the stored summaries without reading old rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optrisk.streaming.upsert import read_newest, write_batch

#: Size of a sketch: its error in rank is about 0.0025 at most, half of what is allowed. Days with fewer rows are kept exactly.
SKETCH_SIZE = 2048
SHARES = {"p50": 0.50, "p90": 0.90, "p99": 0.99}
SUMMARY_SCHEMA = T.StructType(
    [T.StructField("exch", T.StringType()), T.StructField("dt", T.DateType()), T.StructField("n", T.LongType()), T.StructField("volumes", T.BinaryType())]
)


def _merged(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("volumes", SKETCH_SIZE).alias("volumes"))


def summarize_days(exchange_volume: DataFrame) -> DataFrame:
    """One summary per exchange and day; rows without a day or a volume are left out."""
    filled = exchange_volume.where(F.col("dt").isNotNull() & F.col("vol").isNotNull())
    return filled.groupBy("exch", "dt").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("vol", SKETCH_SIZE).alias("volumes"))


def read_summaries(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored summaries, one per exchange and day."""
    return read_newest(spark, table_dir, SUMMARY_SCHEMA, ["exch", "dt"])


def add_delivery(exchange_volume: DataFrame, table_dir: str, delivery: int) -> None:
    """Add a delivery's rows, late ones included, to the summaries of their days.

    Deliveries are numbered upwards from 0. One that runs again after a stop replaces only what it wrote itself. Re-sent copies
    of a row have its ``received_at`` and thus come with the same delivery.
    """
    new = summarize_days(exchange_volume)
    known = read_newest(exchange_volume.sparkSession, table_dir, SUMMARY_SCHEMA, ["exch", "dt"], before=delivery)
    touched = exchange_volume.select(F.col("exch").alias("venue"), F.col("dt").alias("day")).distinct()
    known = known.join(touched, F.col("exch").eqNullSafe(F.col("venue")) & (F.col("dt") == F.col("day")), "left_semi")
    new = _merged(known.unionByName(new), "exch", "dt")
    write_batch(new, table_dir, delivery)


def period_percentiles(summaries: DataFrame, period: Column | None = None, name: str = "month") -> DataFrame:
    """Number of rows and volumes at ``SHARES`` per exchange and period, a function of ``dt`` (by default its month)."""
    period = F.trunc("dt", "month") if period is None else period
    merged = _merged(summaries.withColumn(name, period).where(F.col(name).isNotNull()), "exch", name)
    shares = [F.kll_sketch_get_quantile_double("volumes", F.lit(share)).alias(p) for p, share in SHARES.items()]
    return merged.select("exch", name, "n", *shares)


def days_between(first: dt.date, last: dt.date) -> Column:
    """A period for ``period_percentiles``: the first of these days for all of them, null for others."""
    return F.when(F.col("dt").between(first, last), F.lit(first))
