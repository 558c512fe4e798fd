"""Daily option volume, moving averages and spike flags kept current as exchange rows arrive.

The stream reads raw exchange rows (the seven text columns) from files and holds
no state in memory. Each micro-batch adds its rows to a table by the day they were received. Re-sent copies are equal in that
day too, so a batch finds them by reading only the days it brought itself. What is new is added
to the total of its trade date, however old that is, and stored as the newest version of that day. Moving averages and flags follow
from the totals when the table is read, so a late row revises all days after it.

A batch that runs again after a stop replaces its own rows and totals, so none are lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from optrisk.config import DEFAULT_PARAMS, RiskParams
from optrisk.functions.text import parse_us_date
from optrisk.operators import volume as vol_ops
from optrisk.streaming.upsert import BATCH_COLUMN, read_newest, write_batch

DAY_MICROS = 86_400_000_000

RAW_VOLUME_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in vol_ops.RAW_VOLUME_COLUMNS[:-1]]
    + [T.StructField("received_at", T.TimestampType())]
)
DAILY_TOTAL_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("tot_vol", T.DoubleType()),
    ]
)


def new_rows(spark: SparkSession, rows_dir: str, batch_id: int) -> DataFrame:
    """The distinct rows that came first with this batch."""
    places = [T.StructField(BATCH_COLUMN, T.LongType()), T.StructField("received_day", T.LongType())]
    rows = spark.read.schema(T.StructType([*RAW_VOLUME_SCHEMA, *places])).parquet(rows_dir)
    days = [r.received_day for r in rows.where(F.col(BATCH_COLUMN) == batch_id).select("received_day").distinct().collect()]
    same_days = F.col("received_day").isin(days) | (F.lit(None in days) & F.col("received_day").isNull())
    known = rows.where((F.col(BATCH_COLUMN) <= batch_id) & same_days)
    first = known.groupBy(*vol_ops.RAW_VOLUME_COLUMNS).agg(F.min(BATCH_COLUMN).alias("first"))
    return first.where(F.col("first") == batch_id).drop("first")


def revised_totals(new: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """The totals of every underlying and day that ``new`` rows belong to, with what earlier batches brought."""
    added = vol_ops.daily_volume(vol_ops.clean_volume(new)).withColumn("revised", F.lit(True))
    stored = read_newest(new.sparkSession, table_dir, DAILY_TOTAL_SCHEMA, ["ticker", "dt"], before=batch_id)
    both = added.unionByName(stored.withColumn("revised", F.lit(False)))
    totals = both.groupBy("ticker", "dt").agg(F.sum("tot_vol").alias("tot_vol"), F.max("revised").alias("revised"))
    return totals.where("revised").drop("revised")


def start_volume_spike_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    rows_dir: str | None = None,
) -> StreamingQuery:
    """Start the stream from raw-row Parquet files at ``source`` into ``table_dir``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs on ``processing_time`` triggers until stopped.
    ``rows_dir`` keeps the rows themselves; it is ``table_dir`` with ``-rows`` if not given.
    """
    reader = spark.readStream.schema(RAW_VOLUME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows_dir = rows_dir or f"{table_dir.rstrip('/')}-rows"

    def merge(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(parse_us_date(F.col("trade_date")).isNotNull())
        received_day = F.floor(F.unix_micros("received_at") / DAY_MICROS)
        by_day = dated.withColumn("received_day", received_day).hint("rebalance", "received_day")
        write_batch(by_day, rows_dir, batch_id, ["received_day"])
        write_batch(revised_totals(new_rows(batch.sparkSession, rows_dir, batch_id), table_dir, batch_id), table_dir, batch_id)

    writer = reader.parquet(source).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_daily_spikes(spark: SparkSession, table_dir: str, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Daily totals of the stream's table with moving averages and spike flags."""
    totals = read_newest(spark, table_dir, DAILY_TOTAL_SCHEMA, ["ticker", "dt"])
    return vol_ops.volume_spikes(totals, params).select(*vol_ops.DAILY_SPIKE_COLUMNS)
