"""The price table kept current from successive loads of daily bars.

Loads arrive as Parquet files of raw bars. The stream keeps, per ticker and
day, the winning version in its aggregation state: the latest
``loaded_at``, ties broken as in ``clean_prices``. Each micro-batch emits
the days whose winner changed, which the table stores as the newest version
of their ``(ticker, dt)``. An older or repeated
row never beats the stored winner, and a restart resumes from the
checkpoint without applying a load twice, so the final table equals
``clean_prices`` over all loads however they were grouped or interrupted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from optrisk.operators import prices as price_ops
from optrisk.sources.tables import BARS_COLUMNS
from optrisk.streaming.upsert import read_newest, shuffle_partitions, write_batch

RAW_BARS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close", "adj_close", "volume"]],
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
PRICE_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("dt", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in price_ops.PRICE_COLUMNS[2:]]
)


def start_price_history_load(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start merging the loads found at ``source`` into the price table at ``table_dir``."""
    reader = spark.readStream.schema(RAW_BARS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    winners = price_ops.clean_prices(reader.parquet(source).select(*BARS_COLUMNS))

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_dir, batch_id)

    writer = (
        winners.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with shuffle_partitions(spark, state_partitions):
        return writer.start()


def read_price_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged price table, or an empty one before the first load."""
    return read_newest(spark, table_dir, PRICE_SCHEMA, ["ticker", "dt"])
