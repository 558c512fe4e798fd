"""Alerts for venues that stop delivering an underlying's option volume.

Every row is a sign of life of its feed, an underlying at an exchange, whatever its trade date or volume. The stream keeps each
feed's last sign of life in its table and compares all of them with the clock after every micro-batch, so that an alert is
raised without waiting for the feed's return. The clock is the greatest ``received_at`` over all feeds, so a quiet
evening raises no alarm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from optrisk.streaming.upsert import BATCH_COLUMN, read_batches, read_newest, shuffle_partitions, write_batch
from optrisk.streaming.volume_stream import RAW_VOLUME_SCHEMA

SILENT_HOURS = 240
SILENCE_COLUMNS = ["ticker", "exch", "last_at", "alert_at"]
#: Last signs of life; those after which an alert was raised are marked.
SIGN_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SILENCE_COLUMNS[:2]]
    + [T.StructField(c, T.TimestampType()) for c in SILENCE_COLUMNS[2:]]
    + [T.StructField("raised", T.BooleanType())]
)


def changed_signs(signs: DataFrame, known: DataFrame, silent_hours: int) -> DataFrame:
    """What ``signs`` of life change: each feed's last one, and those that a silence now follows, marked ``raised``.

    ``known`` are the last signs before. Signs older than their feed's last one change nothing.
    """
    c = F.col
    old = known.select("ticker", "exch", "last_at", "raised", c("last_at").alias("known_at"))
    new = signs.select("ticker", "exch", "last_at", F.lit(False).alias("raised"), F.lit(None).cast("timestamp").alias("known_at"))
    both = old.unionByName(new)
    clock = F.lit(both.agg(F.max("last_at")).first()[0]).cast("timestamp")
    feed = Window.partitionBy("ticker", "exch")
    following = F.lead("last_at").over(feed.orderBy("last_at", "raised"))
    due = c("last_at") + F.expr(f"INTERVAL {int(silent_hours)} HOUR")
    return (
        both.withColumn("before", F.max("known_at").over(feed))
        .where(c("before").isNull() | (c("last_at") >= c("before")))
        .withColumns({"next_at": following, "alert_at": due})
        .withColumn("silent", F.coalesce("next_at", clock) > c("alert_at"))
        .where(~c("raised") & (c("silent") | (c("next_at").isNull() & c("known_at").isNull())))
        .select(*SILENCE_COLUMNS, c("silent").alias("raised"))
    )


def start_silence_alerts(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    silent_hours: int = SILENT_HOURS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the stream from raw-row Parquet files at ``source``, adding one alert per silence to ``table_dir``.

    Deliveries arrive in the order of ``received_at``; rows without it are left out. A stop and restart neither loses nor repeats an alert,
    as a batch stores its alerts and signs of life together, and repeated rows change nothing. ``state_partitions`` sizes the stream's shuffles.
    """
    reader = spark.readStream.schema(RAW_VOLUME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    signs = reader.parquet(source).where("received_at is not null")
    signs = signs.select(F.col("underlying").alias("ticker"), F.col("exchange").alias("exch"), F.col("received_at").alias("last_at"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        order = ["last_at", BATCH_COLUMN]
        known = read_newest(batch.sparkSession, table_dir, SIGN_SCHEMA, ["ticker", "exch"], order, before=batch_id)
        write_batch(changed_signs(batch, known, silent_hours), table_dir, batch_id)

    writer = signs.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with shuffle_partitions(spark, state_partitions):
        return writer.start()


def read_silences(spark: SparkSession, table_dir: str) -> DataFrame:
    """The alerts raised so far."""
    return read_batches(spark, table_dir, SIGN_SCHEMA).where("raised").select(*SILENCE_COLUMNS)
