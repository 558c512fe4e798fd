"""The option-chain table kept current as chain workbooks arrive.

Every workbook, or archive of workbooks, is read once: the stream remembers the files it has seen. A
sheet is parsed whole, and its typed contract rows are stored with the workbook
and row they came from, so that the greatest ``(file, row_no)`` of a contract
wins however the workbooks were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from optrisk.config import DEFAULT_PARAMS, RiskParams
from optrisk.operators import chain as chain_ops
from optrisk.sources.workbooks import WORKBOOK_FILES, parse_workbook_grids
from optrisk.streaming.upsert import read_newest, write_batch

_DATES = ("exp", "last_trade")
_TEXTS = ("ticker", "name", "type")
CHAIN_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType() if c in _TEXTS else T.DateType() if c in _DATES else T.DoubleType())
        for c in chain_ops.CHAIN_COLUMNS
    ]
)
_PLACE = [T.StructField("file", T.StringType()), T.StructField("row_no", T.LongType())]
_FILES = "path string, modificationTime timestamp, length long, content binary"


def start_chain_load(
    spark: SparkSession,
    folder: str,
    table_dir: str,
    checkpoint_dir: str,
    params: RiskParams = DEFAULT_PARAMS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load the workbooks that have arrived under ``folder`` since the last run, then stop."""
    files = spark.readStream.format("binaryFile").schema(_FILES)
    files = files.options(**WORKBOOK_FILES)
    if max_files_per_trigger:
        files = files.option("maxFilesPerTrigger", max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        grid = parse_workbook_grids(batch, folder)
        rows = chain_ops.typed_contract_rows(chain_ops.sections_with_layout(grid), params)
        newest = rows.groupBy("name").agg(F.max(F.struct("file", "row_no", *chain_ops.CHAIN_COLUMNS)).alias("row"))
        write_batch(newest.select("row.*"), table_dir, batch_id)

    writer = files.load(folder).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).start()


def read_chain_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per contract name, or none before the first load."""
    stored = T.StructType([*CHAIN_SCHEMA.fields, *_PLACE])
    return read_newest(spark, table_dir, stored, ["name"], ["file", "row_no"]).select(*chain_ops.CHAIN_COLUMNS)
