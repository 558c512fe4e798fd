"""Deal rows out to shards as a uniform shuffle with exact shard sizes.

How many rows each input partition sends to each shard is a random matrix
whose row and column sums are known. It is drawn first, from hypergeometric
distributions: halving the partitions again and again, each half draws how much of every shard it
fills. A task draws only the halves that lead to its own partition. It then permutes its rows by
dealing out that many numbers of each shard, the rows are exchanged, and each shard is
permuted again. Every arrangement of the rows is equally likely, and no shard waits for another.

A shard may hold many rows, so it is permuted in bins of a bounded size, which random keys fill.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from optrisk.llm.tables import read_table, written

SHARDS = 40
BIN_ROWS = 100_000
#: Bytes that a stored document takes besides its text.
OVERHEAD_BYTES = 16

_IN_PARTITION = (1 << 33) - 1


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` things, drawn without replacement, are among the ``good`` ones.

    By inversion over all counts within 12 standard deviations of the likeliest; the rest is rarer than
    double precision can tell. Sums beyond a thousand million are no problem.
    """
    total = good + bad
    low, high = max(0, sample - bad), min(sample, good)
    if low == high:
        return low
    mode = min(max((sample + 1) * (good + 1) // (total + 2), low), high)
    spread = 12 * (sample * (good / total) * (bad / total) * ((total - sample) / max(total - 1, 1))) ** 0.5 + 12
    low, high = max(low, int(mode - spread)), min(high, int(mode + spread) + 1)
    k = np.arange(low, high, dtype=np.float64)
    grown = np.log(good - k) + np.log(sample - k) - np.log(k + 1) - np.log(bad - sample + k + 1)
    chance = np.concatenate([[0.0], np.cumsum(grown)])
    chance = np.cumsum(np.exp(chance - chance[mode - low]))
    return low + int(np.searchsorted(chance, rng.random() * chance[-1], side="right"))


def shard_sizes(rows: int, shards: int) -> np.ndarray:
    """Sizes that differ by one row at most."""
    return np.diff(np.arange(shards + 1) * rows // shards)


def partition_counts(ends: np.ndarray, part: int, shards: int, seed: int) -> np.ndarray:
    """How many rows partition ``part`` sends to each shard: one row of the communication matrix.

    ``ends`` are the partitions' row counts, summed up. All partitions'
    counts together fill every shard exactly.
    """
    start, stop = 0, len(ends)
    room = shard_sizes(int(ends[-1]), shards)
    while stop - start > 1:
        middle = (start + stop) // 2
        before = int(ends[start - 1]) if start else 0
        rng = np.random.default_rng([seed, start, stop])
        wanted, rest, left = int(ends[middle - 1]) - before, int(ends[stop - 1]) - before, []
        for size in room.tolist():
            rest -= size
            left.append(draw_hypergeometric(rng, size, rest, wanted))
            wanted -= left[-1]
        if part < middle:
            stop, room = middle, np.array(left)
        else:
            start, room = middle, room - np.array(left)
    return room


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 42, bin_rows: int = BIN_ROWS) -> DataFrame:
    """``rows`` with a ``shard`` from 0 and a ``slot``, the row's place in its shard, without gaps from 0.

    Shard sizes differ by one row at most, and every arrangement is equally likely. The same
    partitions and seed give the same result. Values do not matter: rows may be null or repeated.
    Existing columns named ``shard`` or ``slot`` are replaced.
    """
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    place = F.monotonically_increasing_id()  # the partition, then the row's number in it
    # Written, since another run could read the rows in another order.
    placed = written(rows.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), place.alias("place")), "rows-to-deal")
    sizes = placed.groupBy(F.shiftright("place", 33).alias("part")).count().orderBy("part")
    # One number per partition, of which Spark's driver keeps far more.
    known = sizes.collect()
    parts, ends = np.array([r[0] for r in known], np.int64), np.cumsum([r[1] for r in known], dtype=np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(2)
        def dealt(part: int) -> np.ndarray:
            counts = partition_counts(ends, part, shards, seed)
            return np.random.default_rng([seed, part]).permutation(np.repeat(np.arange(shards, dtype=np.int32), counts))

        for batch in batches:
            places = batch.column(1).to_numpy()
            owners, shard = np.searchsorted(parts, places >> 33), np.zeros(len(places), np.int32)
            for part in np.unique(owners).tolist():
                own = owners == part
                shard[own] = dealt(part)[places[own] & _IN_PARTITION]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard)], ["row", "place", "shard"])

    schema = StructType([*placed.schema, StructField("shard", IntegerType())])
    sent = placed.mapInArrow(deal, schema) if known else placed.withColumn("shard", F.lit(0))
    bins = int(ends[-1] // shards // bin_rows) + 1 if known else 1
    key = F.xxhash64("place", F.lit(seed))
    sent = written(sent.withColumn("key", key).withColumn("bin", F.pmod("key", F.lit(bins))), "dealt-rows")
    filled = sent.groupBy("shard", "bin").count()
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.select("shard", "bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("shard", "bin").orderBy("key", "place")
    return (
        sent.withColumn("turn", F.row_number().over(order) - 1)
        .join(filled, ["shard", "bin"])
        .select("row.*", "shard", (F.col("before") + F.col("turn")).alias("slot"))
    )


def write_shards(rows: DataFrame, folder: str, shards: int = SHARDS, seed: int = 42) -> None:
    """Write ``rows`` as Parquet to ``folder``, a subfolder ``shard=N`` for each shard, in the order of their slots."""
    dealt = shuffle_into_shards(rows, shards, seed)
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each of ``documents`` goes: its shard and slot, with the size and checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
