"""Mix text sources to target weights by balanced sampling with the cube method.

Every document of a source is taken equally often on average: a whole number of
times, plus once more with a probability. The cube method moves these
probabilities within the null space of two constraints, the source's words
and its documents, until they are 0 or 1. Buckets of a source run in parallel and leave
a few open documents of all sizes each; these meet again, until a source's fit one bucket.
Its small landing problem is then solved for the best total.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optrisk.llm.tables import read_table, written

WEIGHTS = (5, 2, 1)
MAX_REPEAT = 3
BUCKET_ROWS = 1024
#: Documents of all sizes that each bucket keeps back for the landing.
LANDING = 12
WORD = r"[^\x20\x09-\x0D]+"

_COLUMNS = "row long, doc_id, source, size long, text_hash long, source_size long, target double, n_docs long, whole int, chance double"


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeat: float = MAX_REPEAT) -> DataFrame:
    """``source, source_size, n_docs, target``: each source's share of all words.

    Sources in code point order, null last, take the weights in turn. A target
    stops at ``max_repeat`` times the source's size; the others share the excess
    by weight. The windows hold one row per source.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    # If all sources with less room per weight are full, the rest share what is left at this level;
    # the highest level is the one at which the sources that are full are exactly those.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        totals.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
        .withColumn("room", F.col("source_size") * float(max_repeat))
        .withColumn("level", level)
        .withColumn("target", F.least("room", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "n_docs", "target")
    )


def fly(sizes: list[int], chances: list[float], rng: random.Random) -> list[float]:
    """Move the chances to 0 or 1, all but two at most, with their sum and their sum times size unchanged."""
    chances, live = list(chances), []
    for k in range(len(sizes)):
        live.append(k)
        if len(live) < 3:
            continue
        a, b, c = (sizes[i] for i in live)
        way = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
        up = min(((1 - chances[i]) / w if w > 0 else chances[i] / -w) for i, w in zip(live, way, strict=True) if w)
        down = min((chances[i] / w if w > 0 else (1 - chances[i]) / -w) for i, w in zip(live, way, strict=True) if w)
        step = up if rng.random() * (up + down) < down else -down
        for i, w in zip(live, way, strict=True):
            moved = chances[i] + step * w
            chances[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        live = [i for i in live if 0 < chances[i] < 1]
    return chances


def land(sizes: list[int], chances: list[float]) -> list[float]:
    """The choice of documents that comes nearest to the expected words, then documents."""
    picks = np.array(list(product((0, 1), repeat=len(sizes))), np.float64)
    words = np.abs(picks @ np.array(sizes, np.float64) - np.dot(chances, sizes))
    docs = np.abs(picks.sum(axis=1) - sum(chances))
    return picks[np.lexsort([docs, words])[0]].tolist()


def balance(seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A flight over one bucket, largest documents first; it ends with the landing if the source has no other bucket."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "text_hash"], ascending=[False, True, True], ignore_index=True)
        sizes, chances = rows["size"].tolist(), rows["chance"].tolist()
        kept = set(np.linspace(0, len(sizes) - 1, LANDING).astype(int).tolist())
        flown = [i for i in range(len(sizes)) if i not in kept]
        rng = random.Random(f"{seed} {len(sizes)} {sum(sizes)}")
        moved = fly([sizes[i] for i in flown], [chances[i] for i in flown], rng)
        for i, p in zip(flown, moved, strict=True):
            chances[i] = p
        if rows["n_docs"][0] <= BUCKET_ROWS:
            left = [i for i, p in enumerate(chances) if 0 < p < 1]
            for i, p in zip(left, land([sizes[i] for i in left], [chances[i] for i in left]), strict=True):
                chances[i] = p
        return rows.assign(chance=chances)

    return run


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    max_repeat: int = MAX_REPEAT,
    seed: int = 42,
    row: str | None = None,
) -> DataFrame:
    """How many words of each document the mix takes.

    One row per input row: ``doc_id, source, size`` (words of the whole text, 0
    if null), ``source_size``, ``target`` (of the source) and ``taken``, 0 to
    ``max_repeat`` times ``size``. The same input and seed give the same mix,
    however the rows are partitioned. Rows with a null source are a source of their own.
    ``row`` names a column of whole numbers that tells the rows apart where ``doc_id`` does not; it comes
    back as ``row``. Other columns are not read.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    key = F.col(row).cast("long") if row else F.lit(0).cast("long")
    columns = [key.alias("row"), F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size")]
    sized = written(docs.select(*columns, F.xxhash64(text).alias("text_hash")), "sizes")
    targets = written(source_targets(sized, weights, max_repeat), "targets")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    open_rows = (
        sized.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.*", "source_size", "target", "n_docs", F.floor(times).cast("int").alias("whole"), (times % 1).alias("chance"))
    )
    kinds = {f.name: f.dataType.simpleString() for f in sized.schema}
    schema = _COLUMNS.replace("doc_id", f"doc_id {kinds['doc_id']}").replace("source,", f"source {kinds['source']},")
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    settled = None
    while True:
        buckets = F.ceil(F.col("n_docs") / BUCKET_ROWS)
        bucket = F.pmod(F.xxhash64("doc_id", "text_hash"), buckets).alias("bucket")
        moved = written(open_rows.groupBy("source", bucket).applyInPandas(balance(seed), schema), "mix")
        done = moved.where("chance = 0 or chance = 1")
        settled = done if settled is None else settled.union(done)
        if most <= BUCKET_ROWS:
            taken = ((F.col("whole") + F.col("chance")) * F.col("size")).cast("long")
            return settled.select(*["row"] * bool(row), "doc_id", "source", "size", "source_size", "target", taken.alias("taken"))
        open_rows = moved.where("chance > 0 and chance < 1").withColumn("n_docs", (LANDING + 2) * buckets)
        most = (LANDING + 2) * -(-most // BUCKET_ROWS)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all ``documents``."""
    return mix_sources(read_table(spark, data_dir, "documents"))
