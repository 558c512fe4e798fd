"""Find stretches of text that repeat themselves, and keep one period of each.

A run is a stretch of words with a period. Seen from its first word and from the one a period later, the text goes on alike until
the run ends, and the words before the two differ: they are a maximal pair.
The text's suffixes are sorted, which makes the stretches that suffixes share an
LCP-interval tree. Going up that tree, each interval merges the positions of its children, kept in order together with their left words. Two
positions that meet there, with different words to their left, are a maximal
pair as long as the interval's shared stretch. If that is at least twice their distance, they are a run, and
no word between them can start the same stretch. So only neighbours are paired, never all positions of an interval,
and nothing needs to be extended afterwards.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optrisk.llm.text_arrays import slices

MIN_WORDS = 24
MIN_PERIODS = 3

_RUNS = "array<struct<start:long,length:long,period:long>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and how many words each shares with the one before it.

    Ranks of stretches double in length until all differ; the ranks of each
    length then tell how far two suffixes agree. A stretch that the end cuts off ranks lowest.
    """
    n = len(words)
    ranks, width = [np.unique(words, return_inverse=True)[1].astype(np.int32)], 1
    while True:
        last = ranks[-1].astype(np.int64)
        follow = np.zeros(n, np.int64)
        follow[: max(n - width, 0)] = last[width:] + 1
        key = last * (n + 1) + follow
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        if new[-1] == n - 1:
            break
        rank = np.empty(n, np.int32)
        rank[order] = new
        ranks.append(rank)
        width *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n, np.int64)
    for rank in reversed(ranks):
        inside = np.maximum(a, b) + width <= n
        same = inside & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)])
        step = width * same
        shared[1:] += step
        a += step
        b += step
        width //= 2
    return order, shared


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of each run in an array of word numbers, in order.

    A run has at least ``min_words`` words and ``min_periods`` (2 or more) periods; its period is the smallest one.
    """
    if len(words) < min_words:
        return []
    order, shared = sort_suffixes(words)
    # A run shares all but one of its periods.
    least = min_words - min_words // min_periods
    joints = np.flatnonzero(shared >= least)
    joints = joints[np.argsort(-shared[joints], kind="stable")]
    left = np.concatenate([[-1], words[:-1]]).tolist()
    first, last = {}, {}  # the interval that begins, or ends, at a place in the order
    runs: dict[tuple[int, int], int] = {}
    for joint, depth in zip(joints.tolist(), shared[joints].tolist(), strict=True):
        start, low = last.pop(joint - 1, None) or (joint - 1, [int(order[joint - 1])])
        stop, high = first.pop(joint, None) or (joint, [int(order[joint])])
        few, many = (low, high) if len(low) < len(high) else (high, low)
        for x in few:
            at = bisect(many, x)
            for a, b in ((many[at - 1], x) if at else (x, x), (x, many[at]) if at < len(many) else (x, x)):
                period = b - a
                if period and left[a] != left[b] and depth >= (min_periods - 1) * period and depth + period >= min_words:
                    run = (a, depth + period)
                    runs[run] = min(period, runs.get(run, period))
        for x in few:
            insort(many, x)
        first[start], last[stop] = (stop, many), (start, many)
    return sorted((start, length, period) for (start, length), period in runs.items())


def number_words(words: list[bytes]) -> np.ndarray:
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))


def collapse_runs(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """The runs of each text, and the text with one period of each.

    One row per input row: ``doc_id``; ``runs``, an array of ``start, length, period`` in words, by start, then period; and
    ``collapsed``, the words that no run holds after its first period, joined by single spaces. Words are
    separated by ASCII white space. A null or empty text has no runs and an empty
    ``collapsed``. Other columns are not read.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for a, b in slices(texts):
                found, kept = [], []
                for value in texts[a:b].to_pylist():
                    words = (value or "").encode().split()
                    runs = find_runs(number_words(words), min_words, min_periods) if len(words) >= min_words else []
                    if runs:
                        change = np.zeros(len(words) + 1, np.int64)
                        for start, length, period in runs:
                            change[start + period] += 1
                            change[start + length] -= 1
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                    kept.append(b" ".join(words).decode())
                columns = [ids[a:b], pa.array(found, _RUN_TYPE), pa.array(kept, texts.type)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(collapse, f"doc_id {kind}, runs {_RUNS}, collapsed string")


def run_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which part of each text repeats itself most often, with digests of all runs and of the collapsed text.

    One row per input row: ``doc_id, n_runs``; ``start, length, period,
    exponent_milli`` (length / period in thousandths, rounded down) of the run with the most periods, of equals
    the first, null without a run; ``runs_sha256``, of a line ``start,length,period`` for each run; and ``collapsed_sha256``.
    """

    def rank(run: Column) -> Column:
        # Quotients of whole numbers below 2**26 are equal as doubles only if they are equal.
        return F.struct((-run["length"] / run["period"]).alias("order"), run["start"], run["period"], run["length"])

    best = F.array_min(F.transform("runs", rank))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs, doc_id, text).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
