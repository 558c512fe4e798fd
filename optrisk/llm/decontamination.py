"""Find and remove passages of benchmark items in a corpus.

A phrase is a window of consecutive words of an item. Each task takes its
documents in shards, numbers the words that phrases use, and indexes the
stretches long enough to hold a phrase in an FM-index. Backward search counts
every phrase in the shard at once, sampled suffix positions locate the
occurrences, and overlapping occurrences merge into spans. Documents are not
shuffled. The benchmark is a stated set of queries: it reaches the tasks in
blocks of bounded size, and each shard is searched for one block at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optrisk.llm.fm_index import FmIndex
from optrisk.llm.tables import read_table
from optrisk.llm.text_arrays import LOWER, slices, stretches, string_array, utf8

#: Words are digits, letters and everything beyond ASCII; all else separates them.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[ord("0") : ord("9") + 1] = WORD_BYTES[ord("a") : ord("z") + 1] = WORD_BYTES[128:] = True
WINDOW = 10
BLOCK_CHARS = 16_000_000


@dataclass
class Phrases:
    """The windows of a block of benchmark items."""

    words: pa.Array
    windows: np.ndarray  # a row of word numbers from 1 each, aligned to the right, filled with -1
    owners: np.ndarray  # window, item
    items: list[str | None]

    @property
    def shortest(self) -> int:
        return int((self.windows >= 0).sum(axis=1).min())


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Each word's start and end in bytes, each text's first word, and the words in lower case."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    inside = WORD_BYTES[data]
    starts, ends = stretches(inside, offsets)
    return starts, ends, np.searchsorted(starts, offsets), string_array(data[inside], ends - starts)


def build_phrases(items: list[tuple], window: int = WINDOW) -> Phrases | None:
    """The phrases of ``(item_id, text)`` rows; None if no text has a word."""
    _, _, first, words = split_words(pa.array([text for _, text in items], pa.string()))
    coded = words.dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    seen: dict[tuple, int] = {}
    owners = set()
    for item, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        for at in range(a, max(b - window, a) + 1 if b > a else a):
            phrase = tuple(numbers[at : min(at + window, b)].tolist())
            owners.add((seen.setdefault(phrase, len(seen)), item))
    if not seen:
        return None
    windows = np.full((len(seen), window), -1, np.int64)
    for phrase, at in seen.items():
        windows[at, window - len(phrase) :] = phrase
    ids = [None if i is None else str(i) for i, _ in items]
    return Phrases(coded.dictionary, windows, np.array(sorted(owners)), ids)


def benchmark_blocks(
    benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW, block_chars: int = BLOCK_CHARS
) -> list[Broadcast]:
    """The benchmark's phrases for the tasks, in blocks of about ``block_chars`` characters."""
    rows = benchmark.select(item, text)
    total = rows.agg(F.sum(F.length(text))).first()[0] or 0
    n = int(total // block_chars) + 1
    blocks = (
        build_phrases([tuple(r) for r in rows.where(F.pmod(F.xxhash64(item, text), F.lit(n)) == i).collect()], window)
        for i in range(n)
    )
    return [benchmark.sparkSession.sparkContext.broadcast(b) for b in blocks if b]


def find_phrases(
    words: pa.Array, first: np.ndarray, phrases: Phrases
) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in an occurrence, and the pairs of text and item that share a phrase."""
    hit, none = np.zeros(len(words), bool), np.zeros((0, 2), np.int64)
    numbers = pc.fill_null(pc.index_in(words, phrases.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    starts, ends = stretches(numbers >= 0, first)
    long = ends - starts >= phrases.shortest
    starts, sizes = starts[long], (ends - starts)[long] + 1  # one more for the zero after each
    if not len(starts):
        return hit, none
    last = np.cumsum(sizes)
    word_at = np.arange(last[-1]) + np.repeat(starts - (last - sizes), sizes)
    symbols = numbers[np.minimum(word_at, len(words) - 1)] + 1
    symbols[last - 1] = 0
    index = FmIndex(symbols, len(phrases.words) + 1)
    low, high = index.search(phrases.windows)
    times = high - low
    phrase = np.repeat(np.arange(len(times)), times)
    rows = np.arange(len(phrase)) + np.repeat(low - (np.cumsum(times) - times), times)
    begin = word_at[index.locate(rows)]
    length = (phrases.windows >= 0).sum(axis=1)[phrase]
    change = np.bincount(begin, minlength=len(words) + 1) - np.bincount(begin + length, minlength=len(words) + 1)
    hit |= np.cumsum(change)[:-1] > 0
    text = np.searchsorted(first, begin, side="right") - 1
    pairs = np.unique(np.stack([text, phrase], axis=1), axis=0)
    left = np.searchsorted(phrases.owners[:, 0], pairs[:, 1])
    n = np.searchsorted(phrases.owners[:, 0], pairs[:, 1], side="right") - left
    owner = np.arange(n.sum()) + np.repeat(left - (np.cumsum(n) - n), n)
    return hit, np.unique(np.stack([np.repeat(pairs[:, 0], n), phrases.owners[owner, 1]], axis=1), axis=0)


def scan(texts: pa.Array, blocks: list[Broadcast]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[set]]:
    """Words as ``split_words`` gives them, which of them are hit, and each text's items."""
    starts, ends, first, words = split_words(texts)
    hit, items = np.zeros(len(words), bool), [set() for _ in range(len(texts))]
    for block in blocks:
        phrases = block.value
        found, pairs = find_phrases(words, first, phrases)
        hit |= found
        for text, item in pairs.tolist():
            items[text].add(phrases.items[item])
    return starts, ends, first, hit, items


def report_contamination(docs: DataFrame, blocks: list[Broadcast], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How much of each text repeats the benchmark.

    One row per input row: ``doc_id, n_words, n_hit`` (words inside an
    occurrence), ``n_items`` and ``items_sha256`` (items with an occurring
    phrase: their number, and the hash of their ids sorted as strings and
    joined by commas) and ``contaminated``. A null text has no words; items
    without an id count as hits but are not listed. Other columns of ``docs``
    are not read.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for a, b in slices(texts):
                _, _, first, hit, items = scan(texts[a:b], blocks)
                n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[first])
                named = [sorted(i for i in x if i is not None) for x in items]
                digests = [hashlib.sha256(",".join(x).encode()).hexdigest() for x in named]
                columns = [ids[a:b], np.diff(first), n_hit, [len(x) for x in named], digests, n_hit > 0]
                yield pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns], names)

    names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    return docs.select(doc_id, text).mapInArrow(report, schema)


def remove_contamination(docs: DataFrame, blocks: list[Broadcast], text: str = "text") -> DataFrame:
    """``docs`` with every span of benchmark phrases cut out of ``text``.

    Overlapping and adjacent occurrences are one span, cut from its first
    word's start to its last word's end. Rows and columns stay as they are; a
    text without an occurrence is unchanged, null stays null.
    """
    at = docs.columns.index(text)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(at)):
                part = batch.slice(a, b - a)
                texts = part.column(at)
                starts, ends, first, hit, _ = scan(texts, blocks)
                if hit.any():
                    data, offsets = utf8(texts)
                    kept = np.ones(len(data), bool)
                    for x, y in zip(*stretches(hit, first), strict=True):
                        kept[starts[x] : ends[y - 1]] = False
                    lengths = np.diff(np.concatenate([[0], np.cumsum(kept)])[offsets])
                    cut = string_array(data[kept], lengths).cast(texts.type)
                    cut = pc.if_else(texts.is_valid(), cut, pa.scalar(None, texts.type))
                    part = part.set_column(at, part.schema.field(at), cut)
                yield part

    return docs.mapInArrow(remove, docs.schema)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contamination report of ``documents`` against ``benchmark``."""
    blocks = benchmark_blocks(read_table(spark, data_dir, "benchmark"))
    return report_contamination(read_table(spark, data_dir, "documents"), blocks)
