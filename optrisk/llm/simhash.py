"""Near-duplicate documents by SimHash fingerprints.

Each fingerprint is embedded as the bit counts of its 2-bit segments, written
in unary, so that the Manhattan distance of two embeddings is the number of
bits in which they differ. That distance never exceeds the number of differing
fingerprint bits. The segments form ``max_bits + 2`` groups; fingerprints within
``max_bits`` agree on at least two groups, so an equi-join on the grid cells of
every two groups meets each of them. Pairs are then checked exactly.

Crowded cells are not paired. Fingerprints there are linked through the
values one bit away: two fingerprints share such a value, or are one, exactly
if they differ in two bits or fewer. The work stays linear in their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optrisk.llm.tables import connected_components, read_table, written
from optrisk.llm.text_arrays import slices

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Cells with more fingerprints than this are linked without pairs.
CROWDED = 100

_LOW_OF_PAIR = 0x5555555555555555


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """XXH64 of each run of ``width`` words joined by spaces; of all words if there are fewer."""
    words = text.lower().split()
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-width] + 1).tolist()]
    ends = ends[width - 1 :].tolist() or [len(joined)]
    hashed = (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=False))
    return np.fromiter(hashed, np.uint64)


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The SimHash as a signed 64-bit number: a bit is 1 if more than half of the hashes have it; 0 without words."""
    if not text or not (data := text.encode()).strip():
        return 0
    hashes = shingle_hashes(data, width)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def add_fingerprint(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits``: the fingerprint of each row's whole text as a long; null counts as no words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for a, b in slices(texts):
                bits = [fingerprint(t, width) for t in texts[a:b].to_pylist()]
                yield pa.RecordBatch.from_arrays([ids[a:b], pa.array(bits, pa.int64())], ["doc_id", "bits"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(compute, f"doc_id {kind}, bits long")


def _long(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")


def segment_counts(bits: Column) -> Column:
    """The bit count of each 2-bit segment in unary: 00, 01 or 11."""
    low, half = _long(_LOW_OF_PAIR), F.shiftrightunsigned(bits, 1)
    either, both = bits.bitwiseOR(half).bitwiseAND(low), bits.bitwiseAND(half).bitwiseAND(low)
    return either.bitwiseOR(F.shiftleft(both, 1))


def differing(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` between the ``node`` numbers of fingerprints that connect all within ``max_bits``.

    ``prints`` holds distinct ``bits`` with a ``node`` each. Two fingerprints
    are connected by the links, directly or through others, exactly if a chain
    of fingerprints leads from one to the other in which neighbours differ in at most
    ``max_bits`` (0, 1 or 2) bits.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    groups = np.array_split(np.arange(32), max_bits + 2)
    masks = [sum(3 << (2 * int(i)) for i in (*p, *q)) for p, q in combinations(groups, 2)]
    counts = segment_counts(F.col("bits"))
    keys = F.array(*(F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(_long(m)).alias("cell")) for i, m in enumerate(masks)))
    cells = prints.select("node", "bits", F.explode(keys).alias("key")).select("node", "bits", "key.*")
    full = written(cells.groupBy("grid", "cell").count().where(F.col("count") > crowded).drop("count"), "crowded-cells")

    sparse = cells.join(full, ["grid", "cell"], "left_anti")
    a, b = sparse.alias("a"), sparse.alias("b")
    apart = differing(segment_counts(F.col("a.bits")), segment_counts(F.col("b.bits")))
    pairs = a.join(
        b,
        (F.col("a.grid") == F.col("b.grid"))
        & (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.bits") < F.col("b.bits"))
        & (apart <= max_bits)
        & (differing(F.col("a.bits"), F.col("b.bits")) <= max_bits),
    ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))

    dense = cells.join(full, ["grid", "cell"], "left_semi").select("node", "bits").distinct()
    if max_bits == 2:
        near = [F.col("bits"), *(F.col("bits").bitwiseXOR(_long(1 << i)) for i in range(64))]
    elif max_bits == 1:  # the two ends of each possible link: the value with that bit cleared, and the bit
        near = [F.struct(F.col("bits").bitwiseAND(_long(~(1 << i) & (1 << 64) - 1)), F.lit(i)) for i in range(64)]
    else:
        near = [F.col("bits")]
    shared = dense.select("node", F.explode(F.array(*near)).alias("near"))
    lowest = shared.groupBy("near").agg(F.min("node").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    through = shared.join(lowest, "near").where("node > low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    return pairs.union(through)


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Each document's group of near duplicates.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest ``doc_id`` that links reach, itself
    included. Texts without words share the fingerprint zero. Rows with the
    same ``doc_id`` count as one document; a row whose ``doc_id`` is null joins
    its fingerprint's group, and has a null group if it is alone there. Other
    columns of ``docs`` are not read.
    """
    marked = written(add_fingerprint(docs, doc_id, text, width), "fingerprints")
    prints = written(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    # Rows that share an id but not a text tie their fingerprints together.
    several = marked.groupBy("doc_id").agg(F.min("bits").alias("x"), F.max("bits").alias("y")).where("x < y")
    ties = (
        marked.join(several, "doc_id", "left_semi")
        .join(prints, "bits")
        .select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    )
    links = link_fingerprints(prints.where("node is not null"), max_bits).union(ties)
    roots = written(connected_components(links, "a", "b"), "fingerprint-groups")
    groups = prints.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return marked.join(groups, "bits", "left").select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller ``doc_id``.

    Rows with the same ``doc_id`` but other texts stay or go together, and rows whose ``doc_id`` is null stay. Of rows
    that repeat both ``doc_id`` and text, null ones too, one stays.
    """
    groups = near_duplicate_groups(docs, doc_id, text)
    gone = groups.where("component_id < doc_id").select(F.col("doc_id").alias(doc_id)).distinct()
    kept = docs.join(written(gone, "near-duplicates"), doc_id, "left_anti")
    shared = written(groups.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias(doc_id)), "shared-ids")
    same = kept[doc_id].eqNullSafe(shared[doc_id])
    return kept.join(shared, same, "left_anti").union(kept.join(shared, same, "left_semi").dropDuplicates([doc_id, text]))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate groups of ``documents``."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
