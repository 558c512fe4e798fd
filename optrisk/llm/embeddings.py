"""Near-duplicate embeddings by an epsilon grid order join.

Equal vectors are folded into one. Those of one label are sorted by the cells of a grid, as wide as the largest
distance of a link, on their leading principal dimensions, and cut into blocks.
Projection never lengthens a distance, so links join only vectors of the same or adjacent cells: a block meets
the blocks that share such cells and no others. Two of them are joined by halving
both intervals, skipping distant halves, down to small matrix products. A task
returns counts and a spanning forest of the links that it found, never all
pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optrisk.llm.tables import connected_components, read_table, written

MIN_COSINE = 0.93
GRID_DIMENSIONS = 6
BLOCK_ROWS = 1024
SMALL = 128
#: Vectors that fix the principal dimensions. They only steer the sort order: any choice gives the same links.
AXES_SAMPLE = 5000

#: Dimensions on which adjacent cells are looked up; the others are compared.
LOOKUP_DIMENSIONS = 3

_BLOCK = (
    "label {label}, size int, block string, cells array<array<int>>, low array<double>, high array<double>,"
    " nodes binary, copies binary, units binary"
)


def unit_rows(vectors: pa.Array) -> list[np.ndarray | None]:
    """Each vector at length 1 in double precision; None if it is null, zero or holds null or non-finite parts."""
    units = []
    for v in vectors.to_pylist():
        x = np.array([np.nan if c is None else c for c in v or ()], np.float64)
        scale = np.abs(x).max(initial=0)
        if not np.isfinite(x).all() or not scale:
            units.append(None)
            continue
        x /= scale
        units.append(x / np.sqrt(x @ x))
    return units


def principal_axes(vectors: DataFrame, vec_id: str, embedding: str, sample: int, dimensions: int) -> dict[int, np.ndarray]:
    """The leading principal dimensions for each vector length, from a sample of bounded size."""
    rows = vectors.orderBy(F.xxhash64(vec_id)).select(embedding).limit(sample).collect()
    by_size: dict[int, list] = {}
    for unit in unit_rows(pa.array([r[0] for r in rows], pa.list_(pa.float64()))):
        if unit is not None:
            by_size.setdefault(len(unit), []).append(unit)
    return {n: np.linalg.svd(np.array(x), full_matrices=False)[2][:dimensions].T for n, x in by_size.items()}


def span_forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``a``-``b`` reach from it."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def join_intervals(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the rows of ``x`` and ``y`` with at least this cosine; ``px`` and ``py`` are their projections."""
    reach = 2 - 2 * cosine + 1e-9  # the squared distance of unit vectors
    found, stack = [], [(0, len(x), 0, len(y))]
    while stack:
        a, b, c, d = stack.pop()
        p, q = px[a:b], py[c:d]
        gap = np.maximum(0, np.maximum(p.min(0) - q.max(0), q.min(0) - p.max(0)))
        if gap @ gap > reach:
            continue
        if max(b - a, d - c) > SMALL:
            if b - a >= d - c:
                stack += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
            else:
                stack += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]
            continue
        i, j = np.nonzero(x[a:b] @ y[c:d].T >= cosine)
        found.append((i + a, j + c))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def project(unit: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    return unit @ axes[len(unit)] if len(unit) in axes else np.zeros(1)


def locate_vectors(vectors: DataFrame, vec_id: str, embedding: str, label: str, axes: dict[int, np.ndarray], cosine: float) -> DataFrame:
    """``vec_id, label, size, cell, twin, unit`` of the usable vectors; equal vectors have equal ``twin``."""
    kind = vectors.schema[label].dataType.simpleString()
    width = np.sqrt(max(0, 2 - 2 * cosine)) + 1e-6  # a little more than a link, so that links reach adjacent cells only

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_rows(batch.column(1))
            kept = [i for i, u in enumerate(units) if u is not None]
            data = [(units[i] + 0.0).tobytes() for i in kept]  # turns -0.0 into 0.0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(kept),
                    batch.column(2).take(kept),
                    pa.array([len(units[i]) for i in kept], pa.int32()),
                    pa.array([np.floor(project(units[i], axes) / width).astype(int).tolist() for i in kept], pa.list_(pa.int32())),
                    pa.array([hashlib.sha256(d).digest() for d in data], pa.binary()),
                    pa.array(data, pa.binary()),
                ],
                ["vec_id", "label", "size", "cell", "twin", "unit"],
            )

    usable = vectors.where(F.col(label).isNotNull() & F.col(vec_id).isNotNull())
    usable = usable.select(F.col(vec_id).cast("long"), F.col(embedding), F.col(label))
    return usable.mapInArrow(locate, f"vec_id long, label {kind}, size int, cell array<int>, twin binary, unit binary")


def grid_blocks(nodes: DataFrame, axes: dict[int, np.ndarray], rows: int) -> DataFrame:
    """Distinct vectors in epsilon grid order, in blocks of ``rows``, with each block's cells and box."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n, key, held, schema = TaskContext.get().partitionId(), 0, None, [], None

        def block() -> pa.RecordBatch:
            units = np.array([np.frombuffer(r["unit"]) for r in held])
            boxes = np.array([project(u, axes) for u in units])
            row = {
                "label": key[0], "size": key[1], "block": f"{part:08d}-{n:08d}",
                "cells": [list(c) for c in sorted({tuple(r["cell"]) for r in held})],
                "low": boxes.min(0).tolist(), "high": boxes.max(0).tolist(), "units": units.tobytes(),
            }
            row |= {name: np.array([r[c] for r in held], np.int64).tobytes() for name, c in (("nodes", "node"), ("copies", "copies"))}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            numbers, data = pa.list_(pa.float64()), pa.binary()
            schema = pa.schema([
                ("label", batch.schema.field("label").type), ("size", pa.int32()), ("block", pa.string()),
                ("cells", pa.list_(pa.list_(pa.int32()))), ("low", numbers), ("high", numbers), ("nodes", data), ("copies", data), ("units", data),
            ])
            for r in batch.to_pylist():
                if held and (key != (r["label"], r["size"]) or len(held) == rows):
                    yield block()
                    n, held = n + 1, []
                key = (r["label"], r["size"])
                held.append(r)
        if held:
            yield block()

    order = ["label", "size", "cell", "node"]
    ordered = nodes.select(*order, "copies", "unit").repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ordered.mapInArrow(cut, _BLOCK.format(label=nodes.schema["label"].dataType.simpleString())), "grid-blocks")


def near_blocks(blocks: DataFrame, cosine: float) -> DataFrame:
    """``a, b``: the pairs of blocks, each with itself too, that hold adjacent cells and whose boxes are within reach of a link.

    Adjacent cells are found by looking up their leading dimensions. The number of cells depends on the grid, not on the number of vectors.
    """
    held = blocks.select("label", "size", "block", "low", "high", F.explode("cells").alias("cell"))
    cells = held.select("label", "size", "cell").distinct()
    lead = [F.get("cell", F.lit(d)) for d in range(LOOKUP_DIMENSIONS)]
    here = cells.select("label", "size", "cell", *(F.coalesce(x, F.lit(0)).alias(f"d{d}") for d, x in enumerate(lead)))
    there = here.withColumnRenamed("cell", "next")
    for d in range(LOOKUP_DIMENSIONS):
        steps = F.explode(F.array(*(F.col(f"d{d}") + step for step in (-1, 0, 1))))
        there = there.withColumn(f"d{d}", steps)
    adjacent = here.join(there, ["label", "size", *(f"d{d}" for d in range(LOOKUP_DIMENSIONS))])
    adjacent = adjacent.where("forall(zip_with(cell, next, (x, y) -> abs(x - y) <= 1), near -> near)").select("label", "size", "cell", "next")
    a = held.select("label", "size", "cell", F.col("block").alias("a"), F.col("low").alias("a_low"), F.col("high").alias("a_high"))
    b = held.select("label", "size", F.col("cell").alias("next"), F.col("block").alias("b"), F.col("low").alias("b_low"), F.col("high").alias("b_high"))
    gap = F.expr(
        "aggregate(zip_with(zip_with(a_low, b_high, (x, y) -> x - y), zip_with(b_low, a_high, (x, y) -> x - y),"
        " (x, y) -> greatest(x, y, 0D)), 0D, (s, x) -> s + x * x)"
    )
    met = a.join(adjacent, ["label", "size", "cell"]).join(b, ["label", "size", "next"])
    return met.where((F.col("a") <= F.col("b")) & (gap <= 2 - 2 * cosine + 1e-9)).select("a", "b").distinct()


def join_blocks(blocks: DataFrame, axes: dict[int, np.ndarray], cosine: float) -> DataFrame:
    """``node, n_links, other``: a row per distinct vector and pair of blocks in which it has links.

    ``n_links`` counts every copy of the vectors at the other end; ``other`` connects the vector with the smallest one that these links reach.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                same = r["a"] == r["b"]
                x, y = (np.frombuffer(r[c]).reshape(-1, r["size_a"]) for c in ("units_a", "units_b"))
                sides = ("a",) if same else ("a", "b")
                ids, copies = (np.concatenate([np.frombuffer(r[f"{c}_{side}"], np.int64) for side in sides]) for c in ("nodes", "copies"))
                axis = axes.get(r["size_a"], np.zeros((r["size_a"], 1)))
                i, j = join_intervals(x, y, x @ axis, y @ axis, cosine)
                if same:
                    i, j = i[i != j], j[i != j]
                else:
                    i, j = np.concatenate([i, j + len(x)]), np.concatenate([j + len(x), i])
                times = np.bincount(i, copies[j], len(ids)).astype(np.int64)
                order = np.argsort(ids, kind="stable")  # so that the smallest node has the smallest id
                place = np.argsort(order, kind="stable")
                root = order[span_forest(place[i], place[j], len(ids))][place]
                linked = np.flatnonzero(times)
                columns = [ids[linked], times[linked], ids[root[linked]]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "n_links", "other"])

    def side(name: str) -> DataFrame:
        return blocks.select(F.col("block").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("size", "nodes", "copies", "units")))

    pairs = written(near_blocks(blocks, cosine), "block-pairs").join(side("a"), "a").join(side("b"), "b")
    return pairs.mapInArrow(join, "node long, n_links long, other long")


def near_duplicate_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    min_cosine: float = MIN_COSINE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Links and groups of vectors with equal labels and at least ``min_cosine``.

    One row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest ``vec_id`` that links reach, itself
    included) and ``kept`` (it is that vector). Vectors that are null, zero or
    hold null or non-finite parts, and rows with a null label or ``vec_id``, have
    no links; vectors of different lengths are not compared. Repeated rows
    count as one vector and share its links; if rows share a ``vec_id`` but not a vector, their links are added up. Other columns are not read.
    """
    axes = principal_axes(vectors, vec_id, embedding, AXES_SAMPLE, GRID_DIMENSIONS)
    located = written(locate_vectors(vectors, vec_id, embedding, label, axes, min_cosine), "grid-cells")
    same = ["label", "size", "twin"]
    members = located.select("vec_id", *same).distinct()
    copies = members.groupBy(*same).agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    units = located.groupBy(*same).agg(F.first("cell").alias("cell"), F.first("unit").alias("unit"))
    nodes = written(units.join(copies, same).withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    members = written(members.join(nodes.select(*same, "node"), same).select("vec_id", "node"), "vector-members")

    links = written(join_blocks(grid_blocks(nodes, axes, block_rows), axes, min_cosine), "vector-links")
    # Different vectors under one id are one document of the result, so they belong together.
    one_id = members.withColumn("other", F.min("node").over(Window.partitionBy("vec_id"))).where("node != other")
    roots = connected_components(links.select("node", "other").union(one_id.select("node", "other")), "node", "other")
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    reached = nodes.select("node", "copies", "first").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = reached.groupBy("root").agg(F.min("first").alias("component"))
    known = reached.join(smallest, "root").join(counts, "node", "left")
    known = known.select("node", "component", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"))
    groups = members.join(known, "node").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"), F.min("component").alias("root"))
    return (
        vectors.select(F.col(vec_id).cast("long").alias("vec_id"))
        .join(groups, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("root", "vec_id").alias("component_id"),
            F.coalesce("root", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate groups of ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
