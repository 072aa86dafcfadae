"""Near-duplicate embeddings by Euclidean (p-stable) hashing and exact cosine checks.

Vectors are scaled to length 1, where a cosine fixes a distance.  Each of several tables hashes a
vector with random projections cut into cells; close vectors share all cells of at least one table
with high probability.  Vectors of a cell are compared exactly, in tiles of bounded size.  A pair
that meets in several tables counts in the first.  Equal vectors are one node with a weight, and a
tile returns sums and one root per vector, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import tables
from tillscope.llm.words import mix

TABLES = 20
PROJECTIONS = 8
CELL = 1.0  # width of a cell; at cosine 0.98 the distance is 0.2 and the expected recall 99.6 %


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of tiny or huge values stay finite
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def cells(rows: np.ndarray) -> np.ndarray:
    """A 64-bit cell number per vector and table."""
    random = np.random.default_rng(rows.shape[1])
    directions = random.standard_normal((rows.shape[1], TABLES * PROJECTIONS))
    offsets = random.uniform(0, CELL, TABLES * PROJECTIONS)
    cut = np.floor((rows @ directions + offsets) / CELL).astype(np.int64).view(np.uint64)
    cut = cut.reshape(len(rows), TABLES, PROJECTIONS)
    found = np.broadcast_to(np.arange(TABLES, dtype=np.uint64), cut.shape[:2]).copy()
    for k in range(PROJECTIONS):
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + cut[:, :, k])
    return found


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each position is connected to."""
    root = np.arange(count)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _hashed(nodes: DataFrame) -> DataFrame:
    """``(cell, slot, node)`` for every node and table; the cell also holds label and length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                label = mix(part["label"].to_numpy().astype(np.int64).view(np.uint64) + np.uint64(length))
                found = mix(cells(unit_rows(part["vector"])) + label[:, None])
                slot = np.tile(np.arange(TABLES, dtype=np.int32), part.num_rows)
                node = part["node"].to_numpy().repeat(TABLES)
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel().view(np.int64)), pa.array(slot), pa.array(node)], ["cell", "slot", "node"])

    return nodes.mapInArrow(run, "cell long, slot int, node long")


def _compare(members: DataFrame, least_cosine: float) -> DataFrame:
    """``(node, links, root)`` of every tile: linked vectors first met here, and one connection."""
    keys = ["cell", "tile_a", "tile_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables.runs(batches, keys):
            node, copies, slot, part = (table[c].to_numpy() for c in ("node", "copies", "slot", "part"))
            crossing = table["tile_a"].to_numpy() != table["tile_b"].to_numpy()
            rows = unit_rows(table["vector"].combine_chunks())
            hashes = cells(rows)
            starts = tables.bounds(table, keys)
            out = []
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                if end - start < 2:
                    continue
                a, b = np.nonzero(np.triu(rows[start:end] @ rows[start:end].T >= least_cosine, 1))
                a, b = a + start, b + start
                fresh = ~(hashes[a, : slot[start]] == hashes[b, : slot[start]]).any(axis=1)
                if crossing[start]:
                    fresh &= part[a] != part[b]
                a, b = a[fresh], b[fresh]
                if len(a):
                    links = np.bincount(a - start, copies[b], end - start) + np.bincount(b - start, copies[a], end - start)
                    order = np.argsort(node[start:end])
                    place = np.empty(end - start, np.int64)
                    place[order] = np.arange(end - start)
                    root = node[start:end][order][_roots(end - start, place[a - start], place[b - start])[place]]
                    hit = links > 0
                    out.append((node[start:end][hit], links[hit].astype(np.int64), root[hit]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["node", "links", "root"])

    tiles = tables.tiled(members, ["cell"], "node").repartition(*keys).sortWithinPartitions(*keys)
    return tiles.mapInArrow(run, "node long, links long, root long")


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Near duplicates among vectors with the same label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns one row per row:
    ``vec_id``, ``n_links`` (other rows with cosine ``least_cosine`` or more), ``component_id`` (the
    smallest id reachable by links, itself included) and ``kept`` (it is that id).  Rows with a null
    label or id, and vectors that are null, empty, zero or hold null or non-finite components, link
    with nothing.  Vectors of different length never link.  Rows that repeat an id link like any
    other equal vectors.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("long").alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    # equal vectors are found by two 64-bit fingerprints of label and values; adding 0.0 turns -0.0 into 0.0
    value = F.transform("vector", lambda x: x + 0.0)
    same = F.concat_ws(":", F.xxhash64("label", value), F.xxhash64(F.lit("second"), "label", value))
    rows = rows.withColumn("same", F.when(usable, same))
    nodes = rows.filter("same is not null").groupBy("same").agg(
        F.min("vec_id").cast("long").alias("node"), F.count(F.lit(1)).alias("copies"),
        F.first("label").alias("label"), F.first("vector").alias("vector"),
    )
    nodes = tables.stored(nodes.withColumn("length", F.size("vector")), "vectors")

    hashed = _hashed(nodes.select("node", "label", "length", "vector"))
    shared = hashed.groupBy("cell").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("cell")
    members = tables.stored(hashed.join(shared, "cell").join(nodes.select("node", "copies", "vector"), "node"), "cells")
    found = tables.stored(_compare(members, least_cosine), "links")
    labels = tables.components(found.filter("root != node").select(F.col("root").alias("a"), F.col("node").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = nodes.select("same", "node", "copies").join(links, "node", "left").join(labels, "node", "left")
    placed = placed.select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    return (
        rows.select("vec_id", "same")
        .join(placed, "same", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def run_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates of the whole ``embeddings`` table."""
    return similar_vectors(tables.documents(spark, data_dir, "embeddings"))
