"""Exact Jaccard similarity join of documents on word shingles.

The incidence matrix of documents by shingles is multiplied with its transpose in blocks of
columns, without ever forming the rows of pairs that cannot reach the threshold:

1. Every text becomes its set of distinct shingles.  Equal sets become one node.
2. Two sets with similarity ``t`` or more differ in at most ``(1-t)/(1+t) * (|A|+|B|)`` shingles.
   The shingles are therefore dealt into slightly more column blocks than that, and at least one
   block of a linked pair is the same in both.  A block's fingerprint is one row of a join key,
   so documents meet only where a whole block of columns agrees; a passage that many documents
   share seldom fills a block on its own.
3. Documents that share a block are compared.  A parity bitmap of each set bounds the overlap from
   above; pairs whose bound is too small are discarded, the rest are counted exactly.
4. First every document of a block is compared with two others only.  That joins groups of
   near copies into components, and pairs inside a component need no comparison.  Then every
   component is compared with a close document of another one in its blocks, which joins most of
   what is left.  At last all pairs of a block that still lie in different components are
   compared.  Large blocks are split into tiles of bounded size.

The components equal those of the full join: every pair over the threshold is either counted or
already connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.llm import tables
from tillscope.llm.words import mix, shingle_set, word_prints

_SALT = np.uint64(0xD6E8FEB86659FD93)


def _apart(a, b, percent: int):
    """Most shingles in which sets of sizes ``a`` and ``b`` may differ and still be linked."""
    total = a + b
    return total - 2 * -(-percent * total // (100 + percent))


def _set_key(shingles: np.ndarray) -> int:
    """Fingerprint of a whole set (never null for a set with members)."""
    return int((mix(shingles + _SALT).sum(dtype=np.uint64) ^ np.uint64(len(shingles))).view(np.int64))


def _parity(shingles: np.ndarray) -> bytes:
    """Parity of the members per cell, in a bitmap of a bit or more for each member.

    Members that meet in a cell hide a difference, so sets of ordinary size get four bits for each.
    """
    width = 1 << (len(shingles) - 1).bit_length()
    width = max(64, width, min(4 * width, 4096))
    cells = np.bincount((mix(shingles) & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((cells & 1).astype(np.uint8), bitorder="little").tobytes()


def _most_apart(size: int, largest: int, percent: int) -> int:
    """Most shingles in which a set of ``size`` may differ from a linked one of up to ``largest``.

    The bound rises with every second shingle only, so the last two sizes decide.
    """
    return max(_apart(size, largest, percent), _apart(size, largest - 1, percent))


def _blocks(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a set: fingerprints of its column blocks that hold shingles.

    Sets are compared within size levels that double; a set near the upper end of its level also
    takes part in the next.  A set that differs from every linked one in fewer shingles than it has
    blocks shares one of these with it.  Blocks of one shingle are left out while that holds for the larger
    ones alone.  A small set may have too few blocks; two of those share one of their first shingles in
    the order of a hash, which are keys of their own.  Sets that only link with equal ones have no keys.
    """
    size = len(shingles)
    level = size.bit_length()
    found = []
    for at in (level, level + 1):
        largest = min(100 * size // percent, 2**at - 1)
        if largest < 2 ** (at - 1) or (at > level and largest < 2**level):
            continue
        apart = _most_apart(size, largest, percent)
        if apart < 1:
            continue
        blocks = int(_apart(2**at, 2**at, percent) * 1.15) + 2
        block = (shingles % np.uint64(blocks)).astype(np.int64)
        filled = np.bincount(block, minlength=blocks)
        ends = np.cumsum(filled)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(mix(shingles[np.argsort(block, kind="stable")] + np.uint64(at)), out=sums[1:])
        used = filled >= 2
        if used.sum() <= apart:
            used = filled >= 1
        if used.sum() <= apart:
            first = np.sort(mix(shingles ^ _SALT))[: size - -(-percent * size // 100) + 1]
            found.append(mix(first + np.uint64(at)))
        which = np.flatnonzero(used)
        keys = sums[ends[which]] - sums[ends[which] - filled[which]]
        found.append(mix(keys + which.astype(np.uint64) * _SALT + np.uint64(at)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _sets(batch: pa.RecordBatch, shingle: int) -> list[np.ndarray]:
    return [shingle_set(words, shingle) for words in word_prints(batch["text"].to_pylist(), lower=True)]


def shingle_sets(docs: DataFrame, shingle: int, with_members: bool) -> DataFrame:
    """``(id, size, key, parity)`` of every text's set, or ``(key, members)`` of the sets."""

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.sliced(batches):
            sets = _sets(batch, shingle)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([_parity(s) if len(s) else None for s in sets], pa.binary()),
                ],
                ["id", "size", "key", "parity"],
            )

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.sliced(batches):
            sets = [s for s in _sets(batch, shingle) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_key(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["key", "members"],
            )

    if with_members:
        return tables.map_texts(docs, members, "key long, members binary")
    id_type = docs.schema["id"].dataType.simpleString()
    return tables.map_texts(docs, summary, f"id {id_type}, size long, key long, parity binary")


def shared_blocks(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``(block, key, hub, next)``: the sets of every column block that two sets or more share,
    with the block's first set and the one after ``key``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # of this task: copies of a text sign once
        for batch in tables.sliced(batches):
            blocks, keys = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for members in _sets(batch, shingle):
                if len(members) and (key := _set_key(members)) not in seen:
                    seen.add(key)
                    blocks.append(_blocks(members, percent))
                    keys.append(np.full(len(blocks[-1]), key, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(blocks).view(np.int64)), pa.array(np.concatenate(keys))], ["block", "key"]
            )

    order = Window.partitionBy("block").orderBy("key")
    signed = tables.map_texts(docs.select("text"), sign, "block long, key long")
    met = signed.select("block", "key", F.first("key").over(order).alias("hub"), F.lead("key").over(order).alias("next"))
    last_copy = F.col("next").isNull() | (F.col("next") != F.col("key"))
    return met.filter(last_copy & (F.col("next").isNotNull() | (F.col("key") != F.col("hub"))))


def _differ_at_least(a: bytes, b: bytes) -> int:
    """A lower bound of the members in which two sets differ, from their parity bitmaps."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    if len(x) < len(y):
        x, y = y, x
    while len(x) > len(y):  # a bitmap of half the width is the exclusive or of both halves
        half = len(x) // 2
        x = x[:half] ^ x[half:]
    return int(np.bitwise_count(x ^ y).sum())


def _within_bounds(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sizes and bitmaps allow a link."""
    a = nodes.select(F.col("key").alias("a"), F.col("size").alias("size_a"), F.col("parity").alias("parity_a"))
    b = nodes.select(F.col("key").alias("b"), F.col("size").alias("size_b"), F.col("parity").alias("parity_b"))
    sizes = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = _apart(batch["size_a"].to_numpy(), batch["size_b"].to_numpy(), percent)
            bitmaps = zip(batch["parity_a"].to_pylist(), batch["parity_b"].to_pylist(), strict=True)
            near = np.fromiter((_differ_at_least(x, y) for x, y in bitmaps), np.int64, batch.num_rows) <= most
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return pairs.join(a, "a").join(b, "b").filter(sizes).mapInArrow(keep, "a long, b long")


def _linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The stored pairs ``(a, b)`` whose exact similarity reaches the threshold."""
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    ids = tables.stored(nodes.join(keys, "key", "left_semi").select("id").distinct(), "compared")
    sets = shingle_sets(tables.with_ids(docs, ids, "id").select("text"), shingle, with_members=True)
    sets = tables.stored(sets.dropDuplicates(["key"]), "sets")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.sliced(batches):
            reach = []
            for x, y in zip(batch["members_a"], batch["members_b"], strict=True):
                p, q = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([p, q]))
                common = int((both[1:] == both[:-1]).sum())
                reach.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(reach, pa.bool_()))

    left = sets.select(F.col("key").alias("a"), F.col("members").alias("members_a"))
    right = sets.select(F.col("key").alias("b"), F.col("members").alias("members_b"))
    return tables.map_texts(pairs.join(left, "a").join(right, "b"), count, "a long, b long")


def _touching_all(pairs: list[tuple[int, int]], component: np.ndarray) -> list[tuple[int, int]]:
    """The pairs of rows, in their order, that are the first to touch one of their components."""
    seen: set[int] = set()
    first = []
    for a, b in pairs:
        if not {component[a], component[b]} <= seen:
            seen.update((component[a], component[b]))
            first.append((a, b))
    return first


def _across(shared: DataFrame, nodes: DataFrame, labels: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs ``(a, b)`` of different components that share a block and pass the bounds; with
    ``closest`` only the most promising ones that together touch every component of a tile."""
    place = nodes.join(labels, nodes.key == labels.node, "left").select(
        "key", "size", "parity", F.coalesce("component", "key").alias("component")
    )
    members = shared.select("block", "key").join(place, "key")
    mixed = members.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    members = tables.stored(members.join(mixed.filter("low < high").select("block"), "block", "left_semi"), "mixed")
    keys = ["block", "tile_a", "tile_b"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables.runs(batches, keys):
            key, part, component, size = (table[c].to_numpy() for c in ("key", "part", "component", "size"))
            parity = table["parity"].to_pylist()
            crossing = table["tile_a"].to_numpy() != table["tile_b"].to_numpy()
            starts = tables.bounds(table, keys)
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                group = np.arange(start, end)
                # each set narrowed to the shortest bitmap of the group, as one matrix
                width = min(len(parity[k]) for k in group)
                folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(parity[k], np.uint64).reshape(-1, width // 8)) for k in group])
                pairs, gaps = [], []
                for k in range(len(group) - 1):
                    row, rest = group[k], group[k + 1 :]
                    fits = component[rest] != component[row]
                    fits &= 100 * np.minimum(size[rest], size[row]) >= percent * np.maximum(size[rest], size[row])
                    if crossing[row]:
                        fits &= part[rest] != part[row]
                    at = np.flatnonzero(fits)
                    if len(at):
                        apart = np.bitwise_count(folded[k + 1 + at] ^ folded[k]).sum(axis=1, dtype=np.int64)
                        fits = apart <= _apart(size[rest[at]], size[row], percent)
                        if closest and fits.any():
                            nearest = apart[fits].argmin()
                            gaps.append(apart[fits][nearest])
                            pairs.append((row, rest[at[fits][nearest]]))
                        elif not closest:
                            pairs.extend((row, x) for x in rest[at[fits]])
                if closest:
                    pairs = _touching_all([pairs[k] for k in np.argsort(gaps, kind="stable")], component)
                pairs = [(key[a], key[b]) for a, b in pairs if _differ_at_least(parity[a], parity[b]) <= _apart(size[a], size[b], percent)]
                if pairs:
                    found = np.sort(np.array(pairs, np.int64), axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    tiles = tables.tiled(members, ["block"], "key").repartition(*keys).sortWithinPartitions(*keys)
    return tables.map_texts(tiles, compare, "a long, b long").distinct()


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents whose shingle sets are similar, directly or through others.

    Texts are compared whole, with A-Z lower-cased.  A text with fewer than ``shingle`` words is
    one shingle; a null text or one without words has none and is linked with nothing.  Two
    documents link when ``100 * intersection >= percent * union``.

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest id in the document's group (its own if it has no link).
    Repeated rows are copies of each other.  A null id is never the smallest; a group of only such
    rows has a null ``component_id``.  Other columns are ignored, whatever their names.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = tables.stored(shingle_sets(docs, shingle, with_members=False), "shingles")
    nodes = sets.filter("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.first("parity").alias("parity"), F.count(F.lit(1)).alias("copies")
    )
    nodes = tables.stored(nodes, "nodes")
    shared = tables.stored(shared_blocks(docs, shingle, percent), "blocks")

    first = shared.select(F.col("hub").alias("a"), F.col("key").alias("b")).union(
        shared.select(F.col("key").alias("a"), F.col("next").alias("b"))
    )
    first = first.filter("a < b").distinct()
    near = tables.stored(_within_bounds(first, nodes, percent), "pairs")
    links = tables.stored(_linked(near, docs, nodes, shingle, percent), "links")
    labels = tables.components(links)

    for closest in (True, False):
        rest = _across(shared, nodes, labels, percent, closest).join(near, ["a", "b"], "left_anti")
        rest = tables.stored(rest, "pairs")
        if rest.limit(1).count():
            found = tables.stored(_linked(rest, docs, nodes, shingle, percent), "links")
            links, near = links.union(found), near.union(rest)
            labels = tables.components(links) if found.limit(1).count() else labels

    placed = nodes.join(labels, nodes.key == labels.node, "left").select(
        "key", "id", "copies", F.coalesce("component", "key").alias("component"), F.col("component").isNotNull().alias("linked")
    )
    grouped = placed.filter("linked or copies > 1")
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = grouped.join(smallest, "component").select("key", "component_id")
    return sets.join(classes, "key", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return similar_documents(tables.documents(spark, data_dir))
