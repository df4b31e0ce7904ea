"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by Lloyd's rounds over all vectors.  Every partition
arranges its vectors in cover trees once, one tree per part, whose nodes know
their radius and, by running sums, the sum of all vectors below them.  In a
round a node compares one vector with the entries: if the nearest one leads by
more than twice the radius, it is nearest for the whole subtree, by the triangle
inequality.  Only undecided nodes hand the question down; at the bottom, exact
distances decide.  Each task then sends one sum per entry, whatever it holds.

All arithmetic is in whole numbers, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors per tree, and centres that cover a node's vectors in one step.
BLOCK, CENTRES = 4096, 256
# Components are rounded down to so many steps per unit; larger ones than the limit count as the limit.
STEPS, LARGEST = 1024, 1 << 17
_TREE = [("order", np.int32), ("nodes", np.float64)]


class CoverTree(NamedTuple):
    """Vectors in ``order`` such that every node's are consecutive, and its nodes, parents before children."""

    order: np.ndarray
    nodes: np.ndarray  # per node: a vector of it, its radius, first and past-last vector, first and past-last child


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-numbered rows."""
    largest = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    exact = np.float64 if 4 * largest**2 * max(a.shape[1], 1) < 1 << 53 else np.int64
    a, b = a.astype(exact), b.astype(exact)
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


def _covered(points: np.ndarray, radius: float) -> np.ndarray:
    """Each point's centre: the first of the chosen points within ``radius``, which lie farther apart than that."""
    centre, rest = np.full(len(points), -1), np.arange(len(points))
    while len(rest):
        some = rest[:CENTRES]
        near, free, chosen = squared_distances(points[some], points[some]) <= radius**2, np.ones(len(some), bool), []
        for i in range(len(some)):
            if free[i]:
                chosen.append(i)
                free &= ~near[i]
        within = squared_distances(points[rest], points[some[chosen]]) <= radius**2
        found = within.any(1)
        centre[rest[found]] = some[chosen][within[found].argmax(1)]
        rest = rest[~found]
    return centre


def cover_tree(points: np.ndarray) -> CoverTree:
    """A tree over the rows of ``points``: children's centres are more than half their parent's radius apart."""
    order = np.arange(len(points))
    spread = np.sqrt(squared_distances(points, points[:1]).max(initial=0))
    nodes, at = [np.array([[0, spread, 0, len(points), 0, 0]], float)], 0
    count, pending = 1, [(nodes[0], 0)]
    while at < len(pending):
        level, row = pending[at]
        at += 1
        radius, start, end = level[row, 1], int(level[row, 2]), int(level[row, 3])
        mine = order[start:end].copy()
        first, centre = np.unique(_covered(points[mine], radius / 2), return_inverse=True)
        arranged = np.argsort(centre, kind="stable")
        order[start:end] = mine[arranged]
        away = ((points[mine] - points[mine[first[centre]]]) ** 2).sum(1)[arranged]
        sizes = np.bincount(centre)
        begins = np.cumsum(sizes) - sizes
        children = np.zeros((len(first), 6))
        children[:, 0], children[:, 1] = mine[first], np.sqrt(np.maximum.reduceat(away, begins))
        children[:, 2], children[:, 3] = start + begins, start + begins + sizes
        level[row, 4:] = count, count + len(first)
        count += len(first)
        nodes.append(children)
        pending += [(children, i) for i in np.flatnonzero(children[:, 1] > 0)]
    return CoverTree(order, np.concatenate(nodes))


def assign_subtrees(tree: CoverTree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of the tree's order, as first and past-last place, with the number of their nearest entry."""
    asked, found = np.zeros(1, np.int64), []
    while len(asked):
        node = tree.nodes[asked]
        away = squared_distances(points[node[:, 0].astype(np.int64)], entries)
        nearest, rows = away.argmin(1), np.arange(len(asked))
        lead = -np.sqrt(away[rows, nearest])
        if len(entries) > 1:
            others = away.astype(float)
            others[rows, nearest] = np.inf
            lead += np.sqrt(others.min(1))
        else:
            lead += np.inf
        # The margin covers rounding, so a whole subtree is never given away at a tie.
        sure = (node[:, 1] == 0) | (lead > 2 * node[:, 1] * (1 + 1e-9) + 1e-3)
        found.append((node[sure, 2], node[sure, 3], nearest[sure]))
        first, end = node[~sure, 4].astype(np.int64), node[~sure, 5].astype(np.int64)
        sizes = end - first
        asked = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    start, end, entry = (np.concatenate(x) for x in zip(*found, strict=True))
    return start.astype(np.int64), end.astype(np.int64), entry


def _bounds(width: int, parts: int) -> list[tuple[int, int]]:
    return [(width * i // parts, width * (i + 1) // parts) for i in range(parts)]


def _plant(width: int, parts: int):
    """Blocks of vectors as one row each, with a tree for every part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                values = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width)
                numbers = np.floor(np.clip(values, -LARGEST, LARGEST) * STEPS).astype(np.int32)
                trees = [cover_tree(numbers[:, a:b].astype(np.int64)) for a, b in _bounds(width, parts)]
                row = {"vec_id": batch["vec_id"].to_pylist(), "label": batch["label"].to_pylist(), "numbers": numbers.tobytes()}
                row |= {name: [x.astype(dtype).tobytes() for x in column] for (name, dtype), column in zip(_TREE, zip(*trees, strict=True), strict=True)}
                yield pa.RecordBatch.from_pylist([row], _BLOCKS)

    return run


_BLOCKS = pa.schema(
    [("vec_id", pa.list_(pa.int64())), ("label", pa.list_(pa.string())), ("numbers", pa.binary()), ("order", pa.list_(pa.binary())), ("nodes", pa.list_(pa.binary()))]
)


def _stored(batches: Iterator[pa.RecordBatch], width: int, parts: int) -> Iterator[tuple[dict, np.ndarray, list[tuple[np.ndarray, CoverTree]]]]:
    """Each stored block: its row, its vectors, and per part the vectors' parts with their tree."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            numbers = np.frombuffer(row["numbers"], np.int32).reshape(len(row["vec_id"]), width).astype(np.int64)
            trees = [CoverTree(np.frombuffer(o, np.int32), np.frombuffer(n, np.float64).reshape(-1, 6)) for o, n in zip(row["order"], row["nodes"], strict=True)]
            yield row, numbers, [(numbers[:, a:b], tree) for (a, b), tree in zip(_bounds(width, parts), trees, strict=True)]


def _sum_up(codebooks: list[np.ndarray], width: int):
    """One task's sums and counts per part, entry and component, as numbered places of one long array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
        for _, _, parts in _stored(batches, width, len(codebooks)):
            for total, entries, (points, tree) in zip(sums, codebooks, parts, strict=True):
                start, end, entry = assign_subtrees(tree, points, entries)
                upto = np.zeros((len(points) + 1, points.shape[1] + 1), np.int64)
                upto[1:, :-1], upto[1:, -1] = np.cumsum(points[tree.order], 0), np.arange(1, len(points) + 1)
                np.add.at(total, entry, upto[end] - upto[start])
        flat = np.concatenate([total.ravel() for total in sums])
        place = np.flatnonzero(flat)
        yield pa.record_batch([place, flat[place]], ["place", "total"])

    return run


def _encode(codebooks: list[np.ndarray], width: int):
    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.string()), ("code", pa.list_(pa.int32())), ("error", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, numbers, parts in _stored(batches, width, len(codebooks)):
            codes, error = np.zeros((len(numbers), len(codebooks)), np.int32), np.zeros(len(numbers), np.int64)
            for i, (entries, (points, tree)) in enumerate(zip(codebooks, parts, strict=True)):
                start, end, entry = assign_subtrees(tree, points, entries)
                by_place = np.argsort(start)
                codes[tree.order, i] = np.repeat(entry[by_place], (end - start)[by_place])
                error += ((points - entries[codes[:, i]]) ** 2).sum(1)
            yield pa.record_batch([pa.array(row["vec_id"], pa.int64()), pa.array(row["label"], pa.string()), pa.array(list(codes), pa.list_(pa.int32())), pa.array(error)], schema=schema)

    return run


class Compressed(NamedTuple):
    """``codes`` of all vectors, and per vector length one codebook for each part."""

    codes: DataFrame
    codebooks: dict[int, list[np.ndarray]]


def compress_vectors(vectors: DataFrame, *, parts: int = 4, entries: int = 256, rounds: int = 4, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> Compressed:
    """Learn codebooks for the ``parts`` of all vectors and give every vector its code.

    ``codes`` has ``vec_id``, ``length`` (of the vector), ``label`` (as text),
    ``code`` (one entry number per part) and ``error`` (squared distance to the
    entries, summed over the parts).  Components count as ``floor(1024 * x)``.  A
    codebook starts from the vectors with the smallest ids; an entry that no
    part is nearest to stays as it is; ties go to the smaller number.

    Vectors that are null or hold null or non-finite components are left out.
    Vectors of each length have codebooks of their own.  If the length isn't
    a multiple of ``parts``, parts differ by one component.  Repeated rows are
    vectors of their own; rows without an id come last among the starting ones.
    An empty table has no codebooks.
    """
    spark = vectors.sparkSession
    named = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    usable = named.where("vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    codes = spark.createDataFrame([], "vec_id long, length int, label string, code array<int>, error long")
    codebooks = {}
    for width in sorted(row[0] for row in usable.select(F.size("vector")).distinct().collect()):
        source = usable.where(F.size("vector") == width)
        start = source.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
        numbers = np.floor(np.clip(np.array([row["vector"] for row in start]).reshape(len(start), width), -LARGEST, LARGEST) * STEPS).astype(np.int64)
        books = [numbers[:, a:b] for a, b in _bounds(width, parts)]
        blocks = source.mapInArrow(_plant(width, parts), "vec_id array<long>, label array<string>, numbers binary, order array<binary>, nodes array<binary>").checkpoint()
        for _ in range(rounds):
            sums = blocks.mapInArrow(_sum_up(books, width), "place long, total long").groupBy("place").agg(F.sum("total")).collect()
            flat = np.zeros(sum(book.size + len(book) for book in books), np.int64)
            for place, total in sums:
                flat[place] = total
            for i, book in enumerate(books):
                mine, flat = np.split(flat, [book.size + len(book)])
                total, count = np.split(mine.reshape(len(book), -1), [book.shape[1]], axis=1)
                books[i] = np.where(count > 0, total // np.maximum(count, 1), book)
        codebooks[width] = books
        coded = blocks.mapInArrow(_encode(books, width), "vec_id long, label string, code array<int>, error long")
        codes = codes.unionByName(coded.withColumn("length", F.lit(width)))
    return Compressed(codes, codebooks)
