"""Near-duplicate documents by SetSketch registers, banding and exact confirmation.

A document is the set of its distinct word shingles.  Register ``i`` of its
sketch is ``floor(1 - log_b(m_i))``, where ``m_i`` is the smallest of the
exponentially distributed values that hash function ``i`` gives the shingles,
cut to one byte.  The registers of a union are the larger ones of its parts,
and similar sets agree in many registers.

Documents that agree in a whole band of registers are compared by their
registers: a joint likelihood excludes pairs that cannot be similar enough.
The others join groups of candidates, which are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.text_arrays import mixed, slices, text_bytes

# Registers per band and bands. A pair at similarity 0.8 is missed with probability (1 - 0.8^7)^44 = 3e-5.
ROWS, BANDS = 7, 44
REGISTERS = ROWS * BANDS
# The sketch's base and rate: one byte then covers sets of up to a billion shingles.
LOG_BASE, RATE = float(np.log(1.1)), 20.0
# Candidates of one group that are confirmed in one task, per side.
BLOCK = 400
# Documents of one band that are compared by registers in one task, per side; rows that one call takes.
BAND_BLOCK, CALL_ROWS = 4000, 20_000

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_seeds = np.random.default_rng(71)
_FACTORS = _seeds.integers(0, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _seeds.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)


def word_hashes(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash of each word; ``data`` holds the words' bytes end to end.

    Every byte is scrambled together with its place in the word.  In a
    polynomial modulo 2^64, long words of a regular build would cancel out.
    """
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(first, sizes)
    return mixed(np.add.reduceat(mixed((place.astype(np.uint64) << np.uint64(8)) + data + np.uint64(1)), first)) if len(first) else np.empty(0, np.uint64)


def _rolled(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring word hashes."""
    rolled = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        rolled = mixed(rolled * np.uint64(0xD6E8FEB86659FD93) + words[i : i + len(rolled)])
    return rolled


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``n``-word shingles.

    ``A-Z`` is lower-cased and words are parted by ASCII white space.  Fewer than
    ``n`` words make one shingle; a text without words has none.
    """
    data, bounds = text_bytes(column)
    if not len(data):
        return [np.empty(0, np.uint64)] * len(column)
    word = _IS_WORD[data]
    before, after = np.append(False, word[:-1]), np.append(word[1:], False)
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(word & ~before)
    words = word_hashes(_LOWER[data[word]], np.flatnonzero(word & ~after) + 1 - starts)
    rolled, of = _rolled(words, n), np.searchsorted(starts, bounds)
    return [
        np.unique(rolled[a : b - n + 1]) if b - a >= n else _rolled(words[a:b], b - a)[:1] ^ np.uint64(b - a) if b > a else words[:0]
        for a, b in zip(of[:-1], of[1:], strict=True)
    ]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers (one byte each) of a non-empty set of shingle hashes."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), 256):
        hashed = values[i : i + 256, None] * _FACTORS
        hashed += _SHIFTS
        np.minimum(least, hashed.min(0), out=least)
    smallest = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / LOG_BASE), 0, 255).astype(np.uint8)


def _bands(registers: np.ndarray) -> np.ndarray:
    """Each band's registers in one integer, with the band's number in the highest byte."""
    packed = np.zeros((BANDS, 8), np.uint8)
    packed[:, :ROWS] = registers.reshape(BANDS, ROWS)
    packed[:, ROWS] = np.arange(BANDS)
    return packed.view("<i8").ravel()


def _features(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch["text"], n)
            bands = [_bands(sketch(s)) if len(s) else np.empty(0, np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(list(map(len, sets)), pa.int64()),
                    "low": pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    "high": pa.array([int(mixed(s + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands))),
                }
            )

    return run


def may_be_similar(agree: np.ndarray, larger: np.ndarray, u: float, v: np.ndarray, threshold: float) -> np.ndarray:
    """Whether register comparisons leave a similarity of at least ``threshold`` possible.

    ``agree`` and ``larger`` count the registers in which the first set equals
    or exceeds the others; ``u`` and ``v`` are the sets' sizes.  The joint
    likelihood of the counts is evaluated over a grid of similarities.  A pair
    is excluded if the best similarity from ``threshold`` up is e^25 times less
    likely than the best of all.
    """
    base = np.exp(LOG_BASE)
    p = lambda x: -np.log1p(-np.clip(x, 0, 1) * (base - 1) / base) / LOG_BASE
    share = (u / (u + v))[:, None]
    grid = np.append(np.linspace(0, 0.98, 50), threshold)[None, :] * np.minimum(share / (1 - share), (1 - share) / share)
    grid = np.append(grid, np.minimum(threshold, grid[:, 49:50]), 1)
    up, down = p(share - (1 - share) * grid), p(1 - share - share * grid)
    rest = REGISTERS - agree - larger
    tiny = 1e-12
    fit = larger[:, None] * np.log(up + tiny) + rest[:, None] * np.log(down + tiny) + agree[:, None] * np.log(np.maximum(1 - up - down, tiny))
    return np.where(grid >= threshold - 0.02, fit, -np.inf).max(1) >= fit.max(1) - 25


def _edges(pairs: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([x for x, _ in pairs], pa.int64()), "b": pa.array([x for _, x in pairs], pa.int64())})


def _registers(bands: np.ndarray) -> np.ndarray:
    """The registers that :func:`_bands` packed, one row a document."""
    return np.ascontiguousarray(bands).view(np.uint8).reshape(len(bands), BANDS, 8)[:, :, :ROWS].reshape(len(bands), REGISTERS)


def _alike(registers: np.ndarray, size: np.ndarray, i: np.ndarray, j: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those of the pairs ``i``, ``j`` that may be similar enough, and how many registers agree."""
    near = 100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])
    i, j = i[near], j[near]
    agree = (registers[i] == registers[j]).sum(1)
    near = agree * 200 >= REGISTERS * percent
    i, j, agree = i[near], j[near], agree[near]
    if len(i):
        near = may_be_similar(agree, (registers[j] < registers[i]).sum(1), size[i], size[j], percent / 100)
        i, j, agree = i[near], j[near], agree[near]
    return i, j, agree


def _candidates(percent: int):
    """Compare documents that share a band by their registers; return as few pairs as connect the same documents.

    A pair that shares several bands is compared in the first of them only, and
    not at all once both are connected.  All groups of a call are compared at
    once: first each row with the next one, then with the one after that.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.lexsort(tuple(table[x].to_numpy() for x in ("rep", "second", "first", "band"))))).combine_chunks()
        ids, side, size, band, first, second = (table[x].to_numpy() for x in ("rep", "side", "n_shingles", "band", "first", "second"))
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), BANDS)
        registers, number = _registers(bands), band.view(np.uint64) >> np.uint64(8 * ROWS)
        new = np.append(True, (band[1:] != band[:-1]) | (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
        end = np.append(np.flatnonzero(new)[1:], len(ids))[np.cumsum(new) - 1]
        group, step, rows, pairs = np.arange(len(ids)), 1, np.arange(len(ids)), []
        while len(rows := rows[rows + step < end[rows]]):
            i, j = rows, rows + step
            apart = (group[i] != group[j]) & ((first[i] == second[i]) | (side[i] != side[j]))
            i, j = i[apart], j[apart]
            here = (bands[i] == bands[j]).argmax(1) == number[i]
            i, j, _ = _alike(registers, size, i[here], j[here], percent)
            for a, b in zip(i.tolist(), j.tolist(), strict=True):
                x, y = a, b
                while group[x] != x:
                    x = group[x]
                while group[y] != y:
                    y = group[y]
                if x != y:
                    group[max(x, y)] = min(x, y)
                    pairs.append((ids[a], ids[b]))
            while (group[group] != group).any():
                group = group[group]
            step += 1
        return _edges(pairs)

    return run


def _blocked(rows: DataFrame, group: str, blocks: str, carried: list[str]) -> DataFrame:
    """Deal each group's rows into blocks and copy each row to every pair of blocks (``first``, ``second``) it takes part in."""
    placed = rows.withColumn("side", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
    both = placed.select(group, "side", *carried, F.explode(F.sequence(F.lit(0), F.col(blocks) - 1)).alias("other"))
    return both.select(group, "side", *carried, F.least("side", "other").alias("first"), F.greatest("side", "other").alias("second"))


def _linked(n: int, percent: int):
    """Compare the documents of two blocks; return links that join them, as few as connect the same documents."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, sides = table["rep"].to_numpy(), table["side"].to_numpy()
        sets: list[np.ndarray] = []
        for batch in slices(iter(table.to_batches())):
            sets += shingle_sets(batch["text"], n)
        # Where an id stands for several texts, only the one that was sketched counts.
        good = np.array([s.sum(dtype=np.uint64).view(np.int64) for s in sets]) == table["low"].to_numpy()
        size = np.array(list(map(len, sets)))
        registers = _registers(table["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), BANDS))
        same_block = sides.min() == sides.max()
        parent = list(range(len(ids)))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        links = []
        for i in np.flatnonzero(good):
            others = np.flatnonzero(good[i + 1 :]) + i + 1
            others = others[same_block | (sides[others] != sides[i])]
            _, others, agree = _alike(registers, size, np.full(len(others), i), others, percent)
            for j in others[np.argsort(-agree, kind="stable")]:
                if root(i) != root(j):
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * common >= percent * (size[i] + size[j] - common):
                        parent[root(i)] = root(j)
                        links.append((ids[i], ids[j]))
        return _edges(links)

    return run


def near_duplicate_groups(docs: DataFrame, *, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns for each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, itself included) and ``kept`` (whether
    it is that id).  Null texts and texts without words have no shingles and
    link with nothing, so each of them is kept.  Equal rows fall into one group
    and are all kept or all dropped.  Extra columns are ignored; an empty table
    gives an empty result.

    Documents with equal sets are one node from the start, so a group of exact
    copies costs one node however large it is.  Larger groups of near copies are
    compared in blocks; a task never holds more than two blocks.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    features = source.mapInArrow(
        _features(words), "doc_id long, n_shingles long, low long, high long, bands array<long>"
    ).checkpoint()
    same_set = ["n_shingles", "low", "high"]
    classes = features.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("rep"))
    nodes = features.join(classes, same_set).where("doc_id = rep").dropDuplicates(["rep"]).select("rep", "n_shingles", "low", "bands")
    keys = nodes.select("rep", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band", F.ceil(F.col("n") / BAND_BLOCK).cast("int").alias("blocks"))
    meeting = _blocked(keys.join(shared, "band"), "band", "blocks", ["rep"]).checkpoint()
    calls = meeting.count() // CALL_ROWS + 1
    pairs = (
        meeting.join(nodes.drop("low"), "rep")
        .groupBy(F.pmod(F.xxhash64("band", "first", "second"), F.lit(calls)).alias("call"))
        .applyInArrow(_candidates(percent), "a long, b long")
    )
    candidates = connected_components(pairs).select("component", F.col("node").alias("rep")).checkpoint()

    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = _blocked(candidates.join(blocks, "component"), "component", "blocks", ["rep"])
    links = (
        members.join(nodes.drop("n_shingles"), "rep")
        .join(source.withColumnRenamed("doc_id", "rep"), "rep")
        .groupBy("component", "first", "second")
        .applyInArrow(_linked(words, percent), "a long, b long")
    )
    groups = connected_components(links)
    found = classes.join(groups, F.col("rep") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "rep").alias("component_id")
    )
    return (
        features.join(found, same_set, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
