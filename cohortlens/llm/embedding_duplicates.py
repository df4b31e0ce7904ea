"""Near-duplicate embeddings by rotated binary codes with correction factors.

A unit vector is turned by several fixed random rotations and only the signs
are kept.  The stored factor, the inner product of the vector with its own
code, makes ``<code, other> / factor`` an unbiased estimate of the cosine, with
an error bound that follows from the factor.  Pairs whose bound stays below the
threshold are dropped; the others are recomputed from the original vectors.

Pieces of a longer code are keys: vectors that agree in a piece meet in one
group.  A pair that agrees in several pieces counts in the first of them only.
Larger tables have longer pieces, and more of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components

# Signs that estimates use.
CODE_BITS = 1024
# Standard errors that the confidence bound allows.
CONFIDENCE = 6.0
# Vectors of one group that are compared in one task, per side; rows that one call takes.
BLOCK, CALL_ROWS = 1500, 20_000


def key_layout(rows: int) -> tuple[int, int]:
    """Bits per piece and number of pieces for a table of ``rows`` vectors.

    Vectors 60 degrees apart agree in a bit with probability 2/3, so 1.7 bits more
    for each doubling of the table keep the number of such partners.  Beyond 24
    bits the keys would cost more than the comparisons they save.  At a cosine of
    0.93 a bit agrees with probability 0.88; there are enough pieces to miss such
    a pair, by agreeing in none, with a probability of at most 1.4e-4.
    """
    bits = int(np.clip(round(1.7 * np.log2(max(rows, 1))) - 7, 16, 24))
    return bits, int(np.ceil(np.log(1.4e-4) / np.log1p(-(0.88**bits))))


@lru_cache(maxsize=8)
def rotations(dimensions: int, wanted: int) -> np.ndarray:
    """A matrix that maps a unit vector to ``wanted`` turned coordinates, again of length 1."""
    random = np.random.default_rng(dimensions)
    turned = [np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0] for _ in range(-(-wanted // dimensions))]
    columns = np.concatenate(turned, axis=1)[:, :wanted]
    return columns * np.sqrt(dimensions / wanted)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _encode(bits: int, pieces: int):
    """Each vector's code, its correction factor, and the pieces that are its keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 2000) for i in range(0, whole.num_rows, 2000)):
                sizes = batch["vector"].value_lengths().to_numpy()
                for size in np.unique(sizes):
                    part = batch.filter(pa.array(sizes == size))
                    unit = _matrix(part["vector"])
                    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                    turned = unit @ rotations(int(size), CODE_BITS)
                    factor = np.abs(turned).sum(1) / np.sqrt(CODE_BITS)
                    keys = np.packbits((unit @ rotations(int(size), bits * pieces) > 0).reshape(len(unit), pieces, bits), axis=2)
                    packed = [pa.array([x.tobytes() for x in y], pa.binary()) for y in (np.packbits(turned > 0, axis=1), keys)]
                    yield pa.record_batch([part["rep"], packed[0], pa.array(factor), packed[1]], ["rep", "code", "factor", "pieces"])

    return run


def _decode(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """The vectors whose turned coordinates are the codes' signs, at length 1 before they are turned back."""
    back = rotations(dimensions, CODE_BITS).T / np.sqrt(CODE_BITS)
    return np.concatenate([(np.unpackbits(codes[i : i + 2000], axis=1) * 2.0 - 1) @ back for i in range(0, len(codes), 2000)])


def _clear_earlier(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Clear the links between rows that also agree in an earlier piece, where they count."""
    step = 500_000 // (right.size + 1) + 1
    for i in range(0, len(left), step):
        links[i : i + step] &= ~(left[i : i + step, None] == right).any(2)


def _labelled(links: np.ndarray) -> np.ndarray:
    """The first linked row or column of each connected part, for the rows and then the columns of a link matrix."""
    rows, columns = links.shape
    label = np.arange(rows + columns)
    while True:
        of_rows = np.minimum(label[:rows], np.where(links, label[rows:], rows + columns).min(1))
        of_columns = np.minimum(label[rows:], np.where(links, of_rows[:, None], rows + columns).min(0))
        now = np.append(of_rows, of_columns)
        if (now == label).all():
            return label
        label = now


def _compare(threshold: float, n_pieces: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        order = np.lexsort(tuple(table[x].to_numpy() for x in ("side", "second", "first", "bucket")))
        table = table.take(pa.array(order)).combine_chunks()
        ids, copies, factor, piece, side = (table[x].to_numpy() for x in ("rep", "copies", "factor", "piece", "side"))
        groups = np.stack([table[x].to_numpy() for x in ("bucket", "first", "second")])
        codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        vectors = _matrix(table["vector"].combine_chunks())
        norms = np.linalg.norm(vectors, axis=1)
        units, error = vectors / norms[:, None], CONFIDENCE * np.sqrt((1 - factor**2) / CODE_BITS) / factor
        # Turned back once per row, a code's inner products take as many steps as the vectors have components.
        decoded = _decode(codes, vectors.shape[1]) / factor[:, None]
        packed = np.frombuffer(b"".join(table["pieces"].to_pylist()), np.uint8).reshape(len(ids), n_pieces, -1)
        pieces = sum(packed[:, :, i].astype(np.uint32) << np.uint32(8 * i) for i in range(packed.shape[2]))
        heads = np.flatnonzero(np.append(True, (groups[:, 1:] != groups[:, :-1]).any(0)))
        found = []
        for a, b in zip(heads, np.append(heads[1:], len(ids)), strict=True):
            one_block = groups[1, a] == groups[2, a]
            middle = a if one_block else a + int((side[a:b] == groups[1, a]).sum())
            left, right = np.arange(a, b if one_block else middle), np.arange(middle, b)
            if not len(left) or len(right) < 1 + one_block:
                continue
            may = decoded[left] @ units[right].T + error[left, None] >= threshold
            if one_block:
                may = np.triu(may, 1)
            if not may.any():
                continue
            rows, columns = np.flatnonzero(may.any(1)), np.flatnonzero(may.any(0))
            left, right, may = left[rows], right[columns], may[np.ix_(rows, columns)]
            exact = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            links = may & (exact >= threshold)
            _clear_earlier(links, pieces[left, : piece[a]], pieces[right, : piece[a]])
            for mine, others, weight in ((left, links, copies[right]), (right, links.T, copies[left])):
                count = others @ weight
                found.append((ids[mine[count > 0]], ids[mine[count > 0]], count[count > 0]))
            if links.any():
                both, label = np.append(left, right), _labelled(links)
                joined = np.flatnonzero(label != np.arange(len(label)))
                found.append((ids[both[joined]], ids[both[label[joined]]], np.zeros(len(joined), np.int64)))
        if not found:
            return schema.empty_table()
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], schema=schema)

    return run


def near_duplicate_vectors(vectors: DataFrame, *, threshold: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    Returns for each row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable over links, itself included) and
    ``kept`` (whether it is that id).  Rows with a null label, and vectors that
    are null, empty, zero or hold null or non-finite components, link with nothing.
    Only vectors of equal length are compared.

    Equal vectors are one node with a number of copies.  No pair is emitted:
    tasks return counts and just enough links to join what belongs together.
    Groups above ``BLOCK`` rows are compared in pairs of blocks.
    """
    source = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    finite = "label is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)"
    nodes = source.where(finite).groupBy("label", "vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")).checkpoint()
    bits, pieces = key_layout(nodes.count())
    coded = nodes.select("rep", "vector").mapInArrow(_encode(bits, pieces), "rep long, code binary, factor double, pieces binary").join(nodes, "rep").checkpoint()

    width = -(-bits // 8)
    keys = coded.select("rep", "label", F.size("vector").alias("size"), "pieces", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("piece")).select(
        "rep", "piece", F.xxhash64("label", "size", "piece", F.expr(f"substring(pieces, piece * {width} + 1, {width})")).alias("bucket")
    )
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    placed = keys.join(shared, "bucket").withColumn("side", F.pmod(F.xxhash64("rep"), "blocks").cast("int")).checkpoint()
    members = placed.select("rep", "piece", "bucket", "side", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "rep", "piece", "bucket", "side", F.least("side", "other").alias("first"), F.greatest("side", "other").alias("second")
    )
    calls = placed.count() // CALL_ROWS + 1
    found = (
        members.join(coded.select("rep", "copies", "vector", "code", "factor", "pieces"), "rep")
        .groupBy(F.size("vector").alias("size"), F.pmod(F.xxhash64("bucket", "first", "second"), F.lit(calls)).alias("call"))
        .applyInArrow(_compare(threshold, pieces), "a long, b long, links long")
        .checkpoint()
    )
    direct = found.where("a = b").groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("a != b").select("a", "b"))
    result = nodes.join(direct, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left").select(
        F.col("label").alias("l"), F.col("vector").alias("v"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"),
    )
    return (
        source.join(result, (F.col("label") == F.col("l")) & (F.col("vector") == F.col("v")), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
