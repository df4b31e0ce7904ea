"""Approximate nearest neighbours over a graph that NN-descent improves.

Equal vectors are one node.  The graph starts from blocks of nodes that lie
close on random projections, and from a few nodes that all others know, so
nobody begins alone.  Each round of NN-descent compares every node's
neighbours, in both directions, with one another and keeps the closest; pairs of
which neither is new there are left out.  Rounds go on until few neighbours
change.  A query then searches greedily: it looks at the neighbours of the
closest nodes found so far that it has not looked at yet, until none of them
is left.  It fetches each node once.

Routing uses vectors rounded to one byte a component; results are scored anew
on the original vectors, in double precision.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Neighbours kept per node and direction, rows of a starting block, starting projections.
NEIGHBOURS, BLOCK, PROJECTIONS = 30, 2048, 2
# Closer pairs that one node's neighbours report for each of them; the others meet again at other nodes.
REPORTED = 4
# The graph is done when a round changes no more than this part of all neighbours.
SETTLED = 0.02
# Nodes a search keeps in view, and how many of them it follows at once.
VIEW, FOLLOWED = 200, 200
# Digits of routing scores: a pair always scores the same, in whatever order its products are added up.
DIGITS = 5


def _rounded(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors as signed bytes; the cosine is the products' sum over the codes' lengths."""
    return np.round(vectors / np.abs(vectors).max(1, keepdims=True) * 127).astype(np.int8)


def _units(codes: np.ndarray) -> np.ndarray:
    units = codes.astype(np.float32)
    return units / np.sqrt(np.einsum("...i,...i->...", units, units))[..., None]


def _read(codes: pa.Array | list[bytes], n: int) -> np.ndarray:
    """Stored codes as unit vectors, one per row."""
    return _units(np.frombuffer(b"".join(codes if isinstance(codes, list) else codes.to_pylist()), np.int8).reshape(n, -1))


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's code, its place along the projections, and a digest that only equal vectors share."""
    for batch in batches:
        vectors = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1) + 0.0  # no negative zeros
        if not len(vectors):
            continue
        lines = np.random.default_rng(3).standard_normal((vectors.shape[1], PROJECTIONS))
        largest = np.abs(vectors).max(1, keepdims=True)
        along = (vectors / largest / np.linalg.norm(vectors / largest, axis=1, keepdims=True)) @ lines
        same = pa.array([hashlib.sha256(x.tobytes()).digest()[:16] for x in vectors], pa.binary())
        yield pa.record_batch([batch["id"], same, pa.array([x.tobytes() for x in _rounded(vectors)], pa.binary()), *(pa.array(x) for x in along.T)], ["id", "same", "code", *(f"along{i}" for i in range(PROJECTIONS))])


def _block_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            ids, n = part["id"].to_numpy(), part.num_rows
            if n < 2:
                continue
            units = _read(part["code"], n)
            score = (units @ units.T).round(DIGITS)
            np.fill_diagonal(score, -2)
            k = min(NEIGHBOURS, n - 1)
            best = np.argpartition(-score, k - 1, axis=1)[:, :k]
            yield pa.record_batch([np.repeat(ids, k), ids[best].ravel(), np.take_along_axis(score, best, 1).ravel().astype(np.float32)], ["id", "near", "score"])


def _known_to_all(ids: np.ndarray, codes: list[bytes]):
    """Every node with the few given ones as neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _read(codes, len(codes))
        for batch in batches:
            score = (_read(batch["code"], batch.num_rows) @ known.T).round(DIGITS).astype(np.float32).ravel()
            mine, near = np.repeat(batch["id"].to_numpy(), len(ids)), np.tile(ids, batch.num_rows)
            yield pa.record_batch([mine[mine != near], near[mine != near], score[mine != near]], ["id", "near", "score"])

    return run


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score each row's two codes; keep the rows that beat their ``floor``."""
    for batch in batches:
        if batch.num_rows:
            score = np.einsum("ij,ij->i", _read(batch["code"], batch.num_rows), _read(batch["near_code"], batch.num_rows)).round(DIGITS)
            good = pa.array(score > batch["floor"].to_numpy())
            yield pa.record_batch([batch["id"], batch["near"], pa.array(score)], ["id", "near", "score"]).filter(good)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score the pairs in each row's list of which one is ``fresh``; report the best that beat the first one's ``floor``."""
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            lists = whole.slice(at, 500)["n"]
            ends, entries = np.append(0, np.cumsum(lists.value_lengths().to_numpy())), lists.flatten()
            ids, codes, fresh, floor = (entries.field(x) for x in ("near", "code", "fresh", "floor"))
            ids, fresh, floor = ids.to_numpy(), fresh.to_numpy(zero_copy_only=False), floor.to_numpy()
            units = _read(codes, len(ids))
            found = []
            for a, b in itertools.pairwise(ends):
                score = (units[a:b] @ units[a:b].T).round(DIGITS)
                good = (score > floor[a:b, None]) & (fresh[a:b, None] | fresh[a:b])
                good &= ids[a:b, None] != ids[a:b]
                score = np.where(good, score, -3)
                k = min(REPORTED, b - a)
                best = np.argpartition(-score, k - 1, axis=1)[:, :k]
                one, place = np.nonzero(np.take_along_axis(good, best, 1))
                other = best[one, place]
                found.append((ids[a + one], ids[a + other], score[one, other].astype(np.float32)))
            yield pa.record_batch([np.concatenate(x) for x in zip(*found, strict=True)], ["id", "near", "score"])


def _closest(scored: DataFrame, most: int, *flags: Column) -> DataFrame:
    """Per id the closest ``most`` entries as an array of (score, near, flags...), closest first, each node once."""
    # Dealt by id once, the rows serve both groupings.
    once = scored.repartition("id").groupBy("id", "near").agg(F.max("score").alias("score"), *flags)
    entry = F.struct("score", *[x for x in once.columns if x not in ("id", "score")])
    return once.groupBy("id").agg(F.slice(F.sort_array(F.collect_list(entry), asc=False), 1, most).alias("nearest"))


def _both_ways(graph: DataFrame) -> DataFrame:
    """``id``, ``near`` and ``fresh`` of each node's neighbours and of the closest ones whose neighbour it is.

    Mutual neighbours come twice.  A node that very many others know is dealt
    over several rows before its closest ones are chosen.
    """
    out = graph.select("id", F.explode("nearest").alias("n")).select("id", "n.*")
    entry = F.struct("score", F.col("id").alias("near"), "fresh")
    shares = out.groupBy(F.col("near").alias("id"), F.pmod(F.xxhash64("id"), F.lit(64)).alias("share"))
    closest = lambda entries: F.slice(F.sort_array(entries, asc=False), 1, NEIGHBOURS)
    back = shares.agg(closest(F.collect_list(entry)).alias("some")).groupBy("id").agg(closest(F.flatten(F.collect_list("some"))).alias("nearest"))
    return out.select("id", "near", "fresh").union(back.select("id", F.explode("nearest").alias("n")).select("id", "n.near", "n.fresh"))


def _floor(most: int) -> Column:
    """The score that a node must beat to be among the ``most`` nearest."""
    return F.when(F.size("nearest") == most, F.element_at("nearest", -1)["score"]).otherwise(F.lit(-2.0)).cast("float").alias("floor")


def neighbour_graph(codes: DataFrame, known: int = 6) -> DataFrame:
    """``id`` and its ``nearest`` others, as an array of (score, near, fresh), by NN-descent over ``codes``.

    ``fresh`` marks the neighbours that the last round found.  A change brings
    a node closer neighbours than before, so the rounds come to an end.
    ``known`` nodes begin as neighbours of all others, so each has at least as many but one, or all there are.
    """
    met = codes.orderBy(F.xxhash64("id"), "id").select("id", "code").limit(known).collect()
    start = codes.select("id", "code").mapInArrow(_known_to_all(np.array([r["id"] for r in met], np.int64), [bytes(r["code"]) for r in met]), "id long, near long, score float")
    for i in range(PROJECTIONS):
        start = start.union(codes.repartitionByRange(F.col(f"along{i}"), "id").sortWithinPartitions(f"along{i}").select("id", "code").mapInArrow(_block_neighbours, "id long, near long, score float"))
    fresh = F.min("fresh").alias("fresh")
    graph = _closest(start.withColumn("fresh", F.lit(True)), NEIGHBOURS, fresh).checkpoint()
    while True:
        changed, held = graph.agg(F.sum(F.size(F.filter("nearest", lambda x: x["fresh"]))), F.sum(F.size("nearest"))).first()
        if (changed or 0) <= SETTLED * (held or 0):
            return graph
        about = graph.select("id", _floor(NEIGHBOURS)).join(codes.select("id", "code"), "id").withColumnRenamed("id", "near")
        met = _both_ways(graph).union(graph.select("id", "id", F.lit(False))).join(about, "near")
        lists = met.groupBy("id").agg(F.collect_list(F.struct("near", "code", "fresh", "floor")).alias("n")).where("exists(n, x -> x.fresh)")
        found = lists.select("n").mapInArrow(_compare, "id long, near long, score float").withColumn("fresh", F.lit(True))
        held = graph.select("id", F.explode("nearest").alias("n")).select("id", "n.near", "n.score", F.lit(False).alias("fresh"))
        graph = _closest(held.union(found), NEIGHBOURS, fresh).checkpoint()


def _search(graph: DataFrame, codes: DataFrame, asking: DataFrame) -> DataFrame:
    """``id`` of each node of ``asking`` and the closest nodes in its ``view``, found greedily over the graph."""
    ways = _both_ways(graph).groupBy(F.col("id").alias("followed")).agg(F.collect_set("near").alias("beyond")).checkpoint()
    own = asking.join(codes.select("id", "code"), "id")
    near_codes = codes.select(F.col("id").alias("near"), F.col("code").alias("near_code"))
    entry = lambda x, followed: F.struct(x["score"], x["near"], followed.alias("followed"))
    view = graph.join(asking, "id").select("id", F.transform("nearest", lambda x: entry(x, F.lit(False))).alias("nearest"), F.array("id").alias("seen"))
    while True:
        ahead = F.slice(F.filter("nearest", lambda x: ~x["followed"]), 1, FOLLOWED)["near"]
        reached = view.select("id", F.explode(ahead).alias("followed")).join(ways, "followed").groupBy("id").agg(F.flatten(F.collect_list("beyond")).alias("reached"))
        known = F.array_union("seen", F.col("nearest.near"))
        new = F.array_except(F.coalesce("reached", F.array().cast("array<long>")), known)
        marked = F.transform("nearest", lambda x: entry(x, x["followed"] | F.array_contains("ahead", x["near"])))
        view = (
            view.join(reached, "id", "left").select("id", "nearest", ahead.alias("ahead"), known.alias("known"), new.alias("new"), _floor(VIEW))
            .select("id", marked.alias("nearest"), F.concat("known", "new").alias("seen"), "new", "floor", (F.size("ahead") > 0).alias("moved")).checkpoint()
        )
        if view.where("moved").isEmpty():
            return view.select("id", F.col("nearest.near").alias("view"))
        asked = view.select("id", "floor", F.explode("new").alias("near")).join(near_codes, "near").join(own, "id").select("id", "near", "code", "near_code", "floor")
        found = asked.mapInArrow(_score, "id long, near long, score float").groupBy("id").agg(F.collect_list(F.struct("score", "near", F.lit(False).alias("followed"))).alias("found"))
        both = F.concat("nearest", F.coalesce("found", F.array().cast("array<struct<score: float, near: long, followed: boolean>>")))
        view = view.join(found, "id", "left").select("id", F.slice(F.sort_array(both, asc=False), 1, VIEW).alias("nearest"), "seen")


def nearest_neighbours(vectors: DataFrame, queries: Column, *, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors by cosine of each row that ``queries`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the cosine of
    the original vectors in double precision), ties to the smaller id.  Vectors
    that are null, empty, zero or hold null or non-finite components take no part.
    Vectors are compared with those of the same length; each length is
    searched by itself.  The search is approximate, but every query gets ``k``
    neighbours, or all there are, and equal vectors are listed completely by id.
    Repeated ids count once.
    """
    finite = "id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)"
    named = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks"))
    usable = named.where(finite).dropDuplicates(["id"])
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for length, in usable.where("asks").select(F.size("vector")).distinct().collect():
        found = found.union(_nearest_of_length(usable.where(F.size("vector") == length), k))
    return found


def _nearest_of_length(source: DataFrame, k: int) -> DataFrame:
    coded = source.select("id", "vector").mapInArrow(_code, "id long, same binary, code binary, " + ", ".join(f"along{i} double" for i in range(PROJECTIONS))).checkpoint()
    alike = [F.first(x).alias(x) for x in coded.columns[2:]]
    nodes = coded.groupBy("same").agg(F.min("id").alias("id"), *alike).checkpoint()
    place = F.row_number().over(Window.partitionBy("same").orderBy("id"))
    copies = coded.select("same", "id", place.alias("place")).where(F.col("place") <= k + 1).groupBy("same").agg(F.array_sort(F.collect_list("id")).alias("copies"))
    members = nodes.select("same", F.col("id").alias("node")).join(copies, "same").select("node", "copies")
    asked = source.where("asks").select("id").join(coded.select("id", "same"), "id").join(nodes.select("same", F.col("id").alias("node")), "same").select("id", "node").checkpoint()

    asking = asked.select(F.col("node").alias("id")).distinct()
    view = _search(neighbour_graph(nodes, k + 1), nodes, asking)
    pairs = view.select(F.col("id").alias("query"), F.explode("view").alias("node")).union(asking.select("id", "id"))
    mine = source.select(F.col("id").alias("query"), F.col("vector").alias("q"))
    theirs = source.select(F.col("id").alias("node"), F.col("vector").alias("v"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    scored = pairs.join(mine, "query").join(theirs, "node").select("query", "node", (-dot("q", "v") / (F.sqrt(dot("q", "q")) * F.sqrt(dot("v", "v")))).alias("far"))
    nearest = lambda entries: F.slice(F.array_sort(F.collect_list(entries)), 1, k + 1)
    # The k + 1 nearest vectors are copies of the k + 1 nearest nodes, since a node has its smallest id.
    best = scored.groupBy("query").agg(nearest(F.struct("far", "node")).alias("n")).select("query", F.explode("n").alias("n")).select("query", "n.*")
    listed = best.join(members, "node").select("query", "far", F.explode("copies").alias("vec_id")).groupBy("query").agg(nearest(F.struct("far", "vec_id")).alias("n"))
    others = F.slice(F.filter("n", lambda x: x["vec_id"] != F.col("id")), 1, k)
    ranked = asked.join(listed.withColumnRenamed("query", "node"), "node").select(F.col("id").alias("query_id"), F.posexplode(others).alias("i", "n"))
    return ranked.select("query_id", (F.col("i") + 1).alias("rank"), "n.vec_id", (-F.col("n.far")).alias("score"))
