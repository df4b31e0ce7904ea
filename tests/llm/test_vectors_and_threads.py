"""Embedding and conversation operators against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import embedding_duplicates, neighbour_graph
from cohortlens.llm.components import connected_components
from cohortlens.llm.embedding_duplicates import near_duplicate_vectors
from cohortlens.llm.neighbour_graph import nearest_neighbours
from cohortlens.llm.quotation_threads import link_quotations


def _vectors(spark):
    random = np.random.default_rng(2)
    points = random.standard_normal((400, 16))
    points[100:160] = points[7] + 0.1 * random.standard_normal((60, 16))
    points[200:220] = points[9]
    rows = [(i, [float(x) for x in p.astype(np.float32)], i % 3 if i < 100 else 1) for i, p in enumerate(points)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, [None] + [1.0] * 15, 1), (904, [], 1), (905, rows[7][1], None)]
    return rows, odd, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")


@pytest.mark.parametrize("rows", [1, 60_000, 10**9])
def test_embedding_duplicates_match_brute_force(spark, monkeypatch, rows):
    layout = embedding_duplicates.key_layout(rows)  # keys as a table of this size would have them
    monkeypatch.setattr(embedding_duplicates, "key_layout", lambda _: layout)
    rows, odd, table = _vectors(spark)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.93) & (labels[:, None] == labels) & (ids[:, None] != ids)
    group = ids.copy()
    for _ in ids:
        group = np.minimum(group, np.where(links, group, 10**6).min(1))
    got = {r["vec_id"]: r for r in near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows) + len(odd)
    assert [got[i]["n_links"] for i in ids] == links.sum(1).tolist()
    assert [got[i]["component_id"] for i in ids] == group.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _, _ in odd)
    assert near_duplicate_vectors(table.limit(0)).isEmpty()


def test_neighbour_search_recall(spark):
    rows, odd, table = _vectors(spark)
    units = np.array([r[1] for r in rows] + [odd[-1][1]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    ids = np.array([r[0] for r in rows] + [905])
    found = nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    hits = 0
    for query in range(0, 400, 10):
        score = np.where(ids == query, -2, units @ units[query])
        near = [r for r in found if r["query_id"] == query]
        assert [r["rank"] for r in near] == [1, 2, 3, 4, 5]
        assert np.allclose([r["score"] for r in near], [score[ids == r["vec_id"]][0] for r in near], atol=1e-12)
        hits += len({r["vec_id"] for r in near} & set(ids[np.argsort(-score)[:5]]))
    assert hits >= 0.9 * 200
    few = nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2 and nearest_neighbours(table.limit(0), F.lit(True)).isEmpty()


def test_neighbour_graph_settles_from_a_poor_start(spark):
    points = np.random.default_rng(6).standard_normal((1500, 24))
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    # The lines along which the starting blocks are cut say nothing about the vectors here, and blocks hold 40 rows.
    rows = [(i, bytearray(code.tobytes()), float(i), float(i * 619 % 1500)) for i, code in enumerate(neighbour_graph._rounded(points))]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(size, "40")
    try:
        codes = spark.createDataFrame(rows, "id long, code binary, along0 double, along1 double")
        found = {r["id"]: {n["near"] for n in r["nearest"][:10]} for r in neighbour_graph.neighbour_graph(codes).collect()}
    finally:
        spark.conf.unset(size)
    near = np.argsort(-(units @ units.T), axis=1)[:, 1:11]
    assert sum(len(found[i] & set(near[i].tolist())) for i in range(1500)) >= 0.95 * 15000


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (300, 300), (41, 100), (500, 499), (499, 500)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert {got[i] for i in range(41)} == {0} and {got[i] for i in (41, *range(100, 150))} == {41}
    assert got[300] == 300 and got[500] == got[499] == 499


def test_quotations_link_to_their_originals(spark):
    # Chat turns made up for the test.
    turns = [
        (1, 0, "user", "How do I sort a table?\nIt is large."),
        (1, 1, "bot", "> How do I sort\n> a table?\nUse a key."),
        (1, 2, "user", "Someone wrote:\n>> how do i sort a table? it is large.\n> Use a key.\n\nWhich one?"),
        (1, 3, "bot", "> It is large.\nThen in parts."),
        (1, 3, "bot", "> It is large.\nThen in parts."),
        (1, 4, None, "> nobody said this\nHm."),
        (2, 0, "user", "> Use a key.\nOther thread."),
        (2, None, None, None),
        (None, 5, "user", "> Hm."),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("message", F.lit("clash"))
    rows = link_quotations(table).collect()
    got = {(r["conv_id"], r["turn"]): r for r in rows}
    assert len(rows) == len(got) == 8
    assert [got[1, i]["text"] for i in (1, 2, 3)] == ["Use a key.", "Which one?", "Then in parts."]
    assert [got[1, i]["reply_to"] for i in range(5)] == [None, 0, 1, 0, None]
    assert (got[1, 2]["n_quotes"], got[1, 2]["n_linked"], got[1, 3]["depth"]) == (2, 2, 1)
    assert got[2, 0]["n_linked"] == 0 and got[2, None]["text"] == ""
    assert link_quotations(table.limit(0)).isEmpty()


def test_quotations_link_to_the_latest_earlier_message(spark):
    # Chat turns made up for the test; turns far apart lie in different spans.
    said = [0, 2, 5, 990, 1010, 4000]
    asking = [2, 3, 5, 6, 1009, 1010, 1011, 3999, 9000]
    turns = [(1, t, "a", "Thanks.") for t in said] + [(1, t, "b", f"> Thanks.\nAnswer {t}.") for t in asking]
    got = {r["turn"]: r["reply_to"] for r in link_quotations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).where("role = 'b'").collect()}
    assert got == {t: max((s for s in said if s < t), default=None) for t in asking}


def _exact_neighbours(rows, query, k):
    """The nearest others by cosine, ties to smaller ids, for vectors whose equal copies score exactly alike."""
    vectors = {i: np.array(v) for i, v in rows}
    cosine = lambda v: float(v @ vectors[query] / np.sqrt(v @ v) / np.sqrt(vectors[query] @ vectors[query]))
    return [i for _, i in sorted((-round(cosine(v), 12), i) for i, v in vectors.items() if i != query and len(v) == len(vectors[query]))[:k]]


def test_equal_vectors_are_listed_by_id(spark):
    points = np.random.default_rng(9).standard_normal((500, 8))
    points[100:300] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    got = {q: [r["vec_id"] for r in found if r["query_id"] == q] for q in range(0, 500, 50)}
    assert got[150] == [100, 101, 102, 103, 104] and got[100] == [101, 102, 103, 104, 105]
    assert got == {q: _exact_neighbours(rows, q, 5) for q in got}


def test_no_vector_is_lost_over_many_partitions_or_lengths(spark):
    points = np.random.default_rng(10).standard_normal((60, 8))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(100 + i, p[:3].tolist()) for i, p in enumerate(points[:4])] + [(200, [1.0])]
    changed = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0).orderBy("rank").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    got = {q: [r["vec_id"] for r in found if r["query_id"] == q] for q in {r["query_id"] for r in found}}
    assert got == {q: _exact_neighbours(rows, q, 5) for q in [*range(0, 60, 5), 100]}
