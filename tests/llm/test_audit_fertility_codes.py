"""Filter audits, tokeniser fertility and vector codes against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortlens.llm.filter_audit import audit_filters, failing_ids, repeated_text_ids
from cohortlens.llm.token_fertility import BANDS, judge_quality
from cohortlens.llm.vector_codes import assign_subtrees, compress_vectors, cover_tree

# Extra columns carry names that the operators use themselves.
DOCS = "doc_id long, text string, source string, part string, marks int, filter string, n_words int"
ODD = [None, "", "  \n\t ", "x", "x", "é ▁ 漢字 🧟", "long words " * 30_000, "one two three four five six seven eight nine ten\n" * 2, "a" * 5000, "$ # |\n\n$ # |\n"]
VECTORS = "vec_id long, embedding array<float>, label int, vector string, code int, length int"


def _docs(spark, texts, sources=None):
    return spark.createDataFrame([(i, t, (sources or [None] * len(texts))[i], "p", 1, "f", 2) for i, t in enumerate(texts)], DOCS)


def test_filter_audit_matches_a_walk_through_every_order(spark):
    random = np.random.default_rng(5)
    texts = [*ODD, *("".join(random.choice(list("abc"), random.integers(0, 4))) for _ in range(200))]
    sources = [[None, "", "s1", "s2"][random.integers(4)] for _ in texts]
    docs = _docs(spark, texts, sources)
    failing = failing_ids(docs, {"a": F.col("text").contains("a"), "short": F.length("text") < 2}) | {"copy": repeated_text_ids(docs)}
    bad = list(range(0, len(texts), 3))
    got = audit_filters(docs, failing, {"bad": spark.createDataFrame([(i,) for i in bad * 2], "doc_id long")}).collect()

    clean = [t or "" for t in texts]
    fails = {"a": {i for i, t in enumerate(texts) if t and "a" in t}, "short": {i for i, t in enumerate(texts) if t is not None and len(t) < 2}, "copy": {i for i, t in enumerate(clean) if t in clean[:i]}}
    want, shapley = {}, Counter()
    for part in {s or "" for s in sources}:
        mine = {i for i, s in enumerate(sources) if (s or "") == part}
        for order in itertools.permutations(fails):
            left = set(mine)
            for step, name in enumerate(order, 1):
                removed, alone = left & fails[name], mine & fails[name] - set().union(*(fails[x] for x in fails if x != name))
                redundant = (mine - left) & fails[name]
                left -= removed
                want[part, order, step] = (name, len(left), len(removed), len(redundant), len(alone), len(removed & set(bad)))
                shapley[part, name] += len(removed)
    assert len(got) == len(want)
    for r in got:
        assert tuple(r[3:9]) == want[r["part"], tuple(r["filter_order"]), r["step"]]
        assert r["shapley"] == shapley[r["part"], r["filter"]]


def test_filter_audit_of_rows_without_id_and_of_nothing(spark):
    rows = spark.createDataFrame([(None, "a", "s"), (1, "a", "s"), (1, "a", "s")], "doc_id long, text string, source string")
    failing = failing_ids(rows, {"a": F.col("text") == "a"}) | {"copy": repeated_text_ids(rows)}
    first = audit_filters(rows, failing, {}).where("step = 1 and filter = 'a'").first()
    assert (first["kept"], first["removed"], first["unique_fails"]) == (1, 2, 2)  # the row without an id stays
    none = rows.limit(0)
    assert audit_filters(none, failing_ids(none, {"a": F.lit(True)}), {"bad": none}).isEmpty()


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_fertility_matches_plain_counts(spark, model):
    random = np.random.default_rng(6)
    texts = [*ODD, *(" ".join(random.choice(["a", "b", "c\n", "#d"], random.integers(0, 60))) for _ in range(100)), "a b c d e", "f a b c d e a b c d", "Это обычный текст на русском языке, который написан для проверки правил."]
    encoder = SentencePieceProcessor(model_file=model)
    got = {r["doc_id"]: r for r in judge_quality(_docs(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words, seen, repeated = re.findall(r"[^\x20\x09-\x0D]+", text), Counter(), set()
        windows = Counter(tuple(words[j : j + 5]) for j in range(len(words) - 4))
        for j in range(len(words) - 4):
            if windows[tuple(words[j : j + 5])] > 1:
                repeated |= set(range(j, j + 5))
        seen.update(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        base = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), sum(n - 1 for n in seen.values()), len(repeated))
        assert tuple(got[i][1:6]) == base, i
        tokens = Counter(t for word in words[:1000] for t in encoder.encode(word))
        if 0 < len(words) <= 1000:
            n = tokens.total()
            share = np.array(list(tokens.values())) / n
            assert got[i]["chars_per_token"] == pytest.approx(base[1] / n)
            assert got[i]["byte_share"] == pytest.approx(sum(m for t, m in tokens.items() if encoder.is_byte(t)) / n)
            assert got[i]["token_entropy"] == pytest.approx(-(share * np.log2(share)).sum() / np.log2(min(max(n, 2), 512)))
    assert got[len(texts) - 1]["script"] == "cyrillic" and got[len(texts) - 1]["kept"]
    assert judge_quality(_docs(spark, ["x"]).limit(0), model).isEmpty()


def test_fertility_bands_reject_encoded_text(spark, model):
    prose = "The committee will publish its findings next month, after every member has read the final report."
    random = np.random.default_rng(7)
    # Random characters in place of encoded data.
    noise = " ".join("".join(random.choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"), 30)) for _ in range(20))
    got = {r["doc_id"]: r for r in judge_quality(_docs(spark, [prose, noise]), model, bands=BANDS | {"latin": BANDS["latin"]._replace(least_chars=1.5)}).collect()}
    assert got[0]["kept"] and not got[1]["base_failed"] and not got[1]["kept"]


@pytest.mark.parametrize("clusters", [1, 20, 3000])
def test_cover_tree_assigns_like_a_full_comparison(clusters):
    random = np.random.default_rng(clusters)
    centres = random.integers(-500, 500, (clusters, 6))
    points = centres[random.integers(0, clusters, 3000)] + random.integers(-2, 3, (3000, 6))
    entries = np.append(points[:40], points[:10], axis=0)  # the last ones tie with the first ones
    tree = cover_tree(points)
    start, end, entry = assign_subtrees(tree, points, entries)
    got = np.full(len(points), -1)
    for a, b, nearest in zip(start, end, entry, strict=True):
        assert (got[tree.order[a:b]] == -1).all()
        got[tree.order[a:b]] = nearest
    assert (got == ((points[:, None] - entries) ** 2).sum(2).argmin(1)).all()
    if clusters == 20:  # one entry per cluster: whole subtrees are assigned at once
        assert len(assign_subtrees(tree, points, centres)[0]) < 100


def test_vector_codes_match_plain_lloyd_rounds(spark):
    random = np.random.default_rng(8)
    vectors = random.standard_normal((300, 10)).astype(np.float32)
    vectors[100:200] = vectors[7]
    odd = [None, [None] * 10, [float("nan")] * 10, [float("inf")] * 10, [0.5, -0.5, 3e38], []]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(i, v, None if i % 3 else i % 5, "v", 1, 2) for i, v in rows], VECTORS).repartition(5)
    codes, codebooks = compress_vectors(table, entries=16, rounds=3)

    numbers = np.floor(vectors.astype(float) * 1024).astype(int)
    parts = np.split(numbers, [2, 5, 7], axis=1)
    books = [part[:16].copy() for part in parts]
    nearest = lambda part, book: ((part[:, None] - book) ** 2).sum(2).argmin(1)
    for _ in range(3):
        for part, book in zip(parts, books, strict=True):
            mine = nearest(part, book)
            for entry in set(mine):
                book[entry] = part[mine == entry].sum(0) // (mine == entry).sum()
    code = np.stack([nearest(part, book) for part, book in zip(parts, books, strict=True)], axis=1)
    error = sum(((part - book[c]) ** 2).sum(1) for part, book, c in zip(parts, books, code.T, strict=True))
    got = {r["vec_id"]: r for r in codes.collect()}
    assert all((a == b).all() for a, b in zip(codebooks[10], books, strict=True))
    assert all(got[i]["code"] == code[i].tolist() and got[i]["error"] == error[i] for i in range(300))
    assert set(got) - set(range(300)) == {1004, 1005} and got[1004]["error"] == 0

    none = compress_vectors(table.limit(0))
    assert none.codes.isEmpty() and none.codebooks == {}
