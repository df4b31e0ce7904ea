"""The stages of the corpus pipeline, each on odd, repeated and missing rows made up for the tests."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

import corpus_pipeline

# The last columns have names that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, doc string, row int, clean_text string, secrets string, position double, size int"
PROSE = [" ".join(f"{topic}{i}" for i in range(60)) for topic in ("river", "stone", "cloud")]
ODD = [None, "", " \n\t ", "x", "é ▁ 漢字 🧟", "long " * 30_000, *PROSE]


def _docs(spark, texts, ids=None, source="s"):
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, None, source, None if t is None else len(t), "k", "d", 1, "c", "p", 0.5, 2) for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def _texts(docs):
    return Counter(r["text"] for r in docs.collect())


def test_toxic_documents_go(spark, scratch):
    # Abuse made up for the test.
    toxic = {i for i in range(120) if i % 3 == 0}
    texts = [f"you are a {'vile grobnak' if i in toxic else 'kind neighbour'} and that is number {i}" for i in range(120)]
    docs = _docs(spark, [*texts, *ODD], [*range(120), *range(200, 200 + len(ODD) - 1), None])
    spark.createDataFrame([(i, int(i in toxic)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert left.schema == docs.schema
    assert _texts(left) == Counter([t for i, t in enumerate(texts) if i not in toxic] + ODD)
    assert any(zlib.crc32(str(i).encode()) % 5 == 0 for i in toxic)  # some of them carry labels that the model never saw
    assert corpus_pipeline.drop_toxic(spark, docs.limit(0), scratch).isEmpty()


def test_one_document_of_each_group_stays(spark):
    near = PROSE[0] + " and an end"
    docs = _docs(spark, [*ODD, near, PROSE[1], PROSE[2], PROSE[2]], [*range(len(ODD)), 50, 51, None, None])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert _texts(left) == Counter(ODD) or _texts(left) == Counter([*ODD[:6], near, *PROSE[1:]])
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").isEmpty()


def test_secrets_are_masked(spark):
    # A credential made up for the test.
    held = "password = hunter2hunter2 stays out"
    docs = _docs(spark, [*ODD, held, held], [*range(len(ODD)), 50, None])
    left = corpus_pipeline.redact_secrets(spark, docs, "")
    assert left.columns == docs.columns
    assert _texts(left) == Counter([*ODD, "[secret] stays out", "[secret] stays out"])
    assert all(r["clean_text"] == "c" and r["secrets"] == "p" and r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in left.collect())
    assert corpus_pipeline.redact_secrets(spark, docs.limit(0), "").isEmpty()


@pytest.mark.parametrize("source", ["s", None])
def test_mix_takes_every_text_with_words(spark, source):
    docs = _docs(spark, ODD, [*range(len(ODD) - 1), None], source)
    taken = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert taken.columns == docs.columns
    counts = _texts(taken)
    assert set(counts) == {t for t in ODD if t and t.split()} and set(counts.values()) <= {1, 2}
    assert corpus_pipeline.mix_to_weights(spark, docs.limit(0), "").isEmpty()


def test_every_row_is_cut_into_pieces(spark):
    docs = _docs(spark, [*ODD, "x"], [*range(len(ODD)), None])
    rows = corpus_pipeline.sample_segmentations(spark, docs, "").collect()
    assert len(rows) == len(ODD) + 1 and all(r["lossless"] for r in rows)
    assert corpus_pipeline.sample_segmentations(spark, docs.limit(0), "").isEmpty()
