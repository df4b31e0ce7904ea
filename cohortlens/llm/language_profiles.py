"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds its
letters' vectors, each rotated by its place, by multiplication.  A text's
vector bundles (sums) the vectors of its n-grams, and a language's prototype
bundles those of its texts.  A text gets the language whose prototype has the
largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_arrays import slices, text_letters

DIMENSIONS, GRAM = 1024, 3
# Text that is profiled at once: its different n-grams are bound once.
SLICE_BYTES = 2 << 20
UNDETERMINED = "und"


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The random vector of each letter, the same in every process."""
    return np.stack([np.random.default_rng([9, int(x)]).integers(0, 2, DIMENSIONS) * 2 - 1 for x in letters]).astype(np.float32)


def _distinct(codes: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values below ``bound`` in order, and each value's place; by a table unless that would be large."""
    if bound > 1 << 24:
        return np.unique(codes, return_inverse=True)
    present = np.flatnonzero(np.bincount(codes, minlength=bound))
    place = np.empty(bound, np.int32)
    place[present] = np.arange(len(present), dtype=np.int32)
    return present, place[codes]


def _gram_counts(column: pa.Array, group: np.ndarray, groups: int, known: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of each distinct n-gram per group of rows, and the n-grams' vectors.

    A run of other characters counts as one word boundary, and so does each end of a text, so that every
    letter is the middle of one n-gram.  N-grams with a boundary in the middle are left out.
    """
    letters, bounds = text_letters(column)
    row = np.repeat(np.arange(len(column)), np.diff(bounds) + 2)
    ends = np.zeros(len(row), bool)
    ends[bounds[:-1] + 2 * np.arange(len(column))] = ends[bounds[1:] + 2 * np.arange(len(column)) + 1] = True
    padded = np.zeros(len(row), letters.dtype)
    padded[~ends] = letters
    keep = (padded > 0) | np.append(True, (padded[:-1] > 0) | (row[1:] != row[:-1]))[: len(row)]
    letters, row = padded[keep], row[keep]
    alphabet, place = _distinct(letters, 0x110000)
    n = max(0, len(letters) - GRAM + 1)
    if not n:
        return np.zeros((groups, 0), np.float32), np.zeros((0, DIMENSIONS), np.float32)
    code = np.zeros(n, np.int64)
    for i in range(GRAM):
        code = code * len(alphabet) + place[i : i + n]
    inside = (row[:n] == row[GRAM - 1 :]) & (letters[1 : n + 1] > 0)
    grams, at = _distinct(code[inside], len(alphabet) ** GRAM)
    counts = np.bincount(group[row[:n][inside]] * len(grams) + at, minlength=groups * len(grams)).reshape(groups, -1)
    for x in alphabet:
        if int(x) not in known:
            known[int(x)] = _letter_vectors(np.array([x]))[0]
    vectors, bound = np.stack([known[int(x)] for x in alphabet]), np.ones((len(grams), DIMENSIONS), np.float32)
    for i in range(GRAM):
        bound *= np.roll(vectors, GRAM - 1 - i, axis=1)[grams // len(alphabet) ** (GRAM - 1 - i) % len(alphabet)]
    return counts.astype(np.float32), bound


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[int, np.ndarray] = {}
    total: dict[str, np.ndarray] = {}
    for batch in slices(batches, most=SLICE_BYTES):
        langs = batch["lang"].dictionary_encode()
        counts, vectors = _gram_counts(batch["text"], langs.indices.to_numpy(), len(langs.dictionary), known)
        for lang, vector in zip(langs.dictionary.to_pylist(), (counts @ vectors).astype(np.float64), strict=True):
            total[lang] = total.get(lang, 0) + vector
    for lang, vector in total.items():
        yield pa.record_batch([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(vector)], ["lang", "dimension", "value"])


def language_prototypes(docs: DataFrame, *, text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per language: ``lang`` and its prototype ``vector``.

    Rows without a text or a language teach nothing.  Each task adds up its own
    rows first, so what is shuffled does not grow with a language's share.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sums = known.mapInArrow(_bundle, "lang string, dimension int, value double").groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
    ordered = F.array_sort(F.collect_list(F.struct("dimension", "value")))
    return sums.groupBy("lang").agg(F.transform(ordered, lambda x: x["value"]).alias("vector")).where("exists(vector, x -> x != 0)")


def identify_languages(docs: DataFrame, prototypes: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of each text: ``doc_id``, ``lang_pred`` and ``score`` (the cosine, at least 0).

    Whole texts are read.  A text that is null or has no letter, and every text
    if there is no prototype, gets ``und`` and 0.  Ties go to the first
    language in code-point order.  Prototypes are a few kilobytes per language.
    """
    rows = sorted(prototypes.collect())
    langs = [row["lang"] for row in rows] or [UNDETERMINED]
    matrix = np.array([row["vector"] for row in rows], np.float32).reshape(-1, DIMENSIONS) if rows else np.zeros((1, DIMENSIONS), np.float32)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in slices(batches, most=SLICE_BYTES):
            counts, vectors = _gram_counts(batch["text"], np.arange(batch.num_rows), batch.num_rows, known)
            bundled = counts @ vectors
            cosines = bundled @ matrix.T / np.maximum(np.linalg.norm(bundled, axis=1, keepdims=True), 1e-30)
            best = cosines.argmax(1)
            lettered = counts.any(1) & bool(rows)
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    pa.array([langs[i] if ok else UNDETERMINED for i, ok in zip(best, lettered, strict=True)]),
                    pa.array(np.where(lettered, np.clip(cosines.max(1), 0, 1), 0).astype(np.float64)),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(predict, "doc_id long, lang_pred string, score double")
