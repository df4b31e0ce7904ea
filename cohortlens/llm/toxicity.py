"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words and word stems that labelled toxic texts use far more
often than others.  Its trie is intersected with the Levenshtein automaton of
one edit: each state is a set of (trie node, edits so far), and reading a word
letter by letter ends in a state that names the matching term.  The automaton
is a table, so a batch's words are read together, one letter at a time.

A match counts by how much it tells toxic from other texts, exact and
misspelled forms apart.  A match that its surroundings quote counts little.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_arrays import slices, text_letters

# Characters that often stand for a letter in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "$": "s", "@": "a"}
# Stems of these lengths are learned; shorter terms must match exactly.
STEMS, EDITABLE = (4, 5, 6, 7, 8), 5
# Characters around a match that decide whether it is quoted, and what a quoted match counts.
WINDOW, QUOTED_WEIGHT = 80, 0.15
# Terms that a task counts before it passes them on.
HELD_TERMS = 200_000
_QUOTES = {'"': '"', "“": "”", "«": "»", "„": "“"}
_REPORTS = re.compile(r"\b(said|wrote|called|quote[ds]?|word|term|says|a dit|mot|sagte|wort|dijo|palabra)\b", re.IGNORECASE)


@dataclass(frozen=True)
class Automaton:
    """Terms (stems end in ``*``), a class for each letter, and per state: moves, the matched term or -1, its edits."""

    terms: list[str]
    classes: np.ndarray
    moves: np.ndarray
    term: np.ndarray
    edits: np.ndarray


def lexicon_automaton(terms: list[str]) -> Automaton:
    """Intersect the terms' trie with the automaton of at most one edit after the first letter."""
    children: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    for number, term in enumerate(terms):
        node = 0
        for letter in term.rstrip("*"):
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
            node = children[node][letter]
        ends.setdefault(node, number)
    alphabet = sorted({letter for node in children for letter in node})
    classes = np.zeros(0x110000, np.int16)
    classes[[ord(x) for x in alphabet]] = np.arange(1, len(alphabet) + 1)

    allowed = lambda number, edits: edits == 0 or len(terms[number].rstrip("*")) >= EDITABLE

    def closed(items: set[tuple[int, int]]) -> frozenset:
        """Add skipped letters, and stems that are complete: they stay matched (node -1 - term)."""
        items |= {(child, 1) for node, edits in items if node > 0 and edits == 0 for child in children[node].values()}
        items |= {(-1 - ends[node], edits) for node, edits in items if node in ends and terms[ends[node]].endswith("*") and allowed(ends[node], edits)}
        return frozenset(x for x in items if x[1] == 0 or (x[0], 0) not in items)

    def read(state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            if node < 0:
                after.add((node, edits))
                continue
            if letter in children[node]:
                after.add((children[node][letter], edits))
            if node > 0 and edits == 0:
                after |= {(node, 1), *((child, 1) for child in children[node].values())}
        return closed(after)

    start = frozenset({(0, 0)})
    states, moves, queue = {start: 0, frozenset(): 1}, {}, [start]
    while queue:
        state = queue.pop()
        row = []
        for letter in ("", *alphabet):
            after = read(state, letter)
            if after not in states:
                states[after] = len(states)
                queue.append(after)
            row.append(states[after])
        moves[states[state]] = row
    moves[1] = [1] * (len(alphabet) + 1)
    term, edits = np.full(len(states), -1), np.zeros(len(states), np.int64)
    for state, number in states.items():
        done = [(e, -1 - node if node < 0 else ends[node]) for node, e in state if node < 0 or node in ends and allowed(ends[node], e)]
        if done:
            edits[number], term[number] = min(done)
    return Automaton(terms, classes, np.array([moves[i] for i in range(len(states))], np.int32), term, edits)


def _word_spans(letters: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    word = np.append(letters > 0, False)
    new = np.append(True, ~word[:-1])
    new[bounds] = True
    starts = np.flatnonzero(word & new)
    stops = np.flatnonzero(~word | new)
    return starts, stops[np.searchsorted(stops, starts, "right")]


def matches(column: pa.Array, automaton: Automaton) -> Iterator[tuple[int, int, int, bool]]:
    """Matched words of the texts: row, term number, edits, and whether the word is quoted."""
    letters, bounds = text_letters(column, DISGUISES)
    starts, ends = _word_spans(letters, bounds)
    coded = automaton.classes[letters]
    state, live, k = np.zeros(len(starts), np.int32), np.arange(len(starts)), 0
    while len(live := live[(state[live] != 1) & (starts[live] + k < ends[live])]):
        state[live] = automaton.moves[state[live], coded[starts[live] + k]]
        k += 1
    hits = np.flatnonzero(automaton.term[state] >= 0)
    rows = np.searchsorted(bounds, starts[hits], "right") - 1
    last, text = -1, ""
    for hit, row in zip(hits, rows, strict=True):
        if row != last:
            last, text = row, column[int(row)].as_py()
        a, b = starts[hit] - bounds[row], ends[hit] - bounds[row]
        yield int(row), int(automaton.term[state[hit]]), int(automaton.edits[state[hit]]), is_quoted(text, a, b)


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether quotation marks nearby enclose the span, and a word of reporting stands near, or its line is quoted."""
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    if text.rfind("\n", 0, start) + 1 < len(text) and text[text.rfind("\n", 0, start) + 1] == ">":
        return True
    for opening, closing in _QUOTES.items():
        opened = before.count(opening) % 2 if opening == closing else before.rfind(opening) > before.rfind(closing)
        if opened and closing in after:
            return bool(_REPORTS.search(before) or _REPORTS.search(after))
    return False


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word and stem, how many toxic and other texts have it; counts of one term may come in parts."""
    seen = (Counter(), Counter())

    def counted() -> pa.RecordBatch:
        terms = list(seen[1] | seen[0])
        parts = [pa.array(terms, pa.string()), *(pa.array([seen[x][term] for term in terms], pa.int64()) for x in (1, 0))]
        return pa.record_batch(parts, ["term", "toxic", "other"])

    for batch in slices(batches):
        letters, bounds = text_letters(batch["text"], DISGUISES)
        starts, ends = _word_spans(letters, bounds)
        of = np.searchsorted(starts, bounds)
        joined = letters.astype("<u4").tobytes().decode("utf-32-le")
        for toxic, a, b in zip(batch["toxic"].to_pylist(), of[:-1], of[1:], strict=True):
            words = {joined[i:j] for i, j in zip(starts[a:b], ends[a:b], strict=True) if 4 <= j - i <= 40}
            seen[toxic].update(words | {word[:n] + "*" for word in words for n in STEMS if len(word) > n})
        if len(seen[0]) + len(seen[1]) > HELD_TERMS:
            yield counted()
            seen = (Counter(), Counter())
    yield counted()


def _closed_terms(found: dict[str, int]) -> list[str]:
    """Drop stems that one longer term explains, then terms that a remaining stem covers."""
    longest: dict[str, int] = defaultdict(int)
    for term, count in found.items():
        bare = term.rstrip("*")
        for n in STEMS:
            if len(bare) > n:
                longest[bare[:n] + "*"] = max(longest[bare[:n] + "*"], count)
    kept = {term for term, count in found.items() if longest[term] < 0.9 * count}
    return sorted(term for term in kept if not any(term.rstrip("*")[:n] + "*" in kept for n in STEMS if n < len(term.rstrip("*"))))


def _telling_terms(sample: DataFrame, n_toxic: int, n_other: int, most: int) -> dict[str, int]:
    """Terms that 3% of the toxic texts have, and at least four, and a hundred times smaller a share of the others."""
    found = (
        sample.mapInArrow(_count_terms, "term string, toxic long, other long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= max(4, 3 * n_toxic // 100)) & (F.col("toxic") * (n_other + 1) > 100 * (F.col("other") + 0.5) * (n_toxic + 1)))
    )
    return {row["term"]: row["toxic"] for row in found.orderBy(F.desc("toxic"), "term").limit(50 * most).collect()}


def _missed(sample: DataFrame, automaton: Automaton) -> DataFrame:
    """The sample without the toxic texts that have a match."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keep = batch["toxic"].to_numpy() == 0
            keep[[row for row in range(batch.num_rows) if not keep[row] and not any(matches(batch["text"].slice(row, 1), automaton))]] = True
            yield batch.filter(pa.array(keep))

    return sample.mapInArrow(run, sample.schema)


@dataclass(frozen=True)
class ToxicityModel:
    automaton: Automaton
    weights: np.ndarray  # per term: exact, misspelled
    bias: float


def _drawn(texts: DataFrame, available: int, wanted: int) -> DataFrame:
    """The ``wanted`` texts with the smallest ``order``, a hash.

    A bound on the hash leaves a few more than wanted, so the sort's one task reads few texts, however many there are.
    """
    enough = wanted + 10 * wanted**0.5 + 100
    if available > enough:
        texts = texts.where(F.col("order") < int(enough / available * 2**64) - 2**63)
    return texts.orderBy("order").limit(wanted)


def fit_toxicity(labelled: DataFrame, *, most_texts: int = 10_000, most_terms: int = 400, seed: int = 5, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn the lexicon and its weights from labelled texts.

    At most ``most_texts`` texts of each label are used, chosen by a seeded
    hash of number and text, and at most ``most_terms`` terms.  Rows without text or
    label are ignored.  Without toxic texts the lexicon is empty.
    """
    known = labelled.select(
        F.xxhash64(F.lit(seed), doc_id, text).alias("order"), F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")
    ).where("text is not null and toxic in (0, 1)")
    available = dict(known.groupBy("toxic").count().collect())
    parts = [_drawn(known.where(F.col("toxic") == x), available.get(x, 0), most_texts) for x in (1, 0)]
    sample = parts[0].unionByName(parts[1]).repartition(F.col("order")).select("text", "toxic").checkpoint()
    sizes = dict(sample.groupBy("toxic").count().collect())
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    odds = lambda a, b: (np.log((a + 0.5) / (n_toxic + 1)) - np.log((b + 0.5) / (n_other + 1)))
    # The second round learns from the toxic texts that the first round's terms miss.
    counts = _telling_terms(sample, n_toxic, n_other, most_terms)
    for last in (False, True):
        terms = sorted(_closed_terms(counts), key=lambda x: (-counts[x], x))[:most_terms]
        automaton = lexicon_automaton(terms)
        if not last:
            missed = _missed(sample, automaton).checkpoint()
            counts |= _telling_terms(missed, missed.where("toxic = 1").count(), n_other, most_terms)

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            labels = batch["toxic"].to_pylist()
            hits = Counter((t, e, labels[row]) for row, t, e in {(row, t, e) for row, t, e, _ in matches(batch["text"], automaton)})
            yield pa.RecordBatch.from_pylist([{"term": t, "edits": e, "toxic": x, "n": n} for (t, e, x), n in hits.items()], pa.schema({"term": pa.int32(), "edits": pa.int32(), "toxic": pa.int32(), "n": pa.int64()}))

    seen = np.zeros((len(terms), 2, 2))
    for term, edits, label, n in sample.mapInArrow(observe, "term int, edits int, toxic int, n long").groupBy("term", "edits", "toxic").agg(F.sum("n")).collect():
        seen[term, edits, label] = n
    weights = np.maximum(odds(seen[:, :, 1], seen[:, :, 0]), 0)
    weights[:, 1] = np.where(seen[:, 1].sum(1) > 0, weights[:, 1], 0.7 * weights[:, 0])  # never seen misspelled: nearly as telling
    return ToxicityModel(automaton, weights, float(np.log((n_toxic + 1) / (n_toxic + n_other + 20)) - 0.5))


def _scores(column: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, list[int]]:
    """Each text's score and number of different terms."""
    best: list[dict[int, float]] = [{} for _ in range(len(column))]
    for row, term, edits, quoted in matches(column, model.automaton):
        weight = model.weights[term, edits] * (QUOTED_WEIGHT if quoted else 1)
        best[row][term] = max(best[row].get(term, 0), weight)
    total = np.array([model.bias + sum(x.values()) for x in best])
    return 1 / (1 + np.exp(-np.clip(total, -30, 30))), list(map(len, best))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``n_terms`` (different terms matched) of every whole text.

    A null or empty text and one without a match get the model's base score.  Repeats of a term count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score, terms = _scores(batch["text"], model)
            yield pa.record_batch([batch["doc_id"], pa.array(score), pa.array(terms, pa.int32())], ["doc_id", "score", "n_terms"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(run, "doc_id long, score double, n_terms int")


def without_toxic(docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs``, whole and unchanged, whose text scores below ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield batch.filter(pa.array(_scores(batch[text], model)[0] < threshold))

    return docs.mapInArrow(run, docs.schema)
