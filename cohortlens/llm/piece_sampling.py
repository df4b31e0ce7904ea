"""Sampled SentencePiece segmentations that repeat exactly, and their lossless decoding.

All ways to cut a text into vocabulary pieces form a lattice.  A forward pass
adds up the probability of all paths to each position; sampling then walks
back from the end and draws each last piece with its share of that sum.  The
draws are hashes of the row's key and the position, so a segmentation does not
depend on partitions, batches or retries.

No piece goes from another character into a space, so the lattice falls apart
before each run of spaces.  The forward pass is done once per different chunk
of a batch, and all chunks are walked back together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortlens.llm.text_arrays import mixed, slices, text_bytes

SPACE = 0x2581  # how pieces write a space; in a text, the character itself is spelled in bytes
_BYTES = 1 << 24  # added to a code point that is spelled in byte pieces


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: the trie of its pieces as a hash table, their log-probabilities and their bytes."""

    keys: np.ndarray  # trie node << 21 | character, or -1
    targets: np.ndarray
    piece: np.ndarray  # per trie node, or -1
    log_probability: np.ndarray
    byte_piece: np.ndarray
    spelled: list[bytes]

    def step(self, node: np.ndarray, char: np.ndarray) -> np.ndarray:
        """The trie nodes that ``char`` leads to, or -1."""
        key = node.astype(np.int64) << 21 | char
        slot = _slot(key, len(self.keys))
        found = self.keys[slot]
        probe = np.flatnonzero((found != key) & (found >= 0))
        while len(probe):
            slot[probe] = (slot[probe] + 1) % len(self.keys)
            found[probe] = self.keys[slot[probe]]
            probe = probe[(found[probe] != key[probe]) & (found[probe] >= 0)]
        return np.where(found == key, self.targets[slot], -1)


def _slot(key: np.ndarray, size: int) -> np.ndarray:
    return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % size


def read_pieces(model_file: str, temperature: float = 1.0) -> Pieces:
    """Read a SentencePiece model that keeps white space and spells unknown characters in bytes.

    Scores of unigram models are log-probabilities.  Those of merge models are
    whole ranks; their pieces get Zipf's probability, 1 / rank.  A higher
    ``temperature`` evens the probabilities out.
    """
    model = SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    scores = np.array([model.get_score(i) for i in range(n)])
    if (scores == np.round(scores)).all():
        scores = -np.log(np.clip(-scores, 0, n) + 1)
    byte_piece, spelled = np.full(256, -1), [b""] * n
    moves: dict[tuple[int, int], int] = {}
    ends: dict[int, int] = {}
    for i in range(n):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            spelled[i] = bytes([int(text[3:5], 16)])
            byte_piece[spelled[i][0]] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            spelled[i] = text.replace("▁", " ").encode()
            node = 0
            for char in text:
                node = moves.setdefault((node, ord(char)), len(moves) + 1)
            ends[node] = i
            if "▁" in text.lstrip("▁"):
                raise ValueError(f"piece {text!r} has a space after another character")
    if (byte_piece < 0).any():
        raise ValueError("the model has no byte pieces, so it can't spell every text")
    slots = 1 << max(19, (2 * len(moves)).bit_length())
    keys, targets = np.full(slots, -1), np.full(slots, -1)
    for (node, char), target in moves.items():
        key = node << 21 | char
        slot = int(_slot(np.array([key]), len(keys))[0])
        while keys[slot] >= 0:
            slot = (slot + 1) % len(keys)
        keys[slot], targets[slot] = key, target
    piece = np.full(len(moves) + 1, -1)
    piece[list(ends)] = list(ends.values())
    return Pieces(keys, targets, piece, scores / temperature, byte_piece, spelled)


def _arcs(chars: np.ndarray, chunk: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All pieces that fit into the chunks: start, end, piece, log-probability; sorted by end, then start."""
    found = []
    start, node, length = np.arange(len(chars)), np.zeros(len(chars), np.int64), 0
    single = np.zeros(len(chars), bool)
    while len(start):
        node = pieces.step(node, chars[start + length])
        length += 1
        piece = np.where(node >= 0, pieces.piece[node], -1)
        hit = piece >= 0
        found.append((start[hit], start[hit] + length, piece[hit], pieces.log_probability[piece[hit]]))
        if length == 1:
            single[start[hit]] = True
        go_on = (node >= 0) & (start + length < len(chars))
        go_on[go_on] = chunk[start[go_on]] == chunk[start[go_on] + length]
        start, node = start[go_on], node[go_on]
    rare = np.flatnonzero(~single)
    found.append((rare, rare + 1, _BYTES + chars[rare], np.full(len(rare), 2 * pieces.log_probability.min())))
    start, end, piece, log_probability = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort((end << 24) - (end - start))
    return start[order], end[order], piece[order], log_probability[order]


def _forward(first: np.ndarray, start: np.ndarray, end: np.ndarray, log_probability: np.ndarray) -> np.ndarray:
    """The share of each arc among all paths to its end, running up to 1 over the arcs with one end."""
    reached = np.zeros(len(first) + 1)
    total = np.zeros(len(start))
    depth = end - first[start]
    order = np.argsort(depth, kind="stable")
    cuts = np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 2))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        arcs = order[a:b]
        heads = np.flatnonzero(np.append(True, end[arcs[1:]] != end[arcs[:-1]]))
        sizes = np.diff(np.append(heads, len(arcs)))
        path = np.where(start[arcs] == first[start[arcs]], 0, reached[start[arcs]]) + log_probability[arcs]
        most = np.maximum.reduceat(path, heads)
        share = np.exp(path - np.repeat(most, sizes))
        whole = np.add.reduceat(share, heads)
        reached[end[arcs[heads]]] = most + np.log(whole)
        running = np.cumsum(share)
        before = np.repeat(running[heads] - share[heads], sizes)
        total[arcs] = (running - before) / np.repeat(whole, sizes)
        total[arcs[heads + sizes - 1]] = 2  # whatever is drawn, the last arc takes it
    return total


def _uniform(key: np.ndarray, position: np.ndarray) -> np.ndarray:
    return (mixed(key + mixed(position.astype(np.uint64) + np.uint64(1))) >> np.uint64(11)).astype(np.float64) / 2.0**53


def sample_segmentations(column: pa.Array, keys: np.ndarray, pieces: Pieces) -> pa.ListArray:
    """One sampled list of piece ids per text; ``keys`` (64-bit) seed the draws.  Null and empty texts have no piece."""
    data, bounds = text_bytes(column)
    if not len(data):
        return pa.ListArray.from_arrays(pa.array(np.zeros(len(column) + 1, np.int32)), pa.array([], pa.int32()))
    of_byte = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.int64)
    chars = np.where(chars == 0x20, SPACE, np.where(chars == SPACE, 0x1FFFFF, chars))
    # Texts begin with a space that decoding drops again.
    bounds = of_byte[bounds]
    filled = np.flatnonzero(np.diff(bounds))
    chars = np.insert(chars, bounds[filled], SPACE)
    bounds = bounds + np.append(0, np.cumsum(np.diff(bounds) > 0))

    row = np.repeat(np.arange(len(column)), np.diff(bounds))
    cut = (chars == SPACE) & np.append(True, chars[:-1] != SPACE)
    cut[bounds[filled]] = True
    begins = np.flatnonzero(cut)
    ends = np.append(begins[1:], len(chars))
    # Equal chunks share one forward pass.
    sums = np.append(np.uint64(0), np.cumsum(mixed(chars.astype(np.uint64) + np.uint64(7)) * _chunk_places(begins, ends), dtype=np.uint64))
    _, example, same = np.unique(mixed(sums[ends] - sums[begins]) + (ends - begins).astype(np.uint64), return_index=True, return_inverse=True)
    sizes = (ends - begins)[example]
    offsets = np.append(0, np.cumsum(sizes))
    chunk = np.repeat(np.arange(len(example)), sizes)
    start, end, piece, log_probability = _arcs(chars[begins[example][chunk] + np.arange(offsets[-1]) - offsets[chunk]], chunk, pieces)
    share = _forward(offsets[chunk], start, end, log_probability)
    first_arc = np.searchsorted(end, np.arange(offsets[-1] + 1))

    # Walk all chunks back from their ends.
    steps, live, at = [], np.arange(len(begins)), offsets[1:][same]
    base, shift, key = offsets[same], begins - offsets[same] - bounds[row[begins]], keys.view(np.uint64)[row[begins]]
    while len(live):
        arc, draw = first_arc[at], _uniform(key[live], at + shift[live])
        while (later := np.flatnonzero(draw >= share[arc])).size:
            arc[later] += 1
        steps.append((live, piece[arc]))
        at = start[arc]
        more = at > base[live]
        live, at = live[more], at[more]
    counts = np.zeros(len(begins), np.int64)
    for taken, _ in steps:
        counts[taken] += 1
    last = np.cumsum(counts) - 1
    ids = np.empty(counts.sum(), np.int64)
    for i, (taken, chosen) in enumerate(steps):
        ids[last[taken] - i] = chosen
    per_row = np.bincount(np.repeat(row[begins], counts), minlength=len(column))
    rare = np.flatnonzero(ids >= _BYTES)
    if len(rare):
        points = ids[rare] - _BYTES
        spelled = {p: pieces.byte_piece[list(chr(SPACE if p == 0x1FFFFF else p).encode())] for p in np.unique(points).tolist()}
        widths = np.ones(len(ids), np.int64)
        widths[rare] = [len(spelled[p]) for p in points.tolist()]
        of = np.repeat(np.repeat(np.arange(len(column)), per_row), widths)
        starts = np.cumsum(widths) - widths
        ids = np.repeat(ids, widths)
        for i in range(4):
            wide = [(s + i, spelled[p][i]) for s, p in zip(starts[rare].tolist(), points.tolist(), strict=True) if i < len(spelled[p])]
            if wide:
                where, what = zip(*wide, strict=True)
                ids[list(where)] = what
        per_row = np.bincount(of, minlength=len(column))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_row)).astype(np.int32)), pa.array(ids.astype(np.int32)))


def _chunk_places(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A random odd factor for each place within a chunk."""
    place = np.arange(ends[-1]) - np.repeat(begins, ends - begins)
    return mixed(place.astype(np.uint64) + np.uint64(0xABCDEF)) | np.uint64(1)


def decode_segmentations(ids: pa.ListArray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and each row's start (plus the end)."""
    spelled = np.frombuffer(b"".join(pieces.spelled), np.uint8)
    widths = np.array(list(map(len, pieces.spelled)))
    froms = np.cumsum(widths) - widths
    flat, counts = ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
    size = widths[flat]
    ends = np.cumsum(size)
    data = spelled[np.repeat(froms[flat] - ends + size, size) + np.arange(size.sum())]
    bounds = np.append(0, ends)[np.append(0, np.cumsum(counts))]
    drop = bounds[:-1][counts > 0]  # the space that every text began with
    return np.delete(data, drop), bounds - np.append(0, np.cumsum(counts > 0))


def sample_pieces(docs: DataFrame, model_file: str, *, seed: int = 0, temperature: float = 1.0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One sampled segmentation of every whole text: ``doc_id``, ``pieces`` (ids) and ``lossless``.

    ``lossless`` says that decoding the pieces gives back the text, byte for
    byte; it holds for every text.  The draws depend on ``seed``, the id and
    the text, so equal rows are cut alike.  A null or empty text has no pieces.
    The driver reads ``model_file`` and sends its table with the tasks.
    """
    table = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file, temperature))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=1 << 19):
            ids = sample_segmentations(batch["text"], batch["key"].to_numpy(), table.value)
            data, bounds = text_bytes(batch["text"])
            back, found = decode_segmentations(ids, table.value)
            if np.array_equal(data, back) and np.array_equal(bounds, found):
                same = np.ones(batch.num_rows, bool)
            else:
                same = np.array([data[a:b].tobytes() == back[c:d].tobytes() for a, b, c, d in zip(bounds[:-1], bounds[1:], found[:-1], found[1:], strict=True)])
            yield pa.record_batch([batch["doc_id"], ids, pa.array(same)], ["doc_id", "pieces", "lossless"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    keyed = source.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "text"))
    return keyed.mapInArrow(run, "doc_id long, pieces array<int>, lossless boolean")


def decode_pieces(segmented: DataFrame, model_file: str, *, doc_id: str = "doc_id", pieces: str = "pieces") -> DataFrame:
    """The texts of segmentations: ``doc_id`` and ``text``.  No pieces, or null, give the empty text."""
    table = segmented.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = decode_segmentations(batch["pieces"], table.value)
            yield pa.record_batch([batch["doc_id"], pa.array([data[a:b].tobytes().decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.string())], ["doc_id", "text"])

    source = segmented.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(pieces).cast("array<int>"), F.array().cast("array<int>")).alias("pieces"))
    return source.mapInArrow(run, "doc_id long, text string")
