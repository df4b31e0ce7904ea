"""Remove passages that occur more than once in a corpus, byte for byte.

A string of ``length`` bytes is repeated if it also starts anywhere else.  Every
such window is represented by the smallest 40-byte hash inside it, its anchor.
Equal windows have equal anchors, so only windows with a common anchor need
comparing, and neighbouring windows with one anchor travel as one run.

Runs that are equal as a whole are settled by a grouped count.  The others lie
at the edges of repeated passages.  Their texts are sorted as suffixes from the
anchor on, and as reversed prefixes before it: a mergesort whose comparisons
find the common extension of two texts by binary search over prefix hashes.
Neighbours in the two orders give the longest common extensions, and with them
the repeated windows; the matching bytes are compared before a match counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_arrays import joined_bytes, mixed, prefix_hashes, slices, span_hashes, text_bytes
from cohortlens.session import scratch_path

ANCHOR = 40
# Windows of a text that are anchored at once; the lower bits of a packed value hold the position.
_PIECE, _POSITION_BITS = 1 << 22, np.uint64(23)
# Runs that one task sorts together.
SORTED_RUNS = 20_000


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    return np.minimum(values[: len(values) - width + covered], values[width - covered :]) if covered < width else values


def anchored_runs(prefixes: np.ndarray, start: int, end: int, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor in one text: anchor hash, content hash, first and last window, anchor."""
    while end - start >= length:
        stop = min(end, start + _PIECE + length - 1)
        at = np.arange(start, stop - ANCHOR + 1)
        grams = span_hashes(prefixes, at, at + ANCHOR)
        packed = (grams >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(at), dtype=np.uint64)
        least = _sliding_min(packed, length - ANCHOR + 1)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        last = np.append(first[1:], len(least)) - 1
        if stop < end:  # the last run may go on in the next piece
            first, last, resume = first[:-1], last[:-1], start + first[-1]
        else:
            resume = end
        anchor = (least[first] & np.uint64((1 << 23) - 1)).astype(np.int64)
        content = span_hashes(prefixes, start + first, start + last + length)
        yield grams[anchor], mixed(content + (anchor - first).astype(np.uint64)), start + first, start + last, start + anchor
        start = resume


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = text_bytes(batch["text"])
            prefixes, rows = prefix_hashes(data), batch["row"].to_numpy()
            found = [
                (np.full(len(x[0]), row), x[0].view(np.int64), x[1].view(np.int64), *((y - a).astype(np.int32) for y in x[2:]))
                for row, a, b in zip(rows, bounds[:-1], bounds[1:], strict=True)
                for x in anchored_runs(prefixes, a, b, length)
            ]
            if found:
                yield pa.record_batch([np.concatenate(x) for x in zip(*found, strict=True)], ["row", "key", "content", "first", "last", "anchor"])

    return run


def common_extension(prefixes: np.ndarray, p: np.ndarray, q: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
    """How many bytes from ``p`` and ``q`` on (or before them) are equal, at most ``most``: binary search over hashes."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        a, b = (0, middle) if forward else (-middle, 0)
        same = span_hashes(prefixes, p + a, p + b) == span_hashes(prefixes, q + a, q + b)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def merged_order(first: np.ndarray, size: np.ndarray, before: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Mergesort all groups at once; ``first`` and ``size`` give each slot's group, ``before(a, b)`` compares items.

    Each round merges pairs of sorted stretches: an item's new place is its
    rank in its own stretch plus its rank in the other, found by binary search.
    """
    order, slots, width = np.arange(len(first)), np.arange(len(first)), 1
    while width < size.max(initial=0):
        stretch = (slots - first) // width
        other = first + (stretch ^ 1) * width
        moving = np.flatnonzero(other < first + size)
        start = other[moving]
        low, high = start.copy(), np.minimum(start + width, (first + size)[moving])
        is_left = stretch[moving] % 2 == 0
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            mine, theirs = order[moving[open_]], order[middle]
            # Items of the left stretch go first among equals.
            earlier = np.where(is_left[open_], before(theirs, mine), ~before(mine, theirs))
            low[open_], high[open_] = np.where(earlier, middle + 1, low[open_]), np.where(earlier, high[open_], middle)
        place = slots.copy()
        place[moving] = (first + stretch // 2 * 2 * width + (slots - first) % width)[moving] + low - start
        merged = np.empty_like(order)
        merged[place] = order
        order, width = merged, width * 2
    return order


def repeated_offsets(data: np.ndarray, anchor: np.ndarray, left: np.ndarray, right: np.ndarray, group: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows that two texts of one group share, as (item, most and fewest bytes before the anchor).

    Item ``i`` has ``left[i]`` bytes before position ``anchor[i]`` of ``data``
    and ``right[i]`` from it on; items are arranged by ``group``.  The texts that
    share at least ``t`` bytes after the anchor are neighbours in suffix order.
    Among them, neighbours in the order of the reversed left texts share most.
    """
    prefixes, padded = prefix_hashes(data), np.append(data, 0)
    heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(heads, len(group)))
    first, size = np.repeat(heads, sizes), np.repeat(sizes, sizes)

    def before(forward: bool):
        room = right if forward else left

        def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            same = common_extension(prefixes, anchor[a], anchor[b], np.minimum(room[a], room[b]), forward)
            step = same if forward else -1 - same
            return np.where((same < room[a]) & (same < room[b]), padded[anchor[a] + step] < padded[anchor[b] + step], room[a] < room[b])

        return compare

    items = merged_order(first, size, before(True))
    left_rank = np.empty_like(items)
    left_rank[merged_order(first, size, before(False))] = np.arange(len(items))
    node = first[items]
    shared = np.append(common_extension(prefixes, anchor[items[:-1]], anchor[items[1:]], np.minimum(right[items[:-1]], right[items[1:]]), True), 0)
    while len(items):
        inside = np.append(node[1:] == node[:-1], False)
        heads = np.flatnonzero(np.append(True, ~inside[:-1]))
        sizes = np.diff(np.append(heads, len(items)))
        least = np.repeat(np.minimum.reduceat(np.where(inside, shared, length), heads), sizes)
        by_left = np.lexsort((left_rank[items], node))
        a, b = items[by_left[:-1]], items[by_left[1:]]
        reach = np.where(node[by_left[:-1]] == node[by_left[1:]], common_extension(prefixes, anchor[a], anchor[b], np.minimum(left[a], left[b]), False), -1)
        to_last, to_next = np.append(-1, reach), np.append(reach, -1)
        best, partner = np.maximum(to_last, to_next), np.where(to_last >= to_next, np.append(a[:1], a), np.append(b, b[-1:]))
        fewest, item = length - least[by_left], items[by_left]
        hit = np.flatnonzero((best >= fewest) & (sizes.repeat(sizes)[by_left] > 1))
        real = [
            data[anchor[i] - m : anchor[i] + length - f].tobytes() == data[anchor[j] - m : anchor[j] + length - f].tobytes()
            for i, j, m, f in zip(item[hit], partner[hit], best[hit], fewest[hit], strict=True)
        ]
        hit = hit[np.array(real, bool)]
        yield item[hit], best[hit], fewest[hit]
        # Go on with the texts that share more than the least of their neighbourhood.
        cut = ~inside | (shared == least)
        node = np.append(0, np.cumsum(cut)[:-1])
        go_on = np.bincount(node)[node] > 1
        items, node, shared = items[go_on], node[go_on], shared[go_on]


def _sorted_edges(length: int):
    schema = pa.schema([("row", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("key").combine_chunks()
        column = lambda name: table[name].to_numpy().astype(np.int64)
        data, bounds = joined_bytes(pa.chunked_array(table["bytes"]).combine_chunks().cast(pa.large_binary()))
        left = column("anchor") - column("first")
        anchor = bounds[:-1] + left
        found = [(i, column("anchor")[i] - most, column("anchor")[i] - fewest) for i, most, fewest in repeated_offsets(data, anchor, left, bounds[1:] - anchor, column("key"), length)]
        item, start, end = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table([column("row")[item], start.astype(np.int32), end.astype(np.int32)], schema=schema)

    return run


def _narrowed(length: int, offsets: int):
    """Cut runs into runs whose windows hold the anchor at one of ``offsets`` neighbouring places.

    All windows of such a part have ``length - offsets + 1`` bytes around the
    anchor in common, and these make its new key.  Equal windows hold the anchor
    at the same place, so they meet again under one key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes"):
            column = lambda name: batch[name].to_numpy().astype(np.int64)
            data, bounds = joined_bytes(batch["bytes"].cast(pa.large_binary()))
            prefixes, anchor = prefix_hashes(data), column("anchor")
            most, fewest = anchor - column("first"), anchor - column("last")
            parts = most // offsets - fewest // offsets + 1
            item = np.repeat(np.arange(len(parts)), parts)
            low = (np.arange(len(item)) - np.repeat(np.cumsum(parts) - parts, parts) + (fewest // offsets)[item]) * offsets
            at, anchor = (bounds[:-1] + most)[item], anchor[item]
            most, fewest = np.minimum(most[item], low + offsets - 1), np.maximum(fewest[item], low)
            key = mixed(span_hashes(prefixes, at - low, at - low - offsets + 1 + length) + low.astype(np.uint64))
            content = mixed(span_hashes(prefixes, at - most, at - fewest + length) + most.astype(np.uint64))
            texts = [data[a:b].tobytes() for a, b in zip(at - most, at - fewest + length, strict=True)]
            places = (x.astype(np.int32) for x in (anchor - most, anchor - fewest, anchor))
            yield pa.record_batch([column("row")[item], key.view(np.int64), content.view(np.int64), *places, pa.array(texts, pa.binary())], ["row", "key", "content", "first", "last", "anchor", "bytes"])

    return run


def _split_crowded(runs: DataFrame, length: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Part different runs that crowd around one anchor until at most ``most`` of them share a key.

    Returns the parts to sort, and the windows of parts that are equal as a whole.
    Each round quarters the places of the anchor within a window.  Where one
    place is left, runs with one key are equal, so the rounds end by themselves.
    """
    to_sort, equal, offsets = [], [], length - ANCHOR + 1
    while offsets > 1:
        offsets = -(-offsets // 4)
        parts = runs.mapInArrow(_narrowed(length, offsets), "row long, key long, content long, first int, last int, anchor int, bytes binary").checkpoint()
        contents = parts.groupBy("key", "content").agg(F.count("*").alias("copies"), F.min(F.struct("row", "first")).alias("one")).checkpoint()
        equal.append(parts.join(contents.where("copies > 1"), ["key", "content"]).select("row", "first", "last"))
        sizes = contents.groupBy("key").agg(F.count("*").alias("contents")).where("contents > 1").checkpoint()
        different = parts.join(contents.select("key", "content", "one.*"), ["key", "content", "row", "first"]).join(sizes, "key")
        to_sort.append(different.where(F.col("contents") <= most).drop("contents"))
        runs = different.where(F.col("contents") > most).drop("contents")
        if sizes.where(F.col("contents") > most).isEmpty():
            break
    return reduce(DataFrame.unionByName, to_sort), reduce(DataFrame.unionByName, equal)


def _cut(length: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = text_bytes(batch["text"])
            spans, kept = [], []
            for windows, a, b in zip(batch["windows"], bounds[:-1], bounds[1:], strict=True):
                if not windows.is_valid:
                    spans.append([])
                    kept.append(data[a:b].tobytes())
                    continue
                flat = windows.values
                first, last = flat.field("first").to_numpy().astype(np.int64), flat.field("last").to_numpy().astype(np.int64)
                order = np.argsort(first, kind="stable")
                first, reach = first[order], np.maximum.accumulate(last[order] + length)
                new = np.append(True, first[1:] > reach[:-1])
                starts, ends = first[new], reach[np.append(new[1:], True)]
                spans.append([{"start": s, "end": e} for s, e in zip(starts.tolist(), ends.tolist(), strict=True)])
                kept.append(b"".join(data[a + s : a + e].tobytes() for s, e in zip([0, *ends], [*starts, b - a], strict=True)))
            yield pa.record_batch([batch["doc_id"], pa.array(np.diff(bounds)), pa.array(spans, schema.field("removed").type), pa.array(kept, pa.binary())], schema=schema)

    return run


def remove_repeated_passages(docs: DataFrame, *, length: int = 200, doc_id: str = "doc_id", text: str = "text", sorted_runs: int = SORTED_RUNS) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts anywhere else.

    Returns for each row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``removed``
    (the maximal removed spans, as byte offsets, end exclusive) and ``kept`` (the
    remaining bytes; a cut may fall inside a character).  Matches never cross
    documents, may overlap, and are judged on the input.  A null text is empty;
    texts shorter than ``length`` stay whole.  Rows that repeat whole count as
    copies of each other.  Extra columns are ignored.

    ``length`` must be at least 80.  One task sorts about ``sorted_runs`` runs
    together.  Where more different runs than that share an anchor, they are
    parted by the bytes around it first, and sorted in the same way.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    # The anchoring pass runs twice: that is cheaper than storing a row for every anchor of the corpus.
    runs = source.select("row", "text").mapInArrow(_runs(length), "row long, key long, content long, first int, last int, anchor int")
    keys = runs.groupBy("key").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high")).where("n > 1")
    # With the keys stored, the join reads two plain exchanges, and Spark can split an anchor that many texts share.
    keys = keys.select("key", (F.col("low") == F.col("high")).alias("equal")).checkpoint()
    path = scratch_path(spark, "repeated-anchors")
    runs.join(keys, "key").write.parquet(path)
    repeated = spark.read.parquet(path)
    whole = repeated.where("equal").select("row", "first", "last")
    edges = (
        repeated.where("not equal")
        .groupBy("key", "content")
        .agg(F.count("*").alias("copies"), F.min(F.struct("row", "first", "last", "anchor")).alias("one"))
        .select("key", "content", "copies", "one.*")
        .checkpoint()
    )
    copied = edges.where("copies > 1").select("key", "content")
    also_whole = repeated.where("not equal").join(copied, ["key", "content"]).select("row", "first", "last")

    bytes_ = F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("last") - F.col("first") + length)

    def with_bytes(some: DataFrame) -> DataFrame:
        # Keeping doc_id makes all joins with the texts read one exchange, so Spark moves the texts once.
        texts = some.join(source, "row").select("doc_id", "row", "key", "first", "last", "anchor", bytes_.alias("bytes"))
        return texts.dropDuplicates(["row", "first"]).drop("doc_id")

    found, n_sorted = [whole, also_whole], edges.count()
    crowded = edges.groupBy("key").count().where(F.col("count") > sorted_runs).select("key").checkpoint()
    if crowded.isEmpty():
        to_sort = with_bytes(edges)
    else:
        parts, equal = _split_crowded(with_bytes(edges.join(crowded, "key", "left_semi")), length, sorted_runs)
        to_sort = with_bytes(edges.join(crowded, "key", "left_anti")).unionByName(parts.drop("content"))
        n_sorted += parts.count()
        found.append(equal)
    shards = n_sorted // sorted_runs + 1
    found.append(
        to_sort.drop("last")
        .groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"))
        .applyInArrow(_sorted_edges(length), "row long, first int, last int")
    )
    windows = reduce(DataFrame.unionByName, found).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("windows"))
    return source.join(windows, "row", "left").select("doc_id", "text", "windows").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
