"""Arrow text columns as flat numpy bytes, and polynomial prefix hashes over them.

The vectorised operators work on slices of half a megabyte, so that a task's
memory does not depend on how many rows Spark puts into a batch.  A text longer
than a slice is a slice of its own: texts are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and each row's start (plus the end); null is empty."""
    return joined_bytes(pc.fill_null(column.cast(pa.large_string()), ""))


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`text_bytes`, for a large binary or string column without nulls."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(bounds) == 0 or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each piece holds about ``most`` bytes of text or one row."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + most, "right")))
            yield batch.slice(start, end - start)
            start = end


def powers(n: int, base: int) -> np.ndarray:
    """``base`` to the powers 0..n-1, modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix; :func:`span_hashes` turns two of them into a span's hash."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data), _BASE), out=sums[1:])
    return sums


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span's bytes, independent of where the span lies."""
    return mixed((prefixes[ends] - prefixes[starts]) * powers(len(prefixes), _INVERSE)[starts])


def _lower_letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


_letters: list[np.ndarray] = []


def text_letters(column: pa.Array, read_as: dict[str, str] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The column's characters end to end as lower-case letters, 0 for others, and each row's start (plus the end).

    ``read_as`` lists characters to take for a letter, such as digits that stand for one.
    """
    if not _letters:
        _letters.append(_lower_letters())
    data, bounds = text_bytes(column)
    starts_char = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    letters = _letters[0][points]
    for char, letter in (read_as or {}).items():
        letters[points == ord(char)] = ord(letter)
    return letters, starts_char[bounds]
