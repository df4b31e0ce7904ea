"""Quality rules from tokeniser fertility: how a public vocabulary cuts a text tells how natural it is.

Text like that a vocabulary was made for falls into few, varied tokens.  Encoded
data and garbled text fall into short ones or single bytes, and repetitive text
into few different ones.  What is natural differs between scripts, so each
script has its own bands.

Every different word of a slice is tokenised once; a document's tokens are those
of its words.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortlens.llm.text_arrays import slices, text_bytes, text_letters


class Band(NamedTuple):
    """What a text of one script must reach: characters per token, share of byte tokens, token entropy."""

    least_chars: float
    most_bytes: float
    least_entropy: float


# About 60% of the characters per token that plain sentences reach with a vocabulary of 32,000 merged
# pieces; for Latin less, since Vietnamese falls into shorter tokens than other languages.
BANDS = {
    "latin": Band(1.15, 0.1, 0.5),
    "greek": Band(0.5, 0.1, 0.5),
    "cyrillic": Band(1.4, 0.1, 0.5),
    "hebrew": Band(0.5, 0.1, 0.5),
    "arabic": Band(0.6, 0.1, 0.5),
    "cjk": Band(0.5, 0.5, 0.5),
    "hangul": Band(0.4, 0.5, 0.5),
    "other": Band(0.4, 0.6, 0.5),
}
# The first code point of each stretch of a script; the next entry ends it.
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "other", 0x0590: "hebrew", 0x0600: "arabic", 0x0780: "other",
    0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "cjk", 0x3130: "hangul", 0x3190: "cjk", 0xAC00: "hangul", 0xD7B0: "other",
    0xF900: "cjk", 0xFB00: "other", 0x20000: "cjk", 0x32000: "other",
}
# Entropy is compared with that of so many equally frequent tokens, or of as many as the text has.
ENTROPY_TOKENS = 512
SYMBOLS = b"#*$%&|<>"
WINDOW = 5


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's number among the different ones, and how often each of those occurs."""
    _, number, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return number, counts


def _strings(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Consecutive stretches of ``data`` as strings; the last one ends with the data."""
    bounds = np.append(starts, len(data)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(data.tobytes())])


def repeated_window_words(word: np.ndarray, row: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Which words lie in a window of ``size`` words that occurs more than once in their row; rows lie together."""
    if len(word) < size:
        return np.zeros(len(word), bool)
    gram = word
    for i in range(1, size):  # grams are numbered exactly, so different windows never look alike
        gram, _ = _numbered(gram[:-1] * (word.max() + 1) + word[i:])
    inside = row[: len(gram)] == row[size - 1 :]
    gram, counts = _numbered(np.where(inside, row[: len(gram)] * (gram.max() + 1) + gram, -1))
    repeated = inside & (counts[gram] > 1)
    cover = np.zeros(len(word) + 1, np.int64)
    cover[: len(gram)] += repeated
    cover[size : size + len(gram)] -= repeated
    return np.cumsum(cover)[:-1] > 0


def _repeated_lines(data: np.ndarray, bounds: np.ndarray, blank: np.ndarray) -> np.ndarray:
    """Per row the lines with a word that equal an earlier line."""
    n, newline = len(bounds) - 1, data == ord("\n")
    starts = np.sort(np.append(bounds[:-1], np.flatnonzero(newline) + 1))
    ends = np.append(starts[1:], len(data))
    words_before = np.append(0, np.cumsum(~blank))
    lines = _strings(data[~newline], starts - np.append(0, np.cumsum(newline))[starts])
    with_word = np.flatnonzero(words_before[ends] > words_before[starts])
    row = np.searchsorted(bounds, starts[with_word], "right") - 1
    same = lines.take(pa.array(with_word)).dictionary_encode().indices.to_numpy().astype(np.int64)
    different = np.unique(row * (len(lines) + 1) + same) // (len(lines) + 1)
    return np.bincount(row, minlength=n) - np.bincount(different, minlength=n)


def _main_script(column: pa.Array, scripts: list[str]) -> np.ndarray:
    """The number of each row's most frequent script among ``scripts``; Latin where there is no letter."""
    letters, bounds = text_letters(column)
    script = np.array([scripts.index(x) for x in SCRIPT_STARTS.values()])[np.searchsorted(list(SCRIPT_STARTS), letters, "right") - 1]
    row = np.repeat(np.arange(len(column)), np.diff(bounds))
    found = np.bincount((row * len(scripts) + script)[letters > 0], minlength=len(column) * len(scripts))
    return found.reshape(-1, len(scripts)).argmax(1)


def _measure(model_file: str, scripts: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_file=model_file)
        n_tokens = model.get_piece_size()
        is_byte = np.array([model.is_byte(i) for i in range(n_tokens)])
        is_blank, is_symbol = (np.isin(np.arange(256), list(x)) for x in (b" \t\n\v\f\r", SYMBOLS))
        for batch in slices(batches):
            data, bounds = text_bytes(batch["text"])
            n, blank = batch.num_rows, is_blank[data]
            begins = ~blank & np.append(True, blank[:-1])[: len(data)]
            begins[bounds[:-1][bounds[:-1] < len(data)]] |= ~blank[bounds[:-1][bounds[:-1] < len(data)]]
            at = np.flatnonzero(begins)
            row = np.searchsorted(bounds, at, "right") - 1
            words = _strings(data[~blank], (np.append(0, np.cumsum(~blank)))[at]).dictionary_encode()
            word = words.indices.to_numpy().astype(np.int64)

            pieces = model.encode(words.dictionary.to_pylist(), num_threads=1)
            sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
            flat = np.fromiter(chain.from_iterable(pieces), np.int64, sizes.sum())
            firsts = np.cumsum(sizes) - sizes
            times = sizes[word]
            token = flat[np.repeat(firsts[word] - (np.cumsum(times) - times), times) + np.arange(times.sum())]
            token_row = np.repeat(row, times)
            in_row = lambda weights: np.bincount(token_row, weights, minlength=n)
            total = np.bincount(token_row, minlength=n)
            pairs, uses = np.unique(token_row * n_tokens + token, return_counts=True)
            share = uses / total[pairs // n_tokens]
            entropy = np.bincount(pairs // n_tokens, -share * np.log2(share), minlength=n)

            upto = lambda marks: np.diff(np.append(0, np.cumsum(marks))[bounds])
            chars = upto(((data & 0xC0) != 0x80) & ~blank)
            repeated = np.bincount(row, repeated_window_words(word, row), minlength=n)
            some = np.maximum(total, 1)
            found = {
                "n_words": np.bincount(row, minlength=n),
                "word_chars": chars,
                "n_symbols": upto(is_symbol[data]),
                "n_dup_lines": _repeated_lines(data, bounds, blank),
                "n_repeat_words": repeated.astype(np.int64),
                "script": pa.array(scripts).take(pa.array(_main_script(batch["text"], scripts))),
                "chars_per_token": chars / some,
                "byte_share": in_row(is_byte[token].astype(float)) / some,
                "token_entropy": entropy / np.log2(np.clip(total, 2, ENTROPY_TOKENS)),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **found})

    return run


def fertility_measures(docs: DataFrame, model_file: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What a SentencePiece vocabulary and plain counts say about each text.

    Words are runs without ASCII white space.  Returns ``doc_id``; ``n_words``;
    ``word_chars`` (code points in words); ``n_symbols`` (any of ``#*$%&|<>``);
    ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (words in a window of five that the text has more than
    once); ``script`` (of most letters); ``chars_per_token``; ``byte_share`` (of
    tokens that spell single bytes); ``token_entropy`` (1 where up to 512 tokens
    are equally frequent).  A null or blank text has zeros and counts as Latin.
    Rows that repeat give repeated rows; extra columns are ignored.
    """
    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, chars_per_token double, byte_share double, token_entropy double"
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(_measure(model_file, list(BANDS)), schema)


def within_bands(bands: Mapping[str, Band] = BANDS) -> Column:
    """Whether a row of :func:`fertility_measures` lies within its script's band; a script without one passes."""
    passes = F.lit(True)
    for script, band in bands.items():
        natural = (F.col("chars_per_token") >= band.least_chars) & (F.col("byte_share") <= band.most_bytes) & (F.col("token_entropy") >= band.least_entropy)
        passes = F.when(F.col("script") == script, natural).otherwise(passes)
    return passes


def judge_quality(docs: DataFrame, model_file: str, *, least_words: int = 10, most_repeated_percent: int = 20, bands: Mapping[str, Band] = BANDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The measures with ``base_failed`` (too few words, or too many in repeated windows) and ``kept``.

    A document is kept if it passes the base rules and lies within its script's
    band.  See :func:`fertility_measures` for null, blank and repeated rows.
    """
    measured = fertility_measures(docs, model_file, doc_id=doc_id, text=text)
    base_failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    return measured.select("*", base_failed.alias("base_failed"), (~base_failed & within_bands(bands)).alias("kept"))
