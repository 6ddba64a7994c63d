"""Array views of text columns: words, lines and their hashes, without a Python object per word.

Spark hands tasks Arrow batches whose text lies in one UTF-8 buffer.  The
functions here find words and hash them with numpy over that buffer, a few
megabytes at a time, so a task's memory does not depend on how long the
texts of a batch are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are taken in slices of about this many bytes (one text at least).
SLICE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def byte_values(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """A random 64-bit value per byte; 0 marks a separator.  A-Z may share the values of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    if fold_case:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
# Words between white space, as written but for the case of A-Z.
SPACED_WORDS = byte_values(WHITESPACE)
# Runs of letters and digits; bytes beyond ASCII count as letters.
PLAIN_WORDS = byte_values(PUNCTUATION)


def _power(kind: str, n: int) -> np.ndarray:
    known = _powers.get(kind)
    if known is None or len(known) < n:
        base = _BASE if kind == "base" else _BASE_INVERSE
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 8 * SLICE_BYTES:
            _powers[kind] = known
    return known[:n]


@dataclass
class Texts:
    """Texts in one buffer: text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of several texts, in order; text i has words first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def text(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def as_texts(column: pa.Array) -> Texts:
    """The buffer behind an Arrow text column; NULL counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows whose texts hold about `limit` bytes together."""
    for batch in batches:
        texts = as_texts(batch.column(column))
        low = 0
        while low < len(texts):
            reach = np.searchsorted(texts.offsets, texts.offsets[low] + limit, side="right") - 1
            high = int(min(len(texts), max(low + 1, reach)))
            begin, end = texts.offsets[low], texts.offsets[high]
            yield (batch.slice(low, high - low),
                   Texts(texts.data[begin:end], texts.offsets[low:high + 1] - begin))
            low = high


def fold_accents(texts: Texts) -> Texts:
    """The texts with the capital letters À to Þ in small form."""
    data = texts.data.copy()
    after = np.zeros(len(data), bool)
    after[1:] = data[:-1] == 0xC3
    data[after & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)] += 0x20
    return Texts(data, texts.offsets)


def cut(texts: Texts, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes flagged `inside`, never across texts: start, end, first run per text."""
    n = len(texts.data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    edge = np.zeros(n + 1, bool)
    edge[texts.offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, texts.offsets)


def span_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for many spans at once, from one running sum (empty spans: 0)."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power("base", n), out=total[1:])
    return mix((total[end] - total[start]) * _power("inverse", n + 1)[start])


def split_words(texts: Texts, values: np.ndarray = SPACED_WORDS) -> Words:
    """All words of the texts with a 64-bit hash each."""
    weights = values[texts.data]
    start, end, first = cut(texts, weights != 0)
    return Words(start, end, span_hash(weights, start, end), first)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `size` successive words of a text, and the first shingle of each text.

    A text with fewer words has its whole sequence as its one shingle; a
    text without words has none.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    start = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], runs)
    end = np.minimum(start + size, np.repeat(words.first[1:], runs))
    return span_hash(words.hash, start, end), first


def over_texts(function: Callable[[pa.RecordBatch, Texts], pa.RecordBatch | None], column: str = "text"):
    """Turn a function of a slice of rows and its texts into one for `DataFrame.mapInArrow`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, column):
            made = function(batch, texts)
            if made is not None and made.num_rows:
                yield made

    return run
