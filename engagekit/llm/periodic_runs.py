"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch whose words recur at a fixed distance, its period, at least
three times over, and which no neighbouring word extends.  Short periods are
found by comparing each word with the ones just after it.  Longer ones are
proposed by string synchronising sets: at every scale (a power of two) a hash
selects places by the words that follow them alone, so the same places are
selected in each repeat.  Neighbouring selected places with equal context lie
one period apart.  Windows inside runs of much shorter period are left out of
the selection, as those runs are already known.  Each proposal is extended to
both sides as far as its words repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.textbatch import Texts, mix, over_texts

# Periods up to this are found by direct comparison.
SHORT_PERIODS = 8
# The least number of repeats for which the scales below propose every period.
LEAST_REPEATS = 3
_FIRST_SCALE = 4
# From this scale on, windows of much shorter period lie within runs already found.
_KNOWN_FROM = 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes."""
    return mix(left * _ODD + right)


class _Repeats:
    """How far words go on repeating at a distance, by bisection on hashes of the words before each place."""

    def __init__(self, words: np.ndarray, begin: np.ndarray, end: np.ndarray):
        self.words, self.begin, self.end = words, begin, end
        self.powers = np.full(len(words) + 1, _ODD)
        self.powers[0] = 1
        np.cumprod(self.powers, out=self.powers)
        # Word i counts with power n - i, so that a stretch further left is the same but for one factor.
        self.total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words + 1) * self.powers[:0:-1], out=self.total[1:])

    def _equal(self, one: np.ndarray, size: np.ndarray, period: np.ndarray) -> np.ndarray:
        other = one + period
        return (self.total[one + size] - self.total[one]) == (
            self.total[other + size] - self.total[other]) * self.powers[period]

    def _reach(self, limit: np.ndarray, equal) -> np.ndarray:
        low, high = np.zeros_like(limit), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = equal(middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def extend(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch around each place that has the given period."""
        right = self._reach(self.end[at] - at - period, lambda size: self._equal(at, size, period))
        left = self._reach(at - self.begin[at], lambda size: self._equal(at - size, size, period))
        return at - left, at + period + right

    def confirmed(self, start: int, end: int, period: int, at: int) -> tuple[int, int]:
        """The same stretch by the words themselves, should two different ones have had equal hashes."""
        differ = np.flatnonzero(self.words[start:end - period] != self.words[start + period:end]) + start
        if len(differ):
            split = int(np.searchsorted(differ, at))
            start = int(differ[split - 1]) + 1 if split else start
            end = int(differ[split]) + period if split < len(differ) else end
        return start, end


def find_runs(words: np.ndarray, first: np.ndarray, least: int = 24,
              repeats: int = LEAST_REPEATS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of several texts, by start and then period.

    `words` numbers the words of all texts in a row; text i has words first[i] to first[i + 1].
    A run has at least `least` words and `repeats` times its period.
    """
    if repeats < LEAST_REPEATS:
        raise ValueError(f"runs must repeat at least {LEAST_REPEATS} times")
    n, counts = len(words), np.diff(first)
    begin, end = np.repeat(first[:-1], counts), np.repeat(first[1:], counts)
    found = np.zeros((0, 3), np.int64)

    def add(start: np.ndarray, stop: np.ndarray, period: np.ndarray) -> None:
        nonlocal found
        long = stop - start >= np.maximum(least, repeats * period)
        found = np.concatenate([found, np.stack([start, stop, period], axis=1)[long]])

    for period in range(1, min(SHORT_PERIODS, n - 1) + 1):
        same = np.zeros(n - period + 2, bool)
        same[1:-1] = (words[:-period] == words[period:]) & (end[:-period] == end[period:])
        edges = np.flatnonzero(same[1:] != same[:-1])
        add(edges[::2], edges[1::2] + period, np.full(len(edges) // 2, period))

    longest, scale = int(counts.max(initial=0)), 1
    windows, extent = mix(words + 1), None
    while 2 * LEAST_REPEATS * scale <= 4 * longest:
        if scale >= _FIRST_SCALE and 3 * LEAST_REPEATS * scale <= 2 * longest:
            extent = extent or _Repeats(words, begin, end)
            at, period = _proposals(windows, scale, end, found)
            start, stop = extent.extend(at, period)
            long = stop - start >= np.maximum(least, repeats * period)
            start, stop, period, at = start[long], stop[long], period[long], at[long]
            _, once = np.unique(np.stack([start, stop, period], axis=1), axis=0, return_index=True)
            checked = [extent.confirmed(*run) for run in zip(
                start[once].tolist(), stop[once].tolist(), period[once].tolist(), at[once].tolist())]
            if checked:
                start, stop = np.array(checked).T
                add(start, stop, period[once])
        if len(windows) <= scale:
            break
        windows = _joined(windows[:-scale], windows[scale:])
        scale *= 2

    # A stretch found with several periods has the smallest one.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    return found[:, 0], found[:, 1], found[:, 2]


def _proposals(windows: np.ndarray, scale: int, end: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances at which words may repeat, for periods of 1.5 to 3 times the scale.

    `windows` holds the hash of the `scale` words from each place on.
    """
    order = windows
    if scale >= _KNOWN_FROM:
        # Leave out windows whose words repeat at a third of the scale or less.
        known = found[(found[:, 2] <= scale // 3) & (found[:, 1] - found[:, 0] >= scale)]
        change = np.zeros(len(windows) + 1, np.int64)
        np.add.at(change, known[:, 0], 1)
        np.add.at(change, known[:, 1] - scale + 1, -1)
        order = np.where(np.cumsum(change[:-1]) > 0, _LAST, windows)
    # A place is selected if, of the windows that begin at it and up to `scale` words on, the first or last is least.
    least, step = order, 1
    while step < scale:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:-1], order[scale:])
    picked = np.flatnonzero((least != _LAST) & ((least == order[:len(least)]) | (least == order[scale:])))
    at, distance = [], []
    for context, low, high in ((2 * scale, 3 * scale // 2, 2 * scale), (3 * scale, 2 * scale, 3 * scale)):
        places = picked[picked + context <= end[picked]]
        seen = _joined(windows[places], windows[places + scale])
        if context > 2 * scale:
            seen = _joined(seen, windows[places + 2 * scale])
        by_context = np.argsort(seen, kind="stable")
        places, seen = places[by_context], seen[by_context]
        apart = np.diff(places)
        near = (seen[1:] == seen[:-1]) & (apart >= low) & (apart <= high) & (end[places[:-1]] == end[places[1:]])
        at.append(places[:-1][near])
        distance.append(apart[near])
    return np.concatenate(at), np.concatenate(distance)


def collapse_runs(docs: DataFrame, least: int = 24, repeats: int = LEAST_REPEATS) -> DataFrame:
    """Periodic runs of each text, and the text with only their first period: doc_id, n_words, runs, collapsed.

    Words are parted by ASCII white space and compared as they are written.  `runs` lists start
    (word number from 0), length and period by start, then period.  `collapsed` joins the words that
    stay by one space: a word goes if any run holds it after its first period.

    A NULL or empty text has no words and an empty collapsed text.  Repeated rows stay, other
    columns are left out, and an empty table gives an empty one.
    """

    def collapse(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        column = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer(texts.offsets.astype(np.int64)), pa.py_buffer(texts.data)])
        lists = pc.ascii_split_whitespace(column.cast(pa.large_string()))
        words = lists.flatten()
        # White space at either end of a text leaves an empty word.
        filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
        first = np.concatenate([[0], np.cumsum(filled)])[lists.offsets.to_numpy()]
        words = words.filter(pa.array(filled))
        numbers = words.dictionary_encode().indices.to_numpy().astype(np.uint64)
        start, end, period = find_runs(numbers, first, least, repeats)
        change = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, end, -1)
        stays = np.cumsum(change[:-1]) == 0
        kept = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(stays)])[first], pa.int32()),
                                        words.filter(pa.array(stays)))
        owner = np.searchsorted(first, start, side="right") - 1
        return pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_words": pa.array(np.diff(first), pa.int64()),
            "runs": pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()),
                pa.StructArray.from_arrays([start - first[owner], end - start, period], fields=list(RUNS.value_type))),
            "collapsed": pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string()),
        })

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(over_texts(collapse), "doc_id long, n_words long, "
                           "runs array<struct<start: long, length: long, period: long>>, collapsed string")
