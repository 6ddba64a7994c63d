"""Find benchmark items inside documents, allowing for edits.

Edit distance is costly to search for, so it is turned into Hamming distance
first.  The CGK embedding walks over a sequence of words and copies each word
one or more times, moving on when a random bit of the word says so.  Walks with
the same bits over two similar sequences soon fall into step again after an
edit, so their outputs differ in few places.  Windows of each item's length
are compared at a few sampled places of the walk.  Several repetitions with
other bits and places reach the wanted recall; their walks begin at words spread
evenly over the window, so edits may sit anywhere in it.  Candidates are then
confirmed by exact edit distance over words.

Before any walk, windows are dropped that cannot match.  An edit breaks at most
two pairs of neighbouring words, so a match still holds most of the item's
pairs close together, which few places of other texts do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.textbatch import PLAIN_WORDS, Texts, as_texts, fold_accents, mix, over_texts, split_words

REPETITIONS = 24
SAMPLES = 3
# Steps of a walk, about two a word; places are sampled from these.
WALK = 24
# The last repetition's walk begins this many words before the window's end, so it rarely runs past it.
LAST_WORDS = 16
# Items are handled in blocks of this many, each sent to every task.
BLOCK_ITEMS = 5_000
# Windows walked at a time.
WINDOWS = 8_192
PAIR_BITS = 20


@dataclass
class Item:
    """One benchmark text as word hashes."""

    item_id: int
    words: np.ndarray


class ItemIndex:
    """Word pairs and sampled walks of a block of items, by length in words."""

    def __init__(self, items: list[Item], tolerance: float):
        self.items = [item for item in items if len(item.words) > 1]
        self.tolerance = tolerance
        draw = np.random.default_rng(10)
        self.places = np.stack([np.sort(draw.choice(WALK, SAMPLES, replace=False)) for _ in range(REPETITIONS)])
        lengths: dict[int, list[int]] = {}
        # Which lengths, modulo 64, the items with a pair have.
        self.pairs = np.zeros(1 << PAIR_BITS, np.uint64)
        for number, item in enumerate(self.items):
            self.pairs[self._pair(item.words)] |= np.uint64(1 << len(item.words) % 64)
            lengths.setdefault(len(item.words), []).append(number)
        self.lengths = sorted(lengths)
        words = np.concatenate([np.zeros(1, np.uint64), *(item.words for item in self.items)])
        end = 1 + np.cumsum([len(item.words) for item in self.items], dtype=np.int64)
        start = end - [len(item.words) for item in self.items]
        flat = self.keys(words, start, end, end - start).ravel()
        order = np.argsort(flat, kind="stable")
        self.buckets, self.owners = flat[order], np.tile(np.arange(len(self.items)), REPETITIONS)[order]

    @staticmethod
    def _pair(words: np.ndarray) -> np.ndarray:
        """A slot for each word and the one after it."""
        both = words[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ words[1:]
        return (mix(both) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)

    def allowed(self, length: int) -> int:
        """Edits a match may have."""
        return int(self.tolerance * length)

    def kept_pairs(self, length: int) -> int:
        """Pairs of neighbours that a match has left at least."""
        return max(1, length - 1 - 2 * self.allowed(length))

    def keys(self, words: np.ndarray, start: np.ndarray, end: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Hash of the sampled places of each window's walk, one row per repetition."""
        at = start + np.arange(REPETITIONS)[:, None] * np.maximum(length - LAST_WORDS, 0) // (REPETITIONS - 1)
        key = np.arange(REPETITIONS, dtype=np.uint64)[:, None] << np.uint64(32) | length.astype(np.uint64)
        bit = np.arange(REPETITIONS, dtype=np.uint64)[:, None] * np.uint64(WALK)
        for step in range(WALK):
            # Past the window's end the walk copies a blank.
            word = np.where(at < end, words[np.minimum(at, len(words) - 1)], np.uint64(0))
            sampled = (self.places == step).any(axis=1)
            key[sampled] = mix(key[sampled] * np.uint64(0x9E3779B97F4A7C15) ^ word[sampled])
            at += (mix(word + bit + np.uint64(step + 1)) & np.uint64(1)).astype(np.int64)
        return key

    def starts(self, length: int, hits: np.ndarray, owner: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Where windows of an item's length may begin: where enough known pairs of one text are close."""
        reach = length + self.allowed(length)
        ahead = self.kept_pairs(length) - 1
        last = hits[ahead:]
        near = np.flatnonzero((last - hits[:len(last)] < reach) & (owner[ahead:] == owner[:len(last)]))
        low = np.maximum(last[near] - reach + 1, first[owner[near]])
        count = hits[near] - low + 1
        return np.unique(np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()))

    def search(self, words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Confirmed matches in several texts: text, item number, start word, end word, distance."""
        lengths = self.pairs[self._pair(words)]
        pairs = np.flatnonzero(lengths)
        lengths, owner = lengths[pairs], np.searchsorted(first, pairs, side="right") - 1
        found = [self.starts(length, pairs[own], owner[own], first) for length in self.lengths
                 for own in [(lengths >> np.uint64(length % 64) & np.uint64(1)).astype(bool)]]
        length = np.repeat(self.lengths, [len(start) for start in found]).astype(np.int64)
        if not len(length):
            return []
        windows = np.concatenate(found)
        end = np.minimum(windows + length, first[np.searchsorted(first, windows, side="right")])
        agreed: set[tuple[int, int]] = set()
        for low in range(0, len(windows), WINDOWS):
            part = slice(low, low + WINDOWS)
            keys = self.keys(words, windows[part], end[part], length[part])
            first_key = np.searchsorted(self.buckets, keys)
            last_key = np.searchsorted(self.buckets, keys, side="right")
            for repetition, i in np.argwhere(last_key > first_key).tolist():
                for item in self.owners[first_key[repetition, i]:last_key[repetition, i]].tolist():
                    agreed.add((item, int(windows[low + i])))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for number, text, low, high in self.regions(sorted(agreed), first):
            item = self.items[number].words
            distance, begin, stop = nearest_part(item, words[low:high])
            if distance <= self.allowed(len(item)):
                offset = low - int(first[text])
                match = (distance, offset + begin, offset + stop)
                best[text, number] = min(best.get((text, number), match), match)
        return [(text, number, start, end, distance)
                for (text, number), (distance, start, end) in sorted(best.items())]

    def regions(self, agreed: list[tuple[int, int]], first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Item number, text, first word and end of the parts of texts where agreeing windows place an item.

        Words added or left out before the place of agreement shift a window
        against its match, so a part reaches further by the allowed edits on
        both sides.  Parts that overlap are joined.
        """
        last: tuple[int, int, int, int] | None = None
        for number, start in agreed:
            text = int(np.searchsorted(first, start, side="right")) - 1
            length = len(self.items[number].words)
            most = self.allowed(length)
            low, high = max(start - most, int(first[text])), min(start + length + 2 * most, int(first[text + 1]))
            if last and last[:2] == (number, text) and low <= last[3]:
                last = (number, text, last[2], high)
                continue
            if last:
                yield last
            last = (number, text, low, high)
        if last:
            yield last


def nearest_part(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Smallest edit distance between the item and any part of the words, and that part's start and end."""
    distance, end = _nearest_end(item, words, np.zeros(len(words) + 1, np.int64))
    # Read backwards from its end, the part is a beginning.
    back = words[max(0, end - len(item) - distance):end][::-1]
    return distance, end - _nearest_end(item[::-1], back, np.arange(len(back) + 1))[1], end


def _nearest_end(item: np.ndarray, words: np.ndarray, row: np.ndarray) -> tuple[int, int]:
    """Smallest edit distance and the end it is reached at; `row` is the cost of starting at each place."""
    places = np.arange(len(words) + 1)
    for i, word in enumerate(item, 1):
        step = np.empty_like(row)
        step[0] = i
        step[1:] = np.minimum(row[:-1] + (words != word), row[1:] + 1)
        # Insertions: each place may be reached from any place before it, one edit a word.
        row = np.minimum.accumulate(step - places) + places
    return int(row.min()), int(row.argmin())


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Occurrences of benchmark items in documents: the nearest one per document and item.

    Returns doc_id, item_id, start_word, end_word (exclusive) and distance, the
    number of words changed, added or left out; at most `tolerance` of the
    item's words.  Words are runs of letters and digits, and capitals count as small letters
    (A-Z and À-Þ).  NULL and empty texts match nothing on either
    side, nor do items of a single word.  Repeated items with
    one text are all reported; repeated rows of a document are, too.

    Items are read in blocks of BLOCK_ITEMS; each block goes to all tasks and
    the documents are read once per block.
    """
    session = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    block: list[Item] = []
    found: DataFrame | None = None
    schema = "doc_id long, item_id long, start_word int, end_word int, distance int"

    def matches(items: list[Item]) -> DataFrame:
        index = session.sparkContext.broadcast(ItemIndex(items, tolerance))

        def search(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch | None:
            words = split_words(fold_accents(texts), PLAIN_WORDS)
            hits = index.value.search(words.hash, words.first)
            if not hits:
                return None
            text, number, start, end, distance = zip(*hits)
            return pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(text)),
                "item_id": pa.array([index.value.items[n].item_id for n in number], pa.int64()),
                "start_word": pa.array(start, pa.int32()), "end_word": pa.array(end, pa.int32()),
                "distance": pa.array(distance, pa.int32())})

        return rows.mapInArrow(over_texts(search), schema)

    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    for item_id, text in items.where("text is not null").toLocalIterator():
        block.append(Item(item_id, split_words(fold_accents(as_texts(pa.array([text]))), PLAIN_WORDS).hash))
        if len(block) == BLOCK_ITEMS:
            found = matches(block) if found is None else found.union(matches(block))
            block = []
    if block:
        found = matches(block) if found is None else found.union(matches(block))
    return found if found is not None else session.createDataFrame([], schema)
