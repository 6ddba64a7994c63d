"""Score documents by a masked language model that sees two words to each side.

A small network, trained in numpy on every word of the corpus, gives each word
a probability from the words around it.  The vocabulary holds the most frequent
words and grows with the corpus.  The network first predicts a word's class, then the word among
those of its class, so the cost of a word grows with the square root of the
vocabulary and the probabilities still add up to 1.  A word outside the
vocabulary is predicted as such and then spelled byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.textbatch import PLAIN_WORDS, Texts, Words, mix, over_texts, slices, split_words
from engagekit.settings import materialize

# Places of the words that the network sees, from the predicted one.
SIDES = (-2, -1, 1, 2)
# The vocabulary and the first training windows grow with the cube root of the corpus, which bounds what the
# driver holds: at 10 ** 13 words 430,000 words and 22 million windows.
WORDS_PER_ROOT = 20
WINDOWS_PER_ROOT = 1_000
WIDTH, HIDDEN = 16, 32
BATCH, LEAST_STEPS, RATE = 2_048, 400, 0.01
# Windows of one step in a task, and the weights that are averaged in one row.
TASK_BATCH, BLOCK = 1 << 13, 1 << 10
# Words that are scored at once.
CHUNK = 1 << 14
# Number of a word outside the vocabulary.
OTHER = 0
WORD_EDGE = 256


@dataclass
class MaskedModel:
    """The vocabulary, the network's weights and the spelling of other words."""

    # Sorted hashes of the vocabulary, and the number of each word.
    hashes: np.ndarray
    numbers: np.ndarray
    # Word i is at place i // classes of class i % classes.
    classes: int
    weights: dict[str, np.ndarray]
    # Log-probability of each byte after each byte.
    spelling: np.ndarray

    def look_up(self, words: Words) -> np.ndarray:
        """The number of every word."""
        if not len(self.hashes):
            return np.full(len(words), OTHER, np.int32)
        at = np.minimum(np.searchsorted(self.hashes, words.hash), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words.hash, self.numbers[at], OTHER).astype(np.int32)

    @property
    def edge(self) -> int:
        """The number that stands for places outside a text."""
        return len(self.hashes) + 1

    def hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen = self.weights["words"][around].reshape(len(around), -1)
        return seen, np.tanh(seen @ self.weights["inner"] + self.weights["inner_bias"])

    def word_logs(self, around: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Log-probability of each word of the vocabulary (or of OTHER) between the words around it."""
        result = np.zeros(len(numbers), np.float32)
        for low in range(0, len(numbers), CHUNK):
            part = slice(low, low + CHUNK)
            _, inner = self.hidden(around[part])
            kind, place = numbers[part] % self.classes, numbers[part] // self.classes
            logs = _log_softmax(inner @ self.weights["class"] + self.weights["class_bias"])[np.arange(len(kind)), kind]
            for one, rows in _by_class(kind):
                within = _log_softmax(inner[rows] @ self.weights["member"][one] + self.weights["member_bias"][one])
                logs[rows] += within[np.arange(len(rows)), place[rows]]
            result[part] = logs
        return result

    def logs(self, texts: Texts) -> tuple[Words, np.ndarray]:
        """All words of the texts, and the log-probability of each given the words around it."""
        words = split_words(texts, PLAIN_WORDS)
        numbers = self.look_up(words)
        logs = self.word_logs(windows(words, numbers, self.edge), numbers).astype(np.float64)
        other = np.flatnonzero(numbers == OTHER)
        if len(other):
            cells, first = _spelled(texts, words, other)
            logs[other] += np.add.reduceat(self.spelling[cells], first)
        return words, logs


def _log_softmax(raw: np.ndarray) -> np.ndarray:
    raw -= raw.max(axis=1, keepdims=True)
    raw -= np.log(np.exp(raw).sum(axis=1, keepdims=True))
    return raw


def _by_class(kind: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each class that occurs."""
    order = np.argsort(kind, kind="stable")
    found, first = np.unique(kind[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]))


def windows(words: Words, numbers: np.ndarray, edge: int) -> np.ndarray:
    """The numbers of the words around each word; `edge` where the text has ended."""
    low, high = np.repeat(words.first[:-1], np.diff(words.first)), np.repeat(words.first[1:], np.diff(words.first))
    around = np.empty((len(numbers), len(SIDES)), np.int32)
    for column, step in enumerate(SIDES):
        at = np.arange(len(numbers)) + step
        inside = (at >= low) & (at < high)
        around[:, column] = np.where(inside, numbers[np.where(inside, at, 0)], edge)
    return around


def _spelled(texts: Texts, words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of successive bytes of the chosen words, edges included, and where each word's pairs begin."""
    sizes = words.end[chosen] - words.start[chosen] + 1
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first - words.start[chosen], sizes)
    folded = np.arange(257)
    folded[65:91] += 32
    after = folded[texts.data[np.minimum(place, len(texts.data) - 1)]]
    after[first + sizes - 1] = WORD_EDGE
    before = np.concatenate([[WORD_EDGE], after[:-1]])
    return before * 257 + after, first


def slopes(model: MaskedModel, around: np.ndarray, numbers: np.ndarray) -> dict[str, np.ndarray]:
    """The slope of the mean negative log-likelihood of the given windows, for each of the model's weights."""
    weights, classes = model.weights, model.classes
    kind, place = numbers % classes, numbers // classes
    seen, inner = model.hidden(around)
    error = np.exp(_log_softmax(inner @ weights["class"] + weights["class_bias"]))
    error[np.arange(len(numbers)), kind] -= 1
    found = {name: np.zeros_like(w) for name, w in weights.items()}
    found["class"], found["class_bias"] = inner.T @ error, error.sum(axis=0)
    back = error @ weights["class"].T
    for one, members in _by_class(kind):
        error = np.exp(_log_softmax(inner[members] @ weights["member"][one] + weights["member_bias"][one]))
        error[np.arange(len(members)), place[members]] -= 1
        found["member"][one], found["member_bias"][one] = inner[members].T @ error, error.sum(axis=0)
        back[members] += error @ weights["member"][one].T
    back *= 1 - inner ** 2
    found["inner"], found["inner_bias"] = seen.T @ back, back.sum(axis=0)
    np.add.at(found["words"], around.ravel(), (back @ weights["inner"].T).reshape(-1, WIDTH))
    for slope in found.values():
        slope /= len(numbers)
    return found


class Adam:
    """Steps of the Adam method on a model's weights."""

    def __init__(self, model: MaskedModel) -> None:
        self.model, self.step = model, 0
        self.means, self.squares = ({name: np.zeros_like(w) for name, w in model.weights.items()} for _ in range(2))

    def learn(self, around: np.ndarray, numbers: np.ndarray, rate: float) -> None:
        self.step += 1
        for name, slope in slopes(self.model, around, numbers).items():
            mean, square = self.means[name], self.squares[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            self.model.weights[name] -= rate * mean / (1 - 0.9 ** self.step) / (np.sqrt(square / (1 - 0.99 ** self.step)) + 1e-6)


def start_network(model: MaskedModel, around: np.ndarray, numbers: np.ndarray, counts: np.ndarray) -> None:
    """Set the model's weights by Adam on the likelihood of the given windows.

    `counts` says how often each word occurs; the network starts from these frequencies.
    """
    draw, classes = np.random.default_rng(8), model.classes
    places = -(-len(counts) // classes)
    # Places beyond the vocabulary get no probability.
    share = np.full(places * classes, -1e9, np.float32)
    share[:len(counts)] = np.log(counts + 0.5)
    share = share.reshape(places, classes).T.copy()
    shapes = {"words": (len(counts) + 1, WIDTH), "inner": (len(SIDES) * WIDTH, HIDDEN), "inner_bias": (HIDDEN,),
              "class": (HIDDEN, classes), "member": (classes, HIDDEN, places)}
    model.weights = {name: draw.normal(0, 0.1, shape).astype(np.float32) for name, shape in shapes.items()}
    model.weights["class_bias"] = np.log(np.exp(share).sum(axis=1))
    model.weights["member_bias"] = share
    steps = max(LEAST_STEPS, 2 * len(numbers) // BATCH) if len(numbers) else 0
    adam = Adam(model)
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(numbers), min(BATCH, len(numbers)))
        adam.learn(around[rows], numbers[rows], RATE * (1 - 0.9 * step / steps))


def train_on_all(rows: DataFrame, model: MaskedModel) -> None:
    """Train the model further on every word of every text.

    Each task goes on from the same weights over all of its texts.  The result is the mean
    of the tasks' weights, each counted by the words that it has learned from.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(shared.value, weights={name: w.copy() for name, w in shared.value.weights.items()})
        adam, draw, seen = Adam(own), np.random.default_rng(8), 0
        for _, texts in slices(batches):
            words = split_words(texts, PLAIN_WORDS)
            numbers = own.look_up(words)
            around, order = windows(words, numbers, own.edge), draw.permutation(len(numbers))
            for part in np.array_split(order, -(-len(order) // TASK_BATCH)) if len(order) else ():
                adam.learn(around[part], numbers[part], RATE / 10)
            seen += len(order)
        if seen:
            flat = np.concatenate([w.ravel() for w in own.weights.values()])
            cells = np.pad(flat, (0, -len(flat) % BLOCK))
            yield pa.record_batch({"block": pa.array(np.arange(len(cells) // BLOCK, dtype=np.int32)),
                                   "seen": pa.array(np.full(len(cells) // BLOCK, seen, np.int64)),
                                   "cells": pa.FixedSizeListArray.from_arrays(pa.array(cells), BLOCK).cast(pa.list_(pa.float32()))})

    def mean(block: pa.Table) -> pa.Table:
        cells = block.column("cells").combine_chunks().flatten().to_numpy().reshape(-1, BLOCK)
        value = np.average(cells, axis=0, weights=block.column("seen").to_numpy())
        return pa.table({"block": block.column("block")[:1], "cells": pa.array([value.astype(np.float32)], pa.list_(pa.float32()))})

    learned = (rows.mapInArrow(learn, "block int, seen long, cells array<float>")
               .groupBy("block").applyInArrow(mean, "block int, cells array<float>").toArrow().sort_by("block"))
    flat = learned.column("cells").combine_chunks().flatten().to_numpy()
    at = 0
    for name, weight in model.weights.items() if len(flat) else ():
        model.weights[name] = flat[at:at + weight.size].reshape(weight.shape).copy()
        at += weight.size


def fit_masked_model(docs: DataFrame) -> MaskedModel:
    """Count the words of all documents, then train on every word of all of them.

    The network takes its first shape on the driver, from windows drawn evenly from all
    documents.  If these aren't all windows there are, tasks go on over the whole corpus.
    An empty table gives a model that spells every word.
    """
    rows = docs.select(F.xxhash64("doc_id").alias("row"), F.col("text").cast("string").alias("text")).where("text is not null")

    def count(_: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        found, times = np.unique(split_words(texts, PLAIN_WORDS).hash, return_counts=True)
        return pa.record_batch({"word": pa.array(found.view(np.int64)), "times": pa.array(times.astype(np.int64))})

    counted = materialize(rows.mapInArrow(over_texts(count), "word long, times long")
                          .groupBy("word").agg(F.sum("times").alias("times")), "word-counts")
    total = counted.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    root = total ** (1 / 3)
    top = counted.orderBy(F.desc("times"), "word").limit(int(WORDS_PER_ROOT * root) + 1).toArrow()
    hashes, times = top.column("word").to_numpy().view(np.uint64), top.column("times").to_numpy()
    order = np.argsort(hashes)
    model = MaskedModel(hashes[order], (order + 1).astype(np.int32), int(np.ceil(np.sqrt(len(hashes) + 1))), {}, np.zeros(0))
    limit = np.uint64(min(1.0, WINDOWS_PER_ROOT * root / max(total, 1)) * (2 ** 64 - 2 ** 12))
    size = 257 * 257

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Training windows, and this task's counts of byte pairs (windows of NULL)."""
        pairs = np.zeros(size, np.int64)
        for batch, texts in slices(batches):
            words = split_words(texts, PLAIN_WORDS)
            numbers = model.look_up(words)
            other = np.flatnonzero(numbers == OTHER)
            if len(other):
                pairs += np.bincount(_spelled(texts, words, other)[0], minlength=size)
            text = words.text
            row = batch.column("row").to_numpy().view(np.uint64)
            chosen = np.flatnonzero(mix(row[text] + (np.arange(len(words)) - words.first[text]).astype(np.uint64)) <= limit)
            if len(chosen):
                around = windows(words, numbers, model.edge)[chosen]
                yield pa.record_batch({"around": pa.FixedSizeListArray.from_arrays(pa.array(around.ravel()), len(SIDES))
                                       .cast(pa.list_(pa.int32())), "number": pa.array(numbers[chosen]),
                                       "times": pa.array(np.ones(len(chosen), np.int64))})
        found = np.flatnonzero(pairs)
        yield pa.record_batch({"around": pa.nulls(len(found), pa.list_(pa.int32())),
                               "number": pa.array(found.astype(np.int32)), "times": pa.array(pairs[found])})

    gathered = materialize(rows.mapInArrow(gather, "around array<int>, number int, times long"), "masked-windows")
    spelled = gathered.where("around is null").groupBy("number").agg(F.sum("times").alias("times")).toArrow()
    pairs = np.full(size, 0.01)
    pairs[spelled.column("number").to_numpy()] += spelled.column("times").to_numpy()
    pairs = pairs.reshape(257, 257)
    model.spelling = np.log(pairs / pairs.sum(axis=1, keepdims=True)).ravel()
    drawn = gathered.where("around is not null").select("around", "number").toArrow().combine_chunks()
    around = drawn.column("around").combine_chunks().flatten().to_numpy().reshape(-1, len(SIDES))
    start_network(model, around, drawn.column("number").to_numpy(), np.concatenate([[total - times.sum()], times]))
    if len(around) < total:
        train_on_all(rows, model)
    return model


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Pseudo-likelihood of every text: doc_id, n_words, log_likelihood, score.

    log_likelihood sums the words' log-probabilities, each given the words
    around it; score is their mean, higher for more usual text.  NULL texts
    and texts without words have log_likelihood 0 and a NULL score.  Repeated
    rows stay, other columns are left out, and an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        words, logs = shared.value.logs(texts)
        total = np.concatenate([[0], np.cumsum(logs)])
        total = total[words.first[1:]] - total[words.first[:-1]]
        count = np.diff(words.first)
        total[count == 0] = 0
        return pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(count.astype(np.int64)),
                                "log_likelihood": pa.array(total),
                                "score": pa.array(total / np.maximum(count, 1), mask=count == 0)})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(over_texts(score), "doc_id long, n_words long, log_likelihood double, score double"))
