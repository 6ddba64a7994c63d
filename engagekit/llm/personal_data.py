"""Personal data: patterns for plain cases, and a skip-chain random field for what they miss.

Four patterns find addresses, card and phone numbers in their usual form.  The
same number may come again in another form or broken over words.  Words that
could belong to such data become the nodes of a conditional random field:
neighbours are linked, and so are words with equal digits however far apart.
Loopy message passing carries what is known of one mention to the others.
Words that end up as personal data with high probability give further spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.sampling import bounded_sample
from engagekit.llm.textbatch import Texts, over_texts

KINDS = ("email", "ip", "card", "phone")
LABELS = 1 + len(KINDS)
SWEEPS = 6
# A word becomes part of a new span from this probability on.
LEAST_PROBABILITY = 0.9
# How sure the field is of words that a pattern has found.
CERTAIN = 12.0

# A domain after an @ sign, and the characters that may stand before it.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_LOCAL_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits does, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DIGIT = re.compile(r"[0-9]")
# Words with a digit or an @ sign.
_NODE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From one @ sign to the next, so that a long word without one costs nothing."""
    last, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > last and text[start - 1] in _LOCAL_LETTERS:
                start -= 1
            if start < at:
                last = domain.end()
                yield start, last
        at = text.find("@", max(at + 1, last))


def base_spans(text: str) -> list[Span]:
    """Start, kind and end of all pattern matches that pass their checks, in that order."""
    found: list[Span] = [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
                found.append((match.start(), 1, match.end()))
        for match in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", match[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
        for match in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


@dataclass
class Nodes:
    """Words of several texts that may be personal data."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    label: np.ndarray
    # Numbers of a card's length that fail its check sum, so their looks count for nothing.
    refused: np.ndarray
    features: np.ndarray
    # Nodes that follow one another in a text, and nodes with equal content.
    near: np.ndarray
    same: np.ndarray


_SIGNS = "@.-+()"
FEATURES = 1 + 8 + len(_SIGNS) + 2


def find_nodes(texts: list[str], spans: list[list[Span]]) -> Nodes:
    """Nodes and links of the texts; a word that a span touches has the span's kind as label."""
    rows, near, same = [], [], []
    features: list[list[int]] = []
    for number, (text, found) in enumerate(zip(texts, spans)):
        before, latest = -1, {}
        at = 0
        by_start = found
        for match in _NODE.finditer(text):
            start, end = match.span()
            word = match[0]
            while at < len(by_start) and by_start[at][2] <= start:
                at += 1
            label = next((1 + kind for low, kind, high in by_start[at:at + 4] if low < end and high > start), 0)
            node = len(rows)
            digits = _NOT_DIGIT.sub("", word)
            letters = sum(map(str.isalpha, word[:64]))
            features.append([0, 1 + min(len(digits), 20) * 7 // 20, *(9 + i for i, s in enumerate(_SIGNS) if s in word),
                             *([9 + len(_SIGNS)] if letters > 2 else []),
                             *([10 + len(_SIGNS)] if before == start - 1 else [])])
            rows.append((number, start, end, label, not label and 12 <= len(digits) <= 19 and not passes_luhn(digits)))
            if before == start - 1:
                near.append((node - 1, node))
            before = end
            # Short numbers are equal by chance.
            key = word.strip(".,;:!?()[]<>\"'").lower() if "@" in word else digits
            if len(key) >= 6:
                if key in latest:
                    same.append((latest[key], node))
                latest[key] = node
    matrix = np.zeros((len(rows), FEATURES))
    for row, own in zip(matrix, features):
        row[own] = 1
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    return Nodes(*columns, matrix, np.array(near, np.int64).reshape(-1, 2), np.array(same, np.int64).reshape(-1, 2))


@dataclass
class SkipChainField:
    """Log-potentials: of features, of neighbouring labels and of labels of equal words."""

    unary: np.ndarray
    near: np.ndarray
    same: np.ndarray

    def probabilities(self, nodes: Nodes) -> np.ndarray:
        """Label probabilities of every node after some sweeps of messages along all links."""
        own = nodes.features @ self.unary
        own[np.flatnonzero(nodes.label), nodes.label[nodes.label > 0]] += CERTAIN
        own[nodes.refused > 0, 0] += CERTAIN
        links = np.concatenate([nodes.near, nodes.same])
        pair = np.concatenate([np.broadcast_to(self.near, (len(nodes.near), LABELS, LABELS)),
                               np.broadcast_to(self.same, (len(nodes.same), LABELS, LABELS))])
        ahead, back = np.zeros((len(links), LABELS)), np.zeros((len(links), LABELS))

        def belief() -> np.ndarray:
            total = own.copy()
            np.add.at(total, links[:, 1], ahead)
            np.add.at(total, links[:, 0], back)
            return total - total.max(axis=1, keepdims=True)

        for _ in range(SWEEPS if len(links) else 0):
            total = belief()
            to_next = np.logaddexp.reduce((total[links[:, 0]] - back)[:, :, None] + pair, axis=1)
            to_last = np.logaddexp.reduce((total[links[:, 1]] - ahead)[:, None, :] + pair, axis=2)
            ahead = to_next - to_next.max(axis=1, keepdims=True)
            back = to_last - to_last.max(axis=1, keepdims=True)
        chance = np.exp(belief())
        return chance / chance.sum(axis=1, keepdims=True)


def _agreement(label: np.ndarray, links: np.ndarray) -> np.ndarray:
    """How much likelier than by chance two linked nodes have two labels, as logarithms."""
    both = np.full((LABELS, LABELS), 0.1)
    np.add.at(both, (label[links[:, 0]], label[links[:, 1]]), 1)
    both /= both.sum()
    return np.log(both / both.sum(axis=1, keepdims=True) / both.sum(axis=0))


def fit_field(docs: DataFrame, most_rows: int = 4_000, steps: int = 300) -> SkipChainField:
    """Learn the potentials from the pattern matches in about `most_rows` documents.

    The texts are turned into nodes on the executors; only counts of features
    and labels, of bounded number, reach the driver.
    """
    rows = bounded_sample(docs.select("doc_id", F.col("text").cast("string").alias("text")), "doc_id", most_rows)

    def count(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch | None:
        values = [text or "" for text in batch.column("text").to_pylist()]
        nodes = find_nodes(values, [base_spans(text) for text in values])
        if not len(nodes.label):
            return None
        cases = [(2, bytes(row.astype(np.uint8)).hex(), int(label), 0) for row, label in zip(nodes.features, nodes.label)]
        cases += [(kind, "", int(nodes.label[a]), int(nodes.label[b]))
                  for kind, links in enumerate((nodes.near, nodes.same)) for a, b in links]
        kind, features, label, other = zip(*cases)
        return pa.record_batch({"kind": pa.array(kind, pa.int32()), "features": pa.array(features, pa.string()),
                                "label": pa.array(label, pa.int32()), "other": pa.array(other, pa.int32())})

    seen = (rows.mapInArrow(over_texts(count), "kind int, features string, label int, other int")
            .groupBy("kind", "features", "label", "other").count().orderBy("kind", "features", "label", "other")
            .toArrow().to_pylist())
    pairs = []
    for kind in range(2):
        of_kind = [row for row in seen if row["kind"] == kind]
        label = np.array([[row["label"], row["other"]] for row in of_kind], np.int64).reshape(-1, 2)
        times = [row["count"] for row in of_kind]
        label = np.repeat(label, np.minimum(times, 100_000), axis=0) if times else label
        pairs.append(_agreement(label.ravel(), np.arange(label.size).reshape(-1, 2)))
    cases = [row for row in seen if row["kind"] == 2]
    features = np.array([list(bytes.fromhex(row["features"])) for row in cases], float).reshape(-1, FEATURES)
    label, times = np.array([row["label"] for row in cases], int), np.array([row["count"] for row in cases], float)
    unary = np.zeros((FEATURES, LABELS))
    target = np.eye(LABELS)[label]
    for _ in range(steps if len(cases) else 0):
        raw = features @ unary
        chance = np.exp(raw - raw.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        unary += 0.5 * (features.T @ ((target - chance) * times[:, None]) / times.sum() - 1e-4 * unary)
    return SkipChainField(unary, *pairs)


def added_spans(texts: list[str], found: list[list[Span]], field: SkipChainField) -> list[list[Span]]:
    """Spans that the patterns missed: runs of neighbouring words of one kind, without outer punctuation."""
    nodes = find_nodes(texts, found)
    more: list[list[Span]] = [[] for _ in texts]
    if not len(nodes.label) or (nodes.label > 0).all():
        return more
    chance = field.probabilities(nodes)
    kind = chance.argmax(axis=1)
    # Only words that another mention or neighbour speaks for: looks alone don't make personal data.
    linked = np.zeros(len(kind), bool)
    linked[nodes.same.ravel()] = True
    new = (nodes.label == 0) & (kind > 0) & (chance.max(axis=1) >= LEAST_PROBABILITY) & linked
    for i in np.flatnonzero(new).tolist():
        text, start, end = int(nodes.text[i]), int(nodes.start[i]), int(nodes.end[i])
        word = texts[text][start:end]
        inner = word.strip(".,;:!?()[]<>\"'|#$%&*")
        start += word.index(inner) if inner else 0
        more[text].append((start, int(kind[i]) - 1, start + len(inner)))
    return more


def _written(spans: list[Span]) -> str:
    return ",".join([f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans])


def find_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """Personal data of every text.

    Returns doc_id, n_email, n_ip, n_card and n_phone (pattern matches),
    base_sha256 (digest of these as kind:start:end, comma-joined) and spans
    (all spans, those of the field too, written likewise).  Places count code
    points, ends are exclusive.  NULL and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    schema = "doc_id long, " + ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string"

    def find(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        values = [text or "" for text in batch.column("text").to_pylist()]
        base = [base_spans(text) for text in values]
        more = added_spans(values, base, shared.value)
        columns = [batch.column("doc_id")]
        columns += [pa.array([sum(span[1] == kind for span in spans) for spans in base], pa.int64())
                    for kind in range(len(KINDS))]
        columns.append(pa.array([hashlib.sha256(_written(spans).encode()).hexdigest() for spans in base]))
        columns.append(pa.array([_written(sorted(spans + extra)) for spans, extra in zip(base, more)], pa.string()))
        return pa.record_batch(columns, names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(over_texts(find), schema))
