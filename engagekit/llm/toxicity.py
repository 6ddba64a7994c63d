"""Toxicity by the nearest labelled examples, with the examples as evidence.

Labelled texts become TF-IDF vectors over the terms that are much more frequent
in toxic examples.  A text's nearest examples are found by exact cosine similarity with an
inverted index whose postings are cut into blocks of examples.  Each block
knows its largest weight per term, so blocks that cannot hold a near enough
example are skipped without changing the result.  The neighbours vote by
similarity.  The share of toxic votes is turned into a score by a rising curve
that is fitted to the examples, each judged by the others.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.sampling import bounded_sample
from engagekit.llm.textbatch import PLAIN_WORDS, Texts, over_texts, span_hash, split_words
from engagekit.settings import materialize

# Beside whole words, their first bytes are terms: inflected and compound forms share them.
STEMS = (4, 6)
NEIGHBOURS = 25
BLOCK = 64
# A term is used if its count among toxic examples is this many standard deviations from chance.
LEAST_DEVIATION = 4.5
LEAST_EXAMPLES = 5
# Part of the examples with the term that must be toxic.
LEAST_SHARE = 0.4
# Votes of a neighbour count as similarity to this power.
SHARPNESS = 8
# The overall share of toxic examples counts as this many votes.
PRIOR_VOTES = 0.5


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and term of every word and of every longer word's beginnings."""
    words = split_words(texts, PLAIN_WORDS)
    weights, owner = PLAIN_WORDS[texts.data], words.text
    owners, terms = [owner], [words.hash]
    for size in STEMS:
        longer = np.flatnonzero(words.end - words.start > size)
        owners.append(owner[longer])
        terms.append(span_hash(weights, words.start[longer], words.start[longer] + size) + np.uint64(size))
    return np.concatenate(owners), np.concatenate(terms)


def _term_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and number of occurrences, for every different term of every text."""
    owner, term = _terms(texts)
    order = np.lexsort((term, owner))
    owner, term = owner[order], term[order]
    if not len(order):
        return owner, term, np.zeros(0, np.int64)
    heads = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (term[1:] != term[:-1])]))
    return owner[heads], term[heads], np.diff(np.append(heads, len(order)))


@dataclass
class ExampleIndex:
    """Different example vectors with their numbers of examples and toxic examples."""

    terms: np.ndarray
    weight: np.ndarray
    prior: float
    empty_score: float
    examples: np.ndarray
    toxic: np.ndarray
    witness: np.ndarray
    # By term: example numbers, weights, where each block begins, and each block's largest weight.
    postings: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    # Scores at rising shares of toxic votes.
    calibration: tuple[np.ndarray, np.ndarray] = field(
        default_factory=lambda: (np.array([0.0, 1.0]), np.array([0.0, 1.0])))
    known: dict[tuple, tuple[float, list[int]]] = field(default_factory=dict)

    def nearest(self, terms: list[int], weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k most similar examples and their cosines, exactly; ties go to the smaller number."""
        bound = sum(w * self.postings[t][3] for t, w in zip(terms, weights))
        found, cosine = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable").tolist():
            # The margin covers rounding in the bounds.
            if bound[block] <= 0 or len(found) == k and bound[block] < cosine[-1] - 1e-9:
                break
            score = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                numbers, values, starts, _ = self.postings[term]
                part = slice(starts[block], starts[block + 1])
                score[numbers[part] - block * BLOCK] += weight * values[part]
            near = np.flatnonzero(score)
            found, cosine = np.append(found, near + block * BLOCK), np.append(cosine, score[near])
            best = np.lexsort((found, -cosine))[:k]
            found, cosine = found[best], cosine[best]
        return found, cosine

    def votes(self, terms: tuple[int, ...], counts: tuple[int, ...]) -> tuple[float, float, np.ndarray]:
        """All and toxic votes for a text with these terms, and the voting vectors."""
        weights = (1 + np.log(counts)) * self.weight[[*terms]]
        found, cosine = self.nearest([*terms], weights / np.linalg.norm(weights))
        votes = cosine ** SHARPNESS
        return float((votes * self.examples[found]).sum()), float((votes * self.toxic[found]).sum()), found

    def share(self, votes: float, toxic: float) -> float:
        """The toxic part of the votes, drawn towards the overall part if there are few."""
        return (toxic + PRIOR_VOTES * self.prior) / (votes + PRIOR_VOTES)

    def score(self, terms: tuple[int, ...], counts: tuple[int, ...]) -> tuple[float, list[int]]:
        """Calibrated score of a text with these terms, and one document for each of the nearest vectors."""
        key = (terms, counts)
        if key not in self.known:
            if len(self.known) >= 200_000:
                self.known.clear()
            votes, toxic, found = self.votes(terms, counts)
            self.known[key] = (float(np.interp(self.share(votes, toxic), *self.calibration)),
                               self.witness[found[:3]].tolist())
        return self.known[key]


def rising_means(shares: list[float], labels: list[int], times: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing function of the share that fits the labels best: its points."""
    blocks: list[list[float]] = []
    for share, label, count in sorted(zip(shares, labels, times)):
        blocks.append([share * count, label * count, count])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    if not blocks:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit_examples(labelled: DataFrame, most_rows: int = 20_000, most_terms: int = 2_048) -> ExampleIndex:
    """Index at most about `most_rows` documents of doc_id, text and toxic (0 or 1).

    The index is bounded by `most_rows` examples and `most_terms` terms, those
    with the strongest link to the labels.
    """
    rows = bounded_sample(labelled.where("toxic in (0, 1)").select("doc_id", "text", "toxic"), "doc_id", most_rows)

    def count(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        owner, term, times = _term_counts(texts)
        # Each text also gets a term 0, so texts without words count as examples.
        owner = np.concatenate([owner, np.arange(len(texts))])
        return pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(owner)),
                                "toxic": batch.column("toxic").take(pa.array(owner)),
                                "term": pa.array(np.append(term, np.zeros(len(texts), np.uint64)).view(np.int64)),
                                "times": pa.array(np.append(times, np.ones(len(texts), np.int64)))})

    counts = materialize(rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"),
                                     F.col("text").cast("string").alias("text"))
                         .mapInArrow(over_texts(count), "doc_id long, toxic int, term long, times long"), "example-terms")
    total, toxic = counts.where("term = 0").agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = toxic / total if total else 0.0
    spread = max(share * (1 - share), 1e-9) ** 0.5
    chosen = (counts.where("term <> 0").groupBy("term").agg(F.count("*").alias("examples"), F.sum("toxic").alias("toxic"))
              .where(F.col("examples") >= LEAST_EXAMPLES)
              .withColumn("deviation", (F.col("toxic") - F.col("examples") * share)
                          / (F.sqrt("examples") * spread))
              .where((F.col("deviation") >= LEAST_DEVIATION) & (F.col("toxic") >= LEAST_SHARE * F.col("examples")))
              .orderBy(F.desc("deviation"), "term").limit(most_terms).select("term", "examples").toArrow())
    terms = chosen.column("term").to_numpy().astype(np.int64).view(np.uint64)
    weight = np.log((1 + total) / (1 + chosen.column("examples").to_numpy()))
    order = np.argsort(terms)
    terms, weight = terms[order], weight[order]
    vectors: dict[int, tuple[int, list[tuple[int, int]]]] = {}
    for row in counts.where(F.col("term").isin([0, *terms.view(np.int64).tolist()])).toArrow().to_pylist():
        vector = vectors.setdefault(row["doc_id"], (row["toxic"], []))[1]
        if row["term"]:
            vector.append((int(np.searchsorted(terms, np.uint64(row["term"] % (1 << 64)))), row["times"]))
    groups: dict[tuple, list[int]] = {}
    for doc_id, (label, vector) in sorted(vectors.items(), key=lambda item: (item[0] is None, item[0])):
        group = groups.setdefault(tuple(sorted(vector)), [0, 0, doc_id])
        group[0] += 1
        group[1] += label
    empty = groups.pop((), [0, 0, None])
    entries = sorted(groups.items())
    postings: list[list[tuple[int, float]]] = [[] for _ in terms]
    for number, (vector, _) in enumerate(entries):
        own = np.array([(1 + np.log(times)) * weight[term] for term, times in vector])
        for (term, _), value in zip(vector, own / np.linalg.norm(own)):
            postings[term].append((number, value))
    edges = np.arange(0, len(entries) + BLOCK, BLOCK)
    packed = []
    for posting in postings:
        numbers = np.array([n for n, _ in posting], np.int64)
        values = np.array([v for _, v in posting])
        starts = np.searchsorted(numbers, edges)
        packed.append((numbers, values, starts,
                       np.array([values[a:b].max(initial=0) for a, b in zip(starts, starts[1:])])))
    groups_of = np.array([group[:2] for _, group in entries]).reshape(-1, 2)
    index = ExampleIndex(terms, weight, share, (empty[1] + PRIOR_VOTES * share) / (empty[0] + PRIOR_VOTES),
                         groups_of[:, 0], groups_of[:, 1],
                         np.array([-1 if g[2] is None else g[2] for _, g in entries], np.int64), packed)
    # Each example is judged by the others, which shows how often a share of votes is right.
    cases = []
    for vector, (examples, toxic_ones, _) in entries:
        votes, toxic_votes, _ = index.votes(*zip(*vector))
        for label, count in ((1, toxic_ones), (0, examples - toxic_ones)):
            if count:
                cases.append((index.share(max(votes - 1, 0), max(toxic_votes - label, 0)), label, count))
    index.calibration = rising_means(*zip(*cases)) if cases else index.calibration
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex, threshold: float = 0.7) -> DataFrame:
    """Add score (0 to 1), predicted (1 from `threshold` on) and evidence to documents.

    `evidence` lists up to three of the nearest labelled documents.  Texts
    without an indexed term, NULL and empty ones among them, get the share of
    toxic examples among such texts and no evidence.  Only the text is looked
    at.  Other columns pass through, except earlier ones with these names.
    """
    added = ("score", "predicted", "evidence")
    rows = docs.select(*[F.col(f"`{c}`").cast("string").alias(c) if c == "text" else F.col(f"`{c}`")
                         for c in docs.columns if c not in added])
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        model = shared.value
        scores, evidence = [model.empty_score] * len(texts), [[] for _ in range(len(texts))]
        if len(model.terms):
            text, term = _terms(texts)
            at = np.minimum(np.searchsorted(model.terms, term), len(model.terms) - 1)
            known = np.flatnonzero(model.terms[at] == term)
            pairs, times = np.unique(text[known] * len(model.terms) + at[known], return_counts=True)
            owner, term = np.divmod(pairs, len(model.terms))
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            for low, high in zip(heads.tolist(), [*heads[1:].tolist(), len(owner)]):
                scores[owner[low]], evidence[owner[low]] = model.score(tuple(term[low:high].tolist()),
                                                                       tuple(times[low:high].tolist()))
        return pa.record_batch([*batch.columns, pa.array(scores, pa.float64()),
                                pa.array([int(s >= threshold) for s in scores], pa.int32()),
                                pa.array(evidence, pa.list_(pa.int64()))], names=[*batch.schema.names, *added])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(over_texts(score), f"{fields}, score double, predicted int, evidence array<long>")
