"""The masked model: probabilities that add up, and better guesses than word frequency on unseen texts."""

import random

import numpy as np
import pyarrow as pa

from engagekit.llm import masked_model
from engagekit.llm.masked_model import OTHER, fit_masked_model, score_documents
from engagekit.llm.textbatch import PLAIN_WORDS, as_texts, split_words

SCHEMA = "doc_id long, text string, score string"


def _sentences(draw, count):
    """Texts of a made-up grammar: each kind of word follows another, and rare names come in between."""
    kinds = [[f"{start}{i}" for i in range(12)] for start in ("na", "ve", "ob", "ad")]
    return [" ".join(draw.choice(kinds[i % 4]) if draw.random() > 0.02 else f"name{draw.randrange(10 ** 6)}"
                     for i in range(draw.randint(20, 60))) for _ in range(count)]


def test_probabilities_add_up_and_beat_word_frequency(spark):
    texts = _sentences(random.Random(1), 600)
    model = fit_masked_model(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts[:500])], SCHEMA))
    every = np.arange(model.edge, dtype=np.int32)
    for around in ([1, 2, 3, 4], [model.edge] * 4, [OTHER, 5, 1, model.edge]):
        logs = model.word_logs(np.tile(np.array(around, np.int32), (len(every), 1)), every)
        assert abs(np.exp(logs.astype(float)).sum() - 1) < 1e-3
    # A byte's successors, the word's end among them, share a probability of 1 too.
    assert np.allclose(np.exp(model.spelling).reshape(257, 257).sum(axis=1), 1)

    learned, unseen = (model.look_up(split_words(as_texts(pa.array(part)), PLAIN_WORDS)) for part in (texts[:500], texts[500:]))
    share = (np.bincount(learned, minlength=len(every)) + 0.5) / (len(learned) + 0.5 * len(every))
    words = split_words(as_texts(pa.array(texts[500:])), PLAIN_WORDS)
    _, logs = model.logs(as_texts(pa.array(texts[500:])))
    known = unseen != OTHER
    assert len(words) == len(logs) and logs[known].mean() > np.log(share[unseen[known]]).mean() + 0.8


def test_learns_from_every_word_not_only_the_first_windows(spark, monkeypatch):
    monkeypatch.setattr(masked_model, "WINDOWS_PER_ROOT", 0)
    texts = _sentences(random.Random(2), 500)
    docs = spark.createDataFrame([(i, " ".join(texts), None) for i in range(60)], SCHEMA).coalesce(2)
    model = fit_masked_model(docs)
    words, logs = model.logs(as_texts(pa.array(texts)))
    numbers = model.look_up(words)
    share = np.bincount(numbers) / len(numbers)
    known = numbers != OTHER
    assert logs[known].mean() > np.log(share[numbers[known]]).mean() + 0.5


def test_odd_texts(spark):
    rows = [(1, None, "x"), (2, "", None), (3, " .\n", "x"), (None, "na1 ve1", "x"), (5, "ZZ", "x"), (5, "zz", "x"),
            (6, "na1 " * 200_000, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    empty = docs.where("doc_id > 9")
    for model in (fit_masked_model(docs), fit_masked_model(empty)):
        found = score_documents(docs, model).collect()
        assert len(found) == 7 and score_documents(empty, model).count() == 0
        assert all(r.score is None and r.log_likelihood == 0 for r in found if r.doc_id in (1, 2, 3))
        assert all(np.isfinite(r.score) and r.score < 0 for r in found if r.doc_id not in (1, 2, 3))
        assert len({r.score for r in found if r.doc_id == 5}) == 1
