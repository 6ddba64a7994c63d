"""Language identification with a Bloom filter whose slots hold a bit per language.

Each language's frequent four-byte n-grams are put into one filter.  A slot is
a bitmask of languages, so two look-ups return every language that contains an
n-gram at once.  A text's hits are counted per language and corrected for the
filter's false positives; the language with most hits wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.sampling import bounded_sample_per_label
from engagekit.llm.textbatch import Texts, over_texts

UNDETERMINED = "und"
GRAM = 4
SLOT_BITS = 20
# An n-gram belongs to a language if it makes up this share of the language's n-grams ...
LEAST_SHARE = 2e-5
# ... and at least this part of its share in the language that uses it most.
LEAST_RATIO = 0.2

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLD = np.where(_LETTER, np.arange(256), 32).astype(np.uint8)
_FOLD[65:91] = np.arange(97, 123)


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram codes of all texts with at least three letters or spaces between letters, and their texts."""
    folded = _FOLD[texts.data]
    if len(folded) < GRAM:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    count = len(folded) - GRAM + 1
    codes = np.zeros(count, np.uint32)
    blanks = np.zeros(count, np.uint8)
    for place in range(GRAM):
        part = folded[place:place + count]
        codes |= part.astype(np.uint32) << np.uint32(8 * place)
        blanks += part == 32
    whole = blanks < 2
    for end in texts.offsets[1:-1].tolist():
        whole[max(0, end - GRAM + 1):end] = False
    at = np.flatnonzero(whole)
    return codes[at], np.searchsorted(texts.offsets, at, side="right") - 1


def _slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint32(32 - SLOT_BITS)
    return codes * np.uint32(2654435761) >> shift, (codes ^ codes >> np.uint32(15)) * np.uint32(2246822519) >> shift


@dataclass
class LanguageModel:
    """The filter: one plane of slots for every eight languages."""

    languages: list[str]
    planes: np.ndarray
    false_positive: np.ndarray
    fallback: str

    def predict(self, texts: Texts) -> tuple[list[str], np.ndarray]:
        """Language and score of each text that has a letter.

        The score is the share of the text's n-grams that the language
        contains, beyond what false positives explain.
        """
        codes, owner = _grams(texts)
        total = np.bincount(owner, minlength=len(texts)).astype(np.float64)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        first, second = _slots(codes)
        bits = np.arange(256)[:, None] >> np.arange(8) & 1
        hits = np.concatenate([
            np.bincount(owner * 256 + (plane[first] & plane[second]), minlength=256 * len(texts))
            .reshape(-1, 256) @ bits for plane in self.planes], axis=1)[:, :len(self.languages)]
        chance = total[:, None] * self.false_positive
        share = np.clip((hits - chance) / np.maximum(total[:, None] - chance, 1), 0, 1)
        best = share.argmax(axis=1)
        score = share[np.arange(len(texts)), best]
        return [self.languages[b] if s > 0 else self.fallback for b, s in zip(best, score)], score


def fit_languages(docs: DataFrame, most_rows: int = 20_000) -> LanguageModel:
    """Learn the filter from text and non-NULL lang of at most about `most_rows` documents a language.

    A language with fewer documents is learned from all of them, however many others there are.
    The n-grams brought to the driver are bounded: at most 1 / LEAST_SHARE
    of them can pass the least share in each language.
    """
    rows = bounded_sample_per_label(docs.where("lang is not null and text is not null").select("doc_id", "text", "lang"),
                                    "doc_id", "lang", most_rows)

    def count(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        codes, owner = _grams(texts)
        names, index = np.unique(np.array(batch.column("lang").to_pylist(), dtype=object), return_inverse=True)
        found, times = np.unique(index[owner].astype(np.uint64) << np.uint64(32) | codes, return_counts=True)
        return pa.record_batch({"lang": pa.array(names[(found >> np.uint64(32)).astype(int)], pa.string()),
                                "gram": pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                                "times": pa.array(times)})

    grams = (rows.mapInArrow(over_texts(count), "lang string, gram long, times long")
             .groupBy("lang", "gram").agg(F.sum("times").alias("times")))
    totals = grams.groupBy("lang").agg(F.sum("times").alias("total"))
    shares = (grams.join(F.broadcast(totals), "lang").withColumn("share", F.col("times") / F.col("total"))
              .where(F.col("share") >= LEAST_SHARE))
    highest = shares.groupBy("gram").agg(F.max("share").alias("highest"))
    kept = shares.join(highest, "gram").where(F.col("share") >= LEAST_RATIO * F.col("highest")).select("lang", "gram", "total")
    found = kept.toArrow()
    names = np.array(found.column("lang").to_pylist(), dtype=object)
    languages = sorted({*names})
    planes = np.zeros((max(1, -(-len(languages) // 8)), 1 << SLOT_BITS), np.uint8)
    rates = np.zeros(len(languages))
    codes = found.column("gram").to_numpy().astype(np.uint32)
    for i, name in enumerate(languages):
        for slots in _slots(codes[names == name]):
            planes[i // 8][slots] |= np.uint8(1 << i % 8)
        rates[i] = ((planes[i // 8] >> i % 8 & 1).mean()) ** 2
    sizes = dict(zip(names.tolist(), found.column("total").to_pylist()))
    return LanguageModel(languages, planes, rates, max(languages, key=sizes.get, default=UNDETERMINED))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score to documents; `und` with score 0 where text is NULL or has no letter.

    Only the text is looked at.  Texts with letters but no known n-gram get
    the language with most text in the sample, with score 0.  All other
    columns pass through, except earlier ones named lang_pred or score.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        found, score = shared.value.predict(texts)
        total = np.concatenate([[0], np.cumsum(_LETTER[texts.data] & (texts.data < 128))])
        plain = total[texts.offsets[1:]] > total[texts.offsets[:-1]]
        for i in np.flatnonzero(~plain).tolist():
            if not any(map(str.isalpha, batch.column("text")[i].as_py() or "")):
                found[i], score[i] = UNDETERMINED, 0.0
        return pa.record_batch([*batch.columns, pa.array(found, pa.string()), pa.array(score)],
                               names=[*batch.schema.names, "lang_pred", "score"])

    rows = docs.select(*[F.col(f"`{c}`").cast("string").alias(c) if c == "text" else F.col(f"`{c}`") for c in columns])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(over_texts(predict), f"{fields}, lang_pred string, score double")
