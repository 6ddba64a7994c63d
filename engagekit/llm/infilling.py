"""Fill-in-the-middle training texts: each document is cut in three and its middle moved to the end.

Cuts fall between units (lines or sentences).  A wavelet matrix over the
classes of a text's bytes answers how many bytes of a class precede a place.
Ranks of the classes that end a unit add up to the number of units before a
place, bisection on that sum finds the place after a given unit, and the rank
of the bytes that continue a letter turns places into code points.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.textbatch import Texts, over_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of UTF-8 bytes, two bits each.
_OTHER, _CONTINUES, _LINE_END, _STOP = range(4)
_CLASSES = np.full(256, _OTHER, np.uint8)
_CLASSES[0x80:0xC0] = _CONTINUES
_CLASSES[ord("\n")] = _LINE_END
_CLASSES[[ord(letter) for letter in ".!?"]] = _STOP
# Which classes end a unit.
UNITS = {"lines": (_LINE_END,), "sentences": (_LINE_END, _STOP)}


class BitRanks:
    """Bits in words of 64, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        ones = np.bitwise_count(self.words)
        self.before = np.cumsum(ones, dtype=np.int64) - ones

    def ones(self, places: np.ndarray) -> np.ndarray:
        """How many ones precede each place."""
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class WaveletMatrix:
    """Ranks of small numbers, one row of bits per binary digit, highest first."""

    def __init__(self, values: np.ndarray, digits: int = 2):
        self.rows: list[tuple[int, BitRanks, int]] = []
        for digit in reversed(range(digits)):
            ones = (values >> digit & 1).astype(bool)
            self.rows.append((digit, BitRanks(ones), len(ones) - int(ones.sum())))
            # The next row holds the values with a zero here first, each half in its old order.
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, places: np.ndarray) -> np.ndarray:
        """How often `value` occurs before each place."""
        begin = np.zeros_like(places)
        for digit, bits, zeros in self.rows:
            if value >> digit & 1:
                begin, places = zeros + bits.ones(begin), zeros + bits.ones(places)
            else:
                begin, places = begin - bits.ones(begin), places - bits.ones(places)
        return places - begin


class UnitCuts:
    """Numbers of units in texts, and the places after given units."""

    def __init__(self, texts: Texts, unit: str):
        self.matrix = WaveletMatrix(_CLASSES[texts.data])
        self.ends = UNITS[unit]
        self.begin, self.end = texts.offsets[:-1], texts.offsets[1:]
        self.closed = self.units(self.begin, self.end)
        last = _CLASSES[texts.data[np.maximum(self.end - 1, 0)]] if len(texts.data) else np.zeros(len(texts), np.uint8)
        # Letters after the last end mark are a unit too.
        self.count = self.closed + ((self.end > self.begin) & ~np.isin(last, self.ends))

    def units(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """How many unit ends lie between two places."""
        return sum(self.matrix.rank(kind, high) - self.matrix.rank(kind, low) for kind in self.ends)

    def letters(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """How many code points lie between two places."""
        return high - low - self.matrix.rank(_CONTINUES, high) + self.matrix.rank(_CONTINUES, low)

    def after(self, number: np.ndarray) -> np.ndarray:
        """The first place of each text that has `number` units before it."""
        low, high = self.begin.copy(), self.end.copy()
        while (low < high).any():
            middle = (low + high) >> 1
            enough = self.units(self.begin, middle) >= number
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return np.where(number > self.closed, self.end, low)


def fill_in_middle(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50,
                   unit: str = "lines") -> DataFrame:
    """Each text with its middle moved to the end: doc_id, n, form, prefix_chars, middle_chars, output.

    `n` is the number of units.  Two places between units are drawn from a hash of `seed` and
    doc_id; `share` percent of the documents are transformed, `suffix_first` percent of those with
    the suffix before the prefix (form spm, else psm).  The rest stay as they are (form plain,
    lengths NULL), and so do empty texts and texts that hold one of the marks <P>, <S> and <M>.

    A NULL text counts as empty and a NULL doc_id as an empty one.  Repeated rows stay and are cut
    alike, other columns are left out, and an empty table gives an empty one.
    """

    def transform(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        cuts = UnitCuts(texts, unit)
        draws = np.array([[int(digest[at:at + 8], 16) for at in (0, 8, 16, 24)] for digest in (
            hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
            for key in batch.column("doc_id").to_pylist())], np.int64)
        drawn = draws[:, :2] % (cuts.count + 1)[:, None]
        first, second = cuts.after(drawn.min(axis=1)), cuts.after(drawn.max(axis=1))
        data = texts.data.tobytes()
        forms, outputs = [], []
        for begin, end, one, two, (_, _, chosen, order) in zip(
                cuts.begin.tolist(), cuts.end.tolist(), first.tolist(), second.tolist(), draws.tolist()):
            text = data[begin:end]
            if not text or chosen % 100 >= share or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                forms.append("plain")
                outputs.append(text)
                continue
            prefix = PREFIX.encode() + data[begin:one]
            suffix = SUFFIX.encode() + data[two:end]
            forms.append("spm" if order % 100 < suffix_first else "psm")
            outputs.append((suffix + prefix if forms[-1] == "spm" else prefix + suffix)
                           + MIDDLE.encode() + data[one:two])
        plain = np.array([form == "plain" for form in forms], bool)
        return pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n": pa.array(cuts.count, pa.int64()),
            "form": forms,
            "prefix_chars": pa.array(cuts.letters(cuts.begin, first), pa.int64(), mask=plain),
            "middle_chars": pa.array(cuts.letters(first, second), pa.int64(), mask=plain),
            "output": pa.array(outputs, pa.binary()).cast(pa.string()),
        })

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(over_texts(transform), "doc_id long, n long, form string, prefix_chars long, "
                                                  "middle_chars long, output string")


def restored(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The text that a fill-in-the-middle output was made from."""
    output = F.col(output) if isinstance(output, str) else output
    form = F.col(form) if isinstance(form, str) else form
    # Empty, then the three parts in the order of their marks.
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(output))
