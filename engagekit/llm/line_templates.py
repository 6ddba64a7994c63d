"""Drop lines whose template recurs across documents.

Lines are parsed down a tree of fixed depth: number of words, then leading
words, then a template of the rest.  Words with digits are variable fields and
match any other such word.  Long lines get two more templates, which leave out
every second word after the leading ones, so one variable word cannot hide a
recurring line.  Templates are hashes, so counting them is one grouping and no
branch of the tree is held in a task.

Copies and edited copies of one document share lines without those lines being
boilerplate.  Documents are therefore counted by *family*: copies mostly agree
in how their other lines begin, and a family is the two smallest hashes of
these beginnings.  A template is dropped if it occurs in enough families and
these make up a fair part of its documents.  A much-copied document must not save
a line that recurs elsewhere, so a template also goes if this holds for the
different texts that have nothing in common with its largest family.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.textbatch import SPACED_WORDS, Texts, Words, cut, mix, over_texts, span_hash
from engagekit.settings import materialize

LEADING_WORDS = 3
# Shorter lines say too little to be told from chance repeats.
LEAST_WORDS = 3
# Lines of this many words also get templates that leave out every second word.
LONG_LINE = 12

_FIELD = np.uint64(0xA0761D6478BD642F)
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


def _lines(texts: Texts) -> tuple[np.ndarray, Words, np.ndarray]:
    """Words with variable fields blanked, by line: text of each line, its words, number of fields."""
    breaks = np.flatnonzero(texts.data == 10)
    # A line ends at its break or at its text's end, so every text has one line at least.
    ends = np.sort(np.concatenate([breaks + 1, texts.offsets[1:]]), kind="stable")
    lines = Texts(texts.data, np.concatenate([[0], ends]))
    weights = SPACED_WORDS[texts.data]
    start, end, first = cut(lines, weights != 0)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[texts.data])])
    field = digits[end] > digits[start]
    hashes = np.where(field, _FIELD, span_hash(weights, start, end))
    fields = np.concatenate([[0], np.cumsum(field)])
    # Each text owns its breaks and one end; equal ends of empty texts keep their order.
    owned = np.diff(np.searchsorted(breaks, texts.offsets)) + 1
    return np.repeat(np.arange(len(texts)), owned), Words(start, end, hashes, first), np.diff(fields[first])


def _templates(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, line number, template and family of every line; lines may have three templates.

    Lines of fewer than LEAST_WORDS words have none, and neither have lines
    that are mostly variable fields, such as a row of numbers.
    """
    owner, words, fields = _lines(texts)
    begin, end = words.first[:-1], words.first[1:]
    count = end - begin
    number = np.arange(len(owner)) - np.searchsorted(owner, owner)
    lead = np.minimum(begin + LEADING_WORDS, end)
    leading = span_hash(words.hash, begin, lead)
    branch = mix(leading + count.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    usable = (count >= LEAST_WORDS) & (2 * fields <= count)
    found = [(np.flatnonzero(usable), mix(branch ^ span_hash(words.hash, lead, end)))]
    place = np.arange(len(words)) - np.repeat(begin, count)
    for side in range(2):
        half = span_hash(np.where(place % 2 == side, words.hash, np.uint64(1)), lead, end)
        found.append((np.flatnonzero(usable & (count >= LONG_LINE)), mix(branch + half + np.uint64(side + 1))))
    at = np.concatenate([lines for lines, _ in found])
    template = np.concatenate([keys[lines] for lines, keys in found])
    one, other = (_half(found) for found in _families(owner, mix(leading), count > 0))
    return owner[at], number[at], template, (one << np.uint64(32) | other)[at]


def _half(hashes: np.ndarray) -> np.ndarray:
    """The upper 32 bits; only 0 gives 0."""
    return np.maximum(hashes >> np.uint64(32), (hashes > 0).astype(np.uint64))


def _families(owner: np.ndarray, leading: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line, the two smallest beginnings among its text's other lines; 0 where there is none."""
    if not len(owner):
        return leading, leading
    lines = np.flatnonzero(counted)
    lines = lines[np.lexsort((leading[lines], owner[lines]))]
    text, low = owner[lines], leading[lines]
    fresh = np.ones(len(lines), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (low[1:] != low[:-1])
    text, low = np.append(text[fresh], [-1] * 3), np.append(low[fresh], [np.uint64(0)] * 3)
    begin = np.searchsorted(text[:-3], owner)
    first, second, third = (np.where(text[begin + i] == owner, low[begin + i], np.uint64(0)) for i in range(3))
    one = np.where(first == leading, second, first)
    other = np.where((first == leading) | (second == leading), third, second)
    return one, other


def line_templates(docs: DataFrame) -> DataFrame:
    """Every line's templates: doc_id, copy (a hash of the text), line (from 0), template and family.

    Every line is moved at least once, so the two hashes of a family share one number, 32 bits each.
    """

    def rows(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        owner, number, template, family = _templates(texts)
        return pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(owner)),
                                "copy": batch.column("copy").take(pa.array(owner)),
                                "line": pa.array(number.astype(np.int32)),
                                "template": pa.array(template.view(np.int64)),
                                "family": pa.array(family.view(np.int64))})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.xxhash64(F.col("text").cast("string")).alias("copy"))
            .mapInArrow(over_texts(rows), "doc_id long, copy long, line int, template long, family long"))


def _recurring(lines: DataFrame, min_families: int, min_part: float) -> DataFrame:
    """Templates that recur across unrelated texts."""
    copies = lines.groupBy("template", "family", "copy").agg(F.count_distinct("doc_id").alias("documents"))
    families = (copies.groupBy("template", "family").agg(F.count("*").alias("texts"), F.sum("documents").alias("documents"))
                .select("template", F.shiftrightunsigned("family", 32).alias("one"),
                        F.col("family").bitwiseAND(0xFFFFFFFF).alias("other"), "texts", "documents"))
    totals = (families.groupBy("template")
              .agg(F.count("*").alias("families"), F.sum("documents").alias("documents"),
                   F.max(F.struct("documents", "one", "other")).alias("largest"))
              .where(F.col("families") >= min_families))
    varied = F.col("families") >= min_part * F.col("documents")
    related = F.expr("(one = largest.one and other = largest.other) or (one != 0 and one in (largest.one, largest.other))"
                     " or (other != 0 and other in (largest.one, largest.other))")
    # `edited` copies share one of the two hashes.  If edits strike both alike, a quarter of this many copies share none.
    strays = F.col("edited") * F.col("edited") / F.col("largest.documents")
    apart = (families.join(totals.where(~varied).select("template", "largest"), "template")
             .groupBy("template", "largest")
             .agg(F.count_if(~related).alias("families"), F.sum(F.when(related, 0).otherwise(F.col("texts"))).alias("texts"),
                  (F.sum(F.when(related, F.col("documents")).otherwise(0)) - F.col("largest.documents")).alias("edited"))
             .where((F.col("families") >= min_part * F.col("texts")) & (F.col("families") >= min_families + strays)))
    return totals.where(varied).select("template").union(apart.select("template"))


def drop_recurring_lines(docs: DataFrame, min_families: int = 3, min_part: float = 0.4) -> DataFrame:
    """Documents without the lines whose template recurs, and n_dropped, the number of lines taken out.

    A template recurs if it occurs in at least `min_families` families of
    documents and there is a family for every 1 / `min_part` documents or
    fewer, or for as many different texts apart from the largest family.  All its lines go, the first one too.  Other lines stay as they
    are, in order; a NULL or empty text is left alone.  Rows that repeat a
    doc_id lose a line number only if each row's own line recurs.  All other
    columns pass through, except an earlier n_dropped.
    """
    docs = docs.drop("n_dropped")
    lines = materialize(line_templates(docs), "line-templates")
    # Nearly all templates occur once or twice; only half of their hashes is moved to leave these out.
    half = F.shiftrightunsigned("template", 32)
    often = materialize(lines.groupBy(half.alias("half")).count().where(F.col("count") >= min_families).select("half"), "frequent-templates")
    lines = materialize(lines.join(often, half == F.col("half"), "left_semi"), "frequent-lines")
    dropped = (lines.select("doc_id", "line", "template").join(_recurring(lines, min_families, min_part), "template")
               .groupBy("doc_id").agg(F.collect_set("line").alias("dropped")))
    kept = F.expr("array_join(filter(split(d.text, '\\n', -1), (x, i) -> not array_contains(r.dropped, i)), '\\n')")
    columns = [F.when(F.col("r.dropped").isNull(), F.col("d.text")).otherwise(kept).alias("text") if c == "text"
               else F.col(f"d.`{c}`") for c in docs.columns]
    return (docs.alias("d").join(dropped.alias("r"), F.expr("cast(d.doc_id as bigint) = r.doc_id"), "left")
            .select(*columns, F.coalesce(F.size("r.dropped"), F.lit(0)).alias("n_dropped")))
