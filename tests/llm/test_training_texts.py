"""Packing, fill-in-the-middle and periodic runs against brute force, on rows made up here."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from engagekit.llm.bpe import VOCABULARY
from engagekit.llm.infilling import UNITS, UnitCuts, WaveletMatrix, fill_in_middle, restored
from engagekit.llm.packing import pack_sequences, place, token_pieces
from engagekit.llm.periodic_runs import collapse_runs, find_runs
from engagekit.llm.textbatch import as_texts

DOCS = "doc_id long, text string, output string, length int"


def _odd_rows():
    """NULLs in every column, empty, blank and long texts, repeated rows, and columns with clashing names."""
    long = "word é\n" * 40_000
    return [(1, None, "x", 1), (2, "", None, 2), (3, " \n\t ", "x", None), (4, long, "x", 1), (4, long, "x", 1),
            (None, "a text\nwithout an id", "x", 1), (5, "<P>a\nb", "x", 1), (6, "\n\n\n", "x", 1), (7, "ß€😀\nß", "x", 1)]


def _runs(words, least, repeats):
    """All runs by trying every period."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, repeats * period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted((start, period, end) for (start, end), period in found.items())


def _periodic(draw):
    words = []
    for _ in range(draw.randint(0, 5)):
        kinds = draw.choice([1, 2, 3, 50, 1000])
        block = [draw.randrange(kinds) for _ in range(draw.randint(1, draw.choice([3, 10, 40, 120])))]
        if draw.random() < 0.4:
            block = block[:max(1, len(block) // 5)] * 4 + [7]
        words += (block * draw.randint(1, 9))[:draw.randint(1, 600)]
        words += [draw.randrange(kinds) for _ in range(draw.randint(0, 30))]
    return words


@pytest.mark.parametrize("least, repeats", [(24, 3), (3, 3), (40, 5)])
def test_runs_equal_brute_force(least, repeats):
    draw = random.Random(least)
    for _ in range(60):
        texts = [_periodic(draw) for _ in range(draw.randint(1, 4))]
        first = np.cumsum([0] + [len(text) for text in texts])
        start, end, period = find_runs(np.array(sum(texts, []), np.uint64), first, least, repeats)
        assert [*zip(start.tolist(), period.tolist(), end.tolist())] == [
            (a + at, p, b + at) for text, at in zip(texts, first.tolist()) for a, p, b in _runs(text, least, repeats)]


def test_runs_of_words_whose_hashes_collide():
    # Equal under any polynomial hash modulo 2 ** 64, but different words.
    one = [0]
    while len(one) < 2048:
        one += [1 - word for word in one]
    words = one + [1 - word for word in one] + one * 3
    start, end, period = find_runs(np.array(words, np.uint64), np.array([0, len(words)]))
    assert [*zip(start.tolist(), period.tolist(), end.tolist())] == _runs(words, 24, 3)


def test_repeats_are_collapsed(spark):
    text = "start " + "one two\tthree\n" * 20 + "end"
    rows = spark.createDataFrame([(10, text, None, 0), *_odd_rows()], DOCS)
    found = collapse_runs(rows).collect()
    assert len(found) == 10
    by_id = {r.doc_id: r for r in found}
    assert [tuple(run) for run in by_id[10].runs] == [(1, 60, 3)] and by_id[10].collapsed == "start one two three end"
    assert [tuple(run) for run in by_id[4].runs] == [(0, 80_000, 2)] and by_id[4].collapsed == "word é"
    assert all((by_id[i].n_words, by_id[i].runs, by_id[i].collapsed) == (0, [], "") for i in (1, 2, 3, 6))
    assert collapse_runs(rows.where("doc_id > 99")).count() == 0


def test_ranks_equal_counts():
    draw = np.random.default_rng(1)
    for size in (0, 1, 63, 64, 65, 1000):
        values = draw.integers(0, 4, size).astype(np.uint8)
        matrix, places = WaveletMatrix(values), np.arange(size + 1)
        for value in range(4):
            assert matrix.rank(value, places).tolist() == [int((values[:i] == value).sum()) for i in places]


@pytest.mark.parametrize("unit, pattern", [("lines", r"[^\n]*\n|[^\n]+"), ("sentences", r"[^\n.!?]*[\n.!?]|[^\n.!?]+")])
def test_cuts_fall_between_units(unit, pattern):
    import pyarrow as pa
    draw = random.Random(2)
    texts = ["".join(draw.choices("aé😀 \n.?", k=draw.randint(0, 40))) for _ in range(300)]
    cuts = UnitCuts(as_texts(pa.array(texts)), unit)
    units = [re.findall(pattern, text) for text in texts]
    assert unit in UNITS and cuts.count.tolist() == [len(parts) for parts in units]
    number = np.array([draw.randint(0, len(parts)) for parts in units])
    after = cuts.after(number)
    assert cuts.letters(cuts.begin, after).tolist() == [len("".join(p[:n])) for p, n in zip(units, number.tolist())]


def test_infilled_texts_are_rebuilt(spark):
    draw = random.Random(3)
    texts = {i: "".join(draw.choices("ab<P>S\né", k=draw.randint(0, 60))) for i in range(20, 400)}
    rows = spark.createDataFrame([(i, text, None, 0) for i, text in texts.items()] + _odd_rows(), DOCS)
    found = fill_in_middle(rows, share=80).withColumn("rebuilt", restored()).collect()
    texts |= {row[0]: row[1] or "" for row in _odd_rows()}
    assert len(found) == 389 and {r.form for r in found} == {"plain", "psm", "spm"}
    for row in found:
        text = texts[row.doc_id]
        assert row.rebuilt == text and row.n == len(re.findall(r"[^\n]*\n|[^\n]+", text))
        if row.form == "plain":
            assert row.output == text and row.prefix_chars is None
            continue
        prefix, middle = text[:row.prefix_chars], text[row.prefix_chars:][:row.middle_chars]
        suffix = text[row.prefix_chars + row.middle_chars:]
        assert row.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if row.form == "psm"
                              else f"<S>{suffix}<P>{prefix}<M>{middle}")
        assert not prefix or prefix.endswith("\n") or prefix == text
    assert fill_in_middle(rows.where("doc_id > 999")).count() == 0


def _squares(gaps):
    return sum(gaps.count(gap) ** 2 for gap in {*gaps} - {0})


def test_every_piece_makes_the_squares_smallest():
    draw, limit = np.random.default_rng(4), 20
    lengths = draw.integers(1, limit + 1, 200)
    sequence, offset, _ = place(lengths, limit)
    gaps: dict[int, int] = {}
    for at in np.argsort(-lengths, kind="stable").tolist():
        size, chosen = int(lengths[at]), int(sequence[at])
        choices = [_squares([*gaps.values(), limit - size])]
        choices += [_squares([gap - size * (i == j) for j, gap in gaps.items()]) for i, gap in gaps.items() if gap >= size]
        assert offset[at] == limit - gaps.get(chosen, limit)
        gaps[chosen] = gaps.get(chosen, limit) - size
        assert gaps[chosen] >= 0 and _squares([*gaps.values()]) == min(choices)


@pytest.mark.parametrize("group", [10_000, 150])
def test_packed_pieces_fill_sequences(spark, group):
    draw = random.Random(5)
    rows = [(i // 2, min(100, 1 + int(draw.expovariate(1 / 30))), "x") for i in range(3_000)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, offset string")
    found = pack_sequences(pieces, 100, group).collect()
    assert sorted((r.doc_id, r.length) for r in found) == sorted(row[:2] for row in rows)
    held = defaultdict(list)
    for row in found:
        held[row.sequence_id].append((row.offset, row.length))
    for places in held.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 100
    assert len(held) <= 1.02 * sum(row[1] for row in rows) / 100 + 1
    assert pack_sequences(pieces.where("length > 100"), 100).count() == 0


def test_equal_lengths_that_fill_nothing_are_packed(spark):
    found = pack_sequences(spark.range(500).select("id", F.lit(60).alias("length")), 100, 100).collect()
    assert len({r.sequence_id for r in found}) == 500


def test_pieces_hold_the_ids_of_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = spark.createDataFrame(_odd_rows(), DOCS)
    found = defaultdict(list)
    for row in token_pieces(docs, 1000, keep_ids=True).collect():
        assert row.start == 1000 * row.piece and row.length == len(row.token_ids)
        found[row.doc_id].append((row.start, row.token_ids))
    for key, text, *_ in _odd_rows():
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        parts = [(at, ids[at:at + 1000]) for at in range(0, len(ids), 1000)]
        assert sorted(found[key]) == sorted(parts * (2 if key == 4 else 1))


def test_form_depends_on_seed_and_id_only(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc", None, 0) for i in range(50)], DOCS)
    forms = {r.doc_id: r.form for r in fill_in_middle(docs, seed=3).collect()}
    for key, form in forms.items():
        digest = hashlib.sha256(f"3:{key}".encode()).hexdigest()
        assert form == ("spm" if int(digest[24:32], 16) % 100 < 50 else "psm")
