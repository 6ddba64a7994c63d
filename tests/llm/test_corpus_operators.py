"""Corpus operators against brute force, round trips and held-out accuracy, on rows made up here."""

import base64
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from engagekit.llm import personal_data
from engagekit.llm.bpe import VOCABULARY, Spelling, WordBpe, encode_documents
from engagekit.llm.decontamination import find_benchmark_items
from engagekit.llm.language import fit_languages, predict_languages
from engagekit.llm.line_templates import drop_recurring_lines, line_templates
from engagekit.llm.masked_model import fit_masked_model, score_documents
from engagekit.llm.near_duplicates import near_duplicate_groups
from engagekit.llm.toxicity import fit_examples, score_toxicity
from engagekit.llm.vector_search import nearest_vectors
from engagekit.llm.warc import read_archives, write_archives
from engagekit.settings import new_output_dir

DOCS = "doc_id long, text string, score string, node int"


def _words(draw, count, letters="abcdefghij"):
    return ["".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(count)]


def _odd_rows():
    """NULLs in every column, empty, blank and long texts, repeated rows, and columns with clashing names."""
    draw = random.Random(1)
    long = " ".join(_words(draw, 30_000))
    return [(1, None, "x", 1), (2, "", None, 2), (3, " \n\t ", "x", None), (4, long, "x", 1), (4, long, "x", 1),
            (5, "one", "x", 1), (None, "a text without an id", "x", 1), (6, "12 34 5.6", "x", 1), (7, "é ß", "x", 1)]


def _documents(draw, count=60):
    rows = []
    for number in range(count):
        text = _words(draw, draw.randint(1, 80))
        rows.append(" ".join(text))
        for _ in range(draw.randint(0, 3)):
            copy = list(text)
            for _ in range(draw.randint(0, max(1, len(text) // 12))):
                copy[draw.randrange(len(copy))] = "new"
            rows.append(" ".join(copy).title())
    return [(number, text, None, 0) for number, text in enumerate(rows)]


def test_near_duplicates_equal_brute_force(spark):
    rows = _documents(random.Random(2))
    sets = []
    for _, text, *_ in rows:
        words = text.lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))})
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 75 * len(one | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}


def test_pairs_are_found_among_documents_that_share_a_template(spark):
    # Documents of one template are about 0.73 alike; every tenth has a partner that is a little closer.
    draw, rows, partners = random.Random(31), [], 0
    template = [f"t{i}" for i in range(350)]
    for number in range(1500):
        own = [f"w{draw.randrange(10 ** 9)}" for _ in range(61)]
        rows.append(" ".join(template + own))
        if number % 10 == 0:
            rows.append(" ".join(template + own[:5] + [f"w{draw.randrange(10 ** 9)}" for _ in range(56)]))
            partners += 1
    sets = [{tuple(text.split()[i:i + 5]) for i in range(len(text.split()) - 4)} for text in rows[:3]]
    assert len(sets[0] & sets[1]) / len(sets[0] | sets[1]) > 0.75 > len(sets[0] & sets[2]) / len(sets[0] | sets[2]) > 0.7
    found = near_duplicate_groups(spark.createDataFrame([(i, text, None, 0) for i, text in enumerate(rows)], DOCS))
    assert found.where("not kept").count() == partners


def test_near_duplicates_of_odd_rows(spark):
    found = near_duplicate_groups(spark.createDataFrame(_odd_rows(), DOCS)).collect()
    assert len(found) == 9 and all(r.kept for r in found if r.doc_id is not None)
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id in (1, 2, 3, 5)} == {1: 0, 2: 0, 3: 0, 5: 1}


def test_language_of_held_out_texts(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(_words(draw, 30, "abcdefgh" if i % 2 else "mnopqrst")), "ab" if i % 2 else "mn")
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 120"))
    found = predict_languages(docs.where("doc_id >= 120"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in predict_languages(spark.createDataFrame(_odd_rows(), DOCS), model).collect()}
    assert {i for i, lang in odd.items() if lang == "und"} == {1, 2, 3, 6}


def test_rare_languages_are_learned_beside_large_ones(spark):
    draw = random.Random(13)
    rows = [(i, " ".join(_words(draw, 30)), "common") for i in range(3_000)]
    rows += [(5_000 + i, " ".join(_words(draw, 30, "uvwxyz")), f"rare{i % 2}") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs, 50)
    assert model.languages == ["common", "rare0", "rare1"]
    found = predict_languages(docs.where("doc_id >= 5000"), model).collect()
    assert all(r.lang_pred == r.lang and r.score > 0.5 for r in found)


def test_encoding_equals_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    library = tokenizers.Tokenizer.from_file(path)
    draw = random.Random(4)
    texts = ["", "ΣΑΣ İ ½Ⅷ", "x\x1cy", "a<|endoftext|>b <|ENDOFTEXT|>", "it's I'LL 日本語 😀", "é é", "ab" * 2000]
    texts += ["".join(draw.choices("aeiounthsr bcdlmé'!.,-12\tTHEß", k=40)) for _ in range(300)]
    found = encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    for row in found:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_long_words_with_equal_hashes_are_told_apart(spark):
    # Two words of 1,024 letters whose polynomial hash modulo 2 ** 64 is the same, whatever its base.
    word = "a"
    while len(word) < 1024:
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    texts = {1: word, 2: other, 3: f"{word} {other}"}
    docs = spark.createDataFrame([*texts.items(), (3, texts[3]), (4, None)], "doc_id long, text string")
    found = encode_documents(docs, keep_ids=True).collect()
    assert len(found) == 5
    for row in found:
        ids = library.encode(texts.get(row.doc_id, ""), add_special_tokens=False).ids
        assert row.token_ids == ids and row.n_tokens == len(ids)
    assert encode_documents(docs.where("doc_id > 9"), keep_ids=True).count() == 0


def test_compatible_pairs_are_those_that_merging_leaves_alone():
    bpe = WordBpe(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    draw, tokens = random.Random(5), list(bpe.ids)[:3000]
    for _ in range(3000):
        one, other = draw.choice(tokens).removesuffix(bpe.mark), draw.choice(tokens)
        if bpe.merged(bpe._symbols(one)) != [one]:
            continue
        symbols = bpe._symbols(one) + bpe._symbols(other)
        assert bpe.compatible(one, other) == (bpe.merged(symbols) == [one, other])


def test_spelling_takes_memory_for_one_row_at_a_time():
    spelling, numbers = Spelling(["ab", "", "c"]), np.arange(600_000) % 3
    first = np.array([0, 0, *range(600, 600_001, 600)])
    tracemalloc.start()
    found = {bytes(row) for row in spelling.rows(numbers, first)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {b"", b" ".join([b"ab", b"", b"c"] * 200)}
    assert peak < 1 << 20


def test_recurring_lines_go_and_copies_stay(spark):
    draw = random.Random(6)
    passage = " ".join(_words(draw, 55))
    own = [" ".join(_words(draw, 20)) for _ in range(12)]
    rows = [(i, f"{text}\nVisit number {i} of this page today\n{passage}\nend {text}") for i, text in enumerate(own)]
    copy = "\n".join(" ".join(_words(draw, 20)) for _ in range(5))
    rows += [(100 + i, copy) for i in range(5)] + [(200, None), (201, "")]
    found = {r.doc_id: (r.text, r.n_dropped) for r in drop_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == (f"{text}\nend {text}", 2) for i, text in enumerate(own))
    assert found[100] == found[104] == (copy, 0) and found[200] == (None, 0) and found[201] == ("", 0)


def test_both_hashes_of_a_family_share_one_number(spark):
    texts = ["one two three\nfour five six\nseven eight nine", "one two three\nfour five six", "one two three"]
    lines = line_templates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert lines.columns == ["doc_id", "copy", "line", "template", "family"]
    halves = {(r.doc_id, r.line): (r.family >> 32 & 0xFFFFFFFF, r.family & 0xFFFFFFFF) for r in lines.collect()}
    # The line's own beginning is left out; 0 stands where no other line is left.
    assert all(halves[0, 0]) and len(set(halves[0, 0])) == 2
    assert halves[1, 0][0] != 0 == halves[1, 0][1] and halves[2, 0] == (0, 0)


@pytest.mark.parametrize("edited", [False, True])
def test_much_copied_documents_do_not_save_recurring_lines(spark, edited):
    draw = random.Random(14)
    line = "Read more about this on our pages"
    own = ["\n".join(" ".join(_words(draw, 12)) for _ in range(6)) for _ in range(60)]
    copied = [" ".join(_words(draw, 12)) for _ in range(10)]
    rows = [(i, f"{text}\n{line}") for i, text in enumerate(own)]
    for i in range(600):
        copy = [" ".join(_words(draw, 12)) if edited and draw.random() < 0.05 else text for text in copied]
        rows.append((1_000 + i, "\n".join([*copy, line])))
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == text.removesuffix(f"\n{line}") for i, text in rows)


def test_benchmark_items_are_found_with_edits(spark):
    draw = random.Random(7)
    items = [_words(draw, draw.randint(12, 50)) for _ in range(40)]
    rows = []
    for number, item in enumerate(items):
        text = list(item)
        for _ in range(len(text) // 10):
            text[draw.randrange(len(text))] = "changed"
        rows.append((number, " ".join(_words(draw, 60) + text + _words(draw, 60)), None, 0))
    clean = [(1000 + i, " ".join(_words(draw, 200)), None, 0) for i in range(40)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(99, None), (98, "")],
                                      "item_id long, text string")
    found = find_benchmark_items(spark.createDataFrame(rows + clean + _odd_rows()[:3], DOCS), benchmark).collect()
    assert all(r.doc_id == r.item_id for r in found) and len(found) >= 0.9 * len(items)


@pytest.mark.parametrize("place", ["start", "middle", "end"])
def test_benchmark_items_are_found_wherever_the_edits_are(spark, place):
    draw = random.Random(12)
    items = [_words(draw, 60) for _ in range(40)]
    begin = {"start": 0, "middle": 25, "end": 50}[place]
    rows = []
    for number, item in enumerate(items):
        # A third each: ten words changed, left out or added.
        text = item[:begin] + _words(draw, 10 * (number % 3 != 1)) + item[begin + 10 * (number % 3 != 2):]
        rows.append((number, " ".join(_words(draw, 60) + text + _words(draw, 60)), None, 0))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = find_benchmark_items(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert all(r.doc_id == r.item_id and r.distance <= 12 for r in found) and len(found) >= 0.95 * len(items)


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(8)
    rows = [(i, " ".join(_words(draw, 30) + ["vilestuff"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = fit_examples(docs.where("doc_id < 400"))
    found = score_toxicity(docs.where("doc_id >= 400"), index).collect()
    assert np.mean([r.predicted == r.toxic for r in found]) > 0.95
    odd = score_toxicity(spark.createDataFrame(_odd_rows(), DOCS), index).collect()
    assert len(odd) == 9 and all(0 <= r.score <= 1 for r in odd)


def test_nearest_examples_are_exact(spark):
    draw = random.Random(9)
    terms = [f"bad{i}word" for i in range(8)]
    rows = [(i, " ".join(draw.choices(terms, k=6) if i % 3 == 0 else _words(draw, 10)), int(i % 3 == 0)) for i in range(500)]
    index = fit_examples(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    dense = np.zeros((len(index.examples), len(index.terms)))
    for term, (numbers, values, _, _) in enumerate(index.postings):
        dense[numbers, term] = values
    for _ in range(50):
        query = np.abs(np.random.default_rng(draw.randrange(10**6)).normal(size=3))
        at = sorted(draw.sample(range(len(index.terms)), 3))
        _, cosine = index.nearest(at, query / np.linalg.norm(query), 5)
        expected = np.sort(dense[:, at] @ (query / np.linalg.norm(query)))[::-1][:5]
        assert np.allclose(cosine, expected)


def test_masked_model_prefers_text_in_order(spark):
    draw = random.Random(10)
    pattern = "the cat sat on a mat and then it ran off".split()
    rows = [(i, " ".join(pattern * draw.randint(1, 5)), None, 0) for i in range(50)]
    model = fit_masked_model(spark.createDataFrame(rows, DOCS))
    mixed = random.Random(11).sample(pattern, len(pattern))
    found = {r.doc_id: r for r in score_documents(spark.createDataFrame(
        [(8, " ".join(pattern), None, 0), (9, " ".join(mixed), None, 0), (1, None, None, 0)], DOCS), model).collect()}
    assert found[8].score > found[9].score and found[1].score is None and found[1].n_words == 0


def test_archives_round_trip(spark):
    html = ["<p>same</p>", "<p>é</p>", "<p>same</p>", None, "", "x" * 3_000_000, "<p>same</p>"]
    pages = spark.createDataFrame([(i + 1, f"http://example.com/{i} a\nb" if i else None, h, "x")
                                   for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    folder = new_output_dir(spark, "archive-test")
    found = {r.page_id: r for r in read_archives(write_archives(pages, folder), folder).collect()}
    for number, text in enumerate(html, 1):
        payload = (text or "").encode()
        first = 1 + [t or "" for t in html].index(text or "")
        row = found[number]
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if first == number else ("revisit", first))
        assert row.payload == (payload if first == number else None)


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(12)
    vectors = np.round(draw.normal(size=(300, 8)), 1)
    vectors[7] = vectors[11]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (1000, []), (1100, [0.0] * 8), (1200, [float("nan")] * 8), (1300, [None] * 8), (1400, [1.0])]
    found = nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"),
                            F.col("vec_id") % 100 == 0, 5).collect()
    assert {r.query_id for r in found} == {0, 100, 200}
    for query in (0, 100, 200):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        expected = [i for i in np.lexsort((np.arange(300), distance)) if i != query][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == expected


def test_patterns_equal_plain_searches():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    draw = random.Random(13)
    for _ in range(5000):
        text = "".join(draw.choices("0123456789012@..--+ ( )ab", k=30))
        found = personal_data.base_spans(text)
        assert [s for s in found if s[1] == 0] == [(m.start(), 0, m.end()) for m in email.finditer(text)]
        assert [s for s in found if s[1] == 1] == [(m.start(), 1, m.end()) for m in address.finditer(text)
                                                   if all(int(part) < 256 for part in m[0].split("."))]


def test_repeated_numbers_are_labelled_alike(spark):
    # Invented numbers; the second mention lacks the sign that the pattern asks for.
    rows = [(i, f"call +1555010{i:04d} now, again 1555010{i:04d} or order {i} of 77", None, 0) for i in range(300)]
    docs = spark.createDataFrame(rows + _odd_rows(), DOCS)
    field = personal_data.fit_field(docs)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, field).collect()}
    assert all(found[i].n_phone == 1 for i in range(100, 300))
    assert found[2].spans.count("phone") <= 2 and Counter(len(found[i].spans.split(",")) for i in range(100, 300))
