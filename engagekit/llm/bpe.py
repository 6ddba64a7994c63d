"""Byte-pair encoding and decoding with a published vocabulary file.

The encoder backtracks.  An Aho-Corasick automaton gives the longest vocabulary
token at a place of a word.  From left to right the longest token is
taken whose pair with the token before it is *compatible*: merging the two
from scratch gives the same two tokens.  Compatibility is read off the merges
that build the two tokens and kept in a table.  A sequence whose neighbours
are all compatible is exactly what merging pairs by rank gives, and each place
of a word is given up at most once, so the work is linear in the word's length.

The decoder copies tokens out of one text blob through a table of offsets.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.textbatch import Texts, over_texts

VOCABULARY = "word_bpe_49k.json"
# Each Python worker remembers words with their tokens in a table of at most this many bytes.
TABLE_BYTES = 128 << 20
# What an entry takes beside the letters of its key and result.
ENTRY_BYTES = 170
# Longer words are encoded each time they occur.
LONGEST_REMEMBERED = 256
# Stands for a word's end among characters that stand for bytes.
WORD_END = chr(256)
# Compatible pairs are remembered up to this number.
MOST_PAIRS = 400_000
NONE = -1

# How the vocabulary splits text into words, as its file states.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

# The same on bytes, for texts whose letters beyond ASCII are all letters.
_SIMPLE_WORD = re.compile(rb"'(?:[stmd]|re|ve|ll)|[a-z\x80-\xff]+|[0-9]|[^\sa-z0-9\x80-\xff]+")


def _byte_letters() -> list[str]:
    """The printable stand-in of each byte: itself if printable, else the next letter from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Recent(dict):
    """Results by key, computed on first use, within a bound on the bytes they take.

    When the newer half is full it becomes the older half, and results that
    were not used since the last change are dropped.
    """

    def __init__(self, compute, most_bytes: int = TABLE_BYTES):
        super().__init__()
        self.compute, self.most = compute, most_bytes // 2
        self.older: dict = {}
        self.held = 0

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.compute(key)
        if len(key) <= LONGEST_REMEMBERED:
            if self.held > self.most:
                self.older, self.held = dict(self), 0
                self.clear()
            self[key] = found
            self.held += ENTRY_BYTES + len(key) + len(found)
        return found


class Spelling:
    """Texts by number: one blob with a table of offsets.  Each text ends in a space."""

    def __init__(self, texts: list[str]):
        parts = [f"{text} ".encode() for text in texts]
        self.blob = np.frombuffer(b"".join(parts), np.uint8)
        self.sizes = np.array([len(part) for part in parts])
        self.offsets = np.cumsum(self.sizes) - self.sizes

    def rows(self, numbers: np.ndarray, first: np.ndarray) -> Iterator[memoryview]:
        """The texts of each row's numbers, joined by spaces; row i has numbers first[i] to first[i + 1].

        One row at a time: the places of its bytes take eight times the room of the bytes.
        """
        for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
            sizes = self.sizes[numbers[low:high]]
            ends = np.cumsum(sizes)
            places = np.repeat(self.offsets[numbers[low:high]] - ends + sizes, sizes)
            places += np.arange(len(places))
            yield memoryview(self.blob[places])[:max(0, len(places) - 1)]


class WordBpe:
    """Encoder and decoder for one vocabulary with an end-of-word mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.mark = model["end_of_word_suffix"]
        self.letters = _byte_letters()
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.words = ahocorasick.Automaton()
        # Tokens by their bytes, as characters up to 255.  The mark becomes one more character.
        found: dict[str, int] = {}
        bytes_of = str.maketrans({letter: chr(byte) for byte, letter in enumerate(self.letters)})
        for token, number in self.ids.items():
            plain = token.removesuffix(self.mark)
            found[plain.translate(bytes_of) + WORD_END * (token != plain)] = number
        for letters, number in found.items():
            self.words.add_word(letters, number)
        self.sizes = [0] * (max(found.values()) + 1)
        # The longest token that begins each path of the automaton, and the next shorter one that begins each token.
        self.begins: dict[str, int] = {"": NONE}
        self.shorter = [NONE] * len(self.sizes)
        for letters in sorted(found):
            self.sizes[found[letters]] = len(letters)
            for size in range(1, len(letters) + 1):
                path = letters[:size]
                if path not in self.begins:
                    before = self.begins[path[:-1]]
                    self.begins[path] = found.get(path, before)
                    if path in found:
                        self.shorter[found[path]] = before
        self.longest = max(self.sizes)
        # Which two tokens each token is merged from, and at which rank.
        self.pieces = {left + right: (left, right, rank) for (left, right), rank in reversed(self.ranks.items())}
        self.right_edge = Recent(lambda token: self._edge(token, 1))
        self.left_edge = Recent(lambda token: self._edge(token, 0))
        # Whether two tokens are compatible, by the left one's number times 65,536 plus the right one's.
        self.fits: dict[int, bool] = {}
        texts = {**{number: token for token, number in self.ids.items()},
                 **{number: token for token, number in self.special.items()}}
        self.texts = parts = [texts.get(number, "") for number in range(max(texts) + 1)]
        self.tokens = Spelling(parts)
        self.decimals = Spelling([str(number) for number in range(len(parts))])
        self.known = Recent(self._numbers)

    def _symbols(self, token: str) -> list[str]:
        plain = token.removesuffix(self.mark)
        symbols = list(plain)
        if plain != token:
            symbols[-1] += self.mark
        return symbols

    def merged(self, symbols: list[str]) -> list[str]:
        """Merge neighbours by rank until none can be merged: the definition of the encoding."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i)
                           for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The tokens that stand at one end of `token` while it is built, each with the rank that absorbs it."""
        found, absorbed = [], len(self.ranks)
        while True:
            found.append((token, absorbed))
            if token not in self.pieces:
                return found
            absorbed = self.pieces[token][2]
            token = self.pieces[token][side]

    def compatible(self, one: str, other: str) -> bool:
        """False if some merge across the border comes before both sides are absorbed by merges of their own.

        Of equal merges the leftmost comes first.
        """
        ranks, none = self.ranks, len(self.ranks)
        for left, left_absorbed in self.right_edge[one]:
            for right, right_absorbed in self.left_edge[other]:
                rank = ranks.get((left, right), none)
                if rank < left_absorbed and rank <= right_absorbed and rank < none:
                    return False
        return True

    def _fits(self, pair: int) -> bool:
        if len(self.fits) >= MOST_PAIRS:
            self.fits.clear()
        self.fits[pair] = found = self.compatible(self.texts[pair >> 16], self.texts[pair & 0xFFFF])
        return found

    def encode_word(self, word: str) -> list[int]:
        """Token numbers of one word, given as characters that stand for its bytes."""
        word += WORD_END
        reach, begins, sizes, known = self.words.longest_prefix, self.begins, self.sizes, self.fits.get
        path: list[int] = []
        dead: set[int] = set()
        at, end = 0, len(word)
        while at < end:
            ahead = word[at:at + self.longest]
            token = begins[ahead[:reach(ahead)]]
            while True:
                if token == NONE:
                    # No token fits here: give this place up and shorten the token before it.
                    if not path:
                        raise ValueError("the vocabulary lacks a byte of this word")
                    dead.add(at)
                    token = path.pop()
                    at -= sizes[token]
                elif not (dead and at + sizes[token] in dead):
                    if not path:
                        break
                    pair = path[-1] << 16 | token
                    fits = known(pair)
                    if fits or fits is None and self._fits(pair):
                        break
                token = self.shorter[token]
            path.append(token)
            at += sizes[token]
        return path

    def _numbers(self, word: bytes) -> bytes:
        """Token numbers of one word, four bytes each."""
        return array("I", self.encode_word(word.decode("latin-1"))).tobytes()

    def _plain(self, text: str) -> list[bytes]:
        """Token numbers of a text without special tokens, word by word."""
        known = self.known
        if not text.isascii():
            # Lower case letter by letter: a capital sigma has one small form, wherever it stands.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            if not all(letter.isalpha() for letter in set(text) if letter > "\x7f"):
                return [known[word.encode()] for word in _WORD.findall(text)]
            return [known[word] for word in _SIMPLE_WORD.findall(text.encode())]
        return [known[word] for word in _SIMPLE_WORD.findall(text.lower().encode())]

    def _row(self, text: str) -> bytes:
        """Token numbers of a text, four bytes each."""
        if "<|" not in text:
            return b"".join(self._plain(text))
        numbers, at = [], 0
        for mark in self.special_pattern.finditer(text):
            numbers += [*self._plain(text[at:mark.start()]), array("I", [self.special[mark[0]]]).tobytes()]
            at = mark.end()
        return b"".join(numbers + self._plain(text[at:]))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The token numbers of all texts in a row, and where each text's numbers begin (and the last ends)."""
        data, at = texts.data.tobytes(), texts.offsets.tolist()
        rows = [self._row(data[low:high].decode()) for low, high in zip(at[:-1], at[1:])]
        return np.frombuffer(b"".join(rows), "<u4"), np.cumsum([0] + [len(row) // 4 for row in rows])


_loaded: dict[str, WordBpe] = {}


def shared_vocabulary(spark: SparkSession, vocabulary: str | None = None) -> Callable[[], WordBpe]:
    """Copy a vocabulary file to the executors; the result loads it there, once per Python worker.

    `vocabulary` is the file's path on the driver; by default it is looked for
    in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)

    def load() -> WordBpe:
        if name not in _loaded:
            _loaded[name] = WordBpe(SparkFiles.get(name))
        return _loaded[name]

    return load


def encode_documents(docs: DataFrame, vocabulary: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    `vocabulary` is the path of the vocabulary file, see `shared_vocabulary`.
    The digests are of the decimal numbers joined by one space and of the
    decoded text in UTF-8.  With `keep_ids`, the column token_ids (array of
    int) comes along.  A NULL or empty text has no tokens.  Repeated rows stay,
    other columns are left out, and an empty table gives an empty one.
    """
    load = shared_vocabulary(docs.sparkSession, vocabulary)

    def encode(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        bpe = load()
        numbers, first = bpe.encode(texts)
        columns = {
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array(np.diff(first), pa.int64()),
            "ids_sha256": [hashlib.sha256(row).hexdigest() for row in bpe.decimals.rows(numbers, first)],
            "decoded_sha256": [hashlib.sha256(row).hexdigest() for row in bpe.tokens.rows(numbers, first)],
        }
        if keep_ids:
            columns["token_ids"] = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(numbers.view("<i4")))
        return pa.record_batch(columns)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(over_texts(encode), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
                           + ", token_ids array<int>" * keep_ids)
