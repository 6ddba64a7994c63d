"""Pack tokenised documents into training sequences of a fixed length.

Pieces are placed one by one, longest first.  Each goes where the sum over all
gap sizes of the squared number of open sequences with that gap becomes
smallest, which keeps a spread of gaps ready for the pieces to come.  Every
task packs a group of a few thousand pieces.  The sequences that a group leaves
with a large gap are opened again, and their pieces are packed together with
those of other groups, until one group is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.llm.bpe import shared_vocabulary
from engagekit.llm.textbatch import Texts, over_texts
from engagekit.settings import materialize

SEQUENCE_TOKENS = 2048
# Pieces that one task packs.
GROUP_PIECES = 10_000
# Sequences with a gap of more than this share of their length are opened again.
LARGE_GAP = 1 / 64


def token_pieces(docs: DataFrame, limit: int = SEQUENCE_TOKENS, closing_id: int = 0,
                 vocabulary: str | None = None, keep_ids: bool = False) -> DataFrame:
    """The tokens of each document in pieces of at most `limit`: doc_id, piece, start, length, ids_crc32.

    `closing_id` follows each document's tokens, so an empty or NULL text is one piece of one token.
    `vocabulary` is a vocabulary file, see `bpe.shared_vocabulary`.  ids_crc32 is the checksum of the
    piece's ids as little-endian 32-bit numbers.  With `keep_ids`, the column token_ids (array of int)
    comes along.  Repeated rows stay, other columns are left out, and an empty table gives an empty one.
    """
    load = shared_vocabulary(docs.sparkSession, vocabulary)

    def cut(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        ids, first = load().encode(texts)
        ids = np.insert(ids, first[1:], closing_id).astype("<u4")
        first = first + np.arange(len(first))
        counts = -(-np.diff(first) // limit)
        row = np.repeat(np.arange(len(counts)), counts)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = first[row] + piece * limit
        end = np.minimum(begin + limit, first[row + 1])
        data = memoryview(ids)
        columns = {
            "doc_id": batch.column("doc_id").take(pa.array(row)),
            "piece": pa.array(piece, pa.int32()),
            "start": pa.array(piece * limit, pa.int64()),
            "length": pa.array(end - begin, pa.int64()),
            "ids_crc32": pa.array([crc32(data[low:high]) for low, high in zip(begin.tolist(), end.tolist())], pa.int64()),
        }
        if keep_ids:
            columns["token_ids"] = pa.ListArray.from_arrays(
                pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids.view("<i4")))
        return pa.record_batch(columns)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(over_texts(cut), "doc_id long, piece int, start long, length long, ids_crc32 long"
                           + ", token_ids array<int>" * keep_ids)


def place(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence (from 0) and offset of each piece, and the gap that each sequence is left with."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    # Open sequences by gap, and their numbers.  Full ones (gap 0) don't count.
    waiting: list[list[int]] = [[] for _ in range(limit + 1)]
    number = np.zeros(limit + 1, np.int64)
    gaps: list[int] = []
    for at in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[at])
        # By how much the sum of squares grows if the piece goes into a gap of `size`, `size` + 1, and so on.
        there = number[size:limit]
        growth = np.where(there > 0, 2 * (number[:limit - size] - there + 1), np.iinfo(np.int64).max)
        if len(there) and there[0]:
            growth[0] = 1 - 2 * there[0]
        gap = size + int(growth.argmin()) if len(there) else limit
        opened = 2 * number[limit - size] + 1 if size < limit else 0
        if gap == limit or growth[gap - size] > opened:
            gap = limit
            gaps.append(limit)
            chosen = len(gaps) - 1
        else:
            chosen = waiting[gap].pop()
            number[gap] -= 1
        sequence[at], offset[at] = chosen, limit - gap
        gaps[chosen] = left = gap - size
        if left:
            waiting[left].append(chosen)
            number[left] += 1
    return sequence, offset, np.array(gaps, np.int64)


def pack_sequences(pieces: DataFrame, limit: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a sequence and its place there: all columns of `pieces`, sequence_id and offset.

    `pieces` has a column length of 1 to `limit`; other lengths (and NULL) raise an error.  Pieces fill
    a sequence from offset 0 on without gaps.  Repeated rows are packed like any others.  Columns named
    sequence_id and offset are replaced.  An empty table gives an empty one.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    waiting, packed, turn, last = materialize(pieces, "pieces"), [], 0, False
    waiting_rows = waiting.count()
    while True:
        groups = max(1, -(-waiting_rows // group_pieces))
        last = last or groups == 1
        # Rows are dealt evenly, so no group grows with the number of equal rows.
        placed = materialize(waiting.repartition(groups).mapInArrow(_packer(limit, turn, last), schema), "packed")
        packed.append(placed.where("sequence_id is not null"))
        if last:
            return reduce(DataFrame.unionAll, packed)
        waiting = placed.where("sequence_id is null").drop("sequence_id", "offset")
        before, waiting_rows, turn = waiting_rows, waiting.count(), turn + 1
        # Lengths that leave large gaps everywhere gain nothing from another turn.
        last = 2 * waiting_rows > before


def _packer(limit: int, turn: int, last: bool):
    """Pack one partition; unless this is the last turn, pieces of sequences with a large gap stay without one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        lengths = table.column("length").to_numpy().astype(np.float64)
        if not ((lengths >= 1) & (lengths <= limit)).all():
            raise ValueError(f"pieces must have 1 to {limit} tokens")
        sequence, offset, gaps = place(lengths.astype(np.int64), limit)
        again = np.zeros(len(sequence), bool) if last else gaps[sequence] > limit * LARGE_GAP
        base = (turn << 56) + (TaskContext.get().partitionId() << 28)
        table = (table.append_column("sequence_id", pa.array(base + sequence, pa.int64(), mask=again))
                 .append_column("offset", pa.array(offset, pa.int64(), mask=again)))
        yield from table.to_batches()

    return run
