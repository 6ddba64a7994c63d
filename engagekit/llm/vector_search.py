"""Nearest vectors by a block matrix join.

Queries and candidates are cut into blocks, and every pair of blocks is a tile.
A tile multiplies vectors rounded to 8 bits, which gives each distance with a
bound on its rounding error.  Only pairs that the bounds cannot rule out are
computed again on the original vectors, so the result is exact.  Each tile
passes on its nearest few per query, and heaps merge them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 2_048
CANDIDATE_BLOCK = 1_024
# Products of 8-bit numbers add up exactly in single precision over this many components.
EXACT_COMPONENTS = 1_024


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("embedding").combine_chunks()
    return values.flatten().to_numpy().astype(np.float64).reshape(len(values), -1)


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """8-bit codes and the scale of each vector."""
    scale = np.abs(vectors).max(axis=1) / 127
    return np.rint(vectors / scale[:, None]).astype(np.int8), scale


def near_pairs(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that may be among a query's k nearest, found from 8-bit products.

    With q = q' + e and c = c' + f, the product q.c differs from q'.c' by at
    most |e||c| + |q'||f|.  `own` marks pairs that don't count.
    """
    (q, q_scale), (c, c_scale) = _rounded(queries), _rounded(candidates)
    product = np.zeros((len(q), len(c)))
    for low in range(0, q.shape[1], EXACT_COMPONENTS):
        part = slice(low, low + EXACT_COMPONENTS)
        product += q[:, part].astype(np.float32) @ c[:, part].astype(np.float32).T
    product *= q_scale[:, None] * c_scale
    q_near, c_near = q * q_scale[:, None], c * c_scale[:, None]
    norm = np.linalg.norm
    error = (norm(queries - q_near, axis=1)[:, None] * norm(candidates, axis=1)
             + norm(q_near, axis=1)[:, None] * norm(candidates - c_near, axis=1))
    squared = (queries ** 2).sum(axis=1)[:, None] + (candidates ** 2).sum(axis=1) - 2 * product
    # The bounds themselves are rounded in double precision.
    error = 2 * error + 1e-9 * (np.abs(squared) + 1e-300)
    highest = np.where(own, np.inf, squared + error)
    kth = np.partition(highest, k - 1, axis=1)[:, k - 1:k] if len(c) > k else np.full((len(q), 1), np.inf)
    return np.nonzero(~own & (squared - error <= kth))


def _search_tile(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return schema.empty_table()
        q, c = _matrix(queries), _matrix(candidates)
        q_id, c_id = queries.column("vec_id").to_numpy(), candidates.column("vec_id").to_numpy()
        row, column = near_pairs(q, c, q_id[:, None] == c_id, k)
        score = np.sqrt(((q[row] - c[column]) ** 2).sum(axis=1))
        order = np.lexsort((c_id[column], score, row))
        row, column, score = row[order], column[order], score[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        return pa.table([q_id[row[best]], c_id[column[best]], score[best]], schema=schema)

    return search


def _merge(k: int):
    """Keep a heap of the k nearest for one query at a time; rows come sorted by query."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, heap = None, []

        def ranked() -> pa.RecordBatch:
            best = sorted((-score, -vec_id) for score, vec_id in heap)
            return pa.record_batch({"query_id": pa.array([current] * len(best), pa.int64()),
                                    "rank": pa.array(range(1, len(best) + 1), pa.int32()),
                                    "vec_id": pa.array([vec_id for _, vec_id in best], pa.int64()),
                                    "score": pa.array([score for score, _ in best], pa.float64())})

        for batch in batches:
            for query_id, vec_id, score in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if query_id != current:
                    if heap:
                        yield ranked()
                    current, heap = query_id, []
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (-score, -vec_id))
        if heap:
            yield ranked()

    return merge


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest other vectors of each query by Euclidean distance: query_id, rank, vec_id, score.

    Takes vec_id and embedding; `is_query` tells which rows are queries.
    Ties go to the smaller vec_id, and a query with fewer candidates gets all
    of them.  Vectors that are NULL, empty, all zero or hold a NULL or
    non-finite component take no part, nor do rows without vec_id.  Vectors
    are only compared with those of equal length.  A repeated candidate counts
    each time; rows that share a query's vec_id are not its candidates.
    """
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("is_query"))
              .where("""vec_id is not null and size(embedding) > 0
                        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))
                        and exists(embedding, x -> x <> 0)""")
              .withColumn("width", F.size("embedding")))
    there, asked = usable.agg(F.count("*"), F.count_if("is_query")).first()
    query_blocks, candidate_blocks = -(-asked // QUERY_BLOCK) or 1, -(-there // CANDIDATE_BLOCK) or 1

    def blocks(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Number the rows' own blocks and repeat them for each block of the other side."""
        return rows.select("width", "vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other))

    tile = ["width", "query_block", "candidate_block"]
    queries = blocks(usable.where("is_query").dropDuplicates(["vec_id", "embedding"]),
                     "query_block", query_blocks, "candidate_block", candidate_blocks)
    candidates = blocks(usable, "candidate_block", candidate_blocks, "query_block", query_blocks)
    return (queries.groupBy(*tile).cogroup(candidates.groupBy(*tile))
            .applyInArrow(_search_tile(k), "query_id long, vec_id long, score double")
            .repartition("query_id").sortWithinPartitions("query_id")
            .mapInArrow(_merge(k), "query_id long, rank int, vec_id long, score double"))
