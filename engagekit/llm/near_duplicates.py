"""Near-duplicate documents: circulant MinHash, banding, and links confirmed on full shingle sets.

The path of the data:

1. Each text becomes its set of distinct word shingles.  Documents with equal
   sets share one *node*, so thousands of exact copies cost no pairs.
2. A circulant MinHash signature describes each node.  One permutation
   scatters the shingles; a second, shifted by one place per coordinate,
   ranks them.  A coordinate is the smallest rank, kept as one byte.
3. Nodes that agree in a band of coordinates share a bucket.  Each member is
   paired with the bucket's first node and with the one before it, in an order
   that is the same in all bands, so pairs grow in proportion to nodes.
4. Candidates are confirmed on the full sets: first two pairs per node, then
   those that still lie in different groups.
5. A bucket of more than three nodes doesn't give all its pairs.  If it holds
   several groups after that, an exact join finds the links between them.  It
   compares the rarest shingles of each set: two sets that are similar enough
   share one of them, while a template that many documents share is left out.
6. Connected components of the confirmed links are the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.textbatch import Texts, mix, over_texts, shingles, split_words
from engagekit.settings import materialize

COORDINATES = 256
BANDS = 64
BAND_ROWS = 6
# A bucket of this many nodes gives all its pairs.
WHOLE_BUCKET = 3
UNIVERSE_BITS = 20
# A pair is left out before the exact test only if its estimate is this far below the threshold:
# five standard deviations of an estimate from 256 coordinates.
ESTIMATE_MARGIN = 0.14
# Members of one group that a single task compares with the group's first node.
STAR_SPLIT = 512

_tables: dict[str, np.ndarray] = {}


def _windows() -> np.ndarray:
    """Row s: the second permutation's ranks at places s, s + 1, ... around the circle."""
    if "ranks" not in _tables:
        size = 1 << UNIVERSE_BITS
        ranks = np.random.default_rng(20240429).permutation(size).astype(np.uint32)
        _tables["ranks"] = np.concatenate([ranks, ranks[:COORDINATES]])
    return np.lib.stride_tricks.sliding_window_view(_tables["ranks"], COORDINATES)


def _bands() -> np.ndarray:
    """The coordinates of each band."""
    if "bands" not in _tables:
        draw = np.random.default_rng(7)
        _tables["bands"] = np.stack([draw.choice(COORDINATES, BAND_ROWS, replace=False)
                                     for _ in range(BANDS)])
    return _tables["bands"]


def distinct_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's set begins."""
    hashes, first = shingles(split_words(texts), size)
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[low:high].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[first[:-1][first[:-1] < len(hashes)]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return hashes[fresh], kept[first]


def signatures(hashes: np.ndarray, first: np.ndarray, chunk: int = 512) -> np.ndarray:
    """One row of byte coordinates per set; empty sets get zeros."""
    windows = _windows()
    place = (mix(hashes) >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)
    lowest = np.full((len(first) - 1, COORDINATES), 0xFFFFFFFF, np.uint32)
    for row, low, high in zip(lowest, first[:-1].tolist(), first[1:].tolist()):
        for at in range(low, high, chunk):
            np.minimum(row, windows[place[at:min(at + chunk, high)]].min(axis=0), out=row)
    return (lowest * np.uint32(2654435761) >> np.uint32(24)).astype(np.uint8)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[first[1:]] - total[first[:-1]]


def _nodes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per whole set, whatever the order of its members."""
    return mix(_sums(mix(hashes), first) ^ _sums(mix(hashes + np.uint64(1)), first) << np.uint64(1)).view(np.int64)


def describe(docs: DataFrame, size: int) -> DataFrame:
    """One row per document: doc_id, set size, node (a hash of the whole set) and signature."""

    def rows(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        hashes, first = distinct_sets(texts, size)
        coordinates = signatures(hashes, first)
        return pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array(np.diff(first).astype(np.int64)),
            "node": pa.array(_nodes(hashes, first)),
            "signature": pa.array([row.tobytes() for row in coordinates], pa.binary()),
        })

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(over_texts(rows), "doc_id long, n_shingles long, node long, signature binary"))


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = _bands()
    for batch in batches:
        for low in range(0, batch.num_rows, 2048):
            part = batch.slice(low, 2048)
            coordinates = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint8)
            coordinates = coordinates.reshape(-1, COORDINATES)
            key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(coordinates), BANDS)).copy()
            for row in range(BAND_ROWS):
                key = key << np.uint64(8) | coordinates[:, bands[:, row]].astype(np.uint64)
            node = np.repeat(part.column("node").to_numpy(), BANDS)
            yield pa.record_batch({"bucket": pa.array(mix(key.ravel()).view(np.int64)),
                                   "node": pa.array(node)})


def _bucket_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each node with the first of its bucket and the one before it, from rows sorted by bucket and node.

    `crowded` marks pairs from buckets that have more members than that covers.
    """
    last_bucket, last_node, hub, place = None, 0, 0, 0
    for batch in batches:
        bucket, node = batch.column("bucket").to_numpy(), batch.column("node").to_numpy()
        if not len(node):
            continue
        heads = np.flatnonzero(np.concatenate([[bucket[0] != last_bucket], bucket[1:] != bucket[:-1]]))
        # A bucket that began in an earlier batch goes on.
        starts = heads if len(heads) and heads[0] == 0 else np.concatenate([[0], heads])
        run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(node))))
        hubs, places = node[starts], np.arange(len(node)) - starts[run]
        before = np.concatenate([[last_node], node[:-1]])
        if len(starts) != len(heads):
            hubs[0] = hub
            places[run == 0] += place + 1
        later = np.flatnonzero(places > 0)
        far = later[places[later] > 1]
        a, b = np.concatenate([before[later], hubs[run[far]]]), np.concatenate([node[later], node[far]])
        crowded = np.concatenate([places[later], places[far]]) >= WHOLE_BUCKET
        yield pa.record_batch({"a": pa.array(a), "b": pa.array(b), "crowded": pa.array(crowded)})
        last_bucket, last_node, hub, place = bucket[-1], node[-1], hubs[-1], places[-1]


def band_pairs(nodes: DataFrame) -> DataFrame:
    """Pairs a < b of nodes that share a band: in how many, and whether any of these buckets was crowded."""
    return (nodes.select("node", "signature").mapInArrow(_band_rows, "bucket long, node long")
            .repartition("bucket").sortWithinPartitions("bucket", "node")
            .mapInArrow(_bucket_pairs, "a long, b long, crowded boolean")
            .groupBy("a", "b").agg(F.count("*").alias("bands"), F.max("crowded").alias("crowded")))


def rare_shingle_pairs(docs: DataFrame, owners: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs of nodes in different groups that may be similar enough, by their rarest shingles.

    Shingles are ordered by the number of nodes that hold them.  If two sets are similar enough, one of
    the first few of the smaller set is among the first few of the larger: after a share of
    1 - 2t / (1 + t) of the smaller or 1 - t of the larger too few are left to reach the threshold t.
    `owners` names one document of each node to compare, `groups` each one's group.
    """
    share = percent / 100

    def sets(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        hashes, first = distinct_sets(texts, size)
        counts = np.diff(first)
        same = _nodes(hashes, first) == batch.column("node").to_numpy()
        made = pa.record_batch({"node": batch.column("node").take(pa.array(np.repeat(np.arange(len(counts)), counts))),
                                "size": pa.array(np.repeat(counts, counts)), "shingle": pa.array(hashes.view(np.int64))})
        return made.filter(pa.array(np.repeat(same, counts)))

    held = materialize(_texts_of(docs, owners).mapInArrow(over_texts(sets), "node long, size long, shingle long"),
                       "near-duplicate-shingles")
    # A shingle of one node leads nowhere; it only takes a place before the others.
    shared = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    of_node = Window.partitionBy("node")
    # Rounding may add a place but never takes one.
    first_places = [F.floor(F.col("size") * rest + 1e-6) + 1 for rest in (1 - 2 * share / (1 + share), 1 - share)]
    ranked = (held.join(shared, "shingle")
              .select("node", "size", "shingle", (F.col("size") - F.count("*").over(of_node) + F.row_number().over(
                  of_node.orderBy("holders", "shingle"))).alias("place"))
              .where(F.col("place") <= first_places[1]).join(groups, "node", "left")
              .select("node", "size", "shingle", F.coalesce("root", "node").alias("root"),
                      (F.col("place") <= first_places[0]).alias("rarest")))
    ranked = materialize(ranked, "near-duplicate-prefixes")
    small = ranked.where("rarest").select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("node", "size", "root")])
    large = ranked.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("node", "size", "root")])
    return (small.join(large, "shingle")
            .where((F.col("root_a") != F.col("root_b")) & (F.col("size_a") <= F.col("size_b"))
                   & (F.col("size_a") * 100 >= F.col("size_b") * percent))
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct())


def _same_sized(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 4096):
            part = batch.slice(low, 4096)
            one, other = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint8)
                          .reshape(-1, COORDINATES) for c in ("sig_a", "sig_b"))
            alike = (one == other).mean(axis=1)
            keep = pa.array(alike >= threshold - ESTIMATE_MARGIN)
            yield part.select(["a", "b"]).filter(keep)


def _confirmed(percent: int):
    """Compare each group's first set with the sets that follow it, one at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, first = None, np.zeros(0, np.uint64)
        for batch in batches:
            made: list[tuple[int, int]] = []
            keys = zip(batch.column("a").to_pylist(), batch.column("part").to_pylist())
            for key, node, packed in zip(keys, batch.column("node").to_pylist(), batch.column("shingles")):
                found = np.frombuffer(packed.as_buffer(), np.uint64)
                if key != group:
                    group, first = key, found.copy()
                    continue
                if 100 * min(len(first), len(found)) < percent * max(len(first), len(found)):
                    continue
                at = np.minimum(np.searchsorted(first, found), len(first) - 1)
                both = int((first[at] == found).sum())
                if 100 * both >= percent * (len(first) + len(found) - both):
                    made.append((key[0], node))
            if made:
                a, b = zip(*made)
                yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """`wanted` with the texts of its doc_ids; other texts aren't moved if the list of ids is short.

    The list is written, so that Spark knows its size when it plans the join.
    """
    ids = materialize(wanted.select("doc_id").distinct(), "near-duplicate-ids")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(ids, "doc_id", "left_semi").join(wanted, "doc_id")


def confirm(pairs: DataFrame, docs: DataFrame, owners: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.

    `owners` names one document per node.  Only texts of nodes in `pairs`
    are turned into sets, and each pair moves one set to where the other is.
    """
    counts = pairs.groupBy("a").agg(F.ceil(F.count("*") / STAR_SPLIT).cast("int").alias("parts"))
    heads = counts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                          F.col("a").alias("node"), F.lit(0).alias("turn"))
    members = (pairs.join(counts, "a")
               .select("a", F.pmod(F.hash("b"), "parts").alias("part"), F.col("b").alias("node"),
                       F.lit(1).alias("turn")))
    wanted = materialize(heads.union(members).join(owners, "node")
                         .groupBy("doc_id", "node").agg(F.collect_list(F.struct("a", "part", "turn")).alias("uses")),
                         "near-duplicate-uses")

    def sets(batch: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        hashes, first = distinct_sets(texts, size)
        packed = [hashes[low:high].tobytes() for low, high in zip(first[:-1], first[1:])]
        made = pa.record_batch([batch.column("node"), batch.column("uses"), pa.array(packed, pa.binary())],
                               names=["node", "uses", "shingles"])
        # A repeated doc_id may bring another text along.
        return made.filter(pa.array(_nodes(hashes, first) == batch.column("node").to_numpy()))

    uses = wanted.schema["uses"].dataType.simpleString()
    return (_texts_of(docs, wanted).select("node", "uses", "text")
            .mapInArrow(over_texts(sets), f"node long, uses {uses}, shingles binary")
            .select("node", "shingles", F.explode("uses").alias("use"))
            .select("use.a", "use.part", "use.turn", "node", "shingles")
            .repartition("a", "part").sortWithinPartitions("a", "part", "turn")
            .mapInArrow(_confirmed(percent), "a long, b long"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's connected component: node, root.

    Alternates two steps until nothing changes: neighbours larger than a node
    move to its smallest neighbour, then the smaller ones do.  Both are
    groupings over the links, so no component is gathered in one task.
    """
    edges = edges.select("a", "b").where("a <> b")
    mark = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = (both.where("b > a").join(lowest, "a").select(F.col("low").alias("a"), "b"))
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialize(
            down.join(lowest, "a")
            .select(F.explode(F.array(F.struct(F.col("low").alias("a"), "b"),
                                      F.struct(F.col("low").alias("a"), F.col("a").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a <> b").distinct(), "components")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        mark = seen


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose word-shingle sets are at least `percent` % similar (Jaccard).

    Takes doc_id and text; other columns are ignored.  Returns one row per
    input row: doc_id, n_shingles, component_id (smallest doc_id reachable by
    links) and kept (doc_id = component_id).

    Words lie between white space and A-Z count as a-z.  A text with fewer
    words than a shingle has its whole sequence as one; a NULL or empty text
    has no shingles, links with nothing and is kept.  Repeated rows share a
    group.  A NULL doc_id never names a group that has another id.
    """
    rows = materialize(describe(docs, shingle_words), "near-duplicate-signatures")
    # Any document of a node will do for its text, so a repeated doc_id is avoided where there is a choice.
    nodes = materialize(rows.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "near-duplicate-nodes")
    owners = nodes.select("node", "doc_id").where("doc_id is not null")
    pairs = materialize(band_pairs(nodes), "near-duplicate-pairs")

    def confirmed(chosen: DataFrame) -> DataFrame:
        return materialize(confirm(chosen, docs, owners, shingle_words, percent), "near-duplicate-links")

    # Each node with the one it shares most bands with, and with the first one it meets.
    partners = pairs.groupBy("b").agg(F.max_by("a", F.struct("bands", "a")).alias("near"), F.min("a").alias("first"))
    links = confirmed(partners.select(F.explode(F.array_distinct(F.array("near", "first"))).alias("a"), "b"))
    groups = materialize(components(links), "near-duplicate-groups")

    apart = materialize(_between_groups(pairs, groups), "near-duplicate-rest")
    if not apart.isEmpty():
        more = confirmed(_likely(apart, nodes, percent))
        if not more.isEmpty():
            links = links.union(more)
            groups = materialize(components(links), "near-duplicate-groups")
        mixed = _between_groups(apart.where("crowded"), groups)
        # Every member of a group may be the one that links it to another.
        open_groups = materialize(mixed.select(F.explode(F.array("root_a", "root_b")).alias("root")).distinct(),
                                  "near-duplicate-open-groups")
        if not open_groups.isEmpty():
            members = (owners.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
                       .join(open_groups, "root", "left_semi"))
            found = rare_shingle_pairs(docs, materialize(members.select("node", "doc_id"), "near-duplicate-members"),
                                       groups, shingle_words, percent)
            links = links.union(confirmed(materialize(_likely(found, nodes, percent), "near-duplicate-rare")))
            groups = materialize(components(links), "near-duplicate-groups")

    # The smallest doc_id of each group, on its nodes; only then do the documents come in.
    named = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("low"))
    names = named.join(smallest, "root").select("node", "low")
    return (rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
            .join(names, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("low")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs whose nodes are in different groups, with these groups."""
    pairs = pairs.select("a", "b", "crowded")
    for side in "ab":
        pairs = pairs.join(groups.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
    return (pairs.select("a", "b", "crowded", *[F.coalesce(f"root_{side}", side).alias(f"root_{side}") for side in "ab"])
            .where("root_a <> root_b"))


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose signatures don't rule out that they are similar enough."""
    pairs = pairs.select("a", "b")
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("signature").alias(f"sig_{side}")), side)
    return pairs.mapInArrow(lambda batches: _same_sized(batches, percent / 100), "a long, b long")
