"""Link near-duplicate texts by the Jaccard similarity of their word shingles.

A set's parity sketch is an array of parts: each shingle belongs to one part, and a part is the XOR of
its shingles' hashes. A shingle that only one of two sets has changes one part, so the parts in which
two sketches differ, and likewise the Hamming distance of sketches of single bits, are never more than
the shingles in which the sets differ. Similar sets therefore agree in many parts:

1. In a size band, sets that agree in a part become candidates (the pigeonhole join).
2. A pair whose bit sketches are too far apart for the similarity is dropped.
3. The rest are verified on their whole sets.

A part that many sets have, such as one from a shared passage, first joins each set to a few others of
its group only. What that leaves apart is compared in blocks (``crowded_links``), so no link is lost.
Copies are first reduced to one representative, so that they cost no pairs at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.columns import with_text_columns
from panelkit.llm.words import WHITE_SPACE, WordHasher, lookup, mix, shingles, text_chunks
from panelkit.sources.locations import run_dir
from panelkit.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.75

# Sets of up to this size use every shingle as a part, so a similar pair always shares one. For larger
# ones PARTS parts are kept, of about SHINGLES_PER_PART shingles each. A pair at the similarity agrees in
# each with a probability of 0.39 to 0.47, so in none of them with one below 1e-11.
SMALL_SET = 96
PARTS = 56
SHINGLES_PER_PART = 1.85
# Of these parts a pair at the similarity shares SHARED_PARTS or more, but for a probability under 1e-7.
SHARED_PARTS = 5
# Members of a part's group are paired with its first one and with this many before them. That is all
# pairs of groups of up to NEIGHBOURS + 2; what stays apart in larger ones is compared in blocks.
NEIGHBOURS = 6
# Shingles of the sets in a block; each set counts SET_COST more.
BLOCK_SHINGLES = 1 << 20
SET_COST = 100

SKETCH = "n_shingles long, set_id long, parts array<long>, bits binary"


def _distinct_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hasher = WordHasher(WHITE_SPACE)
    for _, _, data, offsets in text_chunks(texts):
        hashes, bounds = hasher(data, offsets)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(shingles(hashes[a:b], SHINGLE_WORDS))


def _band_parts(values: np.ndarray, band: int) -> np.ndarray:
    """Keys of the parts of a set in a size band; equal keys mean equal parts.

    The lowest bit tells a set's two bands apart: it is that of the band's number.
    """
    def keyed(parts: np.ndarray) -> np.ndarray:
        return mix(parts) & ~np.uint64(1) | np.uint64(band & 1)

    seed = np.uint64(band * 1_000_003 + 17)
    if not band:
        return keyed(values ^ mix(seed + np.zeros(1, np.uint64)))
    parts = np.uint64(round(SMALL_SET * 2 ** band / SHINGLES_PER_PART))
    # the values are sorted, so the first parts are a prefix and each part is a run
    part = ((values >> np.uint64(32)) * parts) >> np.uint64(32)
    part = part[: np.searchsorted(part, PARTS)]
    if not len(part):
        return part
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    return keyed(np.bitwise_xor.reduceat(mix(values[: len(part)]), starts) ^ mix(part[starts] + seed))


def sketch_set(values: np.ndarray) -> tuple[int, int, np.ndarray, bytes]:
    """(size, id of the set, part keys, parity bits) of a set of sorted distinct hashes."""
    n = len(values)
    if not n:
        return 0, 0, values, b""
    band = max(0, int(np.ceil(np.log2(n / SMALL_SET))))
    keys = _band_parts(values, band)
    if n > SIMILARITY * SMALL_SET * 2 ** band:  # a similar set may be in the next band
        keys = np.concatenate([keys, _band_parts(values, band + 1)])
    width = max(64, 1 << int(2 * n - 1).bit_length())
    bits = np.packbits(np.bincount((values & np.uint64(width - 1)).astype(np.int64), minlength=width).astype(np.uint8) & 1)
    return n, int(mix(values).sum().view(np.int64)), keys, bits.tobytes()


def _sketcher() -> Callable[[pa.Array], list]:
    def sketch(texts: pa.Array) -> list:
        n, ids, parts, bits = zip(*map(sketch_set, _distinct_shingles(texts)), strict=True)
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        keys = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts).view(np.int64)))
        return [pa.array(n, pa.int64()), pa.array(ids, pa.int64()), keys, pa.array(bits, pa.binary())]
    return sketch


def _close_enough(a: bytes, b: bytes, size: int) -> bool:
    """Whether the parity bits allow the similarity for sets whose sizes add up to ``size``."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0) if len(y) > len(x) else y
    return int(np.bitwise_count(x ^ y).sum()) <= size * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9


def _sketch_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, size, bits_a, bits_b = (c.to_pylist() for c in batch.columns)
        keep = pa.array([_close_enough(x, y, n) for x, y, n in zip(bits_a, bits_b, size, strict=True)], pa.bool_())
        yield pa.RecordBatch.from_arrays(list(batch.select([0, 1]).filter(keep).columns), ["a", "b"])


def verify_pairs(pairs: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the distinct candidate ``pairs`` (a, b) whose whole sets are similar."""
    bits = sketches.select("doc_id", "n_shingles", "bits")
    near = (pairs.join(bits.toDF("a", "n_a", "bits_a"), "a").join(bits.toDF("b", "n_b", "bits_b"), "b")
            .where(F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b"))
            .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("size"), "bits_a", "bits_b")
            .mapInArrow(_sketch_filter, "a long, b long"))
    near = _stored(near, "near-pairs")
    needed = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _whole_sets(docs, needed)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (near.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .where(100 * shared >= 100 * SIMILARITY * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"))


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that lost executors repeat little."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connect(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the smallest node it is connected with.

    Alternates two steps until nothing changes: larger neighbours move to a node's smallest neighbour,
    then smaller ones do. Only counts reach the driver, and every round is stored.
    """
    edges = _stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                    .where("node != root").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("root"), F.col("node")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node")
        edges = _stored(small.select("node", F.col("low").alias("root")).union(
            small.where("root != low").select(F.col("root"), F.col("low"))).distinct(), "edges")
        # a star forest has no root that is a node, and stays as it is
        state = edges.agg(F.count("*"), F.sum(F.hash("node", "root").cast("long"))).first()
        if state == before:
            return edges
        before = state


def _candidates_of_block(sets: pa.Table, roots: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each row, the later ones that its size and parity bits allow to be similar and whose root differs.

    ``sets`` is sorted by size and holds the blocks ``low`` and ``high`` of a group: pairs between them, or
    within the one. ``roots`` may change in the meantime.
    """
    sizes, block = (sets[c].to_numpy() for c in ("n_shingles", "block"))
    bits = [np.frombuffer(b, np.uint64) for b in sets["bits"].to_pylist()]
    between = sets["low"][0] != sets["high"][0]
    ends = np.searchsorted(sizes, np.floor(sizes / SIMILARITY), "right")
    first, table = 0, np.zeros((0, 0), np.uint64)
    for i, end in enumerate(ends):
        apart = roots[i + 1: end] != roots[i]
        if between:
            apart &= block[i + 1: end] != block[i]
        if not apart.any():
            continue
        if len(bits[i]) != table.shape[1]:  # larger sets have wider bits, which are folded
            first = i
            table = np.stack([np.bitwise_xor.reduce(b.reshape(-1, len(bits[i])), axis=0) for b in bits[i:]])
        others = i + 1 + np.flatnonzero(apart)
        distance = np.bitwise_count(table[others - first] ^ table[i - first]).sum(axis=1, dtype=np.int64)
        others = others[distance <= (sizes[others] + sizes[i]) * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9]
        if len(others):
            yield i, others


PLACED = "key long, low int, high int, block int, doc_id long, root long, n_shingles long, bits binary"


def _sets_with_candidates(sets: pa.Table) -> pa.Table:
    """The sets of a block that have a candidate in it; only these are compared as a whole."""
    sets = sets.sort_by("n_shingles")
    kept = np.zeros(len(sets), bool)
    for i, others in _candidates_of_block(sets, sets["root"].to_numpy()):
        kept[i] = kept[others] = True
    return sets.filter(pa.array(kept))


def _links_of_block(sets: pa.Table) -> pa.Table:
    """Links that join components of the sets in a block, at most one for each component less one.

    Pairs of a component are never compared; the other candidates are verified on the whole sets.
    """
    sets = sets.sort_by("n_shingles").combine_chunks()
    ids, roots, sizes = (sets[c].to_numpy().copy() for c in ("doc_id", "root", "n_shingles"))
    values = sets["shingles"].combine_chunks().flatten().to_numpy().view(np.uint64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    found = [np.zeros((2, 0), np.int64)]
    for i, others in _candidates_of_block(sets, roots):
        own, counts = values[starts[i]: starts[i + 1]], sizes[others]
        before = np.cumsum(counts) - counts
        compared = values[np.arange(counts.sum()) + np.repeat(starts[others] - before, counts)]
        shared = np.add.reduceat(lookup(own, compared) >= 0, before, dtype=np.int64)
        for other in others[100 * shared >= 100 * SIMILARITY * (counts + sizes[i] - shared)]:
            if roots[other] != roots[i]:
                roots[roots == roots[other]] = roots[i]
                found.append(np.array([[ids[i]], [ids[other]]]))
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _whole_sets(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the texts whose ids are ``needed``; the shingles are sorted as unsigned numbers."""
    return with_text_columns(
        docs.select("doc_id", "text").join(needed, "doc_id", "left_semi"), "shingles array<long>",
        lambda: lambda texts: [pa.array([s.view(np.int64) for s in _distinct_shingles(texts)], pa.list_(pa.int64()))],
        keep_text=False)


def crowded_links(first: DataFrame, members: DataFrame, roots: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) among sets that are still apart and meet only in groups of many sets.

    Such a pair shares all its common parts with groups that hold several components. Sets with too few
    of these parts are done. The others keep the rarest ones, as many as it takes for every similar pair
    to have one in common, and are compared there block by block. Only links that join components leave a
    block, so the result grows with the sets and not with their pairs.
    """
    crowded = members.where("crowded is not null").select(F.col("crowded").alias("key")).distinct()
    parts = (first.select("doc_id", "n_shingles", F.explode("parts").alias("key")).join(crowded, "key")
             .join(roots.toDF("doc_id", "root"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id")))
    several = F.min("root") != F.max("root")
    undecided = parts.groupBy("key").agg(F.count("*").alias("members"), several.alias("several")).where("several").drop("several")
    band = F.col("key").bitwiseAND(F.lit(1)).alias("band")
    needed = F.when((F.col("n_shingles") <= SMALL_SET) & (F.col("band") == 0), F.ceil(SIMILARITY * F.col("n_shingles"))).otherwise(SHARED_PARTS)
    rarest = _stored(
        parts.join(undecided, "key").groupBy("doc_id", "root", "n_shingles", band)
        .agg(F.sort_array(F.collect_list(F.struct("members", "key"))).alias("common"))
        .withColumn("kept", (F.size("common") - needed + 1).cast("int")).where("kept > 0").join(first.select("doc_id", "bits"), "doc_id")
        .select("doc_id", "root", "n_shingles", "bits", F.explode(F.slice("common", F.lit(1), F.col("kept"))["key"]).alias("key")), "common-parts")

    blocks = (rarest.groupBy("key").agg(F.ceil(F.sum(F.col("n_shingles") + SET_COST) / BLOCK_SHINGLES).cast("int").alias("blocks"),
                                        several.alias("several")).where("several").drop("several"))
    placed = (rarest.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "doc_id", "root", "n_shingles", "bits"))
    in_block = ["key", "low", "high"]
    near = _stored(placed.groupBy(*in_block).applyInArrow(_sets_with_candidates, PLACED), "crowded-sets")
    sets = _whole_sets(docs, near.select("doc_id").distinct())
    return near.join(sets, "doc_id").groupBy(*in_block).applyInArrow(_links_of_block, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Two texts are linked if the Jaccard similarity of their sets of SHINGLE_WORDS-word shingles is
    SIMILARITY or more; ``component_id`` is the smallest doc_id reachable by links. A text with fewer
    words is one shingle. Null and empty texts have none and are linked with nothing. Repeated rows are
    copies of each other; rows with a null id are left out of all links.
    """
    sketches = _stored(with_text_columns(docs.select("doc_id", "text"), SKETCH, _sketcher, keep_text=False), "sketches")
    copies = (sketches.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("first_id")))
    first = sketches.join(copies.select(F.col("first_id").alias("doc_id"), "set_id"), ["doc_id", "set_id"], "left_semi").dropDuplicates(["doc_id"])

    group = Window.partitionBy("key").orderBy("doc_id")
    near = F.array(*[F.lag("doc_id", k).over(group) for k in range(1, NEIGHBOURS + 1)])
    members = _stored(first.select("doc_id", F.explode("parts").alias("key"))
                      .select("doc_id", F.first("doc_id").over(group).alias("head"), near.alias("near"),
                              F.when(F.row_number().over(group) > NEIGHBOURS + 2, F.col("key")).alias("crowded"))
                      .where(F.col("near")[0].isNotNull()), "part-members")
    # the head that a set meets most often is the likeliest to be similar
    heads = (members.groupBy("doc_id", "head").count().groupBy("doc_id").agg(F.max_by("head", F.struct("count", -F.col("head"))).alias("head")))
    links = _stored(verify_pairs(heads.select(F.col("head").alias("a"), F.col("doc_id").alias("b")), first, docs), "head-links")
    roots = connect(links)
    # the other pairs matter only where they would connect what is still apart
    pairs = members.select(F.col("doc_id").alias("b"), F.explode(F.array_append("near", F.col("head"))).alias("a")).where("a is not null").distinct()
    apart = (pairs.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left")
             .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"))
    roots = connect(links.union(verify_pairs(apart, first, docs)))
    crowded = _stored(crowded_links(first, members, roots, docs), "crowded-links")
    if not crowded.isEmpty():
        roots = connect(roots.toDF("a", "b").union(crowded))

    return (sketches.select("doc_id", "n_shingles", "set_id").join(copies, ["set_id", "n_shingles"], "left")
            .join(roots.toDF("first_id", "root"), "first_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "first_id", "doc_id").alias("component_id")))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of near-duplicate texts among all documents."""
    return near_duplicates(read_table(spark, root, "documents"))
