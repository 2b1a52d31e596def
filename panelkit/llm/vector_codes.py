"""Compress vectors to one byte per part, with a codebook for each part position (product quantisation).

Components are fixed-point integers, so all sums and distances are exact and the result does not depend on
how the rows are partitioned. The nearest entries are found by pivots (LAESA): the distances of every part to
a few fixed pivots are computed once and stored. In each round the entries' distances to the same pivots give
lower bounds, since two distances to one pivot differ by no more than part and entry are apart. Entries are
tried in order of their bounds, and those whose bound is above the best distance found are never compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.joins import join_lookup
from panelkit.sources.locations import run_dir
from panelkit.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
# A component's integer is floor(SCALE * component).
SCALE = 1024
PIVOTS = 6
# Entries with the lowest bounds, compared first to get a good distance early.
FIRST_TRIED = 8
# Parts compared at a time.
ROWS = 1024
# Squared distances stay below this, so that a distance and an entry fit in one 64-bit integer.
LARGEST_DISTANCE = 1 << 54


def is_complete(vector: str) -> Column:
    """Whether a vector has no null or non-finite component; false for null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def farthest_entries(entries: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` distinct rows of ``entries``, each as far as possible from those before it."""
    if not len(entries):
        return entries
    chosen = [0]
    apart = ((entries - entries[0]) ** 2).sum(axis=1)
    while len(chosen) < count and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((entries - entries[chosen[-1]]) ** 2).sum(axis=1))
    return entries[chosen]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of ``a`` and those of ``b``."""
    found = np.empty((len(a), len(b)))
    for j, row in enumerate(b):
        found[:, j] = ((a - row) ** 2).sum(axis=1)
    return np.sqrt(found)


def nearest_entries(x: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, entry_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the nearest entry of each row of ``x``, the lower index if tied.

    ``to_pivots`` and ``entry_pivots`` are the rows' and the entries' distances to the pivots.
    """
    bounds = np.zeros((len(x), len(entries)))
    for p in range(entry_pivots.shape[1]):
        np.maximum(bounds, np.abs(to_pivots[:, p, None] - entry_pivots[None, :, p]), out=bounds)
    # stored distances are rounded to single precision
    bounds -= 1e-6 * (to_pivots.max(axis=1, initial=0)[:, None] + entry_pivots.max(axis=1, initial=0)[None, :])
    tried = min(FIRST_TRIED, len(entries))
    first = np.argpartition(bounds, tried - 1, axis=1)[:, :tried]
    best = ((x[:, None] - entries[first]) ** 2).sum(axis=2).min(axis=1)
    row, entry = np.nonzero(bounds <= np.sqrt(best.astype(float))[:, None])
    apart = x[row] - entries[entry]
    found = np.einsum("ij,ij->i", apart, apart) * ENTRIES + entry
    found = np.minimum.reduceat(found, np.searchsorted(row, np.arange(len(x))))
    return found % ENTRIES, found // ENTRIES


class Codebooks:
    """Entries (part, entry, component) and the fixed pivots of each part position."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.pivots = [farthest_entries(book, PIVOTS) for book in entries]

    def read(self, column: pa.Array) -> np.ndarray:
        """Vectors as integers (row, part, component)."""
        width = self.entries.shape[2]
        lengths = np.diff(column.offsets.to_numpy())
        if (lengths != PARTS * width).any():
            raise ValueError(f"all vectors must have {PARTS * width} components, found {sorted(set(lengths.tolist()))}")
        x = column.flatten().to_numpy().reshape(len(column), PARTS, width)
        if 4 * width * float(np.abs(x).max(initial=0)) ** 2 >= LARGEST_DISTANCE:
            raise ValueError("vectors have components too large to compare exactly")
        return x

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """For slices of ``batches`` (x, to_pivots, ...): the slice, its vectors, nearest entries and squared distances."""
        entry_pivots = [distances(book, pivots) for book, pivots in zip(self.entries, self.pivots, strict=True)]
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            x = self.read(batch.column(0))
            to_pivots = np.split(batch.column(1).flatten().to_numpy().reshape(len(x), -1),
                                 np.cumsum([len(p) for p in self.pivots])[:-1], axis=1)
            found = [nearest_entries(x[:, k], to_pivots[k], self.entries[k], entry_pivots[k]) for k in range(PARTS)]
            yield batch, x, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def digest(self) -> str:
        """SHA-256 of all components, comma-joined by part, entry and place."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def first_codebooks(vectors: DataFrame) -> Codebooks:
    """The parts of the ENTRIES vectors (vec_id, x) with the smallest ids."""
    rows = vectors.select("vec_id", "x").orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(ENTRIES).collect()
    sizes = {len(r["x"]) for r in rows} or {0}
    if len(sizes) > 1 or max(sizes) % PARTS:
        raise ValueError(f"vectors must have one length that {PARTS} divides, found {sorted(sizes)}")
    x = np.array([r["x"] for r in rows], np.int64).reshape(len(rows), PARTS, max(sizes) // PARTS)
    return Codebooks(x.transpose(1, 0, 2).copy())


def add_pivot_distances(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """(x, to_pivots, vec_id, label): the distances of every part to its position's pivots, part by part."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = books.read(batch.column(0))
            found = np.concatenate([distances(x[:, k], books.pivots[k]) for k in range(PARTS)], axis=1).astype(np.float32)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1], found.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, *batch.columns[1:]], ["x", "to_pivots", "vec_id", "label"])

    inputs = vectors.select("x", "vec_id", "label")
    schema = T.StructType([inputs.schema["x"], T.StructField("to_pivots", T.ArrayType(T.FloatType())), *inputs.schema.fields[1:]])
    return inputs.mapInArrow(measure, schema)


def move_entries(measured: DataFrame, books: Codebooks) -> None:
    """One round: replace every entry by the floored mean of the parts nearest to it; unused ones stay.

    Tasks add up their own parts, and Spark adds up the tasks' sums, so one row for each entry reaches
    the driver.
    """
    parts, entries, width = books.entries.shape
    sums = [f"s{j}" for j in range(width)]
    names = ["part", "entry", "n", *sums]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for _, x, nearest, _ in books.assign(batches):
            place = (nearest + np.arange(parts) * entries).ravel()
            order = np.argsort(place, kind="stable")
            place, first = np.unique(place[order], return_index=True)
            ones = np.ones((len(order), 1), np.int64)
            total[place] += np.add.reduceat(np.hstack([ones, x.reshape(-1, width)])[order], first)
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used // max(entries, 1), used % max(entries, 1), *total[used].T)], names)

    found = (measured.select("x", "to_pivots").mapInArrow(add_up, ", ".join(f"{c} long" for c in names))
             .groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(s).alias(s) for s in sums]))
    for row in found.collect():
        books.entries[row["part"], row["entry"]] = [row[s] // row["n"] for s in sums]


def compress_vectors(vectors: DataFrame, vector: str = "embedding") -> tuple[DataFrame, Codebooks]:
    """(vec_id, label, code, error) of every complete vector of ``vectors``, and the codebooks.

    ``code`` has one byte for each part, the index of its entry; ``error`` is the sum of the parts' squared
    distances to their entries, in units of 1 / SCALE. Vectors that are null or have null or non-finite
    components are left out. Repeated rows count as often as they occur, and other columns are ignored.
    Vectors of different lengths, or of one that PARTS does not divide, raise an error.
    """
    kept = vectors.where(is_complete(vector)).select(
        "vec_id", "label", F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("x"))
    books = first_codebooks(kept)
    path = run_dir(vectors.sparkSession, "part-distances")
    add_pivot_distances(kept, books).write.parquet(path)
    measured = vectors.sparkSession.read.parquet(path)
    for _ in range(ROUNDS):
        move_entries(measured, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest, error in books.assign(batches):
            codes = pa.array([row.tobytes() for row in nearest.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], codes, pa.array(error.sum(axis=1))], ["vec_id", "label", "code", "error"])

    schema = T.StructType([measured.schema["vec_id"], measured.schema["label"], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return measured.mapInArrow(encode, schema), books


def run_vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes and errors of all embeddings, with the error of each label and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, root, "embeddings"))
    path = run_dir(spark, "vector-codes")
    codes.write.parquet(path)
    codes = spark.read.parquet(path)
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_lookup(codes, labels, "label", null_safe=True).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
