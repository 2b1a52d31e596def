"""Cut a corpus into shards of near-equal size without splitting groups of equal content.

Content hashes deal the groups into an ordered row of slices, whose number is fixed, so that the
table of slice sizes stays small however large the corpus is. The cuts are then the minimax
contiguous partition of that row: the smallest capacity is found by binary search, each trial being
a greedy pass over the sizes. Everything that touches rows is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.sources.tables import read_table

SLICES = 4096
CELLS = 512


def _last_shard(sizes: list[int], capacity: int) -> int:
    """Number of shards that sizes fill, in order, when none may exceed ``capacity``."""
    shards, fill = 1, 0
    for size in sizes:
        if fill + size > capacity:
            shards, fill = shards + 1, 0
        fill += size
    return shards


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Shard of each of the ordered ``sizes``; contiguous, with the largest shard as small as possible.

    After each cut the smallest capacity is searched again for the rest, so that the later shards are
    even as well.
    """
    found: list[int] = []
    for shard in range(shards):
        rest = sizes[len(found):]
        low, high = max([0, *rest]), sum(rest)
        while low < high:
            middle = (low + high) // 2
            if _last_shard(rest, middle) <= shards - shard:
                high = middle
            else:
                low = middle + 1
        fill = 0
        for size in rest:
            fill += size
            if fill > low:
                break
            found.append(shard)
    return found


def slice_shards(sizes: dict[int, int], shards: int) -> list[int]:
    """Shard of every slice, by its number. ``sizes`` has the bytes of those that aren't empty.

    Slices above an even share come first, so that one very large group fills a shard of its own and
    the others share the rest evenly.
    """
    even = sum(sizes.values()) / shards
    order = sorted(sizes, key=lambda s: (-sizes[s] if sizes[s] > even else 0, s))
    placed = dict(zip(order, minimax_cuts([sizes[s] for s in order], shards), strict=True))
    return [placed.get(s, 0) for s in range(SLICES)]


def assign_shards(rows: DataFrame, content: str, size: str, key: str, shards: int = 8) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; rows with equal ``content`` share a shard.

    ``size`` is the column to balance, ``key`` any column that spreads rows evenly (it orders the
    slots). Slots number the rows of a shard from 0 without gaps. Null content is a group like any
    other, repeated rows keep one slot each, and an empty table stays empty.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(F.col(content)), F.lit(SLICES)).cast("int"))
    # SLICES numbers at most
    sizes = {r["_slice"]: r["bytes"] for r in sliced.groupBy("_slice").agg(F.sum(size).alias("bytes")).collect()}
    dealt = sliced.withColumns({"shard": F.get(F.lit(slice_shards(sizes, shards)), F.col("_slice")),
                                "_cell": F.pmod(F.xxhash64(F.col(key)), F.lit(CELLS)).cast("int")})
    # one row per shard and cell, shards * CELLS at most
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (dealt.groupBy("shard", "_cell").count()
             .select("shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("shard", "_cell").orderBy(key)
    return (dealt.withColumn("_place", F.row_number().over(within))
            .join(F.broadcast(cells), ["shard", "_cell"])
            .withColumn("slot", F.col("_before") + F.col("_place") - 1)
            .drop("_slice", "_cell", "_place", "_before"))


def run_document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of ``documents`` with near-equal bytes; equal texts stay together.

    The size of a row is the length of its text in UTF-8 plus 1 (a null text has none), and
    ``text_crc32`` lets a reader verify a shard's texts.
    """
    rows = read_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("content"))
    return assign_shards(rows, "content", "size", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
