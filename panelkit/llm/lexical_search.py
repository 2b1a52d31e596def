"""Rank documents for text queries by the terms that they share, exactly.

A score is a product of two vectors over the terms: a query's term weights and a document's saturated term
counts. Queries and documents each form a hierarchy whose nodes hold the largest value of every term among
their members. The product of two nodes' maxima is never less than any score between their members, so if
it is below the weakest score that all queries of a node have kept so far, none of the node's documents is
compared with them. Every task searches its own documents; Spark merges what the tasks have kept.

All values are integers. They are multiplied as doubles, which are exact in the range that is checked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from panelkit.llm.columns import with_text_columns
from panelkit.llm.words import NOT_ALPHANUMERIC, WordHasher, lookup, text_chunks
from panelkit.sources.locations import run_dir
from panelkit.sources.tables import read_table

TOP = 20
# Terms of the queries that are searched in one pass over the documents; more queries take more passes.
BLOCK_TERMS = 1 << 20
# Queries in a group and in a leaf of their hierarchy, and the documents' nodes.
GROUP_QUERIES = 64
LEAF_QUERIES = 8
NODE_DOCUMENTS = 512
LEAF_DOCUMENTS = 64
# Most cells of a matrix; groups and nodes with more terms have fewer members.
CELLS = 1 << 22
# Above every term count's value.
LARGEST_VALUE = 1_000_000
# The tasks' results are merged in so many parts of each query's before they come together.
MERGE_PARTS = 64

LAST_ID = (1 << 63) - 1
COUNTS = "n_terms long, terms array<int>, counts array<int>"


class QueryBlock:
    """Queries as lists of numbered terms."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids = ids
        hasher, hashes, sizes = WordHasher(NOT_ALPHANUMERIC), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, data, offsets in text_chunks(pa.array(texts, pa.large_string())):
            found, bounds = hasher(data, offsets)
            hashes.append(found)
            sizes.append(np.diff(bounds))
        self.vocabulary, terms = np.unique(np.concatenate(hashes), return_inverse=True)
        query = np.repeat(np.arange(len(ids)), np.concatenate(sizes))
        pairs, self.repeats = np.unique(query * len(self.vocabulary) + terms, return_counts=True)
        self.terms = pairs % max(len(self.vocabulary), 1)
        self.bounds = np.searchsorted(pairs, np.arange(len(ids) + 1) * len(self.vocabulary))

    def counter(self) -> Callable[[pa.Array], list]:
        """A function from texts to COUNTS: all terms of a text, and the counts of those that the queries have."""
        hasher, vocabulary = WordHasher(NOT_ALPHANUMERIC), self.vocabulary

        def count(texts: pa.Array) -> list:
            sizes, terms, counts, lengths = [], [], [], []
            for first, end, data, offsets in text_chunks(texts):
                hashes, bounds = hasher(data, offsets)
                found = lookup(vocabulary, hashes)
                text = np.repeat(np.arange(end - first), np.diff(bounds))[found >= 0]
                pairs, repeats = np.unique(text * len(vocabulary) + found[found >= 0], return_counts=True)
                sizes.append(np.diff(bounds))
                terms.append(pairs % max(len(vocabulary), 1))
                counts.append(repeats)
                lengths.append(np.diff(np.searchsorted(pairs, np.arange(end - first + 1) * len(vocabulary))))
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(lengths))]), pa.int32())
            return [pa.array(np.concatenate(sizes)), *(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(v), pa.int32()))
                                                       for v in (terms, counts))]
        return count

    def groups(self, weights: np.ndarray) -> list[QueryGroup]:
        """The queries in groups of similar ones; ``weights`` are those of the terms."""
        values = self.repeats * weights[self.terms]

        def similar_order(queries: np.ndarray) -> np.ndarray:
            """Halve the queries by which of two unlike ones they resemble, again and again."""
            if len(queries) <= LEAF_QUERIES:
                return queries
            likeness, one = [], queries[0]
            for _ in range(2):
                own = np.zeros(len(weights))
                own[self.terms[self.bounds[one]: self.bounds[one + 1]]] = values[self.bounds[one]: self.bounds[one + 1]]
                sums = np.concatenate([[0], np.cumsum(own[self.terms] * values)])
                likeness.append((sums[self.bounds[1:]] - sums[self.bounds[:-1]])[queries])
                one = queries[likeness[0].argmin()]
            queries = queries[np.argsort(likeness[0] - likeness[1], kind="stable")]
            middle = len(queries) // 2
            return np.concatenate([similar_order(queries[:middle]), similar_order(queries[middle:])])

        found, members, terms = [], [], 0
        for query in similar_order(np.flatnonzero(np.diff(self.bounds))).tolist():
            size = int(self.bounds[query + 1] - self.bounds[query])
            if members and (len(members) == GROUP_QUERIES or (terms + size) * (len(members) + 1) > CELLS):
                found.append(QueryGroup(self, members, values))
                members, terms = [], 0
            members.append(query)
            terms += size
        return [*found, QueryGroup(self, members, values)] if members else found


class QueryGroup:
    """Similar queries with the best documents that they have met."""

    def __init__(self, block: QueryBlock, queries: list[int], values: np.ndarray):
        self.queries = np.array(queries)
        places = [slice(block.bounds[q], block.bounds[q + 1]) for q in queries]
        self.terms = np.unique(np.concatenate([block.terms[p] for p in places]))
        weights = np.zeros((len(queries), len(self.terms)), np.int64)
        for row, p in zip(weights, places, strict=True):
            row[np.searchsorted(self.terms, block.terms[p])] = values[p]
        exact = int(weights.max(axis=0).sum()) * LARGEST_VALUE < 1 << 53
        self.weights = weights.astype(float) if exact else weights
        self.leaves = np.arange(0, len(queries), LEAF_QUERIES)
        self.leaf_maxima = np.maximum.reduceat(self.weights, self.leaves, axis=0)
        self.scores = np.zeros((len(queries), TOP), np.int64)
        self.documents = np.full((len(queries), TOP), LAST_ID)
        self.compared = 0

    def weakest(self) -> np.ndarray:
        """For each leaf, the score that a document must reach to count for any of its queries."""
        return np.maximum(np.minimum.reduceat(self.scores[:, -1], self.leaves), 1)

    def search(self, documents: np.ndarray, row: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        """Compare documents, whose ``value`` of ``term`` stands at index ``row``, with the queries."""
        column = lookup(self.terms, term)
        row, value, column = row[column >= 0], value[column >= 0], column[column >= 0]
        bounds = np.stack([np.bincount(row, value * leaf[column], len(documents)) for leaf in self.leaf_maxima])
        highest = bounds.max(axis=0)
        # documents that are like the same queries stand together, which keeps their nodes' maxima low
        order = np.lexsort((-highest, bounds.argmax(axis=0)))
        bounds = bounds * (1 + 1e-9)  # sums of large integers may be rounded
        order = order[(bounds >= self.weakest()[:, None]).any(axis=0)[order]]
        place = np.full(len(documents), len(order))
        place[order] = np.arange(len(order))
        sorting = np.argsort(place[row], kind="stable")
        row, column, value = place[row][sorting], column[sorting], value[sorting]
        size = max(1, min(NODE_DOCUMENTS, CELLS // len(self.terms)))
        starts = np.arange(0, len(order), size)
        # the likeliest come first, so that the others can be left out
        for start in starts[np.argsort(-np.maximum.reduceat(highest[order], starts))] if len(order) else starts:
            end = min(start + size, len(order))
            a, b = np.searchsorted(row, [start, end])
            node = np.zeros((end - start, len(self.terms)), self.weights.dtype)
            node[row[a:b] - start, column[a:b]] = value[a:b]
            near = np.flatnonzero(self.leaf_maxima @ node.max(axis=0) >= self.weakest())
            for at in range(0, len(node) if len(near) else 0, LEAF_DOCUMENTS):
                leaf = node[at: at + LEAF_DOCUMENTS]
                nearer = near[self.leaf_maxima[near] @ leaf.max(axis=0) >= self.weakest()[near]]
                members = order[start + at: start + at + len(leaf)]
                alone = (bounds[nearer][:, members] >= self.weakest()[nearer, None]).any(axis=0)
                if alone.any():
                    queries = (self.leaves[nearer][:, None] + np.arange(LEAF_QUERIES)).ravel()
                    queries = queries[queries < len(self.queries)]
                    self._keep(queries, (self.weights[queries] @ leaf[alone].T).astype(np.int64), documents[members[alone]])

    def _keep(self, queries: np.ndarray, scores: np.ndarray, documents: np.ndarray) -> None:
        """Keep the TOP best documents of each query, the lower id first if scores are equal."""
        self.compared += scores.size
        better = (scores >= np.maximum(self.scores[queries, -1:], 1)).any(axis=1)
        queries, scores = queries[better], scores[better]
        scores = np.hstack([self.scores[queries], scores])
        ids = np.hstack([self.documents[queries], np.broadcast_to(documents, (len(queries), len(documents)))])
        best = np.lexsort((ids, -scores), axis=1)[:, :TOP]
        self.scores[queries] = np.take_along_axis(scores, best, axis=1)
        self.documents[queries] = np.take_along_axis(ids, best, axis=1)


def query_blocks(queries: DataFrame) -> Iterator[QueryBlock]:
    """The queries (item_id, text) in blocks of about BLOCK_TERMS, so that none is too large to send."""
    ids, texts, size = [], [], 0
    for row in queries.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"] or "") // 5
        if size >= BLOCK_TERMS:
            yield QueryBlock(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield QueryBlock(ids, texts)


def term_weights(counted: DataFrame, block: QueryBlock) -> tuple[np.ndarray, int, int]:
    """The weight of each term, the number of documents with terms, and the number of all their terms."""
    n_terms = len(block.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n_terms, np.int64)
        for batch in batches:
            found += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], ["term", "documents"])

    documents, length = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(n_terms, np.int64)
    rows = counted.select("terms").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    for term, holding in rows.collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    return weights, documents, length


def search_counted(counted: DataFrame, block: QueryBlock, id_type: T.DataType) -> DataFrame:
    """(item_id, rank, doc_id, score) of a block's queries among documents (doc_id, COUNTS)."""
    weights, documents, length = term_weights(counted, block)
    groups = block.groups(weights)
    names = ["query", "item_id", "doc_id", "score"]
    schema = T.StructType([T.StructField(c, id_type if c == "item_id" else T.LongType()) for c in names])
    ids = pa.array(block.ids, to_arrow_type(id_type))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).fill_null(LAST_ID).to_numpy()
            sizes, terms, counts = batch.column(1).to_numpy(), batch.column(2), batch.column(3).flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(batch)), np.diff(terms.offsets.to_numpy()))
            spread = 75 + 25 * sizes * documents // max(length, 1)
            value = 1_000_000_000 * counts // (1000 * counts + 12 * spread[row])
            for group in groups:
                group.search(doc_ids, row, terms.flatten().to_numpy(), value)
        for group in groups:
            query, place = np.nonzero(group.scores)
            found = group.queries[query]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), ids.take(pa.array(found)), pa.array(group.documents[query, place]), pa.array(group.scores[query, place])], names)

    found = counted.select("doc_id", *[c.split()[0] for c in COUNTS.split(", ")]).mapInArrow(search, schema)
    best = [F.col("score").desc(), F.col("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))
    for keys in ([F.col("query"), part], [F.col("query")]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= TOP)
    return found.select("item_id", "rank", F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "score")


def rank_documents(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """The TOP best of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text), as (item_id, rank, doc_id, score).

    Scores are those of the terms that both have, rarer ones counting more, repeats in a document and its
    length counting less and less. Documents that share no term have no rank, and equal scores rank by
    doc_id, null last. Null and empty texts have no terms. Repeated rows are documents of their own, and
    so are repeated queries. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "ranked")
    schema = T.StructType([T.StructField("item_id", queries.schema["item_id"].dataType), T.StructField("rank", T.IntegerType()),
                           T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    spark.createDataFrame([], schema).write.parquet(path)
    for block in query_blocks(queries):
        counted = run_dir(spark, "term-counts")
        with_text_columns(docs.select("doc_id", "text"), COUNTS, block.counter, keep_text=False).write.parquet(counted)
        search_counted(spark.read.parquet(counted), block, schema["item_id"].dataType).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def run_ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
