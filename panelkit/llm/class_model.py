"""Score texts by a class-based bigram language model (Brown clusters).

The exchange algorithm sorts frequent words into classes such that the class of one word says as much
as possible about the class of the next. A text's probability is the product, over its words, of the
transition from class to class and of the word within its class. Every other word of the training
texts then joins the class that suits the words around it best. Counts and classes of rare words stay
distributed, and texts are joined with them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.words import WHITE_SPACE, WordHasher, lookup, text_chunks
from panelkit.sources.locations import run_dir
from panelkit.sources.tables import read_table

# Words whose counts and classes travel with the tasks, and how many of them the exchange algorithm sorts.
FREQUENT = 200_000
CLUSTERED = 1000
CLASSES = 40
PASSES = 6
SMOOTHING = 0.1
# The token that ends every text; its hash can't be told from a word's, but equals none by chance alone.
END = np.uint64(0x5EED)


def tokens_of(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text with END after them, and the index of each text's first."""
    words, bounds = hasher(data, offsets)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _counted(key: str, keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable:
    """A mapper from texts to how often each key occurs in a chunk of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE)
        for batch in batches:
            found = [keys(*tokens_of(data, offsets, hasher)) for _, _, data, offsets in text_chunks(batch.column(0))]
            if found:
                values, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], [key, "n"])
    return count


def exchange_classes(pairs: np.ndarray, classes: int, passes: int = PASSES) -> np.ndarray:
    """Class of each word, given how often each word follows each other one (a square matrix).

    Words start in classes by rank. Each then moves to the class where the mutual information of
    neighbouring classes is greatest, and passes repeat until no word moves.
    """
    n = len(pairs)
    classes = min(classes, n)
    own = np.arange(n) % max(classes, 1)
    members = np.eye(classes)[own]
    table = members.T @ pairs @ members

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-300))

    for _ in range(passes):
        moved = 0
        for w in range(n):
            after, before, twice = pairs[w] @ members, pairs[:, w] @ members, pairs[w, w]
            old = own[w]
            after[old] -= twice
            before[old] -= twice
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= twice
            # what joining each class k changes: its row, its column and the cell where they meet
            rows, columns = f(table + after).sum(1) - f(table).sum(1), f(table + before[:, None]).sum(0) - f(table).sum(0)
            d = np.diag(table)
            corner = f(d + after + before + twice) - f(d + after) - f(d + before) + f(d)
            right, left = table.sum(1), table.sum(0)
            total = f(right + after.sum() + twice) - f(right) + f(left + before.sum() + twice) - f(left)
            best = int(np.argmax(rows + columns + corner - total))
            table[best] += after
            table[:, best] += before
            table[best, best] += twice
            if best != old:
                members[w, old], members[w, best], own[w] = 0, 1, best
                moved += 1
        if not moved:
            break
    return own


def neighbours(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes before and after each token; a text's first word follows its end."""
    before, after = np.empty_like(classes), np.empty_like(classes)
    before[1:], after[:-1] = classes[:-1], classes[1:]
    before[bounds[:-1]], after[bounds[1:] - 1] = classes[bounds[1:] - 1], classes[bounds[:-1]]
    return before, after


def _square(pairs: DataFrame, size: int) -> np.ndarray:
    """The sums of (pair, n) as a matrix; ``pair`` is row * size + column."""
    found = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((size, size))
    table.ravel()[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def best_classes(places: DataFrame, table: np.ndarray) -> DataFrame:
    """The likeliest class of each word and its count (word, class, n), by the classes around it.

    ``places`` (word, pair, n) has how often a word stands between two classes, before * size + after.
    ``table`` has how often each class follows each other one; its last class, of words without one yet,
    is never chosen.
    """
    logs, size = np.log2(table + SMOOTHING), len(table)
    gain = logs[:, None, :] + logs.T[None, :, :] - np.log2((table + SMOOTHING).sum(0)) - np.log2((table + SMOOTHING).sum(1))
    # whole numbers, so that a sum doesn't depend on the order of its rows; the last column counts
    gain = np.rint(gain.reshape(size * size, size) * (1 << 20)).astype(np.int64)
    gain[:, -1] = 1

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen(words: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(words), pa.array(sums[:, :-1].argmax(1)), pa.array(sums[:, -1])], ["word", "class", "n"])

        last, held = np.zeros(0, np.int64), np.zeros((0, size), np.int64)
        for batch in batches:
            if batch.num_rows:
                word, pair, n = (c.to_numpy() for c in batch.columns)
                words, sums = np.append(last, word), np.concatenate([held, gain[pair] * n[:, None]])
                starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
                words, sums = words[starts], np.add.reduceat(sums, starts)
                yield chosen(words[:-1], sums[:-1])
                last, held = words[-1:], sums[-1:]  # the next batch may go on with this word
        if len(last):
            yield chosen(last, held)

    return (places.select("word", "pair", "n").repartition("word").sortWithinPartitions("word")
            .mapInArrow(choose, "word long, class long, n long"))


class Vocabulary:
    """Classes and counts of the most frequent words, sorted by hash and bounded by FREQUENT."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, classes: np.ndarray, rest: int):
        """``rest`` is the class of all other words."""
        self.words, self.classes, self.rest = words, np.append(classes, rest).astype(np.uint8), rest
        self.logs = np.append(np.log10(counts + SMOOTHING), 0.0)

    def encode(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` with their tokens' classes instead of ``text``, stored.

        Adds row (a number), n_tokens, known and base (count and summed log10 counts of the tokens found),
        classes (a byte for each token) and others (the hashes of the tokens not found, in order).
        """
        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher, row = WordHasher(WHITE_SPACE), TaskContext.get().partitionId() << 40
            for batch in batches:
                for first, end, data, offsets in text_chunks(batch.column(0)):
                    tokens, bounds = tokens_of(data, offsets, hasher)
                    at = lookup(self.words, tokens)  # -1 is the last place, that of all others
                    others = np.flatnonzero(at < 0)
                    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(others, bounds), pa.int32()),
                                                     pa.array(tokens[others].view(np.int64)))
                    classes = pa.Array.from_buffers(pa.binary(), end - first, [
                        None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(self.classes[at])])
                    ids = np.arange(row, row + end - first)
                    row += end - first
                    yield pa.RecordBatch.from_arrays(
                        [*[c.slice(first, end - first) for c in batch.columns[1:]], pa.array(ids), pa.array(np.diff(bounds)),
                         pa.array(np.add.reduceat((at >= 0).astype(np.int64), bounds[:-1])),
                         pa.array(np.add.reduceat(self.logs[at], bounds[:-1])), classes, lists], names)

        fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop("text").schema.fields]
        added = ["row long", "n_tokens long", "known long", "base double", "classes binary", "others array<long>"]
        names = [*docs.drop("text").columns, *[a.split()[0] for a in added]]
        return _stored(docs.select("text", *docs.drop("text").columns).mapInArrow(encode, ", ".join([*fields, *added])), "classes")


def _encoded_chunks(classes: pa.Array, found: pa.Array | None, rest: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, classes, bounds); ``found`` has the classes of each row's other tokens, if known."""
    for first, end, data, bounds in text_chunks(classes.cast(pa.binary())):
        own = data.astype(np.int64)
        if found is not None:
            own[own == rest] = found.slice(first, end - first).flatten().to_numpy() & 255
        yield first, end, own, bounds


def class_steps(encoded: DataFrame, size: int) -> np.ndarray:
    """How often each class follows each other one in ``encoded`` (classes and, if known, found)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            found = batch.column(1) if batch.num_columns > 1 else None
            for _, _, classes, bounds in _encoded_chunks(batch.column(0), found, size - 1):
                total += np.bincount(neighbours(classes, bounds)[0] * size + classes, minlength=size * size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total)], ["pair", "n"])

    return _square(encoded.mapInArrow(count, "pair long, n long"), size)


def with_other_words(encoded: DataFrame, words: DataFrame, rest: int) -> DataFrame:
    """Add what ``words`` (word, class, n) has for the tokens in ``others``: found, other_known and other_base."""
    place = F.shiftleft(F.col("place").cast("long"), 8) + F.coalesce("class", F.lit(rest))
    others = (encoded.select("row", F.posexplode("others").alias("place", "word")).join(words, "word", "left").groupBy("row")
              .agg(F.sort_array(F.collect_list(place)).alias("found"), F.count("n").alias("other_known"),
                   F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("other_base")))
    return encoded.drop("others").join(others, "row", "left")


def frequent_classes(texts: DataFrame, counts: DataFrame, least: int) -> Vocabulary:
    """Sort the words of ``counts`` (word, n) that occur ``least`` times or more in ``texts`` into classes.

    The CLUSTERED most frequent ones are exchanged between classes; the others join the class that suits
    the words around them best.
    """
    top = counts.orderBy(F.desc("n"), "word").limit(CLUSTERED).toArrow()
    clustered = np.sort(top["word"].to_numpy().view(np.uint64))
    size = len(clustered) + 1

    def pairs(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        ids = lookup(clustered, found) % size
        return neighbours(ids, bounds)[0] * size + ids

    table = _square(texts.mapInArrow(_counted("pair", pairs), "pair long, n long"), size)
    own = exchange_classes(table[:-1, :-1], CLASSES)
    rest = int(own.max(initial=-1)) + 1
    members = np.eye(rest + 1)[np.append(own, rest)]

    listed = counts.where(F.col("n") >= least).toArrow()
    words, n = listed["word"].to_numpy().view(np.uint64), listed["n"].to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    classes = np.append(own, rest)[lookup(clustered, words)]
    if (classes == rest).any():
        known, cells = np.append(classes, rest), (rest + 1) ** 2

        def places(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            at = lookup(words, found)
            before, after = neighbours(known[at], bounds)
            return (at * cells + before * (rest + 1) + after)[(at >= 0) & (known[at] == rest)]

        around = (texts.mapInArrow(_counted("place", places), "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
                  .select(F.expr(f"place div {cells}").alias("word"), (F.col("place") % cells).alias("pair"), "n"))
        best = best_classes(around, members.T @ table @ members).toArrow()
        classes[best["word"].to_numpy()] = best["class"].to_numpy()
    return Vocabulary(words, n, classes, rest)


def other_classes(encoded: DataFrame, rest: int) -> DataFrame:
    """Class and count of each word in ``others`` of the training texts (word, class, n)."""
    size = rest + 1

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, classes, bounds in _encoded_chunks(batch.column(0), None, rest):
                before, after = neighbours(classes, bounds)
                pair = (before * size + after)[classes == rest]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, end - first).flatten(), pa.array(pair),
                                                  pa.array(np.ones_like(pair))], ["word", "pair", "n"])

    return best_classes(encoded.select("classes", "others").mapInArrow(places, "word long, pair long, n long"),
                        class_steps(encoded.select("classes"), size))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` by a model of the texts in ``training``; (…docs, n_tokens, n_known, …).

    ``docs`` has ``text``; its other columns pass through. Adds n_tokens (words and one end), n_known
    (tokens seen in training), train_tokens, base_score (smoothed log10 probability by word counts
    alone) and score (log10 probability by the class model). Null and empty texts are the end alone.
    An empty training table gives a uniform model.
    """
    texts = training.select("text")
    counts = _stored(texts.mapInArrow(_counted("word", lambda tokens, _: tokens), "word long, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toArrow()
    n, words = sizes["n"].to_numpy(), sizes["words"].to_numpy()
    tokens, distinct = int(n @ words), int(words.sum())
    fitting = n[np.cumsum(words) <= FREQUENT]
    vocabulary = frequent_classes(texts, counts, int(fitting[-1]) if len(fitting) else tokens + 1)
    rest = vocabulary.rest

    trained = vocabulary.encode(texts)
    others = _stored(other_classes(trained, rest), "word-classes")
    table = class_steps(with_other_words(trained, others, rest).select("classes", "found"), rest + 1)
    kinds = np.bincount(vocabulary.classes, minlength=rest + 1)  # has one of the last class, for all unseen words
    for found in others.groupBy("class").count().collect():
        kinds[found["class"]] += found["count"]
    smooth = table + SMOOTHING
    steps = np.log10(smooth / smooth.sum(1, keepdims=True)) - np.log10(table.sum(0) + SMOOTHING * np.maximum(kinds, 1))

    passed = [c for c in docs.columns if c != "text"]
    names = [f"c{i}" for i in range(len(passed))]
    inputs = docs.select("text", *[F.col(f"`{c}`").alias(n) for c, n in zip(passed, names, strict=True)])
    encoded = with_other_words(vocabulary.encode(inputs), others, rest).select(
        "classes", "found", *names, "n_tokens", (F.col("known") + F.coalesce("other_known", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("other_base", F.lit(0.0))).alias("base"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, classes, bounds in _encoded_chunks(batch.column(0), batch.column(1), rest):
                total = np.add.reduceat(steps[neighbours(classes, bounds)[0], classes], bounds[:-1])
                yield pa.RecordBatch.from_arrays([*[c.slice(first, end - first) for c in batch.columns[2:]], pa.array(total)],
                                                 [*batch.schema.names[2:], "steps"])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in encoded.schema.fields[2:]]
    return encoded.mapInArrow(score, ", ".join([*fields, "steps double"])).select(
        *[F.col(n).alias(c) for c, n in zip(passed, names, strict=True)], "n_tokens", "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(tokens + SMOOTHING * (distinct + 1))).alias("base_score"),
        (F.col("base") + F.col("steps")).alias("score"))


def run_text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, by a model of the nine tenths that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = read_table(spark, root, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, docs.where(~F.col("held_out")))
