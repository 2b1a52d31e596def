"""Learn to tell good texts from bad ones and score a corpus.

Random indexing gives every word a sparse random vector, made from its hash. Frequent words add the
vectors of the words around them. A text is the mean of all its words' vectors, and a small two-layer network scores it. The
network's probabilities are calibrated by a temperature on rows that its training left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.columns import with_text_columns
from panelkit.llm.words import WHITE_SPACE, WordHasher, lookup, mix, text_chunks
from panelkit.sources.tables import read_table

# Labelled rows used for fitting at most; scoring always covers every row.
SAMPLE_ROWS = 20_000
# Words that learn from their neighbours; all others keep their random vectors.
VOCABULARY = 2000
# Tokens whose vectors are held in memory at a time.
BLOCK_TOKENS = 1 << 15
DIMENSIONS = 128
CONTEXT = 2
HIDDEN = 32
EPOCHS = 60


class TokenReader:
    """Two tokens for each word: the word itself, and its shape or that it repeats the word before.

    The shape lists the kinds of characters in a word (``Aa.``, ``A!``, ``|``), which also says
    something about words that are rare.
    """

    def __init__(self):
        self.words = WordHasher(WHITE_SPACE)
        kinds = np.arange(256, dtype=np.uint64)
        kinds[65:91], kinds[97:123], kinds[48:58], kinds[128:] = 65, 97, 48, 97
        self.kinds = kinds.astype(np.uint8)
        self.values = mix(kinds + np.uint64(1000))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of a chunk in order and the index of each text's first."""
        words, bounds = self.words(data, offsets)
        if not len(words):
            return words, bounds
        starts = self.words.starts(data, offsets)
        kinds = self.kinds[data]
        changes = np.ones(len(data), bool)
        changes[1:] = kinds[1:] != kinds[:-1]
        changes[starts] = True
        changes &= self.words.values[data] != 0
        shapes = mix(np.add.reduceat(np.where(changes, self.values[data], np.uint64(0)), starts))
        repeats = np.zeros(len(words), bool)
        repeats[1:] = words[1:] == words[:-1]
        repeats[bounds[:-1][bounds[:-1] < len(words)]] = False
        tokens = np.empty(2 * len(words), np.uint64)
        tokens[::2], tokens[1::2] = words, np.where(repeats, np.uint64(1), shapes)
        return tokens, 2 * bounds


def _index_vectors(tokens: np.ndarray) -> np.ndarray:
    """Sparse random vectors of the tokens: eight entries of +1 or -1, the same in every run."""
    vectors = np.zeros((len(tokens), DIMENSIONS), np.float32)
    for k in range(8):
        h = mix(tokens + np.uint64(k * 7919 + 1))
        vectors[np.arange(len(tokens)), (h >> np.uint64(8)) % np.uint64(DIMENSIONS)] += np.where(h & np.uint64(1), 1, -1)
    return vectors


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read = TokenReader()
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column(0)):
            tokens, counts = np.unique(read(data, offsets)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "n"])


def _neighbour_counts(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = TokenReader()
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                tokens, bounds = read(data, offsets)
                ids, text = lookup(vocabulary, tokens), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                pairs = []
                for k in range(1, 2 * CONTEXT + 1):
                    near = (ids[k:] >= 0) & (ids[:-k] >= 0) & (text[k:] == text[:-k])
                    pairs.append(ids[:-k][near] * len(vocabulary) + ids[k:][near])
                pair, counts = np.unique(np.concatenate(pairs), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(counts)], ["pair", "n"])
    return count


class QualityModel:
    """A fitted scorer; small enough to travel with the tasks."""

    def __init__(self, vocabulary: np.ndarray, vectors: np.ndarray):
        self.vocabulary, self.vectors = vocabulary, vectors
        self.layers: list[np.ndarray] = []
        self.temperature, self.prior = 1.0, 0.5

    def pool(self, texts: pa.Array) -> np.ndarray:
        """The mean vector of each text's tokens; zeros for a text without any."""
        read, pooled = TokenReader(), [np.zeros((0, DIMENSIONS), np.float32)]
        for _, _, data, offsets in text_chunks(texts):
            tokens, bounds = read(data, offsets)
            sizes = np.diff(bounds)
            text, sums = np.repeat(np.arange(len(sizes)), sizes), np.zeros((len(sizes), DIMENSIONS), np.float32)
            for at in range(0, len(tokens), BLOCK_TOKENS):
                own, place = np.unique(tokens[at: at + BLOCK_TOKENS], return_inverse=True)
                rows = text[at: at + BLOCK_TOKENS]
                firsts = np.flatnonzero(np.diff(rows, prepend=-1))
                sums[rows[firsts]] += np.add.reduceat(self.token_vectors(own)[place], firsts)
            pooled.append(sums / np.maximum(sizes, 1)[:, None].astype(np.float32))
        return np.concatenate(pooled)

    def token_vectors(self, tokens: np.ndarray) -> np.ndarray:
        """Learned vectors of the vocabulary, and the random ones of all other tokens."""
        vectors, found = _index_vectors(tokens), lookup(self.vocabulary, tokens)
        vectors[found >= 0] = self.vectors[found[found >= 0]]
        return vectors

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum(x @ w1 + b1, 0) @ w2 + b2

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good; the share of good labels if the labels were all alike."""
        if not self.layers:
            return np.full(len(texts), self.prior)
        return 1 / (1 + np.exp(-np.clip(self._logits(self.pool(texts)).astype(float) / self.temperature, -500, 500)))

    def fit(self, x: np.ndarray, y: np.ndarray) -> QualityModel:
        """Train on four fifths of the rows, with both labels weighing the same, and calibrate on the rest."""
        if not len(y) or y.min() == y.max():
            self.prior = float(y.mean()) if len(y) else 0.5
            return self
        rng = np.random.default_rng(0)
        order = rng.permutation(len(y))
        held, train = order[: len(y) // 5], order[len(y) // 5:]
        center, spread = x[train].mean(0), x[train].std(0) + 1e-6
        weights = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32)
        self.layers = [rng.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, HIDDEN)).astype(np.float32), np.zeros(HIDDEN, np.float32),
                       rng.normal(0, HIDDEN ** -0.5, HIDDEN).astype(np.float32), np.zeros(1, np.float32)]
        z = (x - center) / spread
        first, second, step = [0 * p for p in self.layers], [0 * p for p in self.layers], 0
        for _ in range(EPOCHS):
            for rows in np.array_split(rng.permutation(train), max(1, len(train) // 128)):
                hidden = np.maximum(z[rows] @ self.layers[0] + self.layers[1], 0)
                error = weights[rows] * (1 / (1 + np.exp(-np.clip(hidden @ self.layers[2] + self.layers[3], -50, 50))) - y[rows]) / len(rows)
                back = np.outer(error, self.layers[2]) * (hidden > 0)
                slopes = [z[rows].T @ back + 1e-4 * self.layers[0], back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
                step += 1
                for p, g, m, v in zip(self.layers, slopes, first, second, strict=True):  # Adam
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        # the scale of the inputs goes into the first layer
        self.layers[0] = self.layers[0] / spread[:, None]
        self.layers[1] = self.layers[1] - center @ self.layers[0]
        if len(held):
            logits = self._logits(x[held]).astype(float)
            loss = {t: float(np.mean(weights[held] * np.logaddexp(0, np.where(y[held] == 1, -logits, logits) / t)))
                    for t in np.geomspace(0.25, 16, 49)}
            self.temperature = min(loss, key=loss.get)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit a model on the texts of ``docs`` (doc_id, text) whose ``label`` (1 good, 0 bad) is in ``labels``.

    At most ``sample_rows`` labelled ids are used, chosen by a hash of the id. Null labels and ids are
    left out. Only word statistics of a bounded vocabulary and pooled vectors reach the driver.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("y"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # no more rows than the sample has
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "y").persist()
    counts = (sample.select("text").mapInArrow(_token_counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "token").limit(VOCABULARY).toArrow())
    vocabulary = np.sort(counts["token"].to_numpy().view(np.uint64))
    pairs = (sample.select("text").mapInArrow(_neighbour_counts(vocabulary), "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    left, right = np.divmod(pairs["pair"].to_numpy(), max(1, len(vocabulary)))
    together = np.zeros((len(vocabulary), len(vocabulary)), np.float32)
    together[left, right] = pairs["n"].to_numpy()
    index = _index_vectors(vocabulary)
    around = (together + together.T) @ index
    vectors = index + around / np.maximum(np.linalg.norm(around, axis=1, keepdims=True), 1e-6)
    model = QualityModel(vocabulary, vectors.astype(np.float32))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.pool(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), batch.column(1)], ["x", "y"])

    pooled = sample.select("text", F.col("y").cast("int")).mapInArrow(pool, "x binary, y int").toArrow().sort_by([("x", "ascending"), ("y", "ascending")])
    sample.unpersist()
    x = np.frombuffer(b"".join(pooled["x"].to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    return model.fit(x, pooled["y"].to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row; null and empty texts are scored like any other."""
    return with_text_columns(docs, "score double", lambda: lambda texts: [pa.array(model.score(texts))], text, keep_text)


def training_labels(labels: DataFrame) -> DataFrame:
    """Two thirds of the labelled ids; the others stay unseen, to measure the model on."""
    return labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1)


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by a model that has seen no label of the held-out third."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality(docs, training_labels(read_table(spark, root, "labels")))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return score_quality(docs, model, keep_text=False).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
