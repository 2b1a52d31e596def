"""Remove documents that repeat passages of benchmark items word for word.

Each chunk of documents gets a suffix array over its words, in which the suffixes of the benchmark
are found by binary search. Only words that the benchmark has can match, so all other suffixes are
left out beforehand. What is found is extended to the longest match, with its place in the document
and in the item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.columns import with_text_columns
from panelkit.llm.words import NOT_ALPHANUMERIC, WordHasher, lookup, text_chunks
from panelkit.sources.locations import stored
from panelkit.sources.tables import read_table

WINDOW_WORDS = 10
# UTF-8 bytes of benchmark texts sent to the executors at a time; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20

LISTS = {"spans": "array<struct<start: long, length: long>>", "items": "array<long>",
         "matches": "array<struct<start: long, length: long, item: long, item_start: long>>"}
FOUND = ", ".join(["n_words long", *(f"{name} {kind}" for name, kind in LISTS.items())])


class Prefixes:
    """Ranks of the suffixes of a word sequence by their first words (prefix doubling).

    Two places have equal ``ranks(depth)`` if and only if the same ``depth`` words stand there, and
    ranks sort as the words do. Places whose words run past the end are compared with what is there.
    """

    def __init__(self, words: np.ndarray):
        self.doubled = {1: words}

    def _pair(self, depth: int, shift: int) -> np.ndarray:
        first = self.doubled[depth]
        second = np.zeros_like(first)
        second[: len(first) - shift] = first[shift:] + 1
        return np.unique(first * (second.max(initial=0) + 1) + second, return_inverse=True)[1].astype(np.int64)

    def ranks(self, depth: int) -> np.ndarray:
        half = 1 << (depth.bit_length() - 1)
        for d in (1 << k for k in range(1, half.bit_length())):
            if d not in self.doubled:
                self.doubled[d] = self._pair(d // 2, d // 2)
        return self.doubled[half] if half == depth else self._pair(half, depth - half)

    def order(self) -> np.ndarray:
        """The place of each suffix in the suffix array; no suffix may be the beginning of another."""
        depth = 2
        while self.ranks(depth).max() + 1 < len(self.doubled[1]):
            depth *= 2
        return self.ranks(depth)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``a`` and ``b`` have in common, once ``order`` has been called."""
        length = np.zeros(len(a), np.int64)
        for depth in sorted(self.doubled, reverse=True)[1:]:  # at the greatest depth all differ
            ranks = self.doubled[depth]
            length += depth * (ranks[a + length] == ranks[b + length])
        return length


def _runs(starts: np.ndarray, width: int, bounds: np.ndarray, size: int) -> np.ndarray:
    """Places of the words in windows at ``starts``, with a -1 after every run; runs end at ``bounds``."""
    covered = np.zeros(size + 1, np.int64)
    covered[starts] += 1
    covered[starts + width] -= 1
    places = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
    ends = np.flatnonzero((np.diff(places) > 1) | np.isin(places[1:], bounds)) + 1
    return np.insert(places, np.append(ends, len(places)), -1)


class BenchmarkBlock:
    """Benchmark items as word hashes, ready to be looked for in chunks of documents."""

    def __init__(self, item_ids: list[int | None], texts: list[str | None], window: int):
        self.item_ids = pa.array(item_ids, pa.int64())
        hasher = WordHasher(NOT_ALPHANUMERIC)
        words, sizes = [np.zeros(0, np.uint64)], []
        for _, _, data, offsets in text_chunks(pa.array(texts, pa.large_string())):
            found, bounds = hasher(data, offsets)
            words.append(found)
            sizes.append(np.diff(bounds))
        words, sizes = np.concatenate(words), np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
        self.vocabulary, self.words = np.unique(words, return_inverse=True)
        ends = np.cumsum(sizes)
        self.starts = ends - sizes
        self.item_of_word = np.repeat(np.arange(len(sizes)), sizes)
        # the length of the window that starts at each word; 0 where none fits
        left = np.repeat(ends, sizes) - np.arange(len(words))
        width = np.minimum(np.repeat(sizes, sizes), window)
        self.widths = np.where(left >= width, width, 0)

    def longest(self, ids: np.ndarray, bounds: np.ndarray, hits: np.ndarray, tests: np.ndarray, width: int) -> np.ndarray:
        """Rows of (place, length, place in the benchmark): the longest match from each place in ``hits``.

        ``tests`` are the benchmark's places with the same windows. Left out are matches that only
        continue the one a word earlier. Of equally long ones, any one is given.
        """
        here, there = _runs(hits, width, bounds, len(ids)), _runs(tests, width, self.starts, len(self.words))
        words = np.concatenate([np.where(here < 0, -1, ids[here]), np.where(there < 0, -1, self.words[there])])
        marks = np.flatnonzero(words < 0)
        words[marks] = len(self.vocabulary) + np.arange(len(marks))  # each run ends with a word of its own
        prefixes = Prefixes(words)
        order = prefixes.order()
        suffixes = np.argsort(order)
        # the nearest suffixes of the benchmark on both sides in the suffix array share the most words
        test = np.concatenate([np.zeros(len(here), bool), there >= 0])[suffixes]
        place, n = np.arange(len(words)), len(words)
        before = np.maximum.accumulate(np.where(test, place, -1))
        after = np.minimum.accumulate(np.where(test, place, n)[::-1])[::-1]
        own = np.flatnonzero(np.isin(here, hits))
        best, at = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
        for near in (before[order[own]], after[order[own]]):
            known = np.flatnonzero((near >= 0) & (near < n))
            other = suffixes[near[known]]
            length = prefixes.common(own[known], other)
            longer = length > best[known]
            best[known[longer]], at[known[longer]] = length[longer], there[other[longer] - len(here)]
        new = np.ones(len(hits), bool)
        new[1:] = (np.diff(hits) > 1) | (np.diff(best) != -1)
        return np.stack([hits, best, at])[:, new]

    def matches(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each window length: the length, every place of a window with an item that has it, and the longest matches."""
        if not len(self.words) or not (ids >= 0).any():
            return
        # words up to the next one that the benchmark lacks or to the end of the text
        stops = np.union1d(np.flatnonzero(ids < 0), bounds[1:])
        room = stops[np.searchsorted(stops, np.arange(len(ids)), "right")] - np.arange(len(ids))
        room[ids < 0] = 0
        for width in np.unique(self.widths[self.widths > 0]):
            places = np.flatnonzero(room >= width)
            if not len(places):
                continue
            # the runs of words around the places, then the benchmark, as one sequence
            covered = np.zeros(len(ids) + 1, np.int64)
            covered[places] += 1
            covered[places + width] -= 1
            used = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
            ranks = Prefixes(np.concatenate([ids[used], self.words])).ranks(int(width))
            here, tests = ranks[np.searchsorted(used, places)], np.flatnonzero(self.widths == width)
            order = np.argsort(here, kind="stable")  # the suffix array
            low, high = (np.searchsorted(here[order], ranks[len(used) + tests], side) for side in ("left", "right"))
            tests, low, high = tests[high > low], low[high > low], high[high > low]
            if not len(tests):
                continue
            item, low, high = np.unique(np.stack([self.item_of_word[tests], low, high]), axis=1)
            counts = high - low
            at = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
            found = places[order[at]]
            yield int(width), found, np.repeat(item, counts), self.longest(ids, bounds, np.unique(found), tests, int(width))

    def search(self, texts: pa.Array) -> list:
        """The FOUND values of a column of texts."""
        hasher = WordHasher(NOT_ALPHANUMERIC)
        n_words, spans, items, matches = [], [], [], []
        for first, end, data, offsets in text_chunks(texts):
            hashes, bounds = hasher(data, offsets)
            n_words.append(np.diff(bounds))
            change = np.zeros(len(hashes) + 1, np.int64)
            pairs, longest = [np.zeros((2, 0), np.int64)], [np.zeros((3, 0), np.int64)]
            for width, places, found, extended in self.matches(lookup(self.vocabulary, hashes), bounds):
                longest.append(extended)
                unique = np.unique(places)
                change[unique] += 1
                change[unique + width] -= 1
                pairs.append(np.unique(np.stack([np.searchsorted(bounds, places, "right") - 1, found]), axis=1))
            spans.append(self._spans(np.cumsum(change)[:-1] > 0, bounds))
            text, item = np.unique(np.concatenate(pairs, axis=1), axis=1)
            items.append(_lists(np.searchsorted(text, np.arange(end - first + 1)), self.item_ids.take(pa.array(item))))
            place, length, test = np.unique(np.concatenate(longest, axis=1), axis=1)
            item = self.item_of_word[test]
            matches.append(_lists(np.searchsorted(place, bounds), pa.StructArray.from_arrays(
                [pa.array(place - bounds[np.searchsorted(bounds, place, "right") - 1]), pa.array(length),
                 self.item_ids.take(pa.array(item)), pa.array(test - self.starts[item])], ["start", "length", "item", "item_start"])))
        return [pa.array(np.concatenate(n_words)), *map(pa.concat_arrays, (spans, items, matches))]

    @staticmethod
    def _spans(hit: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Runs of hit words, as lists by text; a run ends where its text does."""
        before = np.concatenate([[False], hit[:-1]]) if len(hit) else hit
        after = np.concatenate([hit[1:], [False]]) if len(hit) else hit
        inner = bounds[(bounds > 0) & (bounds < len(hit))]
        before[inner] = False
        after[inner - 1] = False
        starts, ends = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after) + 1
        at = np.searchsorted(starts, bounds)
        own = bounds[np.searchsorted(bounds, starts, "right") - 1]
        return _lists(at, pa.StructArray.from_arrays([pa.array(starts - own), pa.array(ends - starts)], ["start", "length"]))


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def benchmark_blocks(benchmark: DataFrame, window: int) -> Iterator[BenchmarkBlock]:
    """The benchmark (item_id, text) in blocks of about BLOCK_BYTES, so that none is too large to send."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"] or "")
        if size >= BLOCK_BYTES:
            yield BenchmarkBlock(ids, texts, window)
            ids, texts, size = [], [], 0
    yield BenchmarkBlock(ids, texts, window)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                            text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add to every row what its text shares with the items of ``benchmark``.

    A passage is ``window`` consecutive words of an item, or all words of a shorter item. Adds n_words,
    spans (start and length of the runs of words in any passage, for each block of the benchmark),
    items (ids of the items, sorted), matches (the longest passages, each with its start and length in words,
    an item that has it and its start there), n_hit (words in any passage) and contaminated. Null and empty
    texts, and items without words, share nothing. Several rows with one item id, or without one, are one
    item. Columns of ``docs`` with these names are replaced.

    The result is stored between blocks, so that one block at a time is in memory.
    """
    found, earlier = docs, []
    for k, block in enumerate(benchmark_blocks(benchmark, window)):
        def make(block: BenchmarkBlock = block) -> Callable[[pa.Array], list]:
            return block.search

        if k:
            names = {name: f"_{name}{k}" for name in LISTS}
            found = stored(found.withColumnsRenamed(names), "benchmark-block")
            earlier.append(names)
        found = with_text_columns(found, FOUND, make, text)
    every = {name: F.concat(name, *[names[name] for names in earlier]) for name in LISTS}
    merged = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["start"] + x["length"] - F.greatest(s["end"], x["start"]))).alias("n"),
                              F.greatest(s["end"], x["start"] + x["length"]).alias("end")))["n"]
    found = (found.withColumns({"spans": F.sort_array(every["spans"]), "matches": F.sort_array(every["matches"]),
                                "items": F.array_sort(F.array_distinct(every["items"]))})
             .withColumn("n_hit", merged).withColumn("contaminated", F.col("n_hit") > 0)
             .drop(*[name for names in earlier for name in names.values()]))
    return found if keep_text else found.drop(text)


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """What every document shares with ``benchmark``; the items' ids are given as a digest."""
    found = find_benchmark_passages(read_table(spark, root, "documents").select("doc_id", "text"),
                                    read_table(spark, root, "benchmark"), keep_text=False)
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), "contaminated")
