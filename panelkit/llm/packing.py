"""Tokenise documents and pack them into training sequences of a fixed capacity.

Harmonic packing: documents fall into classes by the reciprocal of their length. Class k holds those of
which k fit in a sequence but not k + 1, and its sequences hold k of them. The room that is left takes
shorter documents. Each task packs its own documents, so nothing is shuffled, and a task that is run
again makes the same sequences.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from panelkit.sources.tables import read_table

CAPACITY = 2048
END_OF_TEXT = 1
TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level BPE tokenizers split a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def text_encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids, as little-endian unsigned 32-bit integers.

    The file at ``path`` holds a byte-level BPE tokenizer whose ids follow the order of its merges.
    tiktoken applies its vocabulary: it finds the same ids in a third of the time.
    """
    tokenizer = Tokenizer.from_file(path)
    special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
    # The vocabulary writes printable bytes as themselves and the others, in order, as characters from 256.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> bytes:
        try:
            ids = encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # over about a million spaces in a row are too much for its regular expressions
            ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4", copy=False).tobytes()

    return encode


class Packer:
    """Packs token ids into sequences, numbered from ``next_id``; ``pieces`` are rows of PIECES that are final."""

    def __init__(self, capacity: int, next_id: int):
        self.capacity, self.next_id = capacity, next_id
        self.classes: dict[int, list[tuple[int, bytes, int]]] = defaultdict(list)
        self.rooms: list[tuple[int, int]] = []  # (tokens left, sequence), ascending
        self.free = 0
        self.pieces: list[tuple] = []

    def _open(self) -> tuple[int, int]:
        self.next_id += 1
        return self.capacity, self.next_id - 1

    def _put(self, room: tuple[int, int], doc_id: int, ids: bytes, start: int) -> tuple[int, int]:
        """Place a document's tokens from ``start``, as many as fit; returns the room that is left."""
        left, sequence = room
        total = len(ids) // 4
        length = min(left, total - start)
        self.pieces.append((doc_id, start, length, zlib.crc32(ids[4 * start: 4 * (start + length)]), total,
                            sequence, self.capacity - left))
        return left - length, sequence

    def _keep(self, room: tuple[int, int]) -> None:
        if room[0]:
            insort(self.rooms, room)
            self.free += room[0]

    def _take(self, wanted: int) -> tuple[int, int]:
        """The smallest room for ``wanted`` tokens, or the largest one."""
        room = self.rooms.pop(min(bisect_left(self.rooms, (wanted,)), len(self.rooms) - 1))
        self.free -= room[0]
        return room

    def _fill(self, doc_id: int, ids: bytes, start: int) -> None:
        """Place a document's rest, whole where a room holds it, else cut over the largest ones."""
        total = len(ids) // 4
        while start < total:
            room = self._take(total - start) if self.rooms else self._open()
            length = min(room[0], total - start)
            self._keep(self._put(room, doc_id, ids, start))
            start += length

    def add(self, doc_id: int, ids: bytes) -> None:
        start, total = 0, len(ids) // 4
        while total - start >= self.capacity:
            self._put(self._open(), doc_id, ids, start)
            start += self.capacity
        rest = total - start
        if not rest:
            return
        # beyond two sequences of free room, documents are cut to use it up
        if self.free >= 2 * self.capacity or (self.rooms and self.rooms[-1][0] >= rest):
            self._fill(doc_id, ids, start)
            return
        count = self.capacity // rest
        same = self.classes[count]
        same.append((doc_id, ids, start))
        if len(same) == count:
            room = self._open()
            for document in self.classes.pop(count):
                room = self._put(room, *document)
            self._keep(room)

    def finish(self) -> None:
        """Place the documents of unfinished classes, long ones first."""
        for count in sorted(self.classes):
            for document in self.classes[count]:
                self._fill(*document)
        self.classes.clear()


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences; one row per piece, with the columns of PIECES.

    Every id of a document lies in exactly one piece, and ``sequence_id`` and ``offset`` say where.
    Documents longer than a sequence are cut at its capacity, and few others are cut. Each task leaves
    less than three sequences of padding. Null and empty texts are the end mark alone. Repeated rows are
    packed as often as they occur; other columns are ignored. ``tokenizer_path`` must be readable on the
    executors.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer_path), END_OF_TEXT.to_bytes(4, "little")
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)

        def take() -> pa.RecordBatch:
            columns = list(zip(*packer.pieces, strict=True)) or [()] * 7
            packer.pieces = []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(doc_id, encode(text.as_py() or "") + end)
            yield take()
        packer.finish()
        yield take()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with the tokenizer in ``$TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
