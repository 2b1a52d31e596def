"""Encode and decode whole texts with a BPE tokenizer, encoding what documents share only once.

A rolling hash over the last bytes cuts a text into chunks. It depends on the text alone, so copies and
shared passages are cut alike wherever they stand, and each worker remembers the tokens of the chunks it
has met. The words that a cut goes through are not the chunk's: at each join they are put together and
encoded again, and the join grows over as many chunks as it takes to reach white space on both sides.
There the tokens agree with those of the whole text, since no token crosses white space. New chunks are
encoded word by word, and words are remembered too.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelkit.llm.columns import with_text_columns
from panelkit.llm.words import mix, text_chunks
from panelkit.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# Bytes that the rolling hash covers, and the mean length of a chunk as a power of two.
HASH_BYTES = 32
CHUNK_BITS = 10
# What a worker remembers of chunks and of words, in bytes of their texts; full memories start again.
CHUNK_MEMORY = 6 << 20
WORD_MEMORY = 4 << 20
# Rows whose tokens are sent back at a time.
ROWS = 1000

ENCODED = "token_ids binary, decoded string"


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions in the UTF-8 bytes ``data`` at which chunks start; ``offsets`` are the texts' own bounds."""
    rolling = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)[data]
    shift = 1
    while shift < HASH_BYTES:  # doubles the bytes that the hash covers
        earlier = np.zeros_like(rolling)
        earlier[shift:] = rolling[:-shift]
        rolling = rolling + (earlier << np.uint32(shift))
        shift *= 2
    cuts = np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    cuts = cuts[cuts < len(data)]
    cuts = cuts[data[cuts] & 0xC0 != 0x80]  # not inside a character
    own = offsets[np.searchsorted(offsets, cuts, "right") - 1]
    return np.union1d(cuts[cuts - own >= HASH_BYTES], offsets)


class ChunkCodec:
    """Encodes texts as the tokenizer in the file at ``path`` does, and decodes the tokens.

    Only for tokenizers that drop white space between words and have no decoder, so that the decoded
    text is the tokens with a space between them.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.decoder is not None:
            raise ValueError(f"{path} has a decoder, which may join tokens across words")
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [(self.tokenizer.id_to_token(i) or "").encode() + b" " for i in range(size)]
        self.ids: dict[bytes, bytes] = {b"": b""}
        self.decoded: dict[bytes, bytes] = {b"": b""}
        self.chunks: dict[bytes, list] = {}
        self.word_bytes = self.chunk_bytes = 0

    def _learn(self, words: set[bytes]) -> None:
        """Encode the words that aren't known yet."""
        new = [w for w in words if w not in self.ids]
        for word, found in zip(new, self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False), strict=True):
            ids = found.ids
            self.ids[word] = np.array(ids, "<u4").tobytes()
            self.decoded[word] = b"".join([self.tokens[i] for i in ids])
        self.word_bytes += sum(map(len, new))

    def _plan(self, chunks: Iterator[bytes], words: set[bytes], new: list[list]) -> list:
        """A text as joins (words) and chunks in turn; adds what is new to ``words`` and ``new``."""
        parts, join = [], b""
        for chunk in chunks:
            known = self.chunks.get(chunk)
            if known is None:
                inner = chunk.split()
                if len(inner) == 1 and len(inner[0]) == len(chunk):  # no white space: the join goes on
                    join += chunk
                    continue
                first = b"" if chunk[:1].isspace() else inner.pop(0)
                last = b"" if chunk[-1:].isspace() else inner.pop()
                known = self.chunks[chunk] = [first, last, inner, b""]
                self.chunk_bytes += len(chunk)
                new.append(known)
                words.update(inner)
            parts += [join + known[0], known]
            join = known[1]
        parts.append(join)
        words.update(parts[::2])
        return parts

    def __call__(self, texts: pa.Array) -> tuple[list[bytes], list[bytes]]:
        """(token ids as little-endian unsigned 32-bit integers, decoded UTF-8) of each text."""
        ids, decoded = [], []
        for _, _, data, offsets in text_chunks(texts):
            starts, raw = chunk_starts(data, offsets), data.tobytes()
            bounds = np.searchsorted(starts, offsets)
            words: set[bytes] = set()
            new: list[list] = []
            plans = [self._plan((raw[a:b] for a, b in zip(starts[i:j], starts[i + 1: j + 1], strict=True)), words, new)
                     for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
            self._learn(words)
            for known in new:
                inner = known[2]
                known[2] = b"".join([self.ids[w] for w in inner])
                known[3] = b"".join([self.decoded[w] for w in inner])
            for parts in plans:
                ids.append(b"".join([self.ids[p] if k % 2 == 0 else p[2] for k, p in enumerate(parts)]))
                decoded.append(b"".join([self.decoded[p] if k % 2 == 0 else p[3] for k, p in enumerate(parts)])[:-1])
            if self.word_bytes > WORD_MEMORY:
                self.ids, self.decoded, self.word_bytes = {b"": b""}, {b"": b""}, 0
            if self.chunk_bytes > CHUNK_MEMORY:
                self.chunks, self.chunk_bytes = {}, 0
        return ids, decoded


@lru_cache(maxsize=1)
def _codec(path: str) -> ChunkCodec:
    """One codec per worker process, so that its memory serves all tasks that run there."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkCodec(path)


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit integers) and ``decoded`` to every row of ``docs``.

    Both equal what the tokenizer gives for the whole text, without added special tokens. Null texts count
    as empty and have no tokens. Repeated rows and other columns pass through; columns that have the name
    of an added one are replaced. ``tokenizer_path`` must be readable on the executors.
    """
    def make() -> Callable[[pa.Array], list]:
        codec = _codec(tokenizer_path)

        def encode(texts: pa.Array) -> list:
            ids, decoded = codec(texts)
            return [pa.array(ids, pa.binary()), pa.array(decoded, pa.binary()).cast(pa.string())]
        return encode

    return with_text_columns(docs, ENCODED, make, text, keep_text, rows=ROWS)


def run_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of the tokens and the decoded text of all documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), keep_text=False)
    return found.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
