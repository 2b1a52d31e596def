import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from panelkit.llm.packing import CAPACITY, END_OF_TEXT, TOKENIZER_FILE, Packer, pack_documents, text_encoder


def test_pieces_hold_every_token_once(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    extra = ["a  b   c ", " \n \n x", "tab\t here \n\n y", " lead", "trail  ", "it's  o'clock"]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(extra)], "doc_id long, text string")
    pieces = pack_documents(docs.select("doc_id", "text").union(more).coalesce(2), path).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in [*enumerate(texts), *((1000 + i, t) for i, t in enumerate(extra))]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END_OF_TEXT], "<u4")
        at = 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at: at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    padding = 0
    for sequence in by_sequence.values():
        at = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= CAPACITY
        padding += CAPACITY - at
    assert padding < 2 * 3 * CAPACITY  # two tasks


def test_ids_equal_the_tokenizer_files():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encode, tokenizer = text_encoder(path), Tokenizer.from_file(path)
    characters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c} {c}{c} ," for c in characters[i: i + 4096]) for i in range(0, len(characters), 4096)]
    for text in [*texts, "a <|endoftext|> b", "ab" * 50_000, " " * 2_000_000 + "x", "!?" * 50_000]:
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_padding_is_bounded_and_few_documents_are_cut():
    rng = random.Random(3)
    for lengths in ([rng.randrange(1, 3 * CAPACITY) for _ in range(4000)], [int(rng.lognormvariate(5, 1.2)) + 1 for _ in range(9000)],
                    [CAPACITY // 2 + 1] * 999, [CAPACITY] * 5, [1] * 5000, [1500, 1500, 600, 1], []):
        packer = Packer(CAPACITY, 0)
        for i, n in enumerate(lengths):
            packer.add(i, bytes(4 * n))
        packer.finish()
        assert sum(p[2] for p in packer.pieces) == sum(lengths)
        assert packer.next_id * CAPACITY - sum(lengths) < 3 * CAPACITY
        pieces = Counter(p[0] for p in packer.pieces)
        if len(set(lengths)) > 9:
            assert sum(pieces[i] > -(-n // CAPACITY) for i, n in enumerate(lengths)) < 0.2 * len(lengths)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
