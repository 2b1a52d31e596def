import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from panelkit.llm.bpe_codec import TOKENIZER_FILE, ChunkCodec, chunk_starts, encode_texts


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def odd_texts():
    """Made-up texts whose characters, marks and white space are hard to cut."""
    return ["<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "it's DON'T we'll !'s 'S", "x\x0by\x0cz\x1cw\x85v\xa0u　t s",
            "café ́e ́ Å ΑΣ ΣΑΣ İI ǅ", "日本語" * 900, "a" * 5000, "🙂👩‍👩‍👧" * 400, " " * 3000, "\n\t", "1234567 12a3",
            "q" * 40 + " " + "é" * 3000 + " end", "\x00 \x01\x7f", "word " * 3000]


def test_tokens_and_decoded_texts_equal_the_librarys(spark, docs, texts):
    extra = odd_texts()
    rows = docs.select("doc_id", "text").union(
        spark.createDataFrame([(1000 + i, t) for i, t in enumerate(extra)], "doc_id long, text string"))
    plain = Tokenizer.from_file(tokenizer_path())
    found = {r.doc_id: r for r in encode_texts(rows.coalesce(2), tokenizer_path()).collect()}
    for doc_id, text in [*enumerate(texts), *((1000 + i, t) for i, t in enumerate(extra))]:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[doc_id].token_ids, "<u4").tolist() == ids, doc_id
        assert found[doc_id].decoded == plain.decode(ids, skip_special_tokens=False), doc_id
        assert found[doc_id].text == text


def test_shared_passages_are_cut_alike_and_encoded_once(texts):
    passage, codec = texts[-1].encode(), ChunkCodec(tokenizer_path())

    def chunks(data: bytes) -> set[bytes]:
        starts = chunk_starts(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        return {data[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)}

    alone, inside = chunks(passage), chunks(b"another start " + passage + b" another end")
    assert len(alone) > 20 and len(alone - inside) <= 3
    codec(pa.array([texts[-1]]))
    known = len(codec.chunks)
    codec(pa.array(["another start " + texts[-1] + " another end"]))
    assert len(codec.chunks) - known <= 3


def test_full_memories_change_nothing(monkeypatch, texts):
    expected = ChunkCodec(tokenizer_path())(pa.array(texts))
    monkeypatch.setattr("panelkit.llm.bpe_codec.CHUNK_MEMORY", 0)
    monkeypatch.setattr("panelkit.llm.bpe_codec.WORD_MEMORY", 0)
    small = ChunkCodec(tokenizer_path())
    assert small(pa.array(texts)) == expected == small(pa.array(texts))


def test_empty_table_and_columns_of_the_same_name(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path()).count() == 0
    rows = spark.createDataFrame([(None, "a b", 5, "x"), (None, "a b", 5, "x")], "doc_id long, text string, decoded int, words string")
    found = encode_texts(rows, tokenizer_path()).collect()
    assert [(r.doc_id, r.text, r.words, r.decoded) for r in found] == [(None, "a b", "x", "a</w> b</w>")] * 2
