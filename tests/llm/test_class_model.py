import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import class_model
from panelkit.llm.class_model import exchange_classes, score_texts


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_word_counts_give_the_base_score(docs, texts):
    found = score_texts(docs, docs.where("doc_id % 5 != 0")).collect()
    counts = Counter(t for i, text in enumerate(texts) if i % 5 for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    assert len(found) == len(texts)
    for r in found:
        own = tokens(texts[r.doc_id])
        expected = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(expected, rel=1e-9)
        assert r.score < 0 and r.source == "src"


def test_classes_make_ordered_text_likelier_than_counts_do(spark):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(f"{'ab'[k % 2]}{rng.integers(30)}" for k in range(60))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = score_texts(docs.where("doc_id >= 250"), docs.where("doc_id < 250")).agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1] + 500


def test_no_single_word_is_better_off_in_another_class():
    def information(own):
        members = np.eye(3)[own]
        table = members.T @ pairs @ members
        return sum(sign * (x * np.log(np.maximum(x, 1e-300))).sum() for sign, x in ((1, table), (-1, table.sum(0)), (-1, table.sum(1))))

    pairs = np.random.default_rng(3).integers(0, 20, (25, 25)).astype(float)
    own = exchange_classes(pairs, 3, passes=50)
    for word in range(25):
        for other in range(3):
            moved = own.copy()
            moved[word] = other
            assert information(moved) <= information(own) + 1e-6


def test_empty_training_table(docs):
    assert {r.n_known for r in score_texts(docs, docs.where("false")).collect()} == {0}


def test_words_beyond_the_most_frequent_ones_have_classes(spark):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(f"{'ab'[k % 2]}{rng.integers(2000)}" for k in range(200))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = score_texts(docs.where("doc_id >= 500"), docs.where("doc_id < 500")).agg(
        F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    # knowing which half of the words comes next is worth log10(2) a word
    assert held[0] > held[1] + 0.9 * math.log10(2) * held[2]


def test_scores_of_words_that_are_joined(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"{'ab'[k % 2]}{int(rng.pareto(0.7))}" for k in range(50))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(class_model, "CLUSTERED", 20)
    monkeypatch.setattr(class_model, "FREQUENT", 60)
    found = score_texts(docs, docs.where("doc_id < 300")).orderBy("doc_id").collect()
    counts = Counter(t for _, text in rows[:300] for t in tokens(text))
    assert [r.n_known for r in found] == [sum(t in counts for t in tokens(text)) for _, text in rows]
    assert sum(r.score - r.base_score for r in found[300:]) > 0.7 * math.log10(2) * sum(r.n_known for r in found[300:])
