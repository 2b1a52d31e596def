import re
from collections import Counter

import numpy as np
import pyarrow as pa

from panelkit.llm import quality_classifier, quality_rules


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def test_measures_equal_plain_counting(docs, texts):
    found = quality_rules.judge_quality(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
            for r in found} == {i: measures(t) for i, t in enumerate(texts)}
    assert all(not r.kept for r in found if r.base_failed)


def test_rules_reject_symbols_and_shouting_but_keep_prose(spark):
    prose = [f"word{i} and the other{i}" for i in range(40)]
    rows = [(0, " ".join(prose)), (1, " ".join(p.replace(" ", "%%% ") for p in prose)), (2, " ".join(p.replace(" ", "!! ") for p in prose))]
    found = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in found.collect()} == {0: True, 1: False, 2: False}


def test_classifier_tells_good_from_bad_on_unseen_rows(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        words = [f"w{k}" for k in rng.zipf(1.5, 80) if k < 10_000]
        rows.append((i, " ".join(w + "$$" * (i % 4 == 0 and rng.random() < 0.7) for w in words), int(i % 4 != 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, y int")
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "y as quality")
    model = quality_classifier.fit_quality(docs, labels)
    found = quality_classifier.score_quality(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.y for r in found]) > 0.97


def test_every_word_counts_in_a_texts_vector(monkeypatch):
    learned = quality_classifier.QualityModel(np.zeros(0, np.uint64), np.zeros((0, quality_classifier.DIMENSIONS), np.float32))
    texts = pa.array(["seldom seen", None, "seen seldom", "", "seldom heard", "seldom seen " * 50])
    found = learned.pool(texts)
    assert np.abs(found[0] - found[4]).max() > 0.1 and not found[[1, 3]].any()
    monkeypatch.setattr(quality_classifier, "BLOCK_TOKENS", 7)
    assert np.allclose(learned.pool(texts), found, atol=1e-5)


def test_classifier_without_usable_labels_scores_evenly(spark, docs):
    none = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int")
    model = quality_classifier.fit_quality(docs, none)
    assert {r.score for r in quality_classifier.score_quality(docs, model).collect()} == {0.5}
