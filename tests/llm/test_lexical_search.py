import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelkit.llm import lexical_search
from panelkit.llm.lexical_search import rank_documents


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranking(docs, queries):
    """Scores every document for every query: sorted (query place, rank, doc_id, score)."""
    counted = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    total, length = sum(n > 0 for *_, n in counted), sum(n for *_, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    found = []
    for place, (_, text) in enumerate(queries):
        scored = []
        for doc_id, counts, n in counted:
            score = 0
            for t in terms(text):
                if counts[t]:
                    weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                    spread = 75 + 25 * n * total // length
                    score += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * spread))
            if score > 0:
                scored.append((-score, doc_id))
        found += [(place, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:20], 1)]
    return found


@pytest.fixture(scope="module")
def queries(texts):
    rng = random.Random(2)
    long = [t for t in texts if t and len(t.split()) > 60]
    found = [" ".join(rng.choice(long).split()[k: k + rng.randrange(3, 40)]) for k in range(30)]
    return [*enumerate(found), (30, None), (31, ""), (32, "nowhere"), (33, found[0]), (34, "ka ka ka KA lo"), (35, texts[-1])]


def check(spark, docs, texts, queries):
    found = rank_documents(docs, spark.createDataFrame(queries, "item_id long, text string")).collect()
    assert sorted((r.item_id, r.rank, r.doc_id, r.score) for r in found) == ranking(list(enumerate(texts)), queries)


def test_ranks_equal_those_of_all_scores(spark, docs, texts, queries):
    check(spark, docs, texts, queries)


def test_small_blocks_and_nodes_change_nothing(spark, docs, texts, queries, monkeypatch):
    for name, value in (("BLOCK_TERMS", 2000), ("GROUP_QUERIES", 9), ("NODE_DOCUMENTS", 16), ("LEAF_DOCUMENTS", 4)):
        monkeypatch.setattr(lexical_search, name, value)
    check(spark, docs, texts, queries)


def test_most_documents_are_never_compared():
    """Made-up documents on 32 topics with 10 terms each, and queries on the same topics."""
    rng = np.random.default_rng(4)
    block = lexical_search.QueryBlock(list(range(32)), [" ".join(f"t{i}x{j}" for j in range(10)) for i in range(32)])
    topic = block.terms.reshape(32, 10)
    documents = np.arange(20_000)
    term = rng.permuted(topic[rng.integers(0, 32, len(documents))], axis=1)[:, :5].ravel()
    groups = block.groups(np.full(len(block.vocabulary), 100))
    for group in groups:
        group.search(documents, np.repeat(documents, 5), term, rng.integers(1, 1000, len(term)))
    assert sum(g.compared for g in groups) < 0.1 * 32 * len(documents)


def test_no_documents_no_queries_and_repeated_rows(spark):
    schema = "doc_id long, text string, score int"
    one = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(spark.createDataFrame([], schema), one).count() == 0
    rows = spark.createDataFrame([(4, "a c", 1), (4, "a c", 1), (None, "a c", 1), (5, None, 1)], schema)
    assert rank_documents(rows, one.limit(0)).count() == 0
    found = rank_documents(rows, one.union(one)).orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in found] == [(1, 4), (1, 4), (2, 4), (2, 4), (3, None), (3, None)]
