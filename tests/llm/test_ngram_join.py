import random
import re

import numpy as np
import pyarrow as pa

from panelkit.llm import ngram_join
from panelkit.llm.ngram_join import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    """Compares every pair."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def test_components_equal_those_of_all_pairs(docs, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == components(texts)


def test_a_large_group_of_near_copies_is_one_component(spark):
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join([*base[: i % 140], f"new{i}", *base[i % 140:]])) for i in range(200)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f"), (7, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(4, 2, 4), (4, 2, 4), (7, 0, 7), (9, 2, 4)]


def test_links_inside_large_groups_are_found(spark):
    """Texts that share most of their words, of which only some pairs are similar enough."""
    rng = random.Random(3)
    texts = []
    for size, edits in ((60, 2), (150, 5)):
        common = [f"c{size}-{i}" for i in range(size)]
        for i in range(60):
            own = common.copy()
            for at in rng.sample(range(size), edits):
                own[at] = f"edit{i}-{at}"
            texts.append(" ".join(own))
            if i % 6 == 0:
                own[size // 2] = f"again{i}"
                texts.append(" ".join(own))
    rng.shuffle(texts)
    expected = components(texts)
    assert len({root for _, root in expected.values()}) > 20
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_a_block_returns_fewer_links_than_sets():
    """Made-up near copies of two texts: every pair of a text's copies is similar."""
    texts = [" ".join([*[f"{base}{i}" for i in range(120)], f"end{k}"]) for base in "ab" for k in range(50)]
    sets = list(ngram_join._distinct_shingles(pa.array(texts)))
    n = len(sets)
    block = pa.table({"low": [0] * n, "high": [0] * n, "block": [0] * n, "doc_id": np.arange(n) + 7, "root": np.arange(n) + 7,
                      "n_shingles": [len(s) for s in sets], "bits": [ngram_join.sketch_set(s)[3] for s in sets],
                      "shingles": [s.view(np.int64) for s in sets]})
    links = ngram_join._links_of_block(block).to_pylist()
    assert len(links) == n - 2 and all((r["a"] - 7) // 50 == (r["b"] - 7) // 50 for r in links)
