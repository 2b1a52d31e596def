import hashlib
import math
import random

import numpy as np
import pytest

from panelkit.llm import vector_codes
from panelkit.llm.vector_codes import compress_vectors, run_vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows):
    """The same rounds with every distance computed, on plain integers: {vec_id: (code, error)} and the codebooks."""
    kept = sorted((i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    parts = [[x[k * width:(k + 1) * width] for _, x in kept] for k in range(4)]
    books = [p[:256] for p in parts]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(4):
        for k in range(4):
            groups = {}
            for x in parts[k]:
                groups.setdefault(nearest(x, books[k])[1], []).append(x)
            books[k] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(books[k])]
    found = {}
    for row, (vec_id, _) in enumerate(kept):
        near = [nearest(parts[k][row], books[k]) for k in range(4)]
        found[vec_id] = ("".join("%02x" % i for _, i in near), sum(d for d, _ in near))
    return found, books


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in clusters, with copies, ties on a coarse grid, gaps and odd numbers."""
    rng = random.Random(7)
    found = []
    for i in range(700):
        centre = rng.randrange(12)
        v = [math.sin(centre * 7 + j) + rng.gauss(0, 0.2) for j in range(12)]
        if i % 5 == 0:
            v = [float(round(x)) for x in v]
        found.append((i * 3 % 701, v, None if centre == 3 else centre % 4))
    return [*found, (900, None, 1), (901, [1.0] * 11 + [None], 1), (902, [float("nan")] * 12, 2), (903, [float("inf")] * 12, None)]


def test_codes_equal_those_of_all_distances(spark, rows, tmp_path):
    path = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{path}/embeddings.parquet")
    found = run_vector_codes(spark, path).collect()
    expected, books = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in found} == expected
    label = {i: g for i, _, g in rows}
    for r in found:
        assert r.label_error == sum(e for i, (_, e) in expected.items() if label[i] == label[r.vec_id])
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in found} == {hashlib.sha256(text.encode()).hexdigest()}


def test_most_entries_are_never_compared(rows, monkeypatch):
    x = np.array([[math.floor(1024 * v) for v in r[1][:3]] for r in rows[:700]])
    entries = x[:256]
    pivots = vector_codes.farthest_entries(entries, 6)
    compared, plain = [], np.einsum
    monkeypatch.setattr(np, "einsum", lambda how, a, b: compared.append(len(a)) or plain(how, a, b))
    index, apart = vector_codes.nearest_entries(x, vector_codes.distances(x, pivots).astype(np.float32), entries,
                                                vector_codes.distances(entries, pivots))
    every = ((x[:, None] - entries) ** 2).sum(axis=2)
    assert (index == every.argmin(axis=1)).all() and (apart == every.min(axis=1)).all()
    assert sum(compared) < 0.2 * every.size


def test_no_vectors_few_vectors_and_repeated_rows(spark):
    assert compress_vectors(spark.createDataFrame([(1, None, 2)], SCHEMA))[0].count() == 0
    rows = spark.createDataFrame([(None, [1.0] * 4, None, "x"), (5, [2.0] * 4, 1, "y"), (5, [2.0] * 4, 1, "y")], SCHEMA + ", code string")
    codes, books = compress_vectors(rows)
    assert sorted((r.vec_id or -1, r.code, r.error) for r in codes.collect()) == [
        (-1, bytes([2] * 4), 0), (5, bytes(4), 0), (5, bytes(4), 0)]
    assert books.entries[0].tolist() == [[2048], [2048], [1024]]


def test_vectors_of_different_lengths_are_an_error(spark):
    with pytest.raises(ValueError, match="one length"):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 4, 0), (2, [1.0] * 8, 0)], SCHEMA))
