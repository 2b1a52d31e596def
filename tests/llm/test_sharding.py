import itertools
import random
from collections import defaultdict

from panelkit.llm.sharding import assign_shards, minimax_cuts


def shard(spark, rows, shards=8):
    return assign_shards(spark.createDataFrame(rows, "doc_id long, content string, size long"), "content", "size", "doc_id", shards).collect()


def test_shards_are_even_whole_and_numbered(spark):
    rng = random.Random(3)
    rows = [(i, f"c{rng.randrange(1500)}", 0) for i in range(3000)]
    rows = [(i, c, 100 + int(c[1:]) % 900) for i, c, _ in rows] + [(9999, None, 1), (9999, None, 1)]
    found = shard(spark, rows)
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.content].add(r.shard)
    assert len(found) == len(rows) and all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / 8


def test_a_group_with_a_third_of_all_bytes_leaves_the_others_even(spark):
    found = shard(spark, [(i, "hot" if i % 3 == 0 else f"c{i}", 10) for i in range(6000)])
    sizes = defaultdict(int)
    for r in found:
        sizes[r.shard] += r.size
    *others, hot = sorted(sizes.values())
    assert hot - 20_000 < 600 and max(others) - min(others) < 300


def test_cuts_have_the_least_possible_maximum():
    rng = random.Random(4)
    for _ in range(200):
        sizes, shards = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))], rng.randrange(1, 5)
        found = minimax_cuts(sizes, shards)
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *cut), (*cut, len(sizes)), strict=True))
                   for cut in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        assert found == sorted(found) and len(found) == len(sizes)
        assert max(sum(s for s, k in zip(sizes, found, strict=True) if k == shard) for shard in found) == best


def test_empty_table(spark):
    assert shard(spark, []) == []
