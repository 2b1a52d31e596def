import re

from panelkit.llm import decontamination


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        width = min(window, len(own))
        windows = {tuple(own[i:i + width]) for i in range(len(own) - width + 1)} if own else set()
        for i in range(len(words) - width + 1) if own else ():
            if tuple(words[i:i + width]) in windows:
                hit |= set(range(i, i + width))
                found.add(item_id)
    return len(words), len(hit), sorted(found)


def longest_matches(text, items, window=10):
    """Start and length of the longest passage from every place that has one, unless it began a word earlier."""
    words, found = words_of(text), set()
    by_width = {}
    for _, item in items:
        own = words_of(item)
        by_width.setdefault(min(window, len(own)), []).append(own)
    for width, group in by_width.items():
        before = 0
        for i in range(len(words) if width else 0):
            best = 0
            for own in group:
                for j in range(len(own)):
                    n = 0
                    while i + n < len(words) and j + n < len(own) and words[i + n] == own[j + n]:
                        n += 1
                    best = max(best, n if n >= width else 0)
            if best and best != before - 1:
                found.add((i, best))
            before = best
    return found


def items_of(texts):
    long = [t for t in texts if t and len(t) > 300]
    return [(1, " ".join(long[0].split()[5:30])), (2, " ".join(long[3].split()[10:20])), (3, " ".join(long[3].split()[12:40])),
            (4, "up up up"), (5, None), (6, "…"), (6, "lo nd, two words"), (7, "two WORDS"), (8, long[-1][:5000])]


def test_passages_equal_a_plain_search(spark, docs, texts, monkeypatch):
    items = items_of(texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: search(t, items) for i, t in enumerate(texts)}
    for size in (decontamination.BLOCK_BYTES, 400):  # in one block and in several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        found = decontamination.find_benchmark_passages(docs, benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
        assert all(r.contaminated == (r.n_hit > 0) and r.source == "src" for r in found)


def test_longest_matches_and_their_places(spark, docs, texts):
    items = items_of(texts)[:-1]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs.where("doc_id < 40 or n_chars < 300"), benchmark).collect()
    assert sum(len(r.matches) for r in found) > 20
    for r in found:
        words = words_of(r.text)
        assert {(m.start, m.length) for m in r.matches} == longest_matches(r.text, items)
        for m in r.matches:
            passage = words[m.start:m.start + m.length]
            assert any(words_of(t)[m.item_start:m.item_start + m.length] == passage for i, t in items if i == m.item)


def test_items_without_an_id_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "one two", "kept", "old"), (None, "three", "kept", "old")], "doc_id long, text string, lang string, items string")
    benchmark = spark.createDataFrame([(None, "two"), (None, "one"), (4, "one two")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    assert (found[1]["items"], found[1].n_hit, found[1].lang) == ([4, None], 2, "kept")
    assert (found[None]["items"], found[None].contaminated) == ([], False)


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in decontamination.find_benchmark_passages(docs, none).collect()} == {0}
    assert decontamination.find_benchmark_passages(docs.limit(0), none).count() == 0
