"""Small corpora for the tests of the text operators."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: prose, copies with small edits, repeated lines, odd characters, nulls and a very long one."""
    rng = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "ne", "su", "té", "вы") for b in ("", "r", "st", "nd", "la", "ro,", "ß.")]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) + ("\n" if rng.random() < 0.05 else "") for _ in range(n))

    found: list[str | None] = [None, "", " \n\t ", "one", "two words", "a b c d", "a b c d", "a b c d e", "A B C D E"]
    for n in (8, 30, 90, 110, 200, 400, 900):
        base = prose(n)
        found += [base, base, base.upper()]
        for edits in (1, 2, 4, 8, 12):
            changed = base.split(" ")
            for at in rng.sample(range(n), min(edits * n // 200 + 1, n)):
                changed[at] = "edit%d" % rng.randrange(9)
            found.append(" ".join(changed))
    found += [prose(rng.randrange(5, 300)) for _ in range(60)]
    found += ["same line here\n" * 12, "up up up up up up up up up up up up", "x\x0by\x0cz w   q", prose(20_000)]
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)], DOCS).repartition(3).cache()
