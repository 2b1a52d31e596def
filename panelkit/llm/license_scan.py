"""Find licence notices and identifier tags in texts and judge how freely the texts may be reused.

An Aho-Corasick automaton looks for all notice phrases in one pass over the normalised words of a
text. Identifier tags are followed by an expression such as ``(MIT OR GPL-3.0) AND CC-BY-4.0``; a
shunting-yard parser evaluates it.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.columns import with_text_columns
from panelkit.llm.words import NOT_ALPHANUMERIC
from panelkit.sources.tables import read_table

# Notices whose places are counted: phrase and label.
NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Further phrases that only add labels.
PHRASES = {
    "gnu general public license": "gpl", "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl", "mozilla public license": "mpl", "bsd license": "bsd",
    "creative commons attribution": "cc-by", "all rights reserved": "all-rights-reserved", "public domain": "public-domain",
}
TAG_PHRASE = "spdx license identifier"
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.I)

# How freely a text may be reused, from 0 (not at all, or unknown) to 1.
FREEDOM = {
    "mit": 1.0, "bsd": 1.0, "isc": 1.0, "zlib": 1.0, "apache-2": 1.0, "public-domain": 1.0, "cc-by": 0.9, "mpl": 0.6, "lgpl": 0.5, "gpl": 0.4,
    "agpl": 0.3, "cc-by-nc": 0.2, "all-rights-reserved": 0.0,
}
# Beginnings of identifiers in tags and the labels they stand for, longer ones first.
IDENTIFIERS = [
    ("apache-2", "apache-2"), ("cc-by-nc", "cc-by-nc"), ("cc-by", "cc-by"), ("cc0", "public-domain"), ("agpl", "agpl"),
    ("lgpl", "lgpl"), ("gpl", "gpl"), ("mpl", "mpl"), ("bsd", "bsd"), ("mit", "mit"), ("isc", "isc"), ("zlib", "zlib"),
    ("unlicense", "public-domain"),
]
# Other identifiers have a digit or a hyphen, unlike most words of prose.
IDENTIFIER = re.compile(r"(?=[a-z.]*[0-9-])[a-z0-9][a-z0-9.+-]*")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
EXCEPTION_BONUS = 0.2

RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
KINDS = [*[pa.int64()] * 4, *[pa.string()] * 2, pa.float64()]


def label_of(token: str) -> str | None:
    """The label of a licence identifier; an unknown one is its own label, and other text has none."""
    name = token.lower().strip(".,;:*/<>!-#")
    known = next((label for start, label in IDENTIFIERS if re.match(rf"{start}(?![a-z])", name)), None)
    return known or (name if IDENTIFIER.fullmatch(name) else None)


def evaluate_expression(text: str) -> tuple[set[str], float]:
    """Labels in a licence expression and its freedom: ``or`` takes the freer side, ``and`` the stricter.

    ``with`` adds an exception to a licence, which makes it a little freer. Reading stops where the
    expression does, so prose after a tag is harmless; a malformed expression gives what was read.
    """
    labels: set[str] = set()
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right = waiting.pop(), values.pop()
        left = values.pop()
        values.append({"or": max(left, right), "and": min(left, right), "with": min(1.0, left + EXCEPTION_BONUS)}[operator])

    operand_next = True
    for token in re.findall(r"[()]|[^\s()]+", text):
        word = token.lower()
        if operand_next and word == "(":
            waiting.append(word)
        elif operand_next and word not in PRECEDENCE and (label := label_of(token)):
            if not (waiting and waiting[-1] == "with"):
                labels.add(label)
            values.append(FREEDOM.get(label, 0.0))
            operand_next = False
        elif not operand_next and word in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[word]:
                apply()
            waiting.append(word)
            operand_next = True
        elif not operand_next and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    while waiting:
        if waiting[-1] == "(" or len(values) < 2:
            waiting.pop()
        else:
            apply()
    return labels, values[-1] if values else 0.0


def phrase_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*NOTICES, *PHRASES, TAG_PHRASE]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: str, automaton: ahocorasick.Automaton, gaps: bytes) -> tuple:
    """The RESULT values of one text. ``gaps`` maps every byte that can't be in a word to a space."""
    words = text.encode("utf-8", "surrogatepass").lower().translate(gaps).split()
    # one character for each byte: phrases are ASCII, and other letters can't be mistaken for them
    joined = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, scores = [], set(), set(), []
    tagged = False
    for end, phrase in automaton.iter(joined):
        if phrase in NOTICES:
            places.append(end - len(phrase) - 1)
            base.add(NOTICES[phrase])
            scores.append(FREEDOM[NOTICES[phrase]])
        elif phrase == TAG_PHRASE:
            tagged = True
        else:
            labels.add(PHRASES[phrase])
            scores.append(FREEDOM[PHRASES[phrase]])
    for expression in TAG.findall(text) if tagged else []:
        found, freedom = evaluate_expression(expression)
        labels |= found
        scores.append(freedom)
    first, last = (joined.count(" ", 0, f(places)) for f in (min, max)) if places else (None, None)
    return (len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(base | labels)),
            min(scores, default=0.0))


def scan_licenses(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add to every row what its whole text says about licences (the columns of RESULT).

    ``n_words`` counts words, ``n_base`` the places of NOTICES, ``first_word`` and ``last_word`` are the
    least and greatest word at which one starts, and ``score`` is the freedom of the strictest notice
    or tag (0 without any). A null text counts as empty: no words, no labels.
    """
    def make():
        automaton = phrase_automaton()
        gaps = bytes(0x20 if b in NOT_ALPHANUMERIC else b for b in range(256))

        def scan(texts: pa.Array) -> list:
            rows = [scan_text(t.as_py() or "", automaton, gaps) for t in texts]
            return [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), KINDS, strict=True)]

        return scan

    return with_text_columns(docs, RESULT, make, text, keep_text)


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices, labels and freedom of reuse of every document."""
    return scan_licenses(read_table(spark, root, "documents").select("doc_id", "text"), keep_text=False)
