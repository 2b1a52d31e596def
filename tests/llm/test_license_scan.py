import re

import pytest

from panelkit.llm.license_scan import NOTICES, evaluate_expression, scan_licenses

TEXTS = [
    None, "", "Released under the MIT License.", "under the mit license under the mit license",
    "x Apache License, Version 2.0. cc-by-nc CC BY\nNC", "under the mit licenses", "éunder the mit license",
    "// SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND CC-BY-4.0\nunder the MIT license", "GNU General Public License",
]


def base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = sorted((i, label) for phrase, label in NOTICES.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split())
    return (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
            ",".join(sorted({label for _, label in places})))


def test_notices_equal_a_plain_search(spark, docs, texts):
    rows = list(enumerate(TEXTS + texts))
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found} == {i: base(t) for i, t in rows}
    labels = {r.doc_id: r.labels for r in found}
    assert labels[7] == "cc-by,gpl,mit" and labels[8] == "gpl" and labels[0] == ""


@pytest.mark.parametrize(("text", "labels", "freedom"), [
    ("MIT", {"mit"}, 1.0), ("MIT OR GPL-3.0", {"mit", "gpl"}, 1.0), ("MIT AND GPL-3.0", {"mit", "gpl"}, 0.4),
    ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl"}, 0.6), ("MIT OR GPL-3.0 AND AGPL-3.0", {"mit", "gpl", "agpl"}, 1.0),
    ("(MIT OR GPL-3.0) AND AGPL-3.0", {"mit", "gpl", "agpl"}, 0.3), ("(MIT", {"mit"}, 1.0), ("OR", set(), 0.0), ("", set(), 0.0),
    ("see,the LICENSE file", set(), 0.0), ("see the LICENSE file", set(), 0.0), ("-->", set(), 0.0), ("*/", set(), 0.0),
    ("MIT -->", {"mit"}, 1.0), ("MIT*/", {"mit"}, 1.0), ("mitigation of risks", set(), 0.0), ("OFL-1.1 and more", {"ofl-1.1"}, 0.0),
])
def test_expressions(text, labels, freedom):
    found, value = evaluate_expression(text)
    assert found == labels and value == pytest.approx(freedom)


def test_empty_table_and_columns_of_the_same_name(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(None, "under the MIT license", 7, "x")], "doc_id long, text string, labels int, phrase string")
    assert [(r.labels, r.phrase) for r in scan_licenses(rows).collect()] == [("mit", "x")]
