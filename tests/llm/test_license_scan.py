import re

import pytest

from turnstile.llm.license_scan import COUNTED_PHRASES, evaluate_expression, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(text):
    words = WORD.findall((text or "").translate(LOWER))
    places = [(i, label) for phrase, label in COUNTED_PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_match_a_word_by_word_search(make_docs):
    texts = ["Released under the MIT License.", "MIT-license mit license MIT  LICENSE", None, "", " \n", "É MIT\nLicense",
             "submit license", "the mit licenses", "GNU General Public License, mit license", "x " * 50000 + "Apache License",
             "Apache License", "Apache License", "\x00mit\x7flicense\x00", "général public license"]
    rows = {r.document.doc_id: r.found for r in scan_licenses(make_docs(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        f = rows[i]
        assert (f.n_words, f.n_base, f.first_word, f.last_word, f.base_labels) == by_hand(text)
        assert 0 <= f.score <= 1


def test_identifier_tags_add_labels(make_docs):
    text = "/* SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause */"
    found = scan_licenses(make_docs([text])).collect()[0].found
    assert found.labels == "bsd,gpl,mit" and found.base_labels == "" and found.score == 1.0


@pytest.mark.parametrize(("expression", "freedom"), [
    ("MIT", 0.9), ("MIT AND GPL-3.0-only", 0.3), ("MIT OR GPL-3.0-only", 0.9), ("GPL-2.0 OR MIT AND AGPL-3.0", 0.3),
    ("(GPL-2.0 OR MIT) AND AGPL-3.0", 0.2), ("GPL-2.0 WITH Classpath-exception-2.0", 0.6), ("MIT */", 0.9), ("", None),
    ("(MIT AND GPL-2.0", 0.3), ("AND MIT", None), ("MIT OR", 0.9), (")", None)])
def test_expressions(expression, freedom):
    assert evaluate_expression(expression)[1] == (None if freedom is None else pytest.approx(freedom))


def test_empty_table(make_docs):
    assert scan_licenses(make_docs(["x"]).limit(0)).count() == 0
