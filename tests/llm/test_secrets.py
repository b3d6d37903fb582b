"""All credentials in these tests are made up."""

import random
import re
import time

import pytest

from turnstile.llm.secrets import KINDS, MASK, STRONG_KINDS, find_secrets, mask_secrets

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def by_hand(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def texts():
    rng = random.Random(7)
    parts = ["password", "TOKEN", "api_key", "apikey", "secret=", ": ", "=", '"', "'", " ", "\n", "abc", "0123456789abcdef" * 2,
             "AKIA", "ABCDEFGHIJKLMNOP", "é", "😀", "hunter22", "token:abcdefgh", "x", ",", "user=somebody", "https://db.example/x"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(200)]
    return [None, "", " ", "secret=token:abcdefgh", "word " * 30000 + "password=hunter22", *made, made[3], made[3]]


def test_strong_spans_match_a_direct_search(make_docs):
    given = texts()
    rows = {r.document.doc_id: r for r in find_secrets(make_docs(given)).collect()}
    assert len(rows) == len(given)
    for i, text in enumerate(given):
        strong = [tuple(s) for s in rows[i].strong]
        assert strong == by_hand(text), repr(text)[:200]
        assert set(strong) <= {tuple(s) for s in rows[i].spans}


def kinds(row):
    return [list(KINDS)[s.kind_no] for s in row.spans]


@pytest.mark.parametrize(("text", "expected"), [
    ("user=somebody only", []),
    ("see https://db.example/x for more", []),
    ("key Zx81kQ0pLm27VbnT55aW alone", []),
    ("user=somebody key Zx81kQ0pLm27VbnT55aW", ["account", "random"]),
    ("user=somebody " + "x " * 140 + "Zx81kQ0pLm27VbnT55aW", ["account", "random"]),
    ("user=somebody " + "x " * 160 + "Zx81kQ0pLm27VbnT55aW", []),
    ("https://db.example/x password=hunter22", ["endpoint", "assign"]),
    ("user=somebody user=otherone", []),
])
def test_weak_parts_need_a_complement(make_docs, text, expected):
    assert kinds(find_secrets(make_docs([text])).first()) == expected


def test_masking_keeps_everything_else(make_docs):
    given = ["é password=hunter22 and token: abcdef99, end", "clean text", None, "", "password=" + "0123456789abcdef" * 2]
    docs = make_docs(given)
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.orderBy("doc_id").collect()] == [
        f"é {MASK} and {MASK}, end", "clean text", None, "", MASK]


def test_empty_table(make_docs):
    assert find_secrets(make_docs(["x"]).limit(0)).count() == 0
    assert list(STRONG_KINDS) == ["assign", "access", "hex"]


def test_time_grows_with_the_matches(make_docs):
    rng = random.Random(9)
    hashes = [f"{rng.getrandbits(128):032x}" for _ in range(150_000)]
    text = "é " + " ".join(hashes) + " end"
    started = time.monotonic()
    [found] = find_secrets(make_docs([text])).select("strong", "spans").collect()
    assert [tuple(s) for s in found.strong] == [(2 + 33 * i, 2, 34 + 33 * i) for i in range(len(hashes))]
    [masked] = mask_secrets(make_docs([text])).select("text").collect()
    assert masked.text == "é " + " ".join([MASK] * len(hashes)) + " end"
    assert time.monotonic() - started < 60
