import os
import random
from hashlib import sha256

import pytest
import tiktoken

from turnstile.llm.byte_bpe import RANK_FILE, decode, encode, encode_and_decode, read_ranks, token_digests

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(2)
    alphabet = list("abcdeéßñ   \n\t'sdt12³½.,!  \u0000́日本ひ😀👍🏽") + ["<|endoftext|>", "the ", "ing", "\r\n"]
    made = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 200))) for _ in range(100)]
    return [None, "", " ", "\n\n\n", "a", "a" * 3000, "lorem ipsum " * 20000, "it's we'll IT'S", *made, made[0]]


@pytest.mark.parametrize("at_once", [False, True])
def test_ids_and_bytes_match_the_library(make_docs, ranks, tokenizer, at_once):
    texts = odd_texts()
    docs = make_docs(texts)
    decoded = encode_and_decode(docs, ranks) if at_once else decode(encode(docs, ranks), ranks)
    rows = {r.document.doc_id: r for r in decoded.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].ids == tokenizer.encode_ordinary(text or ""), repr(text)[:80]
        assert bytes(rows[i].decoded) == (text or "").encode()


def test_long_unbroken_runs(make_docs, ranks, tokenizer):
    rng = random.Random(3)
    runs = ["".join(rng.choices(parts, k=n)) for n in (511, 513, 5000)
            for parts in (["a"], ["a", "b"], list("etaoinshrdlu"), ["the", "house", "s"], ["é", "ß", "日", "本"])]
    texts = [f"before {run} after" for run in runs] + ["!" * 5001, " " * 5001, "7" * 5001]
    rows = {r.document.doc_id: r.ids for r in encode(make_docs(texts), ranks).collect()}
    for i, text in enumerate(texts):
        assert rows[i] == tokenizer.encode_ordinary(text), text[:40]


def test_digests(make_docs, tokenizer):
    row = token_digests(make_docs(["some words, twice some words"])).first()
    ids = tokenizer.encode_ordinary("some words, twice some words")
    assert row.n_tokens == len(ids)
    assert row.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert row.decoded_sha256 == sha256(b"some words, twice some words").hexdigest()


def test_empty_table(make_docs):
    assert token_digests(make_docs(["x"]).limit(0)).count() == 0
