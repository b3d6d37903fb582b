"""What the queries over a stored corpus return, column by column. The texts and the credentials in them are made up."""

import hashlib
import random

import pytest
import tiktoken

from turnstile.llm import byte_bpe, decontamination, secrets, simhash

from .test_decontamination import words
from .test_secrets import by_hand
from .test_simhash import slow_fingerprint, smallest_reachable

PASSAGE = "one two three four five six seven eight nine ten eleven"
KIND_NAMES = ["assign", "access", "hex"]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    parts = ["password=hunter22", "AKIA" + "A1" * 9, "0123456789abcdef" * 2, PASSAGE, "Ünï 123 it's", "\n", "word", "x, y."]
    return [None, "", " ", PASSAGE, PASSAGE, *(" ".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(60))]


@pytest.fixture(scope="module")
def corpus(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b", PASSAGE), ("a", PASSAGE.upper()), ("c", "x y"), ("d", None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_secrets(spark, corpus, texts):
    for r in secrets.document_secrets(spark, corpus).collect():
        spans = by_hand(texts[r.doc_id])
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(kind == n for _, kind, _ in spans) for n in range(3)]
        assert r.base_sha256 == sha256(",".join(f"{KIND_NAMES[kind]}:{start}:{end}" for start, kind, end in spans))


def test_benchmark_overlap(spark, corpus, texts):
    windows = {tuple(PASSAGE.split()[i:i + 10]): {"a", "b"} for i in range(2)} | {("x", "y"): {"c"}}
    for r in decontamination.benchmark_overlap(spark, corpus).collect():
        given, hit, items = words(texts[r.doc_id]), set(), set()
        for window, held in windows.items():
            for start in range(len(given) - len(window) + 1):
                if tuple(given[start:start + len(window)]) == window:
                    hit.update(range(start, start + len(window)))
                    items |= held
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(given), len(hit), len(items), bool(hit))
        assert r.items_sha256 == sha256(",".join(sorted(items)))


def test_fingerprints(spark, corpus, texts):
    prints = [slow_fingerprint(text) for text in texts]
    groups = smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(spark, corpus).collect()}
    assert got == {i: (f"{value:016x}", groups[i]) for i, value in enumerate(prints)}


def test_byte_level_tokens(spark, corpus, texts):
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(byte_bpe.default_rank_path()), special_tokens={})
    for r in byte_bpe.byte_bpe_round_trip(spark, corpus).collect():
        ids = library.encode_ordinary(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha256(",".join(map(str, ids))), sha256(texts[r.doc_id] or ""))
