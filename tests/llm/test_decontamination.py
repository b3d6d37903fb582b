import pickle
import random
import re
import time

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from turnstile.llm.decontamination import WindowSearch, covered_words, drop_contaminated, find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def by_hand(text, items):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        item_words = words(item_text)
        n = min(10, len(item_words))
        for start in range(len(item_words) - n + 1 if n else 0):
            window = item_words[start:start + n]
            for at in range(len(doc) - n + 1):
                if doc[at:at + n] == window:
                    hit |= set(range(at, at + n))
                    found.add("" if item is None else str(item))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("bytes_per_pass", [1_000_000, 500])
def test_matches_a_direct_search(spark, make_docs, bytes_per_pass):
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice("red green blue sun moon sea".split()) for _ in range(n))
    items = [(10, prose(15)), (9, prose(12)), (3, "Only three words"), (4, "é"), (5, None), (6, "..."), (None, prose(11)),
             (10, prose(10)), (7, "the the the the the the the the the the the the")]
    texts = [None, "", "nothing here", f"start {items[0][1]} end", items[1][1].upper().replace(" ", "-"), "ONLY three, words é",
             "the " * 40, " ".join(items[6][1].split()[:10]), " ".join(items[6][1].split()[:9]), prose(3000) + items[0][1] * 2]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(make_docs(texts).withColumn("__earlier", F.lit(1)), benchmark, bytes_per_pass=bytes_per_pass)
    rows = found.select("document.doc_id", "found.n_words", covered_words().alias("n_hit"), "found.items").collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == {i: by_hand(t, items) for i, t in enumerate(texts)}


def test_items_that_share_a_passage_are_spread_over_passes(spark, make_docs, monkeypatch):
    sent, broadcast = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: sent.append(len(pickle.dumps(value))) or broadcast(self, value))
    ids = [f"{i:0200d}" for i in range(300)]
    benchmark = spark.createDataFrame([(i, "one two three four") for i in ids], "item_id string, text string")
    found = find_benchmark_passages(make_docs(["see one two three four"]), benchmark, bytes_per_pass=20_000).first().found
    assert found["items"] == ids and max(sent) < 200 * len(ids) / 2


def test_clean_documents_stay(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    docs = make_docs(["see one two three four", "one two three", None])
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3


def test_many_windows_with_the_same_end_are_told_apart():
    ends = b"of the"
    windows = {b" ".join([*(b"w%d" % (n * 8 + i) for i in range(8)), ends]): (str(n),) for n in range(50_000)}
    search = WindowSearch(10, windows)
    words = b" ".join([b"x"] * 8 + [ends]).split() * 20_000 + next(iter(windows)).split()
    started = time.monotonic()
    assert list(search.occurrences(words)) == [(200_000, ("0",))]
    assert time.monotonic() - started < 5
