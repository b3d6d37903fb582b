import random

import pytest
import xxhash

from turnstile.llm.components import connected_components
from turnstile.llm.simhash import drop_near_duplicates, fingerprint, link_fingerprints, near_duplicate_groups


def slow_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(values, linked):
    """Component label of each index by plain graph search."""
    label = {}
    for i in range(len(values)):
        if i in label:
            continue
        todo, label[i] = [i], i
        while todo:
            a = todo.pop()
            for b in range(len(values)):
                if b not in label and linked(values[a], values[b]):
                    label[b] = i
                    todo.append(b)
    return label


def test_groups_match_all_pairs(make_docs):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(200)) for _ in range(12)]
    texts = [None, "", " \n", "One", "one", "two words", "É é"]
    for text in base:
        words = text.split()
        texts += [text, text.upper(), " ".join([*words[:-1], "changed"]), " ".join(["new", *words]), text]
    rows = near_duplicate_groups(make_docs(texts)).collect()
    prints = [slow_fingerprint(t) for t in texts]
    expected = smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == {
        i: (prints[i], expected[i]) for i in range(len(texts))}


def test_links_connect_dense_balls(spark):
    rng = random.Random(1)
    values = {0, 1 << 63}
    while len(values) < 300:
        near = rng.choice(sorted(values))
        for _ in range(rng.choice([1, 2, 2, 3, 9])):
            near ^= 1 << rng.randrange(64)
        values.add(near)
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    expected = smallest_reachable(values, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2)
    assert [got.get(v, v) for v in values] == [values[expected[i]] for i in range(len(values))]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)], "a long, b long")
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_one_row_of_each_group_stays(make_docs):
    texts = ["a b c d", "a b c d", None, "", "something else entirely here", "A B C D"]
    docs = make_docs(texts)
    kept = drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert len(kept.collect()) == 3


def test_long_text_counts_every_shingle():
    text = " ".join(str(i % 977) for i in range(120_000))
    assert fingerprint(text.encode()) % (1 << 64) == slow_fingerprint(text)


def test_empty_table(make_docs):
    assert near_duplicate_groups(make_docs(["x"]).limit(0)).count() == 0
    with pytest.raises(ValueError):
        link_fingerprints(make_docs(["x"]), 3)
