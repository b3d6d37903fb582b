import random
import re
from collections import Counter

import pytest

from turnstile.llm.quality_rules import RULES, document_quality_votes, judge_quality, learn_rates, text_statistics


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_a_direct_count(make_docs):
    rng = random.Random(8)
    parts = ["a", "b", "é", "😀", "#", "|", "\n", " ", "\t", "\x0b", "word", " ", "two words here", "\r\n", "<b>"]
    texts = [None, "", " \n ", "one", "a b c d e", "a b c d e f a b c d e", "x " * 50, "same line\nsame line\n\n\nsame line",
             " ".join(str(i % 7001) for i in range(20000)),
             *(" ".join(rng.choice(parts) for _ in range(rng.randint(1, 120))) for _ in range(120))]
    rows = {r.doc_id: r for r in text_statistics(make_docs(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(text), repr(text)[:200]


def test_accuracies_are_recovered(spark):
    rng = random.Random(9)
    right = {rule: 0.75 + 0.03 * i for i, rule in enumerate(RULES)}
    rows = []
    for _ in range(8000):
        label = 1 if rng.random() < 0.7 else -1
        rows.append(tuple(0 if rng.random() < 0.2 else label if rng.random() < a else -label for a in right.values()))
    rates, good = learn_rates(spark.createDataFrame(rows, ", ".join(f"{rule} int" for rule in RULES)))
    assert good == pytest.approx(0.7, abs=0.05)
    for rule, accuracy in right.items():
        assert rates[rule][1] == pytest.approx((0.8 * accuracy, 0.8 * (1 - accuracy)), abs=0.05)


def test_verdicts_agree_with_labels(spark, data_root):
    verdicts = document_quality_votes(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = verdicts.where("not base_failed").join(labels, "doc_id").select("kept", labels["quality"].alias("label")).collect()
    good, bad = ([r.kept for r in rows if r.label == label] for label in (1, 0))
    assert sum(good) >= 0.97 * len(good) and sum(bad) <= 0.2 * len(bad)


def test_empty_table(make_docs):
    assert judge_quality(make_docs(["x"]).limit(0)).count() == 0
