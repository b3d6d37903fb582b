import random
import zlib

import numpy as np
import pytest

from turnstile.llm import language_id
from turnstile.llm.language_id import (document_languages, drop_unidentified, fit_profiles, identify_languages, ngram_counts,
                                       select_languages)

SYLLABLES = {"aa": "ba do ke lu mi".split(), "bb": "stra krü ßen ngt ach".split(), "cc": "ção lho nha quê vir".split()}


def prose(lang, n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(prose(lang, 80, i), lang) for i in range(40) for lang in SYLLABLES]
    rows += [(None, "aa"), ("text", None), ("123", "dd")]
    return fit_profiles(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_accuracy_and_odd_texts(make_docs, model):
    texts = [prose(lang, n, 1000 + n) for lang in SYLLABLES for n in (5, 20, 3000)]
    odd = [None, "", " \n", "1234 !? 😀", "ba"]
    rows = {r.document.doc_id: r.found for r in identify_languages(make_docs(texts + odd), *model).collect()}
    assert [rows[i].lang for i in range(9)] == [lang for lang in SYLLABLES for _ in range(3)]
    assert [rows[i].lang for i in range(9, 13)] == ["und"] * 4 and rows[13].lang == "aa"
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_copies_do_not_displace_other_texts(spark):
    texts = [(prose("aa", 20, i), "aa") for i in range(40)] + [(prose("bb", 20, i), "bb") for i in range(10)]
    copied = texts + [texts[0]] * 4000
    languages, profiles = fit_profiles(spark.createDataFrame(copied, "text string, lang string"), texts_per_language=50)
    expected_languages, expected = fit_profiles(spark.createDataFrame(texts, "text string, lang string"))
    assert languages == expected_languages == ["aa", "bb"] and np.array_equal(profiles, expected)


def test_mixed_text_has_both_languages(make_docs, model):
    text = prose("aa", 300, 1) + "\n" + prose("bb", 600, 2)
    found = identify_languages(make_docs([text]), *model).first().found
    assert [x.lang for x in found.languages] == ["bb", "aa"] and sum(x.share for x in found.languages) == pytest.approx(1)
    assert 0.5 < found.score < 0.9


def test_one_language_is_kept_at_least():
    chosen, shares = select_languages(np.log(np.full((3, 4), 0.25)), np.array([1, 1, 1, 1]))
    assert len(chosen) == 1 and shares.tolist() == [1.0]


def test_long_texts_are_counted_whole():
    used, counts, letters = ngram_counts(b"ab " * 700_000)
    assert letters == 1_400_000 and counts.sum() > 5 * 700_000


@pytest.mark.parametrize("at_once", [1, 2, 7, 50])
def test_counts_do_not_depend_on_where_a_text_is_cut(monkeypatch, at_once):
    texts = [b"", b"a", b"1 2", b"ab, cd -- ef9gh", ("  " + prose("bb", 60, 3) + " 12 ?! " + prose("cc", 9, 4)).encode()]
    whole = [ngram_counts(text) for text in texts]
    monkeypatch.setattr(language_id, "LETTERS_AT_ONCE", at_once)
    for text, expected in zip(texts, whole, strict=True):
        for got, wanted in zip(ngram_counts(text), expected, strict=True):
            assert np.array_equal(got, wanted)


def test_query_marks_the_held_out_fold(spark, data_root):
    rows = document_languages(spark, f"{data_root}/sf0.001").collect()
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    assert len(rows) == len(truth) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held_out) >= 0.9 * len(held_out)


def test_documents_without_letters_go(make_docs):
    docs = make_docs([prose("aa", 50, 1), None, "12", prose("bb", 50, 2), prose("aa", 50, 3)], ["aa", "aa", "aa", "bb", None])
    kept = drop_unidentified(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3, 4]
    assert drop_unidentified(docs.limit(0)).count() == 0
