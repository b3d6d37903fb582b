"""Which languages a document is written in, and in which proportions.

Every learned language is a distribution over hashed letter n-grams. A document
is read as a mixture of them: expectation-maximisation estimates how much of its
n-grams each language accounts for, and a penalty per language decides how many
languages the text really needs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.documents import annotate, read_documents
from turnstile.llm.splits import is_held_out

UNKNOWN = "und"
NGRAM_LETTERS = (1, 2, 3)
BUCKETS = 1 << 15
# Training texts a language; they are drawn by a hash of their text, so that copies count once.
TEXTS_PER_LANGUAGE = 2000
SMOOTHING = 0.5
ROUNDS = 30
# A language must raise the log-likelihood by so much per doubling of the text's n-grams.
PENALTY = 8.0
# Letters whose n-grams are counted at once.
LETTERS_AT_ONCE = 1_000_000

FOUND = "lang string, score double, languages array<struct<lang:string,share:double>>"


def ngram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """The buckets of the text's letter n-grams, how often each occurs, and the number of letters.

    Words are lower-cased runs of letters with a space on either side; other
    characters only separate words.
    """
    counts = np.zeros(BUCKETS, np.int64)
    letters, whole = 0, text.decode("utf-8", "replace").lower()
    # The end of the letters before goes in front of the next ones, but only n-grams that end behind it are new.
    before, known, after_letter = np.array([32], np.uint64), 0, True
    for first in range(0, len(whole), LETTERS_AT_ONCE):
        points = np.frombuffer(whole[first:first + LETTERS_AT_ONCE].encode("utf-32-le"), np.uint32)
        is_letter = _is_letter(points)
        letters += int(is_letter.sum())
        # One space stands for whatever separates two words.
        kept = is_letter | np.append(after_letter, is_letter[:-1])
        points = np.append(before, np.where(is_letter, points, 32)[kept].astype(np.uint64))
        hashed = np.zeros(len(points), np.uint64)
        for length in range(1, max(NGRAM_LETTERS) + 1):
            last = len(points) - length + 1
            if last <= 0:
                break
            hashed = (hashed[:last] * np.uint64(0x100000001B3)) ^ (points[length - 1:] + np.uint64(length))
            if length in NGRAM_LETTERS:
                mixed = (hashed[max(0, known - length + 1):] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)
                counts += np.bincount(mixed.astype(np.int64), minlength=BUCKETS)
        before = points[1 - max(NGRAM_LETTERS):]
        known, after_letter = len(before), is_letter[-1]
    used = np.flatnonzero(counts)
    return used, counts[used], letters


def _is_letter(points: np.ndarray) -> np.ndarray:
    """Which code points are letters; each different one is looked up once."""
    ascii_letter = (points >= 97) & (points <= 122)
    other = points >= 128
    if other.any():
        different, place = np.unique(points[other], return_inverse=True)
        ascii_letter[other] = np.array([chr(p).isalpha() for p in different.tolist()])[place]
    return ascii_letter


def fit_profiles(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """The languages in ``labelled`` (text, lang), and the log-probability of each bucket in each.

    About ``texts_per_language`` different texts a language are read, or all if
    there are fewer; copies count once. Texts without letters and rows without a
    language teach nothing.
    """
    texts = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("draw"))
    # Copies share their draw, so the share to draw follows from the number of different draws.
    sizes = {lang: n for lang, n in texts.select("lang", "draw").distinct().groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((0, BUCKETS))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    drawn = texts.where(F.pmod("draw", F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]).dropDuplicates(["lang", "draw"])

    def count(groups):
        import pyarrow as pa

        totals: dict[str, np.ndarray] = {}
        for batch in groups:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                used, counts, _ = ngram_counts(text.encode())
                totals.setdefault(lang, np.zeros(BUCKETS, np.int64))[used] += counts
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "bucket": used, "n": counts[used]})

    counted = drawn.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
    # The table to collect has BUCKETS rows a language at most.
    cells = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(cells["lang"].unique())
    profiles = np.full((len(languages), BUCKETS), SMOOTHING)
    rows = np.searchsorted(np.array(languages, dtype=object), cells["lang"].to_numpy()) if languages else []
    np.add.at(profiles, (rows, cells["bucket"].to_numpy(np.int64)), cells["n"].to_numpy(np.float64))
    return languages, np.log(profiles / profiles.sum(axis=1, keepdims=True))


def mixture(log_probabilities: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages (rows) that make the counted n-grams likeliest, and the log-likelihood."""
    top = log_probabilities.max(axis=0)
    likelihood = np.exp(log_probabilities - top)
    shares = np.full(len(likelihood), 1 / len(likelihood))
    for _ in range(ROUNDS if len(shares) > 1 else 0):
        mixed = shares @ likelihood
        updated = shares * (likelihood @ (counts / mixed)) / counts.sum()
        moved = np.abs(updated - shares).max()
        shares = updated
        if moved < 1e-4:
            break
    return shares, float(counts @ (np.log(shares @ likelihood) + top))


def select_languages(log_probabilities: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The languages that the text needs, largest share first, and their shares.

    Starting from all languages, the one with the smallest share goes as long as
    the likelihood lost stays within its penalty.
    """
    chosen = np.arange(len(log_probabilities))
    penalty = PENALTY * np.log2(1 + counts.sum())
    shares, fit = mixture(log_probabilities, counts)
    while len(chosen) > 1:
        fewer = np.delete(chosen, shares.argmin())
        fewer_shares, fewer_fit = mixture(log_probabilities[fewer], counts)
        if fit - fewer_fit > penalty:
            break
        chosen, shares, fit = fewer, fewer_shares, fewer_fit
    order = np.argsort(-shares, kind="stable")
    return chosen[order], shares[order]


def identify_languages(docs: DataFrame, languages: list[str], profiles: np.ndarray, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``document``, and its languages as ``found``.

    ``lang`` is the language with the largest share, ``score`` that share, and
    ``languages`` all that the text needs. A text that is NULL or has no letter,
    or any text when no language was learned, is ``und`` with score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast((languages, profiles))

    def annotator():
        names, log_probabilities = model.value

        def identify(one: bytes) -> dict:
            used, counts, letters = ngram_counts(one)
            if not letters or not names:
                return {"lang": UNKNOWN, "score": 0.0, "languages": []}
            chosen, shares = select_languages(log_probabilities[:, used], counts)
            found = [{"lang": names[i], "share": float(s)} for i, s in zip(chosen, shares, strict=True)]
            return {"lang": found[0]["lang"], "score": min(1.0, found[0]["share"]), "languages": found}

        return lambda texts: [identify(one) for one in texts]

    return annotate(docs, annotator, FOUND, text)


def learn_and_identify(docs: DataFrame, learn_from: Column) -> DataFrame:
    """The languages of all ``docs``, learned from the ``lang`` of those where ``learn_from`` holds."""
    return identify_languages(docs, *fit_profiles(docs.where(learn_from)))


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents with an identified language, with their own columns."""
    return learn_and_identify(docs, ~is_held_out("doc_id")).where(F.col("found.lang") != UNKNOWN).select("document.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether its own was held out of learning."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    found = learn_and_identify(docs, ~is_held_out("doc_id"))
    return found.select(
        F.col("document.doc_id"), is_held_out("document.doc_id").alias("held_out"), F.col("found.lang").alias("lang_pred"),
        F.col("found.score"), F.array_join(F.col("found.languages.lang"), ",").alias("languages"))
