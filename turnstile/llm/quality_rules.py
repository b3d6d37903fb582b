"""Quality filtering by rules that vote, with accuracies learned without labels.

No document has to pass every rule. Each rule votes for or against a document or
abstains; expectation-maximisation estimates from how the rules agree how
accurate each vote is, and a document stays if the votes, weighted by that, make
it more likely good than bad. Everything runs in Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.documents import read_documents
from turnstile.workspace import materialize

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

# Documents below the first or above the second are dropped whatever the votes.
LEAST_WORDS = 10
MOST_REPEATED = 0.2

# Rules: the statistic looked at, the range that is a vote for a document, and
# the wider range outside of which it is a vote against. In between a rule abstains.
RULES = {
    "length": ("n_words", (50, math.inf), (15, math.inf)),
    "word_length": ("mean_word", (3.0, 7.0), (2.5, 9.0)),
    "symbols": ("symbol_share", (0.0, 0.005), (0.0, 0.03)),
    "noisy_words": ("noisy_share", (0.0, 0.02), (0.0, 0.15)),
    "plain_words": ("plain_share", (0.8, 1.0), (0.6, 1.0)),
    "repeated_lines": ("line_share", (0.0, 0.1), (0.0, 0.3)),
    "repeated_windows": ("repeat_share", (0.0, 0.05), (0.0, 0.2)),
    "distinct_words": ("distinct_share", (0.3, 1.0), (0.1, 1.0)),
    "capitals": ("capital_share", (0.0, 0.1), (0.0, 0.3)),
    "exclamations": ("exclamation_share", (0.0, 0.03), (0.0, 0.1)),
}

# Where learning starts: how often a rule votes for, abstains and votes against,
# among good and among bad documents, and how many documents are good. A bad document
# is expected to break few of the rules, a good one hardly any.
VOTES = (1, 0, -1)
START_RATES = {1: (0.94, 0.75), 0: (0.05, 0.05), -1: (0.01, 0.2)}
START_GOOD = 0.8
ROUNDS = 20
KEEP_FROM = 0.5

# A run of symbols, and a word of letters with at most one mark after it.
NOISE = r"[#*$%&|<>]+"
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}++[.,;:!?]?(?![^\x20\x09-\x0D])"


def _count(text: Column, characters: str) -> Column:
    """How many of the characters (a regular expression's class) the text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _repeated_words(words: Column, windows: Column) -> Column:
    """How many words stand in a window whose hash occurs again in the text.

    The sorted hashes bring equal windows together; in the sorted places of those,
    each adds the words up to the next one, five at most.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    n = F.size(windows)
    neighbours = F.arrays_zip(
        placed.alias("own"), F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), placed).alias("before"),
        F.slice(placed, F.lit(2), n).alias("after"))
    repeated = F.filter(neighbours, lambda x: (x["own"]["h"] == x["before"]["h"]) | (x["own"]["h"] == x["after"]["h"]))
    places = F.array_sort(F.transform(repeated, lambda x: x["own"]["i"]))
    counted = F.aggregate(
        places, F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n")),
        lambda done, i: F.struct(i.alias("last"), (done["n"] + F.least(F.lit(WINDOW_WORDS), i - done["last"])).alias("n")),
        lambda done: done["n"])
    return F.when(F.size(F.array_distinct(windows)) < n, counted).otherwise(0)


def text_statistics(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, counts, and the shares that the rules look at.

    NULL and empty texts have no words and all counts 0.
    """
    whole = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("whole"))
    split = whole.select("*", F.filter(F.split("whole", SPACE), lambda w: w != "").alias("words"),
                         F.filter(F.split("whole", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windows = F.slice(
        F.transform("words", lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, WINDOW_WORDS)])),
        F.lit(1), F.greatest(F.lit(0), F.size("words") - (WINDOW_WORDS - 1)))
    hashed = split.select("*", windows.alias("windows"))
    counts = hashed.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("whole"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words"), F.col("windows")).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), F.size(F.array_distinct("words")).alias("n_distinct"),
        _count(F.col("whole"), "A-Z").alias("n_capitals"),
        _count(F.col("whole"), "!").alias("n_exclamations"),
        F.regexp_count("whole", F.lit(NOISE)).alias("n_noisy"), F.regexp_count("whole", F.lit(PLAIN_WORD)).alias("n_plain"))

    def share(part: str, of: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(of)), F.lit(0.0))

    # Long texts repeat common words, so the share of distinct ones is taken of at most 1,000.
    return counts.select(
        "*", share("word_chars", "n_words").alias("mean_word"), share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_dup_lines", "n_lines").alias("line_share"), share("n_repeat_words", "n_words").alias("repeat_share"),
        F.least(F.lit(1.0), F.coalesce(F.try_divide("n_distinct", F.least(F.col("n_words"), F.lit(1000))), F.lit(0.0))).alias("distinct_share"),
        share("n_noisy", "n_words").alias("noisy_share"), share("n_plain", "n_words").alias("plain_share"),
        share("n_capitals", "word_chars").alias("capital_share"), share("n_exclamations", "word_chars").alias("exclamation_share"))


def _vote(rule: str) -> Column:
    """1 for the document, -1 against it, 0 to abstain."""
    statistic, (low, high), (least, most) = RULES[rule]
    value = F.col(statistic)
    return F.when(value.between(low, high), 1).when(value.between(least, most), 0).otherwise(-1).alias(rule)


def good_probability(rates: dict[str, dict[int, tuple[float, float]]], good: float) -> Column:
    """The posterior probability that a document with these votes is good.

    A vote weighs as much as it is commoner among good documents than among bad ones.
    """
    odds = F.lit(math.log(good / (1 - good)))
    for rule, by_vote in rates.items():
        weights = {vote: math.log(among_good / among_bad) for vote, (among_good, among_bad) in by_vote.items()}
        odds += F.when(F.col(rule) == 1, weights[1]).when(F.col(rule) == -1, weights[-1]).otherwise(weights[0])
    return 1 / (1 + F.exp(-odds))


def learn_rates(votes: DataFrame) -> tuple[dict[str, dict[int, tuple[float, float]]], float]:
    """How often each rule casts each vote among good and among bad documents, and the share of good ones.

    Estimated by expectation-maximisation. ``votes`` has a column per rule.
    Documents that are voted on alike count as one row with a weight, so that a
    round reads 3 rows to the power of the rules at most, whatever the number of
    documents. Without documents the starting rates stay.
    """
    patterns = materialize(votes.groupBy(*RULES).count(), "vote-patterns")
    rates, good = {rule: dict(START_RATES) for rule in RULES}, START_GOOD
    for _ in range(ROUNDS):
        weighted = patterns.select(*RULES, "count", (good_probability(rates, good) * F.col("count")).alias("good"))
        cast = {(rule, vote): F.col(rule) == vote for rule in RULES for vote in VOTES}
        row = weighted.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0.0)),
            *[F.coalesce(F.sum(F.when(is_cast, F.col(n))), F.lit(0)) for is_cast in cast.values() for n in ("good", "count")]).first()
        n, n_good = row[0], row[1]
        if not n:
            break
        before, good = good, min(0.99, max(0.01, n_good / n))
        for i, (rule, vote) in enumerate(cast):
            among_good, among_all = row[2 + 2 * i], row[3 + 2 * i]
            # One more vote of each kind keeps rates above zero.
            rates[rule][vote] = ((among_good + 1) / (n_good + 3), (max(0.0, among_all - among_good) + 1) / (n - n_good + 3))
        if abs(good - before) < 1e-4:
            break
    return rates, good


def judge_quality(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its statistics and votes, ``quality``, ``base_failed`` and ``kept``.

    ``quality`` is the posterior probability of being good. Texts of under
    LEAST_WORDS words (NULL and empty ones too) or with over MOST_REPEATED of
    their words in repeated windows fail outright. Repeated rows are judged alike.
    """
    statistics = materialize(text_statistics(docs, text, doc_id), "text-statistics")
    voted = statistics.select("*", *[_vote(rule) for rule in RULES])
    quality = good_probability(*learn_rates(voted.select(*RULES)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > int(100 * MOST_REPEATED) * F.col("n_words"))
    return voted.select("*", quality.alias("quality"), failed.alias("base_failed")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM))


def document_quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, verdict and quality probability of every document."""
    return judge_quality(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
