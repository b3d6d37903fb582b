"""Periodic runs of words: passages that repeat themselves over and over.

Every run begins a period with a Lyndon word, the smallest rotation of the period
in one of two opposite alphabet orders. The longest Lyndon word at each place ends
where the next smaller suffix starts, so there are two candidates a word. Each is
extended in both directions as far as the text agrees with itself one period on,
which the suffix trees of the text and of its reversal answer in constant time.

A tree is built only for stretches that can hold a run: in a run, any three words in
a row come back at least once less often than the period does, so stretches without
such triples are passed over.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.documents import annotate, text_blocks
from turnstile.llm.suffix_tree import SuffixTree

MIN_WORDS = 6
MIN_PERIODS = 4

RUN = "struct<start:long,length:long,period:long>"
FOUND = f"runs array<{RUN}>, strongest {RUN}, collapsed string"


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each suffix but the last, which is the smallest, the next one that is smaller."""
    values, following = ranks.tolist(), list(range(1, len(ranks) + 1))
    for at in range(len(values) - 2, -1, -1):
        own, next_one = values[at], at + 1
        while values[next_one] > own:
            next_one = following[next_one]
        following[at] = next_one
    return np.array(following[:-1])


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """The runs (start, length, period) in a sequence of word numbers, in that order; numbers are at least 0."""
    length = len(words)
    symbols = np.unique(words, return_inverse=True)[1] + 1
    tree = SuffixTree(symbols)
    candidates = [_next_smaller(tree.ranks(descending)) for descending in (False, True)]
    start, end = np.tile(np.arange(length), 2), np.concatenate(candidates)
    start, end = np.unique([start, end], axis=1)
    right = end + tree.agreement(start, end)
    # The reversal's suffix at length - n is what stands before place n, read backwards.
    left = start - SuffixTree(symbols[::-1]).agreement(length - start, length - end)
    period = end - start
    long_enough = right - left >= np.maximum(min_words, min_periods * period)
    return np.unique(np.stack([left, right - left, period], axis=1)[long_enough], axis=0)


def _stretches(words: np.ndarray, document: np.ndarray, min_words: int, min_periods: int) -> list[tuple[int, int]]:
    """Where runs can be: stretches (start, end) in which every three words in a row occur often enough.

    ``document`` numbers the text that each word belongs to. Counts are taken again
    within the stretches that are left, until none gets shorter.
    """
    place, part = np.arange(max(0, len(words) - 2)), document[:-2]
    place, part = place[part == document[2:]], part[part == document[2:]]
    while len(place):
        triple = np.zeros(len(place), np.uint64)
        for value in (part, words[place], words[place + 1], words[place + 2]):
            triple = (triple ^ value.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            triple ^= triple >> np.uint64(29)
        _, which, counts = np.unique(triple, return_inverse=True, return_counts=True)
        left = place[counts[which] >= min(min_periods, min_words - 1) - 1]
        part = np.cumsum(np.diff(left, prepend=-2) > 1)
        left_in_part = np.bincount(part)[part] >= min_words - 2
        left, part = left[left_in_part], part[left_in_part]
        if len(left) == len(place):
            firsts = np.flatnonzero(np.diff(part, prepend=-1))
            return list(zip(left[firsts].tolist(), (left[np.append(firsts[1:], len(left)) - 1] + 3).tolist(), strict=True))
        place = left
    return []


def _describe(words: list[bytes], runs: np.ndarray) -> dict:
    """A text's runs, the strongest of them, and its words without the repetitions."""
    if not len(runs):
        return {"runs": [], "strongest": None, "collapsed": b" ".join(words).decode()}
    start, length, period = runs.T
    repeated = np.cumsum(np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1))
    listed = [{"start": s, "length": n, "period": p} for s, n, p in runs[np.lexsort((period, start))].tolist()]
    return {"runs": listed, "strongest": max(listed, key=lambda run: Fraction(run["length"], run["period"])),
            "collapsed": b" ".join([words[i] for i in np.flatnonzero(repeated[:-1] == 0).tolist()]).decode()}


def _runs_of_texts(texts: list[bytes], min_words: int, min_periods: int) -> list[dict]:
    split = [text.split() for text in texts]
    ends = np.cumsum([len(words) for words in split])
    numbers = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode().indices.to_numpy()
    document = np.repeat(np.arange(len(split)), [len(words) for words in split])
    runs: dict[int, list[np.ndarray]] = {}
    for first, last in _stretches(numbers, document, min_words, min_periods):
        here = int(document[first])
        found = find_runs(numbers[first:last], min_words, min_periods)
        runs.setdefault(here, []).append(found + [first - int(ends[here]) + len(split[here]), 0, 0])
    return [_describe(words, np.concatenate(runs[n]) if n in runs else np.zeros((0, 3), np.int64)) for n, words in enumerate(split)]


def periodic_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Each row of ``docs`` as ``document``, with the periodic runs of its text as ``found``.

    Words end at ASCII white space and are compared exactly. A run is a stretch of
    consecutive words in which every word equals the one a period later, of at least
    ``min_words`` words and ``min_periods`` periods (2 or more), that no neighbouring
    word extends; its period is the smallest that it has. ``found`` holds

    * ``runs``: start (in words, from 0), length and period of each, by start and period,
    * ``strongest``: the run with most periods, the first of them on ties, else NULL,
    * ``collapsed``: the words, joined by spaces, without those that some run only repeats.

    NULL and empty texts have no runs and collapse to an empty text. Repeated rows each keep
    their own result. A task needs memory in proportion to the longest repetitive stretch.
    """
    def describe(texts: list[bytes]) -> list[dict]:
        return [found for some in text_blocks(texts) for found in _runs_of_texts(some, min_words, min_periods)]

    return annotate(docs, lambda: describe, FOUND, text)


def run_digests(docs: DataFrame) -> DataFrame:
    """How repetitive every document is: its number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs.select("doc_id", "text"))
    strongest = F.col("found.strongest")
    lines = F.transform("found.runs", lambda run: F.concat_ws(",", *[run[c].cast("string") for c in ("start", "length", "period")]))
    return found.select(
        "document.doc_id", F.size("found.runs").cast("long").alias("n_runs"), strongest["start"].alias("start"),
        strongest["length"].alias("length"), strongest["period"].alias("period"),
        F.expr("found.strongest.length * 1000 div found.strongest.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size(lines) > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
