"""Finding licence notices in documents and judging what they permit.

An Aho-Corasick automaton runs once over each document's words and reports
every notice phrase and every SPDX identifier tag. The expression after a tag
(``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``) goes
through a shunting-yard evaluator: AND takes the stricter licence, OR the freer
one, and WITH relaxes the licence it qualifies.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.documents import alphanumeric_words, annotate, read_documents

# Phrases whose places are counted, with the label of each.
COUNTED_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Further notice phrases, which only add labels.
NOTICE_PHRASES = {
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "isc license": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
    "licensed under cc by": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
}

# How freely text under a licence can be reused: 1 without conditions to speak of, 0 not at all.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "bsl": 0.9, "apache": 0.9,
    "cc-by": 0.8, "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.1,
    "proprietary": 0.0,
}
UNKNOWN_FREEDOM = 0.2
EXCEPTION_BONUS = 0.3

TAG = "spdx license identifier"
TAGGED_EXPRESSION = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)", re.I)
EXPRESSION_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

FOUND = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
         "score double, freedom double, n_tags long")


def license_family(identifier: str) -> str:
    """The label of an SPDX identifier: its longest known family, else the identifier itself."""
    name = identifier.lower()
    known = [family for family in FREEDOM if name == family or name.startswith(family + "-")]
    return max(known, key=len, default=name)


def evaluate_expression(expression: str) -> tuple[set[str], float | None]:
    """The licence families an expression names, and the freedom of the whole.

    Text after a complete expression (a comment's end, prose) is ignored. An
    expression that is cut short or unbalanced counts as all its licences at once.
    """
    families: set[str] = set()
    operands: list[float] = []
    operators: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), operands.pop(), operands.pop()
        operands.append({"or": max, "and": min, "with": lambda a, b: min(1.0, a + b)}[operator](left, right))

    wants_operand = True
    singles: list[float] = []
    try:
        for token in EXPRESSION_TOKEN.findall(expression):
            word = token.lower()
            if wants_operand:
                if token == "(":
                    operators.append(token)
                elif operators and operators[-1] == "with":
                    operands.append(EXCEPTION_BONUS)
                    wants_operand = False
                elif token == ")" or word in PRECEDENCE:
                    break
                else:
                    family = license_family(token)
                    families.add(family)
                    singles.append(FREEDOM.get(family, UNKNOWN_FREEDOM))
                    operands.append(singles[-1])
                    wants_operand = False
            elif token == ")":
                if "(" not in operators:
                    break
                while operators[-1] != "(":
                    apply()
                operators.pop()
            elif word in PRECEDENCE:
                while operators and operators[-1] != "(" and PRECEDENCE[operators[-1]] >= PRECEDENCE[word]:
                    apply()
                operators.append(word)
                wants_operand = True
            else:
                break
        while operators:
            apply()
        return families, operands[0] if operands else None
    except (IndexError, KeyError):
        return families, min(singles, default=None)


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*COUNTED_PHRASES, *NOTICE_PHRASES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def _scanner():
    automaton = _automaton()

    def scan(text: bytes) -> dict:
        words = alphanumeric_words(text)
        # Latin-1 maps each byte to one character, so offsets count bytes and nothing is decoded.
        line = f" {b' '.join(words).decode('latin-1')} "
        hits = [(end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(line)]
        found = {"n_words": len(words), "n_base": 0, "base_labels": "", "labels": "", "score": 0.0, "n_tags": 0}
        if not hits:
            return found
        starts = list(accumulate((len(word) + 1 for word in words), initial=0))
        places = [bisect_left(starts, at) for at, phrase in hits if phrase in COUNTED_PHRASES]
        base_labels = {COUNTED_PHRASES[phrase] for _, phrase in hits if phrase in COUNTED_PHRASES}
        longest: dict[int, str] = {}
        for at, phrase in hits:
            if phrase in NOTICE_PHRASES and len(phrase) > len(longest.get(at, "")):
                longest[at] = phrase
        labels = base_labels | {NOTICE_PHRASES[phrase] for phrase in longest.values()}
        freedoms = [FREEDOM[label] for label in labels]
        tags = sum(phrase == TAG for _, phrase in hits)
        tagged = False
        for expression in TAGGED_EXPRESSION.findall(text) if tags else ():
            families, freedom = evaluate_expression(expression.decode("utf-8", "replace"))
            if families:
                tagged = True
                labels |= families
                freedoms.append(freedom)
        return found | {
            "n_base": len(places), "first_word": min(places, default=None), "last_word": max(places, default=None),
            "base_labels": ",".join(sorted(base_labels)), "labels": ",".join(sorted(labels)), "n_tags": tags,
            "score": 1.0 if tagged else 0.9 if base_labels else 0.7 if labels else 0.0,
            "freedom": min(freedoms, default=None),
        }

    return lambda texts: [scan(text) for text in texts]


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``document``, and its licences as ``found``.

    ``found`` holds the number of words, how often and where (in words from 0)
    the counted phrases stand, their labels, all labels, ``score`` (how sure it
    is that the text carries a notice: 1 for a readable identifier tag, 0.9 for
    a counted phrase, 0.7 for another notice, else 0) and ``freedom`` (of the
    strictest licence named, NULL without any). Labels are distinct, sorted and
    comma-joined. NULL and empty texts have no words and no labels; repeated
    rows each get their own result.
    """
    return annotate(docs, _scanner, FOUND, text)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence findings of every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return scan_licenses(docs).select(F.col("document.doc_id"), "found.*")
