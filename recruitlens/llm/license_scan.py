"""Find licence notices and identifier tags in text, and evaluate the licence expressions that the tags state."""

from __future__ import annotations

import os
import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitlens.llm.shared import add_columns

#: Plain notice phrases and their labels: these words must stand next to each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Longer or rarer notices that name a licence as well.
NOTICES = {
    "lesser general public license": "lgpl", "affero general public license": "agpl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "bsd license": "bsd", "isc license": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "creative commons attribution": "cc-by", "all rights reserved": "reserved",
}

#: The words of a tag that announces a licence expression.
TAG = "spdx license identifier"

#: Beginnings of licence identifiers, their labels, and how freely the text may be used (1: hardly any condition).
#: The longest beginning that fits decides.
LICENSES = {"mit": ("mit", 1.0), "apache": ("apache", 1.0), "bsd": ("bsd", 1.0), "isc": ("isc", 1.0),
            "unlicense": ("unlicense", 1.0), "cc0": ("cc0", 1.0), "cc-by": ("cc-by", 0.9), "cc-by-nc": ("cc-by-nc", 0.2),
            "cc-by-sa": ("cc-by-sa", 0.6), "mpl": ("mpl", 0.7), "epl": ("epl", 0.7), "lgpl": ("lgpl", 0.6),
            "gpl": ("gpl", 0.4), "agpl": ("agpl", 0.2), "reserved": ("reserved", 0.0)}

#: Score of an identifier that the table does not know, and what an exception (with ...) adds.
UNKNOWN, EXCEPTION = 0.1, 0.2

_BINDING = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_TAGGED = re.compile(r"(?i:spdx-license-identifier)[^\S\n]*:[^\S\n]*([^\n]*)")

# Letters and digits, and every character beyond ASCII, make words; letters A-Z are lower-cased.
_LETTERS = {c: " " for c in range(128) if not chr(c).isalnum()} | {c: chr(c + 32) for c in range(65, 91)}


def _licence(name: str) -> tuple[str, float]:
    name = name.lower()
    fit = max((k for k in LICENSES if name == k or re.match(rf"{k}[-0-9.+]", name)), key=len, default=None)
    return LICENSES[fit] if fit else (name, UNKNOWN)


def postfix(expression: str) -> list[str]:
    """A licence expression in postfix order, by the shunting-yard algorithm; ``with`` binds closest, then ``and``.

    Reading stops where the text no longer continues an expression: a tag often stands in a line of prose. An open
    parenthesis that is never closed counts as closed there.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand = True  # whether an identifier or a parenthesis must come next
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand and (word in _BINDING or word == ")") or not operand and word not in _BINDING and word != ")":
            break
        if word == "(":
            waiting.append(word)
        elif word == ")":
            if "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif word in _BINDING:
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand = True
        else:
            output.append(token)
            operand = False
    if operand and waiting and waiting[-1] in _BINDING:
        waiting.pop()  # an operator that nothing follows
    return output + [w for w in reversed(waiting) if w != "("]


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels in an expression and its score: ``or`` lets the user choose the freest licence, ``and`` binds by the
    strictest, ``with`` grants an exception. Without any identifier: no labels and score 0."""
    stack: list[tuple[set[str], float]] = []
    for token in postfix(expression):
        if (word := token.lower()) not in _BINDING:
            label, score = _licence(token)
            stack.append(({label}, score))
            continue
        (more, right), (labels, left) = stack.pop(), stack.pop()
        if word == "with":
            stack.append((labels, min(1.0, left + EXCEPTION)))
        else:
            stack.append((labels | more, max(left, right) if word == "or" else min(left, right)))
    return stack[-1] if stack else (set(), 0.0)


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **PHRASES, TAG: ""}.items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def scan_text(text: str) -> tuple[int, list[int], list[str], list[str], float]:
    """Number of words, word places of the plain phrases, their labels, all labels, and the score of one text."""
    words = text.translate(_LETTERS).split(" ")
    words = [w for w in words if w]
    joined = f" {' '.join(words)} "
    places, base, labels, decisive = [], set(), set(), {}
    word = at = 0
    tagged = False
    for end, (phrase, label) in _automaton().iter(joined):
        start = end - len(phrase) - 1
        word += joined.count(" ", at, start) if start >= at else -joined.count(" ", start, at)
        at = start
        if phrase in PHRASES:
            places.append(word)
            base.add(label)
        tagged |= phrase == TAG
        if label:
            labels.add(label)
            # Names of licences end with those of others: the longest phrase up to a word says which one is meant.
            decisive[end] = max(decisive.get(end, ("", "")), (phrase, label), key=lambda found: len(found[0]))
    named = {label for _, label in decisive.values()}
    scores = [_licence(label)[1] for label in (named - {"reserved"} or named)]
    for match in _TAGGED.finditer(text) if tagged else ():
        stated, score = evaluate(match[1])
        labels |= stated
        scores = [*(scores if named != {"reserved"} else ()), score] if stated else scores
    return len(words), places, sorted(base), sorted(labels), min(scores, default=0.0)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append what each whole text says about its licence.

    - n_words: words (runs of letters, digits and characters beyond ASCII)
    - phrase_words: word numbers, from 0, at which a plain notice phrase starts, in order
    - phrase_labels, license_labels: labels of those phrases; of all notices and licence expressions, sorted
    - license_score: how freely the text may be used by the strictest statement, 0 to 1; 0 without any. Reserved rights
      count only where no licence is named.

    An Aho-Corasick automaton finds all phrases in one pass over the words. Null and empty texts have no words and no
    labels. Other columns stay, but for those named like the new ones.
    """
    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            words, places, base, labels, scores = zip(*(scan_text(t or "") for t in texts.to_pylist()))
            return [pa.array(words, pa.int64()), pa.array([sorted(p) for p in places], pa.list_(pa.int64())),
                    pa.array(base, pa.list_(pa.string())), pa.array(labels, pa.list_(pa.string())),
                    pa.array(scores, pa.float64())]

        return compute

    return add_columns(docs, text, "n_words long, phrase_words array<long>, phrase_labels array<string>, "
                                   "license_labels array<string>, license_score double", start)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Notice phrases, labels and licence score of every document."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text")
    return scan_licenses(docs).select(
        "doc_id", "n_words", F.size("phrase_words").cast("long").alias("n_base"),
        F.array_min("phrase_words").alias("first_word"), F.array_max("phrase_words").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("license_labels", ",").alias("labels"),
        F.col("license_score").alias("score"))
