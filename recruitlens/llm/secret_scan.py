"""Find secrets in text: tokens of known formats, and literals that source or configuration assigns to telling names."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from recruitlens.llm.shared import add_columns

#: Kinds of plain formats, in the order in which spans of one start are listed: pattern, the group whose length counts,
#: and its least length. Matches that are too short are dropped, not searched again.
FORMATS = {
    "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}

#: Parts of a name that say how likely its value is a secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9,
             "credentials": 0.9, "apikey": 1.0, "token": 0.8, "auth": 0.6, "private": 0.5, "access": 0.4, "key": 0.5,
             "signature": 0.5, "salt": 0.5, "dsn": 0.6, "cert": 0.4}

#: A literal counts as a secret from this score on: name weight times how random the literal looks (0 to 1).
LEAST_SCORE = 0.5

#: Literals up to this length are kept as they are, longer ones as a Summary.
KEPT_CHARS = 200

#: A character counts at most so often when the randomness of a literal is measured, so padding does not hide the rest.
REPEATS = 32

# Tokens of source and configuration text. Possessive repeats keep the search linear in texts without assignments.
_SPACE = r"[\x20\t]*+"
_STRING = (r"[rRbBuUfF]{0,2}(?:\"\"\"(?:[^\\]|\\.)*?\"\"\"|'''(?:[^\\]|\\.)*?'''"
           r"|\"(?:[^\"\\\n]|\\.)*+\"|'(?:[^'\\\n]|\\.)*+')")
_BARE = r"[A-Za-z0-9_$./+=@!#%^&*~-]++"
_VALUE = rf"(?:{_STRING}|{_BARE})"
# A name may have a text in brackets as its last part, or stand in quotes, and a type may follow it. Strings may begin
# on the next line or in a parenthesis, and values may be joined by +.
_PAIR = re.compile(
    rf"(?<![\w$.-])(?P<name>[A-Za-z_$][\w$.-]*+)(?:\[[\"'](?P<part>[^\"'\]\n]++)[\"']\])?[\"']?"
    rf"(?:{_SPACE}:{_SPACE}&?[A-Za-z_][\w.]*+(?:\[[\w., |]*+\]|<[\w., ]*+>)?(?={_SPACE}=(?!=)))?"
    rf"(?P<sign>{_SPACE}(?::=|=>|=(?!=)|:(?!//))(?:{_SPACE}\(?\s*+(?={_STRING})|{_SPACE}))"
    rf"(?P<value>{_VALUE}(?:{_SPACE}\+{_SPACE}{_VALUE})*+)", re.DOTALL)
_ITEM = re.compile(_VALUE, re.DOTALL)
_QUOTED = re.compile(r"[rRbBuUfF]{0,2}(\"\"\"|'''|[\"'])(.*)\1", re.DOTALL)
_NAME = re.compile(r"[A-Za-z_$][\w$.]*")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
_PLACEHOLDER = re.compile(r"(?i)[<$%{]|change.?me|example|your")
_HEAD = 9  # characters that tell a placeholder


@dataclass(frozen=True)
class Summary:
    """What the score of a literal depends on: how it begins, and how often it has each character, up to REPEATS.

    The summary of a sum follows from those of its parts, and is no larger however long the sum is.
    """
    head: str
    counts: dict[str, int]


def _summary(literal: str | Summary) -> Summary:
    if isinstance(literal, Summary):
        return literal
    return Summary(literal[:_HEAD], {c: min(n, REPEATS) for c, n in Counter(literal).items()})


def _joined(first: str | Summary, second: str | Summary) -> str | Summary:
    """Both literals put together."""
    if isinstance(first, str) and isinstance(second, str) and len(first) + len(second) <= KEPT_CHARS:
        return first + second
    a, b = _summary(first), _summary(second)
    counts = dict(a.counts)
    for c, n in b.counts.items():
        counts[c] = min(REPEATS, counts.get(c, 0) + n)
    return Summary((a.head + b.head)[:_HEAD], counts)


def _name_weight(name: str) -> float:
    """How telling a name is; parts are split at underscores, hyphens, dots and capitals."""
    parts = [p.lower() for p in _WORD.findall(name)]
    pairs = [a + b for a, b in zip(parts, parts[1:])]
    weight = max((SENSITIVE.get(p, 0.0) for p in parts + pairs), default=0.0)
    return min(1.0, weight + 0.3 * (sum(p in SENSITIVE for p in parts) > 1))


def _randomness(literal: str | Summary) -> float:
    """0 for placeholders and plain words, near 1 for long literals of mixed characters."""
    look = _summary(literal)
    counts = look.counts
    if len(look.head) < 8 or _PLACEHOLDER.match(look.head) or any(counts.keys() <= set(c) for c in ("xX", "*", ".")):
        return 0.0
    total = sum(counts.values())
    entropy = -sum(n / total * math.log2(n / total) for n in counts.values())
    characters = "".join(counts)
    kinds = sum(bool(re.search(k, characters)) for k in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 4) * (0.0 if kinds == 1 and characters.isalpha() else 0.7 if kinds == 1 else 1.0)


def _stands_for_itself(match: re.Match, word: str) -> bool:
    """Whether a bare word is a value, as in configuration, and not a name or a call, as in source text.

    Configuration writes ``name: value`` or ``name=value`` up to the next white space. With spaces around the sign, only
    a word that cannot be a name counts.
    """
    after = match.string[match.end():match.end() + 1]
    if after and not after.isspace() and after not in ",;\"'":
        return False
    return match["sign"] == "=" or ":" in match["sign"] or not _NAME.fullmatch(word)


def assigned_literals(text: str) -> Iterator[tuple[str, str | Summary, int, int]]:
    """Name, literal and its place for every assignment in source or configuration text.

    A name that was assigned a literal before stands for it, and literals and names joined by + are put together, so
    a secret is found where it ends up as well. The place is always that of the value at the named assignment. Long
    literals come as their Summary.
    """
    constants: dict[str, str | Summary] = {}
    for match in _PAIR.finditer(text):
        name, value, literal, known = match["part"] or match["name"], match["value"], "", True
        for item in _ITEM.finditer(value):
            part = item[0]
            if quoted := _QUOTED.fullmatch(part):
                literal = _joined(literal, quoted[2])
            elif part in constants:
                literal = _joined(literal, constants[part])
            elif len(value) == len(part) and _stands_for_itself(match, part):
                literal = _joined(literal, part)
            elif part != "+":  # a name that no literal was assigned to
                known = False
        if known:
            constants[name] = literal
            yield name, literal, match.start("value"), match.end("value")
        else:
            constants.pop(name, None)


def find_secrets(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (code points, end exclusive) and score of every secret, by start and kind.

    Tokens of known formats have score 1. Assigned literals (kind ``literal``) are scored by their target's name and
    their own look; those within a span of a known format are left out.
    """
    found = [(m.start(), i, m.end(), kind, 1.0) for i, (kind, (pattern, group, least)) in enumerate(FORMATS.items())
             for m in pattern.finditer(text) if len(m[group]) >= least]
    if "=" in text or ":" in text:
        covered = {end for _, _, end, _, _ in found}
        for name, literal, start, end in assigned_literals(text):
            weight = _name_weight(name)
            score = weight * _randomness(literal) if weight else 0.0
            if score >= LEAST_SCORE and end not in covered and end - 1 not in covered:
                found.append((start, len(FORMATS), end, "literal", score))
    return [(kind, start, end, score) for start, _, end, kind, score in sorted(found)]


def _listed(spans: list[tuple]) -> str:
    return ",".join(f"{s[0]}:{s[1]}:{s[2]}" for s in spans)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append secrets, an array of (kind, start, end, score), for each whole text.

    See ``find_secrets``. Null and empty texts have none. Other columns stay, but for one named secrets.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("score", pa.float64())]))

    def start():
        return lambda texts: [pa.array([[dict(zip(("kind", "start", "end", "score"), s)) for s in find_secrets(t or "")]
                                        for t in texts.to_pylist()], kind)]

    return add_columns(docs, text, "secrets array<struct<kind:string,start:int,end:int,score:double>>", start)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the secrets in every document; base_sha256 covers the plain formats only."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text")

    def start():
        def compute(lists: pa.Array) -> list[pa.Array]:
            rows = [[(s["kind"], s["start"], s["end"]) for s in spans] for spans in lists.to_pylist()]
            base = [[s for s in spans if s[0] in FORMATS] for spans in rows]
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in rows], pa.int64()) for kind in FORMATS]
            return [*counts, pa.array([hashlib.sha256(_listed(b).encode()).hexdigest() for b in base]),
                    pa.array([_listed(spans) for spans in rows], pa.string())]

        return compute

    counts = ", ".join(f"n_{kind} long" for kind in FORMATS)
    return add_columns(scan_secrets(docs).drop("text"), "secrets", f"{counts}, base_sha256 string, spans string",
                       start).drop("secrets")
