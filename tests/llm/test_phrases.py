"""Phrases against a plain count on made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from recruitlens.llm import phrases


def plain(rows, at_least=30, longest=4, top=2000):
    """The strongest phrases as the docstring of the operator states them."""
    result = []
    for lang in sorted({lang or "und" for _, lang in rows}):
        f, n = Counter(), 0
        for text, own in rows:
            if (own or "und") != lang:
                continue
            low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
            for piece in re.split("[.,;:!?\x0a-\x0d]", low):
                words = re.findall("[^ \t]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        candidates = [p for p in f if len(p) > 1 and f[p] >= at_least]
        kept = []
        for p in candidates:
            if any(len(q) > len(p) and 100 * f[q] >= 80 * f[p] and
                   any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q in candidates):
                continue
            score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            kept.append((-score, -f[p], " ".join(p).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, n, -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return result


def invented_texts():
    rng = random.Random(3)
    words = ["a", "B", "b", "new", "york", "é", "日本", "x\x00y", "of", "the"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ","])
                     for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None])) for _ in range(150)]
    rows += [("New York City hall, new york city", "en")] * 40 + [("la la la la la la", "fr")] * 9
    return rows + [(None, "en"), ("", "de"), ("   ", None), ("once only", "nl"), ("the cat " * 3000, "en")]


def test_phrases_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "GATHERED", 500)
    rows = invented_texts()
    docs = spark.createDataFrame([(i, t, g, "x", 1) for i, (t, g) in enumerate(rows)],
                                 "doc_id long, text string, lang string, words string, f int").repartition(3)
    for at_least, top in ((30, 2000), (3, 7)):
        found = phrases.phrases(docs, at_least=at_least, top=top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == plain(rows, at_least, top=top)


def test_no_rows_and_no_frequent_phrase(spark):
    docs = spark.createDataFrame([("one two three", "en")], "text string, lang string")
    assert phrases.phrases(docs).count() == 0
    assert phrases.phrases(docs.limit(0)).count() == 0


def test_tiles_count_pairs_as_sorting_does():
    rng = np.random.default_rng(1)
    left = np.minimum(rng.geometric(0.02, 200_000), 60_000) - 2  # -1: without a rank
    right = np.where(rng.random(200_000) < 0.1, rng.integers(0, 60_000, 200_000), rng.geometric(0.05, 200_000) - 2)
    keys = left.astype(np.int64) * 100_000 + right
    places, counts = phrases.tile_counts(left, right, keys)
    assert dict(zip(keys[places].tolist(), counts.tolist())) == Counter(keys.tolist())
    assert len(places) == len(set(keys.tolist()))
