"""Periodic runs against a plain search on made-up word sequences."""

import hashlib
import random

import numpy as np

from recruitlens.llm import periodic_runs


def plain(words):
    """(start, period, length) of all runs, by comparing every word with the one a period later."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(24, 3 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((start, q, length) for (start, length), q in found.items())


def sequence(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        size = rng.choice([1, 2, 3, 5, 8, 20, 40])
        block = [rng.randint(1, rng.choice([1, 2, 3, 50])) for _ in range(size)]
        times = rng.choice([1, 1, 2, 3, 4, 9])
        words += (block * times)[:size * times - rng.randint(0, size - 1)]
    return words


def test_runs_match_a_plain_search(monkeypatch):
    rng = random.Random(1)
    for points in (7, 1_000_000):  # how the grid is cut makes no difference
        monkeypatch.setattr(periodic_runs, "POINTS", points)
        for _ in range(150 if points > 7 else 10):
            texts = [sequence(rng) for _ in range(rng.randint(1, 7))]
            text, start, length, period = periodic_runs.find_runs([np.array(t, dtype=np.int64) for t in texts])
            for i, words in enumerate(texts):
                at = text == i
                assert list(zip(start[at].tolist(), period[at].tolist(), length[at].tolist())) == plain(words)


def test_common_words_from_two_places_on():
    rng = random.Random(2)
    words = np.array([rng.choice([1, 1, 1, 2]) for _ in range(400)] + [0], dtype=np.int64)
    common = periodic_runs.CommonWords(words, np.zeros(len(words), dtype=np.int64))
    pairs = np.array([sorted(rng.sample(range(400), 2)) for _ in range(2_000)])
    for (a, b), found in zip(pairs.tolist(), common(*pairs.T).tolist()):
        want = next(k for k in range(401) if words[a + k] != words[b + k])
        assert found == want


def test_report_of_texts(spark):
    verse = "row row row your boat gently down the stream\n"
    texts = [None, "", " \t\n", "a b c", "x " * 24, "x " * 23, "intro " + verse * 4 + "Row", "é\x00 ü " * 9_000,
             "one two " * 12 + "three " * 30]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in periodic_runs.run_report(docs.union(docs.where("doc_id = 3"))).distinct().collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain(words) if len(words) < 10_000 else [(0, 2, len(words))]
        again = {k for start, q, length in runs for k in range(start + q, start + length)}
        best = max(runs, key=lambda r: (r[2] / r[1], -r[0]), default=None)
        row = rows[i]
        assert row.n_runs == len(runs)
        assert (row.start, row.period, row.length) == (best or (None,) * 3)
        assert row.exponent_milli == (1000 * best[2] // best[1] if best else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, q, n in runs).encode()).hexdigest()
        rest = b" ".join(w for k, w in enumerate(words) if k not in again)
        assert row.collapsed_sha256 == hashlib.sha256(rest).hexdigest()
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
