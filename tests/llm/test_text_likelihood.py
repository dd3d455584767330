"""Text likelihood against plain counting and against all ways to cut a word, on invented texts."""

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

from recruitlens.llm import text_likelihood as likelihood


def test_lattice_sums_all_ways_to_cut():
    rng = random.Random(2)
    pieces = {bytes(p): -rng.random() * 9 for n in (1, 2, 3) for p in itertools.product(b"ab", repeat=n) if n == 1 or rng.random() < 0.6}
    for n in range(1, 9):
        word = bytes(rng.choices(b"ab", k=n))
        total = 0.0
        for cuts in itertools.product((0, 1), repeat=n - 1):
            edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), n]
            parts = [word[a:b] for a, b in zip(edges, edges[1:])]
            total += math.exp(sum(pieces.get(p, -math.inf) for p in parts))
        assert likelihood.lattice_score(word, pieces, 3) == pytest.approx(math.log(total))


def test_counts_and_scores(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"wort{i}" for i in range(60)] + ["a\x00b", "The", "the", "É", "é", "🎉", "x" * 5_000]
    texts = [" \n".join(rng.choices(words[:30 + i % 37], k=rng.randint(1, 40))) for i in range(80)] + [None, "", "neverseen"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")

    def tokens(text):
        return [*re.findall(r"[^ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text or "")), None]

    counts = Counter(t for i, text, _ in rows if zlib.crc32(str(i).encode()) % 7 != 2 for t in tokens(text))
    size = sum(counts.values())
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    results = []
    for frequent in (100_000, 5):
        monkeypatch.setattr(likelihood, "FREQUENT_WORDS", frequent)
        found = sorted(likelihood.text_likelihood(docs, file).collect())
        assert [r.doc_id for r in found] == sorted(r[0] for r in rows)
        for r in found:
            own = tokens(texts[r.doc_id])
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), size)
            assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (size + len(counts) + 1)) for t in own))
            assert r.score < 0
        results.append([r.score for r in found])
    assert results[0] == pytest.approx(results[1])
    assert likelihood.text_likelihood(docs.limit(0), file).count() == 0
