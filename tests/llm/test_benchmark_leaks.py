"""Leaked benchmark passages against a word-by-word search on invented texts."""

import itertools
import random
import time

import numpy as np
import pyarrow as pa

from recruitlens.llm import benchmark_leaks as leaks


def test_seeds_hit_every_tolerated_window():
    for apart in itertools.combinations(range(leaks.WINDOW), 2):
        assert any(all(start + k not in apart for k in seed) for seed in leaks.SEEDS
                   for start in range(leaks.WINDOW - seed[-1]))


def leaked(document, item):
    size = min(len(item), leaks.WINDOW)
    if size < 5:  # the documents have one line each
        return size > 0 and document == item
    return any(
        sum(a != b for a, b in zip(document[i:i + size], item[j:j + size])) <= (0 if size < 10 else 1 if size < 12 else 2)
        for j in range(len(item) - size + 1) for i in range(len(document) - size + 1))


def test_leaks(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "and"] * 60
    items = [rng.choices(vocabulary, k=rng.choice((5, 14, 30, 60))) for _ in range(40)] + [["the", "of"], []]
    documents = []
    for i in range(250):
        words = rng.choices(vocabulary, k=rng.randint(0, 80))
        if i % 3:
            item = rng.choice(items)
            start = rng.randint(0, max(0, len(item) - 13))
            passage = item[start:start + rng.choice((6, 12, 13, 60))]
            for _ in range(rng.choice((0, 1, 2, 3)) if len(item) > 5 else 0):
                if passage:
                    passage[rng.randrange(len(passage))] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = passage
        documents.append(words)
    texts = [", ".join(w).upper() if i % 2 else " ".join(w) for i, w in enumerate(documents)]
    docs = spark.createDataFrame([*((i, t, "x") for i, t in enumerate(texts)), (900, None, None), (901, "", None)],
                                 "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(99, None)],
                                  "item_id long, text string")
    wanted = {(i, j) for i, d in enumerate(documents) for j, item in enumerate(items) if leaked(d, item)}
    assert len(wanted) > 50
    for words in (1_000_000, 200):
        monkeypatch.setattr(leaks, "BLOCK_WORDS", words)
        assert {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(docs, bench).collect()} == wanted
    kept = leaks.drop_leaks(docs, bench)
    assert kept.columns == docs.columns and kept.count() == docs.count() - len({i for i, _ in wanted})
    assert leaks.benchmark_leaks(docs, bench.limit(0)).count() == leaks.benchmark_leaks(docs.limit(0), bench).count() == 0


def test_case_of_all_alphabets(spark):
    item = "élan où été straße größe ñandú οδός журнал çedilla même forêt über"
    docs = spark.createDataFrame([(1, f"So: {item.upper()}!"), (2, item), (3, item[:30])], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, item.upper())], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.equal_words) for r in leaks.benchmark_leaks(docs, bench).collect()}
    assert found == {(1, 7, 1, 12), (1, 8, 1, 12), (2, 7, 0, 12), (2, 8, 0, 12)}


def test_short_items_leak_as_lines_of_their_own(spark):
    texts = ["Who wrote it?", "Asked: who wrote it", "Intro\r\n  who WROTE it!\n\nwho wrote it", "who wrote\nit", "yes", "", None,
             "yes\nno\nwho wrote it now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Who wrote it"), (2, "Yes."), (3, "who wrote it?"), (4, "?!"), (5, "who wrote it now")],
                                  "item_id long, text string")
    found = sorted(tuple(r) for r in leaks.benchmark_leaks(docs, bench).collect())
    assert found == [(0, 1, 0, 3), (0, 3, 0, 3), (2, 1, 1, 3), (2, 3, 1, 3), (4, 2, 0, 1), (7, 2, 0, 1), (7, 5, 2, 4)]


def test_common_phrases_cost_little():
    """2,000 items begin alike, and a text repeats that beginning 2,000 times; one item stands there in full."""
    begin = "which of the following answers is right".split()
    items = [[*begin, *(f"w{i}x{k}" for k in range(8))] for i in range(2_000)]
    text = [w for i in range(2_000) for w in (*begin, f"other{i}")] + items[77]
    hashes = [leaks.word_hashes(leaks.joined_bytes(pa.array([" ".join(w)]))[0], leaks.ALPHANUMERIC)[2] for w in (*items, text)]
    block = leaks.Block(list(range(2_000)), np.concatenate(hashes[:-1]), np.arange(2_001) * 15)
    started = time.process_time()
    found = list(block.overlaps(hashes[-1], np.zeros(len(text), dtype=np.int64)))
    assert [f[1] for f in found] == [77] and time.process_time() - started < 10
