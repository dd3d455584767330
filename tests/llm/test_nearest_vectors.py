"""Exact search for the greatest inner products against a plain comparison of all pairs, on made-up vectors."""

import random

from pyspark.sql import functions as F

from recruitlens.llm import nearest_vectors


def plain(rows, k):
    """(query, rank, key, score) by comparing each query with every other row."""
    known = sorted({(i, tuple(v)) for i, v in rows if i is not None and v is not None and None not in v})
    result = []
    for query, v in known:
        if query % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in known if i != query)
            result += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(result)


def clustered(rng, n):
    centres = [[rng.randint(-90, 90) for _ in range(5)] for _ in range(6)]
    return [(i, [x + rng.randint(-6, 6) for x in rng.choice(centres)]) for i in range(n)]


def search(spark, rows, k=20):
    docs = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, vector array<long>, id string, cell int")
    found = nearest_vectors.top_products(docs, F.col("vec_id") % 20 == 0, k=k)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted(map(tuple, found.collect()))


def test_search_matches_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "TREE_NUMBERS", 600)
    monkeypatch.setattr(nearest_vectors, "BLOCK_NUMBERS", 100)
    monkeypatch.setattr(nearest_vectors, "PAGE", 8)
    rng = random.Random(4)
    rows = clustered(rng, 700) + [(1_000 + i, [9, 9, 9, 9, 9]) for i in range(350)]  # a third are copies
    rows += [(5_000, [1]), (5_001, []), (5_002, None), (5_003, [1, None]), (None, [1, 2]), (40, [5, 5, 5, 5, 5]), rows[20]]
    assert search(spark, rows, 7) == plain(rows, 7)


def test_few_rows_and_large_numbers(spark):
    assert search(spark, []) == []
    assert search(spark, [(20, [1, 2])]) == []
    rows = [(20, [2 ** 30, -3]), (40, [2 ** 31, 2 ** 30 + 1]), (3, [2 ** 31 - 1, 5]), (4, [2 ** 31 - 1, 4])]
    assert search(spark, rows) == plain(rows, 20)


def test_stored_distances_spare_comparisons(monkeypatch):
    import numpy as np
    rows = clustered(random.Random(5), 3_000)
    ids, vectors = np.arange(len(rows)), np.array([v for _, v in rows], dtype=float)
    tree = nearest_vectors.build(ids, vectors, vectors[0])
    compared = []
    take = nearest_vectors.Search._take
    monkeypatch.setattr(nearest_vectors.Search, "_take", lambda self, who, ids, scores: (compared.append(scores.size), take(self, who, ids, scores)))
    for i in range(0, 3_000, 150):
        search = nearest_vectors.Search(ids[i:i + 1], vectors[i:i + 1], np.array([-np.inf]), 20)
        search.run(tree, vectors[0])
        scores = vectors @ vectors[i]
        want = sorted((-s, j) for j, s in enumerate(scores) if j != i)[:20]
        assert list(zip((-search.scores[0]).tolist(), search.ids[0].tolist())) == want
    assert sum(compared) < 0.5 * 20 * len(rows)
