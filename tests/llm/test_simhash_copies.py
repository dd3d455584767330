"""SimHash fingerprints, the trie join and connected components against brute force on invented rows."""

import re

import numpy as np
import xxhash

from recruitlens.llm import simhash_copies as near


def plain_print(text, shingle=4):
    words = re.findall(r"[^ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text))
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes, most):
    root = list(range(len(codes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= most:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(codes))]


def flipped(rng, code, n):
    for bit in rng.choice(64, n, replace=False):
        code ^= 1 << int(bit)
    return code


def invented_codes(rng, n):
    """Random codes, chains of codes a few bits apart, and one crowd around a single code."""
    codes = [int(c) for c in rng.integers(0, 2 ** 64, n, dtype=np.uint64)]
    for c in codes[:n // 4]:
        for _ in range(4):
            codes.append(c := flipped(rng, c, int(rng.integers(1, 7))))
    return sorted({*codes, *(flipped(rng, codes[0], int(rng.integers(0, 6))) for _ in range(n))})


def test_trie_join_finds_every_pair():
    rng = np.random.default_rng(3)
    codes = np.array(invented_codes(rng, 150), dtype=np.uint64)
    for most in (0, 2, 4, 5):
        early = np.uint64((1 << 64) - (1 << (64 - near.EARLY)))
        apart = codes[:, None] ^ codes[None, :]
        close = (np.bitwise_count(apart) <= most)
        inside = close & (np.bitwise_count(apart & early) <= most // 3)
        found = {(int(i), int(j)) for a, b in near.close_pairs(codes, None, most) for i, j in zip(a, b)}
        wanted, allowed = ({(i, j) for i, j in zip(*np.nonzero(m)) if i < j} for m in (inside, close))
        assert wanted <= found <= allowed
        found = {(int(i), int(j)) for a, b in near.close_pairs(codes[::2], codes[1::2], most) for i, j in zip(a, b)}
        assert {(i, j) for i, j in zip(*np.nonzero(inside[::2, 1::2]))} <= found


def test_components(spark, monkeypatch):
    codes = invented_codes(np.random.default_rng(4), 300)
    rows = [(int(np.uint64(c).view(np.int64)), i) for i, c in enumerate(codes)]
    prints = spark.createDataFrame(rows, "fingerprint long, id long")
    wanted = components(codes, 4)
    for subtrie, large in ((4_096, 65_536), (64, 20)):  # few codes as they are, then with subtries and parts of them
        monkeypatch.setattr(near, "SUBTRIE", subtrie)
        monkeypatch.setattr(near, "LARGE_SUBTRIE", large)
        roots = {r.id: r.root for r in near.connected(near.fingerprint_links(prints, 4)).collect()}
        assert [roots.get(i, i) for i in range(len(codes))] == wanted


def test_documents(spark):
    base = "one two three four five six seven eight nine ten " * 20
    texts = [None, "", " \n", "One", "one", "a b c", base, base.upper(), base + "eleven", "é É x y z w", base]
    docs = spark.createDataFrame([(i + 5, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    found = {r.doc_id: r for r in near.simhash_copies(docs).collect()}
    codes = [plain_print(t or "") for t in texts]
    assert [found[i + 5].fingerprint % 2 ** 64 for i in range(len(texts))] == codes
    assert [found[i + 5].component_id - 5 for i in range(len(texts))] == components(codes, 4)
    kept = near.drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.component_id for r in found.values()}
    assert near.simhash_copies(docs.limit(0)).count() == 0
