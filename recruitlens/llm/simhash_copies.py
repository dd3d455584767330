"""Find near copies by 64-bit SimHash fingerprints that differ in a few bits, and the groups that they connect."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitlens.llm.shared import add_columns, attach, without_repeats
from recruitlens.session import materialize

#: The trie join works with the bits from three places of a fingerprint on: of up to five differing bits, at most one
#: lies in the first EARLY bits from one of them. That budget for the upper levels prunes most pairs of subtries.
STARTS = (0, 21, 42)
EARLY = 21

#: Fingerprints that one subtrie should hold, and from how many on it is dealt out to several tasks.
SUBTRIE = 4_096
LARGE_SUBTRIE = 65_536

#: Pairs of trie nodes that a task follows at a time, and the number of pairs below two nodes that are compared directly.
FRONTIER = 500_000
DIRECT = 64

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def simhash(text: str, shingle: int) -> int:
    """Fingerprint of the text's word shingles: a bit is 1 if it is set in over half of their XXH64 hashes (seed 42).

    Words are runs of characters other than white space, with A-Z in lower case. A text with fewer words than a shingle
    takes is one shingle; without words the fingerprint is 0.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle, len(words)) - 1:]
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    hashes = np.array([digest(view[a:b], 42) for a, b in zip(begins[:len(last)].tolist(), last.tolist())], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """Append fingerprint, the SimHash of each whole text as a signed 64-bit number; null texts count as empty."""
    def start():
        return lambda texts: [pa.array(np.array([simhash(t or "", shingle) for t in texts.to_pylist()],
                                                dtype=np.uint64).view(np.int64))]

    return add_columns(docs, text, "fingerprint long", start)


def close_pairs(left: np.ndarray, right: np.ndarray | None, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs with at most ``most`` differing bits, of which most // 3 lie in the first EARLY bits.

    Both sorted arrays of distinct codes are read as binary tries. Pairs of nodes are followed down together, adding
    up the bits in which their paths differ; a pair that exceeds the budget is dropped with all that is below it.
    Without ``right``, ``left`` is joined with itself and each pair comes once.
    """
    alone = right is None
    right = left if alone else right
    if not len(left) or not len(right):
        return
    waiting = [(np.array([[0], [len(left)], [0], [len(right)], [0]]), 0)]
    while waiting:
        nodes, depth = waiting.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            waiting += [(nodes[:, :half], depth), (nodes[:, half:], depth)]
            continue
        a, a_end, b, b_end, spent = nodes
        small = ((a_end - a) * (b_end - b) <= DIRECT) | (depth == 64)
        if small.any():
            yield from _compare(left, right, nodes[:, small], most, alone)
            a, a_end, b, b_end, spent = nodes[:, ~small]
        if not len(a):
            continue
        bit = np.uint64(1 << (63 - depth))
        above = np.uint64((1 << 64) - (1 << (64 - depth)))
        a_mid = np.clip(np.searchsorted(left, (left[a] & above) | bit), a, a_end)
        b_mid = np.clip(np.searchsorted(right, (right[b] & above) | bit), b, b_end)
        budget = most // 3 if depth < EARLY else most
        children = []
        for x, x_end, y, y_end, differs in ((a, a_mid, b, b_mid, 0), (a_mid, a_end, b_mid, b_end, 0),
                                            (a, a_mid, b_mid, b_end, 1), (a_mid, a_end, b, b_mid, 1)):
            keep = (x < x_end) & (y < y_end) & (spent + differs <= budget)
            if alone:  # of two mirrored pairs of nodes, one is enough
                keep &= x <= y
            children.append(np.stack((x, x_end, y, y_end, spent + differs))[:, keep])
        waiting.append((np.concatenate(children, axis=1), depth + 1))


def _compare(left, right, nodes, most, alone) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare the few codes below each pair of nodes directly."""
    a, a_end, b, b_end, _ = nodes
    sizes = (a_end - a) * (b_end - b)
    for at in range(0, len(sizes), FRONTIER // 8):
        part = slice(at, at + FRONTIER // 8)
        size = sizes[part]
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        width = np.repeat((b_end - b)[part], size)
        i, j = np.repeat(a[part], size) + place // width, np.repeat(b[part], size) + place % width
        close = np.bitwise_count(left[i] ^ right[j]) <= most
        if alone:
            close &= i < j
        yield i[close], j[close]


def _forest(ids: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """What the pairs connect, as links from each id to the smallest id of its part."""
    root = np.arange(len(ids))
    for i, j in pairs:
        while len(i):
            i, j = root[i], root[j]
            apart = i != j
            i, j = i[apart], j[apart]
            np.minimum.at(root, np.maximum(i, j), np.minimum(i, j))
            while (root != root[root]).any():
                root = root[root]
    linked = root != np.arange(len(ids))
    return ids[linked], ids[root[linked]]


def _links_of_subtries(most: int):
    def work(table: pa.Table) -> pa.Table:
        """Links between the codes of one subtrie (side 0 only) or of two."""
        codes = table["code"].to_numpy().view(np.uint64)
        ids, side = table["id"].to_numpy(), table["side"].to_numpy()
        order = np.lexsort((codes, side))
        codes, ids, cut = codes[order], ids[order], int((side == 0).sum())
        if cut in (0, len(codes)):
            pairs = close_pairs(codes, None, most) if table["own"][0].as_py() else ()
        else:
            pairs = ((i, j + cut) for i, j in close_pairs(codes[:cut], codes[cut:], most))
        by_id = np.argsort(ids)
        rank = np.empty_like(by_id)
        rank[by_id] = np.arange(len(ids))
        a, b = _forest(ids[by_id], ((rank[i], rank[j]) for i, j in pairs))
        return pa.table({"a": a, "b": b})

    return work


def fingerprint_links(prints: DataFrame, most: int) -> DataFrame:
    """Links (a, b), a > b, that connect the same fingerprints as all pairs with at most ``most`` differing bits.

    ``prints`` has distinct values of fingerprint, each with an id. Upper parts of the trie are cut into subtries of
    about SUBTRIE fingerprints. Each pair of subtries whose paths are within the budget is joined in one task, which
    returns only the links that its fingerprints need to hang together, not every pair. Subtries that hold many more
    fingerprints than others are dealt out in parts, and every two parts meet.
    """
    if not 0 <= most <= 5:
        raise ValueError("fingerprints are joined at 0 to 5 differing bits")
    depth = min(EARLY, max(0, int(prints.count() / SUBTRIE).bit_length()))
    codes = prints.select("id", F.explode(F.array(*[
        F.struct(F.lit(start).alias("start"),
                 F.shiftleft("fingerprint", start).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - start) if start
                                                             else F.lit(0)).alias("code"))
        for start in STARTS]))).select("id", "col.*")
    codes = codes.withColumn("node", F.shiftrightunsigned("code", 64 - depth) if depth else F.lit(0).cast("long"))
    large = (codes.groupBy("start", "node").count().where(F.col("count") > LARGE_SUBTRIE)
             .select("start", "node", F.ceil(F.col("count") / LARGE_SUBTRIE).alias("parts")))
    flips = [F.lit(0).cast("long"), *[F.lit(1 << bit).cast("long") for bit in range(depth if most >= 3 else 0)]]
    met = codes.withColumn("other", F.explode(F.array(*[F.col("node").bitwiseXOR(f) for f in flips])))
    met = (met.join(large, ["start", "node"], "left")
           .join(large.select("start", F.col("node").alias("other"), F.col("parts").alias("other_parts")),
                 ["start", "other"], "left")
           .withColumn("part", F.pmod(F.xxhash64("code"), F.coalesce("parts", F.lit(1))))
           .withColumn("other_part", F.explode(F.sequence(F.lit(0).cast("long"),
                                                          F.coalesce("other_parts", F.lit(1)).cast("long") - 1))))
    own, there = F.struct("node", "part"), F.struct(F.col("other").alias("node"), F.col("other_part").alias("part"))
    met = met.select("start", F.least(own, there).alias("low"), F.greatest(own, there).alias("high"), "code", "id",
                     F.when(own <= there, 0).otherwise(1).alias("side"), (own == there).alias("own"))
    links = met.groupBy("start", "low", "high").applyInArrow(_links_of_subtries(most), "a long, b long")
    return links.distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id is connected with, as (id, root).

    Alternates two steps until nothing changes: link every larger neighbour of an id to the id's smallest neighbour,
    then every smaller one. Both keep what hangs together and shorten the ways to the smallest id.
    """
    def nearest(ends: DataFrame) -> DataFrame:
        return ends.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))

    links, before = materialize(links), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = nearest(larger)
        links = materialize(larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now


def simhash_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                   most: int = 4) -> DataFrame:
    """Connect documents whose fingerprints differ in at most ``most`` bits.

    Returns one row per document: ``key`` (a whole number), fingerprint (64-bit, signed) and component_id, the smallest
    key that is connected with it. Texts without words have fingerprint 0 and are linked like others. Equal
    fingerprints are joined once, whatever the number of their documents. Other columns are ignored.
    """
    plain = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))
    prints = materialize(add_fingerprints(plain, "_text", shingle).select("_id", "fingerprint"))
    groups = materialize(prints.groupBy("fingerprint").agg(F.min("_id").alias("id"), F.count("*").alias("group_size")))
    roots = connected(fingerprint_links(groups.where("id IS NOT NULL").select("fingerprint", "id"), most))
    named = groups.join(roots, "id", "left").select(
        "fingerprint", "group_size", F.coalesce("root", "id").alias("component_id"))
    found = attach(prints, named, "fingerprint", prints.count(), F.xxhash64("_id"))
    return found.select(F.col("_id").alias(key), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                     most: int = 4) -> DataFrame:
    """The documents with one of each component left, that with the smallest key, and without repeated rows.

    Columns stay as they are.
    """
    found = simhash_copies(docs, key, text, shingle, most)
    dropped = found.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return without_repeats(docs.join(dropped, key, "left_anti").select(docs.columns), key)


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document."""
    found = simhash_copies(spark.read.parquet(os.path.join(tables, "documents.parquet")))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
