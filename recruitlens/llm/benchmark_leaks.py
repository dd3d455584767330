"""Find benchmark items that leaked into training documents, also where single words were replaced."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from recruitlens.llm.shared import ALPHANUMERIC, joined_bytes, mix, text_slices, word_hashes
from recruitlens.session import materialize

#: Word positions that each spaced seed compares; it ignores those between. Together they hit every stretch of WINDOW
#: words in which at most two words differ.
SEEDS = ((0, 1, 2, 3, 4), (0, 4, 5, 7, 8))

#: An item leaks if so many of its words in a row (or all, if it has fewer) stand in a document.
WINDOW = 12

#: Words that a seed compares. Items of fewer are everyday phrases; they leak only where they are a line of their own.
SHORTEST = 5


def tolerated(window):
    """How many words of a row may differ: two of 12, one of 10 or 11, none of fewer. Over 0.8 of them are equal."""
    return np.maximum(0, window - 8) // 2


#: Benchmark words whose seeds are sent to the tasks at a time, which bounds the broadcast to some 100 MB. A larger
#: benchmark is worked through in blocks, each against all documents.
BLOCK_WORDS = 1_000_000

_FILTER_BITS = 22
_AT_ONCE = 1_000_000  # word comparisons that a task makes at a time


def _folded(texts: pa.Array) -> pa.Array:
    """The texts without differences of case, by the rules of Unicode: É is é, and STRASSE is straße."""
    def fold(text: bytes | None) -> bytes | None:
        if text is None or text.isascii():  # ASCII capitals are left to ALPHANUMERIC
            return text
        return text.decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")

    return pa.array([fold(t) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())


def _seed_hashes(words: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Hash of the compared words at every place where the seed fits."""
    n = max(0, len(words) - seed[-1])
    total = np.full(n, sum(seed), dtype=np.uint64)
    for i, offset in enumerate(seed):
        total += words[offset:offset + n] * np.uint64(2 * i + 3)
        total = mix(total)
    return total


def _short_hashes(words: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of runs of 1 to SHORTEST - 1 words, each given by its first word and length."""
    total = length.astype(np.uint64)
    for k in range(SHORTEST - 1):
        word = words[np.minimum(first + k, len(words) - 1)]
        total = mix(total + np.where(k < length, word, np.uint64(0)) * np.uint64(2 * k + 3))
    return total


@dataclass
class Block:
    """Some benchmark items as word hashes, and the places of their seeds by hash."""
    ids: list
    words: np.ndarray
    edges: np.ndarray  # where each item begins in words, and the end

    def __post_init__(self):
        item = np.repeat(np.arange(len(self.ids)), np.diff(self.edges))
        self.seeds = []
        for seed in SEEDS:
            hashes = _seed_hashes(self.words, seed)
            places = np.flatnonzero(item[:len(hashes)] == item[seed[-1]:]) if len(hashes) else np.zeros(0, np.int64)
            places = places[np.argsort(hashes[places], kind="stable")]
            sorted_hashes = hashes[places]
            known = np.zeros(2 ** _FILTER_BITS, dtype=bool)
            known[sorted_hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.seeds.append((seed, sorted_hashes, places, known))
        self.item = item
        self.around = np.pad(self.words, WINDOW)
        length = np.diff(self.edges)
        short = np.flatnonzero((length > 0) & (length < SHORTEST))
        hashes = _short_hashes(self.words, self.edges[short], length[short])
        order = np.argsort(hashes, kind="stable")
        self.short, self.short_hashes = short[order], hashes[order]

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Distinct alignments (benchmark item, place in the words where the item would begin) that may be leaks.

        They share a seed, and enough words around it. Many items and texts can share a common phrase, so alignments
        are built and judged in parts of about _AT_ONCE, and few of them are kept.
        """
        found = [np.zeros((0, 2), dtype=np.int64)]
        around = np.pad(words, WINDOW, constant_values=1)
        for seed, sorted_hashes, places, known in self.seeds:
            hashes = _seed_hashes(words, seed)
            at = np.flatnonzero(known[hashes >> np.uint64(64 - _FILTER_BITS)])
            first = np.searchsorted(sorted_hashes, hashes[at])
            count = np.searchsorted(sorted_hashes, hashes[at], side="right") - first
            total = np.cumsum(count)
            for begin in range(0, int(total[-1]) if len(total) else 0, _AT_ONCE):
                nth = np.arange(begin, min(begin + _AT_ONCE, total[-1]))
                hit = np.searchsorted(total, nth, side="right")
                place, there = places[first[hit] + nth - (total - count)[hit]], at[hit]
                near = self._near(place, around, there, seed[-1])
                item = self.item[place[near]]
                found.append(np.unique(np.stack((item, there[near] - place[near] + self.edges[item]), axis=1), axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def _near(self, place: np.ndarray, around: np.ndarray, at: np.ndarray, last: int) -> np.ndarray:
        """Which alignments have a window over the seed with enough equal words; items shorter than a window stay."""
        equal = np.zeros(len(place), dtype=np.int8)
        steps = range(last + 1 - WINDOW, WINDOW)
        row = []  # whether the words are equal, for the last WINDOW steps
        near = np.diff(self.edges)[self.item[place]] < WINDOW
        for k in steps:
            row.append(self.around[place + (k + WINDOW)] == around[at + (k + WINDOW)])
            equal += row[-1]
            if len(row) > WINDOW:
                equal -= row.pop(0)
            if len(row) == WINDOW:
                near |= equal >= WINDOW - tolerated(WINDOW)
        return near

    def overlaps(self, words: np.ndarray, document: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Document, item, place and equal words of every verified alignment. ``document`` tells each word's document."""
        hits = self.hits(words)
        length = np.diff(self.edges)[hits[:, 0]]
        for part in np.split(hits, np.flatnonzero(np.diff(np.cumsum(length) // _AT_ONCE)) + 1) if len(hits) else ():
            yield from self._verify(part, words, document)

    def equal_lines(self, words: np.ndarray, line: np.ndarray, document: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Like overlaps, for the short items: the first line of each document that has an item's words and no others."""
        if not len(self.short):
            return
        first = np.flatnonzero(np.diff(line, prepend=-1))
        length = np.diff(first, append=len(words))
        first, length = first[length < SHORTEST], length[length < SHORTEST]
        hashes = _short_hashes(words, first, length)
        known = np.isin(hashes, self.short_hashes)
        first, length, hashes = first[known], length[known], hashes[known]
        _, distinct = np.unique(np.stack((document[first].astype(np.uint64), hashes)), axis=1, return_index=True)
        for i in distinct:
            for at in range(*(np.searchsorted(self.short_hashes, hashes[i], side=s) for s in ("left", "right"))):
                yield int(document[first[i]]), int(self.short[at]), int(first[i]), int(length[i])

    def _verify(self, hits, words, document):
        item, start = hits.T
        length = np.diff(self.edges)[item]
        ends = np.cumsum(length)
        row = np.repeat(np.arange(len(item)), length)
        step = np.arange(ends[-1]) - np.repeat(ends - length, length)
        place = start[row] + step
        inside = (place >= 0) & (place < len(words))
        place = np.clip(place, 0, len(words) - 1)
        equal = inside & (words[place] == self.words[self.edges[item][row] + step])
        # Words of an alignment that runs over a document's edge are judged for each document on its own.
        total = np.concatenate(([0], np.cumsum(equal)))
        window = np.minimum(length, WINDOW)[row]
        begins = np.flatnonzero(step + window <= length[row])
        last = begins + window[begins] - 1
        enough = total[last + 1] - total[begins] >= window[begins] - tolerated(window[begins])
        enough &= inside[begins] & inside[last] & (document[place[begins]] == document[place[last]])
        begins = begins[enough]
        keys, first = np.unique(np.stack((document[place[begins]], row[begins])), axis=1, return_index=True)
        same = np.bincount(row, equal)
        for (doc, r), at in zip(keys.T, begins[first]):
            yield int(doc), int(item[r]), int(place[at]), int(same[r])


def _blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[Block]:
    """The benchmark in blocks of at most BLOCK_WORDS words and one item."""
    ids, parts, size = [], [], 0
    for row in benchmark.select(key, text).where(F.col(text).isNotNull()).toLocalIterator():
        words = word_hashes(joined_bytes(_folded(pa.array([row[1]])))[0], ALPHANUMERIC)[2]
        if ids and size + len(words) > BLOCK_WORDS:
            yield Block(ids, np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts]))))
            ids, parts, size = [], [], 0
        ids.append(row[0])
        parts.append(words)
        size += len(words)
    if ids:
        yield Block(ids, np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts]))))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item_key: str = "item_id",
                    text: str = "text") -> DataFrame:
    """One row for each document and benchmark item of which a passage stands in the document.

    Words are runs of letters and digits; case (of all alphabets) and punctuation don't matter. Spaced seeds propose
    alignments of item and document; each is then compared word by word (see WINDOW and tolerated). Columns: ``key``,
    ``item_key``, first_word (place of the passage in the document) and equal_words (of the whole alignment). Clean,
    null and empty documents have no row. An item of fewer than SHORTEST words leaks where a line of the document has
    its words and no others; one without words never does. Repeated rows repeat theirs.
    """
    found = None
    schema = StructType([StructField("_key", docs.schema[key].dataType),
                         StructField("_item", benchmark.schema[item_key].dataType)]).add("first_word", "long").add("equal_words", "long")
    plain = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    blocks = _blocks(benchmark, item_key, text)
    block, following = next(blocks, None), next(blocks, None)
    while block:
        shared = docs.sparkSession.sparkContext.broadcast(block)
        id_type = pa.array(block.ids).type

        def work(batches: Iterator[pa.RecordBatch], shared=shared, id_type=id_type) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in batches:
                for first, last in text_slices(batch.column("_text")):
                    part = batch.slice(first, last - first)
                    data, starts = joined_bytes(_folded(part.column("_text")))
                    begin, _, words = word_hashes(data, ALPHANUMERIC)
                    if not len(words):
                        continue
                    document = np.searchsorted(starts, begin, side="right") - 1
                    counts = np.searchsorted(document, np.arange(len(part)))
                    line = np.searchsorted(np.flatnonzero(data == ord("\n")), begin)
                    rows = [*block.overlaps(words, document), *block.equal_lines(words, line, document)]
                    yield pa.RecordBatch.from_arrays([
                        part.column("_key").take(pa.array([r[0] for r in rows], pa.int64())),
                        pa.array([block.ids[r[1]] for r in rows], id_type),
                        pa.array([r[2] - int(counts[r[0]]) for r in rows], pa.int64()),
                        pa.array([r[3] for r in rows], pa.int64())], schema.names)

        leaks = plain.mapInArrow(work, schema)
        if found is not None or following:  # of several blocks, only one is in memory at a time
            leaks = materialize(leaks)
            shared.destroy()
        found = leaks if found is None else found.union(leaks)
        block, following = following, next(blocks, None)
    if found is None:
        found = docs.sparkSession.createDataFrame([], schema)
    return found.withColumnsRenamed({"_key": key, "_item": item_key})


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that hold a passage of the benchmark; columns stay as they are."""
    leaked = benchmark_leaks(docs, benchmark, key, text=text).select(key).distinct()
    return docs.join(leaked, key, "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with passages of the benchmark, and which items they are."""
    docs, benchmark = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("documents", "benchmark"))
    return benchmark_leaks(docs, benchmark)
