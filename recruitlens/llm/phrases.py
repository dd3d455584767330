"""Find phrases whose words stand together far more often than apart, per language."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitlens.llm.shared import SEPARATOR, byte_classes, joined_bytes, mix, text_slices, word_hashes
from recruitlens.session import materialize

#: Characters that end a piece of text; no phrase runs over one. Words are split at these and at spaces and tabs.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_WORDS = byte_classes(PIECE_ENDS + b" \t")
_ENDS = np.isin(np.arange(256), list(PIECE_ENDS))

#: So many of the most frequent words (or phrases of a length) are known to all tasks by their rank: 0.5 MB.
RANKED = 2 ** 16
#: Ranks on a side of a tile. A tile with more than one pair in FILLED of its cells is counted by direct address.
TILE = 512
FILLED = 8

#: Bits in the filter of frequent words (or phrases) for each of them, and for all: the filter takes 32 MB at most. If
#: it is crowded, more rare pairs are counted before they are dropped; the counts stay exact.
BITS_EACH = 16
MOST_BITS = 2 ** 28
_BITS_PER_MAP = 32_768  # of bitmap_construct_agg

#: Places of possible phrases that a task gathers before it counts them.
GATHERED = 1_000_000

#: Parts in which the phrases of one language are ranked before their best are ranked together.
SHARES = 100

#: Scores are in units of one two-millionth.
SCALE = 2_000_000


def _words_of(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Bytes, beginnings, ends, keys and rows of the words, and the piece of text in which each stands.

    Keys are 64-bit hashes of the word and its language.
    """
    data, starts = joined_bytes(part.column("_text"))
    begin, end, words = word_hashes(data, _WORDS)
    row = np.searchsorted(starts, begin, side="right") - 1
    language = word_hashes(*_languages(part.column("_lang")))[2]
    keys = mix(words ^ language[row] * np.uint64(0x9E3779B97F4A7C15))
    return data, begin, end, keys, row, np.cumsum(_ENDS[data])[begin] if len(begin) else begin


def _languages(languages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The languages' names, each as one word, and the table of bytes that keeps them whole."""
    plain = np.arange(256, dtype=np.uint8)
    names = [b"=" + (name or "").encode() for name in languages.to_pylist()]
    return np.frombuffer(b"\xff".join([*names, b""]), dtype=np.uint8), plain


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, language, spelling and count of the words of some texts."""
    for batch in batches:
        for first, last in text_slices(batch.column("_text")):
            part = batch.slice(first, last - first)
            data, begin, end, keys, row, _ = _words_of(part)
            distinct, at, counts = np.unique(keys, return_index=True, return_counts=True)
            text = data.tobytes()
            words = [text[a:b].lower() for a, b in zip(begin[at].tolist(), end[at].tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array(distinct.view(np.int64)), part.column("_lang").take(pa.array(row[at])),
                pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts)], ["key", "lang", "words", "f"])


def tile_counts(left: np.ndarray, right: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct pair, and how often the pair occurs.

    ``left`` and ``right`` hold the ranks of the pairs' parts, or -1 for a part without one; ``keys`` identify the
    pairs. The plane of ranks is cut into square tiles. Pairs of a well-filled tile are counted in an array with a cell
    for each possible pair; all others are sorted by key.
    """
    sides = RANKED // TILE
    tile = np.where((left < 0) | (right < 0), sides * sides, left // TILE * sides + right // TILE).astype(np.uint16)
    order = np.argsort(tile, kind="stable")
    sizes = np.bincount(tile, minlength=sides * sides + 1)
    ends = np.cumsum(sizes)
    dense = np.flatnonzero(sizes[:-1] * FILLED > TILE * TILE)
    places, counts, sparse = [], [], np.ones(len(tile), dtype=bool)
    for t in dense:
        at = order[ends[t] - sizes[t]:ends[t]]
        sparse[at] = False
        cell = left[at] % TILE * TILE + right[at] % TILE
        count = np.bincount(cell, minlength=TILE * TILE)
        example = np.zeros(TILE * TILE, dtype=np.int64)
        example[cell] = at
        used = np.flatnonzero(count)
        places.append(example[used])
        counts.append(count[used])
    rest = np.flatnonzero(sparse)
    _, first, count = np.unique(keys[rest], return_index=True, return_counts=True)
    return np.concatenate([*places, rest[first]]), np.concatenate([*counts, count])


class Frequent:
    """Which words or phrases are frequent: ranks of the most frequent ones and a filter that none of them fails."""

    def __init__(self, table: DataFrame):
        number = table.count()
        self.bits = min(MOST_BITS, max(_BITS_PER_MAP, 1 << int(number * BITS_EACH).bit_length()))
        slot = F.shiftrightunsigned("key", 65 - self.bits.bit_length())
        maps = table.groupBy(F.floor(slot / _BITS_PER_MAP).alias("map")).agg(
            F.bitmap_construct_agg(slot % _BITS_PER_MAP).alias("bits")).toArrow()
        self.filter = np.zeros(self.bits // 8, dtype=np.uint8)
        for at, bits in zip(maps["map"].to_pylist(), maps["bits"].to_pylist()):
            self.filter[at * _BITS_PER_MAP // 8:(at + 1) * _BITS_PER_MAP // 8] = np.frombuffer(bits, dtype=np.uint8)
        top = table.orderBy(F.desc("f"), "key").limit(RANKED).select("key").toArrow()["key"].to_numpy().view(np.uint64)
        self.rank = np.argsort(top)
        self.top = top[self.rank]

    def has(self, keys: np.ndarray) -> np.ndarray:
        """False for keys that are surely not frequent."""
        slot = keys >> np.uint64(65 - self.bits.bit_length())
        return self.filter[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Rank of each key by frequency, or -1."""
        if not len(self.top):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.top, keys), len(self.top) - 1)
        return np.where(self.top[at] == keys, self.rank[at], -1)


def _phrase_counts(rows: DataFrame, shorter: DataFrame, words: DataFrame, length: int) -> DataFrame:
    """Phrases of some length with the keys of their first and last part (each one word shorter) and their count.

    A phrase is counted only where both parts are frequent, for no other can be. Parts of several words have ranks of
    their own, so a phrase is always a pair: its first part and its last word.
    """
    parts = Frequent(shorter)
    single = parts if length == 2 else Frequent(words)
    shared = rows.sparkSession.sparkContext.broadcast((parts, single))
    schema = "key long, head long, tail long, f long"

    def count(gathered: list[np.ndarray]) -> pa.RecordBatch:
        keys, head, tail, left, right = np.concatenate(gathered, axis=1)
        places, counts = tile_counts(left.view(np.int64), right.view(np.int64), keys)
        return pa.RecordBatch.from_arrays([*(pa.array(a[places].view(np.int64)) for a in (keys, head, tail)),
                                           pa.array(counts)], ["key", "head", "tail", "f"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, single = shared.value
        gathered, size = [], 0
        for batch in batches:
            for first, last in text_slices(batch.column("_text")):
                *_, words, _, piece = _words_of(batch.slice(first, last - first))
                part = words
                for n in range(2, length):  # keys of all phrases that are one word shorter
                    part = _joined(part[:-1], words[n - 1:])
                if len(part) < 2:
                    continue
                frequent = parts.has(part)
                at = np.flatnonzero(frequent[:-1] & frequent[1:] & (piece[:len(part) - 1] == piece[length - 1:]))
                head, last_word = part[at], words[at + length - 1]
                gathered.append(np.stack((_joined(head, last_word), head, part[at + 1],
                                          parts.ranks(head).view(np.uint64), single.ranks(last_word).view(np.uint64))))
                size += len(at)
                if size >= GATHERED:
                    yield count(gathered)
                    gathered, size = [], 0
        if size:
            yield count(gathered)

    return rows.mapInArrow(work, schema).groupBy("key", "head", "tail").agg(F.sum("f").alias("f"))


def _joined(head: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Key of a phrase from those of its first part and its last word."""
    return mix(head * np.uint64(0xD6E8FEB86659FD93) + word)


def _exact(count: Column | str) -> Column:
    return F.col(count).cast("decimal(38,0)") if isinstance(count, str) else count.cast("decimal(38,0)")


def phrases(docs: DataFrame, text: str = "text", group: str = "lang", at_least: int = 30, longest: int = 4,
            most_covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words stand together most often, compared with how often they occur.

    Words are lower-cased (A-Z); phrases have two to ``longest`` words, stay within a piece (see PIECE_ENDS) and occur
    at least ``at_least`` times, overlaps included. A phrase is cut in two in the way that gives the lowest score
    SCALE * a / (l + r), rounded down: a counts the phrase, l and r its parts. Phrases of which ``most_covered`` percent
    or more stand within one longer phrase are left out.

    Columns: ``group`` (null reads as 'und'), rank, phrase, a, l, r, n (all words of the language) and score. Ties go to
    the larger a, then to the phrase. Null texts count as empty; repeated rows count each time; no other column matters.
    Words and phrases are known by 64-bit hashes while they are counted.
    """
    rows = docs.select(F.col(text).alias("_text"), F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("_lang"))
    words = materialize(rows.mapInArrow(_word_counts, "key long, lang string, words string, f long")
                        .groupBy("key", "lang", "words").agg(F.sum("f").alias("f")))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    # For each phrase: its last word, and how often its beginnings and its endings of 1, 2, ... words occur.
    single = shorter = materialize(words.where(F.col("f") >= at_least).select(
        "key", "lang", "words", F.col("words").alias("last"), "f", F.array("f").alias("begins"), F.array("f").alias("ends")))
    found = []
    for length in range(2, longest + 1):
        counted = _phrase_counts(rows, shorter, single, length).where(F.col("f") >= at_least)
        head = shorter.select(F.col("key").alias("head"), "lang", "words", "begins")
        tail = shorter.select(F.col("key").alias("tail"), "last", "ends")
        longer = materialize(counted.join(head, "head").join(tail, "tail").select(
            "key", "head", "tail", "lang", F.concat_ws(" ", "words", "last").alias("words"), "last", "f",
            F.array_append("begins", F.col("f")).alias("begins"), F.array_append("ends", F.col("f")).alias("ends")))
        found.append(longer)
        shorter = longer
    # What stands within a much longer phrase also stands within one that is longer by a word.
    covers = [p.select(F.explode(F.array("head", "tail")).alias("key"), "f") for p in found[1:]]
    result = None
    for length, phrase in enumerate(found, 2):
        if length <= len(covers) + 1:
            most = covers[length - 2].groupBy("key").agg(F.max("f").alias("covered"))
            phrase = phrase.join(most, "key", "left").where(
                F.col("covered").isNull() | (_exact("covered") * 100 < _exact("f") * most_covered))
        cuts = [F.struct(F.expr(f"(cast(f AS decimal(38,0)) * {SCALE}) div "
                                f"(cast(begins[{k - 1}] AS decimal(38,0)) + ends[{length - k - 1}])").alias("score"),
                         F.lit(k).alias("k"), F.col("begins")[k - 1].alias("l"), F.col("ends")[length - k - 1].alias("r"))
                for k in range(1, length)]
        scored = phrase.select("lang", F.col("words").alias("phrase"), F.col("f").alias("a"),
                               F.array_min(F.array(*cuts)).alias("cut"))
        result = scored if result is None else result.union(scored)
    result = result.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = "row_number() OVER (PARTITION BY lang{} ORDER BY score DESC, a DESC, phrase)"
    # First within shares of a language, so that the last step gets few phrases of each.
    best = result.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    best = best.withColumn("rank", F.expr(order.format(", share"))).where(F.col("rank") <= top)
    return (best.withColumn("rank", F.expr(order.format(""))).where(F.col("rank") <= top).join(totals, "lang")
            .select(F.col("lang").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of every language in the table of documents."""
    return phrases(spark.read.parquet(os.path.join(tables, "documents.parquet")))
