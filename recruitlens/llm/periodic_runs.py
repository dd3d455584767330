"""Find stretches of words that repeat with a period, in every text, and what is left without the repetitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recruitlens.llm.shared import add_columns

#: Any two places reach two sampled ones by the same step of fewer than COVER words, because every difference modulo
#: COVER occurs between two members of SAMPLED.
COVER = 13
SAMPLED = np.array([0, 1, 3, 9])
#: That step, by the first place modulo COVER and the distance modulo COVER.
_STEP = np.array([[min(k for k in range(COVER) if (a + k) % COVER in SAMPLED and (a + k + d) % COVER in SAMPLED)
                   for d in range(COVER)] for a in range(COVER)])

#: A run has at least so many words, and at least so many times its period.
SHORTEST = 24
TIMES = 3

#: Places that are compared with the place one period later at a time.
POINTS = 1_000_000


class CommonWords:
    """Tells how many words are equal from two places of a text on, having sorted only the sampled suffixes.

    ``words`` holds the ids (1 and up) of the words of some texts, each text followed by a 0; ``text`` tells the text of
    each place. Only places of the same text may be compared.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray):
        self.words = np.append(words.astype(np.int64), np.zeros(COVER, dtype=np.int64))
        places = (np.arange(0, len(words), COVER)[:, None] + SAMPLED).ravel()
        places = places[places < len(words)]
        row = np.zeros(len(words), dtype=np.int64)
        row[places] = np.arange(len(places))
        order, names = self._sorted(places, text[places], row, len(words))
        self.rank = np.zeros(len(words), dtype=np.int64)
        self.rank[places[order]] = np.arange(len(order))
        # Entry [k][i]: the fewest words that neighbours share among the 2**k pairs of neighbours from the i-th on.
        self.fewest = [self._shared_by_neighbours(places[order], text, row, names)]
        while len(last := self.fewest[-1]) > (half := 2 ** (len(self.fewest) - 1)):
            self.fewest.append(np.minimum(last[:-half], last[half:]))

    def _sorted(self, places, text, row, total):
        """Order of the sampled suffixes within their texts, and names of their first COVER, 2 * COVER, ... words."""
        bits = max(1, int(self.words.max()).bit_length())
        at_once = 63 // bits
        keys = [text]
        for first in range(0, COVER, at_once):
            key = np.zeros(len(places), dtype=np.int64)
            for k in range(first, min(first + at_once, COVER)):
                key = key << bits | self.words[places + k]
            keys.append(key)
        names, reach = [], COVER
        while True:
            order = np.lexsort(keys[::-1])
            new = np.any([np.diff(k[order], prepend=-1) != 0 for k in keys], axis=0)
            name = np.empty(len(order), dtype=np.int64)
            name[order] = np.cumsum(new)
            names.append(name)
            if new.all():
                return order, names
            later = places + reach  # sampled as well, for reach is a multiple of COVER
            keys = [name, np.where(later < total, name[row[np.minimum(later, total - 1)]], 0)]
            reach *= 2

    def _shared_by_neighbours(self, places, text, row, names):
        """How many words each sampled suffix shares with the one before it in order; 0 for the first of a text."""
        a, b = places[:-1], places[1:]
        shared = np.zeros(len(a), dtype=np.int64)
        same = text[a] == text[b]
        last = len(row) - 1
        for k in range(len(names) - 1, -1, -1):
            x, y = a + shared, b + shared
            equal = same & (x <= last) & (y <= last)
            equal &= names[k][row[np.minimum(x, last)]] == names[k][row[np.minimum(y, last)]]
            shared[equal] += COVER << k
        open_ = np.flatnonzero(same)
        while len(open_):
            open_ = open_[self.words[a[open_] + shared[open_]] == self.words[b[open_] + shared[open_]]]
            shared[open_] += 1
        return np.concatenate(([0], shared))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from each of the places ``a`` and from the later places ``b`` on."""
        step = _STEP[a % COVER, (b - a) % COVER]
        equal = np.zeros(len(a), dtype=np.int64)
        going = np.arange(len(a))
        for k in range(COVER):
            going = going[step[going] > k]
            going = going[self.words[a[going] + k] == self.words[b[going] + k]]
            equal[going] += 1
        synchronised = np.flatnonzero(equal == step)
        x, y = self.rank[a[synchronised] + step[synchronised]], self.rank[b[synchronised] + step[synchronised]]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            equal[synchronised[at]] += np.minimum(self.fewest[k][low[at]], self.fewest[k][high[at] - (1 << k)])
        return equal


def _grid(lengths: np.ndarray, edges: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods such that the repeating part of every possible run holds a place with its period.

    The texts' ``lengths`` fall; ``edges`` are their beginnings. A run of period q repeats over max(24 - q, 2 q) places
    or more, so the places can lie that far apart; over all periods they sum up like a harmonic series.
    """
    period = np.arange(1, lengths.max(initial=0) // TIMES + 1)
    least = np.maximum(SHORTEST, TIMES * period)
    reach = edges[np.searchsorted(-lengths, -least, side="right")]  # texts beyond are too short
    apart = least - period
    counts = -(-reach // apart)
    ends = np.cumsum(counts)
    for first in range(0, int(ends[-1]) if len(ends) else 0, POINTS):
        point = np.arange(first, min(first + POINTS, ends[-1]))
        q = np.searchsorted(ends, point, side="right")
        yield (point - (ends - counts)[q]) * apart[q], period[q]


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs in texts given as word ids from 1 on: text, start, length and period, in this order.

    A run is a stretch of at least SHORTEST words and TIMES periods in which words one period apart are equal. It has no
    smaller period and cannot be extended on either side.
    """
    order = np.argsort([-len(t) for t in texts], kind="stable")
    lengths = np.array([len(texts[i]) for i in order], dtype=np.int64)
    edges = np.concatenate(([0], np.cumsum(lengths + 1)))
    if lengths.max(initial=0) < SHORTEST:
        return (np.zeros(0, dtype=np.int64),) * 4
    words = np.concatenate([part for i in order for part in (texts[i], [0])]).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), lengths + 1)
    common = CommonWords(words, text)
    found = []
    for at, q in _grid(lengths, edges):
        inside = at + q < len(words)
        at, q = at[inside], q[inside]
        equal = (words[at] == words[at + q]) & (text[at] == text[at + q])
        at, q = at[equal], q[equal]
        end = at + common(at, at + q)
        first = (np.diff(end, prepend=-1) != 0) | (np.diff(q, prepend=-1) != 0)  # one place of each repetition is enough
        at, q, end = at[first], q[first], end[first]
        least = np.maximum(SHORTEST, TIMES * q) - q
        begin = np.minimum(at, end - least)
        fits = begin >= edges[text[at]]
        at, q, end, begin = at[fits], q[fits], end[fits], begin[fits]
        long = common(begin, begin + q) >= end - begin
        at, q, end, begin = at[long], q[long], end[long], begin[long]
        # Where the repetition begins: halve the distance between the text's beginning and the latest possible place.
        low, high = edges[text[at]], begin
        while (low < high).any():
            middle = (low + high) // 2
            repeats = common(middle, middle + q) >= end - middle
            low, high = np.where(repeats, low, middle + 1), np.where(repeats, middle, high)
        found.append(np.stack((order[text[at]], high - edges[text[at]], end - high + q, q)))
    runs = np.concatenate(found, axis=1)
    runs = runs[:, np.lexsort(runs[[3, 2, 1, 0]])]
    # A run also repeats at multiples of its period: of equal stretches, the one with the smallest period counts.
    runs = runs[:, np.any(np.diff(runs[:3], axis=1, prepend=-1) != 0, axis=0)]
    return tuple(runs[:, np.lexsort(runs[[3, 1, 0]])])


def _runs_and_rest(texts: pa.Array) -> list[pa.Array]:
    split = [(t or b"").split() for t in texts.cast(pa.binary()).to_pylist()]
    sizes = np.array([len(words) for words in split])
    edges = np.concatenate(([0], np.cumsum(sizes)))
    ids = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode().indices.to_numpy() + 1
    text, start, length, period = find_runs(np.split(ids, edges[1:-1]))
    # How many runs repeat each word: one more after a run's first period, one less at its end.
    repeated = np.zeros(edges[-1] + 1, dtype=np.int64)
    np.add.at(repeated, edges[text] + start + period, 1)
    np.add.at(repeated, edges[text] + start + length, -1)
    kept = np.cumsum(repeated) == 0
    rest = [b" ".join(words if k.all() else [words[i] for i in np.flatnonzero(k)])
            for words, k in zip(split, np.split(kept[:-1], edges[1:-1]))]
    runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
    offsets = np.searchsorted(text, np.arange(len(split) + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array(rest, pa.binary()).cast(pa.string())]


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append runs and rest to each row: the periodic stretches of its text, and the text without their repetitions.

    Words stand between white space. ``runs`` is a list of (start, length, period) in words, by start, then period (see
    find_runs). ``rest`` has the words that no run repeats (each run's first period stays), joined by single spaces.
    Null and empty texts have no runs and an empty rest. Columns named runs or rest are replaced, all others stay.
    """
    return add_columns(docs, text, "runs array<struct<start: long, length: long, period: long>>, rest string",
                       lambda: lambda texts: _runs_and_rest(texts))


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its number of runs, the run that repeats most often, and digests of all runs and of the rest.

    Columns: ``key``, n_runs, start, length, period and exponent_milli (1000 * length / period, rounded down) of the
    run with the greatest length / period, then the smallest start and period (null without runs), runs_sha256 (a line
    'start,length,period' for each run) and collapsed_sha256 (of the words that are left).
    """
    found = periodic_runs(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text")
    most = "reduce(runs, get(runs, 0), (m, r) -> if(r.length * m.period > m.length * r.period, r, m))"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    found = found.select("_key", F.size("runs").cast("long").alias("n_runs"),
                         F.expr(f"if(size(runs) > 0, {most}, null)").alias("most"),
                         F.sha2(F.expr(lines), 256).alias("runs_sha256"), F.sha2("rest", 256).alias("collapsed_sha256"))
    return found.select(F.col("_key").alias(key), "n_runs", "most.*", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
