"""Helpers shared by the text operators: batches of texts, word hashes and joins that survive hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recruitlens.session import materialize

#: At most so many groups count as hot, so the table of hot groups always fits a broadcast.
HOT_GROUPS = 10_000

#: Texts are worked through in slices of about so many bytes, which bounds the memory of a task.
SLICE_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)

#: What a lookup table of bytes gives for a separator. UTF-8 never uses this byte, while texts may hold a zero byte.
SEPARATOR = 255


def byte_classes(separators: bytes) -> np.ndarray:
    """Lookup table from a byte to its lower-case form, or to SEPARATOR."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = SEPARATOR
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_classes(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Cut a column of texts or lists into runs of rows of about SLICE_BYTES each; one longer text is a run of its own."""
    lengths = pc.list_value_length(texts) if pa.types.is_list(texts.type) else pc.binary_length(texts)
    sizes = np.nan_to_num(np.asarray(lengths.to_numpy(zero_copy_only=False), dtype=float))
    total = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + SLICE_BYTES, side="right")))
        yield first, last
        first = last


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes with a line feed after each, and where each text begins. Null counts as empty."""
    parts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    starts = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=starts[1:])
    return np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8), starts


_powers = np.ones(1, dtype=np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.concatenate(([np.uint64(1)], np.cumprod(np.full(max(n, 4096) - 1, _BASE, dtype=np.uint64))))
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and 64-bit hash of every word; equal lower-cased words have equal hashes in every process."""
    low = classes[data]
    inside = low != SEPARATOR
    edge = np.diff(inside.view(np.int8), prepend=0, append=0)
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(begin):
        return begin, end, np.zeros(0, dtype=np.uint64)
    length = end - begin
    letters = low[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(length) - length
    letters *= _powers_to(int(length.max()))[np.arange(len(letters)) - np.repeat(first, length)]
    return begin, end, mix(np.add.reduceat(letters, first) + length.astype(np.uint64))


def attach(rows: DataFrame, groups: DataFrame, key: str, total: int, spread: Column) -> DataFrame:
    """Left-join one row per group to the group's members, whatever share of them one group holds.

    ``groups`` has the key, the number of its rows in ``rows`` as ``group_size``, and the values to attach; ``total``
    is the number of all rows. Groups with more than one in HOT_GROUPS of the rows are so few that they are broadcast.
    Their rows then take part in the shuffle dealt out by ``spread`` instead of the key. A null key matches nothing.
    """
    values = [c for c in groups.columns if c != key]
    packed = groups.select(key, F.struct(*values).alias("_group"))
    hot = packed.where(F.col("_group.group_size") * HOT_GROUPS > total)
    rows = rows.join(F.broadcast(hot.withColumnRenamed("_group", "_hot")), key, "left")
    rows = rows.withColumn("_salt", F.when(F.col("_hot").isNull() & F.col(key).isNotNull(), 0).otherwise(spread))
    # Always 0, but not a literal: Spark would drop a constant from the join's keys and gather all null keys in one task.
    zero = F.least(F.col("_group.group_size"), F.lit(0)).cast("long")
    rows = rows.join(packed.withColumn("_salt", zero), [key, "_salt"], "left")
    found = F.coalesce("_hot", "_group")
    return rows.select(*[c for c in rows.columns if c not in ("_salt", "_hot", "_group")],
                       *[found[v].alias(v) for v in values])


def without_repeats(docs: DataFrame, key: str) -> DataFrame:
    """The rows with one left of those that repeat a key; rows without a key stay."""
    repeated = materialize(docs.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key))
    if repeated.isEmpty():
        return docs
    return docs.join(repeated, key, "left_anti").select(docs.columns).union(
        docs.join(repeated, key, "left_semi").select(docs.columns).dropDuplicates([key]))


def add_columns(rows: DataFrame, text: str, schema: str, start: Callable[[], Callable[..., list[pa.Array]]],
                also: tuple[str, ...] = ()) -> DataFrame:
    """Append columns that a Python function computes from a column of texts.

    ``start`` runs once in each task and returns a function from some texts, and the columns ``also`` beside them, to
    one array per column of ``schema``.
    It gets the texts in slices (see SLICE_BYTES), so neither a batch of long texts nor its results pile up in memory.
    Columns of ``rows`` that bear a name of ``schema`` are replaced.
    """
    added = StructType.fromDDL(schema)
    kept = [f.name for f in rows.schema if f.name not in added.names or f.name == text]
    if text in added.names:
        raise ValueError(f"the text column must not be named {text}, like a result")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            texts = batch.column(text)
            for first, last in text_slices(texts):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(*(part.column(c) for c in (text, *also)))], [*kept, *added.names])

    return rows.select(*kept).mapInArrow(work, StructType([*rows.select(*kept).schema, *added]))
