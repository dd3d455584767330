"""Find documents whose texts are equal but for white space, reading whole texts only where a copy is possible."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitlens.llm.shared import attach, without_repeats
from recruitlens.session import materialize

#: Characters of the text that the second refinement hashes.
PREFIX_CHARS = 200

#: Slots for each document in the filter that carries (length, prefix) groups with several members to the scan of whole
#: texts, and for all of them. A slot is one bit, so the filter takes 128 MB at most. If it is crowded, more texts are
#: hashed whole; the result is the same.
SLOTS_EACH = 16
MOST_SLOTS = 2 ** 30
_BITS_PER_MAP = 32_768  # of bitmap_construct_agg


def without_white_space(text: Column) -> Column:
    """The text without spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for c in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _possible_copies(rows: DataFrame) -> DataFrame:
    """Bitmaps (_map, _bits) of the slots that hold several rows."""
    several = rows.groupBy("_map", "_position").count().where("count > 1")
    return several.groupBy("_map").agg(F.bitmap_construct_agg("_position").alias("_bits"))


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", digest_all: bool = False) -> DataFrame:
    """Group documents with equal texts and choose one of each group to keep.

    Groups are refined step by step: by the length of the text without white space, then by a hash of its first
    characters, then by the SHA-256 of the whole. Only texts that share length and prefix with another one are
    grouped by their whole content. ``digest_all`` returns every text's digest; the others still join no group.

    Returns one row per document: ``key``, keep_id (the group's member with the longest original text, then the
    smallest key), group_size, kept, and text_sha256 (null for texts that need no digest). Null and empty texts are
    equal to each other. Rows that repeat a key count as copies and share their fate. Other columns are ignored.
    """
    plain = without_white_space(F.col(text))
    total = docs.count()
    slots = min(MOST_SLOTS, max(_BITS_PER_MAP, total * SLOTS_EACH))
    group = F.pmod(F.xxhash64(F.octet_length(plain), F.substring(plain, 1, PREFIX_CHARS)), F.lit(slots))
    rows = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"), group.alias("_slot"))
    rows = rows.select("*", F.floor(F.col("_slot") / _BITS_PER_MAP).alias("_map"),
                       (F.col("_slot") % _BITS_PER_MAP).alias("_position"))
    possible = rows.join(F.broadcast(_possible_copies(rows)), "_map", "left")
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_position") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.call_function("mod", F.floor(byte / F.pow(F.lit(2), F.col("_position") % 8)), F.lit(2)) == 1
    digest = F.sha2(without_white_space(F.col("_text")), 256)
    marked = materialize(possible.select(
        "_id", F.coalesce(F.char_length("_text"), F.lit(0)).alias("_chars"),
        F.when(bit, digest).alias("_full"), *([digest.alias("_digest")] if digest_all else [])))

    best = F.min(F.struct((-F.col("_chars")).alias("c"), F.col("_id").alias("i")))["i"]
    groups = (marked.where("_full IS NOT NULL").groupBy("_full")
              .agg(F.count("*").alias("group_size"), best.alias("keep_id")).where("group_size > 1"))
    found = attach(marked, groups, "_full", total, F.xxhash64("_id"))
    keep = F.coalesce("keep_id", "_id")
    return found.select(F.col("_id").alias(key), keep.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                        keep.eqNullSafe(F.col("_id")).alias("kept"), F.col("_digest" if digest_all else "_full").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the copies that ``exact_copies`` does not keep, and without repeated rows.

    Columns stay as they are.
    """
    dropped = exact_copies(docs, key, text).where("NOT kept").select(key).distinct()
    return without_repeats(docs.join(dropped, key, "left_anti").select(docs.columns), key)


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group, choice and digest of every document."""
    return exact_copies(spark.read.parquet(os.path.join(tables, "documents.parquet")), digest_all=True)
