"""Count the tokens of every document without encoding most of its words."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recruitlens.llm.shared import add_columns

#: Documents that are read to choose the frequent words, and how many words the shared table takes at most. Both only
#: decide how often a word is looked up rather than encoded; the counts are the same for any values.
SAMPLE_DOCS = 2_000
FREQUENT_WORDS = 50_000

#: Words that a worker remembers beside the shared table, and the longest word it remembers.
CACHED_WORDS = 1_000_000
CACHED_CHARS = 40

# A byte-level vocabulary always starts a new token at a space before a visible character.
_BREAK = re.compile(r" (?=\S)")

# How byte-level vocabularies of this kind split a text before merging bytes.
_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Both libraries class all characters before this one alike; later ones can differ with their Unicode versions.
_LATIN_END = "\u0250"


def _quick_encoding(vocabulary: dict[str, int], merges: list) -> tiktoken.Encoding | None:
    """The same byte-level vocabulary for a library that encodes single words faster, if its ids follow its merges."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that a vocabulary file writes as themselves
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    joined = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if joined != list(range(256, 256 + len(merges))):
        return None
    ranks = {bytes(byte[c] for c in word): i for word, i in vocabulary.items() if i < 256 + len(merges)}
    return tiktoken.Encoding("words", pat_str=_PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


class _Lengths(dict):
    """Token counts of words, each without the space before it; words that are missing are encoded when asked for."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        model = json.loads(spec)["model"]
        self.quick = _quick_encoding(model["vocab"], model["merges"])

    def __missing__(self, word: str) -> int:
        if self.quick and max(word) < _LATIN_END:
            length = len(self.quick.encode_ordinary(" " + word))
        else:
            length = self.whole(" " + word)
        if len(word) <= CACHED_CHARS:
            self[word] = length
        return length

    def whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def of(self, text: str) -> int:
        if any(s in text for s in self.special):
            return self.whole(text)
        first, *words = _BREAK.split(text)
        return self.whole(first) + sum(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def _worker_lengths(spec: str) -> _Lengths:
    return _Lengths(spec)


def _count(spec: str, frequent: dict[str, int], texts: list[str]) -> list[int]:
    """Token counts of some texts, by the worker's table of word lengths."""
    lengths = _worker_lengths(spec)
    if len(lengths) > CACHED_WORDS:
        lengths.clear()
    if not lengths:
        lengths.update(frequent)
    return [lengths.of(text) for text in texts]


def frequent_word_lengths(docs: DataFrame, spec: str, text: str = "text") -> dict[str, int]:
    """Token counts of the most frequent words of about SAMPLE_DOCS documents; at most FREQUENT_WORDS entries."""
    share = min(1.0, SAMPLE_DOCS / max(1, docs.count()))
    words = (docs.select(text).sample(share, 7)
             .select(F.explode(F.split(text, r" (?=\S)")).alias("word")).where(F.length("word") <= CACHED_CHARS))
    top = words.groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS)
    lengths = _Lengths(spec)
    return {r.word: lengths[r.word] for r in top.collect()}


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Append n_tokens, the number of tokens of each text in a byte-level vocabulary.

    A text is cut before the spaces that start a word. A compact table of frequent words, sent to every task, gives
    most lengths; the tokenizer encodes the others once per worker, which remembers them. Nothing is shuffled. No
    begin, end or padding tokens are added and nothing is truncated; texts that spell a special token are encoded
    whole, so it counts as the tokenizer has it. Null and empty texts have 0 tokens. Other columns stay.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_word_lengths(docs, spec, text))

    def start():
        return lambda texts: [pa.array(_count(spec, frequent.value, [t or "" for t in texts.to_pylist()]), pa.int64())]

    return add_columns(docs, text, "n_tokens long", start)


def document_token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text")
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    sizes = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return (count_tokens(sizes, vocabulary)
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
