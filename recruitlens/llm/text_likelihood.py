"""Score how likely documents are under a unigram model of subword pieces, summed over all ways to cut the text."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from recruitlens.llm.shared import SPACED, add_columns, joined_bytes, text_slices, word_hashes
from recruitlens.session import materialize

#: Words whose scores are sent to every task; the scores of all others are joined. At 24 bytes each they take 3 MB.
FREQUENT_WORDS = 100_000


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: one in seven, by the CRC-32 of its key as text."""
    return F.crc32(key.cast("string")) % 7 == 2


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of some texts with their hashes and their number in training texts."""
    for batch in batches:
        for first, last in text_slices(batch.column("_text")):
            part = batch.slice(first, last - first)
            data, starts = joined_bytes(part.column("_text"))
            begin, end, hashes = word_hashes(data, SPACED)
            if not len(hashes):
                continue
            training = part.column("_training").to_numpy(zero_copy_only=False)
            counted = training[np.searchsorted(starts, begin, side="right") - 1]
            distinct, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            text = data.tobytes()
            words = [text[a:b].lower() for a, b in zip(begin[at].tolist(), end[at].tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array(distinct.view(np.int64)), pa.array(words, pa.binary()),
                pa.array(np.bincount(inverse, counted, len(distinct)).astype(np.int64))], ["word", "spelling", "n"])


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _piece_counts(words: DataFrame, model: bytes) -> dict[int, int]:
    """How often the vocabulary's own way of cutting uses each piece in the training texts."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        total = np.zeros(vocabulary.get_piece_size())
        for batch in batches:
            spelled = [w.decode(errors="replace") for w in batch.column("spelling").to_pylist()]
            ids = vocabulary.encode(spelled, num_threads=1)
            counts = np.repeat(batch.column("n").to_numpy(), [len(i) for i in ids])
            total += np.bincount(np.array([i for each in ids for i in each], dtype=np.int64), counts, len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))], ["piece", "n"])

    found = words.where("n > 0").select("spelling", "n").mapInArrow(work, "piece long, n long")
    return {r.piece: r.n for r in found.groupBy("piece").agg(F.sum("n").alias("n")).collect()}


def piece_scores(vocabulary: SentencePieceProcessor, counts: dict[int, int], ends: int) -> tuple[dict[bytes, float], float]:
    """Natural log probability of each piece (a space stands for the start of a word) and of the end of a text.

    Every piece counts once more than it was seen. Byte pieces spell single bytes, so every text has a probability.
    """
    weights: dict[bytes, float] = {}
    for i in range(vocabulary.get_piece_size()):
        piece = vocabulary.id_to_piece(i)
        if vocabulary.is_byte(i):
            spelled = bytes([int(piece[1:-1], 16)])
        elif vocabulary.is_control(i) or vocabulary.is_unknown(i) or "▁" in piece[1:]:
            continue
        else:
            spelled = piece.replace("▁", " ").encode()
        weights[spelled] = weights.get(spelled, 0) + counts.get(i, 0) + 1
    total = sum(weights.values()) + ends + 1
    return {p: math.log(w / total) for p, w in weights.items()}, math.log((ends + 1) / total)


def lattice_score(word: bytes, scores: dict[bytes, float], longest: int) -> float:
    """Natural log probability of a text, summed over all ways to cut it into pieces, by the forward recursion."""
    forward = [0.0]
    for end in range(1, len(word) + 1):
        ways = [forward[start] + score for start in range(max(0, end - longest), end)
                if (score := scores.get(word[start:end])) is not None]
        top = max(ways)
        forward.append(top + math.log(sum([math.exp(w - top) for w in ways])) if len(ways) > 1 else top)
    return forward[-1]


def word_table(docs: DataFrame, model: bytes) -> tuple[DataFrame, int, int, float]:
    """Every word with its count in training texts and its score (log10); also N, V and the score of a text's end.

    ``docs`` has _text and _training. N and V count all and the distinct tokens of the training texts, ends included.
    """
    words = docs.select("_text", "_training").mapInArrow(_distinct_words, "word long, spelling binary, n long")
    words = materialize(words.groupBy("word").agg(F.min("spelling").alias("spelling"), F.sum("n").alias("n")))
    ends = docs.where("_training").count()
    seen, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    scores, end = piece_scores(_vocabulary(model), _piece_counts(words, model), ends)
    longest = max(map(len, scores))
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def start():
        known = shared.value
        return lambda spelled: [pa.array([lattice_score(b" " + w, known, longest) / math.log(10)
                                          for w in spelled.to_pylist()], pa.float64())]

    scored = materialize(add_columns(words, "spelling", "score double", start).select("word", "n", "score"))
    return scored, seen + ends, distinct + (ends > 0), end / math.log(10)


def text_likelihood(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts, learned from all documents that are not held out.

    Tokens are words (between white space, A-Z in lower case) and one end for each text. Columns, one row for each of
    ``docs``: ``key``, held_out, n_tokens, n_known (tokens that training texts have), train_tokens, base_score (words
    by their own add-one probabilities) and score. The score weighs every way to cut each word into the pieces of an
    existing vocabulary; that file holds merge ranks instead of probabilities, so these come from the pieces' counts
    in the training texts. Words that no training text has are scored like others. Null texts count as empty.

    Scores are worked out once for every distinct word. The most frequent ones are sent to all tasks; only the rare
    words of each document are joined with theirs. Words are known by 64-bit hashes.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    rows = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"),
                       F.coalesce(~held_out(F.col(key)), F.lit(True)).alias("_training"))
    words, total, distinct, end_score = word_table(rows, model)
    ends = rows.where("_training").count()
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().sort_by("word")
    shared = docs.sparkSession.sparkContext.broadcast([top[c].to_numpy() for c in ("word", "n", "score")])

    def base(count):
        return np.log10((count + 1) / (total + distinct + 1))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each document's frequent words and end, and one for each of its rare words."""
        known, counts, scores = shared.value
        for batch in batches:
            for first, last in text_slices(batch.column("_text")):
                part = batch.slice(first, last - first)
                n = len(part)
                data, starts = joined_bytes(part.column("_text"))
                begin, _, hashes = word_hashes(data, SPACED)
                row, hashes = np.searchsorted(starts, begin, side="right") - 1, hashes.view(np.int64)
                at = np.searchsorted(known, hashes)
                found = known[np.minimum(at, len(known) - 1)] == hashes if len(known) else np.zeros(len(hashes), bool)
                at, inside = at[found], row[found]
                rare, times = np.unique(np.stack((row[~found], hashes[~found])), axis=1, return_counts=True)
                place = np.concatenate((np.arange(n), rare[0]))
                nothing = np.zeros(len(times))
                yield pa.RecordBatch.from_arrays([
                    part.column("_row").take(pa.array(place)), part.column("_id").take(pa.array(place)),
                    pa.array(np.concatenate((np.zeros(n, np.int64), rare[1])), mask=np.arange(len(place)) < n),
                    pa.array(np.concatenate((np.bincount(row, minlength=n) + 1 - np.bincount(row[~found], minlength=n),
                                             times)), pa.int64()),
                    pa.array(np.concatenate((np.bincount(inside, counts[at] > 0, n) + (ends > 0), nothing)), pa.float64()),
                    pa.array(np.concatenate((np.bincount(inside, base(counts[at]), n) + base(ends), nothing))),
                    pa.array(np.concatenate((np.bincount(inside, scores[at], n) + end_score, nothing)))],
                    ["_row", "_id", "word", "n_tokens", "n_known", "base_score", "score"])

    schema = rows.select(F.lit(0).cast("long").alias("_row"), "_id").schema
    for name, kind in (("word", "long"), ("n_tokens", "long"), ("n_known", "double"), ("base_score", "double"),
                       ("score", "double")):
        schema = schema.add(name, kind)
    parts = materialize(rows.withColumn("_row", F.monotonically_increasing_id()).select("_row", "_id", "_text")
                        .mapInArrow(look_up, schema))
    times = F.col("n_tokens")
    rare = parts.where("word IS NOT NULL").select("_row", "_id", "word", "n_tokens").join(words, "word").select(
        "_row", "_id", "n_tokens", F.when(F.col("n") > 0, times).otherwise(0).cast("double").alias("n_known"),
        (times * F.log10((F.col("n") + 1) / F.lit(float(total + distinct + 1)))).alias("base_score"),
        (times * F.col("score")).alias("score"))
    sums = parts.where("word IS NULL").drop("word").union(rare).groupBy("_row", "_id").agg(
        *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    return sums.select(F.col("_id").alias(key), F.coalesce(held_out(F.col("_id")), F.lit(False)).alias("held_out"),
                       "n_tokens", F.col("n_known").cast("long").alias("n_known"),
                       F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_likelihood(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Likelihood of every document."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return text_likelihood(spark.read.parquet(os.path.join(tables, "documents.parquet")), model)
