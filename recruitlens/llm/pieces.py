"""Encode documents into SentencePiece ids with the source bytes of every piece, and decode them again."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from recruitlens.llm.shared import add_columns

SPACE = "▁"  # stands for a space inside pieces

#: Words whose ids a worker remembers, and the longest such word.
CACHED_WORDS = 500_000
CACHED_CHARS = 40

#: New words are encoded so many at a time, as one text.
WORDS_AT_ONCE = 1_000


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialized protocol buffer."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = varint() if kind == 2 else 8 if kind == 1 else 4
            yield number, message[at:at + size]
            at += size


class Normalizer:
    """A model's text normalisation that also tells which source byte every normalised byte comes from.

    The compiled character map is a double-array trie of source strings and the texts that replace them. At every
    place the longest source string that the trie holds is replaced; other characters stay. Then spaces are trimmed,
    escaped, and one is put in front, as the model asks for.
    """

    def __init__(self, model: bytes):
        options = dict(_fields(dict(_fields(model)).get(3, b"")))
        self.prefix, self.trim, self.escape = (bool(options.get(i, 1)) for i in (3, 4, 5))
        blob = options.get(2, b"")
        size = int.from_bytes(blob[:4], "little")
        self.trie = np.frombuffer(blob[4:4 + size], dtype="<u4").tolist()
        self.replacements = blob[4 + size:]

    def _longest(self, text: bytes, at: int) -> tuple[bytes, int]:
        """What replaces the start of the rest of the text, and how many source bytes that covers."""
        trie, found, length = self.trie, None, 0

        def children(unit: int) -> int:
            return (unit >> 10) << ((unit & 512) >> 6)

        node = children(trie[0]) if trie else 0
        for end in range(at, len(text) if trie else at):
            node ^= text[end]
            if node >= len(trie) or trie[node] & 0x800000FF != text[end]:
                break
            unit = trie[node]
            node ^= children(unit)
            if unit >> 8 & 1:
                found, length = trie[node] & 0x7FFFFFFF, end + 1 - at
        if found is not None:
            return self.replacements[found:self.replacements.index(b"\x00", found)], length
        length = 1 if text[at] < 0x80 else 2 if text[at] < 0xE0 else 3 if text[at] < 0xF0 else 4
        return text[at:at + length], length

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in the source's bytes."""
        source = text.encode()
        if not self.trie and not self.trim:
            plain = np.frombuffer(source, dtype=np.uint8)
            origin = np.arange(len(plain), dtype=np.int32)
            normal = source
        else:
            parts, starts, at = [], [], 0
            while at < len(source):
                part, length = self._longest(source, at)
                parts.append(part)
                starts += [at] * len(part)
                at += length
            normal, origin = b"".join(parts), np.array(starts, dtype=np.int32)
            plain = np.frombuffer(normal, dtype=np.uint8)
        end = len(source)
        if self.trim and len(plain):
            space = plain == 32
            keep = ~(space & np.concatenate(([True], space[:-1])))
            last = np.flatnonzero(~space)
            if len(last) and last[-1] + 1 < len(plain):
                end = int(origin[last[-1] + 1])
            keep[last[-1] + 1 if len(last) else 0:] = False
            plain, origin = plain[keep], origin[keep]
            normal = plain.tobytes()
        if self.prefix and normal:
            normal, origin = b" " + normal, np.concatenate((origin[:1], origin))
        if self.escape:
            width = np.where(np.frombuffer(normal, dtype=np.uint8) == 32, 3, 1)
            normal, origin = normal.replace(b" ", SPACE.encode()), np.repeat(origin, width)
        return normal, np.append(origin, np.int32(end)).astype(np.int32)


class Codec:
    """One model in one worker process."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.normalize = Normalizer(model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        # A byte piece such as <0x0A> covers one byte.
        self.widths = np.array([1 if self.model.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        # If no piece runs over the start of a word and the text is taken as it is, words have the same ids everywhere.
        self.by_word = not self.normalize.trie and not self.normalize.trim and self.normalize.prefix and not any(
            SPACE in p.lstrip(SPACE) for p in pieces)
        self.first = np.array([p.startswith(SPACE) for p in pieces])
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        if not self.by_word or SPACE in text:
            return self.model.encode_as_numpy(text)
        runs = "  " in text or text[:1] == " " or text[-1:] == " "
        words = [w[1:] for w in re.findall(" +[^ ]*", " " + text)] if runs else text.split(" ")
        known = self.words
        if len(known) > CACHED_WORDS:
            known.clear()
        missed = [w for w in set(words) if w not in known]
        if runs:
            known.update((w, self.model.encode_as_numpy(w).tobytes()) for w in missed if " " in w)
        single = [w for w in missed if w and " " not in w] if runs else missed
        for i in range(0, len(single), WORDS_AT_ONCE):
            known.update(self._encode_words(single[i:i + WORDS_AT_ONCE]))
        known[""] = np.int32(self.model.piece_to_id(SPACE)).tobytes()  # the space that ends a text
        ids = np.frombuffer(b"".join(map(known.__getitem__, words)), dtype=np.int32)
        for word in missed:
            if len(word) > CACHED_CHARS:
                del known[word]
        return ids

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids, from one call for all: only the first piece of a word starts with the space sign."""
        ids = self.model.encode_as_numpy(" ".join(words))
        edges = (4 * np.append(np.flatnonzero(self.first[ids]), len(ids))).tolist()
        data = ids.tobytes()
        return ((w, data[begin:end]) for w, begin, end in zip(words, edges, edges[1:]))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the text's pieces and the end id, and the first and last source byte of each (end exclusive)."""
        end = np.int32(self.model.eos_id())
        size = len(text.encode())
        if not text:
            return np.array([end]), np.zeros(1, np.int32), np.zeros(1, np.int32)
        ids = self._ids(text)
        normal, origin = self.normalize(text)
        widths = self.widths[ids]
        unknown = np.flatnonzero(ids == self.model.unk_id())
        if len(unknown):
            widths = self._with_unknown(text, widths, unknown)
        edges = np.concatenate(([0], np.cumsum(widths)))
        return (np.append(ids, end), np.append(origin[edges[:-1]], np.int32(size)),
                np.append(origin[edges[1:]], np.int32(size)))

    def _with_unknown(self, text: str, widths: np.ndarray, unknown: np.ndarray) -> np.ndarray:
        """Widths with those of unknown pieces, whose texts only the encoder knows."""
        pieces = self.model.encode(text, out_type=str)
        widths[unknown] = [len(pieces[i].encode()) for i in unknown]
        return widths


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Append ids, begins and ends: every piece of each text and the source bytes it stands for.

    The ids are those of the sentencepiece library without sampling, followed by the end id. Each piece is projected
    through the recorded normalisation to a span of the original UTF-8 bytes (end exclusive); the end id gets the empty
    span at the end. A character that byte pieces spell shares its bytes out among them. Null and empty texts have the
    end id alone. Other columns stay, but for those named like the new ones.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def start():
        codec = _codec(model)

        def compute(texts: pa.Array) -> list[pa.Array]:
            found = [codec.encode(t or "") for t in texts.to_pylist()]
            edges = pa.array(np.concatenate(([0], np.cumsum([len(f[0]) for f in found]))), pa.int32())
            return [pa.ListArray.from_arrays(edges, pa.array(np.concatenate([f[i] for f in found]), pa.int32()))
                    for i in range(3)]

        return compute

    return add_columns(docs, text, "ids array<int>, begins array<int>, ends array<int>", start)


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """Append decoded, the text that the library decodes from a column of ids; null ids decode to an empty text."""
    with open(model_file, "rb") as f:
        model = f.read()

    def start():
        codec = _codec(model)
        return lambda lists: [pa.array([codec.model.decode(i.values.to_numpy().tolist()) if i.is_valid else "" for i in lists],
                                       pa.string())]

    return add_columns(encoded, ids, "decoded string", start)


def document_pieces(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids, of the text that they decode to, and of the source bytes where pieces end."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text")
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(docs, model).select(
        "doc_id", "ids", F.sha2(F.array_join("ends", " "), 256).alias("ends_sha256"))
    return decode_pieces(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "ends_sha256")
