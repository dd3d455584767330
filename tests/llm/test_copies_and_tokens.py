"""Exact copies, token counts and piece encoding against plain Python on small invented texts."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from recruitlens.llm import exact_copies as copies
from recruitlens.llm import pieces, token_counts

# Invented texts with odd white space, special strings, rare characters, repeats and one long text.
TEXTS = [None, "", " ", "a b", "ab", "a\tb\n", "A b", "  a  b ", "word " * 30_000, "word " * 30_000 + " ", "é ｶﾞ ① ﬁ",
         "x<|endoftext|> y </s>", "it's  'll\r\n q\x1c \x85", "▁a ▁ b▁ ", "🎉 日本語 한국", "a b", "\n\n x\n\n  y \t z"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, "a b", None), (None, "lone", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


def test_exact_copies(docs):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    strip = {ord(c): None for c in " \t\n\x0b\x0c\r"}
    groups = {}
    for key, text in rows:
        groups.setdefault(text.translate(strip), []).append((-len(text), key))
    for digest_all in (False, True):
        found = copies.exact_copies(docs, digest_all=digest_all).collect()
        assert len(found) == len(rows)
        by_key = {r.doc_id: r for r in found}
        for key, text in rows:
            group, r = groups[text.translate(strip)], by_key[key]
            assert r.group_size == len(group)
            assert r.keep_id == (key if len(group) == 1 else min(group)[1]) and r.kept == (r.keep_id == key)
            if digest_all or len(group) > 1:
                assert r.text_sha256 == hashlib.sha256(text.translate(strip).encode()).hexdigest()
    kept = copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids, key=str) == sorted({r.doc_id for r in found if r.kept}, key=str)  # repeated rows are gone as well


def test_only_texts_that_pass_the_refinement_are_grouped(docs, monkeypatch):
    plain = copies._possible_copies
    monkeypatch.setattr(copies, "_possible_copies", lambda rows: plain(rows).where("false"))
    for digest_all in (False, True):
        found = copies.exact_copies(docs, digest_all=digest_all).collect()
        assert all(r.group_size == 1 for r in found) and any(r.text_sha256 for r in found) == digest_all


def test_token_counts(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    for r in token_counts.count_tokens(docs, file).collect():
        assert r.n_tokens == len(plain.encode(r.text or "", add_special_tokens=False).ids), r.text


def test_pieces_round_trip(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = SentencePieceProcessor(model_file=file)
    for r in pieces.decode_pieces(pieces.encode_pieces(docs, file), file).collect():
        text = r.text or ""
        assert r.ids == plain.encode(text, add_eos=True)
        assert r.decoded == plain.decode(r.ids)
        assert r.ends[-1] == len(text.encode()) and r.begins[1:] == r.ends[:-1]


def test_ids_of_random_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        codec = pieces.Codec(f.read())
    rng = random.Random(3)
    parts = ["a", " ", "  ", "word", "▁", "é", "\n", "日本", "🎉", "x" * 50, "\x00", "</s>", "<0x0A>", "ab cd"]
    for _ in range(5_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert codec.encode(text)[0].tolist() == codec.model.encode(text, add_eos=True), text


def test_normalisation_by_character_map():
    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    own = pieces.Normalizer(library.serialized_model_proto())
    assert own.trie
    for text in [t or "" for t in TEXTS if len(t or "") < 100] + ["　 a　b\t\nc  ", "Ａｂｃ  ½ ㌀ é"]:
        normal, starts = library.normalize(text, with_offsets=True)
        found, origin = own(text)
        assert found.decode() == normal
        places = [len(text[:i].encode()) for i in range(len(text) + 1)]
        ends = [len(normal[:i].encode()) for i in range(len(normal) + 1)]
        assert not normal or [int(origin[e]) for e in ends] == [places[s] for s in starts]


def test_empty_table(docs):
    none = docs.limit(0)
    folder = os.environ["TOKENIZER_DIR"]
    assert copies.exact_copies(none).count() == 0
    assert token_counts.count_tokens(none, os.path.join(folder, "byte_bpe_50k.json")).count() == 0
    assert pieces.encode_pieces(none, os.path.join(folder, "piece_bpe_32k.model")).count() == 0
