"""Byte-pair encoding against the tokenizer library."""

from __future__ import annotations

import random
import sys

import pytest
from small_texts import vocabulary
from tokenizers import Tokenizer

from stowlens.llm import bpe


@pytest.fixture(scope="module")
def definition() -> str:
    return vocabulary("byte_bpe_50k.json").decode()


def test_round_trip(docs, texts, nothing, definition):
    library = Tokenizer.from_str(definition)
    got = {r.id: r for r in bpe.round_trip(docs, definition).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[i].ids, got[i].decoded) == (ids, library.decode(ids, skip_special_tokens=False)), i
    assert bpe.round_trip(nothing, definition).count() == 0


def test_every_character_and_long_words(definition, monkeypatch):
    library, own, rng = Tokenizer.from_str(definition), bpe.Codec(definition), random.Random(3)
    characters = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}{c} {c}1" for c in characters[i:i + 4000]) for i in range(0, 140_000, 4000)]
    texts += ["x" * 100_001, " " * 50_000 + "a", "ab" * 30_000, "\n" * 999, "".join(rng.choices("etaoinshrdlu", k=60_000)),
              "".join(rng.choices(characters[:600], k=20_000)), "a <|endoftext|> b<|endoftext|><|endoftext", "it's I'LL 've''s 1½²x"]
    for short_parts in (False, True):
        if short_parts:
            monkeypatch.setattr(bpe, "PART_CHARS", 50)
            monkeypatch.setattr(bpe, "KNOWN_WORDS", 10)
            texts = ["some words, and 12 more  of them\n " * 9, *texts[-4:]]
        for text, ids in zip(texts, own.encode(texts)):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text[:50]
            assert own.decode(ids) == text
