"""Byte-pair encoding and decoding of whole texts with numpy.

The distinct words of many texts lie in one flat array of symbols. Each round looks up all
neighbouring pairs by binary search among the sorted pairs of the vocabulary, and joins
those that merging one pair at a time, lowest rank first, would certainly join too. Words
that have been merged before come from a bounded memory.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stowlens.llm.batches import map_texts

#: How texts are split into words before merging.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A text may be cut here: no word holds another character before a space.
CUT = regex.compile(r"\S(?= \p{L})")
#: Longer texts are cut, and at most so many merged words are remembered in a task.
PART_CHARS, KNOWN_WORDS = 4_000_000, 200_000
#: Bytes merged at once; a longer word is merged by itself.
MERGE_BYTES = 500_000
NEVER = np.iinfo(np.int32).max


class Codec:
    """A byte-level vocabulary: ``definition`` is the JSON text of its tokenizer, which must
    split words as ``WORD`` does and add nothing to a text."""

    def __init__(self, definition: str):
        whole = json.loads(definition)
        vocab = whole["model"]["vocab"]
        # Printable bytes stand for themselves in the vocabulary, the others for letters from 256 on.
        printable, other = {*range(33, 127), *range(161, 173), *range(174, 256)}, count(256)
        letters = [chr(b if b in printable else next(other)) for b in range(256)]
        value = {letter: b for b, letter in enumerate(letters)}
        self.bytes = np.array([vocab[letter] for letter in letters], np.int32)
        self.text = {i: bytes(value[c] for c in token) for token, i in vocab.items()}
        special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self.text |= {i: token.encode() for token, i in special.items()}
        self.special = {token: np.int32(i).tobytes() for token, i in special.items()}
        longest_first = sorted(map(regex.escape, special), key=len, reverse=True)
        self.split = regex.compile(f"({'|'.join(longest_first)})").split if special else lambda text: [text]
        self.known: dict[str, bytes] = {}

        pairs = [m if isinstance(m, list) else m.split(" ") for m in whole["model"]["merges"]]
        left, right, made = (np.array([vocab[t] for t in tokens], np.int64)
                             for tokens in (*zip(*pairs), ["".join(p) for p in pairs]))
        rank = np.arange(len(pairs), dtype=np.int32)
        self.size = max(vocab.values()) + 1
        used = np.full(self.size, NEVER, np.int32)  # the first merge that takes a token
        np.minimum.at(used, np.concatenate([left, right]), np.concatenate([rank, rank]))
        if (used[made] <= rank).any():
            raise ValueError("a merge of this vocabulary takes a token that a later one makes")
        order = np.argsort(left * self.size + right)
        self.keys = (left * self.size + right)[order]
        self.rank, self.made, self.next = rank[order], made[order].astype(np.int32), used[made][order]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word (not empty), as 32-bit integers."""
        word = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
        symbols = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        done = []
        while len(symbols):
            last = np.append(word[1:] != word[:-1], True)
            key = symbols.astype(np.int64) * self.size + np.append(symbols[1:], 0)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = (self.keys[at] == key) & ~last
            starts = np.flatnonzero(np.append(True, last[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            # Merging any present pair makes pairs of this rank or more, so those below it keep their order.
            limit = np.repeat(np.minimum.reduceat(np.where(found, self.next[at], NEVER), starts), lengths)
            rank = np.where(found & (self.rank[at] < limit), self.rank[at], NEVER)
            before, after = np.append(NEVER, rank[:-1]), np.append(rank[1:], NEVER)
            # In a run of equal pairs, every second one from the first is merged.
            place = np.arange(len(rank))
            first = np.maximum.accumulate(np.where(rank != before, place, 0))
            joined = (rank < NEVER) & ((place - first) % 2 == 0) & (rank <= after) & (rank < before)[first]
            symbols = np.where(joined, self.made[at], symbols)
            left = ~np.append(False, joined[:-1])
            active = np.repeat(np.logical_or.reduceat(found, starts), lengths)
            done.append((word[left & ~active], symbols[left & ~active]))
            word, symbols = word[left & active], symbols[left & active]
        word, symbols = (np.concatenate(parts) for parts in zip(*done))
        ids = symbols[np.argsort(word, kind="stable")]
        ends = np.cumsum(np.bincount(word, minlength=len(words)))[:-1]
        return [part.tobytes() for part in np.split(ids, ends)]

    def learn(self, words: set[str]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.known |= self.special
        batch, size = [], 0
        for word in chain(words - self.known.keys(), [None]):
            if batch and (word is None or size + len(word) > MERGE_BYTES):
                self.known |= zip(batch, self.merge([w.encode() for w in batch]))
                batch, size = [], 0
            if word is not None:
                batch.append(word)
                size += len(word)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        ids = [[] for _ in texts]
        for parts in batches([(i, part) for i, text in enumerate(texts) for part in cut(text)]):
            split = [(i, [w for piece in self.split(part) for w in ([piece] if piece in self.special else WORD.findall(piece))])
                     for i, part in parts]
            self.learn({w for _, words in split for w in words})
            for i, words in split:
                ids[i].append(b"".join(map(self.known.__getitem__, words)))
        return [np.frombuffer(b"".join(found), np.int32) for found in ids]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")


def cut(text: str) -> Iterator[str]:
    """Parts of a text whose words are those of the whole text."""
    start = 0
    while len(text) - start > PART_CHARS and (place := CUT.search(text, start + PART_CHARS)):
        yield text[start:place.end()]
        start = place.end()
    yield text[start:]


def batches(parts: list[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    """Runs of parts that hold about ``PART_CHARS`` together."""
    batch, size = [], 0
    for part in parts:
        if batch and size + len(part[1]) > PART_CHARS:
            yield batch
            batch, size = [], 0
        batch.append(part)
        size += len(part[1])
    if batch:
        yield batch


@lru_cache(maxsize=1)
def codec(definition: str) -> Codec:
    return Codec(definition)


def round_trip(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and decode the ids again.

    ``definition`` is the JSON text of a byte-level tokenizer (about two megabytes). Returns
    ``id``, ``ids`` (array of int) and ``decoded``, one row per input row, whatever other
    columns the input has. NULL and empty texts have no ids and decode to an empty text.
    Strings of special tokens in a text get the token's id. Nothing is shuffled. A task holds
    one text with its ids; only a single word of many megabytes needs some 60 bytes of memory
    for each of its own.
    """
    def run(texts: list[bytes]) -> dict:
        own = codec(definition)
        ids = own.encode([t.decode("utf-8", "replace") for t in texts])
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return {"ids": pa.ListArray.from_arrays(ends, np.concatenate(ids)), "decoded": [own.decode(i) for i in ids]}

    return map_texts(docs, id_col, text_col, run, "ids array<int>, decoded string")
