"""Line, passage and document deduplication against plain searches."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stowlens.llm import linededup, simhash, suffixdedup
from stowlens.operators.graph import connected


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(rng: random.Random, line: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(len(line) + 1)
        line = line[:at] + rng.choice(["", "a", "b"]) + line[at + rng.randint(0, 1):]
    return line


def test_edit_distance_and_index_miss_nothing():
    rng = random.Random(2)
    for _ in range(4000):
        a = "".join(rng.choice("abc") for _ in range(rng.randint(0, 14)))
        b = edited(rng, a, rng.randint(0, 4))
        d = distance(a, b)
        assert [linededup.within(a, b, k) for k in range(4)] == [d <= k for k in range(4)], (a, b)
        if d <= 2 and max(len(a), len(b)) > 4:
            short, long = sorted([a, b], key=len)
            assert set(linededup.keys(short, 2, False)) & set(linededup.keys(long, 2, True)), (a, b)
            one, two = linededup.parities([a, b]).view(np.uint32).tolist()
            assert (one ^ two).bit_count() <= 4


@pytest.mark.parametrize("broadcast, block", [(1_000_000, 4096), (0, 3)])
def test_repeated_lines(spark, nothing, monkeypatch, broadcast, block):
    monkeypatch.setattr(linededup, "BROADCAST_LINES", broadcast)
    monkeypatch.setattr(linededup, "BLOCK", block)
    rng = random.Random(3)
    pool = ["".join(rng.choice("abcdefgh ij") for _ in range(rng.randint(41, 55))) for _ in range(12)]
    texts = ["\n".join(edited(rng, rng.choice(pool), rng.choice([0, 0, 1, 3])) for _ in range(rng.randint(1, 5))) + f"\n\n \nshort {i % 9}\nshort" for i in range(25)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, line string, at int")
    got = {r.doc_id: (r.text, r.n_removed) for r in linededup.drop_repeated_lines(docs).collect()}
    seen: list[str] = []
    short: list[str] = []
    for i, text in enumerate(texts):
        kept, gone = [], 0
        for line in (text or "").split("\n"):
            repeated = any(distance(line, s) <= 2 for s in seen) if len(line) >= 40 else bool(line.strip()) and line in short
            gone += repeated
            kept += [] if repeated else [line]
            (seen if len(line) >= 40 else short).append(line)
        assert got[i] == (None if text is None else "\n".join(kept), gone), i
    assert linededup.drop_repeated_lines(nothing).count() == 0


def test_repeated_passages(docs, texts, nothing):
    got = {r.id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in suffixdedup.drop_repeated_passages(docs).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own, gone = [data[k:k + 50] for k in range(len(data) - 49)], set()
        for k, passage in enumerate(own):
            if passage in seen:
                gone |= set(range(k, k + 50))
        seen.update(own)
        assert got[i] == (len(data), len(gone), bytes(c for k, c in enumerate(data) if k not in gone)), i
    assert suffixdedup.drop_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("block", [1 << 19, 70])
def test_passage_starts_are_the_same_in_blocks(monkeypatch, texts, block):
    monkeypatch.setattr(suffixdedup, "BLOCK", block)
    data = [(t or "").encode() for t in texts]
    seen, names = [], {}
    for s in suffixdedup.passage_starts(data, 50):
        for text, at, anchor in zip(s.text.tolist(), s.at.tolist(), s.anchor.tolist()):
            seen.append((text, at))
            assert names.setdefault(data[text][at:at + 50], anchor) == anchor
    assert seen == [(i, k) for i, t in enumerate(data) for k in range(len(t) - 49)]


def test_fingerprints():
    texts = [b"", b"One", b"one two THREE four one two three", b"a b"]
    for text, got in zip(texts, simhash.fingerprint_texts(texts).view(np.uint64).tolist()):
        words = text.lower().split()
        parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        assert got == sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


@pytest.mark.parametrize("block", [4096, 3])
def test_groups_by_bits(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        prints.append(rng.choice(prints) ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 5))}))
    values = np.unique(np.array(prints, np.uint64))
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values.view(np.int64).tolist()], "fingerprint long"))
    label = {r.node: r.label for r in connected(links).collect()}
    group = np.arange(len(values))
    while True:
        close = np.bitwise_count(values[:, None] ^ values) <= 3
        new = np.where(close, group, len(values)).min(axis=1)
        if (new == group).all():
            break
        group = new
    got = [label.get(v, v) for v in values.view(np.int64).tolist()]
    assert len(set(zip(got, group.tolist()))) == len(set(got)) == len(set(group.tolist()))


@pytest.mark.parametrize("batch", range(1, 12))
def test_large_keys_are_set_aside_whole(batch):
    """Wherever batches end, no row of a key with over three fingerprints is left out."""
    keys = np.repeat([1, 2, 3, 4, 5, 6], [5, 1, 6, 2, 3, 9])
    values = np.arange(len(keys)) << 20
    rows = pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values)], names=["key", "fingerprint"])
    parts = [rows.slice(s, batch) for s in range(0, len(keys), batch)]
    found = [r for part in simhash.link_keys(iter(parts), 0, 3) for r in part.to_pylist()]
    large = np.isin(keys, [1, 3, 6])
    assert sorted((r["key"], r["a"]) for r in found if r["key"]) == list(zip(keys[large].tolist(), values[large].tolist()))


def test_near_duplicates_of_odd_rows(docs, texts, nothing):
    found = simhash.near_duplicates(docs, keep=("word",)).toPandas()
    assert len(found) == len(texts) and found.chosen.sum() == found.component.nunique()
    empty = [i for i, t in enumerate(texts) if not (t or "").encode().split()]
    assert set(found[found.id.isin(empty)].component) == {min(empty)}
    assert simhash.near_duplicates(nothing).count() == 0
