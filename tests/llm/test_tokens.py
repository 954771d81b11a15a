"""Token counts and packing against the tokenizer library."""

from __future__ import annotations

import numpy as np
from small_texts import vocabulary
from tokenizers import Tokenizer

from stowlens.llm import packing, tokencount


def test_token_counts(docs, texts, nothing):
    definition = vocabulary("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(definition)
    got = {r.id: (r.n_bytes, r.n_tokens) for r in tokencount.count_tokens(docs, definition).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert tokencount.count_tokens(nothing, definition).count() == 0


def test_packing_round_trip(docs, texts, nothing):
    library = Tokenizer.from_str(vocabulary("byte_bpe_50k.json").decode())
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    pieces = packing.pack(docs, ranks, longest=64).toPandas()
    assert pieces.sequence_id.is_unique and (pieces.offset == 0).all()
    assert set(pieces.length) <= {1 << b for b in range(7)}
    for i, text in enumerate(texts):
        own = pieces[pieces.id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4")
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and set(own.doc_tokens) == {len(ids)}
    assert packing.pack(nothing, ranks).count() == 0
    assert (pieces.groupby("bucket").length.nunique() == 1).all()
    assert pieces.sort_values("sequence_id").bucket.diff().ne(0).sum() == pieces.bucket.nunique()  # each bucket in one stretch


def test_long_blanks():
    library = Tokenizer.from_str(vocabulary("byte_bpe_50k.json").decode())
    ranks, blank = vocabulary("byte_bpe_50k.tiktoken"), " \n" * 550_000
    for text in (blank, f"a{blank}b {blank[:150_000]}", f"x{blank[:150_001]}<|endoftext|>{blank[:99_999]}\x1c", f"{blank[:200_000]}\u3000\u3000é"):
        assert packing.token_ids(ranks, text).tolist() == library.encode(text, add_special_tokens=False).ids
