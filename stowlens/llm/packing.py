"""Packing tokenized documents into training sequences without padding or mixing.

Each document's token ids are cut into pieces whose lengths are powers of two, as its
length is written in binary. A piece is a sequence by itself: no sequence holds two
documents and none is padded. Pieces of one length are put together in buckets, from which
batches of equal shape can be read.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowlens.llm.batches import chunks

#: How texts are split before merging, and the one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
#: Splitting fails on a million blanks in a row, so runs of this length are taken out before.
LONG_BLANK = 100_000
BLANKS = re.compile(r"(?<!{0}){0}{{{1},}}".format(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]", LONG_BLANK))


@lru_cache(maxsize=2)
def encodings(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """One that splits texts into words before merging, and one that merges a text as a single word."""
    pairs = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return (tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=pairs, special_tokens=END_OF_TEXT),
            tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=pairs, special_tokens={}))


def token_ids(ranks: bytes, text: str) -> np.ndarray:
    """The ids of a whole text."""
    words, whole = encodings(ranks)
    parts, start = [], 0
    for blank in BLANKS.finditer(text) if len(text) >= LONG_BLANK else ():
        # The last blank before a word is split from the others.
        alone = blank.end() == len(text) or text.startswith(tuple(END_OF_TEXT), blank.end())
        end = blank.end() if alone else blank.end() - 1
        parts += [words.encode_to_numpy(text[start:blank.start()], allowed_special="all"), whole.encode_to_numpy(text[blank.start():end])]
        start = end
    return np.concatenate([*parts, words.encode_to_numpy(text[start:], allowed_special="all")])


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as full pieces of ``longest`` (a power of two) and the binary digits of the rest."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", longest: int = 2048,
         end_id: int = 1, buckets: int = 1024) -> DataFrame:
    """Tokenize whole texts and cut them into pieces, one row per piece.

    ``ranks`` is the content of a rank file of a byte-level vocabulary (about a megabyte).
    Returns ``id``, ``start`` (the document's ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (with ``end_id``, which closes each
    document), ``bucket``, ``sequence_id`` and ``offset`` (always 0). All pieces of a bucket
    have one length and lie in one partition, under rising sequence ids; each length is dealt
    over up to ``buckets`` of them, so a frequent one is spread over the cluster. NULL and
    empty texts are the end id alone, so each row has at least one piece; repeated rows each
    have their own. Sequence ids are unique within one result. The pieces are shuffled once.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("__text"))
    kind = source.schema["id"].dataType.simpleString()
    columns = f"id {kind}, start long, length long, ids binary, doc_tokens long"

    def run(batches):
        for rows, texts in chunks(batches):
            row, start, length, ids, total = [], [], [], [], []
            for i, text in enumerate(texts):
                data = np.append(token_ids(ranks, text.decode("utf-8", "replace")), end_id).astype("<u4").tobytes()
                at, n = 0, len(data) // 4
                for size in piece_lengths(n, longest):
                    row.append(i), start.append(at), length.append(size), total.append(n)
                    ids.append(data[4 * at:4 * (at + size)])
                    at += size
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(row)), pa.array(start), pa.array(length), pa.array(ids, pa.binary()), pa.array(total)],
                names=["id", "start", "length", "ids", "doc_tokens"])

    bucket = F.log2("length").cast("long") * buckets + F.pmod(F.xxhash64("id", "start"), F.lit(buckets))
    placed = source.mapInArrow(run, columns).withColumn("bucket", bucket).repartition("bucket").sortWithinPartitions("bucket", "id", "start")
    return placed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
