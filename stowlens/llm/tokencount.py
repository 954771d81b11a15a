"""Token counts of whole texts, counting the pieces of each distinct word only once.

The vocabulary drops white space, so each run of other characters is tokenized by itself.
Its number of pieces is found once for the whole corpus; a document's count is the sum over
its words, and no token ids are kept.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stowlens.llm.batches import chunks
from stowlens.llm.lookup import frequent, look_up, word_counts
from stowlens.session import materialize


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def piece_counts(words: DataFrame, definition: str) -> DataFrame:
    """Add ``pieces`` to a table of distinct words (``word`` binary, ``n``)."""
    def run(batches):
        codec = tokenizer(definition)
        for rows, texts in chunks(batches, "word"):
            # one at a time: a task has one core, and a list of results would hold all pieces
            pieces = [len(codec.encode(t.decode("utf-8", "replace"), add_special_tokens=False)) for t in texts]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(pieces, pa.int64())], names=["word", "n", "pieces"])

    return words.select("word", "n").mapInArrow(run, "word binary, n long, pieces long")


def count_tokens(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of whole texts, without begin or end tokens.

    ``definition`` is the JSON text of a tokenizer that ignores white space (about two
    megabytes). Returns ``id``, ``n_bytes`` (UTF-8) and ``n_tokens``, one row per input row.
    NULL and empty texts have no bytes and no tokens.
    """
    counts = materialize(piece_counts(word_counts(docs, F.col(text_col)), definition))
    known = frequent(counts, "pieces")

    def summarize(texts: list[bytes]) -> tuple[list[dict[bytes, int]], dict]:
        left, tokens = [], []
        for text in texts:
            found = Counter(text.split())
            left.append({w: n for w, n in found.items() if w not in known})
            tokens.append(sum(known[w] * n for w, n in found.items() if w in known))
        return left, {"size": [len(t) for t in texts], "tokens": tokens}

    lines = look_up(docs, id_col, text_col, counts, "pieces", summarize, "size long, tokens long")
    return lines.groupBy("id", "row").agg(
        F.sum("size").alias("n_bytes"),
        F.sum(F.col("tokens") + F.col("n") * F.coalesce("value", F.lit(0))).alias("n_tokens")).drop("row")
