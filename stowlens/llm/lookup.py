"""Looking up a value for every word of every document without shuffling every word.

Word use is steep: a bounded number of words makes up most of all text. Their values
travel to the tasks that read the documents; only the remaining words of each document,
counted first, are joined to the full table by a shuffle. Both ways give exact values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowlens.llm.batches import chunks

#: Words that make up at least one part in so many of all text are sent to every task, so
#: there are never more of them than this (about 80,000 in ordinary text).
SHARE = 1_000_000
#: Longer words are left to the join, so the size of what is sent is bounded too.
FREQUENT_BYTES = 64


def word_counts(docs: DataFrame, text: Column, extra: tuple[str, ...] = ()) -> DataFrame:
    """``word`` (binary) and ``n``, how often it stands in all texts. Words are separated by
    ASCII white space; each word of ``extra`` counts once per row."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    if extra:
        words = F.concat(words, F.array(*map(F.lit, extra)))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")).select(
        F.col("word").cast("binary").alias("word"), "n")


def frequent(table: DataFrame, value: str) -> dict[bytes, int]:
    """The values of the frequent words of a table with ``word``, ``n`` and ``value``."""
    total = table.agg(F.sum("n")).first()[0] or 0
    top = table.where((F.octet_length("word") <= FREQUENT_BYTES) & (F.col("n") * SHARE >= total))
    return {bytes(r[0]): r[1] for r in top.select("word", value).collect()}


def look_up(docs: DataFrame, id_col: str, text_col: str, table: DataFrame, value: str,
            summarize: Callable[[list[bytes]], tuple[list[dict[bytes, int]], dict]], totals: str) -> DataFrame:
    """Join what is left of each document's words to their values.

    ``summarize`` gets a list of texts and returns, for each, the words to look up with
    their counts, and for each name in ``totals`` (a DDL string) one value per text.
    Returns lines to sum by ``id`` and ``row``: one per text with its totals and ``n`` 0, and
    one per word with ``n``, ``value`` (NULL if the table lacks the word) and totals of 0.
    """
    source = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                         F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("__text"))
    kind = source.schema["id"].dataType.simpleString()
    names = [part.split()[0] for part in totals.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches):
            counted, sums = summarize(texts)
            lines = np.array([len(c) + 1 for c in counted])
            own = np.cumsum(lines) - lines
            # the word of a text's own line holds a space, so it matches nothing and spreads evenly
            word = [w for i, c in enumerate(counted) for w in (b" %d" % i, *c)]
            n = [k for c in counted for k in (0, *c.values())]
            columns = [rows.column(i).take(pa.array(np.repeat(np.arange(len(texts)), lines))) for i in (0, 1)]
            for name in names:
                values = np.asarray(sums[name])
                full = np.zeros(len(word), values.dtype)
                full[own] = values
                columns.append(pa.array(full))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(word, pa.binary()), pa.array(n, pa.int64())],
                                             names=["id", "row", *names, "word", "n"])

    lines = source.mapInArrow(run, f"id {kind}, row long, {totals}, word binary, n long")
    values = table.select(F.col("word").alias("t_word"), F.col(value).alias("value"))
    return lines.join(values, lines.word == values.t_word, "left").drop("word", "t_word")
