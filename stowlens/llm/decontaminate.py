"""Benchmark decontamination: document words that stand inside a passage of a benchmark.

Winnowing: of the hashes of all five-word runs inside each window of ten words only the
smallest is kept, about two for seven words, in documents and benchmark alike. Equal windows
keep equal hashes, so a join on them misses no shared passage of ten words or more. Each
joined pair is then extended word by word to both sides, and counts from ten words on.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowlens.llm import common as C

#: Words of a shared passage, and of the runs whose hashes are compared.
WINDOW, RUN = 10, 5
#: Benchmark windows up to which their fingerprints are broadcast (about 60 bytes for each window).
BROADCAST_WINDOWS = 1_000_000


def find_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Mark what documents share with benchmark items.

    Returns one row per input row: ``id``, the columns of ``keep``, ``n_words``, ``n_hit`` (words inside a shared
    window) and ``items`` (ids, as sorted strings, of the items with a shared window).
    An item shorter than ``window`` words is one window, found by the hash of all its words; an
    item without words has none. ``window`` is at least ``RUN`` words.
    NULL and wordless texts have no words and no hits; repeated rows each keep their
    result; an item id of NULL appears as ``null``.

    The benchmark side is broadcast while it has at most ``BROADCAST_WINDOWS`` windows;
    a larger one is joined by shuffling both sides' fingerprints.
    """
    base = C.keyed(docs, id_col, text_col, keep)
    items = benchmark.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("null")).alias("item"),
                             _word_hashes(F.col(item_text_col)).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(window))
    sizes = items.groupBy(length.alias("n")).agg(
        F.sum(F.size("w") - length + 1).alias("windows")).collect()  # one row per window length
    small = sum(r["windows"] for r in sizes) <= BROADCAST_WINDOWS
    short = sorted(r["n"] for r in sizes if r["n"] < window)

    counted = base.select("id", "th", *keep, F.size(C.words(F.col("text"))).cast("long").alias("n_words"))
    if not sizes:
        return counted.select("id", *keep, "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))

    ours = _fingerprints(base.select("id", "th", _word_hashes(F.col("text")).alias("w")), window, short)
    around = [c for c in ours.columns if c.startswith("g")]
    brief = items.where(F.size("w") < window).select(
        "item", F.size("w").alias("n"), F.xxhash64("w").alias("print"), *[F.lit(None).cast("long").alias(g) for g in around])
    theirs = _fingerprints(items, window).select("item", F.lit(window).alias("n"), "print", *around).unionAll(brief).groupBy(
        F.col("print").alias("b_print"), "n", *[F.col(g).alias(f"b_{g}") for g in around]).agg(F.collect_set("item").alias("items"))
    joined = ours.join(F.broadcast(theirs) if small else theirs, F.col("print") == F.col("b_print"))
    hits = _extended(joined, around, window)
    # Words and items in one pass, so that the documents are searched once.
    words = F.transform(F.sequence("pos", F.col("pos") + F.col("n") - 1), lambda i: F.struct(i.alias("word"), F.lit(None).cast("string").alias("item")))
    found = F.transform("items", lambda i: F.struct(F.lit(None).cast("int").alias("word"), i.alias("item")))
    per_doc = hits.select("id", "th", F.inline(F.concat(words, found))).distinct().groupBy(F.col("id").alias("h_id"), F.col("th").alias("h_th")).agg(
        F.count("word").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    on = F.col("id").eqNullSafe(F.col("h_id")) & (F.col("th") == F.col("h_th"))
    return counted.join(per_doc, on, "left").select(
        "id", *keep, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _word_hashes(text: Column) -> Column:
    return F.transform(C.words(text), lambda w: F.xxhash64(w))


def _fingerprints(df: DataFrame, window: int, short: Sequence[int] = ()) -> DataFrame:
    """The runs of ``RUN`` words whose hash is the smallest (the first such one) in some window.

    Gives ``print``, the hash, ``pos``, the run's first word, and ``g0``, ``g1``, ... the words
    of all windows that hold the run, NULL outside the text. For each length in ``short`` there
    is also a ``print`` of that many words at every position.
    """
    reach = window - RUN
    padded = df.withColumn("w", F.concat(F.array_repeat(F.lit(None).cast("long"), reach), "w"))
    rows = C.windows(padded, "w", 2 * reach + RUN, filled=reach)
    # Words mixed by shifts and XOR: cheap, and decided by the words themselves after the join.
    mixed = {f"h{i}": reduce(Column.bitwiseXOR, [F.shiftleft(f"g{i + j}", j) for j in range(RUN)]) for i in range(2 * reach + 1)}
    own = F.col(f"h{reach}")
    larger = [F.col(f"h{reach - i}") > own for i in range(1, reach + 1)]
    no_smaller = [F.col(f"h{reach + i}") >= own for i in range(1, reach + 1)]
    smallest = _leading(larger) + _leading(no_smaller) >= reach
    words = [[F.col(f"g{reach + i}") for i in range(n)] for n in short]
    prints = F.array(F.when(smallest, own), *[F.when(w[-1].isNotNull(), F.xxhash64(F.array(*w))) for w in words])
    # Exploding, unlike a filter, keeps the optimizer from writing out each hash wherever it is compared.
    return rows.withColumns(mixed).withColumn("print", F.explode(F.array_compact(prints))).drop(*mixed)


def _extended(joined: DataFrame, around: list[str], window: int) -> DataFrame:
    """The shared passages around joined runs: ``pos``, their first word, and ``n``, their length."""
    reach = window - RUN
    same = [F.coalesce(F.col(g) == F.col(f"b_{g}"), F.lit(False)) for g in around]
    before, after = _leading(same[:reach][::-1]), _leading(same[reach + RUN:])
    length = F.when(reduce(and_, same[reach:reach + RUN]), before + RUN + after)
    brief = F.col("n") < window
    return joined.select("id", "th", "items", F.when(brief, F.col("pos")).otherwise(F.col("pos") - before).alias("pos"),
                         F.when(brief, F.col("n")).when(length >= window, length).alias("n")).where("n IS NOT NULL")


def _leading(conditions: list[Column]) -> Column:
    """How many of the conditions hold before the first that doesn't."""
    count = F.lit(len(conditions))
    for i in reversed(range(len(conditions))):
        count = F.when(conditions[i], count).otherwise(i)
    return count
