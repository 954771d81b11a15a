"""License scan: where known license phrases and notices stand in documents.

Every run of three words of a document is matched against the positions of the same
three words in the templates. Matches of one placement share the difference between
document and template position, their diagonal; a word inserted or left out moves the
rest to a neighbouring diagonal. Matches are gathered by diagonal, neighbouring diagonals
are merged, and a merged span counts if it holds enough of its template's words. Where a
single word tells one license from another, the span's own words are read too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowlens.llm import common as C

GRAM = 3

#: Phrases that count only as a whole: (label, words).
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Notices that may be slightly changed: (label, text).
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
            "of the Software"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                 "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
            "published by the Free Software Foundation"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("all-rights-reserved", "all rights reserved"),
]

#: What tells a notice from those of similar licenses: label, the first number in it (if it
#: must name a version), and words that another license has in between.
DECIDING = [
    ("apache-2", "2", []),
    ("gpl-3", "3", ["lesser", "library", "affero"]),
    ("gpl", None, ["lesser", "library", "affero"]),
    ("cc-by", None, ["noncommercial", "commercial", "noderivatives", "noderivs", "derivatives", "derivs", "sharealike", "alike"]),
]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases=None, notices=None,
         min_coverage: float = 0.7, max_shift: int = 3) -> DataFrame:
    """Find license phrases and notices in whole texts.

    Returns one row per input row: ``id``, ``n_words`` and ``spans``, an array of
    (``label``, ``exact``, ``first``, ``last``, ``coverage``) with word positions from 0.
    Phrases (``exact``) need every word in place; notices need ``min_coverage`` of their
    words, in runs of three on diagonals at most ``max_shift`` apart, and what ``DECIDING``
    asks of their label. Phrases and notices have at least
    three words. NULL, empty and wordless texts have no words and no spans; repeated rows
    each keep their result. The templates are an argument of fixed size, so they are
    broadcast. Matches and one small row per document are shuffled, and texts only to read
    the spans of the labels in ``DECIDING``.
    """
    spark = docs.sparkSession
    base = C.keyed(docs, id_col, text_col)
    split = base.select("id", "th", C.words(F.col("text")).alias("w"))
    grams = C.windows(split, "w", GRAM)
    t = _template_grams(spark, phrases or PHRASES, notices or NOTICES)
    same = F.xxhash64("g0", "g1", "g2") == t.hash
    for i in range(GRAM):
        same &= F.col(f"g{i}") == t[f"t{i}"]
    hits = grams.join(F.broadcast(t), same).select("id", "th", "template", "label", "exact", "n_grams", "t_pos", "pos").distinct()

    place = ["id", "th", "template", "label", "exact", "n_grams"]
    diagonals = hits.groupBy(*place, (F.col("pos") - F.col("t_pos")).alias("diagonal")).agg(
        F.collect_set("t_pos").alias("runs"), F.min("pos").alias("first"), (F.max("pos") + GRAM - 1).alias("last"))
    order = Window.partitionBy("id", "th", "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(order)
    n_template = F.col("n_grams") + GRAM - 1
    apart = F.col("exact") | (step > max_shift) | (step >= n_template)  # a whole template further is the next placement
    merged = (diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("span", F.sum("new").over(order))
              .groupBy(*place, "span")
              .agg(F.flatten(F.collect_list("runs")).alias("runs"), F.min("first").alias("first"), F.max("last").alias("last")))
    found = F.array_distinct(F.flatten(F.transform("runs", lambda at: F.sequence(at, at + GRAM - 1))))
    coverage = F.size(found) / n_template
    # a span far longer than its template gathers scattered matches, not a placement
    sound = (coverage >= F.when(F.col("exact"), 1.0).otherwise(min_coverage)) & (
        F.col("last") - F.col("first") < 2 * (F.col("n_grams") + GRAM))
    placed = merged.withColumn("coverage", coverage).where(sound).select("id", "th", "label", "exact", "first", "last", "coverage")
    close = ~F.col("exact") & F.col("label").isin([label for label, _, _ in DECIDING])
    spans = (placed.where(~close).unionByName(_decided(placed.where(close), base, max_shift)).groupBy("id", "th")
             .agg(F.array_sort(F.collect_list(F.struct("label", "exact", "first", "last", "coverage"))).alias("spans"))
             .select(F.col("id").alias("s_id"), F.col("th").alias("s_th"), "spans"))
    counted = base.select("id", "th", F.size(C.words(F.col("text"))).cast("long").alias("n_words"))
    on = F.col("id").eqNullSafe(F.col("s_id")) & (F.col("th") == F.col("s_th"))
    return counted.join(spans, on, "left").select("id", "n_words", "spans")


def _decided(spans: DataFrame, base: DataFrame, max_shift: int) -> DataFrame:
    """The spans whose words in the text fit their label by ``DECIDING``."""
    texts = base.select(F.col("id").alias("t_id"), F.col("th").alias("t_th"), "text")
    size = F.col("last") - F.col("first") + 1
    own = spans.join(texts, F.col("id").eqNullSafe(F.col("t_id")) & (F.col("th") == F.col("t_th"))).withColumn("w", C.words(F.col("text")))
    # the version may follow the last run of three, after a word or two put in between
    numbers = F.filter(F.slice("w", F.col("first") + 1, size + max_shift), lambda w: w.rlike(r"^v?\d+$"))
    version = F.ltrim(F.get(numbers, F.lit(0)), F.lit("v"))
    fits = F.lit(False)
    for label, number, others in DECIDING:
        right = F.coalesce(version == number, F.lit(False)) if number else F.lit(True)
        if others:
            right &= ~F.arrays_overlap(F.slice("w", F.col("first") + 1, size), F.array(*map(F.lit, others)))
        fits |= (F.col("label") == label) & right
    return own.where(fits).select(spans.columns).distinct()  # rows that repeat id and text join more than once


def _template_grams(spark: SparkSession, phrases, notices) -> DataFrame:
    rows = [(i, label, exact, text) for i, (exact, (label, text)) in enumerate(
        [(True, p) for p in phrases] + [(False, n) for n in notices])]
    t = C.inline_rows(spark, rows, ["template", "label", "exact", "text"])
    split = t.select("template", "label", "exact", C.words(F.col("text")).alias("w"))
    sized = split.select("*", (F.size("w") - GRAM + 1).alias("n_grams"))
    return C.windows(sized, "w", GRAM).select(
        "template", "label", "exact", "n_grams", F.col("pos").alias("t_pos"),
        F.xxhash64("g0", "g1", "g2").alias("hash"), *[F.col(f"g{i}").alias(f"t{i}") for i in range(GRAM)])
