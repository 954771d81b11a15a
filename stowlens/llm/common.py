"""Shared pieces of the corpus operators: reading, word splitting, and row identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Everything that is neither an ASCII digit, an ASCII lower-case letter nor a non-ASCII character.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII texts take the fast built-in."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """The lower-cased words of a text; none for NULL or a text without a word."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def keyed(docs: DataFrame, id_col: str, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Only what the operators need, under names of their own: ``id``, ``text`` and
    ``th``, a hash of the text. ``(id, th)`` tells apart rows that repeat an id with
    another text; rows that repeat both have the same result."""
    text = F.col(text_col)
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("th"), text.alias("text"), *keep)


def windows(df: DataFrame, column: str, n: int, filled: int | None = None) -> DataFrame:
    """One row for each run of ``n`` consecutive elements of an array column: its
    position ``pos`` (from 0) and the elements ``g0`` to ``g{n-1}``. Only ``g{filled}``, by
    default the last, must be there; others may be NULL."""
    rest = [c for c in df.columns if c != column]
    shifted = df.select(*rest, *[
        (F.slice(column, i + 1, F.size(column)) if i else F.col(column)).alias(f"g{i}") for i in range(n)
    ])
    zipped = shifted.select(*rest, F.posexplode(F.arrays_zip(*[f"g{i}" for i in range(n)])).alias("pos", "g"))
    return zipped.where(F.col(f"g.g{n - 1 if filled is None else filled}").isNotNull()).select(*rest, "pos", *[f"g.g{i}" for i in range(n)])


def inline_rows(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small constant table, built inside the plan."""
    structs = [F.struct(*[F.lit(v).alias(c) for v, c in zip(r, names)]) for r in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
