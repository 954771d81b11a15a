"""From raw documents to training sequences, in five stages.

Each stage takes all documents that the one before it kept and returns those it keeps, with
the same columns; the last returns packed token sequences. ``run`` writes each stage's
result to the shared work folder and reads it back, so a lost executor costs at most the
stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowlens.llm import decontaminate, langid, linededup, packing, simhash
from stowlens.llm.common import read_documents
from stowlens.llm.jobs import vocabulary_file
from stowlens.session import materialize

#: A language must hold at least this share of a text's probability.
MIN_LANGUAGE_SCORE = 0.5


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows as one column beside id and text, so no column name can clash."""
    return docs.select(F.struct("*").alias("document"), "doc_id", "text", "lang")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the languages that the labelled ones are in; those
    without text or letters, or undecided between languages, go."""
    found = langid.identify(_rows(docs), F.lit(True), vocabulary_file("byte_bpe_multi_50k.tiktoken"), keep=("document",))
    return found.where((F.col("lang_pred") != langid.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("document.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document or line has; a document left without any text goes."""
    found = linededup.drop_repeated_lines(docs)
    left = found.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.near_duplicates(_rows(docs), keep=("document",)).where("chosen").select("document.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.find_overlaps(_rows(docs), benchmark, keep=("document",)).where("n_hit = 0").select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and cut it into sequences."""
    return packing.pack(docs, vocabulary_file("byte_bpe_50k.tiktoken")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
