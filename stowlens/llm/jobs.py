"""The corpus operators bound to a dataset folder, each over its whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowlens.llm import common as C
from stowlens.llm import (bpe, decontaminate, langid, licenses, linededup, maxent, merkle, packing, ranking, repetition, simhash, suffixdedup,
                          tokencount)


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License labels of each document and the places of the exact license phrases."""
    found = licenses.scan(C.read_documents(spark, root))
    exact = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(exact, lambda s: s["first"].cast("long"))
    joined = lambda spans: F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ","), F.lit(""))
    return found.select(
        F.col("id").alias("doc_id"), "n_words",
        F.coalesce(F.size(exact), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(exact).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many words of them."""
    found = decontaminate.find_overlaps(C.read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are long enough and repeat themselves little enough to keep."""
    found = repetition.measure(C.read_documents(spark, root))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & repetition.acceptable()).alias("kept"), "covered_words", "longest_repeat")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document by SimHash fingerprints."""
    found = simhash.near_duplicates(C.read_documents(spark, root))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def vocabulary_file(name: str) -> bytes:
    """A public vocabulary file from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The tokens of each document, and whether they exceed a context of 2048."""
    found = tokencount.count_tokens(C.read_documents(spark, root), vocabulary_file("word_bpe_49k.json").decode())
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces that all documents are packed into, with a checksum of their ids."""
    pieces = packing.pack(C.read_documents(spark, root), vocabulary_file("byte_bpe_50k.tiktoken"))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is to a language model of six sevenths of them."""
    docs = C.read_documents(spark, root)
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))
    found = maxent.score(docs, ~held_out).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        F.col("unigram").alias("base_score"), "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
    found = langid.identify(C.read_documents(spark, root), ~held_out, vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    return found.withColumnRenamed("id", "doc_id").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that an earlier document or line already has."""
    docs = C.read_documents(spark, root).select("doc_id", "text")
    return linededup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that an earlier document has."""
    found = suffixdedup.drop_repeated_passages(C.read_documents(spark, root))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    found = ranking.rank(C.read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), k=20)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    found = bpe.round_trip(C.read_documents(spark, root), vocabulary_file("byte_bpe_50k.json").decode())
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The place of each document under the dataset's root digest, and whether a copy whose
    line breaks were lost in half of the documents still verifies against it."""
    docs = C.read_documents(spark, root)
    lost = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    text = F.when(lost, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    digest = lambda text: merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    found = merkle.manifest(docs, digest(F.col("text")), keep=(digest(text).alias("copy"),))
    found = found.withColumn("folded_root", merkle.fold(F.col("copy"), F.col("proof")))
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
