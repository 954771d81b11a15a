"""The pipeline keeps clean documents and packs them."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline(spark, scratch_dir):
    rng = random.Random(6)
    text = lambda n=60: " ".join("".join(rng.choices(["the", "ing", "and", "ou", "er"], k=rng.randint(1, 4))) for _ in range(n))
    clean = [text() for _ in range(8)]
    passage = text(20)
    rows = [(i, t) for i, t in enumerate(clean)] + [(20, clean[0] + " end"), (21, f"{text()} {passage} {text()}"), (22, None), (23, "12 !"), (24, clean[1])]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).toPandas()
    # 20 differs from 0 by more than the lines' edits but by few fingerprint bits, or none
    assert set(range(8)) <= set(packed.doc_id) <= {*range(8), 20}
    assert (packed.groupby("doc_id").length.sum() == packed.groupby("doc_id").doc_tokens.first()).all()
