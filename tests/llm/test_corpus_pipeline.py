"""The corpus pipeline from end to end on made-up documents."""

from __future__ import annotations

import os
import random

from text_rows import sentences

import corpus_pipeline
from flowlearn.session import work_dir


def test_stages_take_effect_and_clean_documents_stay(spark):
    rng = random.Random(21)
    texts = [sentences(rng, 12) for _ in range(60)]
    junk = [" ".join(rng.choices(["BUY", "$$$", "win!!!", "0000"], k=40)) for _ in range(30)]
    near = texts[1].split()
    near[20] = "changed"
    passage = sentences(rng, 8)
    shared = [f"{sentences(rng, 9)} {passage}" for _ in range(2)]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate([*texts, *junk, texts[0], " ".join(near), *shared])]
    folder = work_dir(spark, "test")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    left = {p["doc_id"] for p in pieces}
    # Of the exact copies 0 and 90 the last stays, of the near copies 1 and 91 the first.
    assert left == {*range(1, 60), 90, 92, 93}
    size = {p["doc_id"]: p["doc_tokens"] for p in pieces}
    assert size[93] < 0.8 * size[92]
