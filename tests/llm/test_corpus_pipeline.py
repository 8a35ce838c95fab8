"""The stages from raw documents to token ids over a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline

from wardflow.session import scratch_folder


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark):
    rng = random.Random(11)
    words = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sha") for b in ("lo", "nde", "ri", "sto", "va", "m", "ng")]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    shared, item = prose(60), prose(30)
    texts = [prose(80) + (" vile grubnak vile" if i % 5 == 0 else "") for i in range(200)]
    texts[1] += "\n" + shared
    texts[2] += "\n" + shared
    texts[3] = texts[4]
    texts[6] = texts[7].replace(" ", "  ", 3)
    texts[8] += " " + item
    folder = scratch_folder(spark, "test_corpus")
    rows = [(i, text, "en", "s", len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    gone = {i for i in range(200) if i % 5 == 0} | {4, 7, 8}
    assert set(kept) == set(range(200)) - gone
    assert shared in kept[1] and shared not in kept[2]
