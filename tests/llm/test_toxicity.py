from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_folder
from wardflow.llm.toxicity import fit_toxicity, score_toxicity


def test_held_out_documents_are_told_apart(spark):
    docs = spark.read.parquet(data_folder("sf0.1") + "/documents.parquet")
    labels = spark.read.parquet(data_folder("sf0.1") + "/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    found = score_toxicity(docs.join(labels.where(held_out), "doc_id", "left_semi"), fit_toxicity(docs, labels.where(~held_out)))
    marked = found.join(labels, "doc_id").groupBy("toxic").agg(F.avg((F.col("score") >= 0.5).cast("int"))).collect()
    shares = dict(map(tuple, marked))
    assert shares[1] > 0.85 and shares[0] < 0.04


def test_labels_dealt_at_random_teach_nothing(spark):
    docs = spark.read.parquet(data_folder("sf0.1") + "/documents.parquet")
    dealt = docs.select("doc_id", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(9)) == 0).cast("int").alias("toxic"))
    model = fit_toxicity(docs, dealt.where("doc_id < 4000"))
    assert (model.weights > 0).sum() + len(model.stems) <= 20
