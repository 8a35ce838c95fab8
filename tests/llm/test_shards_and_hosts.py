from __future__ import annotations

from pyspark.sql import functions as F

from wardflow.llm.resharding import reshard
from wardflow.llm.url_rules import judge_urls
from wardflow.session import scratch_folder


def test_equal_texts_stay_in_one_shard_even_if_they_are_many(spark, texts):
    docs = texts(["the same long text " * 5] * 300 + [f"text {i}" for i in range(400)])
    moved = reshard(docs, F.lit(0), 1, 8, scratch_folder(spark, "test_equal_texts"))
    assert moved.count() == 700
    assert moved.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0


def test_a_host_with_a_blank_is_no_subdomain(spark):
    urls = ["http://net x/es/a", "http://x.net/es/a", "http://net/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = spark.createDataFrame([("net", "/es/", "block")], "host string, path string, verdict string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()} == {0: "allow", 1: "block", 2: "block"}
    assert judge_urls(pages.limit(0), rules).count() == 0
