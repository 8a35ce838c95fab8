"""Turn raw documents into token ids for training: a row of stages, each written before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.byte_bpe import encode_documents
from wardflow.llm.decontamination import find_benchmark_items
from wardflow.llm.line_dedup import remove_repeated_lines
from wardflow.llm.near_duplicates import near_duplicate_groups
from wardflow.llm.toxicity import fit_toxicity, score_toxicity
from wardflow.session import written


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Documents without text stay."""
    model = fit_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, score_toxicity(docs, model).where("score >= 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that stand in an earlier place of the corpus, and documents of which nothing else is left."""
    cleaned = remove_repeated_lines(docs.select("doc_id", "text").dropDuplicates(["doc_id"])).where("n_removed > 0")
    cleaned = cleaned.select("doc_id", F.col("text").alias("left_text"))
    changed = F.col("left_text").isNotNull()
    text = F.when(changed, F.col("left_text")).otherwise(F.col("text"))
    joined = docs.join(cleaned, "doc_id", "left").where(~changed | (F.trim("left_text") != ""))
    size = F.when(changed, F.char_length("left_text").cast("bigint")).otherwise(F.col("n_chars"))
    return joined.withColumns({"text": text, "n_chars": size}).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near copies."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    return _without(docs, find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: ``doc_id``, ``n_tokens``, ``ids``, and ``text`` as decoded from the ids."""
    decoded = encode_documents(docs, decode=True)
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each stage rereads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
