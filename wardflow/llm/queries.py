"""Training-data jobs over a folder of Parquet tables, each a function of the session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.byte_bpe import encoding_digests
from wardflow.llm.decontamination import find_benchmark_items
from wardflow.llm.line_dedup import remove_repeated_lines
from wardflow.llm.language_id import fit_languages, label_languages
from wardflow.llm.near_duplicates import near_duplicate_groups
from wardflow.llm.personal_data import find_personal_data
from wardflow.llm.resharding import reshard
from wardflow.llm.token_files import read_token_files, write_token_files
from wardflow.llm.toxicity import fit_toxicity, score_toxicity
from wardflow.llm.url_rules import judge_urls
from wardflow.session import scratch_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 85 per cent of their three-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), words=3, percent=85)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary, decode the ids, and digest both."""
    return encoding_digests(_table(spark, folder, "documents"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to compact files, read them back, and digest them."""
    target = scratch_folder(spark, "token_files")
    write_token_files(_table(spark, folder, "documents"), target)
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _held_out() -> Column:
    """Whether a document takes no part in fitting: one in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model that has not seen the held-out labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~_held_out())))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find every copy of a benchmark item in the documents, with its edit distance."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines from the documents that stand in an earlier place of the corpus, equal or slightly edited."""
    return remove_repeated_lines(_table(spark, folder, "documents"))


#: Sites and sections that a crawl keeps or leaves out.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Decide for every page by its URL whether the crawl keeps it."""
    return judge_urls(_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def resharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Grow the corpus from 12 shards by text hash to 16 of equal bytes, and list where each document lies."""
    old = F.pmod(F.crc32(F.coalesce("text", F.lit("")).cast("binary")), F.lit(12))
    moved = reshard(_table(spark, folder, "documents"), old, 12, 16, scratch_folder(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    digests = moved.withColumns({"size": F.octet_length(text).cast("bigint") + 1, "text_crc32": F.crc32(text.cast("binary"))})
    return digests.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count the personal data of every document by kind, and list where all of it stands."""
    found = find_personal_data(_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.concat("base", "added")).alias("spans")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Tell the language of every document with a model that has not seen the held-out quarter."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = label_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")
