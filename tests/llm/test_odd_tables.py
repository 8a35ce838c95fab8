"""Every operator on empty tables, null and empty texts, repeated rows and columns with clashing names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardflow.llm.byte_bpe import encoding_digests
from wardflow.llm.decontamination import find_benchmark_items
from wardflow.llm.fingerprints import fingerprint_documents, group_fingerprints
from wardflow.llm.line_dedup import remove_repeated_lines
from wardflow.llm.near_duplicates import near_duplicate_groups
from wardflow.llm.personal_data import find_personal_data
from wardflow.llm.resharding import reshard
from wardflow.llm.token_files import read_token_files, write_token_files
from wardflow.llm.toxicity import fit_toxicity, score_toxicity
from wardflow.session import scratch_folder

SCHEMA = "doc_id bigint, text string, id bigint, key string, `group` int, root bigint, shard int, size int, block int"


def _toxicity(docs):
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    return score_toxicity(docs, fit_toxicity(docs, labels))


def _token_files(docs):
    folder = scratch_folder(docs.sparkSession, "test_tokens")
    write_token_files(docs, folder)
    return read_token_files(docs.sparkSession, folder)


def _items(docs):
    items = docs.sparkSession.createDataFrame([(1, None), (2, ""), (None, "an item " * 9)], "item_id bigint, text string")
    return find_benchmark_items(docs, items)


OPERATORS = {
    "fingerprints": lambda d: group_fingerprints(fingerprint_documents(d)),
    "toxicity": _toxicity,
    "near duplicates": near_duplicate_groups,
    "lines": remove_repeated_lines,
    "resharding": lambda d: reshard(d, F.lit(0), 1, 3, scratch_folder(d.sparkSession, "test_shards")),
    "byte bpe": encoding_digests,
    "token files": _token_files,
    "personal data": find_personal_data,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_are_all_kept(spark, name):
    texts = [None, "", " \n\t\n ", "a", "same text of some length here", "same text of some length here", "é漢" * 30_000, "\x00﻿"]
    rows = [(i, text, 1, "k", 2, 3, 4, 5, 6) for i, text in enumerate(texts)]
    found = OPERATORS[name](spark.createDataFrame(rows, SCHEMA)).select("doc_id").collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))


def test_odd_rows_hold_no_benchmark_items(spark):
    assert _items(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None), (2, ""), (3, "x" * 100_000), (None, "an item " * 9)]
    assert [r.doc_id for r in _items(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()] == [None]
