from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from wardflow.llm.language_id import UNDETERMINED, best_path, fit_languages, label_languages

# Everyday words of four languages, put together at random into training texts made up for the test.
WORDS = {
    "en": "the house and water with which through night thing would when where should what bread think week",
    "de": "das haus und wasser mit welche durch nacht ding würde wenn wo sollte was brot denken woche schön",
    "fr": "la maison et eau avec laquelle travers nuit chose serait quand où devrait quoi pain penser semaine",
    "ru": "дом и вода который через ночь вещь было когда где должен что хлеб думать неделя красивый",
}


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(5)
    rows = [(k, " ".join(draw.choices(words.split(), k=60)), lang) for k in range(20) for lang, words in WORDS.items()]
    rows += [(100, None, "en"), (101, "no language given", None), (102, "", "en")]
    return fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))


def test_path_equals_the_best_of_all_paths():
    draw = np.random.default_rng(1)
    for _ in range(40):
        sizes = draw.integers(0, 6, 5)
        texts, penalty = np.repeat(np.arange(5), sizes), draw.uniform(0, 3)
        scores = draw.normal(size=(sizes.sum(), 3)) * 2
        path = best_path(scores, texts, 5, penalty)
        for k in range(5):
            own, chosen = scores[texts == k], path[texts == k]

            def total(way):
                return sum(own[i, lang] for i, lang in enumerate(way)) - penalty * sum(a != b for a, b in zip(way, way[1:]))

            best = max(total(way) for way in itertools.product(range(3), repeat=len(own)))
            assert total(chosen.tolist()) == pytest.approx(best)


def test_mixed_text_is_cut_where_the_language_changes(spark, model):
    parts = [("en", "When should the water think? "), ("ru", "Когда хлеб и вода! "), ("de", "Wenn das Wasser denken würde, durch welche Nacht.")]
    text = "".join(part for _, part in parts)
    row = label_languages(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), model, penalty=6).first()
    assert [s.lang for s in row.spans] == ["en", "ru", "de"]
    assert text[row.spans[1].start : row.spans[1].end] == "Когда хлеб и вода"
    assert row.lang == "de" and 0.3 < row.score < 0.6


def test_texts_without_letters_and_unknown_scripts(spark, model):
    texts = [None, "", " \n 12 — !!", "漢字", "Nacht " * 50_000, "nacht", "NACHT"]
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in enumerate(texts)], "doc_id bigint, text string, lang string, score int")
    rows = {r.doc_id: r for r in label_languages(docs, model).collect()}
    assert [rows[k].lang for k in range(3)] == [UNDETERMINED] * 3 and not any(rows[k].spans for k in range(3))
    assert rows[3].lang in model.languages and rows[3].score == 0
    assert [rows[k].lang for k in (4, 5, 6)] == ["de"] * 3 and rows[4].score == 1


def test_without_labels_every_language_is_undetermined(spark, texts):
    docs = texts(["some words"])
    model = fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert label_languages(docs, model).first()[1:3] == (UNDETERMINED, 0.0)
    assert label_languages(docs.limit(0), model).count() == 0


def test_held_out_documents_get_their_language(spark):
    docs = spark.read.parquet(data_folder("sf0.01") + "/documents.parquet")
    held_out = F.col("doc_id") % 4 == 1
    found = label_languages(docs.where(held_out), fit_languages(docs.where(~held_out))).withColumnRenamed("lang", "found")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("found") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
