"""Rank clinical notes by how relevant they are to some search words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.session import written

#: A word is a longest run of letters and digits of any script.
WORD = r"([\p{L}\p{Nd}]+)"


def _occurrences(text: Column, word: str) -> Column:
    """How often ``word`` is a whole word of ``text``. Texts that don't hold it at all are not taken apart."""
    whole = F.size(F.filter(F.regexp_extract_all(text, F.lit(WORD)), lambda w: F.lower(w) == word))
    return F.when(F.contains(F.lower(text), F.lit(word)), whole).otherwise(0)


def search_notes(notes: DataFrame, words: Sequence[str] = ("chest", "pain"), k: int = 10) -> DataFrame:
    """The ``k`` notes most relevant to ``words``, best first, ties by the smaller ``row_id``.

    Case doesn't matter and repeated search words count once. The score (BM25 with k1 = 1.2 and b = 0.75) is higher the rarer a
    word is among all notes, the more often a note holds it, and the shorter the note is. Notes without text take no part,
    rows delivered twice count once, and notes with none of the words are never returned.
    """
    spark = notes.sparkSession
    sought = [r.w for r in spark.createDataFrame([(w,) for w in dict.fromkeys(words)], "w string").select(F.lower("w").alias("w")).distinct().collect()] if words else []
    counts = [_occurrences(F.col("text"), word).alias(f"f{i}") for i, word in enumerate(sought)]
    kept = ["row_id", "subject_id", "hadm_id", "category"]
    # Texts are read once; what follows works on a few numbers for each note.
    size = F.regexp_count("text", F.lit(WORD)).alias("size")
    counted = written(notes.filter(F.col("text").isNotNull()).select(*kept, size, *counts).distinct(), "word_counts")
    holding = [F.count_if(F.col(f"f{i}") > 0) for i in range(len(sought))]
    n, mean, *found = counted.agg(F.count("*"), F.avg("size"), *holding).first()
    score = F.lit(0.0)
    for i in range(len(sought)):
        f = F.col(f"f{i}")
        rarity = F.log(F.lit(1 + (n - found[i] + 0.5) / (found[i] + 0.5)))
        length = 1.2 * (0.25 + 0.75 * F.col("size") / F.lit(float(mean or 1) or 1.0))
        score = score + F.when(f > 0, rarity * 2.2 * f / (f + length)).otherwise(0.0)
    any_word = F.greatest(F.lit(0), F.lit(0), *[F.col(f"f{i}") for i in range(len(sought))]) > 0
    return counted.filter(any_word).select(*kept, score.alias("score")).orderBy(F.desc("score"), "row_id").limit(k)


SEARCH_NOTES_SQL = r"""
WITH notes AS (SELECT DISTINCT row_id, subject_id, hadm_id, category, text FROM noteevents WHERE text IS NOT NULL),
counted AS (
    SELECT *, list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words FROM notes
), f AS (
    SELECT row_id, subject_id, hadm_id, category, len(words) AS l,
           len(list_filter(words, lambda w: w = 'chest')) AS f1, len(list_filter(words, lambda w: w = 'pain')) AS f2 FROM counted
), s AS (
    SELECT count(*) AS n, avg(l) AS m, count(*) FILTER (f1 > 0) AS n1, count(*) FILTER (f2 > 0) AS n2 FROM f
)
SELECT row_id, subject_id, hadm_id, category,
       ln(1 + (n - n1 + 0.5) / (n1 + 0.5)) * 2.2 * f1 / (f1 + 1.2 * (0.25 + 0.75 * l / m))
     + ln(1 + (n - n2 + 0.5) / (n2 + 0.5)) * 2.2 * f2 / (f2 + 1.2 * (0.25 + 0.75 * l / m)) AS score
FROM f, s WHERE f1 + f2 > 0 ORDER BY score DESC, row_id LIMIT 10
"""
