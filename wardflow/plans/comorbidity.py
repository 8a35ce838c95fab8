"""Which diagnosis codes occur together on admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.session import written
from wardflow.tables import HospitalTables

#: Codes of an admission that one task pairs with its others. An admission with more is dealt out over several tasks.
SLICE = 256


def comorbid_diagnoses(t: HospitalTables, slice_size: int = SLICE) -> DataFrame:
    """Every pair of codes that some admission carries together, with ``lift``: how much more often than by chance.

    A repeated code counts once for an admission, a missing one never. Codes are compared as they stand, ``code_a`` being the
    smaller one. ``admissions`` counts those with both; with the counts A and B of each code and N admissions with any code,
    ``lift`` is admissions * N / (A * B). Titles are NULL for codes that the dictionary lacks.
    """
    carried = written(t.diagnoses_icd.filter("icd9_code is not null and hadm_id is not null").select("hadm_id", F.col("icd9_code").alias("code")).distinct(), "carried")
    sizes = carried.groupBy("hadm_id").agg(F.ceil(F.count("*") / slice_size).cast("int").alias("slices"))
    dealt = carried.join(sizes, "hadm_id")
    first = dealt.select("hadm_id", F.pmod(F.xxhash64("code"), "slices").cast("int").alias("slice"), F.col("code").alias("code_a"))
    second = dealt.select("hadm_id", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("code").alias("code_b"))
    pairs = first.join(second, ["hadm_id", "slice"]).filter("code_a < code_b")
    together = pairs.groupBy("code_a", "code_b").agg(F.count("*").alias("admissions"))
    n = sizes.count()
    codes = carried.groupBy("code").agg(F.count("*").alias("carriers")).join(
        t.d_icd_diagnoses.select(F.col("icd9_code").alias("code"), F.col("short_title").alias("title")), "code", "left"
    )
    for side in ("a", "b"):
        together = together.join(codes.toDF(f"code_{side}", f"carriers_{side}", f"title_{side}"), f"code_{side}")
    lift = F.col("admissions").cast("double") * n / (F.col("carriers_a").cast("double") * F.col("carriers_b"))
    return together.select("code_a", "code_b", "title_a", "title_b", "admissions", lift.alias("lift"))


COMORBID_DIAGNOSES_SQL = """
WITH carried AS (SELECT DISTINCT hadm_id, icd9_code AS code FROM diagnoses_icd WHERE icd9_code IS NOT NULL),
carriers AS (SELECT code, count(*) AS n FROM carried GROUP BY code),
pairs AS (
    SELECT a.code AS code_a, b.code AS code_b, count(*) AS admissions
    FROM carried a JOIN carried b ON a.hadm_id = b.hadm_id AND a.code < b.code GROUP BY ALL
)
SELECT code_a, code_b, da.short_title AS title_a, db.short_title AS title_b, admissions,
       admissions::DOUBLE * (SELECT count(DISTINCT hadm_id) FROM carried) / (ca.n::DOUBLE * cb.n) AS lift
FROM pairs JOIN carriers ca ON ca.code = code_a JOIN carriers cb ON cb.code = code_b
LEFT JOIN d_icd_diagnoses da ON da.icd9_code = code_a LEFT JOIN d_icd_diagnoses db ON db.icd9_code = code_b
"""
