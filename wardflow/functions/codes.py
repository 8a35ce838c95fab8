"""Repair of raw ICD-9 diagnosis codes through the crosswalk.

Incoming codes arrive as JSON numbers that lost their leading zeros, as
strings padded with blanks or tabs, or already correct. A code is stripped
of surrounding white space and looked up in the crosswalk; an unlisted
code is kept as it is. This is deliberately not zero-padding: ``79``
becomes ``0079`` and ``866`` becomes ``00866`` only because the crosswalk
says so. Case and inner dots are never changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Leading and trailing white space: spaces, tabs, line breaks (``trim`` keeps tabs).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_code(raw: Column) -> Column:
    """The raw code text without surrounding white space; NULL stays NULL."""
    return F.regexp_replace(raw, _EDGE_SPACE, "")


def repair_codes(df: DataFrame, raw_col: str, crosswalk: DataFrame, out_col: str = "icd9_code") -> DataFrame:
    """Add ``out_col``: the crosswalk code of the stripped ``raw_col``, else the stripped code.

    The crosswalk is a fixed reference table, small enough for Spark to broadcast.
    """
    lookup = crosswalk.select(F.col("raw_code").alias("_xw_raw"), F.col("icd9_code").alias("_xw_code"))
    stripped = df.withColumn("_stripped", strip_code(F.col(raw_col)))
    joined = stripped.join(lookup, stripped["_stripped"] == lookup["_xw_raw"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_xw_code"), F.col("_stripped"))).drop(
        "_stripped", "_xw_raw", "_xw_code"
    )
