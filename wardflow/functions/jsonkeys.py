"""Raw JSON helpers that keep the difference between an absent key and a null value.

Typed parsing maps both to NULL, yet the loaders default some absent keys
(a missing flag means 0) while an explicit null stays NULL, and the
required-key check counts only absent keys. These helpers therefore work
on the raw text: parsing an object into a string field keeps its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILFAST = {"mode": "FAILFAST"}


def present_keys(obj: Column) -> Column:
    """The top-level keys of a JSON object text; NULL when it is not an object."""
    return F.json_object_keys(obj)


def has_key(keys: Column, key: str) -> Column:
    """True when ``key`` is among ``keys`` (a key whose value is null counts as present)."""
    return F.coalesce(F.array_contains(keys, key), F.lit(False))


def raw_elements(obj: Column, key: str, strict: bool = False) -> Column:
    """The elements of array ``key`` of a JSON object text, each as raw JSON text.

    An absent or null array gives NULL. With ``strict`` malformed text fails
    the job instead of reading as NULL.
    """
    return F.from_json(obj, f"`{key}` array<string>", FAILFAST if strict else {})[key]


def object_elements(df: DataFrame, obj: str, key: str) -> DataFrame:
    """One row per object element of array ``key`` of the JSON text column ``obj``, as ``obj``."""
    exploded = df.select(F.explode(raw_elements(F.col(obj), key)).alias("obj"))
    return exploded.filter(present_keys(F.col("obj")).isNotNull())
