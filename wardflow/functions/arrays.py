"""Null-safe counting over the nested arrays of patient documents.

Documents come in two shapes: the loader shape stores an empty array for a
parent without children, the export shape stores NULL. Every count here
treats a NULL array as empty, so questions give the same answer on both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def element_count(arr: Column) -> Column:
    """Number of elements of ``arr`` as a bigint; NULL counts 0."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("bigint")


def nested_count(admissions: Column, child: str) -> Column:
    """Total elements of ``child`` arrays across all admissions; NULL arrays count 0.

    The child field is taken out of the admissions first, so a stored
    collection is read for that field only (nested column pruning).
    """
    total = F.aggregate(
        admissions.getField(child),
        F.lit(0).cast("bigint"),
        lambda acc, arr: acc + element_count(arr),
    )
    return F.coalesce(total, F.lit(0).cast("bigint"))


def null_count(values: Column) -> Column:
    """Number of NULL elements of an array; a NULL array counts 0."""
    return element_count(F.filter(values, lambda v: v.isNull()))


def nested_null_count(admissions: Column, child: str, field: str) -> Column:
    """NULL ``field`` values across the ``child`` elements of all admissions."""
    total = F.aggregate(
        admissions.getField(child),
        F.lit(0).cast("bigint"),
        lambda acc, arr: acc + null_count(F.transform(arr, lambda e: e[field])),
    )
    return F.coalesce(total, F.lit(0).cast("bigint"))


def first_element(arr: Column) -> Column:
    """The first element of ``arr``, or NULL when it is empty or NULL."""
    return F.try_element_at(arr, F.lit(1))
