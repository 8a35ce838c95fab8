"""Convert values to the types documents carry: decimals as doubles, times as ISO-8601 text.

A timestamp prints as ``YYYY-MM-DDTHH:MM:SS``, with a six-digit fraction
only when it is not zero; a date as ``YYYY-MM-DD``. The schema is walked
once and every conversion is a column expression, nested arrays and
structs included, so it runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DateType, DecimalType, StructType, TimestampNTZType, TimestampType


def iso_timestamp(ts: Column) -> Column:
    """ISO-8601 text of a timestamp; the fraction is printed only when non-zero."""
    seconds = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(ts, "SSSSSS")
    return F.when(fraction == "000000", seconds).otherwise(F.concat(seconds, F.lit("."), fraction))


def _needs_conversion(dtype: DataType) -> bool:
    if isinstance(dtype, (DecimalType, DateType, TimestampType, TimestampNTZType)):
        return True
    if isinstance(dtype, ArrayType):
        return _needs_conversion(dtype.elementType)
    if isinstance(dtype, StructType):
        return any(_needs_conversion(f.dataType) for f in dtype.fields)
    return False


def convert_value(value: Column, dtype: DataType) -> Column:
    """``value`` of type ``dtype`` converted for documents, recursively."""
    if not _needs_conversion(dtype):
        return value
    if isinstance(dtype, DecimalType):
        return value.cast("double")
    if isinstance(dtype, DateType):
        return F.date_format(value, "yyyy-MM-dd")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return iso_timestamp(value)
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda e: convert_value(e, dtype.elementType))
    fields = [convert_value(value[f.name], f.dataType).alias(f.name) for f in dtype.fields]
    return F.when(value.isNull(), F.lit(None)).otherwise(F.struct(*fields))


def to_document_types(df: DataFrame) -> DataFrame:
    """``df`` with every decimal, date and timestamp, at any depth, converted for documents."""
    return df.select([convert_value(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])
