"""Dense, gap-free row ids in a given order, computed without a single-partition sort.

A global ``row_number()`` window moves every row into one task, and
``monotonically_increasing_id`` leaves gaps. Instead the rows are range
partitioned and sorted on the order key, materialised in the shared
checkpoint folder (so a retried task sees exactly the same partitions),
counted per partition, and each partition's offset is the prefix sum of
the counts before it. Only the small per-partition count table is ever
gathered in one place, and it is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.session import cut_lineage

_POSITION_BITS = 33


def with_dense_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    id_col: str = "row_id",
    first_id: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``first_id, first_id + 1, ...`` in ``order``.

    ``order`` must be a total order (unique key) for the numbering to be
    reproducible. ``first_id`` may be a column, e.g. one holding a table's
    current maximum id plus one.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    located = ordered.withColumn("__rowid_part", F.spark_partition_id()).withColumn(
        "__rowid_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _POSITION_BITS)
    )
    counts = located.groupBy("__rowid_part").agg(F.count(F.lit(1)).alias("__rowid_count"))
    before = Window.orderBy("__rowid_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__rowid_part", F.coalesce(F.sum("__rowid_count").over(before), F.lit(0)).alias("__rowid_base"))
    start = first_id if isinstance(first_id, Column) else F.lit(first_id)
    numbered = located.join(F.broadcast(offsets), "__rowid_part").withColumn(
        id_col, (start + F.col("__rowid_base") + F.col("__rowid_pos")).cast("bigint")
    )
    return numbered.drop("__rowid_part", "__rowid_pos", "__rowid_base")
