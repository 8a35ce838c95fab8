"""Connected components of a graph given as pairs of ids, without gathering any of them in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.session import written


#: Most links that a task ties at once.
LINKS = 1 << 20


def _tie(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tie all nodes that the links ``(a, b)`` connect to the least of them: the other nodes, and the least for each."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    member = root != np.arange(len(nodes))
    return nodes[member], nodes[root[member]]


def _tied(links: DataFrame) -> DataFrame:
    """Tie the links of each partition, which are in order of ``a``, as ``(a, b, foreign)``.

    ``foreign`` tells of nodes that were no ``a`` here, so other partitions may tie them to something else.
    """

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            node, root = _tie(a, b)
            return pa.RecordBatch.from_arrays([pa.array(node), pa.array(root), pa.array(~np.isin(node, a))], ["a", "b", "foreign"])

        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            size += batch.num_rows
            if size >= LINKS:
                a, b = map(np.concatenate, zip(*held))
                cut = int(np.searchsorted(a, a[-1]))  # the links of the last node may go on in the next batch
                if cut:
                    yield flush(a[:cut], b[:cut])
                held, size = [(a[cut:], b[cut:])], len(a) - cut
        if size:
            yield flush(*map(np.concatenate, zip(*held)))

    return links.mapInArrow(tie, "a bigint, b bigint, foreign boolean")


def component_roots(pairs: DataFrame) -> DataFrame:
    """Give each node of the pairs ``(a, b)`` the smallest id that it is connected with.

    Returns ``(id, root)`` for all nodes but the roots themselves. Each step brings the links of a node together, ties what they
    connect to its least id, and then ties each node to the root of its root. That halves the length of
    chains, so the number of steps grows with the logarithm of the longest one. A node with
    very many links has few left after its links are tied where they lie, before they are shuffled.
    """
    links = pairs.select(F.greatest("a", "b").cast("bigint").alias("a"), F.least("a", "b").cast("bigint").alias("b")).where("a > b")
    while True:
        near = _tied(links.sortWithinPartitions("a")).select("a", "b")
        tied = written(_tied(near.repartition("a").sortWithinPartitions("a")), "ties")
        above = tied.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("root"))
        moved = (F.col("foreign") | F.col("root").isNotNull()).alias("moved")
        links = written(tied.join(above, "b", "left").select("a", F.coalesce("root", "b").alias("b"), moved), "links")
        if not links.agg(F.max("moved")).first()[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        links = links.select("a", "b")


def bucket_links(keyed: DataFrame) -> DataFrame:
    """Tie all ids that share a key to the least of them: pairs ``(a, b)`` from rows ``(id, key)``."""
    least = keyed.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return keyed.join(written(least, "buckets"), "key").where("id > b").select(F.col("id").alias("a"), "b")


def comparison_blocks(
    grouped: DataFrame, sizes: DataFrame, most_members: int, most_size: int, spread: int = 1, few: int = 1
) -> DataFrame:
    """Deal groups out to tasks of bounded size in which every two members of a group meet.

    ``grouped`` has ``(id, root)`` as ``component_roots`` gives them, ``sizes`` has ``(id, size)``. A group beyond
    ``most_members`` or ``most_size`` is split into blocks, and its members go to all pairs of
    blocks with their own. Where comparing takes long, groups beyond ``few`` members are split into up to ``spread`` blocks
    so that several tasks share the work. Returns ``(id, group, left, right, block)``: a task is named by ``group``, ``left`` and
    ``right``, and ``block`` is the member's own.
    """
    members = grouped.union(grouped.select("root", "root").distinct()).toDF("id", "group").join(sizes, "id")
    shared = F.least(F.lit(float(spread)), F.count("*") / few)
    blocks = F.ceil(F.greatest(F.count("*") / most_members, F.sum("size") / most_size, shared)).cast("int")
    counts = written(members.groupBy("group").agg(blocks.alias("blocks")), "groups")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = members.join(counts, "group").select("id", "group", "blocks", block.alias("block"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return placed.select("*", others).select(
        "id", "group", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block"
    )
