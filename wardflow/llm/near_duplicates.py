"""Near-duplicate documents: SuperMinHash signatures, banding, verification on full sets, union-find."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.components import bucket_links, comparison_blocks, component_roots
from wardflow.llm.shingles import band_keys, shingle_sets, signatures
from wardflow.session import written

#: Most documents and shingles that one task compares with each other at once.
BLOCK_DOCUMENTS = 2048
BLOCK_SHINGLES = 1_000_000


def signed_sets(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """Per document: the size of its shingle set, a digest of the set, and one key for each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                sets = list(shingle_sets(part.column(1), words))
                keys = band_keys(signatures(sets, bands * rows), bands, rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                        pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * bands, keys.ravel()),
                    ],
                    ["doc_id", "n_shingles", "set_id", "keys"],
                )

    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return columns.mapInArrow(sign, "doc_id bigint, n_shingles bigint, set_id binary, keys array<bigint>")


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group sets of which a chain of links connects the members: the position of each one's group leader.

    Two sets are linked if 100 * intersection >= percent * union. A search
    from each set not yet reached counts its intersection with all others in one pass.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marks = np.zeros(codes.max() + 1, np.int64)
    leader = np.full(len(sets), -1)
    for i in range(len(sets)):
        if leader[i] >= 0:
            continue
        leader[i] = i
        reached = [i]
        while reached:
            a = reached.pop()
            own = codes[starts[a] : starts[a] + sizes[a]]
            marks[own] = 1
            shared = np.add.reduceat(marks[codes], starts)
            marks[own] = 0
            near = (100 * shared >= percent * (sizes + sizes[a] - shared)) & (leader < 0)
            leader[near] = i
            reached += np.flatnonzero(near).tolist()
    return leader


def _verified(candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join the truly similar documents of each block."""

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id").combine_chunks()
        ids = table.column("doc_id").to_numpy()
        sets = [s for chunk in table.column("text").chunks for s in shingle_sets(chunk, words)]
        leader = link_sets(sets, percent)
        member = leader != np.arange(len(ids))
        return pa.table({"a": ids[member], "b": ids[leader[member]]})

    return candidates.groupBy("group", "left", "right").applyInArrow(link, "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 21, rows: int = 6
) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` per cent or more.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that a chain of links reaches, its own included) and ``kept``
    (whether that is its own). Texts that are null, empty or blank have no shingles and are linked with
    nothing. ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.

    Documents with equal sets are one candidate from the start, however many
    there are. Documents sharing a band key form a candidate group. One task then compares the full
    sets of a group; a group beyond the block sizes is dealt out by pairs of blocks,
    so that no task holds more than two blocks and no pair is left out. At 80 per cent the default
    bands miss about one pair in 600, at 85 per cent one in 20,000.
    """
    signed = written(signed_sets(docs, words, bands, rows), "signed")
    filled = signed.where("n_shingles > 0")
    unique = written(
        filled.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size")), "unique"
    )
    firsts = filled.join(unique, F.col("doc_id") == F.col("first_id"), "left_semi")
    keyed = firsts.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    grouped = component_roots(bucket_links(keyed))
    sizes = unique.select(F.col("first_id").alias("id"), "size")
    tasks = comparison_blocks(grouped, sizes, BLOCK_DOCUMENTS, BLOCK_SHINGLES).withColumnRenamed("id", "doc_id")
    pairs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).join(tasks, "doc_id")
    roots = component_roots(_verified(pairs, words, percent))

    named = written(
        unique.join(roots, F.col("first_id") == F.col("id"), "left").select(
            "set_id", F.coalesce("root", "first_id").alias("component_id")
        ),
        "named",
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
