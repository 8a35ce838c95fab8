"""Repeated lines across documents, also slightly edited ones, by a segment-partition edit join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.arrow_text import mix64, text_blocks, utf8_buffer
from wardflow.llm.components import comparison_blocks, component_roots
from wardflow.llm.shingles import SpanHashes
from wardflow.session import written

#: Lines are the same if so many edits of single bytes turn one into the other.
EDITS = 2

#: Shorter lines (in bytes) are left alone: they are headings, list marks and the like.
LEAST_BYTES = 20

#: Shorter lines may differ by one edit only, so that their segments have ten bytes at least.
SHORT_BYTES, SHORT_EDITS = 40, 1

#: Most lines and bytes that one task compares with each other at once.
BLOCK_LINES, BLOCK_BYTES = 4096, 8_000_000

#: Bytes of text that are hashed at a time. Hashing any stretch of them takes about fifty times as much memory.
HASHED_BYTES = 1 << 18

_U = np.uint64


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each line of each text starts and ends; line feeds belong to no line."""
    edge = np.concatenate((np.flatnonzero(data == 10) + 1, offsets[:-1]))
    edge.sort()
    ends = np.concatenate((np.flatnonzero(data == 10), offsets[1:]))
    ends.sort()
    return edge, ends


def segment_keys(hashes: SpanHashes, starts: np.ndarray, sizes: np.ndarray, edits: int, short_edits: int) -> Iterator[tuple]:
    """Index and probe keys of lines: ``(line positions, keys)``.

    If the shorter of two lines has less than ``SHORT_BYTES`` bytes, they may differ by ``short_edits``, else by ``edits``.
    """
    for low, high, most in ((0, SHORT_BYTES, short_edits), (SHORT_BYTES, np.iinfo(np.int64).max, edits)):
        own = np.flatnonzero((sizes >= low) & (sizes - most < high))
        for lines, keys in _class_keys(hashes, starts[own], sizes[own], most, low, high):
            yield own[lines], keys


def _class_keys(hashes: SpanHashes, starts: np.ndarray, sizes: np.ndarray, edits: int, low: int, high: int) -> Iterator[tuple]:
    """Index and probe keys of lines: ``(line positions, keys)``, the index keys of all lines first.

    Only pairs whose shorter line has ``low`` to ``high - 1`` bytes share keys.

    A line is cut into ``edits + 1`` segments. If ``edits`` edits turn it into a line as long or longer, at least one
    segment is unchanged in that line, at a place shifted by no more than the edits before or after
    it allow. A longer line therefore probes, for each shorter length in reach and each
    segment, just these places.
    """
    parts = edits + 1
    lines = np.arange(len(starts))
    for less in [None, *range(edits + 1)]:  # None: the line's own segments; else it probes for lines so much shorter
        length = sizes - (less or 0)
        for part in range(parts):
            base, longer = length // parts, length % parts
            at = part * base + np.maximum(0, part - (parts - longer))
            size = base + (part >= parts - longer)
            salt = mix64((length * parts + part).astype(np.uint64))
            first = 0 if less is None else max(-part, less - (edits - part))
            last = 0 if less is None else min(part, less + (edits - part))
            for shift in range(first, last + 1):
                begin = at + shift
                fits = (begin >= 0) & (begin + size <= sizes) & (length >= low) & (length < high)
                if less == 0 and shift == 0:
                    continue  # the line's own segment, which is in the index
                s = (starts + begin)[fits]
                yield lines[fits], mix64(hashes.of(s, s + size[fits]) ^ salt[fits])


def edits_within(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether at most ``most`` edits turn one byte string into the other.

    After the common start and end are cut off, the columns of the distance table are taken one by one. Only the
    ``2 * most + 1`` cells around the diagonal count; each column's differences are the bits of two numbers.
    """
    if len(a) < len(b):
        a, b = b, a
    gap = len(a) - len(b)
    if gap > most:
        return False
    differ = np.flatnonzero(a[: len(b)] != b)
    start = int(differ[0]) if len(differ) else len(b)
    differ = np.flatnonzero(a[start:][::-1][: len(b) - start] != b[start:][::-1])
    stop = int(differ[0]) if len(differ) else len(b) - start
    a, b = a[start : len(a) - stop].tobytes(), b[start : len(b) - stop].tobytes()
    places: dict[int, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i + most
    full, top = (1 << 2 * most + 1) - 1, 1 << 2 * most
    down = (1 << most + 1) - 1  # cells less by one than the cell above; before the texts, all is equal
    up = full ^ down
    goal, distance = 1 << most + gap, gap
    for j, c in enumerate(b):
        up, down = up >> 1 | top, down >> 1
        equal = places.get(c, 0) >> j & full
        same = (((equal & up) + up) ^ up) | equal | down  # cells equal to their upper left neighbour
        right_more, right_less = (down | ~(same | up)) << 1 | 1, (same & up) << 1
        up, down = (right_less | ~(same | right_more)) & full, same & right_more & full
        distance += not same & goal
        if distance > 2 * most:
            return False
    return distance <= most


def link_lines(texts: list[bytes], edits: int, short_edits: int | None = None) -> np.ndarray:
    """Group lines that a chain of links within ``edits`` edits connects: the position of each one's leader.

    Links of a line under ``SHORT_BYTES`` bytes may be held to fewer, ``short_edits``.
    """
    leader = np.arange(len(texts))
    short_edits = edits if short_edits is None else short_edits

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    def join(run: list[int]) -> None:
        for n, i in enumerate(run):
            for j in run[:n]:
                a, b = find(i), find(j)
                most = short_edits if min(len(texts[i]), len(texts[j])) < SHORT_BYTES else edits
                if a != b and edits_within(arrays[i], arrays[j], most):
                    leader[max(a, b)] = min(a, b)

    arrays = [np.frombuffer(t, np.uint8) for t in texts]
    if len(texts) <= 8:  # comparing so few is cheaper than finding their common segments
        join(list(range(len(texts))))
        return np.array([find(i) for i in range(len(texts))])
    sizes = np.array(list(map(len, texts)))
    hashes = SpanHashes(np.concatenate(arrays), _EXACT)
    lines, keys = map(np.concatenate, zip(*segment_keys(hashes, np.cumsum(sizes) - sizes, sizes, edits, short_edits)))
    order = np.lexsort((lines, keys))
    lines, keys = lines[order], keys[order]
    bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    for low, high in zip(bounds[:-1][np.diff(bounds) > 1].tolist(), bounds[1:][np.diff(bounds) > 1].tolist()):
        join(np.unique(lines[low:high]).tolist())
    return np.array([find(i) for i in range(len(texts))])


#: Hash codes that keep A-Z and a-z apart.
_EXACT = mix64(np.arange(1, 257, dtype=np.uint64) * _U(0x8CB92BA72F3D8DD7))


def _places(docs: DataFrame) -> DataFrame:
    """Every line of some length: its hash, document and position."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_buffer(batch.column(1))
            for first, last in text_blocks(offsets, HASHED_BYTES):
                low = offsets[first]
                own, at = data[low : offsets[last]], offsets[first : last + 1] - low
                starts, ends = line_spans(own, at)
                begin = np.concatenate(([0], np.cumsum(_line_counts(own, at))))
                doc = np.repeat(np.arange(first, last), np.diff(begin))
                number = np.arange(len(starts)) - begin[doc - first]
                long = ends - starts >= LEAST_BYTES
                line = SpanHashes(own, _EXACT).of(starts[long], ends[long]).view(np.int64)
                sizes = (ends - starts)[long]
                columns = [pa.array(line), batch.column(0).take(pa.array(doc[long])), pa.array(number[long]), pa.array(sizes)]
                yield pa.RecordBatch.from_arrays(columns, ["line", "doc_id", "number", "size"])

    return docs.mapInArrow(places, "line bigint, doc_id bigint, number bigint, size bigint")


def _line_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(data == 10), offsets)) + 1


class BitField:
    """A fixed 2 MB of bits over hashed ids. It keeps most rows that cannot match out of a shuffle, and loses none that can."""

    SIZE = 1 << 24

    def __init__(self, ids: DataFrame):
        bit = F.pmod(F.col(ids.columns[0]), F.lit(self.SIZE)) + 1
        fields = ids.groupBy(F.bitmap_bucket_number(bit).alias("k")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
        )
        bits = np.zeros(self.SIZE // 8, np.uint8)
        for row in fields.collect():  # 512 rows of 4 kB at most
            bits[(row.k - 1) * 4096 : row.k * 4096] = np.frombuffer(row.bits, np.uint8)
        self.shared = ids.sparkSession.sparkContext.broadcast(bits)

    def holds(self, ids: np.ndarray) -> np.ndarray:
        place = ids % self.SIZE
        return (self.shared.value[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _long_lines(column: pa.Array) -> Iterator[tuple]:
    """The different lines that may match edited ones, for each block of texts.

    Yields the block's bytes, hashes of its stretches, and the hash, start and size of each line.
    """
    data, offsets = utf8_buffer(column)
    for first, last in text_blocks(offsets, HASHED_BYTES):
        own = data[offsets[first] : offsets[last]]
        starts, ends = line_spans(own, offsets[first : last + 1] - offsets[first])
        long = ends - starts >= LEAST_BYTES
        hashes = SpanHashes(own, _EXACT)
        line, at = np.unique(hashes.of(starts[long], ends[long]), return_index=True)
        yield own, hashes, line.view(np.int64), starts[long][at], (ends - starts)[long][at]


def _keys(docs: DataFrame, edits: int, wanted: BitField | None = None) -> DataFrame:
    """Index and probe keys of all lines that may match edited ones, or those that ``wanted`` may hold."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, line, starts, sizes in _long_lines(batch.column(0)):
                found = zip(*segment_keys(hashes, starts, sizes, edits, min(edits, SHORT_EDITS)))
                which, key = map(np.concatenate, found)
                key, ids = key.view(np.int64), line[which]
                if wanted:
                    near = wanted.holds(key)
                    key, ids = key[near], ids[near]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(key)], ["id", "key"])

    return docs.select("text").mapInArrow(keys, "id bigint, key bigint")


def _candidate_links(docs: DataFrame, edits: int) -> DataFrame:
    """Tie lines that share a key to the least of them.

    Nearly all keys have one line. Of those with two, the least and the greatest line make the link; only keys with more
    rows are looked up a second time.
    """
    ends = _keys(docs, edits).repartition("key").groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("a"), F.count("*").alias("n"))
    shared = written(ends.where("a > b"), "keys")
    many = shared.where("n > 2").select("key", "b")
    more = _keys(docs, edits, BitField(many)).join(many, "key").where("id > b").select("id", "b")
    return shared.select("a", "b").union(more)


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of wanted lines."""
    field = BitField(wanted)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, _, line, starts, sizes in _long_lines(batch.column(0)):
                near = np.flatnonzero(field.holds(line))
                raw = [data[a : a + n].tobytes() for a, n in zip(starts[near].tolist(), sizes[near].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(line[near]), pa.array(raw, pa.binary())], ["id", "line"])

    return docs.select("text").mapInArrow(texts, "id bigint, line binary").groupBy("id").agg(F.first("line").alias("line"))


def _edited(docs: DataFrame, places: DataFrame, edits: int) -> DataFrame:
    """Groups of different lines within ``edits`` edits, as ``(id, root)``."""
    grouped = component_roots(_candidate_links(docs, edits))
    sizes = places.select(F.col("line").alias("id"), "size").distinct()
    tasks = written(comparison_blocks(grouped, sizes, BLOCK_LINES, BLOCK_BYTES), "tasks")

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table.column("id").to_numpy()
        leader = link_lines(table.column("line").to_pylist(), edits, min(edits, SHORT_EDITS))
        member = leader != np.arange(len(ids))
        return pa.table({"a": ids[member], "b": ids[leader[member]]})

    pairs = _texts(docs, tasks.select("id")).join(tasks, "id")
    return component_roots(pairs.groupBy("group", "left", "right").applyInArrow(link, "a bigint, b bigint"))


def remove_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Keep each line only where it first occurs in the corpus, by document id and position.

    Lines of 20 bytes and more count as repeated if they are equal, or if a chain of lines connects them that differ
    by ``edits`` edits at most, or by one where a line has less than 40 bytes. Returns ``doc_id``, ``text`` without the repeated lines,
    ``n_lines`` and ``n_removed``, one row for each row of ``docs``. A null text stays null and has no lines. Rows with the
    same ``doc_id`` count as one document; those without one keep their lines.
    Lines are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    places = written(_places(docs.where("text is not null")), "lines")
    roots = _edited(docs, places, edits)
    first = F.min(F.struct("doc_id", "number")).alias("first")
    lines = places.where("doc_id is not null").groupBy("line").agg(first, F.count("*").alias("n"))
    classed = lines.join(roots.withColumnRenamed("id", "line"), "line", "left").withColumn(
        "root", F.coalesce("root", "line")
    )
    kept = classed.groupBy("root").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1").drop("n")
    repeated = written(classed.select("line", "root").join(written(kept, "kept"), "root").select("line", "kept"), "repeated")
    gone = places.join(repeated, "line").where(F.struct("doc_id", "number") != F.col("kept"))
    gone = gone.groupBy("doc_id").agg(F.collect_set(F.col("number").cast("int")).alias("gone"))
    lines = F.split("text", "\n", -1)
    left = F.filter(lines, lambda _, k: ~F.array_contains("gone", k))
    return docs.join(gone, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )
