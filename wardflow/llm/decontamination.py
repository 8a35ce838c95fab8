"""Benchmark items inside documents: edit embedding of windows, bit-sampling tables, exact edit verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.arrow_text import text_blocks, utf8_buffer
from wardflow.llm.edit_embedding import sampled_keys, shared_bits
from wardflow.llm.shingles import SpanHashes

#: Shorter items would match by chance if edited; only verbatim copies between word boundaries count.
LEAST_BYTES = 32

#: Most bytes of benchmark text that one pass over the documents looks for; more items take more passes.
BLOCK_BYTES = 2_000_000

#: Hash tables, and bytes that each samples from an embedding.
TABLES, SAMPLED = 6, 18


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where the first such part ends.

    Works on all rows of the distance table at once, as bits of one number.
    """
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    least, end = distance, 0
    for j, c in enumerate(text, 1):
        equal = places.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        more, less = down | ~(across | up) & full, up & across
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        diagonal = equal | down
        up, down = less | ~(diagonal | more) & full, more & diagonal
        if distance < least:
            least, end = distance, j
    return least, end


def _sample_steps(steps: int) -> np.ndarray:
    """The steps that each table samples: from the first half of the walk up to the whole of it.

    An edit disturbs only what comes after it, so early samples find windows that are edited late.
    """
    rng = np.random.default_rng(7)
    spans = [steps * (TABLES + k + 1) // (2 * TABLES) for k in range(TABLES)]
    return np.array([np.sort(rng.choice(span, SAMPLED, replace=False)) for span in spans])


class ItemIndex:
    """Bit-sampling tables over every window of a block of items.

    Windows are 16 bytes long for items under 64 bytes and 32 bytes for all others, and a document's windows
    lie as far apart. So a copy of an item always holds a whole window of the document, at whatever place
    it starts, and a long one holds many, of which some are likely to be free of edits.
    """

    def __init__(self, items: list[str], similarity: float):
        self.items, self.similarity = items, similarity
        self.classes = []
        raw = [text.encode() for text in items]
        for window in (16, 32):
            members = [k for k, r in enumerate(raw) if (len(r) < 64) == (window == 16)]
            if not members:
                continue
            steps = 2 * window
            bits, samples = shared_bits(steps), _sample_steps(steps)
            data = np.frombuffer(b"".join(raw[k] + b" " * steps for k in members), np.uint8)
            lengths = np.array([len(raw[k]) for k in members])
            begins = np.cumsum(lengths + steps) - lengths - steps
            windows = lengths - window + 1
            owner = np.repeat(np.arange(len(members)), windows)
            shift = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            keys = sampled_keys(data, begins[owner] + shift, bits, samples).ravel()
            order = np.argsort(keys, kind="stable")
            where = np.tile(np.arange(len(owner)), TABLES)[order]
            self.classes.append((window, bits, samples, keys[order], np.array(members)[owner][where], shift[where]))

    def candidates(self, data: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """Items that may start at a place of the first ``size`` bytes, as (place, item)."""
        for window, bits, samples, keys, item, shift in self.classes:
            starts = np.arange(0, size, window)
            own = sampled_keys(data, starts, bits, samples)
            low = np.searchsorted(keys, own.ravel())
            hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == own.ravel())
            counts = np.searchsorted(keys, own.ravel()[hit], "right") - low[hit]
            entry = np.repeat(low[hit] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            begin = np.repeat(starts[hit % len(starts)], counts) - shift[entry]
            yield from zip(begin.tolist(), item[entry].tolist())

    def matches(self, text: bytes, begins: list[tuple[int, int]]) -> Iterator[dict]:
        """Confirm candidates of one document by their exact edit distance; each copy of an item once."""
        done: dict[int, int] = {}
        for begin, k in sorted(begins):
            item = self.items[k]
            size, most = len(item.encode()), int(len(item) * (1 - self.similarity))
            if begin < done.get(k, -size):
                continue
            low = max(0, begin - most)
            part = text[low : begin + size + most].decode(errors="ignore")
            distance, end = best_match(item, part)
            if distance <= most:
                stop = low + len(part[:end].encode())
                done[k] = stop - size // 2
                yield {"item": item, "end": stop, "distance": distance}


def word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a word may start or end before each byte, and after the last one.

    Chinese and Japanese set no spaces, so there every character has a boundary on both sides.
    """
    word = _WORD[data]
    following = np.append(data[1:], 0)
    marks = (data == 0xE2) & (following <= 0x81) | (data >= 0xE3) & (data <= 0xE9)
    for lead, size in ((np.flatnonzero(data == 0xC2), 2), (np.flatnonzero(marks), 3)):  # C2, E2 80 and E2 81: punctuation
        for k in range(size):
            word[lead + k] = False
    inside = np.append(False, word) & np.append(word, False)
    inside[offsets] = False
    return ~inside


_WORD = np.array([b >= 128 or chr(b).isalnum() or chr(b) == "_" for b in range(256)])


class ShortItems:
    """Verbatim copies of short items, by hashes of all stretches of their lengths between word boundaries."""

    def __init__(self, items: list[str]):
        self.items = {text.encode(): text for text in items}
        self.hashes = {}
        for size in {len(raw) for raw in self.items}:
            own = np.frombuffer(b"".join(raw for raw in self.items if len(raw) == size), np.uint8)
            starts = np.arange(0, len(own), size)
            self.hashes[size] = SpanHashes(own).of(starts, starts + size)

    def copies(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, str, int]]:
        """Each copy as (number of the text, item, end in that text)."""
        if not self.items or not len(data):
            return
        boundary, hashes = word_boundaries(data, offsets), SpanHashes(data)
        places = np.flatnonzero(boundary[:-1])
        texts = np.searchsorted(offsets, places, "right") - 1
        for size, wanted in self.hashes.items():
            fits = places + size <= offsets[texts + 1]
            starts, own = places[fits], texts[fits]
            near = boundary[starts + size]
            starts, own = starts[near], own[near]
            hit = np.isin(hashes.of(starts, starts + size), wanted)
            for start, text in zip(starts[hit].tolist(), own[hit].tolist()):
                item = self.items.get(data[start : start + size].tobytes())
                if item is not None:
                    yield text, item, start + size - int(offsets[text])


def find_benchmark_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Find every copy of a benchmark item in whole documents, also edited ones.

    A copy is a part of a document whose edit distance from the item is at most ``1 - similarity`` of the
    item's length. Returns ``doc_id``, ``item_id``, ``end`` (where the copy ends, in bytes of the UTF-8 text)
    and ``distance``, one row for each copy and item; items of equal text are all reported, a missing ``item_id``
    as null. ``items`` has ``item_id`` and ``text``. Null texts and blank
    items match nothing. Items under 32 bytes match verbatim only, and between word boundaries. Windows are compared without regard to the case of A-Z, distances with it.

    The items are looked for in blocks of bounded size, one pass over the documents each.
    """
    known = items.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
    known = known.where(F.trim("text") != "").distinct()
    wanted = known.select("text").distinct()
    blocks = int(wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    part = F.pmod(F.xxhash64("text"), F.lit(blocks))
    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    found = "doc_id bigint, item string, `end` bigint, distance int"

    def scan(block: int) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(sorted(r.text for r in wanted.where(part == block).collect()))

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex([item for item in shared.value if len(item.encode()) >= LEAST_BYTES], similarity)
            short = ShortItems([item for item in shared.value if len(item.encode()) < LEAST_BYTES])
            for batch in batches:
                data, offsets = utf8_buffer(batch.column(1))
                ids = batch.column(0).to_pylist()
                rows = []
                for first, last in text_blocks(offsets):
                    low, high = int(offsets[first]), int(offsets[last])
                    for doc, item, end in short.copies(data[low:high], offsets[first : last + 1] - low):
                        rows.append({"doc_id": ids[first + doc], "item": item, "end": end, "distance": 0})
                    padded = np.concatenate((data[low:high], np.full(1 << 16, 32, np.uint8)))
                    near: dict[int, set[tuple[int, int]]] = {}
                    for begin, k in index.candidates(padded, high - low):
                        middle = min(max(begin + len(index.items[k]) // 2, 0), high - low - 1)
                        doc = int(np.searchsorted(offsets, low + middle, "right")) - 1
                        near.setdefault(doc, set()).add((begin + low - int(offsets[doc]), k))
                    for doc, begins in sorted(near.items()):
                        text = data[offsets[doc] : offsets[doc + 1]].tobytes()
                        rows += [{"doc_id": ids[doc]} | m for m in index.matches(text, list(begins))]
                if rows:
                    yield pa.RecordBatch.from_pylist(
                        rows,
                        pa.schema([("doc_id", "int64"), ("item", "string"), ("end", "int64"), ("distance", "int32")]),
                    )

        return columns.mapInArrow(match, found)

    copies = reduce(DataFrame.union, map(scan, range(blocks)))
    return copies.join(known.withColumnRenamed("text", "item"), "item").select("doc_id", "item_id", "end", "distance")
