"""Document fingerprints: samples of a random-walk edit embedding, compared slot by slot."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.arrow_text import mix64, text_blocks, utf8_buffer
from wardflow.llm.components import bucket_links, comparison_blocks, component_roots
from wardflow.llm.edit_distance import near_texts
from wardflow.llm.edit_embedding import shared_bits
from wardflow.llm.line_dedup import BitField
from wardflow.session import written

#: Samples of one fingerprint, a byte each.
SLOTS = 128

#: The random bits of a walk are made for so many steps at a time.
STEPS = 8192

#: So few walks are quicker one by one than side by side.
FEW = 40

#: Fingerprints share a bucket if all slots of one of so many bands are equal.
BANDS, BAND_SLOTS = 21, 6

#: Most texts and bytes that one task compares with each other at once.
BLOCK_TEXTS, BLOCK_BYTES = 4096, 32_000_000

#: Groups of more than so many texts are compared by several tasks, in so many blocks.
FEW_TEXTS, SPREAD = 100, 8

_U = np.uint64


@lru_cache(maxsize=16)
def _bits(part: int) -> np.ndarray:
    """The shared bits of the ``STEPS`` steps from ``part * STEPS`` on."""
    return shared_bits(STEPS, seed=part)


@cache
def _sampled_steps() -> np.ndarray:
    """For each slot, ascending steps of which the last one within an embedding is its sample.

    That step is evenly spread over an embedding of any length, and embeddings of similar length mostly share it.
    So texts of different length stay comparable: the steps are the places of new lows in a row of random numbers.
    """
    rng = np.random.default_rng(11)
    steps = np.zeros((SLOTS, 80), np.int64)
    for k in range(1, steps.shape[1]):
        steps[:, k] = np.minimum((steps[:, k - 1] + 1) / (1 - rng.random(SLOTS)), 2**60).astype(np.int64)
        steps[:, k] = np.maximum(steps[:, k], steps[:, k - 1] + 1)
    return steps


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``SLOTS`` bytes for each text; zeros for an empty one.

    A slot holds a hash of the characters under the pointer of the walk at the sampled step. Each text is walked once
    from start to end: after an edit the walks of two texts meet again, and agree in all later slots.
    """
    sizes = np.diff(offsets)
    steps = np.empty((len(sizes), SLOTS), np.int64)
    for slot, table in enumerate(_sampled_steps()):
        steps[:, slot] = table[np.maximum(np.searchsorted(table, 2 * sizes) - 1, 0)]
    text, step = np.repeat(np.arange(len(sizes)), SLOTS), steps.ravel()
    furthest = steps.max(axis=1)
    order = np.argsort(-furthest, kind="stable")
    walk = np.empty_like(order)
    walk[order] = np.arange(len(order))
    at, walk, furthest = offsets[:-1][order], walk[text], furthest[order]
    by_step = np.argsort(step, kind="stable")
    ascending = step[by_step]
    padded = np.concatenate((data, np.zeros(int(sizes.max(initial=0)) + STEPS, np.uint8)))
    raw = padded.tobytes()
    places = np.empty(len(step), np.int64)
    last = int(furthest[0]) if len(furthest) else -1
    for begin in range(0, last + 1, STEPS):
        bits, now = _bits(begin // STEPS), np.arange(begin, min(begin + STEPS, last + 1) + 1)
        upto = np.searchsorted(ascending, now).tolist()
        going = np.searchsorted(-furthest, -now[:-1], "right").tolist()
        side_by_side = int(np.searchsorted(-np.array(going), -FEW, "right"))
        for k, n in enumerate(going[:side_by_side]):
            if upto[k] < upto[k + 1]:
                some = by_step[upto[k] : upto[k + 1]]
                places[some] = at[walk[some]]
            own = at[:n]
            own += bits[k][padded[own]]
        if side_by_side < len(going):
            rest = by_step[upto[side_by_side] : upto[-1]]
            flat = bits.tobytes()
            for w in range(going[side_by_side]):
                sampled = rest[walk[rest] == w]
                place, k = int(at[w]), side_by_side
                for slot, stop in zip(sampled.tolist(), (step[sampled] - begin).tolist()):
                    for row in range(256 * k, 256 * stop, 256):
                        place += flat[row + raw[place]]
                    places[slot], k = place, stop
                if furthest[w] >= begin + STEPS:
                    for row in range(256 * k, 256 * STEPS, 256):
                        place += flat[row + raw[place]]
                at[w] = place
    ends = offsets[text + 1]
    value = steps.ravel().astype(np.uint64)
    for k in range(4):
        value = value * _U(0x100000001B3) + np.where(places + k < ends, padded[places + k], 0).astype(np.uint64)
    slots = (mix64(value) >> _U(56)).astype(np.uint8).reshape(len(sizes), SLOTS)
    slots[sizes == 0] = 0
    return slots


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal slots of fingerprints, row by row: about the share of text that is the same in its place."""
    return (a == b).mean(axis=-1)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint whole texts: ``doc_id`` and ``fingerprint`` (hexadecimal), one row for each row of ``docs``.

    Equal texts have equal fingerprints. A null text counts as an empty one.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_buffer(batch.column(1))
            for first, last in text_blocks(offsets, 4 << 20):
                low = offsets[first]
                found = fingerprints(data[low : offsets[last]], offsets[first : last + 1] - low)
                columns = [batch.column(0).slice(first, last - first), pa.array([row.tobytes().hex() for row in found])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint"])

    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return columns.mapInArrow(sign, "doc_id bigint, fingerprint string")


def _linked(slots: np.ndarray, texts: list[bytes] | None, least: float, block: np.ndarray | None = None) -> np.ndarray:
    """Group fingerprints that a chain of links connects: the position of each one's leader.

    Two that share a band are linked if their texts are alike enough, or without ``texts`` the fingerprints themselves.
    With ``block``, only those of different blocks are compared.
    """
    bands = slots[:, : BANDS * BAND_SLOTS].reshape(len(slots), BANDS, BAND_SLOTS)
    sizes = np.array([len(t) for t in texts]) if texts else None
    arrays = [np.frombuffer(t, np.uint8) for t in texts] if texts else None
    leader = np.full(len(slots), -1)
    for i in range(len(slots)):
        if leader[i] >= 0:
            continue
        leader[i], reached = i, [i]
        while reached:
            k = reached.pop()
            left = np.flatnonzero(leader < 0 if block is None else (leader < 0) & (block != block[k]))
            near = left[(bands[left] == bands[k]).all(axis=2).any(axis=1)]
            if texts:
                most = (np.maximum(sizes[near], sizes[k]) * (1 - least) + 1e-6).astype(int)
                near = near[near_texts(arrays[k], [arrays[j] for j in near.tolist()], most)]
            else:
                near = near[likeness(slots[near], slots[k]) >= least]
            leader[near] = i
            reached += near.tolist()
    return leader


def _candidate_texts(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows ``(id, text)`` that may be wanted; nearly all others stay out of the shuffle that follows."""
    field = BitField(wanted)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(field.holds(batch.column(0).to_numpy())))

    return known.mapInArrow(pick, known.schema)


def group_fingerprints(signed: DataFrame, docs: DataFrame | None = None, least: float = 0.8) -> DataFrame:
    """Group near copies by their fingerprints: the rows and columns of ``signed``, and ``group_id``.

    ``signed`` has ``doc_id`` and ``fingerprint``, ``docs`` has ``doc_id`` and ``text``. Documents whose fingerprints share a
    band are candidates. They are linked if the edit distance of their whole texts, in bytes, is at most ``1 - least`` of
    the longer one. Where the texts are no longer at hand, ``docs`` is left out, and fingerprints that agree in ``least`` of
    the slots are linked. ``group_id`` is the smallest id that a chain of links reaches, its own included; documents
    without text are linked with nothing. Equal fingerprints are one candidate.
    """
    empty = "0" * 2 * SLOTS
    unique = signed.where(F.col("fingerprint") != empty).groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    width = 2 * BAND_SLOTS
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("fingerprint", k * width + 1, width)) for k in range(BANDS)])
    grouped = component_roots(bucket_links(unique.select("id", F.explode(bands).alias("key"))))
    rows, sizes = unique, unique.select("id", F.lit(1).alias("size"))
    whole = docs is not None
    if whole:
        known = docs.where("text is not null and doc_id is not null")
        known = known.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("binary"))
        sizes = known.groupBy("id").agg(F.max(F.octet_length("text")).alias("size"))
    tasks = written(comparison_blocks(grouped, sizes, BLOCK_TEXTS, BLOCK_BYTES, SPREAD, FEW_TEXTS), "tasks")
    if whole:
        rows = unique.join(_candidate_texts(known, tasks.select("id")), "id")

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table.column("id").to_numpy()
        slots = np.frombuffer(bytes.fromhex("".join(table.column("fingerprint").to_pylist())), np.uint8).reshape(-1, SLOTS)
        block = table.column("block").to_numpy()
        across = block if table.column("left")[0] != table.column("right")[0] else None  # others compare those of one block
        leader = _linked(slots, table.column("text").to_pylist() if whole else None, least, across)
        member = leader != np.arange(len(ids))
        return pa.table({"a": ids[member], "b": ids[leader[member]]})

    pairs = rows.join(tasks, "id").groupBy("group", "left", "right").applyInArrow(link, "a bigint, b bigint")
    roots = component_roots(pairs)
    named = unique.join(roots, "id", "left").select("fingerprint", F.coalesce("root", "id").alias("group_id"))
    return signed.join(named, "fingerprint", "left").select(*signed.columns, F.coalesce("group_id", "doc_id").alias("group_id"))
