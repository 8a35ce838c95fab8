"""Byte-level BPE: whole pre-tokens by a minimal perfect hash, the rest by merging bytes with a heap."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.arrow_text import mix64, text_blocks, utf8_buffer
from wardflow.llm.pieces import PieceEncoder

#: How texts are split before encoding; no token crosses a split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Most distinct pre-tokens whose ids a Python worker remembers.
REMEMBERED = 120_000

_U = np.uint64


class PerfectHash:
    """Numbers a fixed set of byte strings from 0 to n - 1 without storing them.

    Each level is a bit field with two bits for each string still unplaced. A
    string that is alone on its bit is placed there; the others go on to the
    next level. A string's number is the count of placed bits before its own.
    """

    def __init__(self, keys: list[bytes]):
        left = self.digests(keys)
        self.levels: list[np.ndarray] = []  # per level: the number for each bit, or -1
        placed = 0
        while len(left):
            bits = self._bits(left, len(self.levels), 2 * len(left) + 1)
            hits = np.bincount(bits, minlength=2 * len(left) + 1)
            numbers = np.full(len(hits), -1, np.int32)
            alone = np.flatnonzero(hits == 1)
            numbers[alone] = placed + np.arange(len(alone))
            placed += len(alone)
            self.levels.append(numbers)
            left = left[hits[bits] > 1]

    @staticmethod
    def digests(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(hash, keys), np.int64, len(keys)).view(np.uint64)

    @staticmethod
    def _bits(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix64(digests + _U(level * 0x632BE59BD9B4E019 % (1 << 64))) % _U(size)).astype(np.int64)

    def numbers(self, keys: list[bytes]) -> np.ndarray:
        """The number of each key; an arbitrary number or -1 for strings outside the set."""
        digests = self.digests(keys)
        found = np.full(len(keys), -1, np.int32)
        open_ = np.arange(len(keys))
        for level, numbers in enumerate(self.levels):
            found[open_] = numbers[self._bits(digests[open_], level, len(numbers))]
            open_ = open_[found[open_] < 0]
            if not len(open_):
                break
        return found


class ByteBPE:
    """Encoder and decoder for a vocabulary of ranked byte strings."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        for token, rank in self.ranks.items():
            self.sizes[rank] = len(token)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(sorted(self.ranks, key=self.ranks.get)), np.uint8)
        tokens = list(self.ranks)
        self.hash = PerfectHash(tokens)
        self.entries: list[tuple[bytes, int]] = [(b"", 0)] * len(tokens)
        for number, token in zip(self.hash.numbers(tokens).tolist(), tokens):
            self.entries[number] = (token, self.ranks[token])
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.merged: dict[str, tuple[int, ...]] = {}

    def merge(self, token: bytes) -> tuple[int, ...]:
        """Join neighbouring parts of ``token``, lowest rank and then leftmost first, until none can be joined."""
        rank_of, push, pop, n = self.ranks.get, heapq.heappush, heapq.heappop, len(token)
        end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it has been joined to another
        before = list(range(-1, n))  # where the part before the one that starts here starts
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(token[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = pop(heap)
            middle = end[i]
            if not middle or middle >= stop or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle] = stop, 0
            before[stop] = i
            if i and (rank := rank_of(token[before[i] : stop])) is not None:
                push(heap, (rank, before[i], stop))
            if stop < n and (rank := rank_of(token[i : end[stop]])) is not None:
                push(heap, (rank, i, end[stop]))
        out, i = [], 0
        while i < n:
            out.append(rank_of(token[i : end[i]]))
            i = end[i]
        return tuple(out)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and their number for each text."""
        if len(self.merged) > REMEMBERED:
            self.merged.clear()
        merged = self.merged
        split = list(map(self.split, texts))
        pretokens = [t for t in set(chain.from_iterable(split)) if t not in merged]
        keys = list(map(str.encode, pretokens))
        for text, key, number in zip(pretokens, keys, self.hash.numbers(keys).tolist()):
            token, rank = self.entries[number]
            merged[text] = (rank,) if number >= 0 and token == key else self.merge(key)
        ids = [tuple(chain.from_iterable(map(merged.__getitem__, parts))) for parts in split]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum())), sizes

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and the number of bytes of each id."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.letters[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())], sizes


_LOADED: dict[bytes, tuple[ByteBPE, PieceEncoder]] = {}


def _loaded(rank_file) -> tuple[ByteBPE, PieceEncoder]:
    """The coder of a broadcast rank file, built once in each Python worker."""
    if rank_file.value not in _LOADED:
        _LOADED.clear()
        coder = ByteBPE(rank_file.value)
        _LOADED[rank_file.value] = coder, PieceEncoder(coder.encode)
    return _LOADED[rank_file.value]


def _broadcast(df: DataFrame, path: str | None, name: str):
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


RANKS = "byte_bpe_multi_50k.tiktoken"


def _texts_of(coder: ByteBPE, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The decoded bytes of each document, whose ids end at ``ends`` (with a 0 before)."""
    letters, sizes = coder.decode(ids)
    places = np.concatenate(([0], np.cumsum(sizes)))[ends].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(places), pa.py_buffer(letters)])


def encode_documents(docs: DataFrame, ranks: str | None = None, decode: bool = False) -> DataFrame:
    """Encode whole texts: ``doc_id`` and ``ids``, one row for each row of ``docs``.

    With ``decode``, a column ``decoded`` has the bytes that the ids stand for, made in the same pass.

    ``ranks`` is the path of a file with one base64 token and its rank on each line; by
    default ``byte_bpe_multi_50k.tiktoken`` in the folder TOKENIZER_DIR. A null
    text is encoded as an empty one, which has no ids. Strings of special tokens are ordinary text.
    """
    rank_file = _broadcast(docs, ranks, RANKS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, encoder = _loaded(rank_file)
        for batch in batches:
            data, offsets = utf8_buffer(batch.column(1))
            for first, last in text_blocks(offsets):
                low = offsets[first]
                ids, ends = encoder.ids(data[low : offsets[last]], offsets[first : last + 1] - low)
                lists = pa.ListArray.from_arrays(ends.astype(np.int32), ids)
                columns = {"doc_id": batch.column(0).slice(first, last - first), "ids": lists}
                yield pa.RecordBatch.from_pydict(columns | ({"decoded": _texts_of(coder, ids, ends)} if decode else {}))

    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return columns.mapInArrow(encode, "doc_id bigint, ids array<int>" + (", decoded binary" if decode else ""))


def decode_documents(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Turn ``ids`` back into bytes: ``doc_id``, ``ids`` and ``decoded`` (UTF-8 bytes); null ids give none."""
    rank_file = _broadcast(encoded, ranks, RANKS)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, _ = _loaded(rank_file)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                counts = pc.list_value_length(part.column(1)).fill_null(0).to_numpy()
                ends = np.concatenate(([0], np.cumsum(counts)))
                decoded = _texts_of(coder, part.column(1).flatten().to_numpy(), ends)
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, decoded binary")


def encoding_digests(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode and decode every text and return the number of ids and digests of both results."""
    decoded = encode_documents(docs, ranks, decode=True)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
