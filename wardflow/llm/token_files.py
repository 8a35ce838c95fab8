"""Token ids of a corpus in compact binary files: frequency-ranked, byte-aligned, with separate control bytes.

A file is a row of blocks, in ascending order of document ids. A block holds, little-endian:

====================  =======================================================================
four uint32           documents, ids, distinct ids, and bytes of packed ranks in the block
int64 each            document ids
uint32 each           number of ids of each document
uint32 each           the distinct ids, most frequent first: an id's place here is its rank
one byte for 4 ranks  control bytes: for each rank its length in bytes less one, in two bits
1 to 4 bytes each     the ranks
one byte              a line feed
====================  =======================================================================

Common ids take one byte. Control bytes lie apart from the ranks, so a reader finds
all lengths, and from them all places, by table lookup instead of testing byte by byte.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.arrow_text import text_blocks, utf8_buffer
from wardflow.llm.pieces import MARKS, PieceEncoder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

#: Stands for a null document id in a file.
_NO_ID = np.iinfo(np.int64).min

#: The lengths of the four ranks of each control byte.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One block of documents with ``sizes`` ids each, without its line feed."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    table = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[table] = np.arange(len(table))
    ranks = rank_of[ids]
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.ones(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = lengths
    control = ((padded - 1).reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    at = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    packed = np.zeros(at[-1], np.uint8)
    for k in range(int(lengths.max()) if len(lengths) else 0):
        long = lengths > k
        packed[at[:-1][long] + k] = ranks[long] >> (8 * k) & 0xFF
    head = np.array([len(doc_ids), len(ids), len(table), len(packed)], "<u4")
    parts = (head, doc_ids.astype("<i8"), sizes.astype("<u4"), table.astype("<u4"), control, packed)
    return b"".join(p.tobytes() for p in parts)


def unpack(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The document ids, sizes and ids of each block of a file."""
    at = 0

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(content, kind, n, at)
        at += out.nbytes
        return out

    while at < len(content):
        docs, n, distinct, size = take("<u4", 4).tolist()
        doc_ids, sizes, table = take("<i8", docs), take("<u4", docs), take("<u4", distinct)
        lengths = _LENGTHS[take("u1", -(-n // 4))].ravel()[:n]
        packed = take("u1", size)
        starts = np.cumsum(lengths) - lengths
        ranks = packed[starts].astype(np.uint32)
        for k in range(1, int(lengths.max()) if n else 0):
            long = np.flatnonzero(lengths > k)
            ranks[long] |= packed[starts[long] + k].astype(np.uint32) << np.uint32(8 * k)
        at += 1
        yield doc_ids, sizes, table[ranks]


def _joined_encoder(tokenizer_json: str):
    """An encoder of many short pieces in few calls.

    Pieces are encoded in a row as long as the next one starts with a blank before a word, or a mark after a letter.
    Their ids are told apart by the number of bytes that each id stands for.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    width = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():
        width[i] = len(token)  # a byte-level vocabulary has one character for each byte

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        texts, row, before = [], [], " "
        for piece in pieces:
            start = piece[0]
            if start == " ":
                apart = not before.isspace() and not piece[1:2].isspace()
            else:
                apart = start in MARKS and before.isascii() and before.isalpha()
            if not apart or len(row) == 500:
                texts.append("".join(row))
                row = []
            row.append(piece)
            before = piece[-1]
        texts.append("".join(row))
        # One text at a time: an encoding takes far more memory than its ids.
        ids = [np.array(tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids, np.int32) for t in texts]
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        ends = np.cumsum([len(p.encode()) for p in pieces])
        upto = np.searchsorted(np.cumsum(width[flat]), ends, "right")
        return flat, np.diff(upto, prepend=0)

    return encode


_LOADED: dict[str, PieceEncoder] = {}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode whole texts and write their ids, each document closed by ``end_id``, in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a byte-level vocabulary for the tokenizers library; by default
    ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR. Null texts count as empty, null ids come first.
    Spark's file writer commits the files, so a lost executor leaves no half-written one, on any file system.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    with open(path, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary.value not in _LOADED:
            _LOADED.clear()
            _LOADED[vocabulary.value] = PieceEncoder(_joined_encoder(vocabulary.value))
        encoder = _LOADED[vocabulary.value]
        for batch in batches:
            data, offsets = utf8_buffer(batch.column(1))
            doc_ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for first, last in text_blocks(offsets):
                low = offsets[first]
                ids, ends = encoder.ids(data[low : offsets[last]], offsets[first : last + 1] - low)
                closed = np.insert(ids, ends[1:], end_id)
                block = pack(doc_ids[first:last], np.diff(ends) + 1, closed)
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    ordered = columns.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(encode, "block binary")
    blocks.select(F.col("block").cast("string").alias("value")).write.option("lineSep", "\n").text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files of a folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids``, one row for each document.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                start = 0
                for doc_ids, sizes, ids in unpack(content.as_buffer()):
                    ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
                    raw = pa.py_buffer(ids.astype("<u4", copy=False).tobytes())
                    places = pa.py_buffer((4 * ends).astype(np.int32).tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([file.as_py()] * len(doc_ids), pa.string()),
                            pa.array(doc_ids, mask=doc_ids == _NO_ID),
                            pa.array(start + ends[:-1]),
                            pa.array(sizes.astype(np.int64)),
                            pa.Array.from_buffers(pa.binary(), len(doc_ids), [None, places, raw]),
                        ],
                        ["file", "doc_id", "start", "n_tokens", "ids"],
                    )
                    start += int(ends[-1])

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                at, total, first, buffer = 0, 0, None, content.as_buffer()
                while at < len(buffer):
                    docs, n, distinct, size = np.frombuffer(buffer, "<u4", 4, at).tolist()
                    first = int(np.frombuffer(buffer, "<i8", 1, at + 16)[0]) if first is None else first
                    at, total = at + 16 + 12 * docs + 4 * distinct + -(-n // 4) + size + 1, total + n
                if total:
                    yield pa.RecordBatch.from_pylist([{"file": file.as_py(), "first_id": first, "n": total}])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    rows = files.mapInArrow(decode, "file string, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    totals = files.mapInArrow(sizes, "file string, first_id bigint, n bigint")
    before = F.sum("n").over(Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1))
    begins = totals.select("file", F.coalesce(before, F.lit(0)).alias("begin"))
    return rows.join(F.broadcast(begins), "file").select(  # one short row for each file
        "doc_id", (F.col("begin") + F.col("start")).alias("start"), "n_tokens", "ids"
    )
