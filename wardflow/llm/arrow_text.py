"""Views of Arrow text columns that numpy can work on, and small hashing helpers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_U = np.uint64


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column as one byte array, and the offsets of each text in it.

    A null text counts as an empty one. Nothing is copied unless the column holds nulls.
    """
    if column.null_count:
        column = column.fill_null("")
    if pa.types.is_large_string(column.type):
        offsets = np.frombuffer(column.buffers()[1], np.int64)
    else:
        offsets = np.frombuffer(column.buffers()[1], np.int32) if column.buffers()[1] else np.zeros(1, np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if len(offsets) < len(column) + 1:  # an empty array may come without offsets
        offsets = np.zeros(len(column) + 1, np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix64(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over all 64 output bits."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def text_blocks(offsets: np.ndarray, most_bytes: int = 1 << 20):
    """Split a batch into runs of whole texts of about ``most_bytes`` each, as (first, last) positions.

    After the last one, freed memory goes back to the system. Python workers stay for later tasks, and would else keep it.
    """
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
