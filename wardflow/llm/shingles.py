"""Word shingles of whole texts as 64-bit hashes, and their SuperMinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wardflow.llm.arrow_text import mix64, text_blocks, utf8_buffer

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_PIECE = 1 << 18


def _letter_codes() -> np.ndarray:
    """A random code for each byte; A-Z share the codes of a-z."""
    codes = mix64(np.arange(1, 257, dtype=np.uint64) * _U(0xD1B54A32D192ED03))
    codes[65:91] = codes[97:123]
    return codes


_CODES = _letter_codes()
_POWERS: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse. Only short tables are kept for later calls."""
    if _POWERS and n < len(_POWERS[0]):
        return _POWERS[0][:n], _POWERS[1]
    both = []
    for base in (_BASE, _INVERSE):
        steps = np.full((n // _PIECE + 1) * _PIECE, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    if n <= _PIECE:
        _POWERS[:] = both
    return both[0][:n], both[1]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of all texts start and end, and the position of each text's first word.

    Words are runs of bytes that ``separators`` (one truth value for each byte) leaves out.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    word = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], word[:-1]))
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    after = np.concatenate((word[1:], [False]))
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class SpanHashes:
    """Hashes of any stretches of a byte string, from one pass over it."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = _CODES):
        power, self.inverse = powers(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * power, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return mix64(hashes + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes, with A-Z as a-z by default. Both ends must ascend."""
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):  # by pieces: the sums need 8 bytes for each byte of text
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _PIECE, "right")))
        power, inverse = powers(int(ends[j - 1] - base))
        sums = np.zeros(len(power) + 1, np.uint64)
        np.cumsum(codes[data[base : ends[j - 1]]] * power, out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        hashes[i:j] = (sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64)
        i = j
    return mix64(hashes)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text; also the position of each text's first word.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased.
    """
    starts, ends, at = word_spans(data, offsets)
    return span_hashes(data, starts, ends), at


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``words``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words, or null, has none.
    """
    data, offsets = utf8_buffer(column)
    factors = mix64(np.arange(11, 11 + words, dtype=np.uint64))
    for first, last in text_blocks(offsets):
        low = offsets[first]
        hashes, at = word_hashes(data[low : offsets[last]], offsets[first : last + 1] - low)
        rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            rolled += hashes[k : k + len(rolled)] * factors[k]
        rolled = mix64(rolled)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= words:
                yield np.unique(rolled[a : b - words + 1])
            elif b > a:
                yield mix64((hashes[a:b] * factors[: b - a]).sum(keepdims=True) + _U(b - a))
            else:
                yield hashes[:0]


def superminhash(elements: np.ndarray, owners: np.ndarray, sets: int, size: int) -> np.ndarray:
    """SuperMinHash signatures of several sets of 64-bit hashes, one row for each set.

    ``owners`` names the set of each element. Each element visits the ``size``
    slots in its own random order and offers its j-th slot the value j + r with
    r in [0, 1). A slot keeps the smallest offer; slots of an empty set stay
    infinite. The ranks of one element thereby differ over the slots, which lowers
    the variance against independent hashes. No offer of step j can win once
    every slot of a set holds a value below j, so its elements stop there: after
    two or three steps for a usual document.
    """
    least = np.full(sets * size, np.inf)
    order = np.tile(np.arange(size, dtype=np.uint8 if size <= 256 else np.uint16), (len(elements), 1))
    rows, seeds, base = np.arange(len(elements)), elements, owners * size
    for step in range(size):
        draw = mix64(seeds + _U((step + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        pick = step + ((draw & _U(0xFFFFFFFF)) * _U(size - step) >> _U(32)).astype(np.int64)
        slots = order[rows, pick]
        order[rows, pick] = order[rows, step]
        np.minimum.at(least, base + slots, step + (draw >> _U(32)) * 2.0**-32)
        going = (least.reshape(sets, size).max(axis=1) > step + 1)[base // size]
        if not going.all():
            rows, seeds, base = rows[going], seeds[going], base[going]
        if not len(rows):
            break
    return least.reshape(sets, size)


def signatures(sets: list[np.ndarray], size: int, most: int = 1 << 13) -> np.ndarray:
    """SuperMinHash signatures of many sets, a bounded number of elements at a time.

    A set of more than ``most`` elements is signed in parts, whose slot-wise
    minimum is the signature of the whole.
    """
    out = np.full((len(sets), size), np.inf)
    held: list[tuple[int, np.ndarray]] = []
    count = 0

    def sign() -> None:
        if held:
            owners = np.repeat(np.arange(len(held)), [len(p) for _, p in held])
            part = superminhash(np.concatenate([p for _, p in held]), owners, len(held), size)
            for (i, _), row in zip(held, part):
                np.minimum(out[i], row, out=out[i])

    for i, whole in enumerate(sets):
        for k in range(0, len(whole), most):
            part = whole[k : k + most]
            if count + len(part) > most:
                sign()
                held, count = [], 0
            held.append((i, part))
            count += len(part)
    sign()
    return out


def band_keys(signed: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` signature values, for each signed set."""
    values = np.ascontiguousarray(signed[:, : bands * rows]).view(np.uint64)
    values = mix64(values).reshape(len(signed), bands, rows)
    keys = (values * mix64(np.arange(101, 101 + rows, dtype=np.uint64))).sum(axis=2, dtype=np.uint64)
    return mix64(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)
