"""Encode text piece by piece: every distinct piece is encoded once, all its repeats by table lookup."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from wardflow.llm.arrow_text import mix64
from wardflow.llm.shingles import span_hashes

#: A Python worker that remembers more distinct pieces forgets the rare ones.
REMEMBERED = 500_000

_U = np.uint64
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])

#: No token goes on from a letter to one of these; an apostrophe may start one that ends in letters.
MARKS = frozenset("!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")
_MARK = np.isin(np.arange(256), [*map(ord, MARKS)])
_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * _U(0xA24BAED4963EE407))


class PieceEncoder:
    """Ids of whole texts from an encoder that never joins anything across a single blank, or a letter and a mark after it.

    A piece starts with a single blank between other characters, or a mark after a letter from A to Z.
    Byte-level encoders attach such a blank to what follows it, so the ids of a text are
    those of its pieces, one after the other. Pieces are told apart by 64-bit hashes.
    ``encode`` takes a list of pieces and returns all their ids in a row and the number of each one's ids.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.keys = np.zeros(0, np.uint64)  # ascending hashes of the pieces
        self.slots = np.zeros(0, np.int32)  # of each: its place in order of arrival
        self.pool = np.zeros(1 << 16, np.int32)
        self.ends = np.zeros(1 << 16, np.int64)  # ends[k]: where the ids of slot k start, those of k - 1 end
        self.again = np.zeros(0, bool)  # of each slot: whether its piece was met again

    def _forget_rare(self) -> None:
        """Keep only the pieces that were met again since the last time."""
        often = self.again[self.slots]
        slots = self.slots[often]
        sizes = self.ends[slots + 1] - self.ends[slots]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        self.pool = self.pool[np.repeat(self.ends[slots] - ends[:-1], sizes) + np.arange(ends[-1])]
        self.keys, self.slots, self.ends = self.keys[often], np.arange(len(slots), dtype=np.int32), ends
        self.again = np.zeros(len(slots), bool)

    def _learn(self, at: np.ndarray, keys: np.ndarray, pieces: list[str]) -> np.ndarray:
        """Encode new pieces, whose hashes belong before the places ``at`` of the known ones, and return their slots."""
        ids, sizes = self.encode(pieces)
        first, used = len(self.slots), int(self.ends[len(self.slots)])
        stop, last = used + len(ids), first + len(pieces)
        if stop > len(self.pool):
            self.pool = np.concatenate((self.pool, np.zeros(stop, np.int32)))
        if last + 1 > len(self.ends):
            self.ends = np.concatenate((self.ends, np.zeros(last + 1, np.int64)))
        self.pool[used:stop] = ids
        self.ends[first + 1 : last + 1] = used + np.cumsum(sizes)
        slots = np.arange(first, last, dtype=np.int32)
        self.keys, self.slots = np.insert(self.keys, at, keys), np.insert(self.slots, at, slots)
        self.again = np.append(self.again, np.zeros(len(pieces), bool))
        return slots

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start and end."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        if len(self.slots) > REMEMBERED:
            self._forget_rare()
        blank = _BLANK[data]
        cut = (data[1:-1] == 0x20) & ~blank[:-2] & ~blank[2:]
        edge = np.zeros(len(data) + 1, bool)
        edge[1 : len(cut) + 1] = cut
        edge[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        edge[offsets] = True
        edge = np.flatnonzero(edge)
        starts, stops = edge[:-1], edge[1:]
        keys = span_hashes(data, starts, stops, _CODES)
        order = np.argsort(keys)
        ascending = keys[order]
        change = np.append(True, ascending[1:] != ascending[:-1])
        distinct, first, which = ascending[change], order[change], np.empty_like(order)
        which[order] = np.cumsum(change) - 1
        place = np.searchsorted(self.keys, distinct)
        known = np.append(self.keys, _U(0))[place] == distinct
        known &= place < len(self.keys)
        slots = np.zeros(len(distinct), np.int32)
        slots[known] = self.slots[place[known]]
        self.again[slots[known]] = True
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            at = zip(starts[first[new]].tolist(), stops[first[new]].tolist())
            slots[new] = self._learn(place[new], distinct[new], [raw[a:b].decode() for a, b in at])
        begin = self.ends[slots]
        sizes = (self.ends[slots + 1] - begin)[which]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        flat = self.pool[np.repeat(begin[which] - ends[:-1], sizes) + np.arange(ends[-1])]
        return flat, ends[np.searchsorted(starts, offsets)]
