"""Edit distances of one text to many others at once, as far as a limit asks for them."""

from __future__ import annotations

import numpy as np

#: Most cells of the distance tables that are held at once: all steps then work in a processor's cache.
CELLS = 1 << 13

#: After so many steps, pairs that are settled leave the tables.
ROUND = 64

#: After a difference, texts are taken to go on alike where so many bytes in a row are equal.
SEED = 12

#: How far beyond a difference such bytes are looked for: at each place nearby, then at wider and wider steps.
PROBES = [*range(32), *(int(32 * 1.1**k) for k in range(1, 120))]


def _ends_cut(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both texts without their common start and end, the longer one first."""
    if len(a) < len(b):
        a, b = b, a
    differ = a[: len(b)] != b
    start = int(differ.argmax()) if len(b) else 0
    if not len(b) or not differ[start]:
        return a[len(b) :], b[:0]
    a, b = a[start:], b[start:]
    differ = a[len(a) - len(b) :][::-1] != b[::-1]
    stop = int(differ.argmax())
    if not differ[stop]:
        stop = len(b)
    return a[: len(a) - stop], b[: len(b) - stop]


def _soon_aligned(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether one pass over both texts finds a way from ``a`` to ``b`` of at most ``most`` edits.

    Past each difference, the pass goes on at the nearest place where both are alike again. So near copies are told in a
    time that grows with their length and differences. It may miss the shortest way: a no settles nothing.
    """
    text, other, i, j = a.tobytes(), b.tobytes(), 0, 0
    while max(len(a) - i, len(b) - j) > most:  # else replacing all that is left is cheap enough
        n = min(len(a) - i, len(b) - j, 256)
        if not n:
            return False
        differ = a[i : i + n] != b[j : j + n]
        same = int(differ.argmax())
        if not differ[same]:
            i, j = i + n, j + n
            continue
        i, j = i + same, j + same
        cost, onwards = most + 1, None
        for skip in PROBES:
            if skip >= cost or i + skip + SEED > len(a):
                break
            at = other.find(text[i + skip : i + skip + SEED], j, j + cost - 1 + SEED)
            if at >= 0:
                cost, onwards = max(skip, at - j), (i + skip, at)
        if not onwards:
            return max(len(a) - i, len(b) - j) <= most
        most -= cost
        i, j = onwards
    return True


def near_texts(text: np.ndarray, others: list[np.ndarray], most: np.ndarray) -> np.ndarray:
    """Whether at most ``most[k]`` edits of single bytes turn ``text`` into ``others[k]``, for each ``k``."""
    near = np.abs(np.array([len(b) for b in others], np.int64) - len(text)) <= most
    counts = np.bincount(text, minlength=256)
    for k in np.flatnonzero(near).tolist():  # an edit adds one byte at most, and takes one away at most
        more = np.bincount(others[k], minlength=256) - counts
        near[k] = np.abs(more).sum() + abs(more.sum()) <= 2 * most[k]
    pairs = []
    for k in np.flatnonzero(near).tolist():
        a, b = _ends_cut(text, others[k])
        if not _soon_aligned(a, b, int(most[k])):
            pairs.append((len(a) - len(b), len(a), k, a, b))
    pairs.sort(key=lambda pair: pair[:3])
    while pairs:
        width = (int(most[pairs[0][2]]) + 3) // 2
        some, pairs = pairs[: max(1, CELLS // width)], pairs[max(1, CELLS // width) :]
        own = np.array([k for _, _, k, _, _ in some])
        near[own] = _within([a for *_, a, _ in some], [b for *_, b in some], most[own])
    return near


def _within(longer: list[np.ndarray], shorter: list[np.ndarray], most: np.ndarray) -> np.ndarray:
    """Whether each pair of texts is within its limit.

    The distance tables of all pairs are filled side by side, one counter-diagonal at a time. A cell is named by its
    diagonal, the place in the longer text less that in the shorter. A way of few edits stays close to
    the diagonals from the first to the last cell, so only those count. Distances never fall along a diagonal: a
    pair is refused as soon as the diagonal of its last cell exceeds the limit.
    """
    n, m = np.array(list(map(len, longer))), np.array(list(map(len, shorter)))
    gap, spare = n - m, (most - n + m) // 2
    low, high = -int(spare.max()), int((gap + spare).max())
    low -= low & 1  # even, so that an even step has the cells low, low + 2, ...
    width = (high - low) // 2 + 1
    kind = np.int16 if int((n + m).max()) + 2 * width < 12_000 else np.int32
    far = kind(16_000 if kind is np.int16 else 1 << 30)
    pad = width + ROUND + 2 - low
    a = np.zeros((int(n.max()) + 2 * pad, len(n)), kind)
    b = np.zeros((int(m.max()) + 2 * pad, len(n)), kind)  # from end to start
    for k, (x, y) in enumerate(zip(longer, shorter)):
        a[pad : pad + len(x), k] = x
        b[len(b) - pad - len(y) : len(b) - pad, k] = y[::-1]
    # Even steps have the diagonals low + 2t, odd ones low + 1 + 2t. Each has a cell out of reach at both ends.
    even, odd = np.full((width + 2, len(n)), far), np.full((width + 2, len(n)), far)
    even[1 - low // 2] = 0
    result, left, step, last = np.zeros(len(n), bool), np.arange(len(n)), 0, n + m
    while len(left):
        cells, other, one = np.empty_like(even[1:-1]), np.empty_like(even[1:-1]), np.ones_like(even[1:-1])
        for step in range(step + 1, step + ROUND + 1):
            new, old = (odd, even) if step & 1 else (even, odd)
            first = (step + low + (step & 1)) // 2  # place in the longer text, of the first cell
            i, j = pad + first - 1, len(b) - pad - (step - first)
            np.bitwise_xor(a[i : i + width], b[j : j + width], out=cells)
            np.minimum(cells, one, out=cells)
            cells += new[1:-1]
            if step & 1:
                np.minimum(old[1:-1], old[2:], out=other)
            else:
                np.minimum(old[:-2], old[1:-1], out=other)
            other += one
            np.minimum(cells, other, out=new[1:-1])
            done = np.flatnonzero(last == step)
            if len(done):
                result[left[done]] = new[1 + (gap[done] - low) // 2, done] <= most[done]
        # The last cells' diagonals, at this step or the one before.
        at = 1 + (gap - low) // 2
        here = np.where(gap & 1, odd[at, np.arange(len(left))], even[at, np.arange(len(left))])
        going = (last > step) & ((here <= most) | (step < gap))  # earlier steps don't reach that diagonal
        if not going.all():
            left, gap, most, last = left[going], gap[going], most[going], last[going]
            a, b, even, odd = (np.ascontiguousarray(x[:, going]) for x in (a, b, even, odd))
    return result
