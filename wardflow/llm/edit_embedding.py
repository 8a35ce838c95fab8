"""Random-walk edit embedding: texts at a small edit distance become strings at a small Hamming distance.

A walk reads a text with one pointer. At each step it writes the byte under the pointer and then stays
or moves on by one, as a random bit shared by all walks says for this step and this byte. Two
walks that drift apart after an edit soon meet again, and from there on write the same.
"""

from __future__ import annotations

import numpy as np

from wardflow.llm.arrow_text import mix64

_U = np.uint64

#: A-Z count as a-z.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def shared_bits(steps: int, seed: int = 0) -> np.ndarray:
    """Whether a walk moves on: one bit for each step and byte, the same in every process."""
    grid = np.arange(steps * 256, dtype=np.uint64) + _U(seed << 40)
    return (mix64(grid + _U(1)) >> _U(63)).astype(np.uint8).reshape(steps, 256)[:, _FOLD]


def sampled_keys(data: np.ndarray, starts: np.ndarray, bits: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """Walk from each start at once and hash sampled bytes of each embedding.

    ``samples`` has one row of ascending steps for each hash table; the result one row of keys for each table.
    ``data`` must reach ``len(bits)`` bytes beyond the last start.
    """
    keys = np.zeros((len(samples), len(starts)), np.uint64)
    at = starts.astype(np.int64)
    wanted = [np.flatnonzero((samples == step).any(axis=1)) for step in range(len(bits))]
    for step in range(int(samples.max()) + 1):
        here = data[at]
        for k in wanted[step]:
            keys[k] *= _U(0x100000001B3)
            keys[k] += _FOLD[here]
        at += bits[step][here]
    keys += np.arange(1, len(samples) + 1, dtype=np.uint64)[:, None] << _U(56)
    return mix64(keys)
