"""Content-defined anchors: places that equal passages of a text share.

Of all ``GRAM``-byte strings inside a passage of ``SPAN`` bytes, the one with the smallest
hash is its anchor. It depends on the passage alone, so equal passages have equal
anchors, wherever they stand. Neighbouring passages mostly share theirs: about one
byte in eighty is an anchor.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SPAN = 200
GRAM = 40
BLOCK_BITS = 20  # texts are read in blocks of at most this many bits of positions

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base modulo 2**64, and their inverses."""
    def powers(base: int) -> np.ndarray:
        steps = np.full(1 << BLOCK_BITS, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread hashes evenly, so that the smallest is a random choice."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def anchored_runs(text: bytes) -> np.ndarray:
    """Runs of passages that share an anchor, one row each.

    The columns are the anchor's hash, the hash of all bytes that the run's passages
    cover, the start of its first passage, and the number of passages. A text shorter than a
    passage has none.
    """
    step = (1 << BLOCK_BITS) - SPAN
    found = [_block(np.frombuffer(text, np.uint8)[at:at + step + SPAN - 1], at) for at in range(0, len(text) - SPAN + 1, step)]
    return np.concatenate(found, 1) if found else np.empty((4, 0), np.int64)


def _block(data: np.ndarray, offset: int) -> np.ndarray:
    power, inverse = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * power[:len(data)], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(data) - GRAM + 1])
    low = np.uint64((1 << BLOCK_BITS) - 1)
    least, size, width = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, SPAN - GRAM + 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    count = len(data) - SPAN + 1
    anchor = (np.minimum(least[:count], least[width - size:width - size + count]) & low).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchor, prepend=-1))
    sizes = np.diff(starts, append=count)
    whole = mix((sums[starts + sizes + SPAN - 1] - sums[starts]) * inverse[starts] + sizes.astype(np.uint64))
    return np.stack([grams[anchor[starts]].astype(np.int64), whole.astype(np.int64), starts + offset, sizes])
