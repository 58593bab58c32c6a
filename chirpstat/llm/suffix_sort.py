"""Two-stage suffix sorting of many short pieces, and their repeated passages.

A suffix smaller than its successor is sorted directly. Every other suffix is one
byte in front of a suffix that is already placed, so one scan over the buckets of
first bytes puts it in order without comparing. Neighbours in the finished order then
show their common prefixes, and a passage that occurs twice has a neighbour
that shares all of it.
"""

from __future__ import annotations

import numpy as np

END = 0xFF  # closes every piece; UTF-8 never contains this byte


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as numbers that sort like the bytes."""
    padded, out = np.append(text, np.full(8, END, np.uint8)).astype(np.uint64), np.zeros(len(text), np.uint64)
    for i in range(8):
        out = out << np.uint64(8) | padded[i:i + len(text)]
    return out


def _sort_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by their first ``depth`` bytes."""
    order = at[np.argsort(words[at], kind="stable")]
    first = words[order]
    group = np.cumsum(np.diff(first, prepend=first[:1]) != 0)
    slots, rank = np.arange(len(order)), group
    for skip in range(8, depth, 8):
        size = np.bincount(rank)
        tied = size[rank] > 1
        slots, rank = slots[tied], rank[tied]
        if not len(slots):
            break
        held = order[slots]
        key = words[np.minimum(held + skip, len(words) - 1)]
        new = np.lexsort((key, rank))
        order[slots], key, rank = held[new], key[new], rank[new]
        rank = np.cumsum((np.diff(rank, prepend=rank[:1]) != 0) | (np.diff(key, prepend=key[:1]) != 0))
    return order


def sort_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Wanted positions in the order of their suffixes, as far as ``depth`` bytes decide it.

    ``wanted`` marks positions of ``text``, whose pieces each close with ``END``.
    """
    runs = np.flatnonzero(np.diff(text, append=~text[-1:]))  # last position of each run of equal bytes
    after = np.append(text[1:], 0)[np.repeat(runs, np.diff(runs, prepend=-1))]
    smaller = text < after
    # An induced suffix needs its successors up to one that is sorted directly.
    closes = np.append(np.flatnonzero(smaller), len(text) - 1)
    chain = np.zeros(len(text) + 1, np.int32)
    asked = np.flatnonzero(wanted)
    np.add.at(chain, asked, 1)
    np.add.at(chain, closes[np.searchsorted(closes, asked)] + 1, -1)
    needed = np.cumsum(chain[:-1]) > 0
    induced = np.append(needed & ~smaller, False)  # the last entry answers for position -1
    direct = _sort_directly(_words(text), np.flatnonzero(needed & smaller), depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        layer = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, np.int64)
        bucket = []
        while len(layer):  # runs of one byte are induced within their own bucket
            bucket.append(layer)
            layer = layer[induced[layer - 1]] - 1
            layer = layer[text[layer] == byte]
        bucket = np.concatenate([*bucket, direct[bounds[byte]:bounds[byte + 1]]])
        out.append(bucket)
        before = bucket[induced[bucket - 1]] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        cuts = np.searchsorted(text[before], np.arange(257))
        for later in np.flatnonzero(np.diff(cuts)):
            waiting[later].append(before[cuts[later]:cuts[later + 1]])
    order = np.concatenate(out).astype(np.int64)
    return order[wanted[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes, up to ``most``, that each suffix of the order shares with the one before it."""
    words, size = _words(text), np.zeros(len(order), np.int64)
    left = np.arange(1, len(order))
    for skip in range(0, most, 8):
        a, b = (words[np.minimum(order[left - k] + skip, len(words) - 1)] for k in (0, 1))
        differ = a ^ b
        ends = left[differ != 0]
        lead = differ[differ != 0]
        # Equal leading bytes of the first unequal word.
        size[ends] = skip + sum((lead >> np.uint64(8 * (8 - n)) == 0).astype(np.int64) for n in range(1, 8))
        left = left[differ == 0]
    size[left] = most
    return np.minimum(size, most)


def repeated_passages(pieces: list[bytes], counts: np.ndarray, span: int) -> np.ndarray:
    """Marks the first ``counts[i]`` positions of each piece where a repeated passage starts.

    Passages of ``span`` bytes are compared over all pieces. The result has one entry
    for each such position, piece after piece.
    """
    text = np.frombuffer(b"".join(p + b"\xff" for p in pieces), np.uint8)
    sizes = np.array([len(p) + 1 for p in pieces])
    starts = np.cumsum(sizes) - sizes
    places = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    wanted = np.zeros(len(text), bool)
    wanted[places] = True
    order = sort_suffixes(text, wanted, span)
    alike = common_prefixes(text, order, span) >= span
    repeated = np.zeros(len(text), bool)
    repeated[order[alike]] = True
    repeated[order[:-1][alike[1:]]] = True
    return repeated[places]
