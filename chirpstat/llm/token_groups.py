"""Exact set-similarity links among similar sets, through a token-group matrix.

Similar sets are put in groups, and each group keeps the union of its tokens. A set
cannot share more tokens with a member than with the union, so groups whose overlap
is too small stay closed. Members of opened groups are compared exactly, but for those
already connected.
"""

from __future__ import annotations

import numpy as np

GROUP = 32


class TokenGroups:
    """Sets of tokens, grouped, with the token unions of the groups."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        tokens, where = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(where, np.cumsum(self.sizes)[:-1])
        self.marks = np.zeros(len(tokens), bool)
        # Similar sets mostly share their least tokens, which brings them side by side.
        order = sorted(range(len(sets)), key=lambda i: sets[i][:4].tolist())
        self.groups = [np.array(order[i:i + GROUP]) for i in range(0, len(order), GROUP)]
        unions = [np.unique(np.concatenate([self.sets[i] for i in g])) for g in self.groups]
        self.union = np.concatenate(unions)
        self.union_starts = np.cumsum([0] + [len(u) for u in unions[:-1]])

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Links that connect all sets whose similarity reaches ``percent``, directly or not."""
        label, found = np.arange(len(self.sets)), []
        for i, own in enumerate(self.sets):
            self.marks[own] = True
            bound = np.add.reduceat(self.marks[self.union], self.union_starts, dtype=np.int64)
            opened = np.flatnonzero(100 * bound >= percent * len(own))
            others = np.concatenate([self.groups[g] for g in opened])
            others = others[label[others] != label[i]]
            others = others[100 * np.minimum(self.sizes[others], len(own)) >= percent * np.maximum(self.sizes[others], len(own))]
            if len(others):
                starts = np.cumsum(self.sizes[others]) - self.sizes[others]
                shared = np.add.reduceat(self.marks[np.concatenate([self.sets[j] for j in others])], starts, dtype=np.int64)
                alike = others[100 * shared >= percent * (self.sizes[others] + len(own) - shared)]
                for j in alike:
                    if label[j] != label[i]:
                        found.append((i, int(j)))
                        label[label == label[j]] = label[i]
            self.marks[own] = False
        return found
