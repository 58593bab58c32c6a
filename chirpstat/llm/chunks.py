"""Cut texts at spaces so that byte-level BPE results can be reused chunk by chunk.

The split pattern of these vocabularies never matches across a space that a visible
character follows. Cutting there and encoding each chunk alone gives the ids of the
whole text, and as most chunks recur, they are looked up instead of encoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable

# How texts are split before encoding; it belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Chunks that one Python worker remembers, about 150 bytes each, and the characters of the longest ones.
REMEMBERED = 700_000
LONGEST = 50

_WIDE_GAP = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r"(?= \S)")


class ChunkCodes(dict):
    """Encoded bytes by chunk, made on first use and forgotten when there are too many.

    Long chunks hardly recur and are encoded each time.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, tail: str) -> bytes:
        """Codes of a space and ``tail``."""
        if len(tail) > LONGEST:
            return self.encode(" " + tail)
        if len(self) >= REMEMBERED:
            self.clear()
        code = self[tail] = self.encode(" " + tail)
        return code

    def of_text(self, text: str) -> bytes:
        """Codes of a whole text, joined."""
        if not text:
            return b""
        if _WIDE_GAP.search(text):
            first, *tails = _CUT.split(text)
            tails = [t[1:] for t in tails]
            if not first:
                return b"".join(map(self.__getitem__, tails))
        else:
            first, *tails = text.split(" ")
        return (self.encode(first) if first else b"") + b"".join(map(self.__getitem__, tails))
