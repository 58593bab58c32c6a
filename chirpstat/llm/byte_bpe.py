"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

Merging pairs by rank is replaced by reading the bytes token by token. It rests on a property
of BPE: a sequence of tokens is the encoding of its bytes exactly if every two
neighbours are the encoding of theirs. So the tokens are the states of a transducer: a
step to another token reads its bytes and writes its id, and is open if the two can be
neighbours. Exactly one path reads a word to its end. It is searched with the longest
token first. As each prefix of a word has one valid sequence too, a place from which no step
leads on is never entered again. Steps are judged when first met and then kept.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from chirpstat.llm.chunks import LONGEST, PATTERN, ChunkCodes
from chirpstat.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
MOST_STEPS = 800_000  # judged steps that a process remembers
MOST_WORDS = 400_000  # words whose ids a process remembers
RENEWED_AFTER = 40_000_000  # characters that a codec encodes before its process starts a new one, to free its tables


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids, which are also their merge priorities."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merges(word: bytes, ranks: dict[bytes, int]) -> Iterator[tuple[int, list[bytes]]]:
    """BPE by its definition: merge the pair of lowest rank until none is left.

    Yields the rank of each merge with the parts before it, and last the final parts.
    """
    parts, never = [word[i:i + 1] for i in range(len(word))], len(ranks) + 1
    while True:
        found = [ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
        rank = min(found, default=never)
        yield rank, parts
        if rank == never:
            return
        i = found.index(rank)
        parts = parts[:i] + [parts[i] + parts[i + 1]] + parts[i + 2:]


class Transducer:
    """Encodes words; its states are the tokens, and -1 before the first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens, self.never = ranks, {i: t for t, i in ranks.items()}, len(ranks) + 1
        self.starts = {t[:n] for t in ranks for n in range(1, len(t))}
        # The next shorter token that each one begins with, or -1.
        self.shorter = {i: next((ranks[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ranks), -1) for t, i in ranks.items()}
        self.sizes = {i: len(t) for t, i in ranks.items()}
        self.edges: dict[int, tuple[list, list]] = {}
        self.fits: dict[int, bool] = {}

    def _edge(self, token: int) -> tuple[list, list]:
        """First and last part of a token while it is merged, each with the rank that ends it."""
        made = self.edges.get(token)
        if made is None:
            made = self.edges[token] = ([], [])
            steps = list(merges(self.tokens[token], self.ranks))
            for side, at in zip(made, (0, -1)):
                for n, (rank, parts) in enumerate(steps):
                    if n + 1 == len(steps) or steps[n + 1][1][at] != parts[at]:
                        side.append((parts[at], rank))
        return made

    def _pair(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side: no merge crosses their border.

        Merges happen in order of rank, and of equal ones the left first.
        """
        if left < 0:
            return True
        if len(self.fits) >= MOST_STEPS:
            self.fits.clear()
        ends, begins, i, j, known = self._edge(left)[1], self._edge(right)[0], 0, 0, None
        while known is None:
            (a, a_until), (b, b_until) = ends[i], begins[j]
            across = self.ranks.get(a + b, self.never)
            if across < a_until and across <= b_until:
                known = False
            elif a_until == b_until == self.never:
                known = True
            else:
                i, j = i + (a_until <= b_until), j + (b_until <= a_until)
        self.fits[left << 32 | right] = known
        return known

    def _longest(self, word: bytes, at: int) -> int:
        """The longest token that the word continues with."""
        end, starts, ranks = at + 1, self.starts, self.ranks
        while end < len(word) and word[at:end] in starts:
            end += 1
        while end > at + 1 and word[at:end] not in ranks:
            end -= 1
        return ranks[word[at:end]]

    def encode(self, word: bytes) -> Sequence[int]:
        """Token ids of one match of the split pattern."""
        if word in self.ranks:
            return (self.ranks[word],)
        known, sizes, shorter = self.fits.get, self.sizes, self.shorter
        at, last, out, closed = 0, -1, [], set()
        while at < len(word):
            token = self._longest(word, at)
            while True:
                if token < 0:  # no way on from here: take the step before back
                    closed.add(at)
                    token = out.pop()
                    at, last = at - sizes[token], out[-1] if out else -1
                elif at + sizes[token] not in closed:
                    fits = known(last << 32 | token)
                    if fits or fits is None and self._pair(last, token):
                        break
                token = shorter[token]
            out.append(token)
            at, last = at + sizes[token], token
        return out


def _spans(items: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings laid end to end, with their starts and sizes."""
    sizes = np.array([len(x) for x in items], np.int64)
    return np.frombuffer(b"".join(items), np.uint8), np.cumsum(sizes) - sizes, sizes


def _joined(table: tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray) -> bytes:
    """The strings of many ids, one after the other."""
    data, starts, sizes = table
    size = sizes[ids]
    return data[np.repeat(starts[ids] - np.cumsum(size) + size, size) + np.arange(size.sum())].tobytes()


class WordCodes(dict):
    """Ids of words as packed unsigned 32-bit numbers, made on first use and forgotten when there are too many.

    New chunks of a text mostly consist of known words and marks.
    """

    def __init__(self, encode: Callable[[bytes], Sequence[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        code = array("I", self.encode(word.encode())).tobytes()
        if len(word) <= LONGEST:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = code
        return code


def _numerals(most: int) -> np.ndarray:
    """A space and the decimal digits of every number up to ``most``, one row each, filled up with zero bytes."""
    wide = np.array([b" %d" % i for i in range(most + 1)])
    return wide.view(np.uint8).reshape(len(wide), -1)


class Codec:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, path: str):
        transducer, split = Transducer(read_ranks(path)), regex.compile(PATTERN)
        last, self.encoded = max(transducer.tokens), 0
        self.tokens = _spans([transducer.tokens.get(i, b"") for i in range(last + 1)])
        self.numerals, self.words = _numerals(last), WordCodes(transducer.encode)
        self.chunks = ChunkCodes(lambda text: b"".join(map(self.words.__getitem__, split.findall(text))))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text."""
        self.encoded += len(text)
        return np.frombuffer(self.chunks.of_text(text), np.uint32)

    def decode(self, ids: np.ndarray, piece: int = 1 << 16) -> Iterator[str]:
        """Text of a stream of ids, piece by piece.

        A character whose bytes are spread over pieces is held back by the UTF-8
        decoder's state until it is complete; broken sequences become U+FFFD.
        """
        read = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), piece):
            yield read.decode(_joined(self.tokens, ids[at:at + piece]))
        yield read.decode(b"", final=True)

    def written(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers with single spaces between."""
        digits = self.numerals[ids].ravel()
        return digits[digits != 0].tobytes()[1:]


@lru_cache(maxsize=1)
def kept_codec(path: str) -> Codec:
    """The codec of this process, so that a task goes on with the tables of those before it."""
    return Codec(path)


def over_texts(docs: DataFrame, ranks: str, result: Callable[[Codec, str], tuple], schema: str) -> DataFrame:
    """``doc_id`` and what ``result`` makes of every text with the codec.

    A null text counts as empty. Repeated rows are each encoded. ``schema`` names the
    types of ``doc_id`` and the result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept_codec(ranks)
        collecting = gc.isenabled()
        gc.disable()  # the tables hold many small tuples and no cycles
        try:
            for batch in batches:
                if codec.encoded > RENEWED_AFTER:
                    del codec
                    kept_codec.cache_clear()
                    codec = kept_codec(ranks)
                rows = [result(codec, t.as_py() or "") for t in batch.column("text")]
                columns = zip(*rows) if rows else [[]] * schema.count(",")
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                                 names=[c.split()[0] for c in schema.split(", ")])
        finally:
            if collecting:
                gc.enable()

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """The ids of every document, as ``doc_id`` and ``ids``."""
    return over_texts(docs, ranks, lambda codec, text: (codec.encode(text).astype(np.int32),), "doc_id bigint, ids array<int>")


def _digests(codec: Codec, text: str) -> tuple:
    ids = codec.encode(text)
    decoded = hashlib.sha256()
    for piece in codec.decode(ids):
        decoded.update(piece.encode())
    return len(ids), hashlib.sha256(codec.written(ids)).hexdigest(), decoded.hexdigest()


def encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text decoded from them."""
    return over_texts(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS), _digests,
                      "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
