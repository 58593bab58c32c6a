"""Score document quality by how well texts compress with good and bad examples.

Two zstandard dictionaries are trained, one on texts labelled good and one on texts
labelled bad. A text like the good ones compresses better with the first. The
difference of the two compressed sizes, divided by their sum, is mapped to the
probability of label 1 by a logistic curve fitted on labelled texts that the
dictionaries have not seen. The curve also knows how far a text compresses by itself, as
endless repetition looks alike to both dictionaries.

The fit uses a bounded sample: at most ``SAMPLE`` texts per label of at most
``SAMPLE_BYTES`` bytes, chosen by a hash of their id. Scoring compresses every whole
text. A null text scores as an empty one, which says nothing and gets the score of
equal sizes. Labels that are null or neither 0 nor 1 are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import exp

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstat.sources.tables import read_table

SAMPLE = 2000
SAMPLE_BYTES = 20_000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
THRESHOLD = 0.3
FOLDS = 5
RIDGE = 1.0


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve over the size difference."""

    good: bytes
    bad: bytes
    weights: tuple[float, float] = (1.0, 0.0)
    bias: float = 0.0

    def measure(self) -> Callable[[bytes], tuple[float, float]]:
        """A function from a text to its normalised size difference and its compressed share."""
        sides = []
        for data in (self.good, self.bad):
            dictionary = zstd.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=LEVEL)
            sides.append(zstd.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        sides.append(zstd.ZstdCompressor(level=LEVEL, write_content_size=False))
        empty = [len(side.compress(b"")) for side in sides]

        def of(text: bytes) -> tuple[float, float]:
            good, bad, alone = (len(side.compress(text)) - least for side, least in zip(sides, empty))
            return (bad - good) / max(bad + good, 1), alone / max(len(text), 1)

        return of


def fit(good: list[bytes], bad: list[bytes]) -> QualityModel:
    """Train the dictionaries on even items and the curve on odd ones."""
    model = QualityModel(*(_dictionary(texts[::2]) for texts in (good, bad)))
    of = model.measure()
    x = np.array([of(t) for t in good[1::2] + bad[1::2]]).reshape(-1, 2)
    y = np.array([1.0] * len(good[1::2]) + [0.0] * len(bad[1::2]))
    if not 0 < y.sum() < len(y):
        return model
    scale = np.maximum(x.std(0), 1e-9)
    rows, w, ridge = np.append(x / scale, np.ones((len(x), 1)), 1), np.zeros(3), np.array([RIDGE, RIDGE, 1e-6])
    for _ in range(50):  # Newton's method with a ridge on the slopes
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        w -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.diag(ridge), rows.T @ (p - y) + ridge * w)
    return QualityModel(model.good, model.bad, tuple((w[:2] / scale).tolist()), float(w[2]))


def _dictionary(texts: list[bytes]) -> bytes:
    """Trained dictionary, or the texts themselves where they are too few to train on."""
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstd.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES] or b"\n" * 8


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """Bounded lists of good and bad texts for the fit.

    The ids are chosen from the labels alone, so only the chosen texts are moved.
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
    sides = []
    for quality in (1, 0):
        chosen = known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id")).limit(SAMPLE).select("doc_id")
        rows = (docs.where(F.octet_length("text").between(1, SAMPLE_BYTES)).join(F.broadcast(chosen), "doc_id")
                .select(F.col("text").cast("binary").alias("text")).limit(SAMPLE).collect())
        sides.append(sorted(bytes(r.text) for r in rows))
    return sides[0], sides[1]


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row; only the text is read for the score."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        of = model.measure()
        for batch in batches:
            sums = [sum(w * x for w, x in zip(model.weights, of(t.as_py() or b""))) + model.bias for t in batch.column("text")]
            scores = [1 / (1 + exp(-max(-30.0, min(30.0, x)))) for x in sums]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id bigint, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from the fit."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False))
    model = fit(*labelled_sample(docs.where(~held_out), read_table(spark, sf_dir, "labels").where(~held_out)))
    return score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                               (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
