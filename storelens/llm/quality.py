"""Text quality by supervised subword embeddings.

A text is the bag of its words and of the three-byte pieces inside them, each
hashed to a learned vector.  The mean of these vectors goes through a softmax
layer.  Vectors and layer are trained here, in numpy, by stochastic gradient
descent on a bounded sample of labelled documents.  A word that follows itself
counts as one fixed mark, so stuttering is learned once for all words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table
from storelens.llm.language_id import is_held_out

#: Bounds of the training sample: documents on average, and characters of each.
SAMPLE_DOCUMENTS = 6000
SAMPLE_CHARS = 1500
HASH_BITS = 16
DIMENSIONS = 8
EPOCHS = 12
RATE = 4.0
SPREAD = np.uint32(2654435761)  # spreads consecutive codes over the buckets
#: Codes of a repeated word and of the end of a text, which an empty text has as well.
AGAIN, END = np.uint32(1), np.uint32(2)


def features(text: str | None) -> np.ndarray:
    """Bucket of every word and of every piece of three bytes; a space marks a word's ends."""
    words = (text or "").encode().split()
    codes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    codes[1:][codes[1:] == codes[:-1]] = AGAIN
    letters = np.frombuffer(b" %s " % b" ".join(words), np.uint8).astype(np.uint32)
    first, middle, last = letters[:-2], letters[1:-1], letters[2:]
    pieces = (first << 16 | middle << 8 | last)[middle != 32]
    return np.concatenate([[END], codes, pieces]) * SPREAD >> np.uint32(32 - HASH_BITS)


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max())
    return odds / odds.sum()


class QualityModel:
    """Vectors of hashed features, averaged, and a softmax layer over two classes."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.vectors = ((rng.random((1 << HASH_BITS, DIMENSIONS)) - 0.5) / DIMENSIONS).astype(np.float32)
        self.layer = np.zeros((DIMENSIONS, 2), np.float32)

    def train(self, texts: list[str], labels: list[int], epochs: int = EPOCHS, rate: float = RATE) -> None:
        """One step per document and epoch, at a rate that falls to zero."""
        bags = []
        for text in texts:
            buckets, counts = np.unique(features(text), return_counts=True)
            bags.append((buckets, (counts / counts.sum()).astype(np.float32)))
        rng, steps = np.random.default_rng(4), epochs * len(bags)
        for step, k in enumerate(np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)]) if bags else ()):
            buckets, share = bags[k]
            mean = share @ self.vectors[buckets]
            error = softmax(mean @ self.layer)
            error[labels[k]] -= 1
            error *= rate * (1 - step / steps)
            slope = self.layer @ error
            self.layer -= np.outer(mean, error)
            self.vectors[buckets] -= np.outer(share, slope)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of the second class for whole texts."""
        by_bucket = self.vectors @ (self.layer[:, 1] - self.layer[:, 0])  # averages and layer are linear
        odds = np.array([by_bucket[features(t)].mean(dtype=np.float64) for t in texts])
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on about SAMPLE_DOCUMENTS labelled documents (doc_id, quality) that are not held out.

    The sample follows hashes of the ids, and each document gives a piece of
    SAMPLE_CHARS characters from anywhere in its text.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
    share = SAMPLE_DOCUMENTS / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) / 1_000_000 < share)
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))) + 1
    rows = documents.where("text is not null").join(F.broadcast(drawn.select("doc_id", "quality").distinct()), "doc_id").select(
        "doc_id", F.col("quality").cast("int").alias("quality"), F.substring("text", place.cast("int"), F.lit(SAMPLE_CHARS)).alias("piece"))
    sample = sorted(map(tuple, rows.collect()))
    model = QualityModel()
    model.train([piece for _, _, piece in sample], [quality for _, quality, _ in sample])
    return model


def score_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by what ``labels`` (doc_id, quality 0 or 1) call good.

    Returns doc_id, held_out (never learned from), score (0 to 1, higher is
    better) and predicted (1 from a score of one half).  A NULL text scores
    like an empty one.  Labels other than 0 and 1 are left out; without any,
    every score is one half.  Repeated rows score alike, other columns are
    ignored, and an empty table gives an empty result.
    """
    source = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    model = train_quality_model(source, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(model.score(rows.column(2).to_pylist()))],
                                                 ["doc_id", "held_out", "score"])

    return source.select("doc_id", is_held_out().alias("held_out"), "text").mapInArrow(
        score, "doc_id long, held_out boolean, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the whole documents table, learned from the labels table."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
