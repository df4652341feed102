"""Draw documents that resemble a target collection.

Every word falls into one of a fixed number of buckets.  A bucket's gain is the
logarithm of how much more common it is in the target texts than in the corpus,
kept in one array, and a document's weight is the mean gain of its words.
Random noise makes the draw one in proportion to importance, without replacement.

The scores are ranked by a distributed radix sort.  Each pass orders all rows by
one digit of their key, the last digit first: rows are counted per block and
digit, prefix sums of the counts give every row its place, and rows move there
in blocks.  A pass keeps the order of equal digits, so after the first digit of
the key all rows stand at their final rank.  No pass compares keys, and no block
grows with the data or with ties.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import read_table
from storelens.session import checkpointed

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = "2024"
#: ASCII letters and everything beyond ASCII, once lower-cased.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DIGIT_BITS = 16
BLOCK_ROWS = 1 << 20


def word_buckets(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """Bucket of every word of a text, repeats included."""
    words = WORD.findall((text or "").encode().lower())
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Words of the whole table per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(word_buckets(text.as_py(), buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of target share over corpus share, each bucket counted once more."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: str = SEED) -> int:
    """Thousandths of a Gumbel variate that the document's id decides."""
    draw = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))


def score_documents(documents: DataFrame, gains: np.ndarray, seed: str = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score) of every document (doc_id, text)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for doc_id, text in zip(ids, batch.column(1)):
                found = word_buckets(text.as_py(), len(gains))
                weight = int(gains[found].sum()) // max(len(found), 1)
                rows.append((len(found), weight, weight + noise(doc_id, seed)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]],
                                             ["doc_id", "n_features", "weight", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, n_features long, weight long, score long")


def radix_sort(rows: DataFrame, keys: list[str], digit_bits: int = DIGIT_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``place``, the position of every row (from 0) in ascending order of the long columns ``keys``.

    Keys must not be NULL.  Rows with equal keys get places of their own.  Digits
    in which all rows agree need no pass.
    """
    bounds = rows.agg(*[f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max)]).first()
    rows = checkpointed(rows.withColumn("place", F.monotonically_increasing_id()))
    for key in reversed(keys):
        low, high = bounds[f"min_{key}"] or 0, bounds[f"max_{key}"] or 0
        # Counted from the lowest key, or, where that overflows, with the sign bit flipped: either way without negative numbers.
        whole = F.col(key) - low if high - low < 1 << 63 else F.col(key).bitwiseXOR(F.lit(-1 << 63))
        for shift in range(0, (high - low).bit_length(), digit_bits):
            digit = F.shiftrightunsigned(whole, shift).bitwiseAND((1 << digit_bits) - 1)
            rows = checkpointed(_counting_pass(rows.withColumns(
                {"digit": digit.cast("int"), "block": F.floor(F.col("place") / block_rows)}), 1 << digit_bits))
    return rows


def _counting_pass(rows: DataFrame, digits: int) -> DataFrame:
    """Move rows to their places by one digit, keeping the order of equal ones."""
    counts = checkpointed(rows.groupBy("block", "digit").agg(F.count("*").alias("n")))
    totals = np.zeros(digits, np.int64)
    for digit, n in counts.groupBy("digit").agg(F.sum("n")).collect():  # at most one row per digit
        totals[digit] = n
    smaller = np.cumsum(totals) - totals
    earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("block", "digit", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    columns = [c for c in rows.columns if c not in ("digit", "block")]

    def place(block: pa.Table, offsets: pa.Table) -> pa.Table:
        digit, at = block.column("digit").to_numpy(), block.column("place").to_numpy()
        start = smaller.copy()
        start[offsets.column("digit").to_numpy()] += offsets.column("earlier").to_numpy()
        order = np.lexsort((at, digit))
        ordered = digit[order]
        new = np.empty(len(at), np.int64)
        new[order] = start[ordered] + np.arange(len(at)) - np.searchsorted(ordered, ordered)
        return block.select(columns).set_column(columns.index("place"), "place", pa.array(new))

    return rows.groupBy("block").cogroup(offsets.groupBy("block")).applyInArrow(place, rows.select(columns).schema)


def sample_like_target(documents: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                       buckets: int = BUCKETS, seed: str = SEED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents, likelier the more they resemble the target's texts.

    Returns a row per document: doc_id, n_features (its words), weight, score
    (weight plus noise) and rank, from 1 for the highest score, ties to the
    smaller id; NULL if not drawn.  Only documents with an id and at least
    ``min_words`` words take part.  A NULL text has no words and weight 0; rows
    that repeat an id are ranked one by one.  Other columns are ignored, and an
    empty corpus gives an empty result.
    """
    source = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(source, buckets=buckets), bucket_counts(target, buckets=buckets))
    scored = checkpointed(score_documents(source, gains, seed))
    fit = F.col("doc_id").isNotNull() & (F.col("n_features") >= min_words)
    ordered = radix_sort(scored.where(fit).withColumn("descending", -F.col("score")), ["descending", "doc_id"])
    drawn = percent * ordered.count() // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return ordered.select(*scored.columns, rank.alias("rank")).union(
        scored.where(~fit).withColumn("rank", F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the whole documents table, drawn to resemble the benchmark's texts."""
    return sample_like_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
