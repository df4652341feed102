"""Byte-balanced shards by sampled splitters.

Records are ordered by a hash of their text, copies by a hash of their id.  A
sample drawn in proportion to record size gives the quantile boundaries of key
ranges.  The ranges are then measured exactly, those that came out overfull are
divided further, and the running byte count inside each range decides the shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import read_table
from storelens.session import checkpointed

RECORD_OVERHEAD = 16
ROWS_PER_RANGE = 500_000
POINTS_PER_RANGE = 32
MAX_RANGES = 20_000


def sized_records(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One narrow row per document: id, size in bytes, checksum and the two-part sort key."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"), F.xxhash64(F.col(id_col)).alias("tie_key"))


def sample_points(records: DataFrame, total: int, expected: int) -> np.ndarray:
    """Sorted distinct keys of about ``expected`` records, drawn in proportion to size.

    The draw hashes the key, so a rerun picks the same records.
    """
    uniform = F.pmod(F.xxhash64("tie_key", "text_key", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    drawn = records.where(uniform < F.col("size") * (expected / total)).select("text_key", "tie_key")
    return np.unique(np.array([tuple(r) for r in drawn.distinct().collect()], dtype=np.int64).reshape(-1, 2), axis=0)


def with_range(records: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Add the index of the key range that holds each record; splitters open a new range."""
    first, second = splitters[:, 0].copy(), splitters[:, 1].copy()

    @F.pandas_udf("int")
    def key_range(text_key: pd.Series, tie_key: pd.Series) -> pd.Series:
        keys, ties = text_key.to_numpy(), tie_key.to_numpy()
        index = np.searchsorted(first, keys, "left")
        beyond = np.searchsorted(first, keys, "right")
        for key in np.unique(keys[beyond > index]):  # a text whose copies span several ranges
            rows = np.flatnonzero(keys == key)
            low, high = index[rows[0]], beyond[rows[0]]
            index[rows] = low + np.searchsorted(second[low:high], ties[rows], "right")
        return pd.Series(index.astype(np.int32))

    return records.withColumn("key_range", key_range("text_key", "tie_key"))


def measure(ranged: DataFrame, ranges: int) -> np.ndarray:
    """Exact (bytes, rows) of each range."""
    totals = np.zeros((ranges, 2), dtype=np.int64)
    for index, size, rows in ranged.groupBy("key_range").agg(F.sum("size"), F.count("*")).collect():
        totals[index] = size, rows
    return totals


def balanced_ranges(records: DataFrame, total: int, ranges: int) -> tuple[DataFrame, np.ndarray]:
    """Records with their key range, and the exact totals of the ranges."""
    points = sample_points(records, total, ranges * POINTS_PER_RANGE)
    chosen = np.unique(np.linspace(0, len(points), ranges + 1).astype(int)[1:-1]) if len(points) else np.array([], int)
    while True:
        ranged = with_range(records, points[chosen])
        totals = measure(ranged, len(chosen) + 1)
        edges = np.concatenate([[0], chosen, [len(points)]])
        overfull = np.flatnonzero((totals[:, 0] > 2 * total / ranges) & (np.diff(edges) > 1))
        if not len(overfull):
            return ranged, totals
        middles = (edges[overfull] + edges[overfull + 1]) // 2
        chosen = np.unique(np.concatenate([chosen, np.maximum(middles, 1)]))


def assign_shards(documents: DataFrame, shards: int = 40, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Place every document in a shard so that all shards hold nearly the same bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus a fixed overhead),
    text_crc32, law ('bytes'), shard, slot (position in the shard, from 0
    without gaps) and grown_shard (NULL: the shard is not a function of the
    key alone).  No shard is off by more than one record.  Equal texts are
    neighbours, so only groups at a boundary or larger than a shard are
    divided.  A NULL text has no bytes.  Rows repeated with the same id each
    get a slot.  An empty table gives an empty result.
    """
    records = checkpointed(sized_records(documents, id_col, text_col))
    total, rows = records.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = min(MAX_RANGES, max(4 * shards, rows // ROWS_PER_RANGE))
    ranged, totals = balanced_ranges(records, max(total, 1), ranges)
    before = np.concatenate([[[0, 0]], np.cumsum(totals, axis=0)[:-1]])
    offsets = F.lit(before[:, 0].tolist()), F.lit(before[:, 1].tolist())

    in_order = Window.partitionBy("key_range").orderBy("text_key", "tie_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = ranged.select(
        "doc_id", "size", "text_crc32",
        (F.get(offsets[0], F.col("key_range")) + F.sum("size").over(in_order)).alias("bytes_through"),
        (F.get(offsets[1], F.col("key_range")) + F.count("*").over(in_order) - 1).alias("position"),
    ).withColumn("shard", F.floor((F.col("bytes_through") - F.col("size") / 2) * shards / max(total, 1)).cast("int"))
    starts = placed.groupBy("shard").agg(F.min("position").alias("first_position"))  # a row per shard
    return placed.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("position") - F.col("first_position")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The whole documents table in 40 shards of nearly equal bytes."""
    return assign_shards(read_table(spark, root, "documents"), 40)
