"""Near-duplicate documents by SimHash and vantage-point trees.

Two fingerprints at most ``max_bits`` apart agree to within one bit on at least
one of a few segments of their 64 bits.  For each segment a vantage-point tree
divides the fingerprints into shards by their Hamming distance to chosen
vantage points.  By the triangle inequality only a fingerprint within one bit
of a boundary can have a partner on the other side, so just those visit both
sides.  Inside a shard, whole fingerprints are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.graphs import connected_components
from storelens.llm.common import read_table
from storelens.session import checkpointed

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SHARD_SIZE = 2048
SAMPLE_PER_SHARD = 16
MAX_SAMPLE = 65_536
OUTGROWN = 8  # times its planned size, which leaves room for visits from both sides


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: the majority of each bit over the hashes of all word shingles.

    ASCII letters count as lower case.  A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], HASH_SEED) for i, j in zip(starts, stops)), "<u8", len(stops))
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, -(-len(hashes) // 65_536)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, fp) for every document; fp holds the 64 bits as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "fp"])

    source = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(compute, "doc_id long, fp long")


class Node(NamedTuple):
    """A ball around a vantage point; ``inside`` and ``outside`` are nodes or shard numbers."""
    vantage: int
    radius: int
    inside: Node | int
    outside: Node | int


def distance(points: np.ndarray, vantage: int) -> np.ndarray:
    return np.bitwise_count(points ^ np.uint64(vantage))


def grow_tree(sample: np.ndarray, depth: int, reach: int, rng: np.random.Generator,
              shard: int = 1) -> Node | int:
    """Divide a sample ``depth`` times, each time by the ball that leaves the least to compare.

    ``reach`` is how far apart partners may lie, so points that close to the
    boundary from inside count on both sides.
    """
    if depth == 0 or len(sample) < 8:
        return shard
    best = None
    for vantage in rng.choice(sample, 12):
        away = distance(sample, vantage)
        middle = int(np.median(away))
        for radius in (middle - 1, middle):
            inside = np.count_nonzero(away <= radius)
            outside = np.count_nonzero(away > radius - reach)
            if 0 < inside and outside < len(sample):
                cost = inside ** 2 + outside ** 2
                if best is None or cost < best[0]:
                    best = cost, int(vantage), radius, away
    if best is None:
        return shard
    _, vantage, radius, away = best
    return Node(vantage, radius, grow_tree(sample[away <= radius], depth - 1, reach, rng, 2 * shard),
                grow_tree(sample[away > radius - reach], depth - 1, reach, rng, 2 * shard + 1))


def visits(node: Node | int, points: np.ndarray, rows: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every shard with the rows that must be compared there."""
    if not len(rows):
        return
    if isinstance(node, int):
        yield node, rows
        return
    away = distance(points[rows], node.vantage).astype(np.int64)
    yield from visits(node.inside, points, rows[away <= node.radius], reach)
    yield from visits(node.outside, points, rows[away > node.radius - reach], reach)


def segment_masks(segments: int) -> list[int]:
    edges = np.linspace(0, 64, segments + 1).astype(int).tolist()
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]


def links_within(points: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that connect whatever is at most ``max_bits`` apart, directly or over others.

    Each group is explored from its first point; a point leaves the comparison
    as soon as it is linked, so a dense group costs no pairs.
    """
    rest, found, roots = np.unique(points), [], []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        waiting = [root]
        while waiting and len(rest):
            near = np.bitwise_count(rest ^ waiting.pop()) <= max_bits
            if near.any():
                reached, rest = rest[near], rest[~near]
                waiting.extend(reached)
                found.extend(reached.view(np.int64).tolist())
                roots.extend([int(root.view(np.int64))] * len(reached))
    return found, roots


def draw(points: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    return rng.choice(points, count) if len(points) > count else points


def shard_parts(points: np.ndarray, mask: int, reach: int, part_size: int) -> Iterator[np.ndarray]:
    """A shard as it is, or, if it outgrew ``part_size``, the leaves of a tree of its own."""
    depth = max(0, int(np.ceil(np.log2(max(len(points), 1) / part_size))))
    rng, keys = np.random.default_rng(7), points & np.uint64(mask)
    tree = grow_tree(draw(keys, SAMPLE_PER_SHARD << depth, rng), depth, reach, rng)
    for _, rows in visits(tree, keys, np.arange(len(points)), reach):
        yield points[rows]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, shard_size: int = SHARD_SIZE,
               max_sample: int = MAX_SAMPLE) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all at most ``max_bits`` apart.

    The trees that deal fingerprints to shards are grown from at most
    ``max_sample`` points.  Where that is too few for the corpus, shards come out
    larger, and each is divided further by the task that holds it.
    """
    segments = max_bits // 2 + 1
    reach = max_bits // segments
    count = distinct.count()
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / shard_size))))
    expected = min(max_sample, SAMPLE_PER_SHARD << depth)
    drawn = distinct.where(F.pmod(F.xxhash64("fp"), F.lit(1 << 40)) < int(min(1, expected / max(count, 1)) * (1 << 40)))
    sample = np.sort(np.array([r.fp for r in drawn.select("fp").collect()], np.int64).view(np.uint64))
    masks = segment_masks(segments)
    trees = [grow_tree(sample & np.uint64(m), depth, reach, np.random.default_rng(7)) for m in masks]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for number, (mask, tree) in enumerate(zip(masks, trees)):
                for shard, rows in visits(tree, points & np.uint64(mask), np.arange(len(points)), reach):
                    key = np.full(len(rows), shard * len(masks) + number, np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(points[rows].view(np.int64))], ["shard", "fp"])

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        mask = masks[int(shard["shard"].iloc[0]) % len(masks)]
        parts = shard_parts(shard["fp"].to_numpy().view(np.uint64), mask, reach, OUTGROWN * shard_size)
        links = [np.array(links_within(part, max_bits), np.int64) for part in parts]
        return pd.DataFrame(np.concatenate(links, axis=1).T, columns=["a", "b"])

    return distinct.select("fp").mapInArrow(route, "shard long, fp long").groupBy("shard").applyInPandas(compare, "a long, b long")


def find_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Near-duplicate class of every document.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable over fingerprints at most
    ``max_bits`` apart.  NULL, empty and blank texts have fingerprint zero and
    are linked like any other.  Repeated rows share a class.  An empty table
    gives an empty result; other columns of the input are ignored.
    """
    marked = checkpointed(fingerprints(documents, shingle_words, id_col, text_col))
    distinct = checkpointed(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    parts = connected_components(near_links(distinct, max_bits))
    classed = checkpointed(distinct.join(parts, distinct.fp == parts.node, "left")
                           .select("fp", "first_id", F.coalesce("component", "fp").alias("part")))
    lowest = classed.groupBy("part").agg(F.min("first_id").alias("component_id"))
    labels = checkpointed(classed.join(lowest, "part").select("fp", "component_id"))
    return marked.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with the smallest id of their class, with their own columns."""
    dropped = find_near_duplicates(documents, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes over the whole documents table."""
    return find_near_duplicates(read_table(spark, root, "documents"))
