"""Repeated passages by compressed full-text indexes.

Windows of text that could repeat are dealt to shards by content: the smallest
hash of the short word sequences inside a window decides, so equal windows
always meet.  Only windows whose hash occurs in several documents travel, and
of equal stretches only those of the first document: a stream through the index
would find the same for every copy, so one answers for all, and a passage that
fills a third of the corpus stays small.  Each shard keeps its text as an
FM-index, a Burrows-Wheeler transform in a wavelet matrix with packed bits, and
streams its documents backwards through it.  Backward search gives the matching
statistics, cut at the threshold, and with them the first document that holds
each window.

Where a very common passage begins or ends, the words around it differ from
document to document, so those stretches are not equal and still share one
hash.  A hash with more text than a shard should hold is divided further: its
windows are dealt one by one, each by the digest of all its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table
from storelens.session import checkpointed

WINDOW_WORDS = 50
GRAM_WORDS = 8
#: Windows of one stretch that travel together at most, and words per shard to aim at.
STRETCH_WINDOWS = 64
SHARD_WORDS = 300_000
#: Odd constants that spread the bits of word and sequence hashes.
WORD_MIX = np.uint64(0x9E3779B97F4A7C15)
GRAM_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def window_keys(words: list[bytes], window: int = WINDOW_WORDS) -> np.ndarray:
    """For each window, the smallest hash of the word sequences inside it."""
    if len(words) < window:
        return np.empty(0, np.int64)
    gram = min(GRAM_WORDS, window)
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) * WORD_MIX
    codes ^= codes >> np.uint64(29)
    keys = codes[:len(codes) - gram + 1].copy()
    for k in range(1, gram):
        keys = keys * GRAM_MIX + codes[k:len(codes) - gram + 1 + k]
    keys = (keys ^ (keys >> np.uint64(32))) * WORD_MIX
    span, width = window - gram + 1, 1
    while width * 2 <= span:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    if span > width:
        keys = np.minimum(keys[:width - span], keys[span - width:])
    return keys.view(np.int64)


def stretches(documents: DataFrame, window: int) -> DataFrame:
    """Runs of windows with one key: (key, doc_id, first, last, digest).

    ``first`` and ``last`` number the first words of the windows; ``digest``
    is that of all words the windows cover.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)):
                words = words_of(text.as_py())
                keys = window_keys(words, window)
                if len(keys):
                    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                    sizes = np.diff(np.append(new, len(keys)))
                    pieces = -(-sizes // STRETCH_WINDOWS)
                    first = np.repeat(new, pieces) + STRETCH_WINDOWS * (
                        np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                    last = np.append(first[1:], len(keys)) - 1
                    line = b" ".join(words)
                    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
                    digests = [xxhash.xxh3_128_digest(line[i:j]) for i, j in zip(
                        starts[first].tolist(), (starts[last + window] - 1).tolist())]
                    parts.append((keys[first], np.full(len(first), doc_id, np.int64), first, last,
                                  np.array(digests, object)))
            if parts:
                columns = [np.concatenate(c) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(
                        columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                    ["key", "doc_id", "first", "last", "digest"])

    return documents.where("doc_id is not null").mapInArrow(
        cut, "key long, doc_id long, first int, last int, digest binary")


class FullTextIndex:
    """FM-index over word numbers, for strings of up to ``depth`` words."""

    def __init__(self, text: np.ndarray, depth: int):
        self.depth, size = depth, len(text)
        ranks, width = [text.astype(np.int64)], 1
        while width < depth:  # sort suffixes by twice as many words each time
            follow = np.zeros(size, np.int64)
            follow[:-width] = ranks[-1][width:] + 1
            _, rank = np.unique(ranks[-1] * (size + int(text.max()) + 2) + follow, return_inverse=True)
            ranks.append(rank.astype(np.int64))
            width *= 2
        self.suffixes = np.argsort(ranks[-1], kind="stable")
        # Words that neighbouring suffixes share, up to the sorted width.
        left, right = self.suffixes[:-1].copy(), self.suffixes[1:].copy()
        shared = np.zeros(size - 1, np.int64)
        for rank, step in zip(reversed(ranks), (1 << k for k in reversed(range(len(ranks))))):
            inside = (left < size) & (right < size)
            same = inside & (rank[np.minimum(left, size - 1)] == rank[np.minimum(right, size - 1)])
            shared[same] += step
            left[same] += step
            right[same] += step
        #: Borders of the blocks of suffixes that share at least ``depth`` words.
        self.borders = np.concatenate([[0], np.flatnonzero(shared < depth) + 1, [size]])
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        column = text[self.suffixes - 1]  # the word before each suffix
        first = np.arange(int(text.max()) + 1)
        start = np.zeros(len(first), np.int64)
        for shift in reversed(range(max(1, int(text.max()).bit_length()))):
            bits = (column >> shift & 1).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(64 - size % 64, bool)), bitorder="little").view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((shift, packed, ones, size - int(bits.sum())))
            start = self._descend(self.levels[-1], first, start)
            column = np.concatenate([column[~bits], column[bits]])
        self.start = start  # where each word's entries begin after the last level

    @staticmethod
    def _descend(level: tuple[int, np.ndarray, np.ndarray, int], words: np.ndarray, at: np.ndarray) -> np.ndarray:
        shift, packed, ones, zeros = level
        block = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        through = ones[block] + np.bitwise_count(packed[block] & mask)
        return np.where(words >> shift & 1, zeros + through, at - through)

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: put a word in front of the string of each interval."""
        both, at = np.concatenate([words, words]), np.concatenate([low, high])
        for level in self.levels:
            at = self._descend(level, both, at)
        at += (self.before[:-1] - self.start)[both]
        return at[:len(words)], at[len(words):]

    def cut(self, low: np.ndarray) -> np.ndarray:
        """Number of the block that shares ``depth`` words and holds each interval."""
        return np.searchsorted(self.borders, low, "right") - 1


def first_holders(text: np.ndarray, starts: np.ndarray, stops: np.ndarray, owners: np.ndarray,
                  window: int) -> np.ndarray:
    """For every position of the text, the smallest owner that holds the window starting there.

    ``starts`` and ``stops`` bound the streams in the text, each with its owner.
    Every stream is part of the index, so a step always finds the string.
    Positions that start no whole window get -1 as block, shown as the largest id.
    """
    index = FullTextIndex(text, window)
    owner_at = np.full(len(text), np.iinfo(np.int64).max)
    for_streams = np.repeat(np.arange(len(starts)), stops - starts)
    owner_at[np.arange(len(for_streams)) + np.repeat(starts - np.cumsum(stops - starts) + (stops - starts), stops - starts)] = owners[for_streams]
    holder = np.minimum.reduceat(owner_at[index.suffixes], index.borders[:-1])
    result = np.full(len(text), np.iinfo(np.int64).max)
    at, low, high = stops - 1, np.zeros(len(starts), np.int64), np.full(len(starts), len(text))
    length, begin = 0, starts
    while len(at):
        low, high = index.extend(text[at], low, high)
        length += 1
        if length >= window:
            block = index.cut(low)
            low, high = index.borders[block], index.borders[block + 1]
            result[at] = holder[block]
        going = at > begin
        at, begin, low, high = at[going] - 1, begin[going], low[going], high[going]
    return result


def repeated_ranges(segments: pa.Table, window: int) -> pd.DataFrame:
    """Word ranges of a shard's documents that an earlier document holds."""
    lines = [line.split() for line in segments.column("words").to_pylist()]
    sizes = np.array([len(line) for line in lines])
    codes, _ = pd.factorize(np.array([w for line in lines for w in line], object))
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int(sizes.sum()) + len(lines), np.int64)  # zero ends each stretch
    inside = np.ones(len(text), bool)
    inside[starts + sizes] = False
    text[inside] = codes + 1
    owners = segments.column("doc_id").to_numpy()
    holders = first_holders(text, starts, starts + sizes, owners, window)
    stream = np.repeat(np.arange(len(lines)), sizes + 1)
    hit = np.flatnonzero(holders < owners[stream])
    # Neighbouring windows of one stretch make one range.
    opens = np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(stream[hit]) > 0)]) if len(hit) else np.empty(0, bool)
    closes = np.append(opens[1:], True) if len(hit) else opens
    first = segments.column("first").to_numpy()[stream[hit]] + hit - starts[stream[hit]]
    return pd.DataFrame({"doc_id": owners[stream[hit[opens]]], "start": first[opens].astype(np.int32),
                         "stop": (first[closes] + window).astype(np.int32)})


def single_windows(documents: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Each window of the given stretches on its own: (doc_id, start, digest)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, own in zip(*batch.columns):
                words = words_of(text.as_py())
                starts = [k for r in own.as_py() for k in range(r["first"], r["last"] + 1)
                          if k + window <= len(words)]
                digests = [xxhash.xxh3_128_digest(b" ".join(words[k:k + window])) for k in starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id.as_py()] * len(starts), pa.int64()), pa.array(starts, pa.int32()),
                     pa.array(digests, pa.binary())], ["doc_id", "start", "digest"])

    places = runs.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    return documents.join(places, documents.doc_id.eqNullSafe(places.doc_id)).select(
        documents.doc_id, "text", "runs").mapInArrow(cut, "doc_id long, start int, digest binary")


def find_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS,
                           shard_words: int = SHARD_WORDS) -> DataFrame:
    """Word ranges (doc_id, start, stop) whose windows also start in a document with a smaller id.

    ``documents`` has doc_id (long) and text; ``shard_words`` is the text that one shard should hold.
    """
    runs = checkpointed(stretches(documents, window))
    shared = runs.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("key")
    meeting = runs.join(shared, "key")
    copied = meeting.groupBy("key", "digest").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("b")).where(
        "holder < b").drop("b")
    marked = checkpointed(meeting.join(copied, ["key", "digest"], "left").select(
        "key", "doc_id", "first", "last", F.coalesce(F.col("doc_id") > F.col("holder"), F.lit(False)).alias("copy")))
    copies = marked.where("copy").select("doc_id", F.col("first").alias("start"), (F.col("last") + window).alias("stop"))
    wanted = marked.where("not copy")
    n_words = F.sum(F.col("last") - F.col("first") + window)
    crowded = checkpointed(wanted.groupBy("key").agg(n_words.alias("n")).where(F.col("n") > shard_words).select("key"))
    if not crowded.isEmpty():
        # Left lazy: like the shards below and the removal, it reads the one shuffle of the texts.
        windows = single_windows(documents, wanted.join(crowded, "key", "left_semi"), window)
        holders = windows.groupBy("digest").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("b")).where("holder < b")
        copies = copies.union(windows.join(holders, "digest").where("doc_id > holder").select(
            "doc_id", "start", (F.col("start") + window).alias("stop")))
        wanted = wanted.join(crowded, "key", "left_anti")
    words = wanted.agg(F.coalesce(n_words, F.lit(0))).first()[0]
    shards = max(1, words // shard_words)
    places = wanted.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last", F.pmod("key", F.lit(shards)).alias("shard"))).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = []
                for doc_id, text, own in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns)):
                    line = words_of(text)
                    rows += [(r["shard"], doc_id, r["first"], b" ".join(line[r["first"]:r["last"] + window])) for r in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                    ["shard", "doc_id", "first", "words"])

    segments = documents.join(places, documents.doc_id.eqNullSafe(places.doc_id)).select(
        documents.doc_id, "text", "runs").mapInArrow(
        cut, "shard long, doc_id long, first int, words binary")
    return segments.groupBy("shard").applyInArrow(
        lambda shard: pa.Table.from_pandas(repeated_ranges(shard, window), preserve_index=False),
        "doc_id long, start int, stop int").union(copies)


def without_ranges(words: list[bytes], ranges: list[dict] | None) -> list[bytes]:
    """The words outside all ranges."""
    if not ranges:
        return words
    keep = np.ones(len(words), bool)
    for r in ranges:
        keep[r["start"]:r["stop"]] = False
    return [words[k] for k in np.flatnonzero(keep).tolist()]


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                             text_col: str = "text", shard_words: int = SHARD_WORDS) -> DataFrame:
    """Remove every word inside a window that also starts in a document with a smaller id.

    Words are runs of anything but white space.  Returns one row per input
    row: doc_id, n_words, n_removed and text, the words that stay, joined by
    one space.  NULL and empty texts have no words; texts shorter than a
    window, and documents without an id, stay whole.  Repeats inside one
    document stay, and so do rows that repeat an id.  Other columns are
    ignored; an empty table gives an empty result.
    """
    source = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ranges = find_repeated_passages(source, window, shard_words).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "stop")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                ids, texts, ranges = batch.slice(start, 256).columns
                lines = [words_of(t.as_py()) for t in texts]
                kept = [without_ranges(line, r.as_py()) for line, r in zip(lines, ranges)]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(map(len, lines), pa.int64()),
                     pa.array((len(a) - len(b) for a, b in zip(lines, kept)), pa.int64()),
                     pa.array((b" ".join(k).decode() for k in kept), pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"])

    # Both joins of the texts compare ids alike, so the texts are shuffled once and used twice.
    return source.join(ranges, source.doc_id.eqNullSafe(ranges.doc_id), "left").select(
        source.doc_id, "text", "ranges").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of the whole documents table without repeated passages, as counts and digests."""
    return remove_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
