"""Benchmark decontamination over a positional inverted index of the corpus.

The index is cut into segments of documents.  A segment holds, per term, the
positions of that term in the segment's running text.  The postings of the
terms that the benchmark uses are stored; in every segment the lists of a
phrase are then intersected, shifted by each term's place in the phrase and
starting from the rarest term, which yields exact phrase matches, or matches
within a few words of their place.
"""

from __future__ import annotations

import itertools
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table
from storelens.session import checkpointed

WINDOW_WORDS = 10
SEGMENT_WORDS = 500_000
ITEMS_PER_PASS = 20_000
BROADCAST_TERMS = 200_000
#: Digits, lower-case letters and everything beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WORD_IN_TEXT = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The entry that lists a segment's documents stands under the empty term.
DOCUMENTS = b""
POSTINGS = "segment long, term binary, positions array<int>, doc_ids array<long>"


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def _segment(number: int, ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
    """Postings of one segment: a row per term, and the row that lists the documents."""
    starts = np.cumsum([0, *map(len, texts)])
    codes, terms = pd.factorize(np.fromiter(itertools.chain.from_iterable(texts), object, starts[-1]))
    positions = np.argsort(codes, kind="stable").astype(np.int32)
    ends = np.cumsum(np.bincount(codes, minlength=len(terms)))
    offsets = np.concatenate([[0], ends, [ends[-1] + len(starts) if len(ends) else len(starts)]]).astype(np.int32)
    rows = len(terms) + 1
    no_ids = np.zeros(rows + 1, np.int32)
    no_ids[-1] = len(ids)
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(rows, number, np.int64)), pa.array([*terms, DOCUMENTS], pa.binary()),
        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([positions, starts]).astype(np.int32))),
        pa.ListArray.from_arrays(pa.array(no_ids), pa.array(ids, pa.int64())),
    ], ["segment", "term", "positions", "doc_ids"])


def build_index(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Postings of every word of every document: (segment, term, positions, doc_ids)."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(words_of(text.as_py()))
                size += len(texts[-1]) + 1
                if size >= segment_words:
                    yield _segment(number, ids, texts)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield _segment(number, ids, texts)

    return documents.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(index, POSTINGS)


def nearest(places: np.ndarray, exact: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The sorted place nearest to each exact one, from those between first and last; -1 if there is none."""
    target = np.clip(exact, first, last)
    at = np.searchsorted(places, target)
    after, before = places[np.minimum(at, len(places) - 1)], places[np.maximum(at - 1, 0)]
    has_after, has_before = (at < len(places)) & (after <= last), (at > 0) & (before >= first)
    closer = has_before & (~has_after | (np.abs(before - exact) <= np.abs(after - exact)))
    return np.where(closer, before, np.where(has_after, after, -1))


def match_phrase(lists: list[np.ndarray], slop: int = 0, documents: np.ndarray | None = None) -> np.ndarray:
    """Positions of each term (columns) in each match (rows) of a phrase.

    ``lists`` are the sorted positions of the phrase's terms, in phrase order.
    A term may stand up to ``slop`` words from its exact place; the nearest
    one in the document of the rarest term counts.  ``documents`` are the
    sorted positions at which documents start, by default a single one.
    """
    order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    starts = lists[order[0]] - order[0]
    found = {order[0]: lists[order[0]]}
    for k in order[1:]:
        if not len(starts):
            break
        if not len(lists[k]):
            return np.empty((0, len(lists)), np.int64)
        if slop:
            borders = np.append([0] if documents is None else documents, np.iinfo(np.int32).max)
            own = np.searchsorted(borders, found[order[0]], "right")
            place = nearest(lists[k], starts + k, borders[own - 1], borders[own] - 1)
            near = (place >= 0) & (np.abs(place - starts - k) <= slop)
        else:
            at = np.searchsorted(lists[k], starts + k)
            place = lists[k][np.minimum(at, len(lists[k]) - 1)]
            near = place == starts + k
        starts, found = starts[near], {j: p[near] for j, p in found.items()} | {k: place[near]}
    if not len(starts):
        return np.empty((0, len(lists)), np.int64)
    return np.stack([found[k] for k in range(len(lists))], axis=1)


def search_segment(postings: dict[bytes, np.ndarray], starts: np.ndarray, items: list[tuple[str, list[bytes]]],
                   window: int, slop: int) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Positions hit in the segment, and the items found in each document (by its place in the segment)."""
    hit, by_document, nothing = [], {}, np.empty(0, np.int32)
    for item_id, words in items:
        lists = [postings.get(w, nothing) for w in words]
        for i in range(max(1, len(lists) - window + 1)):
            part = lists[i:i + window]
            if not all(map(len, part)):
                continue
            places = match_phrase(part, slop, starts)
            if not len(places):
                continue
            owner = np.searchsorted(starts, places, "right") - 1
            whole = owner.min(axis=1) == owner.max(axis=1)
            hit.append(places[whole].ravel())
            for document in np.unique(owner[whole, 0]).tolist():
                by_document.setdefault(document, set()).add(item_id)
    return np.unique(np.concatenate(hit)) if hit else nothing, by_document


def search_index(postings: DataFrame, items: list[tuple[str, list[bytes]]], window: int = WINDOW_WORDS,
                 slop: int = 0) -> DataFrame:
    """One row per document and pass: its place, id, word count, words hit and items found."""
    def search(segment: pa.Table) -> pa.Table:
        lists = {}
        for batch in segment.to_batches():
            positions = batch.column("positions")
            offsets, values = positions.offsets.to_numpy(), positions.values.to_numpy()
            for k, term in enumerate(batch.column("term").to_pylist()):
                lists[term] = values[offsets[k]:offsets[k + 1]]
                if term == DOCUMENTS:
                    ids = batch.column("doc_ids")[k].as_py()
        starts = lists.pop(DOCUMENTS)
        hits, found = search_segment(lists, starts[:-1], items, window, slop)
        per_document = np.diff(np.searchsorted(hits, starts))
        return pa.table({
            "segment": pa.array([segment.column("segment")[0].as_py()] * len(ids), pa.int64()),
            "place": pa.array(range(len(ids)), pa.int32()), "doc_id": pa.array(ids, pa.int64()),
            "n_words": pa.array(np.diff(starts), pa.int64()),
            "hits": pa.array([hits[e - n:e].tolist() for n, e in zip(per_document, np.cumsum(per_document))], pa.list_(pa.int32())),
            "items": pa.array([sorted(found.get(k, ())) for k in range(len(ids))], pa.list_(pa.string())),
        })

    return postings.groupBy("segment").applyInArrow(
        search, "segment long, place int, doc_id long, n_words long, hits array<int>, items array<string>")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents carry passages of the benchmark.

    A phrase is any ``window`` consecutive words of an item; an item with
    fewer words, but not none, is one phrase.  Words are runs of ASCII letters
    and digits, ignoring case, and of all characters beyond ASCII.  Returns
    one row per document: doc_id, n_words, n_hit (words inside an occurrence
    of a phrase), n_items, items_sha256 (of the sorted item ids, comma-joined)
    and contaminated.  NULL and empty texts have no words; an item without an
    id counts under the empty id; items repeated under one id count once.
    Without benchmark items every document is clean.  Other columns are ignored.

    The benchmark is searched in passes of bounded size over the stored index.
    What a pass finds is written before the next items are read, so only one
    pass is in memory at a time.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.explode(F.regexp_extract_all(lowered, F.lit(WORD_IN_TEXT), F.lit(0)))
    terms = checkpointed(items.select(words.alias("word")).distinct().select(F.encode("word", "UTF-8").alias("term"))
                         .union(items.sparkSession.range(1).select(F.lit(DOCUMENTS).alias("term"))))
    if terms.count() <= BROADCAST_TERMS:
        terms = F.broadcast(terms)
    postings = checkpointed(build_index(documents, id_col, text_col).join(terms, "term", "left_semi").select(
        "segment", "term", "positions", "doc_ids"))

    queries = ((item_id, words_of(text)) for item_id, text in items.toLocalIterator())
    queries = (q for q in queries if q[1])
    found = checkpointed(search_index(postings, list(itertools.islice(queries, ITEMS_PER_PASS)), window, slop))
    while more := list(itertools.islice(queries, ITEMS_PER_PASS)):
        found = found.union(checkpointed(search_index(postings, more, window, slop).where(F.size("hits") > 0)))
    per_document = found.groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return per_document.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with their own columns."""
    dropped = find_contamination(documents, benchmark).where("contaminated").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the whole documents table."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
