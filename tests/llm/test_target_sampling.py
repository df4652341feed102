"""Sampling towards a target against the definition in plain Python.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from storelens.llm import target_sampling

SCHEMA = "doc_id long, text string, rank string"


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(rows, target, percent, min_words, buckets):
    def spread(texts):
        return Counter(zlib.crc32(w.encode()) % buckets for t in texts for w in words_of(t))

    corpus, wanted = spread(t for _, t, _ in rows), spread(target)
    size, aim = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    out = []
    for doc_id, text, _ in rows:
        found = [zlib.crc32(w.encode()) % buckets for w in words_of(text)]
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * size / ((corpus[b] + 1) * aim))) for b in found]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        draw = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2 ** 32)))])
    fit = sorted((r for r in out if r[0] is not None and r[1] >= min_words), key=lambda r: (-r[3], r[0]))
    ranks = {id(r): k + 1 for k, r in enumerate(fit[:percent * len(fit) // 100])}
    return [(*r, ranks.get(id(r))) for r in out]


def in_order(rows):
    return sorted(rows, key=lambda r: tuple((v is None, v) for v in r))


def test_sample_by_definition(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("x", "Yé", "7z", "日")]
    rows = [(k * 7 - 900, " ".join(rng.choices(words[k % 3:], k=rng.randint(0, 30))), "a") for k in range(300)]
    rows += [(None, "ax " * 40, None), (5001, None, "b"), (5002, "", "b"), (5003, "Ax-ax, bx! " * 5000, "b"), rows[7], rows[7]]
    target = ["ax ax bx", None, "", "hx 日 ax"]
    got = target_sampling.sample_like_target(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"), 40, 10, 50)
    assert in_order(map(tuple, got.collect())) == in_order(expected(rows, target, 40, 10, 50))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert target_sampling.sample_like_target(empty, empty).isEmpty()


@pytest.mark.parametrize("digit_bits, block_rows", [(16, 1 << 20), (5, 16)])
def test_radix_sort(spark, digit_bits, block_rows):
    rng = random.Random(3)
    rows = [(rng.randint(-40, 40), rng.choice([k, -k, 5])) for k in range(200)]
    got = target_sampling.radix_sort(spark.createDataFrame(rows, "a long, b long"), ["a", "b"], digit_bits, block_rows).collect()
    assert sorted(r.place for r in got) == list(range(200))
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.place)] == sorted(rows)
