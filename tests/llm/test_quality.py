"""The quality classifier on held-out rows.  All texts are made up for the tests."""

import random

import numpy as np

from storelens.llm import quality

SCHEMA = "doc_id long, text string, score string"


def test_features_of_whole_texts():
    assert len(quality.features(None)) == len(quality.features(" \n")) == 1
    # The end, two words, and three pieces of each.
    assert len(quality.features("abc dé")) == 1 + 2 + 3 + 3
    stutter, other = quality.features("abc abc abc"), quality.features("xyz xyz")
    assert stutter[2] == stutter[3] == other[2] and stutter[1] != other[1]


def test_held_out_documents(spark):
    rng = random.Random(6)
    syllables = "ka to mi re su la en or".split()

    def text(good):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(40)]
        if good:
            return " ".join(words) + "."
        return rng.choice([" ".join(w + "##" for w in words), " ".join(words[:1] * 40), " | ".join(words)])

    rows = [(k, text(k % 3 > 0), None) for k in range(600)]
    odd = [(1000, None, None), (1001, "", None), (None, "ka to", "x"), (1002, "long " * 50_000, None), rows[0], rows[0]]
    labels = [(k, int(k % 3 > 0), 0) for k in range(600)] + [(5, None, 0), (None, 1, 0), (7, 9, 0)]
    table, known = spark.createDataFrame(rows + odd, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, text int")
    got = quality.score_quality(table, known).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    held_out = [r.predicted == (r.doc_id % 3 > 0) for r in got if r.held_out and r.doc_id < 600]
    assert len(held_out) > 100 and np.mean(held_out) > 0.97
    assert quality.score_quality(table.limit(0), known).isEmpty()
    assert {r.score for r in quality.score_quality(table, known.limit(0)).collect()} == {0.5}
