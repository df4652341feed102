"""What each stage of the corpus pipeline keeps.  All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, kept string"
WORDS = [f"{a}{b}" for a in ("ka", "to", "mi", "re") for b in ("lun", "sor", "pet", "dag", "fin")]


def text(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def documents(spark):
    """A hundred clean rows, then copies, a benchmark passage, odd rows, and a column named like a result."""
    rows = [(k, text(k), ("aa", "bb")[k % 2], "x") for k in range(100)]
    rows += [(200, text(1).replace(" ", "\n"), "aa", None), (201, text(2) + " end", "aa", None), (202, text(900), None, None),
             (203, None, "aa", None), (204, "12 ½ !", "aa", None), (205, "", "aa", None), (None, text(3), "aa", None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("i", text(900, 12)), ("j", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("stage, gone", [
    (pipeline.identify_language, {203, 204, 205}), (pipeline.drop_copies, {200, 205}), (pipeline.drop_benchmark_leaks, {202})])
def test_stage_drops_only_what_it_should(spark, documents, root, stage, gone):
    kept = stage(spark, documents, root)
    assert kept.columns == documents.columns
    before = [r.doc_id for r in documents.select("doc_id").collect()]
    assert sorted((r.doc_id for r in kept.select("doc_id").collect()), key=str) == sorted((k for k in before if k not in gone), key=str)
    assert stage(spark, documents.limit(0), root).isEmpty()


def test_near_copies_leave_one(spark, documents, root):
    kept = pipeline.drop_near_copies(spark, documents, root)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == documents.columns
    assert {*range(100), None} <= ids and 200 not in ids  # all clean rows, and no copy that differs in white space only
    assert len(ids & {203, 205}) == 1  # texts without words are one group
