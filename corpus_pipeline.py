"""From raw documents to token ids for training a language model.

The stages run in order.  Each takes the documents that its predecessor kept,
is written as Parquet in the shared folder, and hands the written table on, so
a lost executor never costs more than the stage at hand.

Every stage but the last returns the columns of its input, whatever they are, and
an empty table for an empty one.  Stages decide by doc_id: rows that repeat an id
stay or go together, and rows without one always stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import exact_dedup, language_id, phrase_index, piece_encoding, simhash
from storelens.llm.common import read_table, tokenizer_path
from storelens.session import shared_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; a NULL text or one without letters goes."""
    return language_id.keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of texts equal apart from white space: the longest, then the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates; texts without words are one group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that carry no passage of the benchmark; a text without words carries none."""
    return phrase_index.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (packed unsigned 32-bit integers), their number, and the digest of the text read back from them.

    Every row gives one; a NULL text counts as empty and has only the begin and end ids.
    """
    coded = piece_encoding.encode_documents(docs, tokenizer_path(piece_encoding.MODEL), decode=True)
    return coded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", identify_language),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's table."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
