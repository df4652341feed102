"""Exact duplicates by a tree of merges over sorted digest runs.

Every input partition makes a run: one entry per distinct text digest, in
order, with the row to keep and the number of rows behind it.  In each round,
neighbouring runs meet and merge, until one run is left.  Copies collapse
inside their own run first, so a text that fills a third of the corpus reaches
a merge as one entry per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table
from storelens.session import checkpointed

RUNS = 64
FAN_IN = 4
SLICE_ENTRIES = 10_000
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digests(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One narrow row per document: id, digest of the text without white space, length."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(
        F.col(id_col).alias("doc_id"),
        F.length(text).cast("long").alias("n_chars"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("squeezed"),
        F.pmod(F.spark_partition_id(), F.lit(RUNS)).alias("run"),
    ).select(
        "doc_id", "n_chars", "run",
        F.sha2("squeezed", 256).alias("text_sha256"),
        F.xxhash64("squeezed").alias("verifier"),
    )


def merge_runs(digests: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN,
               slice_entries: int = SLICE_ENTRIES) -> DataFrame:
    """Merge the runs, ``fan_in`` at a time, down to one entry per distinct text.

    A run is held in slices, one sorted array for each equal range of digests;
    there are as many as leave about ``slice_entries`` entries in a slice of the
    last run.  To merge, the arrays of neighbouring runs are laid end to end and
    sorted, which for arrays in order is a linear merge.  Copies then stand side
    by side, at most one from each run, and the first takes over the others'
    rows.  It is the one with the longest original text, then the smallest id
    (a NULL id last).  Two entries count as copies only if digest and verifier,
    an independent hash of the same text, both agree.
    """
    slices = max(1, -(-digests.count() // slice_entries))
    order = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"),
                     F.col("doc_id").alias("keep_id"))
    leading_bits = F.conv(F.substring("text_sha256", 1, 8), 16, 10).cast("long")
    merged = (
        digests.groupBy("run", "text_sha256", "verifier")
        .agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
        .groupBy("run", F.shiftright(leading_bits * slices, 32).alias("slice"))
        .agg(F.sort_array(F.collect_list(F.struct("text_sha256", "verifier", "best", "group_size"))).alias("entries"))
    )

    def is_copy(entry: Column, place: Column) -> Column:
        other = F.get("entries", place)
        return (other.text_sha256 == entry.text_sha256) & (other.verifier == entry.verifier)

    def take_over(entry: Column, place: Column) -> Column:
        rows = entry.group_size
        for k in range(1, fan_in):
            rows += F.when(is_copy(entry, place + k), F.get("entries", place + k).group_size).otherwise(0)
        return F.when(~F.coalesce(is_copy(entry, place - 1), F.lit(False)), entry.withField("group_size", rows))

    while runs > 1:
        runs = -(-runs // fan_in)
        merged = (
            merged.groupBy(F.floor(F.col("run") / fan_in).alias("run"), "slice")
            .agg(F.sort_array(F.flatten(F.collect_list("entries"))).alias("entries"))
            .select("run", "slice", F.array_compact(F.transform("entries", take_over)).alias("entries"))
        )
    return merged.select(F.inline("entries")).select("text_sha256", "verifier", "best.keep_id", "group_size")


def find_exact_duplicates(documents: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    Returns one row per input row: doc_id, keep_id (the document of the group
    that stays), group_size, kept, text_sha256.  A NULL text counts as empty,
    and all empty texts form one group.  Rows that repeat an id count
    separately in group_size and share one decision.  An empty table gives an
    empty result; other columns of the input are ignored.
    """
    digests = checkpointed(text_digests(documents, id_col, text_col))
    groups = checkpointed(merge_runs(digests))
    return digests.join(groups, ["text_sha256", "verifier"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that stay, with their own columns."""
    dropped = find_exact_duplicates(documents).where("not kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact-duplicate groups over the whole documents table."""
    return find_exact_duplicates(read_table(spark, root, "documents"))
