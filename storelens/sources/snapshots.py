"""Table snapshots with an atomic switch.

A table lives in ``<base>/<name>/``.  Each write goes to a fresh folder
``snapshot=<id>`` and, once Spark has committed it, a small pointer file
``_CURRENT`` is replaced by a rename, which Hadoop-compatible file systems
perform atomically.  Readers resolve the pointer, so they see the old
snapshot or the new one, never a mix, and a job that stops half-way leaves
the previous snapshot in force; rerunning it writes a complete new one.

Old snapshots are kept: removing data that earlier runs wrote is left to
the table's owner (as with a table format's vacuum).
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..functions import rows
from ..session import output_dir

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def dataset_dir(spark: SparkSession, root: str, base: str | None = None) -> str:
    """Folder for the tables a job derives from the extracts under ``root``.

    Derived tables of different inputs never mix: the folder is keyed by a
    hash of the input location.
    """
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{(base or output_dir(spark)).rstrip('/')}/storelens/{tag}"


def current_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    fs, _, jvm = _fs(spark, table_dir)
    pointer = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{POINTER}")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        name = reader.readLine()
    finally:
        stream.close()
    return f"{table_dir}/{name.strip()}" if name else None


def _switch(spark: SparkSession, table_dir: str, snapshot_name: str) -> None:
    fs, _, jvm = _fs(spark, table_dir)
    Path = jvm.org.apache.hadoop.fs.Path
    tmp = Path(f"{table_dir}/.{POINTER}.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(snapshot_name.encode("utf-8")))
    finally:
        out.close()
    final = Path(f"{table_dir}/{POINTER}")
    # Rename onto an existing file is refused by some file systems; the
    # FileContext rename with OVERWRITE replaces it in one step.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    opts = jvm.org.apache.hadoop.fs.Options.Rename.values()
    overwrite = [o for o in opts if o.toString() == "OVERWRITE"][0]
    gateway = spark.sparkContext._gateway
    arr = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    arr[0] = overwrite
    fc.rename(tmp, final, arr)


def _new_name() -> str:
    return f"snapshot={int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, table_dir: str, *, partition_by: list[str] | None = None,
                   cluster_by: list[str] | None = None, sort_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of the table at ``table_dir`` and switch to it.

    ``cluster_by`` hash-partitions the rows so each file holds a range of
    keys (joins and point lookups on that key touch few files);
    ``sort_by`` sorts rows inside each file so Parquet statistics skip row
    groups; ``partition_by`` writes one folder per value for pruning.
    """
    spark = df.sparkSession
    name = _new_name()
    path = f"{table_dir}/{name}"
    out = df
    if cluster_by and partition_by:
        # Range partitioning keeps each task within one folder value (and a
        # contiguous key range), so a partitioned table gets about one file
        # per task instead of one per task and folder value.
        out = out.repartitionByRange(*partition_by, *cluster_by)
    elif cluster_by:
        out = out.repartition(*cluster_by)
    if sort_by or cluster_by:
        out = out.sortWithinPartitions(*(sort_by or cluster_by))
    writer = out.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    _switch(spark, table_dir, name)
    return path


def _bucketed_name(snapshot: str) -> str:
    """Catalog name of a bucketed snapshot, from its folder's name."""
    return "bucketed_" + re.sub(r"\W", "_", snapshot.rsplit("=", 1)[1])


def write_bucketed(df: DataFrame, table_dir: str, key: str, *, buckets: int | None = None,
                   partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> str:
    """Write the distinct rows of ``df`` as a new snapshot in hash buckets of ``key`` and switch to it.

    The catalog keeps the bucketing, so tables read by ``read_bucketed`` join
    and group by ``key`` without a shuffle if their bucket counts agree.  The
    count defaults to the session's number of shuffle partitions.  Each bucket
    is one file (per ``partition_by`` value), sorted by ``sort_by``; a bucket
    too large for one task is several.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = _new_name()
    # The same hash deals rows to tasks and to buckets, and tasks are a multiple of
    # the buckets, so every task fills one bucket.  Equal rows meet there: removing
    # repeats needs no shuffle of its own.  A task holds its rows twice, to compare
    # and to sort them, so it gets half as many.
    tasks = buckets * max(1, -(-2 * df.count() // (buckets * rows.TASK_ROWS)))
    dealt = df.repartition(tasks, key).distinct()
    writer = dealt.write.format("parquet").bucketBy(buckets, key).sortBy(*(sort_by or [key]))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("path", f"{table_dir}/{name}").saveAsTable(_bucketed_name(name))
    _switch(spark, table_dir, name)
    return f"{table_dir}/{name}"


def read_bucketed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current snapshot with its buckets; a session whose catalog lacks it reads the plain files."""
    path = current_snapshot(spark, table_dir)
    if path is not None and spark.catalog.tableExists(_bucketed_name(path)):
        return spark.table(_bucketed_name(path))
    return read_snapshot(spark, table_dir)


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    path = current_snapshot(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no snapshot under {table_dir}")
    return spark.read.parquet(path)


def create_table(spark: SparkSession, table_dir: str, ddl: str) -> str:
    """Create an empty table of schema ``ddl``; an existing table is left as it is."""
    current = current_snapshot(spark, table_dir)
    if current is not None:
        return current
    return write_snapshot(spark.createDataFrame([], ddl), table_dir)


def truncate_table(spark: SparkSession, table_dir: str) -> str:
    """Switch the table to an empty snapshot with the same columns."""
    return write_snapshot(read_snapshot(spark, table_dir).limit(0), table_dir)


def add_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add all-NULL columns of the given types (existing columns are kept as they are)."""
    from pyspark.sql import functions as F

    return df.withColumns({c: F.lit(None).cast(t) for c, t in columns.items() if c not in df.columns})


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the named columns; names that are absent are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def columns_present(spark: SparkSession, table_dir: str, candidates: list[str]) -> DataFrame:
    """column_name for each candidate the table's current snapshot has."""
    have = set(read_snapshot(spark, table_dir).columns)
    return spark.createDataFrame([(c,) for c in candidates if c in have], "column_name string")
