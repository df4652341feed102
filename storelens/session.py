"""Session helpers.

Library jobs never change the settings of a session they are given; these
helpers build a session for command-line use and tests, and resolve the
shared folders a job writes to from the session's own settings.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "storelens.output.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "storelens") -> SparkSession:
    """A local session sized for a laptop or a test run.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew-join splitting copes with hot keys (a reseller customer, a
    best-selling product).  The web UI stays off.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("STORELENS_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    The configured folder is stable across sessions (the context's own
    checkpoint folder adds a per-application suffix), so streaming
    checkpoints under it survive a restart.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir() or None


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables written by jobs.

    ``storelens.output.dir`` wins; otherwise the session's warehouse folder,
    which a cluster points at shared storage.
    """
    value = spark.conf.get(OUTPUT_CONF, None)
    if value:
        return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate files that all executors share.

    The cluster names it in ``spark.checkpoint.dir``.  Only a single-machine
    session without that setting gets a folder of its own.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_CONF, None)
        if folder is None:
            if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from files in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it from Parquet in the shared folder.

    Unlike after a checkpoint, the optimizer knows the size of the result and can
    choose a join by it.
    """
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
