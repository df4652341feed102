"""Structured Streaming jobs: continuous ingest and running daily totals.

All jobs read the extracts as file streams and run with an ``availableNow``
trigger: each run processes whatever arrived since the last run, in
micro-batches, and stops.  Progress lives in a checkpoint folder in shared
storage (``spark.checkpoint.dir`` when the cluster names one), so a job that
is stopped resumes from the last committed batch without loss and without
counting anything twice.

* Ingest appends one folder of checked rows per micro-batch and rewrites
  nothing.  Uniqueness rules reach across batches, so a batch is checked
  together with the earlier rows that share a key or a unique value with it.
  A row can only lose its place by later rows, never win it back, so such
  rows are appended again as rejected, which takes their keys off the table.
* Daily revenue lands order headers and lines as they come (a line may
  arrive long before or after its order) and recomputes only the days that
  the batch touches, then merges them into the daily table.
* Captured payments per day is a native streaming aggregation: repeats are
  dropped by payment_id in the state store and the complete result is
  written each batch.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import line_total, money_sum
from ..functions.rows import spread_by
from ..operators.quality import flag_rows, split_valid
from ..operators.sqltext import LINE_TOTAL, with_tables
from ..plans.ingest import typed
from ..schemas import RULES, SCHEMAS, column_names, ddl_fields, struct_type
from ..session import checkpoint_dir
from ..sources.snapshots import dataset_dir, read_snapshot, write_snapshot
from ..sources.tables import table_path


def _stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The extract as a file stream: new files of the table are picked up as they land.

    A table is either one file ``<root>/<table>.parquet`` or a folder of that
    name holding part files; both are watched.
    """
    path = table_path(root, table)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    is_dir = fs.getFileStatus(hpath).isDirectory()
    reader = spark.readStream.schema(struct_type(table))
    if is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def _checkpoint(spark: SparkSession, root: str, name: str) -> str:
    """Checkpoint folder of one streaming job, tied to the tables it writes.

    Progress and output belong together: the folder is keyed by the output
    location, so a job writing elsewhere starts from the beginning.
    """
    out = dataset_dir(spark, root)
    base = checkpoint_dir(spark) or f"{out}/_checkpoints"
    tag = hashlib.sha1(out.encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/storelens-{tag}-{_generation(spark, f'{out}/stream')}/{name}"


def _generation(spark: SparkSession, folder: str) -> str:
    """Id of a folder's current contents, stored in it as ``_GENERATION``.

    If the output is removed while the shared checkpoint folder survives, the
    next run gets a new id and so a fresh checkpoint, and it rebuilds the
    tables from the start instead of trusting progress that no longer
    matches any output.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/_GENERATION")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(uuid.uuid4().hex[:12].encode("utf-8")))
        finally:
            stream.close()
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
    try:
        return reader.readLine().strip()
    finally:
        reader.close()


def _committed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that Spark has finished writing (they hold _SUCCESS)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().getParent().toString() for found in fs.globStatus(path) or []]


def land_batch(batch: DataFrame, landing: str, batch_id: str) -> None:
    """Write one micro-batch's distinct rows under ``landing/batch_id=<id>`` once.

    Batch numbers restart with every new checkpoint folder, so the id names
    the checkpoint as well as the number.

    Each attempt writes a fresh folder, and a batch with a committed attempt
    is skipped, so nothing is ever overwritten.  An attempt cut short before
    its commit can leave a subset of the batch's rows beside a later complete
    attempt; every reader of the landing drops repeated rows, so such copies
    never count twice.
    """
    path = f"{landing}/batch_id={batch_id}"
    if _committed(batch.sparkSession, f"{path}/*"):
        return
    spread_by(batch, "order_id", to_join=False).distinct().write.mode("errorifexists").parquet(f"{path}/attempt={uuid.uuid4().hex}")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _checked_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All rows that ingest has checked so far: the table's columns, ``_broken`` and ``_known``."""
    folders = _committed(spark, f"{dataset_dir(spark, root)}/stream/{table}/batch_id=*/attempt=*")
    schema = f"{SCHEMAS[table]}, _broken array<struct<rule string, column_name string>>, _known boolean"
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def check_batch(batch: DataFrame, earlier: DataFrame, table: str) -> DataFrame:
    """The batch's distinct rows and the earlier rows it touches, with the rules they break.

    ``_known`` marks keys that an earlier batch delivered.  Earlier rows that
    share nothing with the batch keep their standing and are not read again
    beyond the columns compared.
    """
    rules = RULES[table]
    touched = None
    for columns in (list(rules.key), *([c] for c in rules.unique)):
        shared = earlier.join(batch.select(*columns).distinct(), columns, "left_semi").select(*batch.columns)
        touched = shared if touched is None else touched.unionByName(shared)
    known = touched.select(*rules.key).distinct().withColumn("_known", F.lit(True))
    return flag_rows(batch.unionByName(touched), rules).join(known, list(rules.key), "left").select(
        *batch.columns, "_broken", F.coalesce("_known", F.lit(False)).alias("_known"))


def ingested_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table as ingested so far: accepted rows whose key no later row has spoilt."""
    key = list(RULES[table].key)
    checked = _checked_rows(spark, root, table)
    spoilt = checked.where(F.col("_known") & (F.size("_broken") > 0)).select(*key).distinct()
    accepted = checked.where(~F.col("_known") & (F.size("_broken") == 0))
    return accepted.join(spoilt, key, "left_anti").select(*column_names(table))


def quarantined_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows that ingest has rejected so far, one row per rule they break."""
    return split_valid(_checked_rows(spark, root, table).drop("_known"))[1].distinct()


def stream_ingest(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Continuously ingest ``table``: check each batch, append it, return the table."""
    target = f"{dataset_dir(spark, root)}/stream/{table}"
    checkpoint = _checkpoint(spark, root, f"ingest_{table}")
    progress = _generation(spark, checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{target}/batch_id={progress}-{batch_id}"
        if _committed(batch.sparkSession, f"{path}/attempt=*"):
            return  # a replay of a batch that was written before the stop
        earlier = _checked_rows(batch.sparkSession, root, table)
        check_batch(typed(batch, table), earlier, table).write.parquet(f"{path}/attempt={uuid.uuid4().hex}")

    query = (
        _stream(spark, root, table).writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    _run(query)
    return ingested_rows(spark, root, table)


def stream_ingest_orders(spark: SparkSession, root: str) -> DataFrame:
    return stream_ingest(spark, root, "shop_orders")


def stream_ingest_payments(spark: SparkSession, root: str) -> DataFrame:
    return stream_ingest(spark, root, "payments")


_ORDER_COLS = [n for n, _ in ddl_fields(SCHEMAS["shop_orders"])]
_LINE_COLS = [n for n, _ in ddl_fields(SCHEMAS["order_items"])]
_UNION_COLS = ["_source"] + _ORDER_COLS + [c for c in _LINE_COLS if c not in _ORDER_COLS]


def _as_union(df: DataFrame, source: str, table: str) -> DataFrame:
    types = dict(ddl_fields(SCHEMAS["shop_orders"]) + ddl_fields(SCHEMAS["order_items"]))
    have = set(df.columns)
    return df.select(
        F.lit(source).alias("_source"),
        *[(F.col(c) if c in have else F.lit(None).cast(types[c])).alias(c) for c in _UNION_COLS[1:]],
    )


def daily_revenue(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per calendar day of the order: distinct orders with lines and revenue (line_total)."""
    per_order = order_items.dropDuplicates(["order_id", "line_number"]).groupBy("order_id").agg(
        F.sum(line_total()).alias("_rev"))
    return (
        per_order.join(orders.dropDuplicates(["order_id"]).select(
            "order_id", F.to_date("order_datetime").alias("day")), "order_id")
        .groupBy("day")
        .agg(F.count("*").alias("num_orders"), money_sum(F.col("_rev")).alias("revenue"))
    )


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running daily revenue from the order header and order line streams."""
    target = f"{dataset_dir(spark, root)}/stream"
    orders_landing = f"{target}/_landing/daily_orders"
    lines_landing = f"{target}/_landing/daily_lines"
    daily_dir = f"{target}/daily_revenue"
    checkpoint = _checkpoint(spark, root, "daily_revenue")
    progress = _generation(spark, checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        land_batch(batch.where(F.col("_source") == "orders").select(*_ORDER_COLS), orders_landing, f"{progress}-{batch_id}")
        land_batch(batch.where(F.col("_source") == "lines").select(*_LINE_COLS), lines_landing, f"{progress}-{batch_id}")
        orders = s.read.parquet(orders_landing).select(*_ORDER_COLS)
        lines = spread_by(s.read.parquet(lines_landing).select(*_LINE_COLS), "order_id")
        # Days touched by this batch: days of its orders and of the orders of its lines.
        batch_orders = batch.select("order_id").distinct()
        touched = (
            orders.join(batch_orders, "order_id", "left_semi")
            .select(F.to_date("order_datetime").alias("day")).distinct()
        )
        touched_orders = orders.join(
            touched, F.to_date(orders["order_datetime"]) == touched["day"], "left_semi")
        fresh = daily_revenue(touched_orders, lines.join(touched_orders.select("order_id"), "order_id",
                                                         "left_semi"))
        try:
            kept = read_snapshot(s, daily_dir).join(touched, "day", "left_anti")
        except FileNotFoundError:
            kept = fresh.limit(0)
        write_snapshot(kept.unionByName(fresh), daily_dir)

    orders_stream = _as_union(_stream(spark, root, "shop_orders"), "orders", "shop_orders")
    lines_stream = _as_union(_stream(spark, root, "order_items"), "lines", "order_items")
    query = (
        orders_stream.unionByName(lines_stream).writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    _run(query)
    out = read_snapshot(spark, daily_dir).orderBy("day")
    return out.select(F.col("day").cast("date"), F.col("num_orders").cast("bigint"),
                      F.col("revenue").cast("decimal(38,2)"))


STREAM_DAILY_REVENUE_SQL = with_tables("o", "oi") + f"""
SELECT CAST(o.order_datetime AS DATE) AS day, COUNT(DISTINCT o.order_id) AS num_orders,
       CAST(SUM({LINE_TOTAL}) AS DECIMAL(38,2)) AS revenue
FROM oi JOIN o USING (order_id) GROUP BY 1 ORDER BY 1
"""


def stream_captured_payments_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of captured payments per (day of paid_at, method)."""
    target = f"{dataset_dir(spark, root)}/stream/captured_payments_by_day"
    totals = (
        _stream(spark, root, "payments")
        .where((F.col("status") == "Captured") & F.col("paid_at").isNotNull())
        .dropDuplicates(["payment_id"])
        .groupBy(F.to_date("paid_at").alias("day"), "method")
        .agg(F.count("*").alias("num_payments"), F.sum("amount").alias("amount"))
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, target)

    query = (
        totals.writeStream.outputMode("complete").foreachBatch(per_batch)
        .option("checkpointLocation", _checkpoint(spark, root, "captured_payments_by_day"))
        .trigger(availableNow=True).start()
    )
    _run(query)
    out = read_snapshot(spark, target).orderBy("day", "method")
    return out.select(F.col("day").cast("date"), "method", F.col("num_payments").cast("bigint"),
                      F.col("amount").cast("decimal(38,2)"))


STREAM_CAPTURED_PAYMENTS_BY_DAY_SQL = with_tables("pay") + """
SELECT CAST(paid_at AS DATE) AS day, method, COUNT(*) AS num_payments,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS amount
FROM pay WHERE status = 'Captured' AND paid_at IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""
