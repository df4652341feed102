"""A running list of orders that nobody paid in time.

An order falls due some hours after it was placed.  Orders and captured
payments arrive as two streams, in any order and arbitrarily late, and the
times written in them decide, not their arrival.

A streaming aggregation keeps one small row of state per order: its header and
its first captured payment.  Each micro-batch gets the rows that changed and

1. appends them to ``standings``, which is sorted by due time, so that step 2
   reads only the orders that have just fallen due;
2. works out which changed orders are due, and which waiting ones fell due since
   the last batch, because a newer order moved the clock on;
3. appends to ``reports`` only what differs from the last report of an order: a
   new unpaid order, or one taken back because its payment turned up;
4. writes the new time of the clock, which completes the batch.

A batch cut short is repeated, and skips the steps it had finished, so nothing is
lost or reported twice.  The reports are a log that other jobs can follow.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rows import conform
from ..operators.sqltext import with_tables
from ..sources.snapshots import dataset_dir
from .jobs import _checkpoint, _committed, _generation, _run, _stream

HOURS_TO_PAY = 48
UNPAID_ORDER = ("order_id bigint, order_code string, customer_id bigint, order_datetime timestamp_ntz, "
                "status string, due_at timestamp_ntz")
STANDING = f"{UNPAID_ORDER}, unpaid boolean, sequence bigint"
CLOCK = "latest_order_at timestamp_ntz, sequence bigint"


def order_facts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """What is known of each order: ``placed`` (NULL before its header arrives), first payment and undated payment."""
    header = F.struct("order_code", "customer_id", "order_datetime", "status")
    captured = payments.where(F.col("status") == "Captured")
    facts = orders.select("order_id", header.alias("placed"), F.lit(None).cast("timestamp_ntz").alias("paid_at"),
                          F.lit(False).alias("undated")).unionByName(
        captured.select("order_id", "paid_at", F.col("paid_at").isNull().alias("undated")), allowMissingColumns=True)
    return facts.groupBy("order_id").agg(
        F.max("placed").alias("placed"), F.min("paid_at").alias("paid_at"), F.max("undated").alias("undated"))


def standings(facts: DataFrame, hours: int = HOURS_TO_PAY) -> DataFrame:
    """Orders with the time they fall due and whether they lack a timely payment."""
    due_at = F.col("order_datetime") + F.make_dt_interval(hours=F.lit(hours))
    in_time = F.col("undated") | F.coalesce(F.col("paid_at") <= F.col("due_at"), F.lit(False))
    return (facts.where(F.col("placed").isNotNull()).select("order_id", "placed.*", "paid_at", "undated")
            .withColumn("due_at", due_at).withColumn("unpaid", ~in_time).drop("paid_at", "undated"))


def _moment(at: dt.datetime) -> Column:
    """A timestamp without zone; as text, because a datetime literal would pass through the session's zone."""
    return F.lit(str(at)).cast("timestamp_ntz")


class UnpaidOrderLog:
    """The tables behind the list, each a folder per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _read(self, name: str, ddl: str) -> DataFrame:
        folders = _committed(self.spark, f"{self.folder}/{name}/batch_id=*/attempt=*")
        return self.spark.read.schema(ddl).parquet(*folders) if folders else self.spark.createDataFrame([], ddl)

    def _append(self, rows: DataFrame, name: str, batch: str) -> None:
        path = f"{self.folder}/{name}/batch_id={batch}"
        if not _committed(self.spark, f"{path}/attempt=*"):
            rows.write.parquet(f"{path}/attempt={uuid.uuid4().hex}")

    @staticmethod
    def _latest(rows: DataFrame) -> DataFrame:
        """The last entry of each order."""
        fields = [c for c in rows.columns if c != "order_id"]
        return rows.groupBy("order_id").agg(F.max_by(F.struct(*fields), "sequence").alias("last")).select("order_id", "last.*")

    def reports(self) -> DataFrame:
        """Everything reported so far; ``unpaid`` is false where a report was taken back."""
        return self._read("reports", STANDING)

    def unpaid_orders(self) -> DataFrame:
        return conform(self._latest(self.reports()).where("unpaid"), UNPAID_ORDER)

    def add(self, changed: DataFrame, batch: str) -> None:
        """Take in the changed standings of one micro-batch."""
        done = self._read("clock", CLOCK).agg(F.max("latest_order_at"), F.count("*")).first()
        before, sequence = done[0], done[1] + 1
        self._append(conform(changed.withColumn("sequence", F.lit(sequence)), STANDING)
                     .repartitionByRange("due_at").sortWithinPartitions("due_at"), "standings", batch)
        known = self._read("standings", STANDING)
        changed = known.where(F.col("sequence") == sequence)
        now = changed.agg(F.max("order_datetime")).first()[0]
        now = max((t for t in (before, now) if t is not None), default=None)
        if now is not None:
            fell_due = F.col("due_at") <= _moment(now)
            waited = F.lit(True) if before is None else F.col("due_at") > _moment(before)
            candidates = self._latest(known.where(fell_due & waited).unionByName(changed.where(fell_due)))
            said = self._latest(self.reports()).select("order_id", F.col("unpaid").alias("said"))
            news = candidates.join(said, "order_id", "left").where(F.col("unpaid") != F.coalesce("said", F.lit(False)))
            self._append(conform(news.withColumn("sequence", F.lit(sequence)), STANDING), "reports", batch)
        self._append(self.spark.createDataFrame([(now, sequence)], CLOCK), "clock", batch)


def stream_unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Follow orders and payments, report orders without a timely payment, and return the present list."""
    log = UnpaidOrderLog(spark, f"{dataset_dir(spark, root)}/stream/unpaid_orders")
    checkpoint = _checkpoint(spark, root, "unpaid_orders")
    progress = _generation(spark, checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        changed = standings(batch).persist()
        changed.count()  # also a repeated batch must bring the state up to date, though it may write nothing
        UnpaidOrderLog(batch.sparkSession, log.folder).add(changed, f"{progress}-{batch_id}")
        changed.unpersist()

    facts = order_facts(_stream(spark, root, "shop_orders"), _stream(spark, root, "payments"))
    _run(facts.writeStream.outputMode("update").foreachBatch(per_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return log.unpaid_orders()


STREAM_UNPAID_ORDERS_SQL = with_tables("o", "pay") + f"""
SELECT order_id, order_code, customer_id, order_datetime, status, order_datetime + INTERVAL {HOURS_TO_PAY} HOURS AS due_at
FROM o
WHERE order_datetime + INTERVAL {HOURS_TO_PAY} HOURS <= (SELECT MAX(order_datetime) FROM o)
  AND NOT EXISTS (SELECT 1 FROM pay WHERE pay.order_id = o.order_id AND pay.status = 'Captured'
                  AND (pay.paid_at IS NULL OR pay.paid_at <= o.order_datetime + INTERVAL {HOURS_TO_PAY} HOURS))
"""
