"""Reading the retail extracts.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reads are lazy:
Catalyst prunes unused columns and pushes filters into the Parquet scan.

``RetailData`` gives each analysis the deduplicated view it needs.  Raw
extracts carry exact repeated rows; for every table except customers, rows
with an equal key are copies, so dropping repeats by key is exact and lets the
optimizer prune columns (a full-row ``distinct`` would have to read them all).
Customers may carry one id on differing rows; ``customer_rows`` keeps one row
per id, the one with the greatest email (NULL lowest), then greatest city.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from ..functions.rows import latest_customer_rows, spread_by
from ..schemas import KEYS, TABLE_NAMES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract as it is stored."""
    return spark.read.parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str, names=TABLE_NAMES) -> None:
    """Register each extract as a temporary view so users can write Spark SQL."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def distinct_by_key(df: DataFrame, table: str) -> DataFrame:
    """Drop repeated rows of an extract whose equal-key rows are copies."""
    return df.dropDuplicates(list(KEYS[table]))


class RetailData:
    """Lazily read extracts under ``root`` with their repeats removed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def clean(self, name: str, where: Column | None = None) -> DataFrame:
        """The extract without repeats; ``where`` filters first, so it reaches the scan.

        Rows with equal keys are copies, so a filter keeps all or none of them.
        """
        rows = self.raw(name)
        return distinct_by_key(rows if where is None else rows.where(where), name)

    def by_order(self, name: str) -> DataFrame:
        """The extract without repeats, partitioned by order_id.

        One shuffle then serves the repeats, a grouping by order and a join on
        the order; copies agree on order_id, so naming it in the key changes nothing.
        All tables are dealt alike, into as many partitions as the order lines need.
        """
        key = dict.fromkeys(["order_id", *KEYS[name]])
        return spread_by(self.raw(name), "order_id", rows=self._num_lines).dropDuplicates(list(key))

    @cached_property
    def _num_lines(self) -> int:
        return self.raw("order_items").count()

    @cached_property
    def categories(self) -> DataFrame:
        return self.raw("categories").distinct()

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.raw("suppliers").distinct()

    @property
    def products(self) -> DataFrame:
        return self.clean("products")

    @property
    def orders(self) -> DataFrame:
        return self.clean("shop_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.by_order("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.clean("payments")

    @property
    def shipments(self) -> DataFrame:
        return self.clean("shipments")

    @property
    def refunds(self) -> DataFrame:
        """Refunds are delivered without repeats."""
        return self.raw("refunds")

    @property
    def returns(self) -> DataFrame:
        return self.clean("product_returns")

    @property
    def customers(self) -> DataFrame:
        """One row per customer_id (see module docstring)."""
        return latest_customer_rows(self.raw("customers"))

    def customer_rows(self, *columns: str) -> DataFrame:
        """The same pick, reading only what the named columns need."""
        return latest_customer_rows(self.raw("customers"), list(columns))
