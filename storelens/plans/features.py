"""Jobs that write derived tables: order features, customer tables, layout, audits.

Each writes its tables as snapshots under the dataset folder of the extracts
(``sources.snapshots.dataset_dir``) and returns the result read back from
what it wrote, so the returned frame has a short lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clusters, customers, identities, payments, quality, sales
from ..operators.quality import ConstraintViolation
from ..schemas import TABLE_NAMES
from ..sources.snapshots import dataset_dir, read_bucketed, read_snapshot, write_bucketed, write_snapshot
from ..sources.tables import RetailData, read_table
from .reports import AS_OF


def order_revenue_features(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-order revenue feature table (clustered by order_id) and return it."""
    d = RetailData(spark, root)
    target = f"{dataset_dir(spark, root)}/order_revenue_features"
    write_snapshot(sales.order_revenue(d.orders, d.order_items), target, cluster_by=["order_id"])
    return read_snapshot(spark, target)


def customer_lifetime_spend_report(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Write enriched orders and the customer summary; return the top ``n`` by lifetime payments."""
    d = RetailData(spark, root)
    target = dataset_dir(spark, root)
    buyers = d.customer_rows("first_name", "last_name", "email", "city")
    enriched = payments.orders_enriched(d.orders, d.by_order("payments"), buyers)
    write_snapshot(enriched, f"{target}/orders_enriched", cluster_by=["order_id"])
    summary = payments.customer_summary(read_snapshot(spark, f"{target}/orders_enriched"))
    write_snapshot(summary, f"{target}/customer_summary")
    return payments.top_lifetime_spend(read_snapshot(spark, f"{target}/customer_summary"), n=n)


def customer_net_spend_report(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Write per-order net payments; return the top ``n`` customers by net spend."""
    d = RetailData(spark, root)
    target = f"{dataset_dir(spark, root)}/order_net_paid"
    write_snapshot(payments.order_net_paid(d.orders, d.by_order("payments"), d.refunds), target,
                   cluster_by=["order_id"])
    buyers = d.customer_rows("first_name", "last_name", "email", "city")
    return payments.top_customers_net_spend(read_snapshot(spark, target), buyers, n=n)


def customer_360(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Write the customer profile table (one row per customer) and return it."""
    d = RetailData(spark, root)
    target = f"{dataset_dir(spark, root)}/customer_360"
    profile = customers.customer_360(d.customer_rows("email", "city"), d.orders, d.order_items,
                                     d.payments, d.refunds,
                                     d.returns, as_of=as_of, days=days)
    write_snapshot(profile, target, cluster_by=["customer_id"])
    return read_snapshot(spark, target)


def build_sales_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the wide sales table, one row per order line, and return it."""
    d = RetailData(spark, root)
    target = f"{dataset_dir(spark, root)}/sales"
    write_snapshot(sales.sales_table(d.order_items, d.orders, d.customer_rows("city"), d.products), target)
    return read_snapshot(spark, target)


def customer_clusters(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Write each buyer's recency, frequency and spend; group the buyers into five clusters."""
    d = RetailData(spark, root)
    target = f"{dataset_dir(spark, root)}/customer_measures"
    names = d.customer_rows("first_name", "last_name")
    write_snapshot(customers.customer_rfm(names, d.orders, d.order_items, as_of=as_of, n=None), target)
    return clusters.customer_clusters(read_snapshot(spark, target))


def resolve_customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Each customer_id with the person it belongs to."""
    return identities.resolve_customer_identities(read_table(spark, root, "customers"))


def merge_customer_records(spark: SparkSession, root: str) -> DataFrame:
    """Write one clean record per person and return the table."""
    target = f"{dataset_dir(spark, root)}/people"
    merged = identities.merge_customer_records(read_table(spark, root, "customers"), read_table(spark, root, "shop_orders"))
    write_snapshot(merged, target)
    return read_snapshot(spark, target)


# Fact tables and how they are laid out, besides their buckets by order_id.
FACT_LAYOUT = {
    "shop_orders": {"partition_by": ["order_year"]},
    "order_items": {"sort_by": ["product_id"]},
    "payments": {},
    "shipments": {},
    "refunds": {},
    "product_returns": {},
}


def layout_fact_tables(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Rewrite the six order tables in their layout; return the orders as written.

    Orders are partitioned by order year (date filters prune folders) and
    every table is bucketed by order_id, so joins of tables read by
    ``read_bucketed`` need no shuffle.  Files are sorted: by order_id, so a
    look-up of an order skips row groups, and order_items by product_id, so a
    look-up of a product does.
    Contents never change: each table holds exactly its distinct rows.
    """
    target = f"{dataset_dir(spark, root)}/layout"
    for table, layout in FACT_LAYOUT.items():
        rows = read_table(spark, root, table)
        if table == "shop_orders":
            rows = rows.withColumn("order_year", F.year("order_datetime"))
        write_bucketed(rows, f"{target}/{table}", "order_id", buckets=buckets, **layout)
    out = read_bucketed(spark, f"{target}/shop_orders")
    return out.select("order_id", "order_code", "customer_id", "order_datetime", "status",
                      F.col("order_year").cast("int").alias("order_year"))


LAYOUT_FACT_TABLES_SQL = """
SELECT DISTINCT *, CAST(year(order_datetime) AS INTEGER) AS order_year FROM shop_orders
"""


def constraint_violation_report(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Audit all ten extracts; write the report; with ``strict`` fail on any violation."""
    tables = {name: read_table(spark, root, name) for name in TABLE_NAMES}
    target = f"{dataset_dir(spark, root)}/constraint_violations"
    write_snapshot(quality.constraint_violation_report(tables), target)
    report = read_snapshot(spark, target)
    if strict and report.limit(1).count():
        raise ConstraintViolation("the extracts break the schema's rules; see constraint_violations")
    return report.orderBy("table_name", "rule", "column_name", "key_value")
