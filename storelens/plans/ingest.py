"""Strict loads: raw extract -> checked, typed table plus quarantine.

Each load

1. reads the extract, adds absent columns with their schema defaults and
   casts to the table schema;
2. marks every distinct row with the rules it breaks (``operators.quality``);
3. writes the marked rows once to a staging snapshot, which cuts the lineage
   so the accepted table, the quarantine and the counts are all read from
   that one materialised result instead of recomputing the checks;
4. writes the accepted rows as the new table snapshot (an atomic switch, so a
   rerun after a failure replaces the table as a whole and never appends
   twice), the rejected rows with their rule to ``<table>_quarantine`` and a
   one-row load report to ``<table>_load_report``.

Foreign keys are checked against the raw parent extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import ConstraintViolation, apply_defaults, flag_rows, split_valid
from ..operators.returns_csv import parse_returns, returns_by_id
from ..operators.sqltext import accepted_rows_sql
from ..schemas import RULES, SCHEMAS, column_names, ddl_fields
from ..sources.snapshots import dataset_dir, read_snapshot, write_snapshot
from ..sources.tables import read_table

# Where each accepted table goes and how it is laid out.
LAYOUTS: dict[str, dict] = {
    "customers": {},
    "products": {},
    "categories": {},
    "suppliers": {},
    "shop_orders": {"partition_by": ["order_year"], "cluster_by": ["order_id"]},
    "order_items": {"cluster_by": ["order_id"], "sort_by": ["order_id", "line_number"]},
    "payments": {"cluster_by": ["order_id"]},
    "shipments": {"cluster_by": ["order_id"]},
    "refunds": {},
    "product_returns": {},
}


def typed(raw: DataFrame, table: str) -> DataFrame:
    """Defaults for absent columns, then the table's columns and types."""
    fields = ddl_fields(SCHEMAS[table])
    types = dict(fields)
    df = apply_defaults(raw, RULES[table].defaults, types)
    if table == "product_returns" and "refund_id" not in df.columns:
        # The nine-column returns extract has no refund link.
        df = df.withColumn("refund_id", F.lit(None).cast("bigint"))
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in fields])


def load_table(spark: SparkSession, rows: DataFrame, table: str, target: str,
               parents: dict[str, DataFrame] | None = None, strict: bool = False,
               raw_rows: DataFrame | None = None) -> DataFrame:
    """Validate ``rows`` against ``table``'s rules and write table, quarantine and report.

    Returns the accepted table as written.  With ``strict`` a load that
    rejects any row raises ``ConstraintViolation`` after writing the
    quarantine, and the table keeps its previous snapshot.
    """
    flagged = flag_rows(rows, RULES[table], parents)
    staging_dir = f"{target}/_staging/{table}"
    write_snapshot(flagged, staging_dir)
    staged = read_snapshot(spark, staging_dir)
    accepted, rejected = split_valid(staged)

    write_snapshot(rejected, f"{target}/{table}_quarantine")
    read_count = (raw_rows if raw_rows is not None else rows).agg(F.count("*").alias("rows_read"))
    report = staged.agg(
        F.count("*").alias("distinct_rows"),
        F.count(F.when(F.size("_broken") == 0, 1)).alias("rows_accepted"),
        F.count(F.when(F.size("_broken") > 0, 1)).alias("rows_rejected"),
    ).crossJoin(read_count).select(F.lit(table).alias("table_name"), "rows_read", "distinct_rows",
                                   "rows_accepted", "rows_rejected")
    write_snapshot(report, f"{target}/{table}_load_report")
    if strict:
        bad = read_snapshot(spark, f"{target}/{table}_load_report").where("rows_rejected > 0").limit(1)
        if bad.count():
            raise ConstraintViolation(f"{table}: rows rejected; see {table}_quarantine")

    layout = LAYOUTS.get(table, {})
    if "order_year" in (layout.get("partition_by") or []):
        accepted = accepted.withColumn("order_year", F.year("order_datetime"))
    write_snapshot(accepted, f"{target}/{table}", **layout)
    return read_snapshot(spark, f"{target}/{table}").select(*[n for n, _ in ddl_fields(SCHEMAS[table])])


def ingest(spark: SparkSession, root: str, table: str, base: str | None = None,
           strict: bool = False) -> DataFrame:
    """Load one extract under ``root`` into its checked table."""
    target = dataset_dir(spark, root, base)
    raw = read_table(spark, root, table)
    parents = {fk.parent: read_table(spark, root, fk.parent) for fk in RULES[table].foreign_keys}
    return load_table(spark, typed(raw, table), table, target, parents, strict, raw_rows=raw)


def ingest_customers(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, "customers")


def ingest_products(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, "products")


def ingest_categories_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Load categories (side table) and suppliers; return the accepted suppliers."""
    ingest(spark, root, "categories")
    return ingest(spark, root, "suppliers")


def ingest_orders(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, "shop_orders")


def ingest_order_items(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, "order_items")


def ingest_payments(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, "payments")


def ingest_shipments(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, "shipments")


def ingest_refunds(spark: SparkSession, root: str) -> DataFrame:
    return ingest(spark, root, "refunds")


def reload_returns(spark: SparkSession, root: str) -> DataFrame:
    """Replace the returns table as a whole from the ten- or nine-column extract."""
    return ingest(spark, root, "product_returns")


def load_returns_csv(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Replace the returns table by the returns delivered as CSV text.

    Records that cannot be loaded, and those whose return_id stands on
    differing records, go to ``returns_csv_rejected`` with their text and the
    reason.  With ``strict`` any of them stops the load and the returns table
    stays as it was.
    """
    target = dataset_dir(spark, root)
    write_snapshot(parse_returns(read_table(spark, root, "returns_csv")), f"{target}/_staging/returns_csv")
    parsed = read_snapshot(spark, f"{target}/_staging/returns_csv")
    by_id = returns_by_id(parsed)
    differing = by_id.where("_differ").select("return_id")
    clashes = parsed.where("reason_rejected is null").join(differing, "return_id", "left_semi")
    rejected = parsed.where("reason_rejected is not null").select("line_id", "record", "reason_rejected").unionByName(
        clashes.select("line_id", "record", F.lit("return_id on differing records").alias("reason_rejected")))
    write_snapshot(rejected, f"{target}/returns_csv_rejected")
    if strict and read_snapshot(spark, f"{target}/returns_csv_rejected").take(1):
        raise ConstraintViolation("returns_csv: records rejected; see returns_csv_rejected")
    write_snapshot(by_id.where("not _differ").drop("_differ"), f"{target}/product_returns")
    return read_snapshot(spark, f"{target}/product_returns")



def _accepted_sql(table: str) -> str:
    return accepted_rows_sql(table, column_names(table))


# Plain-SQL statements of the accepted rows of each load.
INGEST_CUSTOMERS_SQL = _accepted_sql("customers")
INGEST_PRODUCTS_SQL = _accepted_sql("products")
INGEST_CATEGORIES_SUPPLIERS_SQL = _accepted_sql("suppliers")
INGEST_ORDERS_SQL = _accepted_sql("shop_orders")
INGEST_ORDER_ITEMS_SQL = _accepted_sql("order_items")
INGEST_PAYMENTS_SQL = _accepted_sql("payments")
INGEST_SHIPMENTS_SQL = _accepted_sql("shipments")
INGEST_REFUNDS_SQL = _accepted_sql("refunds")
RELOAD_RETURNS_SQL = _accepted_sql("product_returns")
