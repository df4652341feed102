"""Catalogue jobs: link products to categories and suppliers, clean the catalogue.

Jobs that change a table write a new snapshot of it (``sources.snapshots``)
under the dataset folder of the extracts they read; a rerun writes the same
content again, so the supplier list never grows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, matching, sales_sheet
from ..operators.sqltext import accepted_rows_sql
from ..schemas import SCHEMAS, column_names
from ..sources.snapshots import (add_columns, columns_present, create_table, dataset_dir, drop_columns,
                                 read_snapshot, truncate_table, write_snapshot)
from ..sources.tables import RetailData
from .ingest import ingest_products


def _match(spark: SparkSession, root: str):
    d = RetailData(spark, root)
    mapped, created = matching.match_products(d.products, d.categories, d.suppliers)
    return d, mapped, created


def match_products_to_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Link every product; append suppliers for unsupplied brands; write the snapshots.

    Writes the supplier list with the new suppliers appended, the products
    with their category_id and supplier_id, and a one-row report of the
    products left without a supplier.  Returns the mapping as written.
    """
    d, mapped, created = _match(spark, root)
    target = dataset_dir(spark, root)
    write_snapshot(d.suppliers.unionByName(created), f"{target}/suppliers_matched")
    write_snapshot(mapped, f"{target}/product_links")
    links = read_snapshot(spark, f"{target}/product_links")
    unlinked = drop_columns(d.products, ["category_id", "supplier_id"])
    linked = unlinked.join(links.select("product_id", "category_id", "supplier_id"), "product_id")
    write_snapshot(linked, f"{target}/products_linked")
    write_snapshot(matching.count_unmapped(links), f"{target}/product_links_report")
    return matching.conform(links, matching.MATCH_COLUMNS)


def remap_products_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Discard links, re-link by exact category name and supplier-name prefix; write the snapshot."""
    d = RetailData(spark, root)
    remapped = matching.remap_products_by_prefix(d.products, d.categories, d.suppliers)
    target = dataset_dir(spark, root)
    write_snapshot(remapped, f"{target}/product_links_by_prefix")
    links = read_snapshot(spark, f"{target}/product_links_by_prefix")
    # The products table itself, with the new links in place of any old ones.
    cleared = drop_columns(d.products, ["category_id", "supplier_id"])
    write_snapshot(cleared.join(links, "product_id"), f"{target}/products_remapped")
    return links


def drop_mapping_columns(spark: SparkSession, root: str) -> DataFrame:
    """Write the products table without category_id and supplier_id and verify.

    Reads the products extract as it is now, with or without the two link
    columns, and checks that the written table lists neither.
    """
    target = dataset_dir(spark, root)
    links = ["category_id", "supplier_id"]
    write_snapshot(drop_columns(RetailData(spark, root).products, links), f"{target}/products")
    left = [r.column_name for r in columns_present(spark, f"{target}/products", links).collect()]
    if left:
        raise RuntimeError(f"products still lists {left}")
    return read_snapshot(spark, f"{target}/products").select(*column_names("products"))


def mapping_spot_check(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    _, mapped, _ = _match(spark, root)
    return matching.mapping_spot_check(mapped, n=n)


def unmapped_brands(spark: SparkSession, root: str) -> DataFrame:
    _, mapped, _ = _match(spark, root)
    return matching.unmapped_brands(mapped)


def brand_mapping_audit(spark: SparkSession, root: str) -> DataFrame:
    _, mapped, _ = _match(spark, root)
    return matching.brand_mapping_audit(mapped)


def category_mapping_audit(spark: SparkSession, root: str) -> DataFrame:
    d = RetailData(spark, root)
    return matching.category_mapping_audit(d.products, d.categories)


def category_supplier_pairs(spark: SparkSession, root: str) -> DataFrame:
    d = RetailData(spark, root)
    return matching.category_supplier_pairs(d.categories, d.suppliers)


def supplier_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    d, mapped, created = _match(spark, root)
    return matching.supplier_sales_summary(d.order_items, mapped, d.suppliers.unionByName(created))


def clean_and_standardize_products(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned catalogue and a report of rows dropped per reason."""
    d = RetailData(spark, root)
    raw = d.raw("products")
    cleaned = cleaning.clean_and_standardize_products(raw, d.categories)
    target = dataset_dir(spark, root)
    write_snapshot(cleaned, f"{target}/products_clean")
    write_snapshot(cleaning.cleaning_report(raw), f"{target}/products_clean_report")
    return read_snapshot(spark, f"{target}/products_clean")


# Plain-SQL statement of the migrated products table: the distinct raw rows.
DROP_MAPPING_COLUMNS_SQL = """
SELECT DISTINCT * FROM products ORDER BY product_id
"""


def standardize_sales_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Write the hand-typed counter sales as typed rows and return them."""
    d = RetailData(spark, root)
    target = f"{dataset_dir(spark, root)}/counter_sales"
    write_snapshot(sales_sheet.standardize_sales_sheet(d.raw("sales_sheet"), d.categories), target)
    return read_snapshot(spark, target)


def rebuild_products_table(spark: SparkSession, root: str) -> DataFrame:
    """Set up the products table for linking: accepted products with empty link columns.

    The table is created if missing and emptied, so no earlier row or link
    stays, even if the load that follows fails.
    """
    target = f"{dataset_dir(spark, root)}/products"
    create_table(spark, target, SCHEMAS["products"])
    truncate_table(spark, target)
    accepted = ingest_products(spark, root)
    write_snapshot(add_columns(accepted, {"category_id": "bigint", "supplier_id": "bigint"}), target)
    return read_snapshot(spark, target)


REBUILD_PRODUCTS_TABLE_SQL = f"""
SELECT *, CAST(NULL AS BIGINT) AS category_id, CAST(NULL AS BIGINT) AS supplier_id
FROM ({accepted_rows_sql("products", column_names("products"))})
"""
