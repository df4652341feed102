"""Linking products to categories and suppliers.

Products carry a category label and a brand as free text; categories and
suppliers are reference lists.  Every rule depends on the product's text
only, so each pass maps the *distinct* labels or brands (a few hundred) and
the result is joined back to the products once.  Rules that a database would
run as an ``OR`` join or a ``LIKE`` join are turned into equi-joins on
derived keys, each key keeping its smallest supplier_id:

* first word or whole name: each supplier contributes two upper-cased keys;
* prefix: each supplier contributes every prefix of its upper-cased name, so
  "starts with the brand" becomes equality with one of them.  Only brands
  that contain LIKE wildcards ('%', '_' or a backslash) go through a real
  ``LIKE`` join, against the supplier list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rows import conform
from ..session import checkpointed
from .cumulative import rank_text
from .sqltext import with_tables

NEW_SUPPLIER_COUNTRY = "India"
NEW_SUPPLIER_SUFFIX = " India"
NEW_SUPPLIER_EMAIL_DOMAIN = "@example.com"


def first_word(col) -> F.Column:
    """Text before the first space (the whole text when there is none)."""
    return F.split_part(col, F.lit(" "), F.lit(1))


def with_category_id(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add category_id: the smallest category whose name equals the label exactly."""
    by_name = categories.groupBy(F.col("category_name").alias("category")).agg(
        F.min("category_id").alias("category_id"))
    return products.join(by_name, "category", "left")


def _min_id_by_key(suppliers: DataFrame, key) -> DataFrame:
    return suppliers.where(key.isNotNull()).groupBy(key.alias("_key")).agg(
        F.min("supplier_id").alias("_sid"))


def _word_or_name_keys(suppliers: DataFrame) -> DataFrame:
    """Smallest supplier_id per upper-cased first word or whole trimmed name."""
    name = F.trim(F.col("supplier_name"))
    keys = suppliers.select(
        "supplier_id",
        F.explode(F.array_distinct(F.array(F.upper(first_word(name)), F.upper(name)))).alias("_k"),
    )
    return _min_id_by_key(keys, F.col("_k"))


def new_suppliers(brands: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Suppliers created for brands nobody supplies.

    ``brands`` holds distinct trimmed brands still unmatched.  A brand gets a
    supplier '<brand> India' unless an existing supplier already matches it by
    first word or whole name, or a supplier of that name exists.  Ids follow
    the largest existing id, in binary order of the brand.
    """
    existing = _word_or_name_keys(suppliers)
    names = suppliers.select(F.trim("supplier_name").alias("_name")).distinct()
    todo = (
        brands.join(existing, F.upper(brands["brand"]) == existing["_key"], "left_anti")
        .withColumn("_name", F.concat(F.col("brand"), F.lit(NEW_SUPPLIER_SUFFIX)))
        .join(names, "_name", "left_anti")
    )
    start = suppliers.agg(F.coalesce(F.max("supplier_id"), F.lit(0)).cast("long").alias("_start"))
    # ``brands`` is distinct, so ``todo`` is too.
    ranked = todo.join(rank_text(todo, "brand", already_distinct=True), "brand")
    return ranked.crossJoin(F.broadcast(start)).select(
        (F.col("_start") + F.col("rank")).cast("long").alias("supplier_id"),
        F.col("_name").alias("supplier_name"),
        F.concat(F.lower(F.replace(F.col("brand"), F.lit(" "), F.lit("_"))),
                 F.lit(NEW_SUPPLIER_EMAIL_DOMAIN)).alias("contact_email"),
        F.lit(None).cast("string").alias("phone"),
        F.lit(NEW_SUPPLIER_COUNTRY).alias("country"),
    )


def supplier_by_brand(products: DataFrame, suppliers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(brand -> supplier_id for every distinct raw brand, new suppliers).

    Rules, first match wins, smallest id within a rule:
    1. first word of the untrimmed supplier_name equals the untrimmed brand;
    2. trimmed: first word equals the brand ignoring case;
    3. first word or whole trimmed name equals the trimmed brand ignoring case,
       among the suppliers plus those created for unmatched brands.
    """
    brands = products.select("brand").distinct()
    rule1 = _min_id_by_key(suppliers, first_word(F.col("supplier_name")))
    rule2 = _min_id_by_key(suppliers, F.upper(first_word(F.trim(F.col("supplier_name")))))
    step = (
        brands.join(rule1.withColumnRenamed("_sid", "_s1"), brands["brand"] == rule1["_key"], "left")
        .drop("_key")
    )
    step = step.join(rule2.withColumnRenamed("_sid", "_s2"),
                     F.upper(F.trim(step["brand"])) == rule2["_key"], "left").drop("_key")
    # One row per brand; written, because both the new suppliers and the last rule start from it.
    step = checkpointed(step.select("brand", F.coalesce("_s1", "_s2").alias("_s12")))
    missing = step.where(F.col("_s12").isNull()).select(F.trim("brand").alias("brand")).distinct()
    created = checkpointed(new_suppliers(missing, suppliers))
    rule3 = _word_or_name_keys(suppliers.unionByName(created))
    out = step.join(rule3.withColumnRenamed("_sid", "_s3"),
                    F.upper(F.trim(step["brand"])) == rule3["_key"], "left")
    return out.select("brand", F.coalesce("_s12", "_s3").alias("supplier_id")), created


def match_products(products: DataFrame, categories: DataFrame,
                   suppliers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(product_id, brand (trimmed), category_id, supplier_id; new suppliers)."""
    # The catalogue is read once, for the three columns that links depend on.
    labels = checkpointed(products.select("product_id", "brand", "category"))
    by_brand, created = supplier_by_brand(labels, suppliers)
    mapped = (
        with_category_id(labels, categories)
        .join(by_brand, "brand", "left")
        .select("product_id", F.trim("brand").alias("brand"), "category_id", "supplier_id")
    )
    return mapped, created


MATCH_COLUMNS = "product_id bigint, brand string, category_id bigint, supplier_id bigint"


def match_products_to_suppliers(products: DataFrame, categories: DataFrame,
                                suppliers: DataFrame) -> DataFrame:
    mapped, _ = match_products(products, categories, suppliers)
    return conform(mapped, MATCH_COLUMNS)


_MATCH_CTES = with_tables("p", extra="""
cat AS (SELECT category_name, MIN(category_id) AS category_id FROM categories GROUP BY category_name),
s AS (SELECT DISTINCT * FROM suppliers),
b AS (SELECT DISTINCT brand FROM p),
r12 AS (SELECT b.brand,
               COALESCE((SELECT MIN(supplier_id) FROM s WHERE split_part(s.supplier_name, ' ', 1) = b.brand),
                        (SELECT MIN(supplier_id) FROM s
                         WHERE upper(split_part(trim(s.supplier_name), ' ', 1)) = upper(trim(b.brand))))
                 AS sid
        FROM b),
miss AS (SELECT DISTINCT trim(brand) AS brand FROM r12 WHERE sid IS NULL),
todo AS (SELECT brand FROM miss
         WHERE NOT EXISTS (SELECT 1 FROM s WHERE upper(split_part(trim(s.supplier_name), ' ', 1)) = upper(brand)
                                             OR upper(trim(s.supplier_name)) = upper(brand))
           AND NOT EXISTS (SELECT 1 FROM s WHERE trim(s.supplier_name) = brand || ' India')),
created AS (SELECT (SELECT COALESCE(MAX(supplier_id), 0) FROM s)
                   + row_number() OVER (ORDER BY brand) AS supplier_id,
                   brand || ' India' AS supplier_name FROM todo),
alls AS (SELECT supplier_id, supplier_name FROM s UNION ALL SELECT supplier_id, supplier_name FROM created),
r3 AS (SELECT r12.brand, COALESCE(r12.sid,
          (SELECT MIN(supplier_id) FROM alls
           WHERE upper(split_part(trim(alls.supplier_name), ' ', 1)) = upper(trim(r12.brand))
              OR upper(trim(alls.supplier_name)) = upper(trim(r12.brand)))) AS supplier_id
       FROM r12),
m AS (SELECT p.product_id, trim(p.brand) AS brand, cat.category_id, r3.supplier_id, p.category
      FROM p LEFT JOIN cat ON cat.category_name = p.category LEFT JOIN r3 ON r3.brand = p.brand)""")

MATCH_PRODUCTS_TO_SUPPLIERS_SQL = _MATCH_CTES + """
SELECT product_id, brand, category_id, supplier_id FROM m ORDER BY product_id
"""


def mapping_spot_check(mapped: DataFrame, n: int = 25) -> DataFrame:
    """The first ``n`` mapped products by supplier_id (NULLs last), then product_id."""
    out = mapped.orderBy(F.asc_nulls_last("supplier_id"), "product_id").limit(n)
    return conform(out, "brand string, supplier_id bigint")


MAPPING_SPOT_CHECK_SQL = _MATCH_CTES + """
SELECT brand, supplier_id FROM m ORDER BY supplier_id NULLS LAST, product_id LIMIT 25
"""


def unmapped_brands(mapped: DataFrame) -> DataFrame:
    """Distinct trimmed brands with at least one product left without supplier."""
    out = mapped.where(F.col("supplier_id").isNull()).select("brand").distinct().orderBy("brand")
    return conform(out, "brand string")


UNMAPPED_BRANDS_SQL = _MATCH_CTES + """
SELECT DISTINCT brand FROM m WHERE supplier_id IS NULL ORDER BY brand
"""


def brand_mapping_audit(mapped: DataFrame) -> DataFrame:
    """Per trimmed brand: products and the smallest and largest supplier_id received.

    ``mapped`` holds one row per product, so counting rows counts products.
    """
    out = mapped.groupBy("brand").agg(
        F.count("product_id").alias("num_products"),
        F.min("supplier_id").alias("min_supplier_id"),
        F.max("supplier_id").alias("max_supplier_id"),
    ).orderBy("brand")
    return conform(out, "brand string, num_products bigint, min_supplier_id bigint, max_supplier_id bigint")


BRAND_MAPPING_AUDIT_SQL = _MATCH_CTES + """
SELECT brand, COUNT(DISTINCT product_id) AS num_products, MIN(supplier_id) AS min_supplier_id,
       MAX(supplier_id) AS max_supplier_id
FROM m GROUP BY brand ORDER BY brand
"""


def category_mapping_audit(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per raw category label: products and the smallest and largest category_id assigned.

    ``products`` holds one row per product_id, so counting rows counts products.
    """
    out = (
        with_category_id(products.select("product_id", "category"), categories)
        .groupBy("category")
        .agg(F.count("product_id").alias("num_products"),
             F.min("category_id").alias("min_category_id"),
             F.max("category_id").alias("max_category_id"))
        .orderBy("category")
    )
    return conform(out, "category string, num_products bigint, min_category_id bigint, "
                        "max_category_id bigint")


CATEGORY_MAPPING_AUDIT_SQL = _MATCH_CTES + """
SELECT category, COUNT(DISTINCT product_id) AS num_products, MIN(category_id) AS min_category_id,
       MAX(category_id) AS max_category_id
FROM m GROUP BY category ORDER BY category
"""


def _has_wildcard(col) -> F.Column:
    return F.col(col).contains("%") | F.col(col).contains("_") | F.col(col).contains("\\")


def supplier_by_prefix(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """brand -> smallest supplier_id whose trimmed name starts with the trimmed brand, ignoring case.

    Word boundaries are ignored ('Ac' matches 'Acme Ltd').  In a brand, '%'
    stands for any run of characters, '_' for one character and a backslash
    makes the next character literal, as in SQL ``LIKE``.
    """
    brands = products.select("brand").distinct().withColumn("_b", F.upper(F.trim("brand")))
    plain = brands.where(~_has_wildcard("_b"))
    wild = brands.where(_has_wildcard("_b"))

    name = F.upper(F.trim(F.col("supplier_name")))
    prefixes = suppliers.select(
        "supplier_id",
        F.explode(F.sequence(F.lit(0), F.length(name))).alias("_len"),
        name.alias("_name"),
    ).select("supplier_id", F.col("_name").substr(F.lit(1), F.col("_len")).alias("_k"))
    by_prefix = _min_id_by_key(prefixes, F.col("_k"))
    plain_map = plain.join(by_prefix, plain["_b"] == by_prefix["_key"], "left").select(
        "brand", F.col("_sid").alias("supplier_id"))

    # Only brands holding a wildcard need a pattern join.  LIKE accepts a
    # backslash only before a wildcard or another backslash, so others go.
    names = suppliers.select("supplier_id", name.alias("_name"))
    pattern = F.concat(F.regexp_replace("_b", r"(\\[%_\\])|\\", "$1"), F.lit("%"))
    matches = (
        names.join(wild.select("brand", "_b"), F.like(F.col("_name"), pattern))
        .groupBy("brand").agg(F.min("supplier_id").alias("supplier_id"))
    )
    wild_map = wild.select("brand").join(matches, "brand", "left")
    return plain_map.unionByName(wild_map)


def remap_products_by_prefix(products: DataFrame, categories: DataFrame,
                             suppliers: DataFrame) -> DataFrame:
    """Discard earlier links; link categories by exact name and suppliers by name prefix."""
    out = (
        with_category_id(products.select("product_id", "brand", "category"), categories)
        .join(supplier_by_prefix(products, suppliers), "brand", "left")
    )
    return conform(out, "product_id bigint, category_id bigint, supplier_id bigint")


REMAP_PRODUCTS_BY_PREFIX_SQL = with_tables("p") + """
SELECT p.product_id,
       (SELECT MIN(category_id) FROM categories c WHERE c.category_name = p.category) AS category_id,
       (SELECT MIN(supplier_id) FROM suppliers s
        WHERE upper(trim(s.supplier_name)) LIKE upper(trim(p.brand)) || '%' ESCAPE '\\') AS supplier_id
FROM p ORDER BY p.product_id
"""


def category_supplier_pairs(categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every (category, supplier) pair with all their columns.

    Both inputs are fixed reference lists (a handful of categories, tens of
    suppliers) whose size does not grow with the order data; the output is by
    definition their product, so this is the one deliberate cross join, with
    the category list broadcast.
    """
    out = suppliers.crossJoin(F.broadcast(categories)).orderBy("category_id", "supplier_id")
    return conform(out, "category_id bigint, category_name string, supplier_id bigint, "
                        "supplier_name string, contact_email string, phone string, country string")


CATEGORY_SUPPLIER_PAIRS_SQL = """
SELECT c.category_id, c.category_name, s.supplier_id, s.supplier_name, s.contact_email, s.phone, s.country
FROM (SELECT DISTINCT * FROM categories) c CROSS JOIN (SELECT DISTINCT * FROM suppliers) s
ORDER BY 1, 3
"""


def supplier_sales_summary(order_items: DataFrame, mapped: DataFrame,
                           all_suppliers: DataFrame) -> DataFrame:
    """Units and gross sales per linked supplier, plus a NULL row for unlinked products."""
    by_product = order_items.groupBy("product_id").agg(
        F.sum("quantity").alias("_units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_gross"),
    )
    names = all_suppliers.groupBy("supplier_id").agg(F.min("supplier_name").alias("supplier_name"))
    out = (
        by_product.join(mapped.select("product_id", "supplier_id"), "product_id")
        .groupBy("supplier_id")
        .agg(F.count("*").alias("num_products"), F.sum("_units").alias("units_sold"),
             F.sum("_gross").alias("gross_sales"))
        .join(names, "supplier_id", "left")
        .orderBy(F.asc_nulls_last("supplier_id"))
    )
    return conform(out, "supplier_id bigint, supplier_name string, num_products bigint, "
                        "units_sold bigint, gross_sales decimal(38,2)")


SUPPLIER_SALES_SUMMARY_SQL = _MATCH_CTES + """,
oi AS (SELECT DISTINCT * FROM order_items)
SELECT m.supplier_id, (SELECT MIN(supplier_name) FROM alls WHERE alls.supplier_id = m.supplier_id)
         AS supplier_name,
       COUNT(DISTINCT oi.product_id) AS num_products, CAST(SUM(oi.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(oi.quantity * oi.unit_price) AS DECIMAL(38,2)) AS gross_sales
FROM oi JOIN m USING (product_id) GROUP BY m.supplier_id ORDER BY 1 NULLS LAST
"""


def trim_names(df: DataFrame, columns: list[str]) -> DataFrame:
    """Strip outer spaces from the named text columns (tabs are left alone)."""
    return df.withColumns({c: F.trim(F.col(c)) for c in columns})


def reset_links(products: DataFrame) -> DataFrame:
    """Products with category_id and supplier_id cleared (typed NULLs)."""
    return products.withColumns({"category_id": F.lit(None).cast("bigint"),
                                 "supplier_id": F.lit(None).cast("bigint")})


def count_unmapped(mapped: DataFrame) -> DataFrame:
    """One row: remaining_nulls, the number of products without a supplier."""
    return mapped.agg(F.count(F.when(F.col("supplier_id").isNull(), 1)).alias("remaining_nulls"))
