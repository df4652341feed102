"""General clean-up steps and the product catalogue clean-up built from them.

* ``clean_nulls``: drop rows lacking a required value, fill other columns;
* ``deduplicate``: one row per key (exact repeats collapse; a key carried by
  differing rows can be kept by a total order or dropped as ambiguous);
* ``canonical_labels``: map free-text labels onto a reference list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rows import conform
from .sqltext import with_tables

DEFAULT_CURRENCY = "INR"
DEFAULT_GST_RATE = 18


def clean_nulls(df: DataFrame, required: list[str], fills: dict[str, object] | None = None) -> DataFrame:
    """Drop rows with a NULL in ``required``; replace NULLs of the ``fills`` columns."""
    out = df.dropna(subset=required)
    for c, v in (fills or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(out.schema[c].dataType)))
    return out


def drop_ambiguous_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Distinct rows whose key is carried by exactly one distinct row.

    Aggregated per key (``count`` and ``max`` of the row), so a key repeated
    many times collapses map-side.
    """
    cols = df.columns
    per_key = df.distinct().groupBy(*key).agg(
        F.count("*").alias("_n"), F.max(F.struct(*[F.col(c) for c in cols])).alias("_row"))
    return per_key.where(F.col("_n") == 1).select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def deduplicate(df: DataFrame, key: list[str], order: list[Column] | None = None) -> DataFrame:
    """One row per key: the greatest row under ``order`` (then all columns)."""
    cols = df.columns
    order_cols = [o.alias(f"_o{i}") for i, o in enumerate(order or [])]
    ranked = df.select(*cols, *order_cols)
    fields = [F.col(f"_o{i}") for i in range(len(order_cols))] + [F.col(c) for c in cols]
    return ranked.groupBy(*key).agg(F.max(F.struct(*fields)).alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in cols])


def label_key(label: Column) -> Column:
    """Comparison form of a category label: trimmed, lower case, ' and ' read as ' & '."""
    return F.replace(F.lower(F.trim(label)), F.lit(" and "), F.lit(" & "))


def canonical_labels(df: DataFrame, column: str, reference: DataFrame, ref_name: str,
                     ref_id: str) -> DataFrame:
    """Replace ``column`` by the reference name it matches and add that name's id.

    A label matches when its comparison form equals the reference name's;
    the smallest id wins.  Unmatched labels are kept trimmed, with a NULL id.
    """
    ref = reference.groupBy(label_key(F.col(ref_name)).alias("_k")).agg(
        F.min(F.struct(F.col(ref_id), F.col(ref_name))).alias("_m"))
    joined = df.join(ref, label_key(F.col(column)) == F.col("_k"), "left")
    return joined.withColumn(column, F.coalesce(F.col("_m").getField(ref_name), F.trim(F.col(column)))) \
        .withColumn(ref_id, F.col("_m").getField(ref_id)).drop("_k", "_m")


def clean_and_standardize_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The cleaned catalogue, one row per product_id.

    Rows without product_id, product_name or unit_price are dropped, exact
    repeats collapse and a product_id carried by differing rows is dropped.
    Category labels map onto the category list; brand and currency are
    trimmed (currency upper-cased, missing as INR); a missing GST rate is 18.
    """
    usable = products.dropna(subset=["product_id", "product_name", "unit_price"])
    unique = drop_ambiguous_keys(usable, ["product_id"])
    labelled = canonical_labels(unique, "category", categories, "category_name", "category_id")
    out = labelled.select(
        "product_id", "product_name", "category", "category_id",
        F.trim("brand").alias("brand"), "unit_price",
        F.coalesce(F.upper(F.trim("currency")), F.lit(DEFAULT_CURRENCY)).alias("currency"),
        F.coalesce(F.col("gst_rate_percent"), F.lit(DEFAULT_GST_RATE)).alias("gst_rate_percent"),
    )
    return conform(out, CLEAN_PRODUCT_COLUMNS)


CLEAN_PRODUCT_COLUMNS = (
    "product_id bigint, product_name string, category string, category_id bigint, brand string, "
    "unit_price decimal(12,2), currency string, gst_rate_percent int"
)


def cleaning_report(products: DataFrame) -> DataFrame:
    """Rows dropped per reason by ``clean_and_standardize_products``."""
    missing = F.col("product_id").isNull() | F.col("product_name").isNull() | F.col("unit_price").isNull()
    usable = products.where(~missing)
    distinct_usable = usable.distinct()
    ambiguous = distinct_usable.groupBy("product_id").agg(F.count("*").alias("_n")).where("_n > 1") \
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("ambiguous_id_rows"))
    counts = products.agg(
        F.count("*").alias("rows_read"),
        F.count(F.when(missing, 1)).alias("missing_required"),
    )
    repeats = usable.agg(F.count("*").alias("_u")).crossJoin(
        distinct_usable.agg(F.count("*").alias("_d"))).select(
        (F.col("_u") - F.col("_d")).alias("exact_repeats"))
    return counts.crossJoin(repeats).crossJoin(ambiguous)


CLEAN_AND_STANDARDIZE_PRODUCTS_SQL = with_tables("p", extra="""
u AS (SELECT * FROM p WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND unit_price IS NOT NULL),
ok AS (SELECT * FROM u WHERE product_id IN (SELECT product_id FROM u GROUP BY product_id HAVING COUNT(*) = 1)),
cat AS (SELECT replace(lower(trim(category_name)), ' and ', ' & ') AS k,
               arg_min(category_name, category_id) AS name, MIN(category_id) AS id
        FROM categories GROUP BY 1)""") + """
SELECT ok.product_id, ok.product_name, COALESCE(cat.name, trim(ok.category)) AS category,
       cat.id AS category_id, trim(ok.brand) AS brand, ok.unit_price,
       COALESCE(upper(trim(ok.currency)), 'INR') AS currency,
       COALESCE(ok.gst_rate_percent, 18) AS gst_rate_percent
FROM ok LEFT JOIN cat ON cat.k = replace(lower(trim(ok.category)), ' and ', ' & ')
ORDER BY ok.product_id
"""


def standardize_types(df: DataFrame, timestamps: tuple[str, ...] = (), money: tuple[str, ...] = (),
                      money_type: str = "decimal(12,2)") -> DataFrame:
    """Parse text columns into types; values that do not parse become NULL.

    ``timestamps`` are read as timestamp_ntz; ``money`` columns become the
    decimal of the first number in the text, whatever currency mark stands
    around it; separators between digit groups are ignored.
    """
    out = df
    for c in timestamps:
        out = out.withColumn(c, F.col(c).cast("string").try_cast("timestamp_ntz"))
    for c in money:
        text = F.col(c).cast("string")
        number = F.regexp_replace(F.regexp_extract(text, r"\d[\d,]*(\.\d+)?|(?<![A-Za-z])\.\d+", 0), ",", "")
        sign = F.when(text.rlike(r"^[^0-9]*-"), "-").otherwise("")
        out = out.withColumn(c, F.when(number != "", F.concat(sign, number)).try_cast(money_type))
    return out
