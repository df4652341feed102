"""Row picks and output shaping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import ddl_fields

TASK_ROWS = 250_000  # rows whose hash tables, sorts and windows one task holds at a time


def latest_customer_rows(customers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per customer_id: greatest email (NULL lowest), then greatest city.

    Remaining ties fall to the other columns in table order, so the pick is
    deterministic.  ``max`` over a struct is a partial aggregate: copies and
    competing rows of one hot id collapse map-side before the shuffle, unlike a
    ``row_number`` window that would sort all of them in one task.

    With ``columns``, only the ordering up to the last wanted column is
    compared and read.  That gives the same values: rows that tie on that
    prefix agree on every wanted column.
    """
    others = [c for c in customers.columns if c not in ("customer_id", "email", "city")]
    ordered = ["email", "city", *others]
    if columns is not None:
        wanted = [c for c in columns if c != "customer_id"]
        last = max((ordered.index(c) for c in wanted), default=-1)
        ordered = ordered[: last + 1]
    picked = customers.groupBy("customer_id").agg(
        F.max(F.struct(*[F.col(c) for c in ordered])).alias("_row")
    ) if ordered else customers.select("customer_id").distinct()
    out = picked.select("customer_id", *[F.col(f"_row.{c}").alias(c) for c in ordered])
    if columns is None:
        keep = customers.columns
    else:
        keep = ["customer_id", *[c for c in columns if c != "customer_id"]]
    return out.select(*keep)


def spread_by(df: DataFrame, *keys: str, rows: int | None = None, to_join: bool = True) -> DataFrame:
    """Partition ``df`` by ``keys`` so that a task gets about ``TASK_ROWS`` rows, however large the table.

    Adaptive execution sizes tasks by shuffled bytes.  Narrow rows shuffle to a
    few bytes each, so one task would then hold millions of them in every hash
    table and sort of its stage.  ``rows`` is the number of rows if known;
    otherwise they are counted.  Rows ``to_join`` get no fewer partitions than
    the session's own, so that a join moves the other side, not this one.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) if to_join else 1
    enough = -(-(df.count() if rows is None else rows) // TASK_ROWS)
    return df.repartition(max(least, enough), *keys)


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the DDL's columns in its order, cast to its types."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in ddl_fields(ddl)])


def top_n(df: DataFrame, n: int | None, *order: Column) -> DataFrame:
    """Order by ``order`` and keep the first ``n`` rows (all when ``n`` is None).

    ``orderBy(...).limit(n)`` plans as a distributed top-k
    (TakeOrderedAndProject): each task keeps its own n best rows.
    """
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(n)


def full_name(first: Column, last: Column) -> Column:
    """first, one space, last; NULL if either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def full_name_filled(first: Column, last: Column) -> Column:
    """first, one space, last, with a missing part read as empty text."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))
