"""CSV extracts: a typed, checked load and the exploratory inferred load.

``read_csv_typed`` reads every field as text (so nothing is silently turned
into NULL by the parser), then converts each column with ``try_cast``.  A
field that is present but does not convert is a reject: the load returns the
good rows and the rejects with the failing column, or raises in strict mode.
A bare empty field is NULL; a quoted empty string stays an empty string.

``read_csv_inferred`` lets Spark guess column types from the data, as an
exploration notebook does, but keeps date and time columns as their
original text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from ..schemas import ddl_fields

# Text that never occurs in an extract; it keeps Spark from reading a quoted
# empty string as NULL.
_NULL_SENTINEL = "\u0000storelens-null\u0000"


class ExtractError(Exception):
    """Raised by a strict typed load when a value does not convert."""


def read_csv_typed(spark: SparkSession, path: str, ddl: str, strict: bool = False
                   ) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejects) of a header CSV bound to ``ddl`` by position."""
    fields = ddl_fields(ddl)
    text_schema = StructType([StructField(n, StringType()) for n, _ in fields])
    raw = (
        spark.read.option("header", True).option("nullValue", _NULL_SENTINEL)
        .option("mode", "PERMISSIVE").schema(text_schema).csv(path)
    )
    typed_cols = [F.col(n).try_cast(t).alias(n) for n, t in fields]
    failed = F.filter(
        F.array(*[F.when(F.col(n).isNotNull() & F.col(n).try_cast(t).isNull(), F.lit(n)) for n, t in fields]),
        lambda x: x.isNotNull(),
    )
    marked = raw.withColumn("_failed", failed)
    rows = marked.where(F.size("_failed") == 0).select(*typed_cols)
    rejects = marked.where(F.size("_failed") > 0).select(
        *[F.col(n) for n, _ in fields], F.array_join("_failed", ",").alias("failed_columns"))
    if strict and rejects.limit(1).count():
        raise ExtractError(f"{path}: values that do not match the schema")
    return rows, rejects


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with inferred column types; date and time columns stay text."""
    inferred = spark.read.option("header", True).option("inferSchema", True).csv(path)
    as_text = (DateType, TimestampType, TimestampNTZType)
    schema = StructType([
        StructField(f.name, StringType() if isinstance(f.dataType, as_text) else f.dataType)
        for f in inferred.schema.fields
    ])
    return spark.read.option("header", True).schema(schema).csv(path)


def inferred_schema_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: the inferred type and the table's row count."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        cols = spark.createDataFrame(
            [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
            "table_name string, position int, column_name string, inferred_type string")
        counts = df.agg(F.count("*").alias("num_rows")).withColumn("table_name", F.lit(name))
        parts.append(cols.join(counts, "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "position")
