"""Data-quality checks: the schema's constraints as validation jobs.

A row-store database rejects a bad row on write; Parquet has no such
constraints, so each rule here marks the rows that break it.  ``flag_rows``
adds an array of broken rules to every distinct row; a strict load keeps the
rows with an empty array and quarantines the rest with their rules.

Key-based rules (a key on differing rows, a unique value shared by several
keys) are decided by aggregating per key or per value and joining the
offending keys back, never by a window over a possibly hot key.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import RULES, Range, TableRules
from ..session import checkpointed, stored


def apply_defaults(df: DataFrame, defaults: dict[str, object], ddl_types: dict[str, str]) -> DataFrame:
    """Add a column that is absent with its default; an explicit NULL stays NULL."""
    for name, value in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(value).cast(ddl_types[name]))
    return df


def _range_broken(r: Range) -> Column:
    c = F.col(r.column)
    broken = F.lit(False)
    if r.low is not None:
        broken = broken | ((c <= F.lit(r.low)) if r.low_exclusive else (c < F.lit(r.low)))
    if r.high is not None:
        broken = broken | (c > F.lit(r.high))
    return c.isNotNull() & broken


def _all_not_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _label(rule: str, column: str) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def key_text(key: tuple[str, ...]) -> Column:
    """The key as text, composite parts joined by '|'."""
    return F.concat_ws("|", *[F.col(k).cast("string") for k in key])


def _row_checks(rules: TableRules) -> list[Column]:
    """The rules that a row breaks by itself: a label for each, NULL where the row keeps the rule."""
    return [
        *[F.when(F.col(c).isNull(), _label("not_null", c)) for c in rules.not_null],
        *[F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(allowed)), _label("domain", c))
          for c, allowed in rules.domains.items()],
        *[F.when(_range_broken(r), _label("range", r.column)) for r in rules.ranges],
    ]


def _finding(rule: str, columns: tuple[str, ...], value: Column) -> Column:
    """What a key-based check reports about a row: the rule, its columns and the offending value."""
    return F.struct(F.lit(rule).alias("rule"), F.lit(",".join(columns)).alias("column_name"), value.alias("value"))


def _differ(columns: list[str]) -> Column:
    """Whether a group holds differing rows of ``columns``; NULL is a value of its own."""
    return reduce(Column.__or__, [
        F.coalesce(F.min(c) < F.max(c), F.lit(False)) | ((F.count(c) > 0) & (F.count(c) < F.count("*")))
        for c in columns])


def _key_findings(rows: DataFrame, rules: TableRules,
                  parents: dict[str, DataFrame]) -> list[tuple[Column, DataFrame]]:
    """For each key-based rule, the finding that a broken row carries and narrow rows (key, _finding).

    ``rows`` holds the columns that the rules compare, one row per distinct row of the table.
    """
    key, checks = list(rules.key), []

    # A key carried by differing rows.
    finding = _finding("primary_key", rules.key, F.when(_all_not_null(key), ""))
    repeated = rows.groupBy(*key).agg(F.count("*").alias("_n")).where("_n > 1")
    checks.append((finding, repeated.select(*key, finding.alias("_finding"))))

    # A non-NULL value shared by rows of different keys.
    for c in rules.unique:
        finding = _finding("unique", (c,), F.col(c).cast("string"))
        owned = rows.where(F.col(c).isNotNull()).select(c, *key)
        shared = owned.groupBy(c).agg(_differ(key).alias("_shared")).where("_shared").select(c)
        checks.append((finding, owned.join(shared, c, "left_semi").select(*key, finding.alias("_finding"))))

    # A reference without its parent row; one with a NULL part refers to nothing.
    for fk in rules.foreign_keys:
        if fk.parent in parents:
            finding = _finding("foreign_key", fk.columns, key_text(fk.columns))
            orphans = check_foreign_key(rows.select(*dict.fromkeys((*key, *fk.columns))), parents[fk.parent],
                                        list(fk.columns), list(fk.parent_columns))
            checks.append((finding, orphans.select(*key, finding.alias("_finding"))))
    return checks


def flag_rows(rows: DataFrame, rules: TableRules,
              parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Distinct rows of ``rows`` with ``_broken``: array of (rule, column_name) structs.

    ``parents`` maps a parent table name to its rows for the foreign keys.
    NULL passes every rule except not_null; a row with a NULL key part passes
    a foreign key.

    Key-based rules compare few columns.  Where several rules need them, these
    columns are written once, so the table itself is read once for them and once
    for the flags.  What the rules find is collected per key and joined to the
    full rows once.
    """
    df = rows.distinct()
    checks = _row_checks(rules)

    references = [fk.columns for fk in rules.foreign_keys if fk.parent in (parents or {})]
    compared = df.select(*dict.fromkeys([*rules.key, *rules.unique, *chain.from_iterable(references)]))
    by_key = _key_findings(checkpointed(compared) if rules.unique or references else compared, rules, parents or {})
    found = reduce(DataFrame.unionByName, [narrow for _, narrow in by_key])
    found = found.groupBy(*[F.col(k).alias(f"_key_{k}") for k in rules.key]).agg(
        F.collect_set("_finding").alias("_found"))
    same_key = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in rules.key])
    for finding, _ in by_key:
        checks.append(F.when(finding["value"].isNotNull() & F.array_contains("_found", finding),
                             F.struct(finding["rule"].alias("rule"), finding["column_name"].alias("column_name"))))

    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.join(found, same_key, "left").select(*rows.columns, broken.alias("_broken"))


def split_valid(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with one row per broken rule)."""
    cols = [c for c in flagged.columns if c != "_broken"]
    accepted = flagged.where(F.size("_broken") == 0).select(*cols)
    rejected = flagged.where(F.size("_broken") > 0).select(
        *cols, F.explode("_broken").alias("_b")
    ).select(*cols, F.col("_b.rule").alias("rule"), F.col("_b.column_name").alias("column_name"))
    return accepted, rejected


def _suspects(rows: DataFrame, rules: TableRules) -> DataFrame:
    """The rows of ``rows`` that may break a rule other than a foreign key.

    These are the rows that break a rule by themselves, and every row of a key
    that repeats or that holds a unique value of another key.  The keys are found
    from the few columns that the rules compare and stored, so the optimizer knows
    how many there are: if few, the full rows are filtered where they are read.
    """
    compared = rows.select(*dict.fromkeys([*rules.key, *rules.unique]))
    keys = reduce(DataFrame.unionByName, [
        found.select(*rules.key) for _, found in _key_findings(compared, rules, {})])
    keys = stored(keys.distinct().withColumn("_suspect", F.lit(True)))
    broken = reduce(Column.__or__, [check.isNotNull() for check in _row_checks(rules)], ~_all_not_null(rules.key))
    return rows.join(keys, list(rules.key), "left").where(F.col("_suspect") | broken).select(*rows.columns)


def violations(table: str, rows: DataFrame, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every violation of ``table``'s rules, grouped into report rows.

    key_value is the offending row's key as text, or the repeated value for
    a unique rule; violation_rows counts the distinct rows involved.
    """
    rules = RULES[table]
    # A reference is looked up in its whole parent table, so rows with references are flagged in one go.
    flagged = flag_rows(rows if rules.foreign_keys else _suspects(rows, rules), rules, parents)
    exploded = flagged.where(F.size("_broken") > 0).select(
        "*", F.explode("_broken").alias("_b")
    )
    unique_cols = list(rules.unique)
    value_text = F.lit(None).cast("string")
    for c in unique_cols:
        value_text = F.when(F.col("_b.column_name") == c, F.col(c).cast("string")).otherwise(value_text)
    key_value = F.when(F.col("_b.rule") == "unique", value_text).otherwise(key_text(rules.key))
    return exploded.groupBy(
        F.lit(table).alias("table_name"),
        F.col("_b.rule").alias("rule"),
        F.col("_b.column_name").alias("column_name"),
        key_value.alias("key_value"),
    ).agg(F.count("*").alias("violation_rows"))


def constraint_violation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One report over all tables in ``tables`` (raw extracts keyed by table name).

    The violations of each table are stored by themselves: one plan of all rules of
    all tables would be planned anew, as a whole, after each of its many stages.
    """
    parts = []
    for name, rules in RULES.items():
        if name not in tables:
            continue
        parents = {fk.parent: tables[fk.parent] for fk in rules.foreign_keys if fk.parent in tables}
        parts.append(stored(violations(name, tables[name], parents)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "rule", "column_name", F.asc_nulls_first("key_value"))


class ConstraintViolation(Exception):
    """Raised by a strict run when a table breaks its rules."""


__all__ = [
    "apply_defaults", "flag_rows", "split_valid", "violations",
    "constraint_violation_report", "ConstraintViolation", "key_text",
]


# Single-rule checks, each returning the offending rows.


def check_not_null(df: DataFrame, columns: list[str], key: list[str]) -> DataFrame:
    """key, column_name for every NULL in ``columns``."""
    parts = [df.where(F.col(c).isNull()).select(*key, F.lit(c).alias("column_name")) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_key(df: DataFrame, key: list[str]) -> DataFrame:
    """key, row_count for keys carried by several distinct rows or with a NULL part."""
    rows = df.distinct()
    repeated = rows.where(_all_not_null(key)).groupBy(*key).agg(F.count("*").alias("row_count")) \
        .where(F.col("row_count") > 1)
    nulls = rows.where(~_all_not_null(key)).groupBy(*key).agg(F.count("*").alias("row_count"))
    return repeated.unionByName(nulls)


def check_unique(df: DataFrame, column: str, key: list[str]) -> DataFrame:
    """value, row_count for non-NULL values shared by rows of different keys."""
    return (
        df.where(F.col(column).isNotNull()).select(column, *key).distinct()
        .groupBy(F.col(column).alias("value")).agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_domain(df: DataFrame, column: str, allowed) -> DataFrame:
    """Rows whose value is outside ``allowed`` (case-sensitive; NULL passes)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))


def check_range(df: DataFrame, rule: Range) -> DataFrame:
    """Rows breaking the bound (NULL passes)."""
    return df.where(_range_broken(rule))


def check_foreign_key(child: DataFrame, parent: DataFrame, columns: list[str],
                      parent_columns: list[str] | None = None) -> DataFrame:
    """Child rows whose key is absent from ``parent``; a row with a NULL key part passes."""
    parent_columns = parent_columns or columns
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_columns, columns)]).distinct()
    return child.where(_all_not_null(columns)).join(keys, columns, "left_anti")
