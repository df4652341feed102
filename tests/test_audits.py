"""Jobs without a plain-SQL statement, checked by brute force."""

import os
import re
import tempfile

import pandas as pd
import pyarrow.parquet as pq

import support
from storelens.plans import features
from storelens.sources.extracts import read_csv_inferred


def _expected_customer_violations(path):
    df = pq.read_table(path).to_pandas().drop_duplicates()
    out = set()
    key = df["customer_id"].astype("Int64").astype(str)
    for col in ("customer_id", "customer_code", "first_name", "last_name", "email"):
        for k, n in df[df[col].isna()].groupby(key[df[col].isna()]).size().items():
            out.add(("not_null", col, k, n))
    bad = df[df["gender"].notna() & ~df["gender"].isin(["Male", "Female", "Other"])]
    for k, n in bad.groupby(key[bad.index]).size().items():
        out.add(("domain", "gender", k, n))
    for k, n in df.groupby("customer_id").size().items():
        if n > 1:
            out.add(("primary_key", "customer_id", str(k), n))
    for col in ("customer_code", "email", "phone"):
        sub = df[df[col].notna()]
        ids = sub.groupby(col)["customer_id"].nunique()
        rows = sub.groupby(col).size()
        for v in ids[ids > 1].index:
            out.add(("unique", col, v, int(rows[v])))
    return out


def test_violation_report_matches_brute_force(spark):
    for name in ("sf0.01", "odd"):
        root = support.data_dir(name)
        report = features.constraint_violation_report(spark, root).where("table_name = 'customers'")
        got = {(r.rule, r.column_name, r.key_value, r.violation_rows) for r in report.collect()}
        assert got == _expected_customer_violations(os.path.join(root, "customers.parquet"))


def test_inferred_csv_read_keeps_dates_as_text(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "refunds.csv")
    # Made-up refund rows for the test.
    pd.DataFrame({"refund_id": [1, 2], "refund_amount": [10.5, 3.0],
                  "refunded_at": ["2024-01-02 10:00:00", "2024-02-03 11:30:00"],
                  "status": ["Pending", "Completed"]}).to_csv(path, index=False)
    df = read_csv_inferred(spark, path)
    types = dict(df.dtypes)
    assert types == {"refund_id": "int", "refund_amount": "double", "refunded_at": "string",
                     "status": "string"}
    assert [r.refunded_at for r in df.orderBy("refund_id").collect()] == \
        ["2024-01-02 10:00:00", "2024-02-03 11:30:00"]


def test_strict_audit_fails_on_violations(spark):
    import pytest

    from storelens.operators.quality import ConstraintViolation

    with pytest.raises(ConstraintViolation):
        features.constraint_violation_report(spark, support.data_dir("odd"), strict=True)


def test_layout_keeps_exactly_the_distinct_rows(spark):
    from storelens.sources.snapshots import current_snapshot, dataset_dir, read_snapshot
    from storelens.sources.tables import read_table

    root = support.data_dir("sf0.001")
    features.layout_fact_tables(spark, root)
    base = f"{dataset_dir(spark, root)}/layout"
    for table in features.FACT_LAYOUT:
        written = read_snapshot(spark, f"{base}/{table}")
        raw = read_table(spark, root, table)
        cols = raw.columns
        assert support.rows_of_spark(written.select(*cols)) == support.rows_of_spark(raw.distinct())
    files = spark.read.parquet(current_snapshot(spark, f"{base}/shop_orders")).inputFiles()
    assert files and all("order_year=" in f for f in files)


def test_laid_out_tables_join_without_a_shuffle(spark):
    from storelens.sources.snapshots import dataset_dir, read_bucketed
    from storelens.sources.tables import read_table

    root = support.data_dir("sf0.001")
    features.layout_fact_tables(spark, root, buckets=4)
    base = f"{dataset_dir(spark, root)}/layout"
    orders, lines = (read_bucketed(spark, f"{base}/{t}") for t in ("shop_orders", "order_items"))
    joined = orders.hint("merge").join(lines, "order_id").groupBy("order_id").count()
    assert "hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
    raw = read_table(spark, root, "order_items").join(read_table(spark, root, "shop_orders"), "order_id", "left_semi")
    assert joined.count() == raw.select("order_id").distinct().count()


def test_rule_findings_join_the_full_rows_once(spark):
    from storelens.operators.quality import flag_rows
    from storelens.schemas import RULES
    from storelens.sources.tables import read_table

    root = support.data_dir("sf0.001")
    parents = {t: read_table(spark, root, t) for t in ("shop_orders", "payments")}
    for table in ("customers", "refunds"):
        flagged = flag_rows(read_table(spark, root, table), RULES[table], parents)
        plan = flagged._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join LeftOuter") == 1


# Made-up categories: 50 sound rows, then one repeat and each kind of fault.
CATEGORIES = [(k, f"c{k}") for k in range(1, 51)] + [
    (1, "c1"), (60, "c2"), (3, "other"), (None, "x"), (None, "c4"), (70, None)]


def test_audit_compares_full_rows_only_where_a_fault_is_possible(spark, monkeypatch):
    from storelens.operators import quality
    from storelens.schemas import SCHEMAS

    compared = []

    def flag_rows(rows, *rest, flag=quality.flag_rows):
        compared.extend(tuple(r) for r in rows.collect())
        return flag(rows, *rest)

    monkeypatch.setattr(quality, "flag_rows", flag_rows)
    report = quality.violations("categories", spark.createDataFrame(CATEGORIES, SCHEMAS["categories"]))
    assert {tuple(r)[1:] for r in report.collect()} == {
        ("not_null", "category_id", "", 2), ("not_null", "category_name", "70", 1),
        ("primary_key", "category_id", "3", 2),
        ("unique", "category_name", "c2", 2), ("unique", "category_name", "c4", 2)}
    assert sorted(compared, key=repr) == sorted(
        [*CATEGORIES[:4], *CATEGORIES[50:]], key=repr)


def test_a_bucketed_table_is_shuffled_once(spark, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from storelens.functions import rows
    from storelens.sources.snapshots import dataset_dir, read_bucketed

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up lines: repeats, NULLs and an order with many products.
    made = [(k % 20, k) for k in range(60)] * 2 + [(7, k) for k in range(40)] + [(None, 1), (None, 1), (None, None), (3, None)]
    for table in features.FACT_LAYOUT:
        day = "timestamp_ntz'2025-03-01 09:00:00'"
        spark.createDataFrame(made, "order_id bigint, product_id bigint").selectExpr(
            "*", "'O1' order_code", "1L customer_id", f"{day} order_datetime", "'Paid' status",
        ).write.parquet(f"{root}/{table}.parquet")
    plans = []

    def save(writer, *rest, save=DataFrameWriter.saveAsTable):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return save(writer, *rest)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", save)
    monkeypatch.setattr(rows, "TASK_ROWS", 40)
    features.layout_fact_tables(spark, root, buckets=4)
    assert [p.count("hashpartitioning(") for p in plans] == [1] * len(features.FACT_LAYOUT)
    assert all(re.search(r"hashpartitioning\(order_id#\d+L?, 12\)", p) for p in plans)  # 164 rows, 20 a task
    lines = read_bucketed(spark, f"{dataset_dir(spark, root)}/layout/order_items")
    assert sorted(map(repr, (tuple(r) for r in lines.select("order_id", "product_id").collect()))) == sorted(map(repr, set(made)))
