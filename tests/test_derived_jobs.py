"""Returns from CSV text, customer identities, forecast and clusters, on rows made up for the tests."""

import csv
import datetime as dt
import tempfile
from decimal import Decimal as D

import numpy as np
import pytest

from storelens.operators.clusters import MEASURES, customer_clusters
from storelens.operators.forecast import forecast_monthly_revenue
from storelens.operators.identities import resolve_customer_identities
from storelens.operators.quality import ConstraintViolation
from storelens.operators.returns_csv import parse_returns
from storelens.plans import features, ingest, reports
from storelens.schemas import SCHEMAS
from storelens.sources.snapshots import dataset_dir, read_snapshot

import support

GOOD = "7,1,1,5,2,{},2025-01-02 03:04:05,,Approved"


def test_csv_records(spark):
    cases = {
        "return_id,order_id": "header",
        GOOD.format("late"): None,
        GOOD.format("") + ",": None,
        GOOD.format('"a, ""b""\nc\\"') + ", +9 ": None,
        GOOD.format('""' * 1) + ',""': "refund_id",
        GOOD.format("a, b") + ",9": "field count",
        GOOD.format('"cut off'): "quoting",
        GOOD.format('"' + '""' * 20_000 + '"'): None,
        "7,1,1": "field count",
        "": "field count",
        "1.0,x,99999999999,,0,,2025-02-30 00:00:00,2025-01-01,approved":
            "return_id,order_id,line_number,product_id,quantity_returned,initiated_at,approved_at,status",
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "line_id long, record string")
    got = {r.record: r for r in parse_returns(rows).collect()}
    assert {k: got[k].reason_rejected if k in got else "header" for k in cases} == cases
    quoted = got[GOOD.format('"a, ""b""\nc\\"') + ", +9 "]
    assert (quoted.reason, quoted.refund_id, quoted.approved_at) == ('a, "b"\nc\\', 9, None)
    assert got[GOOD.format("") + ","].reason is None


def test_returns_load(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    other = GOOD.format("x").replace("7,", "8,", 1)
    rows = [GOOD.format("x"), GOOD.format('"x"') + ",", other, other.replace("Approved", "Rejected"), "9,,"]
    spark.createDataFrame(list(enumerate(rows)), "line_id long, record string").write.parquet(f"{root}/returns_csv.parquet")
    assert [r.return_id for r in ingest.load_returns_csv(spark, root).collect()] == [7]
    rejected = read_snapshot(spark, f"{dataset_dir(spark, root)}/returns_csv_rejected").collect()
    assert {r.line_id for r in rejected} == {2, 3, 4}
    with pytest.raises(ConstraintViolation):
        ingest.load_returns_csv(spark, root, strict=True)


def test_delivered_returns_read_like_a_csv_reader(spark):
    root = support.data_dir("sf0.01")
    parsed = parse_returns(spark.read.parquet(f"{root}/returns_csv.parquet")).where("reason_rejected is null").collect()
    assert len(parsed) > 300
    for r in parsed:
        fields = next(csv.reader([r.record], strict=True)) if "\n" not in r.record else None
        if fields:
            assert [str(r.return_id), r.reason or "", r.status] == [fields[0].strip(), fields[5], fields[8]]


def _people(rows):
    """Smallest id over shared contacts, by repeated passes."""
    keys = {}
    for cid, email, phone in rows:
        digits = "".join(c for c in phone or "" if c in "0123456789")
        keys.setdefault(cid, set()).update(
            ([email.strip(" ").lower()] if email and email.strip(" ") else []) + ([digits[-10:]] if len(digits) > 9 else []))
    person = {c: c for c in keys}
    for _ in keys:
        low = {}
        for c, own in keys.items():
            for k in own:
                low[k] = min(low.get(k, person[c]), person[c])
        person = {c: min([person[c], *(low[k] for k in own)]) for c, own in keys.items()}
    return person


def test_identities(spark):
    rows = [(5, "A@x.in ", None), (3, "a@x.in", "+91 98765-43210"), (9, None, "9876543210"), (9, "b@x.in", "12"),
            (12, "B@X.IN", "12"), (20, " ", "12"), (21, "", None), (21, "", None)]
    rows += [(100 + k, f"c{k // 2}@x.in", f"{(k + 1) // 2:010d}") for k in range(40)]
    table = spark.createDataFrame(rows, "customer_id long, email string, phone string")
    got = resolve_customer_identities(table).collect()
    want = _people(rows)
    assert {r.customer_id: r.person_id for r in got} == want and len(got) == len(want)
    assert all(r.num_customers == list(want.values()).count(r.person_id) for r in got)
    assert not resolve_customer_identities(table.limit(0)).collect()


def test_forecast_uses_only_earlier_orders(spark):
    orders, lines = [], []
    for k in range(36):
        month = dt.datetime(2023 + k // 12, k % 12 + 1, 15)
        orders.append((k, f"O{k}", 1, month, "Paid"))
        lines.append((k, 1, 1, 1, D(100 + k % 12) * (2, 4, 6)[k // 12], D(0), D(0)))
    items = spark.createDataFrame(lines, SCHEMAS["order_items"])
    table = spark.createDataFrame(orders, SCHEMAS["shop_orders"])
    got = forecast_monthly_revenue(table, items).collect()
    assert [r.month for r in got] == [dt.date(2025, m, 1) for m in range(1, 13)]
    assert all(r.forecast == pytest.approx(float(r.actual)) for r in got)
    early = forecast_monthly_revenue(table.where("order_datetime < '2025-01-01'"), items).collect()
    assert [(r.forecast, r.actual) for r in early] == [(r.forecast, 0) for r in got]
    assert [r.forecast for r in forecast_monthly_revenue(table.limit(0), items).collect()] == [0.0] * 12


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_year(spark, dataset):
    root = support.data_dir(dataset)
    got = reports.forecast_monthly_revenue(spark, root).collect()
    before = reports.forecast_monthly_revenue(spark, root, cutoff="2024-01-01").collect()
    error = sum(abs(r.forecast - float(r.actual)) for r in got)
    assert error <= sum(abs(float(b.actual) - float(r.actual)) for b, r in zip(before, got))


def _check_clusters(rows, clusters=5):
    points = np.log1p(np.maximum(np.array([[float(r[m]) for m in MEASURES] for r in rows]), 0))
    spread = points.std(axis=0)
    points = (points - points.mean(axis=0)) / np.where(spread > 0, spread, 1)
    group = np.array([r.cluster for r in rows])
    distinct = len({tuple(p) for p in points.tolist()})
    assert len(set(group)) == min(clusters, distinct)
    centres = np.array([points[group == k].mean(axis=0) for k in sorted(set(group))])
    away = np.linalg.norm(points[:, None] - centres[None], axis=2)
    own = away[np.arange(len(rows)), np.searchsorted(sorted(set(group)), group)]
    assert np.mean(own > away.min(axis=1) + 1e-9) <= 0.01
    spend = [np.mean([float(r.monetary) for r in rows if r.cluster == k]) for k in sorted(set(group))]
    assert spend == sorted(spend, reverse=True)


def test_clusters(spark):
    _check_clusters(features.customer_clusters(spark, support.data_dir("sf0.01")).collect())
    schema = "customer_id long, recency_days int, frequency long, monetary decimal(38,2)"
    few = [(k, k % 5 * 10 - 3, 1, D(k % 5) if k % 5 else None) for k in range(23)]
    for points in (few, few[:3], few[:1]):
        _check_clusters(customer_clusters(spark.createDataFrame(points, schema)).collect())
    assert not customer_clusters(spark.createDataFrame([], schema)).collect()
