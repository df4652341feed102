"""Product suggestions: hand-made purchases, and hits over the given tables against plain popularity."""

import datetime as dt
from decimal import Decimal as D

import pytest

from storelens.operators import recommend
from storelens.operators.recommend import recommend_products
from storelens.plans import reports
from storelens.schemas import SCHEMAS

import support

# Customer, product and whether it was bought before the cutoff; once per pair.
PURCHASES = """
CREATE TABLE bought AS SELECT customer_id, product_id, MIN(order_datetime) < TIMESTAMP '2025-01-01' AS early
FROM order_items JOIN shop_orders USING (order_id) GROUP BY ALL
"""
POPULAR = """
WITH old AS (SELECT customer_id, product_id FROM bought WHERE early),
     best AS (SELECT product_id, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, product_id) AS place FROM old GROUP BY 1),
     sizes AS (SELECT customer_id, COUNT(*) AS k FROM old GROUP BY 1),
     offers AS (SELECT customer_id, product_id, place FROM sizes JOIN best ON place <= k + 10
                ANTI JOIN old USING (customer_id, product_id))
SELECT customer_id, product_id FROM offers QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY place) <= 10
"""


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_suggestions_of_the_extract(spark, name):
    root = support.data_dir(name)
    con = support.duck(root)
    con.execute(PURCHASES)
    got = reports.recommend_products(spark, root).toPandas()
    bought = con.execute("SELECT * FROM bought").df()
    early = bought[bought.early]
    assert not got.merge(early, on=["customer_id", "product_id"]).size
    assert set(got.product_id) <= set(early.product_id)
    assert not got.duplicated(["customer_id", "product_id"]).any()
    rest = early.product_id.nunique() - early.groupby("customer_id").size()
    ranks = got.groupby("customer_id")["rank"].agg(["count", "min", "max"])
    want = rest.clip(upper=10)
    want = want[want > 0]
    assert ranks["count"].to_dict() == ranks["max"].to_dict() == want.to_dict() and (ranks["min"] == 1).all()
    if len(want) >= 1000:
        later = bought[~bought.early]
        popular = con.execute(POPULAR).df()
        hits, plain = (len(x.merge(later, on=["customer_id", "product_id"])) for x in (got, popular))
        assert hits >= 0.9 * plain > 0


def test_companions_come_before_equally_popular_products(spark):
    # Made up: 1 and 2 are always bought together, 3 and 4 likewise; 5 is bought after the cutoff only.
    baskets = [(1, [1, 2]), (2, [1, 2]), (3, [3, 4]), (4, [3, 4]), (5, [1]), (6, [3]), (7, [3, 1])]
    day = dt.datetime(2024, 12, 31, 23, 59)
    orders = [(k, f"O{k}", k, day, "Paid") for k, _ in baskets] + [(8, "O8", 5, dt.datetime(2025, 1, 1), "Paid")]
    lines = [(k, i, p, 1, D("1.00"), D("0.00"), D("0.00")) for k, products in [*baskets, (8, [5])]
             for i, p in enumerate(products)]
    got = recommend_products(spark.createDataFrame(orders * 2, SCHEMAS["shop_orders"]),
                             spark.createDataFrame(lines * 2, SCHEMAS["order_items"]), n=3).collect()
    ranked = {}
    for r in sorted(got):
        ranked.setdefault(r.customer_id, []).append(r.product_id)
    assert ranked == {1: [3, 4], 2: [3, 4], 3: [1, 2], 4: [1, 2], 5: [3, 2, 4], 6: [1, 4, 2], 7: [2, 4]}


def test_customers_ranked_in_parts_get_the_same(spark, monkeypatch):
    root = support.data_dir("sf0.001")
    whole = sorted(reports.recommend_products(spark, root).collect())
    monkeypatch.setattr(recommend, "PART_PURCHASES", 3)
    monkeypatch.setattr(recommend, "HEAD", 5)
    assert whole and sorted(reports.recommend_products(spark, root).collect()) == whole


def test_no_orders(spark):
    empty = [spark.createDataFrame([], SCHEMAS[t]) for t in ("shop_orders", "order_items")]
    assert recommend_products(*empty).collect() == []
