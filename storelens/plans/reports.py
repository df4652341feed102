"""Read-only reports as jobs of (spark, root).

Each function reads the extracts under ``root``, removes repeated rows and
returns the analysis as a lazy DataFrame; nothing is collected here.
Parameters default to the values the reports are usually run with.  Reports
that take only a maximum or distinct values of the orders read them with their
repeats, which cannot change the answer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (allocation, approx, baskets, buyer_sketches, catalog, customers, forecast, fulfilment, payments,
                         prices, products, recommend, rollup, sales, survival, transit)
from ..session import checkpointed
from ..sources.snapshots import dataset_dir, read_snapshot, write_snapshot
from ..sources.tables import RetailData

# Reporting date of the customer and churn reports.
AS_OF = "2026-01-01"
# Reporting date of the year-on-year city report: the last day of the data.
YOY_AS_OF = "2025-12-31"


def _data(spark: SparkSession, root: str) -> RetailData:
    return RetailData(spark, root)


# Catalogue and basic lookups


def preview_table(spark: SparkSession, root: str, n: int | None = 10) -> DataFrame:
    d = _data(spark, root)
    return catalog.preview_table(d.orders, ("order_id",), n=n)


def customers_in_city(spark: SparkSession, root: str, city: str = "Pune") -> DataFrame:
    rows = _data(spark, root).customer_rows("first_name", "last_name", "city")
    return catalog.customers_in_city(rows, city=city)


def products_above_price(spark: SparkSession, root: str, category: str = "Computers",
                         price: int = 50000) -> DataFrame:
    wanted = (F.col("category") == category) & (F.col("unit_price") > F.lit(Decimal(str(price))))
    rows = _data(spark, root).clean("products", where=wanted)
    return catalog.products_above_price(rows, category=category, price=price)


def recent_orders(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return catalog.recent_orders(_data(spark, root).orders, n=n)


def orders_with_status(spark: SparkSession, root: str, status: str = "Cancelled") -> DataFrame:
    rows = _data(spark, root).clean("shop_orders", where=F.col("status") == status)
    return catalog.orders_with_status(rows, status=status)


def distinct_cities(spark: SparkSession, root: str) -> DataFrame:
    return catalog.distinct_cities(_data(spark, root).raw("customers"))


def priciest_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return catalog.priciest_products(_data(spark, root).products, n=n)


def never_ordered_products(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return catalog.never_ordered_products(d.products, d.raw("order_items"))


def avg_price_by_category(spark: SparkSession, root: str) -> DataFrame:
    return catalog.avg_price_by_category(_data(spark, root).products)


# Sales


def top_products_by_sales(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    d = _data(spark, root)
    return sales.top_products_by_sales(d.order_items, d.products, n=n)


def top_products_per_category(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    d = _data(spark, root)
    return sales.top_products_per_category(d.order_items, d.products, k=k)


def product_pareto(spark: SparkSession, root: str, share: str = "0.8") -> DataFrame:
    d = _data(spark, root)
    return sales.product_pareto(d.order_items, d.products, share=share)


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return sales.category_revenue_share(d.order_items, d.products)


def monthly_tax(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return sales.monthly_tax(d.orders, d.order_items)


def monthly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return sales.monthly_sales_trend(d.orders, d.order_items)


def quarterly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return sales.quarterly_seasonality(d.orders, d.order_items)


def customer_concentration(spark: SparkSession, root: str, top: str = "0.2") -> DataFrame:
    d = _data(spark, root)
    return sales.customer_concentration(d.orders, d.order_items, top=top)


def category_consistency(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return sales.category_consistency(d.orders, d.order_items, d.products)


# Customers


def orders_with_customer_name(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    d = _data(spark, root)
    return customers.orders_with_customer_name(d.orders, d.customer_rows("first_name", "last_name"), n=n)


def orders_per_city(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return customers.orders_per_city(d.orders, d.customer_rows("city"))


def above_average_spenders(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    d = _data(spark, root)
    names = d.customer_rows("first_name", "last_name")
    return customers.above_average_spenders(d.orders, d.order_items, names, n=n)


def frequent_customers(spark: SparkSession, root: str, more_than: int = 5) -> DataFrame:
    d = _data(spark, root)
    names = d.customer_rows("first_name", "last_name")
    return customers.frequent_customers(names, d.orders, more_than=more_than)


def latest_order_per_customer(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return customers.latest_order_per_customer(d.raw("shop_orders"), d.customer_rows("first_name", "last_name"))


def customer_rfm(spark: SparkSession, root: str, as_of: str = AS_OF, n: int = 20) -> DataFrame:
    d = _data(spark, root)
    names = d.customer_rows("first_name", "last_name")
    return customers.customer_rfm(names, d.orders, d.order_items, as_of=as_of, n=n)


def signup_cohorts(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return customers.signup_cohorts(d.customer_rows("signup_at"), d.raw("shop_orders"))


def churned_customers(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    return customers.churned_customers(_data(spark, root).raw("shop_orders"), as_of=as_of, days=days)


def repeat_customers(spark: SparkSession, root: str, min_orders: int = 2, n: int = 50) -> DataFrame:
    d = _data(spark, root)
    names = d.customer_rows("first_name", "last_name")
    return customers.repeat_customers(d.orders, names, min_orders=min_orders, n=n)


def frequency_segments(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return customers.frequency_segments(d.customer_rows(), d.orders)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return customers.cohort_retention(d.customer_rows("signup_at"), d.raw("shop_orders"))


def city_yoy_growth(spark: SparkSession, root: str, as_of: str = YOY_AS_OF, n: int = 20) -> DataFrame:
    d = _data(spark, root)
    return customers.city_yoy_growth(d.orders, d.order_items, d.customer_rows("city"), as_of=as_of, n=n)


# Products and returns


def product_return_rate(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    d = _data(spark, root)
    return products.product_return_rate(d.order_items, d.products, d.returns, n=n)


def return_revenue_loss(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    d = _data(spark, root)
    return products.return_revenue_loss(d.products, d.order_items, d.returns, n=n)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return products.product_performance(d.products, d.order_items, d.returns)


# Payments


def top_payment_method(spark: SparkSession, root: str) -> DataFrame:
    return payments.top_payment_method(_data(spark, root).payments)


def refunds_by_method(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return payments.refunds_by_method(d.refunds, d.payments)


def cod_refund_rate(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return payments.cod_refund_rate(d.clean("payments", where=F.col("method") == "COD"), d.refunds)


def payment_totals_by_method(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_totals_by_method(_data(spark, root).payments)


def avg_payment_by_order_status(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return payments.avg_payment_by_order_status(d.orders, d.payments)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return payments.payment_reconciliation(d.orders, d.order_items, d.by_order("payments"))


# Fulfilment


def orders_with_shipments(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.orders_with_shipments(_data(spark, root).raw("shipments"))


def carrier_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.carrier_delivery_days(_data(spark, root).shipments)


def return_refund_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return fulfilment.return_refund_reconciliation(d.returns, d.refunds, d.order_items)


def order_lifecycle_funnel(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return fulfilment.order_lifecycle_funnel(d.orders, d.payments, d.shipments, d.returns, d.refunds)


def monthly_business_summary(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return fulfilment.monthly_business_summary(d.orders, d.order_items, d.by_order("payments"), d.refunds,
                                               d.by_order("product_returns"))


# Approximate answers


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    # Repeated order rows cannot change a distinct count: read the raw extract.
    return approx.approx_distinct_buyers_by_month(_data(spark, root).raw("shop_orders"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return approx.approx_order_value_quantiles(d.orders, d.order_items)


def approx_carrier_delivery_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_carrier_delivery_percentiles(_data(spark, root).shipments)


def approx_top_products_by_units(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products_by_units(_data(spark, root).order_items)


def top_orders_by_revenue(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` orders with the largest revenue (sum of line_total), NULL revenue first."""
    d = _data(spark, root)
    return sales.order_revenue(d.orders, d.order_items, n=n)


def monthly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return sales.monthly_category_sales(d.orders, d.order_items, d.products)


def frequency_segments_by_city(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return customers.frequency_segments_by_city(d.customer_rows("city"), d.orders)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    # The pairing takes distinct products per order, so repeated lines do no harm.
    return baskets.products_bought_together(_data(spark, root).raw("order_items"))


def forecast_monthly_revenue(spark: SparkSession, root: str, cutoff: str = "2025-01-01") -> DataFrame:
    d = _data(spark, root)
    return forecast.forecast_monthly_revenue(d.orders, d.order_items, cutoff=cutoff)


def refund_allocation(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return allocation.refund_allocation(d.clean("refunds"), d.payments)


def customer_survival(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    return survival.customer_survival(_data(spark, root).raw("shop_orders"), as_of=as_of, days=days)


def rolling_active_buyers(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Write the daily summaries and read the estimates from them alone."""
    target = f"{dataset_dir(spark, root)}/daily_buyers"
    write_snapshot(buyer_sketches.daily_buyer_sketches(_data(spark, root).orders), target)
    return buyer_sketches.rolling_active_buyers(read_snapshot(spark, target), days=days)


def shipments_in_transit(spark: SparkSession, root: str) -> DataFrame:
    return transit.shipments_in_transit(_data(spark, root).shipments)


def sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return rollup.sales_rollup(d.order_items, d.orders, d.products)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return prices.price_history(prices.priced_lines(d.order_items, d.orders))


def promotion_depth(spark: SparkSession, root: str) -> DataFrame:
    d = _data(spark, root)
    return prices.promotion_depth(checkpointed(prices.priced_lines(d.order_items, d.orders)))


def forecast_customer_spend(spark: SparkSession, root: str, cutoff: str = "2025-01-01") -> DataFrame:
    d = _data(spark, root)
    return forecast.forecast_customer_spend(d.orders, d.order_items, cutoff=cutoff)


def recommend_products(spark: SparkSession, root: str, cutoff: str = "2025-01-01", n: int = 10) -> DataFrame:
    d = _data(spark, root)
    return recommend.recommend_products(d.raw("shop_orders"), d.raw("order_items"), cutoff=cutoff, n=n)
