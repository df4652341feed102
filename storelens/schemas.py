"""Table schemas and the rules each table must obey.

Schemas are Spark DDL strings in column order.  Money is decimal(12,2) in INR,
times are timestamp_ntz in shop-local time and identifiers are 64-bit.

The rules are plain data read by the validation operators: not-null columns,
primary keys, unique columns, allowed values, numeric ranges and foreign keys.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "customers": (
        "customer_id bigint, customer_code string, first_name string, last_name string, "
        "gender string, email string, phone string, city string, state string, country string, "
        "postal_code string, birth_date date, signup_at timestamp_ntz, segment string, "
        "is_active boolean, opted_in_marketing boolean"
    ),
    "products": (
        "product_id bigint, sku string, product_name string, category string, subcategory string, "
        "brand string, model_number string, color string, weight_g int, release_year int, "
        "warranty_months int, wireless string, resolution string, unit_price decimal(12,2), "
        "msrp decimal(12,2), cost_price decimal(12,2), currency string, is_active boolean, "
        "gst_rate_percent int"
    ),
    "categories": "category_id bigint, category_name string",
    "suppliers": (
        "supplier_id bigint, supplier_name string, contact_email string, phone string, country string"
    ),
    "shop_orders": (
        "order_id bigint, order_code string, customer_id bigint, order_datetime timestamp_ntz, "
        "status string"
    ),
    "order_items": (
        "order_id bigint, line_number int, product_id bigint, quantity int, unit_price decimal(12,2), "
        "discount_amt decimal(12,2), tax_amt decimal(12,2)"
    ),
    "payments": (
        "payment_id bigint, order_id bigint, method string, amount decimal(12,2), "
        "paid_at timestamp_ntz, status string"
    ),
    "shipments": (
        "shipment_id bigint, order_id bigint, carrier string, tracking_no string, "
        "shipped_at timestamp_ntz, delivered_at timestamp_ntz, status string"
    ),
    "refunds": (
        "refund_id bigint, order_id bigint, payment_id bigint, refund_amount decimal(12,2), "
        "refunded_at timestamp_ntz, method string, status string"
    ),
    "product_returns": (
        "return_id bigint, order_id bigint, line_number int, product_id bigint, "
        "quantity_returned int, reason string, initiated_at timestamp_ntz, "
        "approved_at timestamp_ntz, status string, refund_id bigint"
    ),
}

# The nine-column returns extract has no refund_id.
RETURNS_NARROW = SCHEMAS["product_returns"].rsplit(", refund_id bigint", 1)[0]

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Key of each table; rows with equal keys in a raw extract are exact copies.
KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "categories": ("category_id",),
    "suppliers": ("supplier_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "line_number"),
    "payments": ("payment_id",),
    "shipments": ("shipment_id",),
    "refunds": ("refund_id",),
    "product_returns": ("return_id",),
}


_FIELD = re.compile(r"(\w+)\s+(\w+(?:\(\s*\d+\s*,\s*\d+\s*\))?)")


def ddl_fields(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a flat DDL string such as 'a bigint, b decimal(12,2)'."""
    return _FIELD.findall(ddl)


def struct_type(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def column_names(name: str) -> list[str]:
    return [n for n, _ in ddl_fields(SCHEMAS[name])]


@dataclass(frozen=True)
class Range:
    """Inclusive bounds; ``low_exclusive`` makes the lower bound strict."""

    column: str
    low: float | None = None
    high: float | None = None
    low_exclusive: bool = False


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableRules:
    table: str
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    ranges: tuple[Range, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)


# Allowed values of the enumerated text columns, as the schema declares them.
GENDERS = ("Male", "Female", "Other")
ORDER_STATUSES = ("Pending", "Paid", "Shipped", "Delivered", "Cancelled")
PAYMENT_METHODS = ("UPI", "Card", "COD", "NetBanking")
PAYMENT_STATUSES = ("Authorized", "Captured", "Refunded", "Failed")
SHIPMENT_STATUSES = ("Shipped", "Delivered")
REFUND_STATUSES = ("Pending", "Completed", "Failed")
RETURN_STATUSES = ("Initiated", "Approved", "Rejected", "Refunded")
GST_RATES = (0, 5, 12, 18, 28)

RULES: dict[str, TableRules] = {
    "customers": TableRules(
        table="customers",
        key=("customer_id",),
        not_null=("customer_id", "customer_code", "first_name", "last_name", "email"),
        unique=("customer_code", "email", "phone"),
        domains={"gender": GENDERS},
        defaults={"is_active": True, "opted_in_marketing": False},
    ),
    "products": TableRules(
        table="products",
        key=("product_id",),
        not_null=("product_id", "sku", "product_name", "category", "subcategory", "brand",
                  "unit_price"),
        unique=("sku",),
        domains={"gst_rate_percent": GST_RATES},
        ranges=(
            Range("weight_g", low=0),
            Range("release_year", low=2000, high=2100),
            Range("warranty_months", low=0),
            Range("unit_price", low=0),
            Range("msrp", low=0),
            Range("cost_price", low=0),
        ),
        defaults={"currency": "INR", "is_active": True, "gst_rate_percent": 18},
    ),
    "categories": TableRules(
        table="categories",
        key=("category_id",),
        not_null=("category_id", "category_name"),
        unique=("category_name",),
    ),
    "suppliers": TableRules(
        table="suppliers",
        key=("supplier_id",),
        not_null=("supplier_id", "supplier_name"),
    ),
    "shop_orders": TableRules(
        table="shop_orders",
        key=("order_id",),
        not_null=("order_id", "order_code", "customer_id", "order_datetime", "status"),
        unique=("order_code",),
        domains={"status": ORDER_STATUSES},
    ),
    "order_items": TableRules(
        table="order_items",
        key=("order_id", "line_number"),
        not_null=("order_id", "line_number", "product_id", "quantity", "unit_price"),
        ranges=(
            Range("quantity", low=0, low_exclusive=True),
            Range("unit_price", low=0),
            Range("discount_amt", low=0),
            Range("tax_amt", low=0),
        ),
        defaults={"discount_amt": 0, "tax_amt": 0},
    ),
    "payments": TableRules(
        table="payments",
        key=("payment_id",),
        not_null=("payment_id", "order_id", "method", "amount", "status"),
        domains={"method": PAYMENT_METHODS, "status": PAYMENT_STATUSES},
        ranges=(Range("amount", low=0),),
    ),
    "shipments": TableRules(
        table="shipments",
        key=("shipment_id",),
        not_null=("shipment_id", "order_id", "status"),
        domains={"status": SHIPMENT_STATUSES},
    ),
    "refunds": TableRules(
        table="refunds",
        key=("refund_id",),
        not_null=("refund_id", "order_id", "refund_amount", "status"),
        domains={"status": REFUND_STATUSES},
        ranges=(Range("refund_amount", low=0),),
        foreign_keys=(
            ForeignKey(("order_id",), "shop_orders", ("order_id",)),
            ForeignKey(("payment_id",), "payments", ("payment_id",)),
        ),
    ),
    "product_returns": TableRules(
        table="product_returns",
        key=("return_id",),
        not_null=("return_id", "order_id", "line_number", "product_id", "quantity_returned",
                  "initiated_at", "status"),
        domains={"status": RETURN_STATUSES},
        ranges=(Range("quantity_returned", low=0, low_exclusive=True),),
        foreign_keys=(
            ForeignKey(("order_id",), "shop_orders", ("order_id",)),
            ForeignKey(("order_id", "line_number"), "order_items", ("order_id", "line_number")),
            ForeignKey(("product_id",), "products", ("product_id",)),
            ForeignKey(("refund_id",), "refunds", ("refund_id",)),
        ),
    ),
}
