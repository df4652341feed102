"""Money measures and exact decimal arithmetic.

Four measures appear throughout the analyses:

* gross       quantity x unit_price of an order line
* line_total  gross - discount_amt + tax_amt; NULL when either amount is NULL,
              so sums skip such lines
* total_paid  sum of payment amounts per order
* net_paid    total_paid - refunds per order

Ratios are rounded with exact integer arithmetic.  Spark keeps only six
decimal places when it divides two wide decimals, so rounding that quotient
again can be a cent off; ``round_ratio`` never rounds twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(38,2)"
_INT = "decimal(38,0)"


def gross(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    return F.col(quantity) * F.col(unit_price)


def line_total(quantity: str = "quantity", unit_price: str = "unit_price",
               discount: str = "discount_amt", tax: str = "tax_amt") -> Column:
    return gross(quantity, unit_price) - F.col(discount) + F.col(tax)


def money_sum(col: Column) -> Column:
    """Sum of money as decimal(38,2); NULL when every value is NULL."""
    return F.sum(col).cast(MONEY_SUM)


def zero_if_null(col: Column, dtype: str = MONEY_SUM) -> Column:
    return F.coalesce(col.cast(dtype), F.lit(0).cast(dtype))


def _unscaled(col: Column, scale: int) -> Column:
    """The integer ``col * 10**scale`` as decimal(38,0); exact for values of that scale."""
    if scale == 0:
        return col.cast(_INT)
    return (col * F.lit(Decimal(10) ** scale)).cast(_INT)


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for integral decimals a >= 0, b > 0, exactly.

    The decimal quotient is exact to six places, so its floor is off by at
    most one; two integer comparisons correct it.
    """
    q0 = F.floor(a / b).cast(_INT)
    return (
        F.when(q0 * b > a, q0 - 1)
        .when((q0 + 1) * b <= a, q0 + 1)
        .otherwise(q0)
    )


def round_ratio(num: Column, den: Column, scale: int = 2, factor: int = 1,
                num_scale: int = 2, den_scale: int = 2,
                dtype: str = "decimal(10,2)", half_even: bool = False) -> Column:
    """round(factor * num / den, scale) computed exactly.

    ``num_scale`` and ``den_scale`` are the decimal places the inputs carry
    (0 for counts, 2 for money).  Ties go away from zero (half up), or to the
    even neighbour with ``half_even``.  NULL when either input is NULL or
    ``den`` is 0.
    """
    shift = den_scale - num_scale + scale
    n = _unscaled(num, num_scale) * F.lit(factor)
    if shift >= 0:
        p = (n * F.lit(Decimal(10) ** shift)).cast(_INT)
        d = _unscaled(den, den_scale)
    else:
        p = n.cast(_INT)
        d = (_unscaled(den, den_scale) * F.lit(Decimal(10) ** (-shift))).cast(_INT)
    ap, ad = F.abs(p), F.abs(d)
    magnitude = _floor_div(ap * 2 + ad, ad * 2)
    if half_even:
        tie = (magnitude * ad * 2) == (ap * 2 + ad)
        magnitude = F.when(tie & (F.pmod(magnitude, F.lit(2)) == 1), magnitude - 1).otherwise(magnitude)
    negative = (p < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    scaled = signed.cast(_INT) / F.lit(Decimal(10) ** scale)
    return F.when(d != 0, scaled.cast(dtype))


def pct(num: Column, den: Column, num_scale: int = 2, den_scale: int = 2,
        dtype: str = "decimal(10,2)") -> Column:
    """100 x num / den, rounded half up to two places."""
    return round_ratio(num, den, scale=2, factor=100, num_scale=num_scale,
                       den_scale=den_scale, dtype=dtype)


def ratio_double(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def format_amount(col: Column) -> Column:
    """Two decimals with comma thousands separators, e.g. '1,234.50'."""
    return F.format_number(col, 2)
