"""The counter sales sheet, with made-up rows."""

import datetime as dt
from decimal import Decimal

from storelens.operators.sales_sheet import standardize_sales_sheet


def test_hand_typed_rows(spark):
    day = dt.date(2025, 7, 4)
    cases = [
        ("2025-07-04", " audio ", "Rs. 1,234.50", day, "Audio", Decimal("1234.50"), "INR"),
        (" 04/07/2025 ", "Mobiles and Tablets", "₹1,71,816.95", day, "Mobiles & Tablets", Decimal("171816.95"), "INR"),
        ("4 Jul 2025", "Clearance ", "-5 usd", day, "Clearance", Decimal(-5), "USD"),
        ("04 jul 2025", None, "$12", day, None, Decimal(12), "USD"),
        ("31/02/2025", "Audio", "Rs 5 INR", None, "Audio", None, None),
        ("4 Foo 2025", "Audio", "12345678901", None, "Audio", None, None),
        ("", "Audio", "1.234", None, "Audio", None, None),
        (None, "Audio", None, None, "Audio", None, None),
        ("2025-7-4", "Audio", " 7 ", None, "Audio", Decimal(7), "INR"),
    ]
    sheet = spark.createDataFrame([(k, "R", c[0], c[1], c[2]) for k, c in enumerate(cases)],
                                  "sheet_row_id long, receipt_no string, sold_on string, category string, amount string")
    categories = spark.createDataFrame([(1, "Audio"), (2, "Mobiles & Tablets")], "category_id long, category_name string")
    got = {r.sheet_row_id: tuple(r)[2:] for r in standardize_sales_sheet(sheet, categories).collect()}
    assert got == {k: c[3:] for k, c in enumerate(cases)}
