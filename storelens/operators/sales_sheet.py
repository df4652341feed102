"""The counter sales sheet: rows typed by hand into a spreadsheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cleaning import label_key

MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
_MARKER = r"rs\.?|₹|inr|\$|usd"
#: Currency marker, number, currency marker; at most one of the markers may be there.
_AMOUNT = rf"(?i)^({_MARKER})? *(-?\d(?:,*\d)*(?:\.\d{{1,2}})?) *({_MARKER})?$"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def sheet_date(text: Column) -> Column:
    """The date written 2025-07-04, 04/07/2025 or 4 Jul 2025; NULL if it is none or not real."""
    text = _trimmed(text)
    named = r"^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$"
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.lower(F.regexp_extract(text, named, 2)))
    iso = (F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text)
           .when(text.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.regexp_replace(text, r"^(..)/(..)/(....)$", "$3-$2-$1"))
           .when(text.rlike(named), F.concat_ws("-", F.regexp_extract(text, named, 3), F.lpad(month.cast("string"), 2, "0"),
                                                F.lpad(F.regexp_extract(text, named, 1), 2, "0"))))
    return iso.try_cast("date")


def standardize_sales_sheet(sheet: DataFrame, categories: DataFrame) -> DataFrame:
    """One typed row per sheet row.

    An amount is a number with at most one currency marker before or after it
    and at most ten digits before the point; anything else is NULL.  Without
    a marker the currency is INR.  A category label takes the name of the
    category it matches, ignoring case and reading ' and ' as ' & '.
    """
    text = _trimmed(F.col("amount"))
    before, number, after = (F.regexp_extract(text, _AMOUNT, k) for k in (1, 2, 3))
    digits = F.replace(number, F.lit(","), F.lit(""))
    readable = (number != "") & ((before == "") | (after == "")) & digits.rlike(r"^-?\d{1,10}(\.|$)")
    label = _trimmed(F.col("category"))
    names = categories.groupBy(label_key(F.col("category_name")).alias("_key")).agg(F.min("category_name").alias("_name"))
    typed = sheet.select(
        "sheet_row_id", "receipt_no", sheet_date(F.col("sold_on")).alias("sold_on"), label.alias("category"),
        F.when(readable, digits).try_cast("decimal(12,2)").alias("amount"),
        F.when(readable, F.when(F.concat(before, after).rlike(r"(?i)^(\$|usd)$"), "USD").otherwise("INR")).alias("currency"))
    return typed.join(names, label_key(typed["category"]) == names["_key"], "left").select(
        "sheet_row_id", "receipt_no", "sold_on", F.coalesce("_name", "category").alias("category"), "amount", "currency")
