"""Delivered returns in CSV text: one record per row, parsed, typed and checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import RULES, SCHEMAS, ddl_fields

FIELDS = ddl_fields(SCHEMAS["product_returns"])
#: A quoted field with its doubled quotes, or plain text up to the next comma.
#: Possessive repeats keep the match linear, whatever the length of a record.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_PATTERNS = {
    "bigint": r"\A *[+-]?[0-9]+ *\z",
    "int": r"\A *[+-]?[0-9]+ *\z",
    "timestamp_ntz": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def _unquoted(field: Column) -> Column:
    """The field's text: NULL for a bare empty field, empty text for a quoted one."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).when(field != "", field)


def parse_returns(records: DataFrame) -> DataFrame:
    """Every data record of ``records`` (line_id, record) with its typed fields and ``reason_rejected``.

    Header records, whose first field is ``return_id``, are left out.  A
    record has nine fields, or ten with refund_id.  ``reason_rejected`` is
    NULL for a record that can be loaded; otherwise it says what is wrong:
    ``quoting``, ``field count``, or the columns whose value is missing, does
    not convert or is not allowed.
    """
    # With a comma in front, every field is a comma and its text, so no match is empty.
    line = F.concat(F.lit(","), F.col("record"))
    tokens = F.regexp_extract_all(line, F.lit(rf",({_FIELD})(?=,|\z)"), F.lit(1))
    fields = records.select(
        "line_id", "record", line.rlike(rf"\A(?:,{_FIELD})*+\z").alias("_quoted_well"),
        F.transform(tokens, _unquoted).alias("_fields"),
    ).where(~F.get("_fields", F.lit(0)).eqNullSafe(F.lit("return_id")))

    rules = RULES["product_returns"]
    values, wrong = {}, []
    for place, (name, dtype) in enumerate(FIELDS):
        text = F.get("_fields", F.lit(place))
        value = text
        broken = F.lit(False)
        if dtype in _PATTERNS:
            value = F.when(text.rlike(_PATTERNS[dtype]), F.trim(text)).try_cast(dtype)
            broken = text.isNotNull() & value.isNull()
        if name in rules.not_null:
            broken = broken | text.isNull()
        if name in rules.domains:
            broken = broken | ~text.isin(*rules.domains[name])
        for limit in rules.ranges:
            if limit.column == name:
                broken = broken | (value <= limit.low if limit.low_exclusive else value < limit.low)
        values[name] = value
        wrong.append(F.when(broken, F.lit(name)))
    columns_wrong = F.array_join(F.array_compact(F.array(*wrong)), ",")
    reason = (F.when(~F.col("_quoted_well"), "quoting")
              .when(~F.size("_fields").isin(len(FIELDS) - 1, len(FIELDS)), "field count")
              .when(columns_wrong != "", columns_wrong))
    return fields.select("line_id", "record", *[v.alias(n) for n, v in values.items()],
                         reason.alias("reason_rejected"))


def returns_by_id(parsed: DataFrame) -> DataFrame:
    """One row per return_id of the loadable records, with ``_differ`` where its rows are not all equal.

    Equal rows count once.  Comparing the smallest with the largest row is a
    partial aggregate, so a return delivered very often costs no more.
    """
    row = F.struct(*[F.col(n) for n, _ in FIELDS])
    return (parsed.where(F.col("reason_rejected").isNull()).groupBy("return_id")
            .agg(F.min(row).alias("_row"), F.max(row).alias("_last"))
            .select("_row.*", (~F.col("_row").eqNullSafe(F.col("_last"))).alias("_differ")))
