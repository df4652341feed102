"""Shared fragments of the plain-SQL statements that restate each query.

Every analysis module carries, next to its DataFrame code, a SQL constant
that states the same result in portable SQL over the raw extracts (tested
with DuckDB).  The tests compare the two; a misreading would have to be made
twice, in two different styles, to go unnoticed.
"""

from __future__ import annotations

from ..schemas import column_names

_CUSTOMER_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["email", "city"] + [c for c in column_names("customers")
                                  if c not in ("customer_id", "email", "city")]
)

# One row per customer_id: greatest email (NULL lowest), then greatest city,
# then the other columns.
CUSTOMER_ROWS = (
    "c AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY customer_id ORDER BY {_CUSTOMER_ORDER}) AS _rn FROM customers) WHERE _rn = 1)"
)

DISTINCT = {
    "o": "o AS (SELECT DISTINCT * FROM shop_orders)",
    "oi": "oi AS (SELECT DISTINCT * FROM order_items)",
    "p": "p AS (SELECT DISTINCT * FROM products)",
    "pay": "pay AS (SELECT DISTINCT * FROM payments)",
    "sh": "sh AS (SELECT DISTINCT * FROM shipments)",
    "rf": "rf AS (SELECT DISTINCT * FROM refunds)",
    "rt": "rt AS (SELECT DISTINCT * FROM product_returns)",
    "c": CUSTOMER_ROWS,
}


def with_tables(*aliases: str, extra: str = "") -> str:
    """``WITH`` clause holding the named deduplicated tables and extra CTEs."""
    parts = [DISTINCT[a] for a in aliases]
    if extra:
        parts.append(extra)
    return "WITH " + ",\n".join(parts) + "\n"


def accepted_rows_sql(table: str, columns: list[str]) -> str:
    """Distinct rows of ``table`` that break none of its rules."""
    from ..schemas import RULES

    r = RULES[table]
    key = list(r.key)
    conds = [f"d.{c} IS NOT NULL" for c in r.not_null]
    for c, allowed in r.domains.items():
        vals = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in allowed)
        conds.append(f"(d.{c} IS NULL OR d.{c} IN ({vals}))")
    for rg in r.ranges:
        parts = []
        if rg.low is not None:
            parts.append(f"d.{rg.column} {'>' if rg.low_exclusive else '>='} {rg.low}")
        if rg.high is not None:
            parts.append(f"d.{rg.column} <= {rg.high}")
        conds.append(f"(d.{rg.column} IS NULL OR ({' AND '.join(parts)}))")
    key_match = " AND ".join(f"x.{k} = d.{k}" for k in key)
    conds.append(f"NOT EXISTS (SELECT 1 FROM d x WHERE {key_match} "
                 f"GROUP BY {', '.join('x.' + k for k in key)} HAVING COUNT(*) > 1)")
    for c in r.unique:
        conds.append(
            f"(d.{c} IS NULL OR (SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(key)} FROM d y "
            f"WHERE y.{c} = d.{c})) = 1)")
    for fk in r.foreign_keys:
        nulls = " OR ".join(f"d.{c} IS NULL" for c in fk.columns)
        match = " AND ".join(f"p.{pc} = d.{c}" for pc, c in zip(fk.parent_columns, fk.columns))
        conds.append(f"({nulls} OR EXISTS (SELECT 1 FROM {fk.parent} p WHERE {match}))")
    cols = ", ".join(columns)
    return (f"WITH d AS (SELECT DISTINCT {cols} FROM {table})\n"
            f"SELECT {cols} FROM d\nWHERE " + "\n  AND ".join(conds) + "\n")


LINE_TOTAL ="(oi.quantity * oi.unit_price - oi.discount_amt + oi.tax_amt)"


def round_ratio(num: str, den: str, scale: int = 2, factor: int = 100,
                num_scale: int = 2, den_scale: int = 2, width: int = 38,
                half_even: bool = False) -> str:
    """round(factor * num / den, scale) in exact integer arithmetic, ties away from zero
    (or to even)."""
    shift = den_scale - num_scale + scale
    p = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {factor})"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    if shift >= 0:
        p = f"({p} * {10 ** shift})"
    else:
        d = f"({d} * {10 ** (-shift)})"
    mag = f"((2 * abs({p}) + abs({d})) // (2 * abs({d})))"
    if half_even:
        mag = (f"(CASE WHEN (2 * abs({p}) + abs({d})) % (2 * abs({d})) = 0 AND {mag} % 2 = 1 "
               f"THEN {mag} - 1 ELSE {mag} END)")
    signed = f"(CASE WHEN ({p} < 0) <> ({d} < 0) THEN -{mag} ELSE {mag} END)"
    unit = "0." + "0" * (scale - 1) + "1" if scale > 0 else "1"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"CAST(CAST({signed} AS DECIMAL(38,0)) * {unit} AS DECIMAL({width},{scale})) END)")
