"""Money rules on whole currency units, computed in 64-bit integers.

Every rule reads the raw input columns, never a repaired value, so the
repairs are written as independent expressions of one ``select``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import ColumnOrName, col


def default_cost(c: ColumnOrName, default: int = 0) -> Column:
    """NULL cost becomes ``default``; negative costs are kept."""
    return F.coalesce(col(c), F.lit(default))


def repair_sales(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """``qty * |price|`` when sales is NULL, not positive or differs from it; else sales.

    A comparison with NULL is not true, so a positive amount survives a NULL
    quantity or price.
    """
    s = col(sales).cast("bigint")
    expected = col(qty).cast("bigint") * F.abs(col(price).cast("bigint"))
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(bad, expected).otherwise(s)


def derive_price(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Raw sales divided by quantity (truncated toward zero) when price is NULL or not positive."""
    p = col(price).cast("bigint")
    derived = F.call_function("div", col(sales).cast("bigint"),
                              F.nullif(col(qty).cast("bigint"), F.lit(0).cast("bigint")))
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def line_amount(qty: ColumnOrName, price: ColumnOrName) -> Column:
    """``qty * price`` in 64-bit arithmetic, without absolute value."""
    return col(qty).cast("bigint") * col(price).cast("bigint")
