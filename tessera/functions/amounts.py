"""Reconciliation of sales amount, quantity and unit price.

Both repairs read the raw values, so a line can still disagree after them
(for example sales 50, quantity 2, price 0 becomes sales 0, price 25); the
consistency check reports such lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import ColumnLike, _col

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1


def checked_int(value: Column, what: str) -> Column:
    """Cast a bigint to int, stopping the job if it leaves the int range
    (independently of the session's ANSI setting)."""
    return (F.when(value.isNull() | value.between(INT_MIN, INT_MAX), value.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit(f"{what} out of int range: "),
                                              value.cast("string"))).cast("int")))


def line_total(quantity: ColumnLike, price: ColumnLike) -> Column:
    """quantity x |price| as int; null if either is null; an error on overflow."""
    q = _col(quantity).cast("bigint")
    p = F.abs(_col(price).cast("bigint"))
    return checked_int(q * p, "quantity x price")


def repair_sales(sales: ColumnLike, quantity: ColumnLike, price: ColumnLike) -> Column:
    """Sales if it is positive and equals quantity x |price|, else that product;
    when the product is null, positive sales survive, anything else is null."""
    s = _col(sales)
    return F.coalesce(line_total(quantity, price), F.when(s > 0, s))


def repair_price(sales: ColumnLike, quantity: ColumnLike, price: ColumnLike) -> Column:
    """Price if positive, else |sales| divided by quantity, truncated toward
    zero; null when quantity is 0 or null or sales is null."""
    s = _col(sales).cast("bigint")
    q = _col(quantity).cast("bigint")
    p = _col(price)
    derived = F.call_function("div", F.abs(s), F.nullif(q, F.lit(0)))
    return F.when(p > 0, p).otherwise(derived.cast("int"))


def is_inconsistent(sales: ColumnLike, quantity: ColumnLike, price: ColumnLike) -> Column:
    """True when any amount is null or not positive, or sales differs from
    price x quantity; never null."""
    s, q, p = _col(sales), _col(quantity), _col(price)
    consistent = ((s == p.cast("bigint") * q.cast("bigint"))
                  & (s > 0) & (q > 0) & (p > 0))
    return ~F.coalesce(consistent, F.lit(False))
