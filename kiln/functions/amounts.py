"""Money repair rules for sales lines.

Both rules read the *original* amount, quantity and price of a row; they are
meant to be used side by side in one ``select`` so the repaired amount never
feeds the price.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repaired_amount(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """``qty * abs(price)`` where the amount is NULL, not positive or differs
    from it; otherwise the amount. A comparison with NULL is unknown and keeps
    the amount."""
    a, q, p = _col(amount), _col(qty), _col(price)
    expected = q * F.abs(p)
    bad = a.isNull() | (a <= F.lit(0)) | (a != expected)
    return F.when(bad, expected).otherwise(a)


def derived_unit_price(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Where the price is NULL or not positive: the original amount divided
    by the quantity, truncated toward zero (NULL for zero or NULL quantity);
    otherwise the price."""
    a, q, p = _col(amount), _col(qty), _col(price)
    q0 = F.nullif(q, F.lit(0))
    # a - a % q is an exact multiple of q, and % keeps the dividend's sign,
    # so this is integer division truncated toward zero.
    derived = ((a - a % q0) / q0).cast("int")
    return F.when(p.isNull() | (p <= F.lit(0)), derived).otherwise(p)
