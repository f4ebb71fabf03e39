"""Money arithmetic that matches the shop's accounting to the cent.

Line amounts are rounded after every step, half to even, on the double value
times 100 (the way NumPy rounds), and stored as exact decimals so that sums do
not depend on partition order. Ratios of sums are taken in whole cents and
rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstar.schemas import MONEY


def r2(x: Column) -> Column:
    """Round a double to cents, halves to even, as ``rint(x * 100) / 100``."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def as_money(x: Column) -> Column:
    """Cast an amount already rounded to cents to ``decimal(18,2)``."""
    return x.cast(MONEY)


def line_amounts(price: Column, quantity: Column, discount_pct: Column) -> dict[str, Column]:
    """Gross, discount and net amount of one cart line, each rounded to cents.

    Any null operand gives null. The returned columns are decimals.
    """
    gross = r2(price * quantity.cast("double"))
    discount = r2(gross * discount_pct / F.lit(100.0))
    net = r2(gross - discount)
    return {
        "valor_bruto": as_money(gross),
        "valor_desconto": as_money(discount),
        "valor_liquido": as_money(net),
    }


def net_amount(price: Column, quantity: Column, discount_pct: Column) -> Column:
    """Net amount of one line as a decimal, rounded as in :func:`line_amounts`."""
    return line_amounts(price, quantity, discount_pct)["valor_liquido"]


def money_sum(x: Column) -> Column:
    """Exact sum of a money column, kept at ``decimal(18,2)``."""
    return F.sum(x).cast(MONEY)


def cents(x: Column) -> Column:
    """A decimal amount as a double number of cents."""
    return (x * F.lit(100)).cast("double")


def ratio_pct(part: Column, whole: Column) -> Column:
    """``round(10000 * part / whole) / 100`` in cents, halves away from zero.

    Null when ``whole`` is zero or null, never an error.
    """
    q = F.try_divide(F.lit(10000.0) * cents(part), cents(whole))
    return F.round(q, 0) / F.lit(100.0)


def mean_money(total: Column, count: Column) -> Column:
    """``round(cents(total) / count) / 100`` as a double, halves away from zero."""
    q = F.try_divide(cents(total), count.cast("double"))
    return F.round(q, 0) / F.lit(100.0)
