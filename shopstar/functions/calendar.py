"""Calendar attributes of a date and the seeded order date of a cart.

Carts carry no date, so every order gets a reproducible date in a window of
months ending at a fixed end date, denser towards the end (a triangular
distribution). The date depends only on the order id, the seed and the end
date, never on partitioning or on other orders, so it is computed inline on
each line with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month labels, January first.
MONTH_LABELS = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]
# Portuguese weekday labels without accents, Monday first.
DAY_LABELS = ["Seg", "Ter", "Qua", "Qui", "Sex", "Sab", "Dom"]

DEFAULT_SEED = 42
DEFAULT_END_DATE = "2026-06-30"
DEFAULT_MONTHS = 18


def calendar_columns(d: Column) -> dict[str, Column]:
    """The calendar dimension's attributes of a date column, in table order."""
    weekday = F.weekday(d)  # Monday = 0
    return {
        "ano": F.year(d),
        "mes": F.month(d),
        "nome_mes": F.element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), F.month(d)),
        "ano_mes": F.date_format(d, "yyyy-MM"),
        "trimestre": F.quarter(d),
        "dia_semana": weekday,
        "nome_dia": F.element_at(F.array(*[F.lit(x) for x in DAY_LABELS]), weekday + 1),
        "fim_de_semana": weekday >= 5,
    }


def month_key(d: Column) -> Column:
    """The ``yyyy-MM`` month of a date."""
    return F.date_format(d, "yyyy-MM")


def window_bounds(end_date: str = DEFAULT_END_DATE, months: int = DEFAULT_MONTHS) -> tuple[dt.date, int]:
    """Start of the order window (end minus whole months, day clamped to the
    month's end) and its length in days."""
    end = dt.date.fromisoformat(end_date)
    total = end.year * 12 + (end.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    start = dt.date(year, month, min(end.day, last_day))
    return start, (end - start).days


def hash_uniform(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """A uniform draw in [0, 1) from the MD5 of ``'<seed>:<key>'``: the first
    13 hex digits as an integer, divided by 2^52."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint").cast("double") / F.lit(float(2**52))


def order_date(
    order_id: Column,
    seed: int = DEFAULT_SEED,
    end_date: str = DEFAULT_END_DATE,
    months: int = DEFAULT_MONTHS,
) -> Column:
    """Seeded order date: start plus ``min(floor(days * sqrt(u)), days - 1)``."""
    start, days = window_bounds(end_date, months)
    offset = F.least(F.floor(F.lit(float(days)) * F.sqrt(hash_uniform(order_id, seed))), F.lit(days - 1))
    return F.date_add(F.lit(start), offset.cast("int"))
