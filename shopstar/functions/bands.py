"""Banding of ages and prices into labelled ranges.

Upper bounds are strict and there is no lower bound, so a value below the
first bound falls in the first band and a value at a bound falls in the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the customer dimension: (upper bound, label), then the label
# above the last bound and the label for an unknown age.
AGE_BANDS = [(25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54")]
AGE_TOP = "55+"
AGE_UNKNOWN = "Desconhecida"

# Price bands of the product dimension, in the same form.
PRICE_BANDS = [(10, "Ate R$10"), (50, "R$10-50"), (200, "R$50-200"), (1000, "R$200-1000")]
PRICE_TOP = "Acima de R$1000"
PRICE_UNKNOWN = "Desconhecido"


def band(x: Column, bounds: Sequence[tuple[float, str]], top: str, unknown: str) -> Column:
    """Label ``x`` by the first strict upper bound it is below."""
    expr = F.when(x.isNull(), F.lit(unknown))
    for upper, label in bounds:
        expr = expr.when(x < F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(top))


def age_band(age: Column) -> Column:
    """Customer age band: 18-24, 25-34, 35-44, 45-54, 55+, or Desconhecida when unknown."""
    return band(age, AGE_BANDS, AGE_TOP, AGE_UNKNOWN)


def price_band(price: Column) -> Column:
    """Catalogue price band, from Ate R$10 up to Acima de R$1000, or Desconhecido when unknown."""
    return band(price, PRICE_BANDS, PRICE_TOP, PRICE_UNKNOWN)
