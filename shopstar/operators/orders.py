"""Checkouts: orders with the time they were placed.

A redelivered order repeats the whole row, so one row per order id is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions.calendar import month_key
from shopstar.functions.money import line_amounts
from shopstar.schemas import MONEY


def distinct_orders(checkouts: DataFrame) -> DataFrame:
    """One row per order id."""
    return checkouts.dropDuplicates(["order_id"])


def product_months(checkouts: DataFrame) -> DataFrame:
    """Units and net revenue of each product in each month.

    ``mes`` (the month's first day), ``produto_id`` (null is one product),
    ``q`` and ``r``. Only lines with a quantity above 0 and a net amount count.
    """
    line = F.explode(F.arrays_zip(*(F.col(f"products.{name}") for name in ("id", "quantity", "price", "discountPercentage"))))
    lines = distinct_orders(checkouts.select("order_id", "ordered_at", "products")).select(F.trunc("ordered_at", "month").alias("mes"), line.alias("l"))
    net = line_amounts(F.col("l.price"), F.col("l.quantity"), F.col("l.discountPercentage"))["valor_liquido"]
    counted = lines.select("mes", F.col("l.id").alias("produto_id"), F.col("l.quantity").alias("q"), net.alias("r")).where("q > 0 and r is not null")
    return counted.groupBy("mes", "produto_id").agg(F.sum("q").alias("q"), F.sum("r").alias("r"))


def revenue_change_drivers(checkouts: DataFrame) -> DataFrame:
    """Why each month's revenue differs from that of the same month a year earlier.

    ``faturamento`` (the month), ``anterior`` (a year earlier), and four effects
    that add up to the difference: revenue of products sold only in the month
    (``new_products``), lost revenue of those sold only a year earlier
    (``dropped_products``), and for products sold in both the change in units
    at the earlier mean price (``volume``) and in mean price (``price``).
    Months need sales in both years to be compared.
    """
    months = product_months(checkouts)
    # A month's rows stand for it and, moved by a year, for the one they are
    # compared with: one more aggregation brings both together, with no join.
    part = lambda year, name: F.sum(F.when(F.col("later") == year, F.col(name)))
    both = months.select(
        F.explode(F.array(F.struct(F.lit(0).alias("later"), F.col("mes").alias("m")),
                          F.struct(F.lit(1).alias("later"), F.add_months("mes", 12).alias("m")))).alias("as"), "produto_id", "q", "r",
    ).select("as.*", "produto_id", "q", "r").groupBy("m", "produto_id").agg(
        part(0, "q").alias("q1"), part(0, "r").alias("r1"), part(1, "q").alias("q0"), part(1, "r").alias("r0"))
    is_new, is_dropped = F.col("q0").isNull(), F.col("q1").isNull()
    before = F.col("r0").cast("double")
    at_old_price = F.col("q1") * before / F.col("q0")
    money = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)
    effect = lambda amount: F.coalesce(F.sum(F.when(~is_new & ~is_dropped, amount)), F.lit(0.0))
    return both.groupBy("m").agg(
        F.count("q1").alias("now"), F.count("q0").alias("then"),
        money(F.col("r1")).alias("faturamento"), money(F.col("r0")).alias("anterior"),
        money(F.when(is_new, F.col("r1"))).alias("new_products"), money(F.when(is_dropped, -F.col("r0"))).alias("dropped_products"),
        effect((F.col("q1") - F.col("q0")) * before / F.col("q0")).alias("volume"),
        effect(F.col("r1").cast("double") - at_old_price).alias("price"),
    ).where("now > 0 and then > 0").select(
        month_key(F.col("m")).alias("ano_mes"), "faturamento", "anterior", "new_products", "dropped_products", "volume", "price")


def known_shoppers(users: DataFrame) -> DataFrame:
    """The distinct ids of the shopper records, as ``cliente_id``."""
    return users.where(F.col("id").isNotNull()).select(F.col("id").alias("cliente_id")).distinct()

