"""Stock against sales: when products ran out, and how many to reorder.

Sales come from checkouts, once per order, and stock from catalogue changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.operators.feed import product_price_history
from shopstar.operators.orders import distinct_orders

HORIZON_DAYS = 30
#: A forecast is the mean of so many past periods, times a factor. Sales of a
#: single product are few and uneven, so a guess below the mean is often nearer.
PERIODS, FACTORS = (1, 2, 3, 6, 12), (0.6, 0.7, 0.8, 0.9, 1.0)
#: Past periods on which mean and factor are tried.
TRIALS = 6


def units_sold(checkouts: DataFrame) -> DataFrame:
    """``produto_id``, ``at`` and ``units`` sold at that instant; only quantities above 0 count."""
    lines = distinct_orders(checkouts.select("order_id", "ordered_at", "products")).select(
        F.col("ordered_at").alias("at"), F.explode(F.arrays_zip("products.id", "products.quantity")).alias("l"))
    sold = lines.select(F.col("l.id").alias("produto_id"), "at", F.col("l.quantity").cast("bigint").alias("units"))
    return sold.where("units > 0").groupBy("produto_id", "at").agg(F.sum("units").alias("units"))


def stock_run_outs(updates: DataFrame, checkouts: DataFrame, chunk: str = "day") -> DataFrame:
    """For each time a product's stock was set, when it ran out and how many units were sold beyond it.

    A setting holds until the product's next one; of two at the same instant
    the first holds for no time. Orders at the instant of a setting count for
    it. ``ran_out_at`` is null while stock lasts.

    Sales and settings are merged in time order within each product and day, so
    a best-seller is spread over many tasks. What earlier days hand on, the
    last setting and the units sold, comes from one row per product and day.
    """
    settings = updates.where(F.col("stock").isNotNull()).dropDuplicates(["update_id"])
    nothing = F.lit(None).cast("bigint")
    rows = settings.select(
        F.col("product_id").alias("produto_id"), F.col("changed_at").alias("at"), "update_id", F.col("stock").cast("bigint").alias("stock"), F.lit(0).cast("bigint").alias("units"),
    ).unionByName(units_sold(checkouts).where(F.col("produto_id").isNotNull()).select(
        "produto_id", "at", nothing.alias("update_id"), nothing.alias("stock"), "units")).withColumn("day", F.date_trunc(chunk, "at"))

    so_far = Window.partitionBy("produto_id", "day").orderBy("at", F.col("update_id").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    # ``base``: units that the product had sold that day when its stock was set.
    merged = rows.withColumn("total", F.sum("units").over(so_far)).withColumn(
        "setting", F.last(F.when(F.col("update_id").isNotNull(), F.struct("at", "update_id", "stock", F.col("total").alias("base"))), ignorenulls=True).over(so_far))

    earlier = Window.partitionBy("produto_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = merged.groupBy("produto_id", "day").agg(F.sum("units").alias("units"), F.max("setting").alias("setting"))
    days = days.withColumn("before", F.coalesce(F.sum("units").over(earlier), F.lit(0))).withColumn(
        "handed_on", F.last(F.when(F.col("setting").isNotNull(), F.struct("setting.update_id", "setting.stock", (F.col("before") + F.col("setting.base")).alias("base"))),
                            ignorenulls=True).over(earlier))
    in_force = F.coalesce(
        F.when(F.col("setting").isNotNull(), F.struct("setting.update_id", "setting.stock", (F.col("before") + F.col("setting.base")).alias("base"))), F.col("handed_on"))
    placed = merged.join(days.select("produto_id", "day", "before", "handed_on"), ["produto_id", "day"]).select(
        "at", "units", (F.col("before") + F.col("total")).alias("total"), in_force.alias("s"))
    sold_out = (F.col("units") > 0) & (F.col("total") - F.col("s.base") >= F.col("s.stock"))
    sales = placed.where(F.col("s").isNotNull()).groupBy("s.update_id").agg(
        F.max("s.stock").alias("estoque"), F.sum("units").alias("unidades"), F.min(F.when(sold_out, F.col("at"))).alias("sold_out_at"))

    periods = product_price_history(settings).select("update_id", "produto_id", "valid_from", "valid_to")
    # An earlier setting of the same instant is in force for its own row, so every setting is found.
    return periods.join(sales, "update_id").select(
        "update_id", "produto_id", "estoque", "valid_from", "valid_to", "unidades",
        F.when(F.col("estoque") <= 0, F.col("valid_from")).otherwise(F.col("sold_out_at")).alias("ran_out_at"),
        F.greatest(F.col("unidades") - F.col("estoque"), F.lit(0)).cast("bigint").alias("oversold"))


def _mean(history: str, skip: int, periods: int) -> Column:
    """Mean of ``periods`` entries of an array after the first ``skip``."""
    return F.aggregate(F.slice(history, skip + 1, periods), F.lit(0.0), lambda total, n: total + n) / periods


def forecast_units(products: DataFrame, sold: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``forecast`` of the units each product (``produto_id``) sells in the ``horizon`` days from ``as_of`` on.

    ``sold`` is as :func:`units_sold` returns it; sales from ``as_of`` on have
    no influence. Of the means of several past periods and factors, that which
    would have been nearest in the last periods, over all products, is taken.
    """
    age = F.timestamp_diff("MICROSECOND", F.col("at"), F.lit(as_of).cast("timestamp_ntz"))
    # Period 1 is the last before ``as_of``.
    known = sold.select("produto_id", "units", F.ceil(age / (horizon * 86_400_000_000)).alias("period")).where("period > 0")
    last = max(PERIODS) + TRIALS
    units = [F.coalesce(F.sum(F.when(F.col("period") == k, F.col("units"))), F.lit(0)).cast("double") for k in range(1, last + 1)]
    history = products.join(known.where(F.col("period") <= last).groupBy("produto_id").agg(F.array(*units).alias("history")), "produto_id", "left").withColumn(
        "history", F.coalesce("history", F.array_repeat(F.lit(0.0), last)))

    choices = [(periods, factor) for periods in PERIODS for factor in FACTORS]
    missed = lambda periods, factor: sum(F.abs(_mean("history", trial, periods) * factor - F.col("history")[trial - 1]) for trial in range(1, TRIALS + 1))
    errors = history.agg(*(F.sum(missed(*choice)) for choice in choices)).first()
    periods, factor = min(zip(errors, choices, strict=True), key=lambda e: e[0] or 0.0)[1]
    return history.select("produto_id", (_mean("history", 0, periods) * factor).alias("forecast"))


def units_within(sold: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``sold`` units of each product in the ``horizon`` days from ``as_of`` on."""
    start, end = (F.lit(day).cast("timestamp_ntz") for day in (as_of, as_of + dt.timedelta(days=horizon)))
    return sold.where((F.col("at") >= start) & (F.col("at") < end)).groupBy("produto_id").agg(F.sum("units").alias("sold"))
