"""How likely shoppers are to order again, learned from what they did before.

Time before the date asked about is cut into periods as long as the outlook. At
the start of each earlier period the orders before it were known, and by now so
is whether the shopper came back within it. These past snapshots train a
logistic regression, whose loss makes its probabilities fit the rates observed.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.session import ScratchTables

HORIZON_DAYS = 60
#: Past snapshots to learn from: two years.
SNAPSHOTS = 12


def order_periods(orders: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Orders by shopper and period before ``as_of``.

    Period 1 is the ``horizon`` days up to ``as_of``, period 2 those before, and
    so on; ``n`` orders, and days from the ``first`` and ``last`` of them to
    ``as_of``. Later orders are left out.
    """
    day = 86_400_000_000
    age = F.timestamp_diff("MICROSECOND", F.col("ordered_at"), F.lit(as_of).cast("timestamp_ntz"))
    return orders.withColumn("age", age).where("age > 0").groupBy(
        "cliente_id", F.ceil(F.col("age") / (horizon * day)).alias("period")
    ).agg(F.count("*").alias("n"), (F.max("age") / day).alias("first"), (F.min("age") / day).alias("last"))


def snapshots(periods: DataFrame, horizon: int = HORIZON_DAYS, most: int = SNAPSHOTS) -> DataFrame:
    """What was known of each shopper at the start of each of the last ``most`` periods, and now (``snapshot`` 0).

    ``returned`` tells whether an order followed within the period. A shopper
    appears from the first order on. A period has one row for each shopper and
    later snapshot, so even a shopper with very many orders has few rows.
    """
    seen = periods.withColumn("snapshot", F.explode(F.sequence(F.lit(0), F.least("period", F.lit(most)))))
    back = F.col("period") - F.col("snapshot")
    orders = lambda within: F.coalesce(F.sum(F.when((back > 0) & (back <= within), F.col("n"))), F.lit(0))
    since = lambda column: F.col(column) - F.col("snapshot") * horizon
    return seen.groupBy("cliente_id", "snapshot").agg(
        F.sum(F.when(back > 0, F.col("n"))).alias("orders"), orders(1).alias("orders_1"), orders(3).alias("orders_3"), orders(6).alias("orders_6"),
        F.max(F.when(back > 0, since("first"))).alias("since_first"), F.min(F.when(back > 0, since("last"))).alias("since_last"),
        F.max(back == 0).alias("returned"),
    ).where("orders is not null")


def _features() -> list[Column]:
    """What the model sees of a snapshot, on scales on which effects are about even."""
    last, first, orders = F.col("since_last"), F.col("since_first"), F.col("orders")
    usual_gap = (first - last + 30) / orders
    return [F.log1p(last), F.sqrt(last), F.log1p(last / usual_gap), F.log1p(first), F.log1p(orders),
            F.log1p("orders_1"), F.log1p("orders_3"), F.log1p("orders_6")]


def _fit(known: DataFrame) -> tuple[list[float], float]:
    """Weights of the features and an offset, from snapshots with a known outcome."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    rows, returned = known.agg(F.count("*"), F.count_if("returned")).first()
    if returned in (0, rows):
        # All alike: a constant chance, drawn in by one case of each outcome.
        odds = (returned + 1) / (rows - returned + 1)
        return [0.0] * len(_features()), math.log(odds)
    examples = known.select(array_to_vector(F.array(*_features())).alias("features"), F.col("returned").cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-4, maxIter=100, tol=1e-9).fit(examples)
    return list(map(float, model.coefficients)), float(model.intercept)


def return_probabilities(orders: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """For each shopper with an order before ``as_of``, the ``probability`` of another within ``horizon`` days from then.

    ``orders`` has ``cliente_id`` and ``ordered_at``, one row for each order.
    Orders from ``as_of`` on have no influence.
    """
    scratch = ScratchTables(orders.sparkSession, "returning")
    seen = scratch.put(snapshots(order_periods(orders, as_of, horizon), horizon), "snapshots")
    weights, offset = _fit(seen.where("snapshot > 0"))
    strength = sum((F.lit(w) * x for w, x in zip(weights, _features(), strict=True)), F.lit(offset))
    return seen.where("snapshot = 0").select("cliente_id", (1 / (1 + F.exp(-strength))).alias("probability"))


def returned_within(orders: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The shoppers (``cliente_id``) with an order in the ``horizon`` days from ``as_of`` on."""
    start, end = (F.lit(day).cast("timestamp_ntz") for day in (as_of, as_of + dt.timedelta(days=horizon)))
    return orders.where((F.col("ordered_at") >= start) & (F.col("ordered_at") < end)).select("cliente_id").distinct()
