"""Jobs over checkouts, the orders that carry the time they were placed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators import conversion, dashboard, orders, returning, stock
from shopstar.operators.feed import latest_product_prices
from shopstar.plans.inputs import customers_dim, products_dim
from shopstar.plans.star import dataset_folder
from shopstar.session import ScratchTables
from shopstar.sources.tables import read_cart_feed, read_checkouts, read_price_updates, read_products, read_users


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue change against a year earlier, by new and dropped products, volume and price."""
    return orders.revenue_change_drivers(read_checkouts(spark, data_dir))


def customer_return_prediction(spark: SparkSession, data_dir: str,
                               as_of: tuple[str, ...] = ("2026-05-01", "2026-07-01")) -> DataFrame:
    """How likely each shopper is to order again within 60 days, to reach those who drift away.

    The last date is the present, whose outcome is open. Earlier ones show how
    good the predictions were: ``returned`` tells who did come back.
    """
    known = orders.known_shoppers(read_users(spark, data_dir))
    placed = orders.distinct_orders(read_checkouts(spark, data_dir).select("order_id", F.col("userId").alias("cliente_id"), "ordered_at"))
    placed = ScratchTables(spark, "orders").put(placed.join(known, "cliente_id", "left_semi").select("cliente_id", "ordered_at"), "orders")
    parts = []
    for day in map(dt.date.fromisoformat, sorted(as_of)):
        chances = returning.return_probabilities(placed, day)
        if day.isoformat() == max(as_of):
            outcome = chances.withColumn("returned", F.lit(None).cast("boolean"))
        else:
            came_back = returning.returned_within(placed, day).withColumn("_back", F.lit(True))
            outcome = chances.join(came_back, "cliente_id", "left").withColumn("returned", F.coalesce("_back", F.lit(False)))
        parts.append(outcome.select(F.lit(day).alias("as_of"), "cliente_id", "probability", "returned"))
    return reduce(DataFrame.unionByName, parts)


def cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which carts led to an order and which were abandoned, with the value left in them."""
    return conversion.cart_conversion(read_cart_feed(spark, data_dir), read_checkouts(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table behind the sales dashboard, replacing an earlier one, and return it."""
    out = f"{out_dir or dataset_folder(spark, data_dir, 'dashboard')}/dashboard_cube"
    dashboard.dashboard_cube(read_checkouts(spark, data_dir), products_dim(spark, data_dir), customers_dim(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def stock_run_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each product's stock ran out after it was set, and how many units were sold beyond it."""
    return stock.stock_run_outs(read_price_updates(spark, data_dir), read_checkouts(spark, data_dir))


def replenishment_plan(spark: SparkSession, data_dir: str, as_of: tuple[str, ...] = ("2026-06-01", "2026-07-01")) -> DataFrame:
    """How many units of each product to reorder for the next 30 days.

    The last date is the present, for which stock (``estoque``) and ``reorder``
    are given. Earlier ones show how good forecasts were: ``sold`` tells what
    was sold in the 30 days that followed.
    """
    catalogue = read_products(spark, data_dir)
    products = catalogue.where(F.col("id").isNotNull()).select(F.col("id").alias("produto_id")).distinct()
    sold = ScratchTables(spark, "replenishment").put(stock.units_sold(read_checkouts(spark, data_dir)), "sold")
    parts = []
    for day in map(dt.date.fromisoformat, sorted(as_of)):
        plan = stock.forecast_units(products, sold, day)
        unknown = F.lit(None).cast("bigint")
        if day.isoformat() == max(as_of):
            left = latest_product_prices(catalogue, read_price_updates(spark, data_dir)).groupBy("produto_id").agg(F.min("estoque").cast("bigint").alias("estoque"))
            needed = F.when(F.col("estoque").isNotNull(), F.greatest(F.ceil("forecast") - F.col("estoque"), F.lit(0)).cast("bigint"))
            plan = plan.join(left, "produto_id", "left").withColumn("sold", unknown).withColumn("reorder", needed)
        else:
            plan = plan.join(stock.units_within(sold, day), "produto_id", "left").fillna(0, ["sold"]).withColumn("estoque", unknown).withColumn("reorder", unknown)
        parts.append(plan.select(F.lit(day).alias("as_of"), "produto_id", "forecast", "sold", "estoque", "reorder"))
    return reduce(DataFrame.unionByName, parts)
