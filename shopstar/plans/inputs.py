"""Model inputs built from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.functions.calendar import DEFAULT_END_DATE, DEFAULT_SEED
from shopstar.operators import model
from shopstar.operators.flatten import explode_cart_items
from shopstar.sources.tables import read_carts, read_products, read_users


def fact(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, end_date: str = DEFAULT_END_DATE) -> DataFrame:
    """The sales fact built from the raw carts under ``data_dir``."""
    return model.fact_sales(read_carts(spark, data_dir), seed=seed, end_date=end_date)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploded cart lines under ``data_dir``."""
    return explode_cart_items(read_carts(spark, data_dir))


def products_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension built from the raw products under ``data_dir``."""
    return model.dim_products(read_products(spark, data_dir))


def customers_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension built from the raw users under ``data_dir``."""
    return model.dim_customers(read_users(spark, data_dir))
