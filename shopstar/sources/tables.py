"""Read the shop's raw collections from Parquet with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopstar.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (never inferred).

    Only the columns a query uses are read: Catalyst prunes the Parquet scan,
    nested fields included, and pushes filters into it.
    """
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw product records."""
    return read_table(spark, data_dir, "products")


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw shopper records."""
    return read_table(spark, data_dir, "users")


def read_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw cart snapshot."""
    return read_table(spark, data_dir, "carts")


def read_cart_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw cart change feed."""
    return read_table(spark, data_dir, "cart_feed")


def read_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalogue price changes."""
    return read_table(spark, data_dir, "price_updates")


def read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw landed API pages."""
    return read_table(spark, data_dir, "api_pages")


def read_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw orders with the time they were placed."""
    return read_table(spark, data_dir, "checkouts")
