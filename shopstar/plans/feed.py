"""Jobs over the cart change feed and the catalogue price changes (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.operators import feed as fd
from shopstar.sources.tables import read_cart_feed, read_carts, read_price_updates, read_products


def apply_cart_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every cart: the snapshot with the change feed merged in."""
    return fd.apply_cart_feed(read_carts(spark, data_dir), read_cart_feed(spark, data_dir))


def late_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events that landed over an hour late or after a newer event of their cart."""
    return fd.late_events_report(read_cart_feed(spark, data_dir))


def cart_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cart change as a numbered version with the change in net value."""
    return fd.cart_version_changes(read_cart_feed(spark, data_dir))


def deleted_carts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts whose latest change is a delete, with when and the value lost."""
    return fd.deleted_carts_report(read_carts(spark, data_dir), read_cart_feed(spark, data_dir))


def shopper_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopper activity sessions split by 30 minutes without changes."""
    return fd.shopper_sessions(read_cart_feed(spark, data_dir))


def feed_landing_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late feed events land, per landing day, to choose a lateness limit."""
    return fd.feed_landing_delay_profile(read_cart_feed(spark, data_dir))


def latest_product_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the newest price changes into the product table and write it.

    The merged table replaces the previous one; being a max over changes, a
    rerun writes the same rows.
    """
    from shopstar.plans.star import dataset_folder
    from shopstar.sources.catalog import write_parquet

    path = f"{out_dir or dataset_folder(spark, data_dir, 'product_prices')}/dim_produtos_precos"
    merged = fd.latest_product_prices(read_products(spark, data_dir), read_price_updates(spark, data_dir))
    write_parquet(merged, path)
    return spark.read.schema(merged.schema).parquet(path)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity-dated history of each product's catalogue price."""
    return fd.product_price_history(read_price_updates(spark, data_dir))


def cart_lines_with_price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every cart change with the catalogue price in force at that time."""
    return fd.cart_lines_with_price_in_force(read_cart_feed(spark, data_dir), read_price_updates(spark, data_dir))
