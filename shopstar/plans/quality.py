"""Data-quality jobs over the raw collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators import quality as q
from shopstar.operators.flatten import explode_cart_items
from shopstar.plans.inputs import lines
from shopstar.sources.tables import read_carts, read_products, read_users


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid quantities, negative prices and orphan customer and product ids, in one row."""
    carts = read_carts(spark, data_dir)
    cart_users = carts.where(F.size("products.id") > 0).select(F.col("userId").alias("cliente_id"))
    return q.validation_report(
        explode_cart_items(carts), cart_users, read_users(spark, data_dir), read_products(spark, data_dir)
    )


def unparseable_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product prices and shopper ages present as text that is not a number."""
    return q.unparseable_values_report(read_products(spark, data_dir), read_users(spark, data_dir))


def dedupe_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carts with identical repeated records collapsed to one."""
    return q.dedupe_records(read_carts(spark, data_dir))


def duplicate_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and conflicting records per raw collection."""
    parts = [q.duplicate_profile(read(spark, data_dir), name)
             for name, read in [("products", read_products), ("users", read_users), ("carts", read_carts)]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blank text and empty lists per top-level column of the raw collections."""
    parts = [q.column_profile(read(spark, data_dir), name)
             for name, read in [("products", read_products), ("users", read_users), ("carts", read_carts)]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cart line with the first reason it fails a check, or null when clean."""
    return q.classify_lines(lines(spark, data_dir), read_users(spark, data_dir), read_products(spark, data_dir))


def quarantine_invalid_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split cart lines into clean and quarantined tables; return the quarantined ones.

    One pass writes every classified line into a table partitioned by
    ``kind``: ``<out>/lines/kind=clean`` holds the clean lines and
    ``<out>/lines/kind=quarantine`` the quarantined ones with their reason.
    Each line lands in exactly one of them.
    """
    from shopstar.plans.star import dataset_folder

    path = f"{out_dir or dataset_folder(spark, data_dir, 'line_quality')}/lines"
    classified = classified_lines(spark, data_dir)
    kind = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    classified.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(path)
    written = spark.read.schema(classified.schema.add("kind", "string")).parquet(path)
    return written.where(F.col("kind") == "quarantine").drop("kind")


def reconcile_cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts whose API totals disagree with totals recomputed from their lines."""
    return q.reconcile_cart_totals(read_carts(spark, data_dir))


def cart_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct carts per number of lines, with their units."""
    return q.cart_size_distribution(read_carts(spark, data_dir))


def _cart_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_carts(spark, data_dir).where(F.size("products.id") > 0).select(F.col("userId").alias("cliente_id"))


def count_invalid_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart lines with a quantity of zero or below."""
    return q.count_invalid_quantity(lines(spark, data_dir))


def count_negative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart lines with a negative unit price."""
    return q.count_negative_price(lines(spark, data_dir))


def count_orphan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer ids on cart lines that match no shopper."""
    return q.count_orphan_customers(_cart_user_ids(spark, data_dir), read_users(spark, data_dir))


def count_orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product ids on cart lines that match no catalogue record."""
    return q.count_orphan_products(lines(spark, data_dir), read_products(spark, data_dir))
