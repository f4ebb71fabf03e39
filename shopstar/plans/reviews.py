"""Jobs over the reviews nested in product records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.operators.flatten import flatten_reviews as _flatten_reviews
from shopstar.operators.reviews import review_summary_by_product as _summary
from shopstar.sources.tables import read_products


def flatten_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review nested in the product records."""
    return _flatten_reviews(read_products(spark, data_dir))


def review_summary_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count, mean rating, share of low ratings and date range per product."""
    return _summary(flatten_reviews(spark, data_dir))
