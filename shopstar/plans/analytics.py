"""Jobs for approximate aggregates, customer scoring, basket mining and learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators import approx, baskets, learning, recommend, reports, scores
from shopstar.operators.flatten import flatten_reviews
from shopstar.plans.inputs import fact, lines
from shopstar.session import ScratchTables
from shopstar.sources.tables import read_carts, read_products, read_users


def approx_distinct_shoppers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog, 1% standard error)."""
    return approx.approx_distinct_shoppers_by_month(fact(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of order net value per month, from quantile sketches."""
    return approx.approx_order_value_quantiles(reports.order_totals(fact(spark, data_dir)))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least half a percent of all cart lines, with their line counts."""
    return approx.approx_top_products(lines(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) of known customers."""
    fact_df = fact(spark, data_dir)
    clv = reports.customer_lifetime_value(fact_df, read_users(spark, data_dir))
    return scores.customer_rfm_scores(clv, fact_df.select(F.max("data_pedido")).scalar())


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) of known customers, to target campaigns."""
    return customer_rfm(spark, data_dir)


def customer_segments_kmeans(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Customers clustered into behaviour segments on recency, frequency and monetary value."""
    return learning.customer_segments_kmeans(customer_rfm(spark, data_dir), k=k)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.0002) -> DataFrame:
    """Product sets bought together in at least the minimum share of baskets."""
    return baskets.frequent_itemsets(read_carts(spark, data_dir), min_support)


def association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.0002,
                      min_confidence: float = 0.01) -> DataFrame:
    """Rules 'baskets with these products also hold that one', with support, confidence and lift."""
    itemsets = ScratchTables(spark, "itemsets").put(
        baskets.frequent_itemsets(read_carts(spark, data_dir), min_support), "itemsets")
    return baskets.association_rules(itemsets, min_confidence)


def copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of products connected through shared baskets, labelled by their smallest id."""
    return baskets.copurchase_components(read_carts(spark, data_dir))


def copurchase_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-walk centrality of each product in the co-purchase graph."""
    return baskets.copurchase_product_rank(read_carts(spark, data_dir))


def review_low_rating_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict low ratings from review text for held-out reviews, to flag unhappy buyers."""
    return learning.review_low_rating_classifier(flatten_reviews(read_products(spark, data_dir)))


def product_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten catalogue products that each shopper has not bought yet, from what is bought often and together."""
    return recommend.product_recommendations(read_carts(spark, data_dir), read_products(spark, data_dir), k=k)


def monthly_revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Net revenue forecast for the next months from the monthly trend."""
    return learning.monthly_revenue_forecast(reports.monthly_revenue(fact(spark, data_dir)), horizon)
