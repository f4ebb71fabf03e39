"""Report jobs: each reads the raw tables under ``data_dir`` and returns a report.

Order dates use seed 42 and end date 2026-06-30 unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstar.functions.calendar import DEFAULT_END_DATE, DEFAULT_SEED
from shopstar.operators import reports as r
from shopstar.plans.inputs import customers_dim, fact, lines, products_dim
from shopstar.sources.tables import read_carts, read_products, read_users


def monthly_revenue(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                    end_date: str = DEFAULT_END_DATE) -> DataFrame:
    """Net revenue per month of the order dates."""
    return r.monthly_revenue(fact(spark, data_dir, seed, end_date))


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The products with the most net revenue, with units sold."""
    return r.top_products(fact(spark, data_dir), products_dim(spark, data_dir), n)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per category and its share of known-product revenue."""
    return r.category_share(fact(spark, data_dir), products_dim(spark, data_dir))


def product_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sold product ranked by net revenue within its category."""
    return r.product_rank_in_category(fact(spark, data_dir), products_dim(spark, data_dir))


def revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net revenue with its trailing three-month average."""
    return r.revenue_moving_average(fact(spark, data_dir))


def avg_ticket_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and average net revenue per order per customer age band."""
    return r.avg_ticket_by_age_band(fact(spark, data_dir), customers_dim(spark, data_dir))


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose customer is unknown, with their net value."""
    return r.orphan_orders(fact(spark, data_dir), customers_dim(spark, data_dir))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total net revenue and the first and last order date."""
    return r.sales_summary(fact(spark, data_dir))


def revenue_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, products sold and units per brand."""
    return r.revenue_by_brand(fact(spark, data_dir), products_dim(spark, data_dir))


def revenue_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, orders, units and net revenue per catalogue price band."""
    return r.revenue_by_price_band(fact(spark, data_dir), products_dim(spark, data_dir))


def discount_impact_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross, discount and net revenue per category and the share discounted."""
    return r.discount_impact_by_category(fact(spark, data_dir), products_dim(spark, data_dir))


def orphan_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units on lines whose product is missing from the catalogue."""
    return r.orphan_product_revenue(fact(spark, data_dir), products_dim(spark, data_dir))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and net revenue per weekday of the order date."""
    return r.revenue_by_weekday(fact(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue and orders by month with quarter, year and total subtotals."""
    return r.revenue_rollup(fact(spark, data_dir))


def category_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per category with one column per weekday."""
    return r.category_weekday_pivot(fact(spark, data_dir), products_dim(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net revenue against the calendar month before, as amount and percent."""
    return r.month_over_month_growth(fact(spark, data_dir))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of monthly net revenue."""
    return r.cumulative_revenue(fact(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines, revenue and order dates per customer, and whether the customer is known."""
    return r.customer_lifetime_value(fact(spark, data_dir), read_users(spark, data_dir))


def top_customers_by_state(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The customers with the most net revenue in each state."""
    return r.top_customers_by_state(fact(spark, data_dir), customers_dim(spark, data_dir), k)


def repeat_customer_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per month and how many had bought in an earlier month."""
    return r.repeat_customer_rate_by_month(fact(spark, data_dir))


def known_customer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, orders and revenue by whether customer and product references resolve."""
    return r.known_customer_coverage(fact(spark, data_dir), read_users(spark, data_dir), read_products(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: shopper, date, lines, units and amounts."""
    return r.order_totals(fact(spark, data_dir))


def band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows per price band and customer rows per age band."""
    return r.band_counts(products_dim(spark, data_dir), customers_dim(spark, data_dir))


def stock_cover_by_product(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Stock against units sold in the last 30 days, flagging products at risk."""
    return r.stock_cover_by_product(fact(spark, data_dir), products_dim(spark, data_dir), days)


def line_price_vs_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart lines priced far below or above the catalogue price."""
    return r.line_price_vs_catalogue(lines(spark, data_dir), products_dim(spark, data_dir))


def catalogue_title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles shared by different product ids, which reports must keep apart."""
    return r.catalogue_title_collisions(read_products(spark, data_dir))


def shopper_concentration(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The shoppers owning the most carts and their share, to expose skew."""
    return r.shopper_concentration(read_carts(spark, data_dir), k)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per first-order month and how many buy again in later months."""
    return r.cohort_retention(fact(spark, data_dir))


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, orders and buying customers per customer state."""
    return r.revenue_by_state(fact(spark, data_dir), customers_dim(spark, data_dir))
