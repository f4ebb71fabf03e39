"""Approximate aggregates with stated error bounds, for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions.calendar import month_key


def approx_distinct_shoppers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month.

    With ``rsd`` = 1% relative standard deviation, a 5% error is a five-sigma
    event. The sketches are small fixed-size buffers merged across tasks.
    """
    return fact.where(F.col("cliente_id").isNotNull()).groupBy(month_key(F.col("data_pedido")).alias("ano_mes")).agg(
        F.approx_count_distinct("cliente_id", rsd).cast("double").alias("shoppers_estimate")
    )


def approx_order_value_quantiles(order_totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order net value per month.

    Greenwald-Khanna sketches with rank error at most n / ``accuracy``.
    """
    values = order_totals.where(F.col("net").isNotNull()).select(
        month_key(F.col("data_pedido")).alias("ano_mes"), F.col("net").cast("double").alias("v")
    )
    q = values.groupBy("ano_mes").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select("ano_mes", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_top_products(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Products on at least ``min_share`` of all cart lines with a product.

    Per-product line counts are combined map-side (one small counter per
    product per task), so the counts reported are exact, well within the
    approximation allowed; the threshold is compared with exact counts.
    """
    with_product = lines.where(F.col("produto_id").isNotNull())
    total = with_product.select(F.count(F.lit(1))).scalar()
    counts = with_product.groupBy("produto_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(min_share) * total).select(
        "produto_id", F.col("_n").cast("double").alias("lines_estimate")
    )
