"""Product reviews: per-product summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def review_summary_by_product(reviews: DataFrame) -> DataFrame:
    """Review count, mean rating, share of low ratings (1 or 2) and date range per product."""
    rated = F.col("rating").isNotNull()
    return reviews.groupBy("produto_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.try_divide(F.count_if(rated & (F.col("rating") <= 2)).cast("double"), F.count("rating").cast("double"))
        .alias("low_share"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
    )
