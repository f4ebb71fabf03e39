"""Flatten the nested raw collections into the model's column names.

Pure projections and generators: no shuffle, and Catalyst prunes the Parquet
scan down to the nested fields each one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_products(products: DataFrame) -> DataFrame:
    """One row per product record, fields renamed, values unchanged (price stays text)."""
    return products.select(
        F.col("id").alias("produto_id"),
        F.col("title").alias("titulo"),
        F.col("category").alias("categoria"),
        F.col("brand").alias("marca"),
        F.col("price").alias("preco"),
        F.col("discountPercentage").alias("desconto_pct"),
        F.col("rating").alias("avaliacao"),
        F.col("stock").alias("estoque"),
        F.col("availabilityStatus").alias("status_estoque"),
    )


def flatten_customers(users: DataFrame) -> DataFrame:
    """One row per shopper record with address and company fields lifted."""
    return users.select(
        F.col("id").alias("cliente_id"),
        F.col("firstName").alias("nome"),
        F.col("lastName").alias("sobrenome"),
        F.col("age").alias("idade"),
        F.col("gender").alias("genero"),
        F.col("address.city").alias("cidade"),
        F.col("address.state").alias("estado"),
        F.col("address.country").alias("pais"),
        F.col("company.name").alias("empresa"),
        F.col("company.department").alias("departamento"),
        F.col("company.title").alias("cargo"),
    )


# Cart line fields kept by the model, as (field in the nested list, name).
CART_LINE_FIELDS = [
    ("id", "produto_id"),
    ("quantity", "quantidade"),
    ("price", "preco_unit"),
    ("discountPercentage", "desconto_pct"),
]


def explode_lines(df: DataFrame, keys: list, fields=CART_LINE_FIELDS, array_col: str = "products") -> DataFrame:
    """``keys`` plus the chosen fields of every element of a list of lines.

    The fields are extracted as parallel arrays and zipped before the
    explode, so the Parquet scan reads only those nested fields instead of
    whole line structs.
    """
    zipped = F.arrays_zip(*[F.col(f"{array_col}.{src}").alias(dst) for src, dst in fields])
    return df.select(*keys, F.inline(zipped))


def explode_cart_items(carts: DataFrame) -> DataFrame:
    """One row per element of each cart's product list.

    Empty lists give no row; a product listed twice gives two rows; a
    repeated cart record gives its lines again.
    """
    lines = explode_lines(carts, [F.col("id").alias("pedido_id"), F.col("userId").alias("cliente_id")])
    return lines.select("pedido_id", "cliente_id", "produto_id", "quantidade", "preco_unit", "desconto_pct")


def flatten_reviews(products: DataFrame) -> DataFrame:
    """One row per review nested in a product record.

    Identical repeated product records count once; differing records of one
    id each count.
    """
    distinct_products = products.where(F.size("reviews") > 0).dropDuplicates()
    reviews = distinct_products.select(F.col("id").alias("produto_id"), F.explode("reviews").alias("r"))
    return reviews.select(
        "produto_id",
        F.col("r.rating").alias("rating"),
        F.col("r.comment").alias("comment"),
        F.col("r.date").alias("review_date"),
        F.col("r.reviewerName").alias("reviewer_name"),
        F.col("r.reviewerEmail").alias("reviewer_email"),
    )
