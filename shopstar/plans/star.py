"""Jobs that build, write and publish the star schema.

Written outputs go under ``out_dir`` when given, else under the session's
output folder (see :func:`shopstar.session.output_root`) in a subfolder
named after the input folder, so runs over different inputs never share
output. Every write replaces earlier output of the same table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar import __version__
from shopstar.functions.calendar import DEFAULT_END_DATE, DEFAULT_SEED, month_key
from shopstar.operators import flatten, model
from shopstar.operators.quality import validation_report
from shopstar.operators.reports import sales_summary
from shopstar.schemas import FACT_SALES
from shopstar.session import output_root
from shopstar.sources import csv as csv_io
from shopstar.sources.api_pages import quarantine_bad_pages, raw_collection
from shopstar.sources.catalog import publish_table, write_parquet
from shopstar.sources.tables import read_api_pages, read_carts, read_products, read_users
from shopstar.plans.inputs import customers_dim, fact, products_dim

STAR_TABLES = ["dim_produtos", "dim_clientes", "dim_calendario", "fato_vendas", "vendas_completo"]


def dataset_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """Output folder of ``job`` for the input folder ``data_dir``.

    The name carries the library version, so a version that changes a job's
    stored state never resumes from state written by another.
    """
    absolute = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    digest = hashlib.sha1(f"{__version__}:{absolute}".encode()).hexdigest()[:10]
    tag = f"{os.path.basename(absolute.rstrip('/'))}-v{__version__}-{digest}"
    return f"{output_root(spark)}/{job}/{tag}"


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table string, rows bigint")


# Flattening and model tables ---------------------------------------------

def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product records with the model's field names, values unchanged."""
    return flatten.flatten_products(read_products(spark, data_dir))


def flatten_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw shopper records with address and company fields lifted, values unchanged."""
    return flatten.flatten_customers(read_users(spark, data_dir))


def explode_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cart line, carrying the cart and shopper ids."""
    return flatten.explode_cart_items(read_carts(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension: default brand, parsed price and price band."""
    return products_dim(spark, data_dir)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension: full name, parsed age and age band, address and company."""
    return customers_dim(spark, data_dir)


def assign_order_dates(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                       end_date: str = DEFAULT_END_DATE) -> DataFrame:
    """A reproducible order date for every cart with lines."""
    return model.assign_order_dates(read_carts(spark, data_dir), seed=seed, end_date=end_date)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the first to the last order date."""
    return model.date_spine(model.cart_order_dates(read_carts(spark, data_dir)))


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension over the order period, with Portuguese labels."""
    return model.dim_calendar(date_spine(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
               end_date: str = DEFAULT_END_DATE) -> DataFrame:
    """The sales fact: one row per cart line with order date and amounts."""
    return fact(spark, data_dir, seed, end_date)


def wide_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact joined to all three dimensions, one row per cart line."""
    return model.wide_sales_from_lines(fact(spark, data_dir), products_dim(spark, data_dir),
                                       customers_dim(spark, data_dir))


# Building and writing the whole star -------------------------------------

def build_star(spark: SparkSession, products: DataFrame, users: DataFrame, carts: DataFrame, out_dir: str,
               seed: int = DEFAULT_SEED, end_date: str = DEFAULT_END_DATE) -> dict:
    """Build the five model tables from raw collections and write them as Parquet.

    Independent writes run as concurrent Spark jobs, in two waves: the two
    dimensions, the fact and the calendar first; then the wide table, the
    validation report and the sales summary, which read the written fact,
    so carts are exploded once for them. Returns the row count of
    each model table (the report and summary are written as one-row tables).
    """
    p_dim = model.dim_products(products)
    c_dim = model.dim_customers(users)
    calendar = model.dim_calendar(model.date_spine(model.cart_order_dates(carts, seed=seed, end_date=end_date)))
    first = {
        "dim_produtos": p_dim,
        "dim_clientes": c_dim,
        "fato_vendas": model.fact_sales(carts, seed=seed, end_date=end_date),
        "dim_calendario": calendar,
    }
    counts = _write_all(first, out_dir)
    written_fact = spark.read.schema(FACT_SALES).parquet(f"{out_dir}/fato_vendas")
    lines = flatten.explode_cart_items(carts)
    cart_users = carts.where(F.size("products.id") > 0).select(F.col("userId").alias("cliente_id"))
    second = {
        "vendas_completo": model.wide_sales_from_lines(written_fact, p_dim, c_dim, seed=seed, end_date=end_date),
        "validation_report": validation_report(lines, cart_users, users, products),
        "sales_summary": sales_summary(written_fact),
    }
    counts.update(_write_all(second, out_dir))
    return {name: counts[name] for name in STAR_TABLES}


def _write_all(tables: dict[str, DataFrame], out_dir: str) -> dict[str, int]:
    """Write several tables as concurrent Spark jobs; row counts by name."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(write_parquet, df, f"{out_dir}/{name}") for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def build_star_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the star schema from the raw tables; rows per table."""
    out_dir = out_dir or dataset_folder(spark, data_dir, "star")
    counts = build_star(spark, read_products(spark, data_dir), read_users(spark, data_dir),
                        read_carts(spark, data_dir), out_dir)
    return _counts(spark, [(t, counts[t]) for t in STAR_TABLES])


def build_star_from_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the star schema from landed API pages; rows per table and quarantined pages."""
    out_dir = out_dir or dataset_folder(spark, data_dir, "star_from_pages")
    pages = read_api_pages(spark, data_dir)
    quarantined = write_parquet(quarantine_bad_pages(pages), f"{out_dir}/quarantine")
    counts = build_star(
        spark, raw_collection(pages, "products"), raw_collection(pages, "users"), raw_collection(pages, "carts"), out_dir
    )
    return _counts(spark, [(t, counts[t]) for t in STAR_TABLES] + [("quarantine", quarantined)])


def star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five model tables as lazy DataFrames."""
    fact_df = fact(spark, data_dir)
    p_dim, c_dim = products_dim(spark, data_dir), customers_dim(spark, data_dir)
    return {
        "dim_produtos": p_dim,
        "dim_clientes": c_dim,
        "dim_calendario": model.dim_calendar(model.date_spine(model.cart_order_dates(read_carts(spark, data_dir)))),
        "fato_vendas": fact_df,
        "vendas_completo": model.wide_sales_from_lines(fact_df, p_dim, c_dim),
    }


def publish_star_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Save the four star tables (not the wide one) as catalog tables; rows per table."""
    tables = star_tables(spark, data_dir)
    counts = [(name, publish_table(tables[name], name, database)) for name in STAR_TABLES[:4]]
    return _counts(spark, counts)


def write_star_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the five model tables as headed CSV folders; rows per table."""
    out_dir = out_dir or dataset_folder(spark, data_dir, "star_csv")
    tables = star_tables(spark, data_dir)
    return _counts(spark, [(name, csv_io.write_csv(tables[name], f"{out_dir}/{name}")) for name in STAR_TABLES])


def csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact as CSV and read it back with its declared schema."""
    out_dir = out_dir or dataset_folder(spark, data_dir, "fact_csv")
    path = f"{out_dir}/fato_vendas"
    csv_io.write_csv(fact(spark, data_dir), path)
    return csv_io.read_csv(spark, path, FACT_SALES)


def write_by_month(fact_df: DataFrame, path: str) -> DataFrame:
    """Write fact rows partitioned by order month, replacing only the months present.

    Returns rows and net revenue per written month, read back from the
    table (partition pruning limits the read to those months).
    """
    spark = fact_df.sparkSession
    months_obs = Observation("months_written")
    # Rows of a month come together, in partitions of the advised size, so a month gets few files whatever the number of tasks.
    by_month = fact_df.withColumn("ano_mes", month_key(F.col("data_pedido"))).hint("rebalance", "ano_mes")
    observed = by_month.observe(months_obs, F.collect_set("ano_mes").alias("months"))
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ano_mes").parquet(path))
    months = sorted(months_obs.get["months"] or [])
    schema = T.StructType(FACT_SALES.fields + [T.StructField("ano_mes", T.StringType())])
    written = spark.read.schema(schema).parquet(path)
    return written.where(F.col("ano_mes").isin(months)).groupBy("ano_mes").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("valor_liquido").cast("decimal(18,2)").alias("faturamento")
    )


def write_fact_partitioned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact partitioned by order month, replacing only the months written."""
    out_dir = out_dir or dataset_folder(spark, data_dir, "fact_by_month")
    return write_by_month(fact(spark, data_dir), f"{out_dir}/fato_vendas")
