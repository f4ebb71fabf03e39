"""The star schema: product, customer and calendar dimensions, the sales fact
and the wide table.

Nothing is removed on the way: repeated records, invalid lines and lines that
point to unknown products or customers all stay, and checks only report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions.bands import age_band, price_band
from shopstar.functions.calendar import (
    DEFAULT_END_DATE,
    DEFAULT_MONTHS,
    DEFAULT_SEED,
    calendar_columns,
    order_date,
)
from shopstar.functions.money import line_amounts
from shopstar.functions.text import default_brand, full_name, lenient_double
from shopstar.operators.flatten import explode_cart_items
from shopstar.schemas import DIM_CALENDAR, DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES

def dim_products(products: DataFrame) -> DataFrame:
    """Product dimension: default brand, leniently parsed list price, price band.

    One row per product record (repeats kept); text is not trimmed.
    """
    preco = lenient_double(F.col("price"))
    return products.select(
        F.col("id").alias("produto_id"),
        F.col("title").alias("titulo"),
        F.col("category").alias("categoria"),
        default_brand(F.col("brand")).alias("marca"),
        preco.alias("preco"),
        price_band(preco).alias("faixa_preco"),
        F.col("rating").alias("avaliacao"),
        F.col("stock").alias("estoque"),
        F.col("availabilityStatus").alias("status_estoque"),
    )


def dim_customers(users: DataFrame) -> DataFrame:
    """Customer dimension: full name, parsed age and age band, address and company."""
    idade = lenient_double(F.col("age"))
    return users.select(
        F.col("id").alias("cliente_id"),
        full_name(F.col("firstName"), F.col("lastName")).alias("nome_completo"),
        idade.alias("idade"),
        age_band(idade).alias("faixa_etaria"),
        F.col("gender").alias("genero"),
        F.col("address.city").alias("cidade"),
        F.col("address.state").alias("estado"),
        F.col("address.country").alias("pais"),
        F.col("company.name").alias("empresa"),
        F.col("company.department").alias("departamento"),
        F.col("company.title").alias("cargo"),
    )


def assign_order_dates(
    carts: DataFrame,
    seed: int = DEFAULT_SEED,
    end_date: str = DEFAULT_END_DATE,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """One seeded date per distinct id of a cart with at least one line."""
    ids = carts.where(F.size("products.id") > 0).select(F.col("id").alias("pedido_id")).distinct()
    return ids.select("pedido_id", order_date(F.col("pedido_id"), seed, end_date, months).alias("data_pedido"))


def cart_order_dates(
    carts: DataFrame,
    seed: int = DEFAULT_SEED,
    end_date: str = DEFAULT_END_DATE,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """``data_pedido`` of every cart record with at least one line (not de-duplicated).

    Enough for the span of order dates: no explode and no shuffle.
    """
    return carts.where(F.size("products.id") > 0).select(
        order_date(F.col("id"), seed, end_date, months).alias("data_pedido")
    )


def fact_sales(
    carts: DataFrame,
    seed: int = DEFAULT_SEED,
    end_date: str = DEFAULT_END_DATE,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """Sales fact: one row per cart line with its order date and amounts.

    The order date is a function of the order id alone, so it is computed on
    each line rather than joined from :func:`assign_order_dates`: same rows,
    no shuffle.
    """
    return fact_from_lines(explode_cart_items(carts), seed, end_date, months)


def fact_from_lines(
    lines: DataFrame,
    seed: int = DEFAULT_SEED,
    end_date: str = DEFAULT_END_DATE,
    months: int = DEFAULT_MONTHS,
    order_dates: DataFrame | None = None,
) -> DataFrame:
    """Fact rows from exploded cart lines.

    ``order_dates`` (``pedido_id, data_pedido``) may supply real dates
    instead of seeded ones; lines without a date then get null.
    """
    if order_dates is None:
        dated = lines.withColumn("data_pedido", order_date(F.col("pedido_id"), seed, end_date, months))
    else:
        dated = lines.join(order_dates, "pedido_id", "left")
    amounts = line_amounts(F.col("preco_unit"), F.col("quantidade"), F.col("desconto_pct"))
    return dated.select(
        "pedido_id",
        "data_pedido",
        "cliente_id",
        "produto_id",
        "quantidade",
        "preco_unit",
        "desconto_pct",
        *[c.alias(name) for name, c in amounts.items()],
    )


def date_spine(fact_or_dates: DataFrame, date_col: str = "data_pedido") -> DataFrame:
    """Every day from the first to the last date, both included, no gaps.

    A global min/max (partial aggregates per partition, one tiny final
    merge), then one generated row per day.
    """
    bounds = fact_or_dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("data")
    )


def dim_calendar(spine: DataFrame) -> DataFrame:
    """Calendar dimension over a date spine, with Portuguese labels."""
    cols = calendar_columns(F.col("data"))
    return spine.select("data", *[c.alias(name) for name, c in cols.items()])


def with_calendar(fact: DataFrame, date_col: str = "data_pedido") -> DataFrame:
    """Add the calendar attributes of ``date_col`` to each fact row.

    Equivalent to joining the calendar built over the fact's own date span
    (every fact row matches it), computed inline so no extra pass over the
    fact is needed to find that span.
    """
    cols = calendar_columns(F.col(date_col))
    return fact.select("*", *[c.alias(name) for name, c in cols.items()])


def wide_sales(fact: DataFrame, products_dim: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """The fact left-joined to all three dimensions, 36 columns.

    Unmatched fact rows appear once with null attributes; repeated dimension
    rows multiply fact rows. Join strategies are left to the optimizer: a
    dimension small enough by its statistics is broadcast, otherwise both
    sides shuffle on the key and adaptive execution splits hot keys.
    """
    return _wide_columns(_with_dimensions(fact, products_dim, customers_dim))


def wide_sales_from_lines(
    lines: DataFrame,
    products_dim: DataFrame,
    customers_dim: DataFrame,
    seed: int = DEFAULT_SEED,
    end_date: str = DEFAULT_END_DATE,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """The rows of :func:`wide_sales` over :func:`fact_from_lines`, with less to shuffle.

    Order date and amounts depend on the line alone, so they are computed
    after the joins: where dimensions are too large to broadcast, only the
    line's own fields move. ``lines`` may be a fact with seeded dates.
    """
    own = lines.select("pedido_id", "cliente_id", "produto_id", "quantidade", "preco_unit", "desconto_pct")
    joined = _with_dimensions(own, products_dim, customers_dim)
    amounts = line_amounts(F.col("preco_unit"), F.col("quantidade"), F.col("desconto_pct"))
    dated = joined.withColumn("data_pedido", order_date(F.col("pedido_id"), seed, end_date, months))
    return _wide_columns(dated.withColumns(amounts))


def _with_dimensions(lines: DataFrame, products_dim: DataFrame, customers_dim: DataFrame) -> DataFrame:
    return lines.join(products_dim, "produto_id", "left").join(customers_dim, "cliente_id", "left")


def _wide_columns(joined: DataFrame) -> DataFrame:
    """The columns of the wide table in their order, calendar attributes included."""
    names = (
        FACT_SALES.fieldNames()
        + [n for n in DIM_PRODUCTS.fieldNames() if n != "produto_id"]
        + [n for n in DIM_CUSTOMERS.fieldNames() if n != "cliente_id"]
        + [n for n in DIM_CALENDAR.fieldNames() if n != "data"]
    )
    return with_calendar(joined).select(*names)
