"""The one table behind the sales dashboard."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.functions.calendar import month_key
from shopstar.functions.money import mean_money, money_sum, net_amount
from shopstar.operators.flatten import explode_lines
from shopstar.operators.orders import distinct_orders
from shopstar.session import ScratchTables

DIMENSIONS = ("ano_mes", "categoria", "estado", "faixa_etaria")


def _group_name(values: list[tuple[Column, Column | bool]]) -> Column:
    """One text for a group of the cube, from each dimension's value and whether the group has that dimension."""
    known = lambda value: F.coalesce(F.concat(F.length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.concat_ws(",", *(
        (known(value) if used else F.lit("*")) if isinstance(used, bool) else F.when(used, known(value)).otherwise("*") for value, used in values))


def _distinct_in_groups(lines: DataFrame, key: str, name: str) -> DataFrame:
    """How many values of ``key`` each group of the cube has, as ``name``.

    The few combinations of a key are spread over their groups within one row,
    so no task has to remember which keys a group has had.
    """
    groups = lambda c: F.array(*(_group_name([(c[d], u) for d, u in zip(DIMENSIONS, used)]) for used in product((True, False), repeat=len(DIMENSIONS))))
    combinations = lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*DIMENSIONS)).alias("found"))
    return combinations.select(F.explode(F.array_distinct(F.flatten(F.transform("found", groups)))).alias("group")).groupBy("group").agg(F.count("*").alias(name))


def dashboard_cube(checkouts: DataFrame, products_dim: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Orders, customers, units, revenue and average ticket by month, category, state and age band.

    Every subset of these dimensions has its own totals, named in
    ``grouped_by``, since distinct orders and customers can't be added up: an
    order with two categories counts in both, but once in their total. The
    dimensions outside the subset are null; so are unknown values within it.
    """
    orders = distinct_orders(checkouts.select("order_id", "userId", "ordered_at", "products"))
    lines = explode_lines(orders, [F.col("order_id").alias("pedido_id"), F.col("userId").alias("cliente_id"), month_key(F.to_date("ordered_at")).alias("ano_mes")])
    labelled = lines.join(products_dim.select("produto_id", "categoria"), "produto_id", "left").join(
        customers_dim.select("cliente_id", "estado", "faixa_etaria"), "cliente_id", "left")
    net = net_amount(F.col("preco_unit"), F.col("quantidade"), F.col("desconto_pct"))
    labelled = ScratchTables(checkouts.sparkSession, "dashboard").put(
        labelled.select("pedido_id", "cliente_id", *DIMENSIONS, F.col("quantidade").alias("units"), net.alias("net")), "lines")
    # Sums of the smallest groups add up to those of the others.
    smallest = labelled.groupBy(*DIMENSIONS).agg(F.sum("units").alias("units"), F.sum("net").alias("net"))
    names = F.concat_ws(",", *(F.when(F.grouping(name) == 0, F.lit(name)) for name in DIMENSIONS))
    totals = smallest.cube(*DIMENSIONS).agg(
        names.alias("grouped_by"), *(F.grouping(name).alias(f"without_{name}") for name in DIMENSIONS),
        F.sum("units").alias("unidades"), money_sum(F.col("net")).alias("faturamento"))
    totals = totals.withColumn("group", _group_name([(F.col(name), F.col(f"without_{name}") == 0) for name in DIMENSIONS]))
    for key, count in (("pedido_id", "pedidos"), ("cliente_id", "clientes")):
        totals = totals.join(_distinct_in_groups(labelled, key, count), "group", "left").fillna(0, [count])
    return totals.select("grouped_by", *DIMENSIONS, "pedidos", "clientes", "unidades", "faturamento",
                         mean_money(F.col("faturamento"), F.col("pedidos")).alias("ticket_medio"))
