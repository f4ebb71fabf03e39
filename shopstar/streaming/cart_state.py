"""The current state of carts, kept as a plain table of the feed events applied so far.

Each batch of events appends the winning event of every cart it changes, and
readers take the latest by cart. So a batch that is applied twice, or was cut
off while being written and is applied again, leaves the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.functions.money import line_amounts
from shopstar.operators.feed import winning_events
from shopstar.operators.flatten import explode_lines
from shopstar.operators.quality import cart_net_value
from shopstar.schemas import CART_LINE
from shopstar.session import path_exists

APPLIED = T.StructType([
    T.StructField("cart_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("userId", T.LongType()),
    T.StructField("products", T.ArrayType(CART_LINE)),
])


def apply_events(events: DataFrame, table: str) -> None:
    """Add a batch of feed events (duplicates and late events allowed) to the table at ``table``."""
    winners = winning_events(events.select(*APPLIED.fieldNames()))
    winners.select(*APPLIED.fieldNames()).write.mode("append").parquet(table)


def applied_events(spark: SparkSession, table: str) -> DataFrame:
    """All events applied so far, among them the latest of every cart changed; none before the first batch."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], APPLIED)
    return spark.read.schema(APPLIED).parquet(table)


def _live(events: DataFrame) -> DataFrame:
    return winning_events(events).where("op = 'upsert'")


def fact_lines(events: DataFrame) -> DataFrame:
    """Fact lines of every cart whose latest event is an upsert, dated by that event."""
    lines = explode_lines(_live(events), [F.col("cart_id").alias("pedido_id"), F.to_date("event_time").alias("data_pedido"), F.col("userId").alias("cliente_id")])
    amounts = line_amounts(F.col("preco_unit"), F.col("quantidade"), F.col("desconto_pct"))
    return lines.select("pedido_id", "data_pedido", "cliente_id", "produto_id", "quantidade", "preco_unit", "desconto_pct",
                        *[c.alias(n) for n, c in amounts.items()])


def revenue_by_day(events: DataFrame) -> DataFrame:
    """Carts and net revenue by day of the latest event, over carts for which that is an upsert."""
    return _live(events).select(
        F.to_date("event_time").alias("dia"), cart_net_value(F.coalesce(F.col("products"), F.array())).alias("_net"),
    ).groupBy("dia").agg(F.count(F.lit(1)).alias("carts"), F.sum("_net").cast("decimal(18,2)").alias("faturamento"))
