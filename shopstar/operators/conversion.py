"""Which carts led to an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.operators.feed import winning_events
from shopstar.operators.orders import distinct_orders
from shopstar.operators.quality import cart_net_value
from shopstar.session import ScratchTables

ANSWER_DAYS = 7


def cart_conversion(feed: DataFrame, checkouts: DataFrame, days: int = ANSWER_DAYS) -> DataFrame:
    """Whether each cart was ordered, is still open, or was abandoned, and the value in it.

    An order answers a cart if the same shopper places it within ``days`` days of
    the cart's latest change and both hold a common product. ``order_id`` is the
    earliest such order. A cart without one is ``open`` until the orders read
    reach that many days beyond its change. Deleted and empty carts, and those
    of no shopper, are left out.

    Carts and orders of a shopper are never paired up. They are put in order of
    time, by product and stretches of ``days`` days, and each cart takes the next
    order, so a busy shopper costs no more than the rows there are.
    """
    limit = F.expr(f"INTERVAL {days} DAYS")
    carts = winning_events(feed.select("cart_id", "event_id", "event_time", "op", "userId", "products")).where(
        "op = 'upsert' and userId is not null and size(products) > 0").select(
        "cart_id", F.col("userId").alias("cliente_id"), F.col("event_time").alias("changed_at"),
        cart_net_value(F.col("products")).alias("valor"), F.array_distinct("products.id").alias("ids"))
    carts = ScratchTables(feed.sparkSession, "conversion").put(carts, "carts")
    orders = distinct_orders(checkouts.select("order_id", "userId", "ordered_at", "products"))

    def stretch(moment: Column) -> Column:
        since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), moment)
        return F.floor(since / (days * 86_400_000_000))

    # An order within the limit is in the cart's own stretch or the next.
    asked = carts.select("cliente_id", "cart_id", F.lit(None).cast("bigint").alias("order_id"), F.col("changed_at").alias("at"), F.explode("ids").alias("id"))
    asked = asked.withColumn("stretch", F.explode(F.array(stretch(F.col("at")), stretch(F.col("at")) + 1)))
    placed = orders.select(F.col("userId").alias("cliente_id"), F.lit(None).cast("bigint").alias("cart_id"), "order_id", F.col("ordered_at").alias("at"),
                           F.explode(F.array_distinct("products.id")).alias("id"))
    timeline = asked.unionByName(placed.withColumn("stretch", stretch(F.col("at")))).where("id is not null and cliente_id is not null")
    # Backwards in time, the last order seen is the next one after a cart.
    backwards = Window.partitionBy("cliente_id", "id", "stretch").orderBy(F.desc("at"), F.col("cart_id").isNotNull(), F.desc("order_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    following = F.last(F.when(F.col("cart_id").isNull(), F.struct("at", "order_id")), ignorenulls=True).over(backwards)
    answers = timeline.withColumn("next", following).where(F.col("cart_id").isNotNull() & (F.col("next.at") < F.col("at") + limit)).groupBy(
        "cart_id").agg(F.min("next").alias("next"))

    latest = checkouts.select(F.max("ordered_at")).scalar()
    return carts.join(answers, "cart_id", "left").select(
        "cart_id", "cliente_id", "changed_at", "valor", F.col("next.order_id").alias("order_id"),
        F.when(F.col("next").isNotNull(), "ordered").when(latest < F.col("changed_at") + limit, "open").otherwise("abandoned").alias("status"))
