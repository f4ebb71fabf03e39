"""Shopper sessions kept up to date by a stream over the cart change feed.

A shopper's events within one slot of time as long as the gap that ends a
session are always in the same session. So the stream's state holds a piece for
each shopper, slot and cart, and sessions are runs of neighbouring slots. An
event read late changes its own piece only, and with it joins the sessions on
both sides. A busy shopper's events are spread over pieces, of which a day has a
fixed number of slots, however many events there are.

How late an event is follows from when it landed, not from what the stream has
read before, so sessions are the same for any order and batching of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.streaming.feed_jobs import LATE_LIMIT, batch_writer, read_sink, run_stream

GAP_MINUTES = 30

PIECES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("slot", T.LongType()),
    T.StructField("cart_id", T.LongType()),
    T.StructField("first", T.TimestampNTZType()),
    T.StructField("last", T.TimestampNTZType()),
    T.StructField("events", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])


def session_pieces(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                   gap_minutes: int = GAP_MINUTES, late_limit: str = LATE_LIMIT):
    """Keep first and last event time, and number of events, by shopper, slot and cart.

    Each batch writes the pieces that it changed. Events without a shopper, and
    those that landed more than ``late_limit`` after they happened, only tell
    how far the feed has got; one piece without a shopper stands for them all.
    The state holds every event id, so a redelivered event counts once.
    """
    counts = F.col("userId").isNotNull() & (F.col("landed_at") <= F.col("event_time") + F.expr(f"INTERVAL {late_limit}"))
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("event_time"))
    slot = F.floor((micros - F.pmod(micros, F.lit(gap_minutes * 60_000_000))) / (gap_minutes * 60_000_000))
    if_counted = lambda value: F.when(counts, value)
    pieces = stream.groupBy(
        if_counted(F.col("userId")).alias("user_id"), if_counted(slot).alias("slot"), if_counted(F.col("cart_id")).alias("cart_id"),
    ).agg(F.min(if_counted(F.col("event_time"))).alias("first"), F.max(if_counted(F.col("event_time"))).alias("last"),
          F.collect_set(if_counted(F.col("event_id"))).alias("ids"), F.max("landed_at").alias("landed_at"))
    changed = pieces.select("user_id", "slot", "cart_id", "first", "last", F.size("ids").cast("long").alias("events"), "landed_at")
    return run_stream(changed.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint, available_now)


def sessions(spark: SparkSession, sink: str, gap_minutes: int = GAP_MINUTES, late_limit: str = LATE_LIMIT) -> DataFrame:
    """The sessions that the pieces written so far make up.

    ``user_id``, ``session_start``, ``session_end`` (last event plus the gap),
    ``events``, ``carts``, and ``closed``: whether the feed has got so far that
    any event still to come for the session would be too late.
    """
    written = read_sink(spark, sink, PIECES)
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    # A piece only ever grows, so its latest version has the extreme values.
    pieces = written.where("user_id is not null").groupBy("user_id", "slot", "cart_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("events").alias("events"))
    slots = pieces.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last").over(in_order)
    begins = F.when(before.isNull() | (F.col("first") >= before + gap), F.col("first"))
    placed = slots.withColumn("begins", begins).select(
        "user_id", "slot", F.last("begins", ignorenulls=True).over(in_order).alias("session_start"))
    found = pieces.join(placed, ["user_id", "slot"]).groupBy("user_id", "session_start").agg(
        (F.max("last") + gap).alias("session_end"), F.sum("events").alias("events"), F.count_distinct("cart_id").alias("carts"))
    read_up_to = written.select(F.max("landed_at")).scalar()
    return found.select("user_id", "session_start", "session_end", "events", "carts", (
        read_up_to >= F.col("session_end") + F.expr(f"INTERVAL {late_limit}")).alias("closed"))
