"""Structured Streaming jobs over the cart change feed.

The feed is read as a file stream (new Parquet files are picked up as they
land). Every job checkpoints its progress, so a stopped job resumes where it
left off, and writes through ``foreachBatch`` sinks that are idempotent per
batch id: a batch replayed after a failure overwrites its own output instead
of adding to it. Results are the same for any batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.schemas import CART_FEED
from shopstar.session import path_exists
from shopstar.streaming.cart_state import apply_events

LATE_LIMIT = "7 days"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The cart feed as a stream from a folder of Parquet files (or one file)."""
    reader = spark.readStream.schema(CART_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, source):
        return reader.parquet(source)
    parent, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_stream(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def batch_writer(path: str):
    """A foreachBatch sink writing each batch to its own folder, replaced on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


# Exactly-once landing of distinct events ---------------------------------

def dedup_feed(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Land each distinct event id once. The ids seen so far live in the
    streaming state store (RocksDB), so a redelivery is dropped however late."""
    deduped = stream.dropDuplicates(["event_id"])
    return run_stream(deduped.writeStream.foreachBatch(batch_writer(sink)), checkpoint, available_now)


def read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All batch folders of a sink; empty (with ``schema``) before the first batch."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    if not path_exists(spark, sink):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(sink)


def read_batches(spark: SparkSession, sink: str) -> DataFrame:
    """The landed feed events of a :func:`dedup_feed` sink."""
    return read_sink(spark, sink, CART_FEED).drop("batch")


# Windowed counts with a lateness limit ------------------------------------

def hourly_counts(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                  late_limit: str = LATE_LIMIT):
    """Events per event-time hour and operation, dropping events that landed
    more than ``late_limit`` after they happened.

    The streaming aggregate keeps, per (hour, op, cart, shopper), the set of
    event ids seen, so redeliveries count once and distinct carts and
    shoppers can be counted exactly afterwards. There is no watermark: it
    would drop events that landed in time but are read after newer ones.
    """
    counted = stream.where(F.col("landed_at") <= F.col("event_time") + F.expr(f"INTERVAL {late_limit}"))
    # Windows give a time-zone-aware timestamp; sessions run in UTC, so
    # the cast keeps the wall-clock hours.
    timed = counted.withColumn("_et", F.col("event_time").cast("timestamp"))
    agg = timed.groupBy(
        F.window("_et", "1 hour").alias("w"), "op", "cart_id", "userId"
    ).agg(F.collect_set("event_id").alias("event_ids"))
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "op", "cart_id",
                     "userId", "event_ids")
    writer = out.writeStream.outputMode("update").foreachBatch(batch_writer(sink))
    return run_stream(writer, checkpoint, available_now)


HOURLY_UPDATE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("cart_id", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("event_ids", T.ArrayType(T.LongType())),
])


def hourly_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    """Final hourly counts from the update batches of :func:`hourly_counts`."""
    updates = read_sink(spark, sink, HOURLY_UPDATE_SCHEMA)
    latest = updates.groupBy("window_start", "window_end", "op", "cart_id", "userId").agg(
        F.max_by("event_ids", "batch").alias("event_ids")
    )
    return latest.groupBy("window_start", "window_end", "op").agg(
        F.sum(F.size("event_ids")).alias("events"),
        F.count_distinct("cart_id").alias("carts"),
        F.count_distinct("userId").alias("shoppers"),
    ).select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        F.col("window_end").cast("timestamp_ntz").alias("window_end"),
        "op", "events", "carts", "shoppers",
    )


# Daily invalid-line monitoring ---------------------------------------------

def invalid_line_counts(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Per batch, per event day: distinct upsert events, their lines and invalid lines.

    Distinct events come from the stream's dedupe state; each batch's
    partial counts are written under its batch id and summed when read.
    """
    upserts = stream.where(F.col("op") == "upsert").dropDuplicates(["event_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(F.to_date("event_time").alias("dia"), "event_id",
                             F.posexplode_outer("products").alias("pos", "x"))
        is_line = F.col("pos").isNotNull()
        partial = lines.groupBy("dia").agg(
            F.count_distinct("event_id").alias("events"),
            F.count("pos").alias("lines"),
            F.count_if(F.col("x.quantity") <= 0).alias("invalid_quantity"),
            F.count_if(is_line & F.col("x.quantity").isNull()).alias("null_quantity"),
            F.count_if(F.col("x.price") < 0).alias("negative_price"),
            F.count_if(is_line & F.col("x.discountPercentage").isNull()).alias("null_discount"),
            F.count_if(is_line & F.col("x.id").isNull()).alias("unknown_product"),
        )
        partial.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return run_stream(upserts.writeStream.foreachBatch(write), checkpoint, available_now)


INVALID_COUNT_COLUMNS = ["events", "lines", "invalid_quantity", "null_quantity", "negative_price", "null_discount",
                         "unknown_product"]


def invalid_line_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    """Final daily counts summed from the partial batches of :func:`invalid_line_counts`."""
    cols = INVALID_COUNT_COLUMNS
    schema = T.StructType([T.StructField("dia", T.DateType())] + [T.StructField(c, T.LongType()) for c in cols])
    parts = read_sink(spark, sink, schema)
    return parts.groupBy("dia").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


# Current cart state: fact lines and revenue by day -----------------------

def cart_state_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Apply every batch of events to the table of cart states."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_events(batch, table)

    return run_stream(stream.writeStream.foreachBatch(merge), checkpoint, available_now)
