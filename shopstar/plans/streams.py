"""Streaming and incremental jobs over the cart change feed.

Each job keeps its sink and checkpoint in folders named after the input
folder, so calling it again resumes from its saved progress: events already
processed are not processed again and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators.feed import apply_cart_feed
from shopstar.operators.model import fact_sales
from shopstar.plans.star import dataset_folder
from shopstar.schemas import CART_FEED
from shopstar.session import path_exists
from shopstar.sources.tables import read_cart_feed, read_carts, table_path
from shopstar.streaming import cart_state, sessions
from shopstar.streaming import feed_jobs as fj


def _folders(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    out = dataset_folder(spark, data_dir, job)
    # Beside the sink: Spark's checkpoint folder differs for every application.
    return out, f"{out}/progress"


def stream_feed_dedup(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every distinct feed event landed once in a sink table by a checkpointed stream."""
    out, ckpt = _folders(spark, data_dir, "stream_feed_dedup")
    stream = fj.feed_stream(spark, table_path(data_dir, "cart_feed"), max_files_per_trigger)
    fj.dedup_feed(stream, f"{out}/events", ckpt)
    return fj.read_batches(spark, f"{out}/events").select(*CART_FEED.fieldNames())


def stream_hourly_feed_counts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed events, carts and shoppers per event-time hour and operation, from a stream."""
    out, ckpt = _folders(spark, data_dir, "stream_hourly_feed_counts")
    stream = fj.feed_stream(spark, table_path(data_dir, "cart_feed"), max_files_per_trigger)
    fj.hourly_counts(stream, f"{out}/updates", ckpt)
    return fj.hourly_counts_result(spark, f"{out}/updates")


def stream_invalid_line_counts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily counts of invalid lines in cart changes, from a stream."""
    out, ckpt = _folders(spark, data_dir, "stream_invalid_line_counts")
    stream = fj.feed_stream(spark, table_path(data_dir, "cart_feed"), max_files_per_trigger)
    fj.invalid_line_counts(stream, f"{out}/partials", ckpt)
    return fj.invalid_line_counts_result(spark, f"{out}/partials")


def shopper_sessions_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Activity sessions per shopper, kept by a stream, and whether each can still change."""
    out, ckpt = _folders(spark, data_dir, "shopper_sessions_stream")
    stream = fj.feed_stream(spark, table_path(data_dir, "cart_feed"), max_files_per_trigger)
    sessions.session_pieces(stream, f"{out}/pieces", ckpt)
    return sessions.sessions(spark, f"{out}/pieces")


def _applied_feed(spark: SparkSession, data_dir: str, job: str, max_files_per_trigger: int | None) -> DataFrame:
    out, ckpt = _folders(spark, data_dir, job)
    stream = fj.feed_stream(spark, table_path(data_dir, "cart_feed"), max_files_per_trigger)
    fj.cart_state_stream(stream, f"{out}/events", ckpt)
    return cart_state.applied_events(spark, f"{out}/events")


def stream_feed_to_fact(spark: SparkSession, data_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Fact lines of the current state of every cart the feed touches, kept by a stream."""
    return cart_state.fact_lines(_applied_feed(spark, data_dir, "stream_feed_to_fact", max_files_per_trigger))


def stream_current_revenue_by_day(spark: SparkSession, data_dir: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Carts and net revenue per day of the winning event, kept by a stream."""
    return cart_state.revenue_by_day(_applied_feed(spark, data_dir, "stream_current_revenue_by_day", max_files_per_trigger))


def refresh_star_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None, up_to=None) -> DataFrame:
    """Apply the feed events landed since the last run to the star's fact table.

    Each run takes the events with ``landed_at`` from the saved landing mark on
    (up to ``up_to`` when given, else everything landed), writes only the carts
    they change, then saves the new mark. A run interrupted before saving its
    mark is simply applied again. Carts that no event has touched are read from
    the snapshot.
    """
    out_dir = out_dir or dataset_folder(spark, data_dir, "refresh_star")
    table = f"{out_dir}/events"
    # Marks are added, never replaced, so a stop can't lose the last one.
    marks, mark = f"{out_dir}/landing_marks", None
    if path_exists(spark, marks):
        mark = spark.read.schema("landed_at timestamp_ntz").parquet(marks).agg(F.max("landed_at")).first()[0]
    feed = read_cart_feed(spark, data_dir)
    if mark is not None:
        feed = feed.where(F.col("landed_at") >= F.lit(mark))
    if up_to is not None:
        feed = feed.where(F.col("landed_at") <= F.lit(up_to))
    high = feed.agg(F.max("landed_at").alias("landed_at")).first()["landed_at"]
    if high is not None:
        cart_state.apply_events(feed.where(F.col("landed_at") <= F.lit(high)), table)
        spark.createDataFrame([(high,)], "landed_at timestamp_ntz").write.mode("append").parquet(marks)
    return fact_sales(apply_cart_feed(read_carts(spark, data_dir), cart_state.applied_events(spark, table)))
