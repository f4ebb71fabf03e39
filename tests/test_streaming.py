"""Streaming and incremental jobs give the same result for any batching,
across stops and restarts, and when input is replayed."""

import itertools
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from shopstar.plans import streams
from shopstar.plans.expected_sql import expected_sql
from shopstar.streaming import feed_jobs
from tests.compare import assert_same
from tests.conftest import sf_dir


def _landing_parts(source_dir: str, parts: int):
    """The feed cut into ``parts`` tables in landing order."""
    table = pq.read_table(os.path.join(source_dir, "cart_feed.parquet"))
    table = table.sort_by([("landed_at", "ascending"), ("event_id", "ascending")])
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


@pytest.fixture()
def landing_dir(scratch_dir):
    """A data folder whose cart feed is a folder that receives files over time."""
    os.makedirs(os.path.join(scratch_dir, "cart_feed.parquet"))
    shutil.copy(os.path.join(sf_dir("odd"), "carts.parquet"), os.path.join(scratch_dir, "carts.parquet"))
    return scratch_dir


def _land(folder: str, table, name: str):
    pq.write_table(table, os.path.join(folder, "cart_feed.parquet", f"{name}.parquet"))


def test_refresh_star_incremental_runs(spark, scratch_dir):
    data = sf_dir("odd")
    feed = pq.read_table(os.path.join(data, "cart_feed.parquet")).to_pandas()
    cuts = feed["landed_at"].quantile([0.3, 0.6]).tolist()
    out = os.path.join(scratch_dir, "star")
    streams.refresh_star_incremental(spark, data, out_dir=out, up_to=cuts[0]).collect()
    streams.refresh_star_incremental(spark, data, out_dir=out, up_to=cuts[1]).collect()
    streams.refresh_star_incremental(spark, data, out_dir=out, up_to=cuts[1]).collect()  # rerun
    result = streams.refresh_star_incremental(spark, data, out_dir=out)
    assert_same(result, data, expected_sql("refresh_star_incremental"))


class Stopped(Exception):
    """A stop simulated by the tests."""


@pytest.mark.parametrize("written", [False, True])
def test_stream_recovers_from_a_stop_around_a_batch(spark, landing_dir, monkeypatch, written):
    for i, part in enumerate(_landing_parts(sf_dir("odd"), 3)):
        _land(landing_dir, part, f"part-{i}")
    apply = feed_jobs.apply_events

    def stopped(events, table):
        if written:
            apply(events, table)
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(feed_jobs, "apply_events", stopped)
        with pytest.raises(Exception, match="Stopped"):
            streams.stream_feed_to_fact(spark, landing_dir, max_files_per_trigger=1)
    result = streams.stream_feed_to_fact(spark, landing_dir, max_files_per_trigger=1)
    assert_same(result, landing_dir, expected_sql("stream_feed_to_fact"))


@pytest.mark.parametrize("written", [False, True])
def test_refresh_recovers_from_a_stop_around_every_write(spark, scratch_dir, monkeypatch, written):
    data, write = sf_dir("odd"), DataFrameWriter.parquet
    for stop in range(20):
        out, writes = os.path.join(scratch_dir, str(stop)), itertools.count()

        def parquet(self, path, *args, stop=stop, writes=writes, **options):
            last = next(writes) == stop
            if written or not last:
                write(self, path, *args, **options)
            if last:
                raise Stopped

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", parquet)
            try:
                streams.refresh_star_incremental(spark, data, out_dir=out)
                break
            except Stopped:
                pass
        assert_same(streams.refresh_star_incremental(spark, data, out_dir=out), data, expected_sql("refresh_star_incremental"))
    assert stop == 2  # after the events and after their landing mark


def test_write_fact_partitioned_reads_back_as_the_fact(spark, scratch_dir):
    from pyspark.sql import functions as F

    from shopstar.plans import star
    from shopstar.plans.inputs import fact

    data = sf_dir("odd")
    star.write_fact_partitioned(spark, data, out_dir=scratch_dir).collect()
    back = spark.read.parquet(os.path.join(scratch_dir, "fato_vendas"))
    expected = fact(spark, data).withColumn("ano_mes", F.date_format("data_pedido", "yyyy-MM"))
    back = back.select(*expected.columns)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_hourly_counts_lateness_boundary(spark, scratch_dir):
    import datetime as dt

    from shopstar.schemas import CART_FEED

    folder = os.path.join(scratch_dir, "cart_feed.parquet")
    os.makedirs(folder)
    t = dt.datetime(2025, 3, 1, 10, 15)
    week = dt.timedelta(days=7)
    rows = [
        (1, 1, "upsert", t, t + dt.timedelta(minutes=1), 7, []),
        (2, 2, "upsert", t + dt.timedelta(minutes=30), t + dt.timedelta(minutes=30) + week, 8, []),  # exactly 7 days
        (3, 3, "upsert", t + dt.timedelta(minutes=35), t + dt.timedelta(minutes=35) + week
         + dt.timedelta(seconds=1), 9, []),  # one second too late
        (4, 1, "delete", t + dt.timedelta(minutes=5), t + dt.timedelta(minutes=6), None, None),
        (5, 4, "upsert", dt.datetime(2025, 3, 1, 11, 0), dt.datetime(2025, 3, 1, 11, 0), 7, []),
    ]
    first, second = rows[:2] + [rows[3]], [rows[2], rows[4], rows[0]]  # the last row is redelivered
    pq.write_table(spark.createDataFrame(first, CART_FEED).toArrow(), os.path.join(folder, "a.parquet"))
    streams.stream_hourly_feed_counts(spark, scratch_dir, max_files_per_trigger=1).collect()
    pq.write_table(spark.createDataFrame(second, CART_FEED).toArrow(), os.path.join(folder, "b.parquet"))
    got = {(r["window_start"], r["op"]): (r["window_end"], r["events"], r["carts"], r["shoppers"])
           for r in streams.stream_hourly_feed_counts(spark, scratch_dir, max_files_per_trigger=1).collect()}
    ten, eleven, noon = (dt.datetime(2025, 3, 1, h) for h in (10, 11, 12))
    assert got == {
        (ten, "upsert"): (eleven, 2, 2, 2),
        (ten, "delete"): (eleven, 1, 1, 0),
        (eleven, "upsert"): (noon, 1, 1, 1),
    }
