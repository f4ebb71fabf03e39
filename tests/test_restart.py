"""Jobs that are called again by a new process, as a scheduler does."""

import json
import os
import subprocess
import sys

from tests.conftest import sf_dir

RUN = """
import json, sys
from shopstar.plans import star, streams
from shopstar.session import build_session
data, shop, warehouse = sys.argv[1:]
spark = build_session(master="local[2]", conf={"spark.sql.warehouse.dir": warehouse, "spark.sql.shuffle.partitions": "2"})
events = streams.stream_feed_dedup(spark, data)
sessions = streams.shopper_sessions_stream(spark, data)
published = star.publish_star_tables(spark, shop)
print(json.dumps([events.count(), events.select("event_id").distinct().count(), published.count(), sessions.agg({"events": "sum"}).first()[0]]))
"""


def run(*folders):
    done = subprocess.run([sys.executable, "-c", RUN, *map(str, folders)], capture_output=True, text=True, timeout=300, check=False,
                          env=os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(__file__))})
    assert done.returncode == 0, done.stderr[-2000:]
    return json.loads(done.stdout.splitlines()[-1])


def test_second_process_resumes_and_republishes(spark, tmp_path):
    feed = spark.read.parquet(f"{sf_dir('sf0.001')}/cart_feed.parquet").dropDuplicates(["event_id"]).orderBy("event_id").limit(60).persist()
    land = lambda rows: rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "data" / "cart_feed.parquet"))
    folders = tmp_path / "data", sf_dir("sf0.001"), tmp_path / "warehouse"
    in_sessions = lambda rows: rows.where("userId is not null and landed_at <= event_time + interval 7 days").count()
    first = feed.limit(40).persist()
    land(first)
    found = run(*folders)
    assert found[:2] == [40, 40] and found[3] == in_sessions(first)
    land(feed)
    found = run(*folders)
    assert found[:2] == [60, 60] and found[3] == in_sessions(feed)
