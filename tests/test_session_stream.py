"""Shopper sessions from a stream: the same for any order of arrival, with late events joining sessions."""

import datetime as dt
import itertools

from shopstar.plans.streams import shopper_sessions_stream
from shopstar.schemas import CART_FEED

NOON = dt.datetime(2026, 3, 1, 12, 10)


def event(event_id, minutes, shopper=1, landed_after=dt.timedelta(minutes=1), cart=5):
    happened = NOON + dt.timedelta(minutes=minutes)
    return (event_id, cart, "upsert", happened, happened + landed_after, shopper, [])


def land(spark, folder, rows):
    spark.createDataFrame(rows, CART_FEED).coalesce(1).write.mode("append").parquet(f"{folder}/cart_feed.parquet")


def run(spark, folder):
    out = shopper_sessions_stream(spark, str(folder), max_files_per_trigger=1).collect()
    return sorted((r.user_id, (r.session_start - NOON).total_seconds() / 60, (r.session_end - NOON).total_seconds() / 60, r.events, r.carts, r.closed) for r in out)


def test_late_event_joins_sessions(spark, tmp_path):
    land(spark, tmp_path, [event(1, 0), event(2, 50), event(2, 50)])
    assert run(spark, tmp_path) == [(1, 0, 30, 1, 1, False), (1, 50, 80, 1, 1, False)]
    land(spark, tmp_path, [event(3, 25, landed_after=dt.timedelta(days=6), cart=6), event(1, 0)])
    assert run(spark, tmp_path) == [(1, 0, 80, 3, 2, False)]
    # An hour-long silence ends a session; one more event, of no shopper, shows how far the feed has got.
    land(spark, tmp_path, [event(4, 80), event(5, 7 * 1440 + 110, shopper=None, landed_after=dt.timedelta(0))])
    assert run(spark, tmp_path) == [(1, 0, 80, 3, 2, True), (1, 80, 110, 1, 1, True)]


def test_limits_are_exact(spark, tmp_path):
    week = dt.timedelta(days=7)
    land(spark, tmp_path, [event(1, 0, landed_after=week), event(2, 10, landed_after=week + dt.timedelta(microseconds=1)),
                           event(3, 30), event(4, 29 + 30, shopper=2), event(5, 59 + 29.999, shopper=2)])
    assert [row[:4] for row in run(spark, tmp_path)] == [(1, 0, 30, 1), (1, 30, 60, 1), (2, 59, 118.999, 2)]


def test_any_order_of_arrival(spark, tmp_path):
    files = [[event(1, 0), event(2, 20)], [event(3, 40, landed_after=dt.timedelta(days=2))], [event(4, 75), event(6, -2000)]]
    found = []
    for k, order in enumerate(itertools.permutations(files)):
        for rows in order:
            land(spark, tmp_path / str(k), rows)
        found.append(run(spark, tmp_path / str(k)))
    assert found[0] == [(1, -2000, -1970, 1, 1, False), (1, 0, 70, 3, 1, False), (1, 75, 105, 1, 1, False)]
    assert all(rows == found[0] for rows in found)
