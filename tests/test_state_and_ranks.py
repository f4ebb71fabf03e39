"""The distributed rank and the table of cart states on hand-built rows."""

import datetime as dt
import random

import numpy as np
from shopstar.schemas import CART_FEED
from shopstar.streaming.cart_state import applied_events, apply_events, fact_lines, revenue_by_day


def test_applied_events_in_any_order(spark, tmp_path):
    table, t = str(tmp_path / "events"), dt.datetime(2025, 6, 1)
    assert applied_events(spark, table).count() == fact_lines(applied_events(spark, table)).count() == 0
    line = {"id": 1, "price": 2.5, "quantity": 2, "discountPercentage": 0.0}
    event = lambda i, cart, op, day: {"event_id": i, "cart_id": cart, "op": op, "event_time": t + dt.timedelta(days=day), "userId": 1, "products": [line]}
    batches = [[event(1, 1, "upsert", 0), event(2, 2, "upsert", 1)], [event(3, 1, "delete", 2)], [event(4, 2, "upsert", 0), event(5, 3, "upsert", 1)]]
    for rows in [*batches, batches[0]]:  # the last is applied twice
        apply_events(spark.createDataFrame(rows, CART_FEED), table)
    events = applied_events(spark, table)
    assert {r.pedido_id for r in fact_lines(events).collect()} == {2, 3}
    assert [(r.dia, r.carts, float(r.faturamento)) for r in revenue_by_day(events).collect()] == [(dt.date(2025, 6, 2), 2, 10.0)]
