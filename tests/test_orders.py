"""Jobs over checkouts: what drives revenue changes, and who is likely to return."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from shopstar.operators import returning
from shopstar.operators.orders import revenue_change_drivers
from shopstar.plans import orders
from shopstar.schemas import CHECKOUTS
from tests.conftest import sf_dir

JAN_25, JAN_26 = dt.datetime(2025, 1, 10), dt.datetime(2026, 1, 31, 23, 59)


def line(product, quantity, price, discount=0.0):
    return (product, None, price, quantity, None, discount, None)


def test_effects_of_hand_made_orders(spark):
    rows = [
        (1, 7, JAN_25, [line(1, 10, 2.0), line(2, 1, 5.0), line(None, 1, 3.0)]),
        (2, 7, JAN_26, [line(1, 12, 3.0), line(3, 1, 7.0), line(None, 2, 3.0)]),
        (2, 7, JAN_26, [line(1, 12, 3.0), line(3, 1, 7.0), line(None, 2, 3.0)]),  # delivered twice
        # Without a quantity above 0 and a net amount, a line counts nowhere.
        (3, 7, JAN_26, [line(2, 0, 5.0), line(2, -1, 5.0), line(2, None, 5.0), line(2, 1, None), line(2, 1, 5.0, None)]),
        (4, 7, dt.datetime(2025, 2, 1), [line(1, 1, 1.0)]),  # no February to compare with
        (5, 7, dt.datetime(2026, 3, 1), []),
    ]
    out = revenue_change_drivers(spark.createDataFrame(rows, CHECKOUTS)).collect()
    assert [tuple(map(str, r)) for r in out] == [("2026-01", "49.00", "28.00", "7.00", "-5.00", "7.0", "12.0")]


def rounded(value):
    return float(np.rint(value * 100) / 100)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_effects_same_as_brute_force_and_add_up(spark, folder):
    rows = {r.order_id: r for r in spark.read.schema(CHECKOUTS).parquet(os.path.join(sf_dir(folder), "checkouts.parquet")).collect()}
    months = defaultdict(lambda: defaultdict(lambda: [0, 0.0]))
    for r in rows.values():
        for x in r.products:
            if (x.quantity or 0) > 0 and x.price is not None and x.discountPercentage is not None:
                gross = rounded(x.price * x.quantity)
                sold = months[r.ordered_at.year, r.ordered_at.month][x.id]
                sold[0] += x.quantity
                sold[1] += rounded(gross - rounded(gross * x.discountPercentage / 100))
    expected = {}
    for (year, month), now in months.items():
        if then := months.get((year - 1, month)):
            both = [(now[p], then[p]) for p in now.keys() & then.keys()]
            expected[f"{year}-{month:02}"] = [
                sum(r for _, r in now.values()), sum(r for _, r in then.values()),
                sum(now[p][1] for p in now.keys() - then.keys()), -sum(then[p][1] for p in then.keys() - now.keys()),
                sum((q1 - q0) * r0 / q0 for (q1, _), (q0, r0) in both), sum(r1 - q1 * r0 / q0 for (q1, r1), (q0, r0) in both)]
    out = {r.ano_mes: list(map(float, r[1:])) for r in orders.revenue_change_drivers(spark, sf_dir(folder)).collect()}
    assert out.keys() == expected.keys() and out
    for month, found in out.items():
        assert np.allclose(found, expected[month], atol=0.005) and np.isclose(sum(found[2:]), found[0] - found[1], atol=0.005)


def test_return_probabilities_are_good_enough(spark):
    out = orders.customer_return_prediction(spark, sf_dir("sf0.1")).toPandas()
    past = out[out["returned"].notna()]
    share, probability = past["returned"].astype(float).mean(), past["probability"]
    assert set(map(str, past["as_of"])) == {"2026-05-01"} and out["probability"].between(0, 1).all() and len(past) > 500
    assert ((probability - past["returned"].astype(float)) ** 2).mean() <= 0.6 * share * (1 - share)
    # Calibrated: as many return as predicted.
    assert abs(probability.mean() - share) < 0.03


def test_later_orders_change_no_probability(spark):
    rng = np.random.default_rng(1)
    day = dt.date(2026, 5, 1)
    placed = [(int(u), dt.datetime(2024, 1, 1) + dt.timedelta(days=float(d))) for u, d in zip(rng.integers(0, 40, 3000), rng.uniform(0, 1000, 3000))]
    chances = lambda rows: {r.cliente_id: r.probability for r in returning.return_probabilities(
        spark.createDataFrame(rows, "cliente_id long, ordered_at timestamp_ntz"), day).collect()}
    midnight = dt.datetime(2026, 5, 1)
    full, before = chances([*placed, (99, midnight)]), chances([row for row in placed if row[1] < midnight])
    assert full.keys() == before.keys() and all(np.isclose(full[u], before[u], rtol=1e-9) for u in full)


def test_snapshots_know_only_what_came_before(spark):
    day = dt.date(2026, 5, 1)
    at = lambda days: dt.datetime(2026, 5, 1) - dt.timedelta(days=days)
    rows = [(1, at(10)), (1, at(60)), (1, at(130)), (2, at(200)), (3, at(0))]
    periods = returning.order_periods(spark.createDataFrame(rows, "cliente_id long, ordered_at timestamp_ntz"), day)
    out = {(r.cliente_id, r.snapshot): r for r in returning.snapshots(periods).collect()}
    assert out.keys() == {(1, 0), (1, 1), (1, 2), (2, 0), (2, 1), (2, 2), (2, 3)}
    # An order at the very start of a period is an outcome of that period.
    assert [out[1, s].returned for s in (1, 2)] == [True, False] and not out[2, 3].returned
    assert (out[1, 0].orders, out[1, 0].orders_1, out[1, 0].since_last, out[1, 0].since_first) == (3, 2, 10, 130)
    assert (out[1, 1].orders, out[1, 1].since_last) == (1, 70)


def test_nobody_has_come_back_yet(spark):
    rows = [(u, dt.datetime(2026, 4, 1 + u)) for u in range(5)]
    out = returning.return_probabilities(spark.createDataFrame(rows, "cliente_id long, ordered_at timestamp_ntz"), dt.date(2026, 5, 1)).collect()
    assert [r.probability for r in out] == [0.5] * 5
