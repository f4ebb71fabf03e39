"""Jobs that hold stock against sales."""

import datetime as dt

import pytest

from shopstar.operators import stock
from shopstar.plans import orders
from shopstar.schemas import CHECKOUTS, PRICE_UPDATES
from tests.conftest import sf_dir


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def order(number, when, *lines):
    return (number, 7, when, [(product, None, 1.0, quantity, None, 0.0, None) for product, quantity in lines])


def test_run_outs_of_hand_made_sales(spark):
    names = PRICE_UPDATES.fieldNames()
    update = lambda update_id, product, when, units: tuple(
        {"update_id": update_id, "product_id": product, "changed_at": when, "stock": units}.get(name) for name in names)
    updates = [
        update(1, 1, at(1, 8), 5), update(1, 1, at(1, 8), 5), update(2, 1, at(3, 8), 4), update(3, 1, at(3, 8), 10),
        update(4, 1, at(3, 9), None), update(5, 2, at(1), 0), update(6, 3, at(1), -2), update(7, 4, at(9), 3)]
    sales = [
        order(1, at(1, 7), (1, 50)), order(2, at(1, 8), (1, 2)), order(3, at(2), (1, 2), (1, 1), (None, 3)), order(4, at(2, 1), (1, 4), (1, -3)),
        order(4, at(2, 1), (1, 4), (1, -3)), order(5, at(3, 8), (1, 1)), order(6, at(20), (1, 8), (2, 1), (4, None))]
    out = stock.stock_run_outs(spark.createDataFrame(updates, PRICE_UPDATES), spark.createDataFrame(sales, CHECKOUTS)).collect()
    assert {r.update_id: (r.estoque, r.valid_to, r.unidades, r.ran_out_at, r.oversold) for r in out} == {
        1: (5, at(3, 8), 9, at(2), 4), 2: (4, at(3, 8), 0, None, 0), 3: (10, None, 9, None, 0),
        5: (0, None, 1, at(1), 1), 6: (-2, None, 0, at(1), 2), 7: (3, None, 0, None, 0)}
    assert len(out) == 6


def test_later_sales_change_no_forecast(spark):
    day = dt.date(2026, 3, 10)
    products = spark.createDataFrame([(1,), (2,), (3,)], "produto_id long")
    past = [(p, at(1) - dt.timedelta(days=9 * k), p * (k % 3 + 1)) for k in range(60) for p in (1, 2)]
    forecasts = lambda rows: {r.produto_id: r.forecast for r in stock.forecast_units(
        products, spark.createDataFrame(rows, "produto_id long, at timestamp_ntz, units long"), day).collect()}
    found = forecasts(past)
    assert found == forecasts([*past, (1, at(10), 1000), (3, at(11), 1000)])
    assert found[2] == 2 * found[1] > 0 and found[3] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecasts_beat_repeating_the_last_month(spark, folder):
    plan = orders.replenishment_plan(spark, sf_dir(folder)).toPandas()
    past, now = (plan[plan["as_of"].astype(str) == day].set_index("produto_id") for day in ("2026-06-01", "2026-07-01"))
    sold = stock.units_sold(spark.read.schema(CHECKOUTS).parquet(f"{sf_dir(folder)}/checkouts.parquet"))
    before = stock.units_within(sold, dt.date(2026, 5, 2)).toPandas().set_index("produto_id")["sold"].reindex(past.index).fillna(0)
    ratio = (past["forecast"] - past["sold"]).abs().sum() / (before - past["sold"]).abs().sum()
    print(folder, "error against repeating the last month:", round(ratio, 3))
    assert ratio <= 0.9 and past.index.is_unique and set(past.index) == set(now.index)
    assert now["sold"].isna().all() and past["reorder"].isna().all() and (now["reorder"].dropna() >= 0).all()
