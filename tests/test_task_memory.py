"""Reports that count distinct orders, on tables with many orders in few tasks."""

import pytest

from shopstar.operators import reports
from shopstar.operators.dashboard import dashboard_cube
from shopstar.operators.model import dim_customers, dim_products, fact_sales
from shopstar.schemas import RAW_TABLES


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def shop(spark):
    # One task would read all carts.
    line = "array(struct(id % 7 as id, 1L as quantity, 2.0D as price, 0.0D as discountPercentage))"
    carts = spark.range(0, 1000, 1, 1).selectExpr("id", "id % 5 as userId", f"{line} as products")
    return carts, *(spark.createDataFrame([], RAW_TABLES[name]) for name in ("users", "products"))


def test_orders_are_spread_before_they_are_counted(shop):
    carts, users, products = shop
    fact, dim = fact_sales(carts), dim_products(products)
    for report in (reports.revenue_by_price_band(fact, dim), reports.known_customer_coverage(fact, users, products), reports.orphan_product_revenue(fact, dim)):
        # Nothing is aggregated below the exchange by order.
        below = _plan(report).split("REPARTITION_BY_NUM")
        assert len(below) == 2 and "keys=[pedido_id" not in below[1]
    row = reports.known_customer_coverage(fact, users, products).first()
    assert (row.lines, row.orders, float(row.faturamento)) == (1000, 1000, 2000.0)


def test_cube_does_not_repeat_orders_for_each_subtotal(shop):
    carts, users, products = shop
    checkouts = carts.selectExpr("id as order_id", "userId", "timestamp'2026-01-05' as ordered_at", "products")
    cube = dashboard_cube(checkouts, dim_products(products), dim_customers(users))
    found = cube.collect()
    assert len(found) == 16 and {(r.pedidos, r.clientes, r.unidades) for r in found} == {(1000, 5, 1000)}
    expanded = [line for line in _plan(cube).splitlines() if "Expand" in line]
    assert expanded and not any("pedido_id" in line for line in expanded)
