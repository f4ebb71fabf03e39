"""Cross-report invariants, the order-date distribution and plan shapes."""

import pytest
from pyspark.sql import functions as F

from shopstar.functions.calendar import window_bounds
from shopstar.operators import model, reports
from shopstar.plans import feed, quality, reports as report_jobs, star
from shopstar.plans.inputs import customers_dim, fact, lines, products_dim
from shopstar.sources.tables import read_carts
from tests.conftest import sf_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    return sf_dir(request.param)


def test_row_counts_and_amounts(spark, data):
    f = fact(spark, data)
    n = f.count()
    assert n == lines(spark, data).count()
    bad = f.where(F.col("valor_bruto").isNotNull() & F.col("valor_desconto").isNotNull()
                  & (F.col("valor_bruto") - F.col("valor_desconto") != F.col("valor_liquido")))
    assert bad.count() == 0
    p = products_dim(spark, data)
    c = customers_dim(spark, data)
    unique_dims = p.select("produto_id").distinct().count() == p.count() and \
        c.select("cliente_id").distinct().count() == c.count()
    if unique_dims:
        assert model.wide_sales(f, p, c).count() == n


def test_revenue_totals_agree(spark, data):
    f = fact(spark, data)
    total = reports.sales_summary(f).first()["faturamento_total"]
    monthly = sum(r["faturamento"] or 0 for r in reports.monthly_revenue(f).collect())
    assert monthly == total
    assert reports.cumulative_revenue(f).collect()[-1]["acumulado"] == total
    p = products_dim(spark, data)
    if p.select("produto_id").distinct().count() == p.count():
        known = sum(r["faturamento"] or 0 for r in reports.category_share(f, p).collect())
        orphan = sum(r["faturamento"] or 0 for r in reports.orphan_product_revenue(f, p).collect())
        assert known + orphan == total
    coverage = reports.known_customer_coverage(
        f, spark.read.parquet(f"{data}/users.parquet"), spark.read.parquet(f"{data}/products.parquet")).collect()
    assert sum(r["lines"] for r in coverage) == f.count()


def test_calendar_has_no_gaps(spark, data):
    cal = star.dim_calendar(spark, data)
    span = cal.agg(F.min("data").alias("lo"), F.max("data").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    assert (span["hi"] - span["lo"]).days + 1 == span["n"]


def test_order_dates_are_triangular(spark):
    start, days = window_bounds()
    dates = model.assign_order_dates(read_carts(spark, sf_dir("sf0.1")))
    offsets = dates.select(F.datediff("data_pedido", F.lit(start)).alias("o"))
    stats = offsets.agg(F.avg("o").alias("mean"), F.avg((F.col("o") < days / 2).cast("double")).alias("first_half"),
                        F.min("o").alias("lo"), F.max("o").alias("hi")).first()
    assert abs(stats["mean"] / days - 2 / 3) < 0.01
    assert abs(stats["first_half"] - 0.25) < 0.01
    assert stats["lo"] >= 0 and stats["hi"] <= days - 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_table_moves_only_the_fields_of_a_line(spark, scratch_dir):
    line = "array<struct<id: long, quantity: long, price: double, discountPercentage: double>>"
    tables = {
        "carts": ([(1, 10, [(7, 2, 9.99, 10.0), (8, 1, 1.25, 10.0), (7, None, 3.0, 0.0)]),
                   (2, None, [(None, 1, 5.45, 10.0), (7, 3, -2.0, None)]), (3, 10, [])], f"id long, userId long, products {line}"),
        # Product 7 and customer 10 come twice, product 8 is unknown.
        "products": ([(7, "Lamp", "9.5"), (7, "Lamp", "9.7"), (9, "Chair", None)], "id long, title string, price string"),
        "users": ([(10, "Ana", "31"), (10, "Bia", None)], "id long, firstName string, age string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    expected = model.wide_sales(fact(spark, scratch_dir), products_dim(spark, scratch_dir), customers_dim(spark, scratch_dir))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = star.wide_sales(spark, scratch_dir)
        joined = _plan(wide).split("SortMergeJoin", 1)[1]
        assert wide.count() == 13
        assert wide.exceptAll(expected).count() == 0 and expected.exceptAll(wide).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Nothing below the joins computes what depends on the line alone.
    assert "Exchange" in joined and "valor_" not in joined and "data_pedido" not in joined


@pytest.mark.parametrize("job", [
    report_jobs.monthly_revenue, report_jobs.top_products, report_jobs.category_share,
    report_jobs.product_rank_in_category, report_jobs.revenue_moving_average, report_jobs.avg_ticket_by_age_band,
    report_jobs.orphan_orders, report_jobs.sales_summary, report_jobs.customer_lifetime_value,
    star.wide_sales, quality.validation_report, feed.apply_cart_feed, feed.shopper_sessions,
    feed.cart_lines_with_price_in_force,
])
def test_plans_stay_in_the_jvm_and_prune(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    if job is feed.apply_cart_feed:
        return  # returns whole line lists, so every line field is read
    for line in plan.splitlines():
        if "carts.parquet" in line and "ReadSchema" in line:
            assert "title" not in line and "discountedTotal" not in line.split("ReadSchema")[1]
