"""Hand-built rows that reach the branches the generated tables rarely hit."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopstar.functions.calendar import window_bounds
from shopstar.operators import model, quality, reports
from shopstar.operators.flatten import explode_cart_items
from shopstar.schemas import CARTS, PRODUCTS, USERS


def _line(pid, qty, price, disc):
    return {"id": pid, "title": None, "price": price, "quantity": qty, "total": None,
            "discountPercentage": disc, "discountedTotal": None}


def _carts(spark, rows):
    return spark.createDataFrame(
        [{"id": i, "userId": u, "products": lines, "total": None, "discountedTotal": None,
          "totalProducts": None, "totalQuantity": None} for i, u, lines in rows], CARTS)


def _products(spark, rows):
    return spark.createDataFrame(
        [{"id": i, "title": t, "description": None, "category": c, "brand": b, "price": p,
          "discountPercentage": None, "rating": None, "stock": None, "availabilityStatus": None,
          "tags": None, "reviews": None} for i, t, c, b, p in rows], PRODUCTS)


def _users(spark, rows):
    return spark.createDataFrame(
        [{"id": i, "firstName": f, "lastName": last, "age": a, "gender": None, "email": None,
          "address": None, "company": None} for i, f, last, a in rows], USERS)


def test_age_bands(spark):
    ages = [None, "abc", "NaN", "17", "24", "25", "35", "54", "55", " 41 ", "29.5", "1e1", "12,50"]
    dim = model.dim_customers(_users(spark, [(i, None, None, a) for i, a in enumerate(ages)]))
    got = [r["faixa_etaria"] for r in dim.orderBy("cliente_id").collect()]
    assert got == ["Desconhecida"] * 3 + ["18-24", "18-24", "25-34", "35-44", "45-54", "55+", "35-44", "25-34",
                                          "18-24", "Desconhecida"]


def test_price_bands_and_brand(spark):
    prices = [None, "-1", "9.99", "10", "50", "200", "1000", "n/a", "TBD", " 51 "]
    rows = [(i, "t", "c", None if i % 2 == 0 else "", p) for i, p in enumerate(prices)]
    dim = model.dim_products(_products(spark, rows)).orderBy("produto_id").collect()
    assert [r["faixa_preco"] for r in dim] == [
        "Desconhecido", "Ate R$10", "Ate R$10", "R$10-50", "R$50-200", "R$200-1000", "Acima de R$1000",
        "Desconhecido", "Desconhecido", "R$50-200"]
    assert [r["marca"] for r in dim[:2]] == ["Sem marca", ""]
    assert dim[9]["preco"] == 51.0


def test_full_names(spark):
    # made-up names for the test, with tabs and an ideographic space
    rows = [(1, "Ana", None, None), (2, None, "Lima", None), (3, None, None, None), (4, "\tAna", "Lima　", None),
            (5, "Ana  Maria", "Lima", None)]
    got = {r["cliente_id"]: r["nome_completo"] for r in model.dim_customers(_users(spark, rows)).collect()}
    assert got == {1: "Ana", 2: "Lima", 3: "", 4: "Ana Lima", 5: "Ana  Maria Lima"}


def test_line_amounts(spark):
    carts = _carts(spark, [
        (1, 1, [_line(1, 3, 9.99, 10.0)]),
        (2, 1, [_line(1, 1, p, 10.0) for p in (1.25, 3.75, 10.15, 5.45)]),
        (3, 1, [_line(1, 2, 5.0, None)]),
    ])
    fact = model.fact_sales(carts).orderBy("pedido_id", "preco_unit").collect()
    assert (fact[0]["valor_bruto"], fact[0]["valor_desconto"], fact[0]["valor_liquido"]) == (
        Decimal("29.97"), Decimal("3.00"), Decimal("26.97"))
    assert sorted(r["valor_desconto"] for r in fact[1:5]) == sorted(
        [Decimal("0.12"), Decimal("0.38"), Decimal("1.01"), Decimal("0.55")])
    assert (fact[5]["valor_bruto"], fact[5]["valor_desconto"], fact[5]["valor_liquido"]) == (
        Decimal("10.00"), None, None)


def test_carts_empty_and_repeated_products(spark):
    carts = _carts(spark, [(1, 1, []), (2, 1, [_line(7, 1, 1.0, 0.0), _line(7, 1, 1.0, 0.0)])])
    lines = explode_cart_items(carts).collect()
    assert len(lines) == 2 and {r["pedido_id"] for r in lines} == {2}


def test_invalid_lines_and_orphans(spark):
    carts = _carts(spark, [
        (1, 1, [_line(1, 0, 1.0, 0.0), _line(1, -1, 1.0, 0.0), _line(1, None, 1.0, 0.0),
                _line(1, 1, 0.0, 0.0), _line(1, 1, -5.0, 0.0)]),
        (2, 99, [_line(1, 1, 1.0, 0.0)]),
        (3, 99, [_line(1, 1, 1.0, 0.0)]),
        (4, None, [_line(1, 1, 1.0, 0.0)]),
    ])
    users = _users(spark, [(1, "a", "b", "30")])
    products = _products(spark, [(1, "t", "c", "b", "1")])
    lines = explode_cart_items(carts)
    cart_users = carts.where(F.size("products") > 0).select(F.col("userId").alias("cliente_id"))
    rep = quality.validation_report(lines, cart_users, users, products).first()
    assert (rep["invalid_quantity"], rep["negative_price"], rep["orphan_customers"], rep["orphan_products"]) == (2, 1, 1, 0)
    assert lines.count() == 8
    fact = model.fact_sales(carts)
    c_dim = model.dim_customers(users)
    orphans = reports.orphan_orders(fact, c_dim).collect()
    assert sorted((r["pedido_id"], r["cliente_id"]) for r in orphans) == [(2, 99), (3, 99), (4, None)]
    bands = reports.avg_ticket_by_age_band(fact, c_dim).collect()
    assert [r["pedidos"] for r in bands] == [1]


def test_calendar_and_window(spark):
    dates = spark.createDataFrame([(dt.date(2024, 2, 28),), (dt.date(2024, 3, 2),)], "data_pedido date")
    cal = model.dim_calendar(model.date_spine(dates)).orderBy("data").collect()
    assert len(cal) == 4
    assert (cal[-1]["dia_semana"], cal[-1]["nome_dia"], cal[-1]["fim_de_semana"]) == (5, "Sab", True)
    assert cal[1]["data"] == dt.date(2024, 2, 29)
    assert window_bounds("2026-08-31") == (dt.date(2025, 2, 28), 549)
    assert window_bounds("2026-06-30") == (dt.date(2024, 12, 30), 547)


def test_seeded_dates_ignore_partitioning(spark):
    carts = _carts(spark, [(i, 1, [_line(1, 1, 1.0, 0.0)]) for i in range(4)])
    start, _ = window_bounds()
    for parts in (1, 3):
        rows = model.assign_order_dates(carts.repartition(parts)).orderBy("pedido_id").collect()
        assert [(r["data_pedido"] - start).days for r in rows] == [444, 322, 374, 271]


def test_rank_ties_and_top_k_ties(spark):
    carts = _carts(spark, [(1, 1, [_line(1, 1, 100.0, 0.0), _line(2, 1, 100.0, 0.0), _line(3, 1, 50.0, 0.0)])])
    products = _products(spark, [(1, "a", "c", None, "1"), (2, "b", "c", None, "1"), (3, "d", "c", None, "1")])
    ranks = reports.product_rank_in_category(model.fact_sales(carts), model.dim_products(products)).collect()
    assert sorted(r["posicao"] for r in ranks) == [1, 1, 3]
    carts = _carts(spark, [(1, 1, [_line(i, 1, 10.0, 0.0) for i in range(1, 12)])])
    products = _products(spark, [(i, "same" if i in (3, 4) else f"t{i}", "c", None, "1") for i in range(1, 12)])
    top = reports.top_products(model.fact_sales(carts), model.dim_products(products)).collect()
    assert len(top) == 10 and [r["titulo"] for r in top].count("same") == 2 and "t11" not in [r["titulo"] for r in top]


def test_month_gap_moving_average(spark):
    fact = spark.createDataFrame(
        [(dt.date(2025, 1, 5), Decimal("100")), (dt.date(2025, 2, 5), Decimal("200")),
         (dt.date(2025, 4, 5), Decimal("600")), (dt.date(2025, 5, 5), Decimal("100"))],
        "data_pedido date, valor_liquido decimal(18,2)")
    rows = reports.revenue_moving_average(fact).collect()
    assert [r["media_movel_3m"] for r in rows] == [100.0, 150.0, 300.0, 300.0]
    growth = {r["ano_mes"]: r for r in reports.month_over_month_growth(fact).collect()}
    assert growth["2025-04"]["anterior"] is None and growth["2025-02"]["variacao_pct"] == 100.0


def test_average_ticket_and_zero_total(spark):
    fact = spark.createDataFrame(
        [(1, 1, Decimal("10")), (1, 1, Decimal("20")), (2, 1, Decimal("30"))],
        "pedido_id bigint, cliente_id bigint, valor_liquido decimal(18,2)")
    customers = spark.createDataFrame([(1, "18-24")], "cliente_id bigint, faixa_etaria string")
    row = reports.avg_ticket_by_age_band(fact, customers).first()
    assert (row["pedidos"], row["ticket_medio"]) == (2, 30.0)
    fact = spark.createDataFrame([(1, Decimal("5")), (2, Decimal("-5"))], "produto_id bigint, valor_liquido decimal(18,2)")
    fact = fact.withColumn("quantidade", F.lit(1)).withColumn("valor_bruto", F.col("valor_liquido")).withColumn(
        "valor_desconto", F.lit(Decimal("0")).cast("decimal(18,2)"))
    dims = spark.createDataFrame([(1, "a"), (2, "b")], "produto_id bigint, categoria string")
    shares = reports.category_share(fact, dims).collect()
    assert [r["pct_do_total"] for r in shares] == [None, None]


def test_results_survive_repartitioning(spark):
    from tests.conftest import sf_dir
    from shopstar.sources.tables import read_carts

    carts = read_carts(spark, sf_dir("odd"))
    a = reports.monthly_revenue(model.fact_sales(carts)).collect()
    b = reports.monthly_revenue(model.fact_sales(carts.repartition(13))).collect()
    assert a == b


def test_sessions_across_chunk_boundaries(spark):
    import random

    from shopstar.operators.feed import shopper_sessions
    from shopstar.schemas import CART_FEED

    rng = random.Random(7)
    base = dt.datetime(2025, 3, 1, 22, 0)
    rows, eid = [], 0
    for user in (1, 2, 3):
        t = base
        for _ in range(120):
            t += dt.timedelta(minutes=rng.choice([1, 5, 12, 29, 30, 31, 45, 90]))
            eid += 1
            rows.append((eid, rng.randint(1, 9), "upsert", t, t, user, []))
    rows.append(rows[0])  # a redelivered event
    feed = spark.createDataFrame(rows, CART_FEED)
    expected = []
    for user in (1, 2, 3):
        times = sorted({(r[3], r[1]) for r in rows if r[5] == user})
        sessions = []
        for t, cart in times:
            if sessions and (t - sessions[-1][1]) < dt.timedelta(minutes=30):
                sessions[-1][1] = t
                sessions[-1][2] += 1
                sessions[-1][3].add(cart)
            else:
                sessions.append([t, t, 1, {cart}])
        expected += [(user, s, e + dt.timedelta(minutes=30), n, len(c)) for s, e, n, c in sessions]
    for chunk in ("hour", "day"):
        got = [tuple(r) for r in shopper_sessions(feed, chunk=chunk).collect()]
        assert sorted(got) == sorted(expected)


def test_price_history_across_days(spark):
    from shopstar.operators.feed import product_price_history
    from shopstar.schemas import PRICE_UPDATES

    t = dt.datetime(2025, 5, 1, 23, 0)
    rows = [
        (1, 7, "10", None, None, t),
        (2, 7, "11", None, None, t),  # same instant, larger id comes after
        (3, 7, "n/a", None, None, t + dt.timedelta(hours=2)),  # next day
        (4, 7, "12", None, None, t + dt.timedelta(days=3)),
        (4, 7, "12", None, None, t + dt.timedelta(days=3)),  # redelivered
        (5, 8, "1", None, None, t),
    ]
    got = {r["update_id"]: (r["preco"], r["valid_from"], r["valid_to"], r["is_current"])
           for r in product_price_history(spark.createDataFrame(rows, PRICE_UPDATES)).collect()}
    assert got == {
        1: (10.0, t, t, False),
        2: (11.0, t, t + dt.timedelta(hours=2), False),
        3: (None, t + dt.timedelta(hours=2), t + dt.timedelta(days=3), False),
        4: (12.0, t + dt.timedelta(days=3), None, True),
        5: (1.0, t, None, True),
    }


def test_feed_windows_across_days(spark):
    from shopstar.operators.feed import cart_version_changes, late_events_report
    from shopstar.schemas import CART_FEED

    t = dt.datetime(2025, 5, 1, 23, 30)
    h = dt.timedelta(hours=1)
    rows = [
        # cart 1: versions over three days; the newest event lands first
        (1, 1, "upsert", t, t + 50 * h, 5, [_line(1, 1, 10.0, 0.0)]),
        (2, 1, "upsert", t + h, t + 49 * h, 5, [_line(1, 2, 10.0, 0.0)]),
        (3, 1, "delete", t + 30 * h, t + 48 * h, 5, None),
        (4, 1, "upsert", t + 31 * h, t + 31 * h, 5, []),
        (4, 1, "upsert", t + 31 * h, t + 31 * h, 5, []),  # redelivered
        (5, 2, "upsert", t, t, 6, [_line(1, 1, 1.0, 0.0)]),
    ]
    feed = spark.createDataFrame(rows, CART_FEED)
    for chunk in ("day", "hour"):
        v = {r["event_id"]: (r["version"], r["net_value"], r["previous_net"], r["delta"])
             for r in cart_version_changes(feed, chunk=chunk).collect()}
        assert v == {
            1: (1, Decimal("10.00"), None, None),
            2: (2, Decimal("20.00"), Decimal("10.00"), Decimal("10.00")),
            3: (3, None, Decimal("20.00"), None),
            4: (4, Decimal("0.00"), None, None),
            5: (1, Decimal("1.00"), None, None),
        }
        late = {r["event_id"]: (r["delay_seconds"], r["superseded"]) for r in late_events_report(feed, chunk=chunk).collect()}
        assert late == {1: (50 * 3600, True), 2: (48 * 3600, True), 3: (18 * 3600, True)}
