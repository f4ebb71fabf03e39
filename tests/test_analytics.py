"""Approximate and iterative analytics against exact brute-force versions."""

import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopstar.operators import reports
from shopstar.plans import analytics
from shopstar.plans.inputs import fact, lines
from shopstar.sources.tables import read_carts, read_products
from tests.conftest import sf_dir


def _baskets(data_dir):
    carts = pq.read_table(os.path.join(data_dir, "carts.parquet"), columns=["id", "products"]).to_pylist()
    b = defaultdict(set)
    for c in carts:
        for x in c["products"] or []:
            if x and x["id"] is not None:
                b[c["id"]].add(x["id"])
    return {k: v for k, v in b.items() if v}


def test_approx_distinct_shoppers_within_5_percent(spark):
    data = sf_dir("sf0.01")
    exact = {r["ano_mes"]: r["n"] for r in fact(spark, data).where("cliente_id is not null").selectExpr(
        "date_format(data_pedido, 'yyyy-MM') as ano_mes", "cliente_id").groupBy("ano_mes").agg(
        F.count_distinct("cliente_id").alias("n")).collect()}
    got = {r["ano_mes"]: r["shoppers_estimate"] for r in analytics.approx_distinct_shoppers_by_month(spark, data).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark):
    data = sf_dir("sf0.01")
    totals = reports.order_totals(fact(spark, data)).where("net is not null").selectExpr(
        "date_format(data_pedido, 'yyyy-MM') as m", "cast(net as double) as v").toPandas()
    got = {r["ano_mes"]: r for r in analytics.approx_order_value_quantiles(spark, data).collect()}
    for m, grp in totals.groupby("m"):
        values = np.sort(grp["v"].to_numpy())
        n = len(values)
        assert got[m]["orders"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = values[max(0, math.ceil(q * n) - 1)]
            est = got[m][col]
            rank_lo = np.searchsorted(values, est, "left")
            rank_hi = np.searchsorted(values, est, "right")
            exact_rank = math.ceil(q * n)
            close_rank = rank_lo - 0.01 * n <= exact_rank <= rank_hi + 0.01 * n
            assert close_rank or abs(est - exact) <= 0.02 * abs(exact)


def test_approx_top_products(spark):
    data = sf_dir("sf0.01")
    counts = Counter(r["produto_id"] for r in lines(spark, data).where("produto_id is not null").collect())
    total = sum(counts.values())
    got = {r["produto_id"]: r["lines_estimate"] for r in analytics.approx_top_products(spark, data).collect()}
    for p, c in counts.items():
        if c >= 0.005 * total:
            assert p in got and abs(got[p] - c) <= 0.0005 * total
        if c < 0.0045 * total:
            assert p not in got


def test_frequent_itemsets_and_rules_brute_force(spark):
    data = sf_dir("sf0.001")
    b = list(_baskets(data).values())
    t = len(b)
    min_count = max(2, math.ceil(0.0002 * t))
    counts = Counter()
    for items in b:
        for k in range(1, len(items) + 1):
            for combo in combinations(sorted(items), k):
                counts[combo] += 1
    expected = {c: n for c, n in counts.items() if n >= min_count}
    got = {tuple(r["items"]): (r["size"], r["carts"], r["support"])
           for r in analytics.frequent_itemsets(spark, data).collect()}
    assert set(got) == set(expected)
    for items, n in expected.items():
        assert got[items][:2] == (len(items), n) and abs(got[items][2] - n / t) < 1e-12
    rules = analytics.association_rules(spark, data).collect()
    for r in rules:
        s = tuple(sorted(list(r["antecedent"]) + [r["consequent"]]))
        conf = expected[s] / expected[tuple(r["antecedent"])]
        assert abs(r["confidence"] - conf) < 1e-12 and conf >= 0.01
        assert abs(r["lift"] - conf / (expected[(r["consequent"],)] / t)) < 1e-9
    n_rules = sum(1 for s in expected if len(s) >= 2 for y in s
                  if expected[s] / expected[tuple(x for x in s if x != y)] >= 0.01)
    assert len(rules) == n_rules


def test_components_brute_force(spark):
    data = sf_dir("odd")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for items in _baskets(data).values():
        items = sorted(items)
        for x in items:
            parent.setdefault(x, x)
        for x in items[1:]:
            ra, rb = find(items[0]), find(x)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in parent:
        members[find(x)].append(x)
    expected = {x: (min(m), len(m)) for m in members.values() for x in m}
    got = {r["produto_id"]: (r["component"], r["component_size"])
           for r in analytics.copurchase_components(spark, data).collect()}
    assert got == expected


def test_long_chain_of_baskets_is_one_component(spark, monkeypatch):
    from shopstar.operators.baskets import copurchase_components
    from shopstar.schemas import CARTS
    from shopstar.session import ScratchTables

    # Each basket shares one product with the next; ids are scattered along the chain.
    ids = [int(i) for i in np.random.default_rng(2).permutation(400)]
    rows = [{"id": i, "products": [{"id": ids[i]}, {"id": ids[i + 1]}]} for i in range(399)] + [{"id": 999, "products": [{"id": 1000}]}]
    rounds, put = [], ScratchTables.put
    monkeypatch.setattr(ScratchTables, "put", lambda self, df, name: rounds.append(name) or put(self, df, name))
    out = {r.produto_id: (r.component, r.component_size) for r in copurchase_components(spark.createDataFrame(rows, CARTS)).collect()}
    assert out == dict.fromkeys(range(400), (0, 400)) | {1000: (1000, 1)}
    assert sum(name.startswith("links-") for name in rounds) <= 12


def test_product_rank_brute_force(spark):
    data = sf_dir("sf0.001")
    bask = list(_baskets(data).values())
    nodes = sorted({x for b in bask for x in b})
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for b in bask:
        for a, c in combinations(sorted(b), 2):
            w[idx[a], idx[c]] += 1
            w[idx[c], idx[a]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for u in range(n):
        m[:, u] = w[u] / out[u] if out[u] > 0 else 1.0 / n
    # r = 0.15/N + 0.85 M r, solved exactly
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {row["produto_id"]: row["score"] for row in analytics.copurchase_product_rank(spark, data).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for x, i in idx.items():
        assert abs(got[x] - r[i]) <= 1e-7 * r[i]


def test_rank_of_hot_product_moves_one_row_a_block(spark, monkeypatch):
    from shopstar.operators.baskets import copurchase_product_rank
    from shopstar.schemas import CARTS
    from shopstar.session import ScratchTables

    # Product 0 is in every basket; the others form a ring. Each cart comes twice, with an empty line.
    n = 300
    rows = [{"id": i, "products": [{"id": p} for p in (0, i + 1, (i + 1) % n + 1, None)]} for i in range(n)] * 2
    tables, put = {}, ScratchTables.put
    monkeypatch.setattr(ScratchTables, "put", lambda self, df, name: tables.setdefault(name, put(self, df, name)))
    got = {r.produto_id: r.score for r in copurchase_product_rank(spark.createDataFrame(rows, CARTS), tol=1e-7).collect()}
    hot = (0.15 / (n + 1) + 0.425) / 1.425
    assert got == pytest.approx({0: hot} | dict.fromkeys(range(1, n + 1), (1 - hot) / n), rel=1e-5)
    assert tables["numbered"].where("produto_id = 0").count() <= 2 * spark.sparkContext.defaultParallelism < n


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_review_classifier_accuracy(spark, data):
    pdf = analytics.review_low_rating_classifier(spark, sf_dir(data)).toPandas()
    accuracy = (pdf["label"] == pdf["predicted"]).mean()
    majority = max(pdf["label"].mean(), 1 - pdf["label"].mean())
    assert accuracy >= 0.85 and accuracy >= majority + 0.05
    assert pdf["probability"].between(0, 1).all()


def test_segments_recommendations_forecast_run(spark):
    data = sf_dir("sf0.01")
    seg = analytics.customer_segments_kmeans(spark, data).toPandas()
    rfm = analytics.customer_rfm_scores(spark, data).count()
    assert len(seg) == rfm and seg["segment"].nunique() == 4
    recs = analytics.product_recommendations(spark, data).toPandas()
    assert recs.groupby("user_id")["posicao"].max().le(10).all() and recs["produto_id"].notna().all()
    forecast = analytics.monthly_revenue_forecast(spark, data).collect()
    assert [r["horizonte"] for r in forecast] == [1, 2, 3]


def test_review_holdout_rows(spark):
    import hashlib

    from shopstar.plans import reviews

    data = sf_dir("sf0.01")
    rows = reviews.flatten_reviews(spark, data).where("rating is not null and comment is not null").collect()
    expected = set()
    for r in rows:
        date = r["review_date"].strftime("%Y-%m-%d %H:%M:%S.%f") if r["review_date"] else ""
        key = f"{r['produto_id']}|{date}|{r['reviewer_email'] or ''}"
        if hashlib.md5(key.encode()).hexdigest()[0] in "012":
            expected.add((r["produto_id"], r["review_date"], r["reviewer_email"]))
    got = analytics.review_low_rating_classifier(spark, data).collect()
    assert {(r["produto_id"], r["review_date"], r["reviewer_email"]) for r in got} == expected
    assert len(got) == sum(1 for r in rows if (r["produto_id"], r["review_date"], r["reviewer_email"]) in expected)


def test_recommendations_on_held_out_carts(spark):
    from shopstar.operators.recommend import product_recommendations

    data = sf_dir("sf0.01")
    carts, products = read_carts(spark, data), read_products(spark, data)
    held = F.abs(F.xxhash64("id")) % 5 == 1
    bought = lambda part: {(r.userId, r.p) for r in part.where("userId is not null").select("userId", F.explode("products.id").alias("p")).distinct().collect() if r.p}
    train, test = bought(carts.where(~held)), bought(carts.where(held))
    recs = product_recommendations(carts.where(~held), products).toPandas()
    catalogue = {r.id for r in products.select("id").collect()}
    suggested = set(zip(recs["user_id"], recs["produto_id"]))
    assert not suggested & train and {p for _, p in suggested} <= catalogue and len(suggested) == len(recs)
    assert (recs.groupby("user_id")["posicao"].agg(["min", "max"]) == [1, 10]).all(axis=None) and set(recs["user_id"]) == {u for u, _ in train}
    # Shoppers who later bought something suggested, against the best sellers that each had not bought.
    times = train_counts(carts.where(~held))
    best = [p for p in sorted(times, key=lambda p: (-times[p], p)) if p in catalogue]
    of = {}
    for u, p in train:
        of.setdefault(u, set()).add(p)
    popular = {(u, p) for u, own in of.items() for p in [p for p in best if p not in own][:10]}
    assert len({u for u, _ in suggested & test}) >= 0.97 * len({u for u, _ in popular & test})


def train_counts(carts):
    return {r.p: r.n for r in carts.select("id", F.explode("products.id").alias("p")).distinct().groupBy("p").agg(F.count("*").alias("n")).collect() if r.p}


def test_recommendations_by_hand(spark):
    from shopstar.operators.recommend import product_recommendations
    from shopstar.schemas import CARTS, PRODUCTS

    cart = lambda i, user, items: {"id": i, "userId": user, "products": [{"id": p} for p in items]}
    # 1 is popular; 2 and 3 go together; 9 isn't in the catalogue; shopper 7 has bought nearly everything.
    rows = [cart(i, 100 + i, [1]) for i in range(5)] + [cart(10 + i, 200 + i, [2, 3, 9]) for i in range(4)]
    rows += [cart(20, 5, [2]), cart(21, 6, [None]), cart(22, None, [1, 2]), cart(23, 7, [1, 2, 3])]
    products = spark.createDataFrame([{"id": p} for p in (1, 2, 3, 4)], PRODUCTS)
    out = product_recommendations(spark.createDataFrame(rows, CARTS), products, k=2, affinity=10.0).collect()
    found = {}
    for r in sorted(out, key=lambda r: (r.user_id, r.posicao)):
        found.setdefault(r.user_id, []).append((r.produto_id, r.because))
    assert found[5] == [(3, 2), (1, None)] and found[100] == [(2, None), (3, None)]
    assert found[200] == [(1, None)] and 7 not in found and 6 not in found


def test_segments_separate(spark):
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    seg = analytics.customer_segments_kmeans(spark, sf_dir("sf0.01"))
    f = seg.select(
        "segment",
        F.log1p(F.greatest(F.col("recency").cast("double"), F.lit(0.0))).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("m"),
    )
    v = VectorAssembler(inputCols=["r", "f", "m"], outputCol="v").transform(f)
    z = StandardScaler(inputCol="v", outputCol="z", withMean=True, withStd=True).fit(v).transform(v)
    assert ClusteringEvaluator(featuresCol="z", predictionCol="segment").evaluate(z) >= 0.3
