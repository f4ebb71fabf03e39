"""Basket analytics: frequent itemsets, association rules and the
co-purchase graph (connected components and a random-walk rank).

A basket is the set of product ids of one cart id over all its rows. The
co-purchase graph links two products held by a common basket. Its edges are
never listed pair by pair (a basket of k products has k*(k-1)/2 pairs): the
graph algorithms work on the bipartite basket-product incidence instead,
whose size is the number of distinct (cart, product) pairs.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopstar.operators.graph import connected_components
from shopstar.session import ScratchTables


def _cart_products(carts: DataFrame) -> DataFrame:
    """``cart_id, produto_id`` of every cart line with a non-null product."""
    items = carts.select(F.col("id").alias("cart_id"), F.explode(F.col("products.id")).alias("produto_id"))
    return items.where(F.col("produto_id").isNotNull())


def basket_items(carts: DataFrame) -> DataFrame:
    """Distinct (cart_id, produto_id) pairs with a non-null product."""
    return _cart_products(carts).distinct()


def baskets(carts: DataFrame) -> DataFrame:
    """One row per cart id with a non-empty basket: ``cart_id, items`` (sorted, distinct)."""
    return basket_items(carts).groupBy("cart_id").agg(F.array_sort(F.collect_list("produto_id")).alias("items"))


def frequent_itemsets(carts: DataFrame, min_support: float = 0.0002, partitions: int | None = None) -> DataFrame:
    """Every product set held by at least max(2, ceil(min_support * T)) baskets.

    Mined with Spark ML's parallel FP-growth: items are counted, then each
    basket is split into conditional transactions grouped by item partition
    and mined independently.
    """
    from pyspark.ml.fpm import FPGrowth

    b = ScratchTables(carts.sparkSession, "baskets").put(baskets(carts), "baskets")
    total = b.count()
    if total == 0:
        return b.sparkSession.createDataFrame([], "items array<bigint>, size int, carts bigint, support double")
    min_count = max(2, math.ceil(min_support * total - 1e-9))
    # FP-growth keeps sets whose count reaches ceil(minSupport * T); half a
    # basket below the count avoids floating-point round-up.
    fp = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / total, minConfidence=1.0,
                  numPartitions=partitions or b.rdd.getNumPartitions())
    sets = fp.fit(b).freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").alias("carts"),
        (F.col("freq") / F.lit(float(total))).alias("support"),
    )


def association_rules(itemsets: DataFrame, min_confidence: float = 0.01) -> DataFrame:
    """Rules X -> y for each frequent set S = X + {y} with confidence at least ``min_confidence``.

    Antecedent counts come from the itemsets themselves (every subset of a
    frequent set is frequent), joined on the sorted item array.
    """
    multi = itemsets.where(F.col("size") >= 2).select(
        "items", "carts", "support", F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    antecedents = itemsets.select(F.col("items").alias("antecedent"), F.col("carts").alias("_x_carts"))
    singles = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("_y_support")
    )
    rules = multi.join(antecedents, "antecedent").join(singles, "consequent")
    confidence = F.col("carts") / F.col("_x_carts")
    return rules.select(
        "antecedent", "consequent", "support", confidence.alias("confidence"),
        (confidence / F.col("_y_support")).alias("lift"),
    ).where(F.col("confidence") >= min_confidence)


def copurchase_components(carts: DataFrame) -> DataFrame:
    """Connected components of the co-purchase graph, labelled by their smallest product id.

    Linking each product of a basket to the basket's smallest one joins the
    same products as all pairs would. Baskets then give few distinct links
    between products, and :func:`connected_components` follows these in rounds
    that grow with the logarithm of the longest chain.
    """
    scratch = ScratchTables(carts.sparkSession, "components")
    items = scratch.put(basket_items(carts), "items")
    smallest = items.groupBy("cart_id").agg(F.min("produto_id").alias("a"))
    links = items.join(smallest, "cart_id").select("a", F.col("produto_id").alias("b"))
    found = scratch.put(connected_components(links, scratch, "links"), "found")
    # A product that no basket holds with another is alone.
    products = items.select("produto_id").distinct().join(found, F.col("produto_id") == F.col("id"), "left").select(
        "produto_id", F.coalesce("component", "produto_id").alias("component"))
    sizes = products.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return products.join(sizes, "component").select("produto_id", "component", "component_size")


# Cart lines that one task holds as arrays, about 0.3 GB with its working copies.
BLOCK_LINES = 4_000_000


def _numbered(lines: pa.Table) -> pa.Table:
    """The distinct (cart, product) pairs of one block, its baskets and products numbered from 0.

    The first row of each product also names it and gives the total weight of its links here.
    """
    cart, product = lines["cart_id"].to_numpy(), lines["produto_id"].to_numpy()
    order = np.lexsort((product, cart))
    cart, product = cart[order], product[order]
    next_cart = np.append(True, cart[1:] != cart[:-1])
    distinct = next_cart | np.append(True, product[1:] != product[:-1])
    basket, product = (np.cumsum(next_cart) - 1)[distinct], product[distinct]
    _, first, slot = np.unique(product, return_index=True, return_inverse=True)
    weight = np.bincount(slot, weights=np.bincount(basket)[basket] - 1)
    later = np.ones(len(slot), dtype=bool)
    later[first] = False
    return pa.table({
        "block": pa.array(np.full(len(slot), lines["block"][0].as_py(), dtype=np.int32)),
        "basket": pa.array(basket.astype(np.int32)),
        "slot": pa.array(slot.astype(np.int32)),
        "produto_id": pa.array(product, mask=later),
        "weight": pa.array(weight[slot], mask=later),
    })


def _passed_on(pairs: pa.Table, values: pa.Table) -> pa.Table:
    """What each product of one block gets from the others in its baskets there."""
    basket, slot = pairs["basket"].to_numpy(), pairs["slot"].to_numpy()
    order = np.argsort(values["to_slot"].to_numpy())
    held = values["_x"].to_numpy()[order][slot]
    others = np.bincount(basket, weights=held)[basket] - held
    return pa.table({
        "produto_id": values["produto_id"].to_numpy()[order],
        "_got": np.bincount(slot, weights=others, minlength=len(order)),
    })


def copurchase_product_rank(carts: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                            max_iter: int = 500, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Random-walk rank of products on the weighted co-purchase graph.

    Link weight w(a, b) = baskets holding both; a walker at u moves to a
    neighbour v with probability w(u, v) / W(u), W(u) the total weight of u,
    jumps uniformly with probability 1 - ``damping``, and leaves a node
    without links uniformly. Without listing pairs:

        sum over u of r(u) w(u, v) / W(u) = sum over baskets c holding v of
        (S_c - x_v),   x_u = r(u) / W(u),   S_c = sum of x_u over c,

    and W(u) = sum over baskets c holding u of (|c| - 1). Power iteration
    until the largest change is below ``tol`` times the smallest score, or an
    error after ``max_iter`` rounds; each round's scores are written as a
    scratch table and read back.

    Baskets are dealt once into blocks of about ``block_lines`` cart lines,
    which stay where they are. A round sends each block one value per product
    that it holds and gets one sum per product back, so a hot product costs
    one row a block, not one a basket.
    """
    spark = carts.sparkSession
    scratch = ScratchTables(spark, "rank")
    lines = _cart_products(carts)
    blocks = max(2 * spark.sparkContext.defaultParallelism, math.ceil(lines.count() / block_lines))
    block = F.pmod(F.xxhash64("cart_id"), F.lit(blocks)).cast("int").alias("block")
    numbered = scratch.put(lines.select(block, "cart_id", "produto_id").groupBy("block").applyInArrow(
        _numbered, "block int, basket int, slot int, produto_id bigint, weight double"), "numbered")
    named = numbered.where(F.col("produto_id").isNotNull())
    nodes = scratch.put(named.groupBy("produto_id").agg(F.sum("weight").alias("_w")), "nodes")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "produto_id bigint, score double")
    teleport = (1.0 - damping) / n
    ranks = scratch.put(nodes.select("produto_id", "_w", F.lit(1.0 / n).alias("score")), "ranks-0")
    # Mass on nodes without links, spread uniformly at the next step.
    dangling = nodes.where(F.col("_w") == 0).count() / n
    # Both are partitioned and sorted once for all rounds, and materialised
    # before the first one, so plans see it.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = numbered.select("block", "basket", "slot").repartition(parts, "block").sortWithinPartitions("block").persist(
        StorageLevel.MEMORY_AND_DISK)
    holders = named.select(
        "produto_id", F.col("block").alias("to_block"), F.col("slot").alias("to_slot")
    ).repartition(parts, "produto_id").sortWithinPartitions("produto_id").persist(StorageLevel.MEMORY_AND_DISK)
    pairs.count()
    holders.count()
    for i in range(1, max_iter + 1):
        x = ranks.select("produto_id", F.when(F.col("_w") > 0, F.col("score") / F.col("_w")).otherwise(0.0).alias("_x"))
        values = holders.join(x, "produto_id")
        got = pairs.groupBy("block").cogroup(values.groupBy("to_block")).applyInArrow(
            _passed_on, "produto_id bigint, _got double").groupBy("produto_id").agg(F.sum("_got").alias("_got"))
        new = ranks.join(got, "produto_id", "left").select(
            "produto_id", "_w",
            (F.lit(teleport) + F.lit(damping) * (F.coalesce("_got", F.lit(0.0)) + F.lit(dangling / n))).alias("score"),
            F.col("score").alias("_old"),
        )
        # The convergence test and the next step's dangling mass are
        # observed while the round is written: one Spark job per round.
        obs = Observation(f"rank-{i}-{uuid.uuid4().hex[:8]}")
        observed = new.observe(
            obs,
            F.max(F.abs(F.col("score") - F.col("_old"))).alias("d"),
            F.min("score").alias("m"),
            F.coalesce(F.sum(F.when(F.col("_w") == 0, F.col("score"))), F.lit(0.0)).alias("dangling"),
        )
        ranks = scratch.put(observed.select("produto_id", "_w", "score"), f"ranks-{i}")
        scratch.drop(f"ranks-{i - 1}")
        stats = obs.get
        dangling = stats["dangling"]
        if stats["d"] <= tol * stats["m"]:
            break
    else:
        raise RuntimeError(f"product ranks still change after {max_iter} rounds")
    pairs.unpersist()
    holders.unpersist()
    return ranks.select("produto_id", "score")
