"""Products to suggest to each shopper, from what is bought often and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.operators.baskets import basket_items, frequent_itemsets
from shopstar.operators.ranking import dense_index
from shopstar.session import ScratchTables

#: How much being bought together counts against being bought often.
AFFINITY = 0.1
#: Of each product, the companions bought with it most beyond chance.
COMPANIONS = 20


def companions(carts: DataFrame, popular: DataFrame, min_support: float = 0.0002, most: int = COMPANIONS) -> DataFrame:
    """Products that baskets with ``because`` hold more often than others do.

    ``because``, ``produto_id``, its ``support`` (share of all baskets), and
    ``excess``, by how much its share is larger in baskets with ``because``.
    ``popular`` has the products that may be suggested, with their support.
    """
    sets = ScratchTables(carts.sparkSession, "pairs").put(frequent_itemsets(carts, min_support).where("size <= 2"), "sets")
    alone = sets.where("size = 1").select(F.col("items")[0].alias("because"), F.col("support").alias("_of"))
    either = F.explode(F.array(*(F.struct(F.col("items")[i].alias("because"), F.col("items")[1 - i].alias("produto_id")) for i in (0, 1))))
    pairs = sets.where("size = 2").select(either.alias("pair"), F.col("support").alias("_both")).select("pair.*", "_both")
    found = pairs.join(alone, "because").join(popular.select("produto_id", "support"), "produto_id").withColumn(
        "excess", F.col("_both") / F.col("_of") - F.col("support")).where("excess > 0")
    strongest = Window.partitionBy("because").orderBy(F.desc("excess"), F.asc("produto_id"))
    return found.withColumn("_place", F.row_number().over(strongest)).where(F.col("_place") <= most).select(
        "because", "produto_id", "support", "excess")


def product_recommendations(carts: DataFrame, products: DataFrame, k: int = 10, affinity: float = AFFINITY) -> DataFrame:
    """The ``k`` best suggestions for each shopper among catalogue products not bought yet.

    ``user_id``, ``posicao`` (1 is best), ``produto_id``, ``score`` and
    ``because``: the bought product that speaks most for this one, null if it
    is just popular. The score is the share of baskets that hold the product,
    plus ``affinity`` times how much larger that share is with the products
    that the shopper has bought, on average. A shopper who has bought nearly
    the whole catalogue gets fewer suggestions.

    A shopper with ``n`` products needs only the ``k + n`` most popular ones to
    have ``k`` new ones among them, so candidates grow with the purchases, not
    with shoppers times products.
    """
    scratch = ScratchTables(carts.sparkSession, "recommend")
    catalogue = products.select(F.col("id").alias("produto_id")).distinct()
    items = scratch.put(basket_items(carts), "items")
    baskets = items.select("cart_id").distinct().count()
    popular = items.groupBy("produto_id").agg(F.count("*").alias("n")).join(catalogue, "produto_id", "left_semi").select(
        "produto_id", (F.col("n") / F.lit(float(max(baskets, 1)))).alias("support"), F.struct(-F.col("n"), "produto_id").alias("order"))
    popular = scratch.put(popular, "popular")
    popular = scratch.put(popular.join(dense_index(popular, "order"), "order").drop("order"), "places")

    bought = scratch.put(carts.select(F.col("userId").alias("user_id"), F.explode("products.id").alias("produto_id")).where(
        "user_id is not null and produto_id is not null").distinct(), "bought")
    shoppers = bought.groupBy("user_id").agg(F.count("*").alias("n"))
    places = shoppers.select("user_id", F.explode(F.sequence(F.lit(0), F.col("n") + k - 1)).alias("index"))
    often = places.join(popular, "index").select("user_id", "produto_id", "support", F.lit(0.0).alias("excess"), F.lit(None).cast("bigint").alias("because"))
    together = bought.withColumnRenamed("produto_id", "because").join(companions(carts, popular), "because").select(
        "user_id", "produto_id", "support", "excess", "because")
    candidates = often.unionByName(together).join(bought, ["user_id", "produto_id"], "left_anti").groupBy("user_id", "produto_id").agg(
        F.max("support").alias("support"), F.sum("excess").alias("excess"), F.max_by("because", F.when(F.col("excess") > 0, F.struct("excess", "because"))).alias("because"))
    scored = candidates.join(shoppers, "user_id").select(
        "user_id", "produto_id", (F.col("support") + affinity * F.col("excess") / F.col("n")).alias("score"), "because")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("produto_id"))
    return scored.withColumn("posicao", F.row_number().over(best)).where(F.col("posicao") <= k).select(
        "user_id", "posicao", "produto_id", "score", "because")
