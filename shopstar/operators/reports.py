"""Analytical reports over the star schema.

Revenue is always the exact decimal sum of ``valor_liquido``. Where a report
joins the fact to a dimension only to label groups, the fact is first
aggregated per dimension key (partial aggregation on the map side, so a hot
product or shopper never piles up in one task), and the much smaller result
is joined. Because a key on k dimension rows multiplies its lines k times in
either order, the sums are the same as joining line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.calendar import DAY_LABELS, month_key
from shopstar.functions.money import mean_money, money_sum, ratio_pct
from shopstar.operators.model import with_calendar
from shopstar.operators.ranking import rows_strictly_before
from shopstar.schemas import MONEY
from shopstar.session import ScratchTables


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Net revenue per calendar month with sales, ascending."""
    return (
        fact.groupBy(month_key(F.col("data_pedido")).alias("ano_mes"))
        .agg(money_sum(F.col("valor_liquido")).alias("faturamento"))
        .orderBy("ano_mes")
    )


def _revenue_per_product(fact: DataFrame) -> DataFrame:
    return fact.groupBy("produto_id").agg(
        F.sum("valor_liquido").alias("_net"),
        F.sum("quantidade").alias("_units"),
        F.sum("valor_bruto").alias("_gross"),
        F.sum("valor_desconto").alias("_disc"),
        F.count(F.lit(1)).alias("_lines"),
    )


def _joined_products(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Per-product partial sums joined to every matching dimension row."""
    return _revenue_per_product(fact).join(products_dim, "produto_id", "inner")


def top_products(fact: DataFrame, products_dim: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most net revenue, ties by product id."""
    grouped = _joined_products(fact, products_dim).groupBy("produto_id", "titulo", "categoria").agg(
        money_sum(F.col("_net")).alias("faturamento"), F.sum("_units").alias("unidades")
    )
    return grouped.orderBy(F.desc_nulls_last("faturamento"), F.asc("produto_id")).limit(n).select(
        "titulo", "categoria", "faturamento", "unidades"
    )


def category_share(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Net revenue per category and its share of the known-product total."""
    per_cat = _joined_products(fact, products_dim).groupBy("categoria").agg(
        money_sum(F.col("_net")).alias("faturamento")
    )
    # One row per category: the unpartitioned window runs over a handful of rows.
    total = F.sum("faturamento").over(Window.partitionBy())
    return per_cat.select(
        "categoria", "faturamento", ratio_pct(F.col("faturamento"), total).alias("pct_do_total")
    ).orderBy(F.desc_nulls_last("faturamento"))


def product_rank_in_category(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Every sold product ranked by net revenue within its category (gaps after ties).

    A category may hold a large share of all products, so ranks are counted in
    parts of it rather than in one window over the whole.
    """
    revenue = _joined_products(fact, products_dim).groupBy("produto_id", "categoria", "titulo").agg(
        money_sum(F.col("_net")).alias("faturamento")
    )
    # Largest first, products without an amount last.
    order = F.struct(F.col("faturamento").isNull().alias("missing"), (-F.col("faturamento")).alias("amount"))
    per_product = ScratchTables(fact.sparkSession, "category-rank").put(revenue.withColumn("_order", order), "products")
    ranks = rows_strictly_before(per_product, "_order", within="categoria").select(
        F.col("categoria").alias("_category"), F.col("_order").alias("_place"), "before")
    same = F.col("categoria").eqNullSafe(F.col("_category")) & (F.col("_order") == F.col("_place"))
    return per_product.join(ranks, same).select(
        "categoria", "titulo", "faturamento", (F.col("before") + 1).cast("int").alias("posicao")
    ).orderBy("categoria", "posicao")


def revenue_moving_average(fact: DataFrame, months: int = 3) -> DataFrame:
    """Monthly revenue and its trailing mean over the last ``months`` rows with sales."""
    monthly = monthly_revenue(fact)
    # One row per month: the ordered window sees at most a few hundred rows.
    w = Window.orderBy("ano_mes").rowsBetween(-(months - 1), 0)
    avg = mean_money(F.sum("faturamento").over(w), F.count("faturamento").over(w))
    return monthly.select("ano_mes", "faturamento", avg.alias("media_movel_3m")).orderBy("ano_mes")


def avg_ticket_by_age_band(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Distinct orders and net revenue per order for each customer age band."""
    per_order = fact.groupBy("cliente_id", "pedido_id").agg(F.sum("valor_liquido").alias("_net"))
    joined = per_order.join(customers_dim.select("cliente_id", "faixa_etaria"), "cliente_id", "inner")
    per_band = joined.groupBy("faixa_etaria").agg(
        F.count_distinct("pedido_id").alias("pedidos"), F.sum("_net").alias("_net")
    )
    return per_band.select(
        "faixa_etaria", "pedidos", mean_money(F.col("_net"), F.col("pedidos")).alias("ticket_medio")
    ).orderBy(F.desc_nulls_last("ticket_medio"))


def orphan_orders(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Orders whose customer is unknown (null included), with their net value."""
    per_order = fact.groupBy("pedido_id", "cliente_id").agg(money_sum(F.col("valor_liquido")).alias("valor_pedido"))
    known = customers_dim.select("cliente_id")
    return per_order.join(known, "cliente_id", "left_anti").select(
        "pedido_id", "cliente_id", "valor_pedido"
    ).orderBy(F.desc_nulls_last("valor_pedido"))


def sales_summary(fact: DataFrame) -> DataFrame:
    """Total net revenue and the first and last order date."""
    return fact.agg(
        F.coalesce(money_sum(F.col("valor_liquido")), F.lit(0).cast(MONEY)).alias("faturamento_total"),
        F.min("data_pedido").alias("primeira_data"),
        F.max("data_pedido").alias("ultima_data"),
    )


def revenue_by_brand(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Net revenue, products sold and units per brand label of the dimension."""
    joined = _joined_products(fact, products_dim)
    return joined.groupBy("marca").agg(
        F.count_distinct("produto_id").alias("products"),
        F.sum("_units").alias("unidades"),
        money_sum(F.col("_net")).alias("faturamento"),
    )


def _orders_together(fact: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of all lines, those of an order in one of the session's shuffle partitions.

    Counting distinct orders keeps a task's orders in memory. Tasks that read
    files may hold any number of them, and combining lines there saves little.
    The number is given, as partitions merged by compressed size can hold many more orders.
    """
    partitions = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return fact.select("pedido_id", *columns).repartition(partitions, "pedido_id")


def revenue_by_price_band(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Lines, orders, units and net revenue per catalogue price band."""
    lines = _orders_together(fact, "produto_id", "quantidade", "valor_liquido")
    joined = lines.join(products_dim.select("produto_id", "faixa_preco"), "produto_id", "inner")
    return joined.groupBy("faixa_preco").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("pedido_id").alias("orders"),
        F.sum("quantidade").alias("unidades"),
        money_sum(F.col("valor_liquido")).alias("faturamento"),
    )


def discount_impact_by_category(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Gross, discount and net per category and the share of gross discounted."""
    per_cat = _joined_products(fact, products_dim).groupBy("categoria").agg(
        money_sum(F.col("_gross")).alias("gross"),
        money_sum(F.col("_disc")).alias("discount"),
        money_sum(F.col("_net")).alias("net"),
    )
    return per_cat.select(
        "categoria", "gross", "discount", "net", ratio_pct(F.col("discount"), F.col("gross")).alias("discount_rate")
    )


def orphan_product_revenue(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Lines, orders, units and revenue on products missing from the catalogue.

    Orphan lines are first summed per (product, order), so a hot product is
    combined map-side.
    """
    lines = _orders_together(fact, "produto_id", "quantidade", "valor_liquido")
    orphan = lines.join(products_dim.select("produto_id"), "produto_id", "left_anti")
    per_order = orphan.groupBy("produto_id", "pedido_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantidade").alias("_units"), F.sum("valor_liquido").alias("_net")
    )
    return per_order.groupBy("produto_id").agg(
        F.sum("_lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_units").alias("unidades"),
        money_sum(F.col("_net")).alias("faturamento"),
    )


def revenue_by_weekday(fact: DataFrame) -> DataFrame:
    """Orders and net revenue per weekday of the order date."""
    cal = with_calendar(fact)
    return cal.groupBy("dia_semana", "nome_dia", "fim_de_semana").agg(
        F.count_distinct("pedido_id").alias("orders"), money_sum(F.col("valor_liquido")).alias("faturamento")
    ).orderBy("dia_semana")


def revenue_rollup(fact: DataFrame) -> DataFrame:
    """Net revenue and orders by month with quarter, year and grand-total subtotals.

    An order has one date, so the orders of months add up to those of longer
    periods, and only the few monthly rows are rolled up.
    """
    monthly = with_calendar(fact).groupBy("ano", "trimestre", "mes").agg(
        F.count_distinct("pedido_id").alias("_orders"), F.sum("valor_liquido").alias("_net"))
    rolled = monthly.rollup("ano", "trimestre", "mes").agg(
        F.sum("_orders").alias("orders"),
        money_sum(F.col("_net")).alias("faturamento"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "month")
        .when(F.col("_gid") == 1, "quarter")
        .when(F.col("_gid") == 3, "year")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "ano", "trimestre", "mes", "orders", "faturamento").orderBy(
        F.asc_nulls_last("ano"), F.asc_nulls_last("trimestre"), F.asc_nulls_last("mes")
    )


def category_weekday_pivot(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Net revenue per category with one column per weekday (Monday first)."""
    per_prod_day = with_calendar(fact).groupBy("produto_id", "nome_dia").agg(F.sum("valor_liquido").alias("_net"))
    joined = per_prod_day.join(products_dim.select("produto_id", "categoria"), "produto_id", "inner")
    pivoted = joined.groupBy("categoria").pivot("nome_dia", DAY_LABELS).agg(money_sum(F.col("_net")))
    return pivoted.select("categoria", *[F.col(d).alias(d.lower()) for d in DAY_LABELS])


def month_over_month_growth(fact: DataFrame) -> DataFrame:
    """Monthly revenue against the calendar month just before it."""
    monthly = monthly_revenue(fact)
    w = Window.orderBy("ano_mes")
    prev_key = F.date_format(F.add_months(F.to_date(F.concat("ano_mes", F.lit("-01"))), -1), "yyyy-MM")
    anterior = F.when(F.lag("ano_mes").over(w) == prev_key, F.lag("faturamento").over(w))
    out = monthly.select("ano_mes", "faturamento", anterior.cast(MONEY).alias("anterior"))
    variacao = (F.col("faturamento") - F.col("anterior")).cast(MONEY)
    out = out.withColumn("variacao", variacao)
    return out.withColumn("variacao_pct", ratio_pct(F.col("variacao"), F.col("anterior"))).orderBy("ano_mes")


def cumulative_revenue(fact: DataFrame) -> DataFrame:
    """Running total of monthly net revenue."""
    w = Window.orderBy("ano_mes").rowsBetween(Window.unboundedPreceding, 0)
    return monthly_revenue(fact).select(
        "ano_mes", "faturamento", F.sum("faturamento").over(w).cast(MONEY).alias("acumulado")
    ).orderBy("ano_mes")


def customer_lifetime_value(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Per customer id on the fact: orders, lines, revenue, first and last order, known flag."""
    per_customer = fact.where(F.col("cliente_id").isNotNull()).groupBy("cliente_id").agg(
        F.count_distinct("pedido_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        money_sum(F.col("valor_liquido")).alias("faturamento"),
        F.min("data_pedido").alias("first_order"),
        F.max("data_pedido").alias("last_order"),
    )
    known_ids = users.select(F.col("id").alias("cliente_id"), F.lit(True).alias("_known")).distinct()
    return per_customer.join(known_ids, "cliente_id", "left").select(
        "cliente_id", "orders", "lines", "faturamento", "first_order", "last_order",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
    )


def top_customers_by_state(fact: DataFrame, customers_dim: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` customers with most net revenue in each state."""
    per_customer = fact.groupBy("cliente_id").agg(F.sum("valor_liquido").alias("_net"))
    joined = per_customer.join(customers_dim.select("cliente_id", "estado", "nome_completo"), "cliente_id", "inner")
    per_state = joined.groupBy("estado", "cliente_id").agg(
        money_sum(F.col("_net")).alias("faturamento"), F.min("nome_completo").alias("nome_completo")
    )
    w = Window.partitionBy("estado").orderBy(F.desc_nulls_last("faturamento"), F.asc("cliente_id"))
    ranked = per_state.withColumn("posicao", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("posicao") <= k).select("estado", "posicao", "cliente_id", "nome_completo", "faturamento")


def repeat_customer_rate_by_month(fact: DataFrame) -> DataFrame:
    """Buyers per month and how many of them had bought in an earlier month."""
    buyer_months = fact.where(F.col("cliente_id").isNotNull()).select(
        "cliente_id", month_key(F.col("data_pedido")).alias("ano_mes")
    ).distinct()
    first_month = buyer_months.groupBy("cliente_id").agg(F.min("ano_mes").alias("_first"))
    flagged = buyer_months.join(first_month, "cliente_id")
    per_month = flagged.groupBy("ano_mes").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("ano_mes") > F.col("_first")).alias("returning"),
    )
    rate = F.round(F.lit(10000.0) * F.col("returning") / F.col("buyers"), 0) / F.lit(100.0)
    return per_month.select("ano_mes", "buyers", "returning", rate.alias("rate")).orderBy("ano_mes")


def known_customer_coverage(fact: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, orders and revenue split by whether customer and product resolve."""
    users_ids = users.select(F.col("id").alias("cliente_id"), F.lit(True).alias("_ck")).distinct()
    product_ids = products.select(F.col("id").alias("produto_id"), F.lit(True).alias("_pk")).distinct()
    lines = _orders_together(fact, "cliente_id", "produto_id", "valor_liquido")
    flagged = lines.join(users_ids, "cliente_id", "left").join(product_ids, "produto_id", "left")
    return flagged.groupBy(
        F.coalesce(F.col("_ck"), F.lit(False)).alias("customer_known"),
        F.coalesce(F.col("_pk"), F.lit(False)).alias("product_known"),
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("pedido_id").alias("orders"),
        money_sum(F.col("valor_liquido")).alias("faturamento"),
    )


def order_totals(fact: DataFrame) -> DataFrame:
    """One row per (order, customer): date, lines, units and amounts."""
    return fact.groupBy("pedido_id", "cliente_id").agg(
        F.min("data_pedido").alias("data_pedido"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantidade").alias("units"),
        money_sum(F.col("valor_bruto")).alias("gross"),
        money_sum(F.col("valor_desconto")).alias("discount"),
        money_sum(F.col("valor_liquido")).alias("net"),
    )


def band_counts(products_dim: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Catalogue rows per price band and customer rows per age band."""
    price = products_dim.groupBy(F.col("faixa_preco").alias("band")).agg(F.count(F.lit(1)).alias("rows"))
    age = customers_dim.groupBy(F.col("faixa_etaria").alias("band")).agg(F.count(F.lit(1)).alias("rows"))
    return price.select(F.lit("price").alias("dimension"), "band", "rows").unionByName(
        age.select(F.lit("age").alias("dimension"), "band", "rows")
    )


def stock_cover_by_product(fact: DataFrame, products_dim: DataFrame, days: int = 30) -> DataFrame:
    """Stock against units sold in the last ``days`` days of the order period."""
    last_date = fact.select(F.max("data_pedido")).scalar()
    recent = fact.where(F.col("data_pedido") > F.date_sub(last_date, days))
    sold = recent.where(F.col("quantidade") > 0).groupBy("produto_id").agg(F.sum("quantidade").alias("_u"))
    stocked = products_dim.where(F.col("estoque").isNotNull()).select("produto_id", "titulo", "estoque")
    out = stocked.join(sold, "produto_id", "left").select(
        "produto_id", "titulo", "estoque", F.coalesce(F.col("_u"), F.lit(0)).cast("bigint").alias("unidades_30d")
    )
    return out.withColumn("at_risk", F.col("unidades_30d") > F.col("estoque"))


def line_price_vs_catalogue(lines: DataFrame, products_dim: DataFrame, low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Cart lines whose unit price is below ``low`` or above ``high`` times the list price."""
    priced = products_dim.where(F.col("preco").isNotNull() & (F.col("preco") > 0)).select("produto_id", "preco")
    joined = lines.where(F.col("preco_unit").isNotNull()).join(priced, "produto_id", "inner")
    ratio = (F.col("preco_unit") / F.col("preco")).alias("ratio")
    return joined.select("pedido_id", "produto_id", "preco_unit", "preco", ratio).where(
        (F.col("ratio") < low) | (F.col("ratio") > high)
    )


def catalogue_title_collisions(products: DataFrame) -> DataFrame:
    """Titles carried by two or more distinct product ids, with those ids."""
    pairs = products.where(F.col("title").isNotNull()).select(F.col("title").alias("titulo"), "id").distinct()
    grouped = pairs.groupBy("titulo").agg(F.count(F.lit(1)).alias("products"), F.sort_array(F.collect_list("id")).alias("ids"))
    return grouped.where(F.col("products") >= 2)


def shopper_concentration(carts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` shoppers owning most distinct carts and their share of all carts."""
    all_carts = carts.select(F.count_distinct("id")).scalar()
    per_user = carts.where(F.col("userId").isNotNull()).select("id", "userId").distinct().groupBy("userId").agg(
        F.count(F.lit(1)).alias("carts")
    )
    w = Window.orderBy(F.desc("carts"), F.asc("userId"))
    top = per_user.orderBy(F.desc("carts"), F.asc("userId")).limit(k)
    return top.select(
        F.row_number().over(w).cast("int").alias("posicao"),
        F.col("userId").alias("user_id"),
        "carts",
        (F.col("carts") / all_carts.cast("double")).alias("share"),
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by month of first order (cohort) and how many buy again k months later.

    One row per (cohort month, months since first order) with at least one
    buying customer: cohort size, active customers and their share of the
    cohort in percent. Buyer-months are reduced map-side first, so a heavy
    shopper contributes one row per month.
    """
    buyer_months = fact.where(F.col("cliente_id").isNotNull()).select(
        "cliente_id", F.trunc("data_pedido", "month").alias("_m")
    ).distinct()
    first = buyer_months.groupBy("cliente_id").agg(F.min("_m").alias("_c"))
    tagged = buyer_months.join(first, "cliente_id").select(
        "cliente_id", F.date_format("_c", "yyyy-MM").alias("cohort"),
        F.months_between("_m", "_c").cast("int").alias("months_since"),
    )
    sizes = first.groupBy(F.date_format("_c", "yyyy-MM").alias("cohort")).agg(F.count(F.lit(1)).alias("cohort_size"))
    active = tagged.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active"))
    share = F.round(F.lit(10000.0) * F.col("active") / F.col("cohort_size"), 0) / F.lit(100.0)
    return active.join(sizes, "cohort").select(
        "cohort", "months_since", "cohort_size", "active", share.alias("retention_pct")
    ).orderBy("cohort", "months_since")


def revenue_by_state(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Net revenue, orders and buying customers per customer state (known customers)."""
    per_customer = fact.groupBy("cliente_id", "pedido_id").agg(F.sum("valor_liquido").alias("_net"))
    joined = per_customer.join(customers_dim.select("cliente_id", "estado"), "cliente_id", "inner")
    return joined.groupBy("estado").agg(
        F.count_distinct("cliente_id").alias("customers"),
        F.count_distinct("pedido_id").alias("orders"),
        money_sum(F.col("_net")).alias("faturamento"),
    )
