"""Data-quality checks on the raw collections and on cart lines.

Checks only report or split: no record is dropped from the model.

Whole-record comparisons (identical repeats, conflicting records) use a
fingerprint of the record, so that only ids and 16-byte fingerprints cross
the network instead of whole records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.functions.money import r2, as_money
from shopstar.functions.text import is_blank, unparseable

def record_fingerprint(df: DataFrame) -> F.Column:
    """A 128-bit fingerprint of the whole record: MD5 of its JSON text, nulls written out.

    Spark's own hashes skip nulls, so they can't tell which of two fields is
    null, or a null from an empty list. Times are written to the microsecond.
    """
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    options = {"ignoreNullFields": "false", "timestampFormat": f"{micros}XXX", "timestampNTZFormat": micros}
    return F.unhex(F.md5(F.to_json(F.struct(*df.columns), options)))


def count_invalid_quantity(lines: DataFrame) -> DataFrame:
    """Lines with quantity zero or below (null quantities are not counted)."""
    return lines.agg(F.count_if(F.col("quantidade") <= 0).alias("invalid_quantity"))


def count_negative_price(lines: DataFrame) -> DataFrame:
    """Lines with a negative unit price (zero is valid, null not counted)."""
    return lines.agg(F.count_if(F.col("preco_unit") < 0).alias("negative_price"))


def count_orphan_customers(carts_user_ids: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct non-null customer ids of carts with lines that match no shopper.

    Ids are reduced to distinct values map-side before the anti join, so the
    join sees one row per id however many lines carry it.
    """
    ids = carts_user_ids.where(F.col("cliente_id").isNotNull()).distinct()
    orphans = ids.join(users.select(F.col("id").alias("cliente_id")), "cliente_id", "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_customers"))


def count_orphan_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct non-null product ids of cart lines that match no catalogue record."""
    ids = lines.select("produto_id").where(F.col("produto_id").isNotNull()).distinct()
    orphans = ids.join(products.select(F.col("id").alias("produto_id")), "produto_id", "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_products"))


def validation_report(lines: DataFrame, carts_user_ids: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Invalid quantities, negative prices and orphan customer and product ids, in one row.

    ``carts_user_ids`` holds the ``cliente_id`` of every cart with at least
    one line. The two line counts share one pass; each orphan count is a
    scalar subquery over its own small aggregate.
    """
    counts = lines.agg(
        F.count_if(F.col("quantidade") <= 0).alias("invalid_quantity"),
        F.count_if(F.col("preco_unit") < 0).alias("negative_price"),
    )
    return counts.select(
        "invalid_quantity",
        "negative_price",
        count_orphan_customers(carts_user_ids, users).scalar().alias("orphan_customers"),
        count_orphan_products(lines, products).scalar().alias("orphan_products"),
    )


def unparseable_values_report(products: DataFrame, users: DataFrame) -> DataFrame:
    """Product prices and shopper ages whose text is present but not a number."""
    bad_prices = products.where(unparseable(F.col("price"))).select(
        F.lit("products").alias("table"), "id", F.lit("price").alias("column"), F.col("price").alias("value")
    )
    bad_ages = users.where(unparseable(F.col("age"))).select(
        F.lit("users").alias("table"), "id", F.lit("age").alias("column"), F.col("age").alias("value")
    )
    return bad_prices.unionByName(bad_ages)


def duplicate_profile(df: DataFrame, table: str, id_col: str = "id") -> DataFrame:
    """Rows, distinct ids, repeated ids, identical repeats and conflicting ids."""
    per_version = df.select(F.col(id_col).alias("_id"), record_fingerprint(df).alias("_fp")).groupBy("_id", "_fp").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_id = per_version.groupBy("_id").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    return per_id.agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("_rows") > 1).alias("repeated_ids"),
        (F.sum("_rows") - F.sum("_versions")).alias("identical_repeats"),
        F.count_if(F.col("_versions") > 1).alias("conflicting_ids"),
    ).select(F.lit(table).alias("table"), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                                            ["rows", "distinct_ids", "repeated_ids", "identical_repeats", "conflicting_ids"]])


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls, blank strings and empty lists for each top-level column.

    One aggregate pass over the table, then unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in df.schema.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n_{field.name}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(is_blank(c)).alias(f"b_{field.name}"))
        if isinstance(field.dataType, T.ArrayType):
            aggs.append(F.count_if(F.size(c) == 0).alias(f"e_{field.name}"))
    wide = df.agg(*aggs)
    entries = []
    for field in df.schema.fields:
        blanks = F.col(f"b_{field.name}") if isinstance(field.dataType, T.StringType) else F.lit(None).cast("bigint")
        empties = F.col(f"e_{field.name}") if isinstance(field.dataType, T.ArrayType) else F.lit(None).cast("bigint")
        entries.append(F.struct(
            F.lit(field.name).alias("column"), F.col(f"n_{field.name}").alias("nulls"),
            blanks.alias("blanks"), empties.alias("empty_lists")))
    return wide.select(F.col("_rows").alias("rows"), F.inline(F.array(*entries))).select(
        F.lit(table).alias("table"), "column", "rows", "nulls", "blanks", "empty_lists"
    )


# Reasons a cart line is quarantined, in the order they are tested.
LINE_REASONS = [
    "null_quantity",
    "non_positive_quantity",
    "null_price",
    "negative_price",
    "null_discount",
    "unknown_product",
    "unknown_customer",
]


def classify_lines(lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Every cart line with ``reason``: the first failed check, or null when clean."""
    user_ids = users.select(F.col("id").alias("cliente_id"), F.lit(True).alias("_ck")).distinct()
    product_ids = products.select(F.col("id").alias("produto_id"), F.lit(True).alias("_pk")).distinct()
    flagged = lines.join(product_ids, "produto_id", "left").join(user_ids, "cliente_id", "left")
    q, p, d = F.col("quantidade"), F.col("preco_unit"), F.col("desconto_pct")
    checks = [
        q.isNull(),
        q <= 0,
        p.isNull(),
        p < 0,
        d.isNull(),
        F.col("_pk").isNull(),
        F.col("_ck").isNull(),
    ]
    reason = F.when(checks[0], LINE_REASONS[0])
    for cond, label in zip(checks[1:], LINE_REASONS[1:]):
        reason = reason.when(cond, label)
    return flagged.select(
        "pedido_id", "cliente_id", "produto_id", "quantidade", "preco_unit", "desconto_pct", reason.alias("reason")
    )


def cents_sum(lines: F.Column, amount) -> F.Column:
    """Sum over an array of lines of ``amount(line)`` (a double rounded to
    cents) in whole cents, nulls skipped, 0 for an empty list."""
    return F.aggregate(
        lines,
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(F.rint(amount(x) * F.lit(100.0)).cast("bigint"), F.lit(0).cast("bigint")),
    )


def line_gross(x: F.Column) -> F.Column:
    """Gross amount of a nested cart line, rounded to cents."""
    return r2(x["price"] * x["quantity"].cast("double"))


def line_net(x: F.Column) -> F.Column:
    """Net amount of a nested cart line (gross less discount), each step rounded to cents."""
    gross = line_gross(x)
    discount = r2(gross * x["discountPercentage"] / F.lit(100.0))
    return r2(gross - discount)


def cents_to_money(c: F.Column) -> F.Column:
    """A whole number of cents as ``decimal(18,2)``."""
    return (c.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def cart_net_value(products: F.Column) -> F.Column:
    """Net value of a list of lines as in the fact, computed inside the row."""
    return cents_to_money(cents_sum(products, line_net))


def reconcile_cart_totals(carts: DataFrame) -> DataFrame:
    """Distinct cart records whose API totals disagree with their own lines."""
    computed = carts.select(
        "id",
        record_fingerprint(carts).alias("_fp"),
        as_money(r2(F.col("total"))).alias("api_total"),
        cents_to_money(cents_sum(F.col("products"), line_gross)).alias("computed_total"),
        as_money(r2(F.col("discountedTotal"))).alias("api_net"),
        cents_to_money(cents_sum(F.col("products"), line_net)).alias("computed_net"),
    ).dropDuplicates(["id", "_fp"])
    mismatch = (
        F.col("api_total").isNull()
        | F.col("api_net").isNull()
        | (F.col("api_total") != F.col("computed_total"))
        | (F.col("api_net") != F.col("computed_net"))
    )
    return computed.where(mismatch).select(
        "id", "api_total", "computed_total", "api_net", "computed_net",
        (F.col("api_total") - F.col("computed_total")).cast("decimal(18,2)").alias("diff_total"),
        (F.col("api_net") - F.col("computed_net")).cast("decimal(18,2)").alias("diff_net"),
    )


def cart_size_distribution(carts: DataFrame) -> DataFrame:
    """Distinct cart records per number of lines, with their units."""
    units = F.aggregate(
        F.col("products"), F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0).cast("bigint"))
    )
    per_cart = carts.select(
        "id", record_fingerprint(carts).alias("_fp"),
        F.size("products").cast("int").alias("lines_per_cart"), units.alias("_units"),
    ).dropDuplicates(["id", "_fp"])
    return per_cart.groupBy("lines_per_cart").agg(F.count(F.lit(1)).alias("carts"), F.sum("_units").alias("units"))


def dedupe_records(df: DataFrame) -> DataFrame:
    """One copy of each identical record (all columns, nulls equal)."""
    return df.dropDuplicates()
