"""Declared schemas of the raw collections and of the model tables.

Raw tables are always read with these schemas, never inferred, so a missing
field reads as null and a changed upstream type fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CART_LINE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("discountPercentage", T.DoubleType()),
        T.StructField("discountedTotal", T.DoubleType()),
    ]
)

REVIEW = T.StructType(
    [
        T.StructField("rating", T.LongType()),
        T.StructField("comment", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("reviewerEmail", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("discountPercentage", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("stock", T.LongType()),
        T.StructField("availabilityStatus", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("reviews", T.ArrayType(REVIEW)),
    ]
)

ADDRESS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

COMPANY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("address", ADDRESS),
        T.StructField("company", COMPANY),
    ]
)

CARTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("products", T.ArrayType(CART_LINE)),
        T.StructField("total", T.DoubleType()),
        T.StructField("discountedTotal", T.DoubleType()),
        T.StructField("totalProducts", T.LongType()),
        T.StructField("totalQuantity", T.LongType()),
    ]
)

CART_FEED = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("cart_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("userId", T.LongType()),
        T.StructField("products", T.ArrayType(CART_LINE)),
    ]
)

PRICE_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("price", T.StringType()),
        T.StructField("stock", T.LongType()),
        T.StructField("discountPercentage", T.DoubleType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

CHECKOUTS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("ordered_at", T.TimestampNTZType()),
        T.StructField("products", T.ArrayType(CART_LINE)),
    ]
)

API_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("collection", T.StringType()),
        T.StructField("skip", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

RAW_TABLES = {
    "products": PRODUCTS,
    "users": USERS,
    "carts": CARTS,
    "cart_feed": CART_FEED,
    "price_updates": PRICE_UPDATES,
    "api_pages": API_PAGES,
    "checkouts": CHECKOUTS,
}

# Model tables -------------------------------------------------------------

DIM_PRODUCTS = T.StructType(
    [
        T.StructField("produto_id", T.LongType()),
        T.StructField("titulo", T.StringType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("marca", T.StringType()),
        T.StructField("preco", T.DoubleType()),
        T.StructField("faixa_preco", T.StringType()),
        T.StructField("avaliacao", T.DoubleType()),
        T.StructField("estoque", T.LongType()),
        T.StructField("status_estoque", T.StringType()),
    ]
)

DIM_CUSTOMERS = T.StructType(
    [
        T.StructField("cliente_id", T.LongType()),
        T.StructField("nome_completo", T.StringType()),
        T.StructField("idade", T.DoubleType()),
        T.StructField("faixa_etaria", T.StringType()),
        T.StructField("genero", T.StringType()),
        T.StructField("cidade", T.StringType()),
        T.StructField("estado", T.StringType()),
        T.StructField("pais", T.StringType()),
        T.StructField("empresa", T.StringType()),
        T.StructField("departamento", T.StringType()),
        T.StructField("cargo", T.StringType()),
    ]
)

DIM_CALENDAR = T.StructType(
    [
        T.StructField("data", T.DateType()),
        T.StructField("ano", T.IntegerType()),
        T.StructField("mes", T.IntegerType()),
        T.StructField("nome_mes", T.StringType()),
        T.StructField("ano_mes", T.StringType()),
        T.StructField("trimestre", T.IntegerType()),
        T.StructField("dia_semana", T.IntegerType()),
        T.StructField("nome_dia", T.StringType()),
        T.StructField("fim_de_semana", T.BooleanType()),
    ]
)

FACT_SALES = T.StructType(
    [
        T.StructField("pedido_id", T.LongType()),
        T.StructField("data_pedido", T.DateType()),
        T.StructField("cliente_id", T.LongType()),
        T.StructField("produto_id", T.LongType()),
        T.StructField("quantidade", T.LongType()),
        T.StructField("preco_unit", T.DoubleType()),
        T.StructField("desconto_pct", T.DoubleType()),
        T.StructField("valor_bruto", MONEY),
        T.StructField("valor_desconto", MONEY),
        T.StructField("valor_liquido", MONEY),
    ]
)

WIDE_SALES = T.StructType(
    list(FACT_SALES.fields)
    + [f for f in DIM_PRODUCTS.fields if f.name != "produto_id"]
    + [f for f in DIM_CUSTOMERS.fields if f.name != "cliente_id"]
    + [f for f in DIM_CALENDAR.fields if f.name != "data"]
)

MODEL_TABLES = {
    "dim_produtos": DIM_PRODUCTS,
    "dim_clientes": DIM_CUSTOMERS,
    "dim_calendario": DIM_CALENDAR,
    "fato_vendas": FACT_SALES,
    "vendas_completo": WIDE_SALES,
}
