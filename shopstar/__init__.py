"""shopstar: a Spark-native sales analytics engine for an online shop.

Raw collections (catalogue products, shoppers, carts, a cart change feed,
catalogue price changes and landed API pages) are read with declared
schemas, flattened, checked and modelled into a star schema (a sales fact
with product, customer and calendar dimensions, plus one wide table).
Reports, data-quality checks, change-feed merges, streaming jobs and basket
analytics run on that model with built-in DataFrame operations.

Subpackages:
    functions  column expressions (money rounding, lenient parsing, bands,
               calendar labels, seeded order dates)
    sources    readers and writers (tables, landed JSON pages, CSV, catalog)
    operators  DataFrame -> DataFrame building blocks
    plans      jobs: each reads its tables from a folder and returns a result
    streaming  Structured Streaming jobs over the cart change feed
"""

__version__ = "0.2.0"
