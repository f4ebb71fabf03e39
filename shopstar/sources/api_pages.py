"""Landed pages of the shop's paged JSON API.

Each page row holds one fetch: ``{"<collection>": [records], "total": n,
"skip": s, "limit": 30}`` for a 200, an error object for a 429. Bodies are
parsed with declared record schemas (never inferred); pages that cannot be
used are quarantined with a reason instead of turning into null records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.schemas import CARTS, PRODUCTS, USERS

COLLECTIONS = ["products", "users", "carts"]
RECORD_SCHEMAS = {"products": PRODUCTS, "users": USERS, "carts": CARTS}

# Fields read as raw text although the API may send a JSON number: the
# number is kept exactly as written in the body.
TEXT_NUMBER_FIELDS = {"products": ["price"], "users": ["age"], "carts": []}

# Fields returned by read_json_envelope for the product collection.
ENVELOPE_FIELDS = {
    "products": ["id", "title", "category", "brand", "price", "discountPercentage", "rating", "stock",
                 "availabilityStatus"],
    "users": ["id", "firstName", "lastName", "age", "gender", "email", "address", "company"],
    "carts": ["id", "userId", "products", "total", "discountedTotal", "totalProducts", "totalQuantity"],
}


def _quote_numbers(body: F.Column, fields: list[str]) -> F.Column:
    """Wrap a bare JSON number under one of ``fields`` in quotes, as written."""
    for name in fields:
        body = F.regexp_replace(body, rf'("{name}"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
    return body


def _valid_json(body: F.Column) -> F.Column:
    """True when the body is one JSON value and nothing else.

    As the only element of an array, a body with trailing text, an extra
    bracket, single quotes, ``NaN`` or ``007`` does not parse.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.coalesce(F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", strict)) == 1, F.lit(False))


def parse_records(body: F.Column, collection: str) -> F.Column:
    """The typed array of records under ``collection``, null if unusable."""
    envelope = T.StructType([T.StructField(collection, T.ArrayType(RECORD_SCHEMAS[collection]))])
    return F.when(_valid_json(body), F.from_json(_quote_numbers(body, TEXT_NUMBER_FIELDS[collection]), envelope)[collection])


def _usable(collection_col: F.Column, body: F.Column) -> F.Column:
    """True when the body is valid JSON holding an array under its collection key."""
    expr = None
    for c in COLLECTIONS:
        ok = parse_records(body, c).isNotNull()
        expr = F.when(collection_col == c, ok) if expr is None else expr.when(collection_col == c, ok)
    return F.coalesce(expr.otherwise(F.lit(False)), F.lit(False))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Every page with ``reason`` (null for a page whose records count).

    Reasons: ``throttled`` (status not 200), ``malformed`` (invalid JSON or
    no array under the collection key), ``superseded`` (a later usable fetch
    of the same collection and skip exists; ties go to the larger page id).
    """
    base = pages.select(
        "page_id", "collection", "skip", "status", "fetched_at",
        ((F.col("status") == 200) & _usable(F.col("collection"), F.col("body"))).alias("_usable"),
    )
    latest_first = Window.partitionBy("collection", "skip", "_usable").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    ranked = base.withColumn("_rank", F.row_number().over(latest_first))
    reason = (
        F.when(F.col("status") != 200, "throttled")
        .when(~F.col("_usable"), "malformed")
        .when(F.col("_rank") > 1, "superseded")
    )
    return ranked.select("page_id", "collection", "skip", "status", "fetched_at", reason.alias("reason"))


def quarantine_bad_pages(pages: DataFrame) -> DataFrame:
    """Pages that contribute no records, with the reason."""
    return classify_pages(pages).where(F.col("reason").isNotNull()).select(
        "page_id", "collection", "skip", "status", "reason"
    )


def _latest_usable(parsed: DataFrame, records_col: str) -> DataFrame:
    """Of the usable pages (status 200, records parsed), the latest fetch per
    (collection, skip); ties go to the larger page id."""
    usable = parsed.where((F.col("status") == 200) & F.col(records_col).isNotNull())
    latest_first = Window.partitionBy("collection", "skip").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    return usable.withColumn("_rank", F.row_number().over(latest_first)).where(F.col("_rank") == 1).drop("_rank")


def read_records(pages: DataFrame, collection: str) -> DataFrame:
    """``page_id, skip, position`` and the typed record fields of every counted
    page of ``collection``. Each body is parsed once."""
    parsed = pages.where(F.col("collection") == collection).select(
        "page_id", "collection", "skip", "status", "fetched_at",
        parse_records(F.col("body"), collection).alias("_records"),
    )
    counted = _latest_usable(parsed, "_records")
    exploded = counted.select("page_id", "skip", F.posexplode("_records").alias("position", "r"))
    return exploded.select("page_id", "skip", F.col("position").cast("int").alias("position"), "r.*")


def read_json_envelope(pages: DataFrame, collection: str = "products") -> DataFrame:
    """Every record of the counted pages of ``collection`` with its page and position."""
    fields = ENVELOPE_FIELDS[collection]
    return read_records(pages, collection).select("page_id", "skip", "position", *fields)


def raw_collection(pages: DataFrame, collection: str) -> DataFrame:
    """Records of one collection shaped like the raw table of that name."""
    return read_records(pages, collection).select(*RECORD_SCHEMAS[collection].fieldNames())


def landed_schema_report(pages: DataFrame) -> DataFrame:
    """Which top-level fields the landed records carry, how often, and whether declared.

    Bodies are parsed once into the JSON text of each record (a body that is
    not valid JSON, or has no array under its collection key, parses to
    null and is not counted), then each record is read as a map of variants,
    which know their JSON type.
    """
    record_texts = None
    for c in COLLECTIONS:
        texts = F.from_json(F.col("body"), T.StructType([T.StructField(c, T.ArrayType(T.StringType()))]))[c]
        record_texts = F.when(F.col("collection") == c, texts) if record_texts is None else record_texts.when(
            F.col("collection") == c, texts)
    parsed = pages.select("page_id", "collection", "skip", "status", "fetched_at", F.when(_valid_json(F.col("body")), record_texts).alias("_texts"))
    counted = _latest_usable(parsed, "_texts")
    records = counted.select("collection", F.explode("_texts").alias("record"))
    fields = records.select("collection", F.explode(F.from_json("record", "map<string, variant>")).alias("field", "value")).select(
        "collection", "field", F.coalesce(F.schema_of_variant("value"), F.lit("VOID")).alias("kind"))
    declared = None
    for c in COLLECTIONS:
        names = F.array(*[F.lit(n) for n in RECORD_SCHEMAS[c].fieldNames()])
        test = F.array_contains(names, F.col("field"))
        declared = F.when(F.col("collection") == c, test) if declared is None else declared.when(F.col("collection") == c, test)
    return fields.groupBy("collection", "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind") == "VOID").alias("nulls"),
        F.count_if(F.col("kind") == "STRING").alias("text_values"),
    ).withColumn("declared", F.coalesce(declared, F.lit(False)))
