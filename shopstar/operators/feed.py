"""The cart change feed: winning events, merges into the snapshot, lateness,
versions, deletions and shopper sessions.

Redelivered events repeat the whole row, so "the latest event of a cart" can
be taken over raw rows without de-duplicating first: copies of the winner are
equal. Picking the winner is one ``max_by`` aggregation keyed by cart id,
partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.bands import price_band
from shopstar.functions.text import lenient_double
from shopstar.operators.quality import cart_net_value, dedupe_records

EVENT_ORDER = ["event_time", "event_id"]


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per event id (redelivered copies are identical)."""
    return feed.dropDuplicates(["event_id"])


def winning_events(feed: DataFrame) -> DataFrame:
    """Per cart id, its event with the latest (event_time, event_id)."""
    cols = [c for c in feed.columns if c != "cart_id"]
    win = feed.groupBy("cart_id").agg(
        F.max_by(F.struct(*cols), F.struct(*EVENT_ORDER)).alias("w")
    )
    return win.select("cart_id", "w.*")


def apply_cart_feed(carts: DataFrame, feed: DataFrame) -> DataFrame:
    """Current state of every cart: the snapshot with the feed's winners applied.

    A winning delete removes the cart, a winning upsert replaces it; carts
    the feed never touched keep their snapshot records, identical repeats
    collapsed. Being a max over events, reapplying the same feed, or
    applying it in several batches, gives the same result.
    """
    winners = winning_events(feed)
    from_feed = winners.where(F.col("op") == "upsert").select(
        F.col("cart_id").alias("id"), "userId", "products",
        F.lit("feed").alias("source"), F.col("event_id").alias("last_event_id"),
    )
    touched = feed.select(F.col("cart_id").alias("id")).distinct()
    untouched = dedupe_records(carts.join(touched, "id", "left_anti"))
    from_snapshot = untouched.select(
        "id", "userId", "products", F.lit("snapshot").alias("source"), F.lit(None).cast("bigint").alias("last_event_id")
    )
    return from_feed.unionByName(from_snapshot)


def _delay_micros() -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("landed_at"))


def delay_seconds() -> F.Column:
    """Whole seconds from event_time to landed_at, rounded down."""
    return F.floor(_delay_micros() / F.lit(1_000_000)).cast("bigint")


def late_events_report(feed: DataFrame, late_after_seconds: int = 3600, chunk: str = "day") -> DataFrame:
    """Events that landed late, or after a newer event of the same cart had landed.

    "Newer" means a larger (event_time, event_id). Windows run per (cart,
    day of event time), so one busy cart is spread over many tasks; the
    earliest landing among a cart's later days comes from a summary with
    one row per cart and day.
    """
    events = distinct_events(feed).withColumn("_b", F.date_trunc(chunk, "event_time"))
    newer_in_chunk = Window.partitionBy("cart_id", "_b").orderBy(F.desc("event_time"), F.desc("event_id")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = events.groupBy("cart_id", "_b").agg(F.min("landed_at").alias("_chunk_min"))
    later_chunks = Window.partitionBy("cart_id").orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    later = per_chunk.select("cart_id", "_b", F.min("_chunk_min").over(later_chunks).alias("_later_min"))
    flagged = events.withColumn("_in_min", F.min("landed_at").over(newer_in_chunk)).join(later, ["cart_id", "_b"])
    earliest_newer = F.least(F.col("_in_min"), F.col("_later_min"))
    out = flagged.select(
        "event_id", "cart_id", "op", "event_time", "landed_at",
        delay_seconds().alias("delay_seconds"),
        F.coalesce(earliest_newer < F.col("landed_at"), F.lit(False)).alias("superseded"),
        (_delay_micros() > F.lit(late_after_seconds * 1_000_000)).alias("_late"),
    )
    return out.where(F.col("_late") | F.col("superseded")).drop("_late")


def cart_version_changes(feed: DataFrame, chunk: str = "day") -> DataFrame:
    """Each event as a numbered version of its cart with the change in net value.

    Versions are numbered per (cart, day of event time) and shifted by the
    number of the cart's events on earlier days; the first version of a day
    takes its previous value from the last version of the cart's previous
    day with events. Both come from a summary with one row per cart and day.
    """
    events = distinct_events(feed).select(
        "event_id", "cart_id", "op", "event_time", F.date_trunc(chunk, "event_time").alias("_b"),
        F.when(F.col("op") != "delete", cart_net_value(F.coalesce(F.col("products"), F.array()))).alias("net_value"),
    )
    in_chunk = Window.partitionBy("cart_id", "_b").orderBy("event_time", "event_id")
    local = events.withColumn("_rn", F.row_number().over(in_chunk)).withColumn(
        "_prev_in", F.lag("net_value").over(in_chunk)
    )
    per_chunk = events.groupBy("cart_id", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("net_value", F.struct("event_time", "event_id")).alias("_last")
    )
    by_chunk = Window.partitionBy("cart_id").orderBy("_b")
    offsets = per_chunk.select(
        "cart_id", "_b",
        F.coalesce(F.sum("_n").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.lag("_last").over(by_chunk).alias("_prev_chunk"),
    )
    versions = local.join(offsets, ["cart_id", "_b"])
    previous = F.when(F.col("_rn") == 1, F.col("_prev_chunk")).otherwise(F.col("_prev_in"))
    return versions.select(
        "event_id", "cart_id", (F.col("_off") + F.col("_rn")).cast("int").alias("version"), "op", "net_value",
        previous.alias("previous_net"),
        (F.col("net_value") - previous).cast("decimal(18,2)").alias("delta"),
    )


def deleted_carts_report(carts: DataFrame, feed: DataFrame) -> DataFrame:
    """Carts whose latest change is a delete: when, in the snapshot, value lost."""
    upsert_key = F.when(F.col("op") == "upsert", F.struct(*EVENT_ORDER))
    per_cart = feed.groupBy("cart_id").agg(
        F.max_by(F.struct("op", "event_time"), F.struct(*EVENT_ORDER)).alias("w"),
        F.max_by(F.col("products"), upsert_key).alias("_last_products"),
        F.max(upsert_key).alias("_last_upsert"),
    )
    deleted = per_cart.where(F.col("w.op") == "delete")
    snapshot_ids = carts.select(F.col("id").alias("cart_id"), F.lit(True).alias("_in")).distinct()
    return deleted.join(snapshot_ids, "cart_id", "left").select(
        "cart_id",
        F.col("w.event_time").alias("deleted_at"),
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_snapshot"),
        F.when(F.col("_last_upsert").isNotNull(), cart_net_value(F.coalesce(F.col("_last_products"), F.array())))
        .alias("last_net"),
    )


def shopper_sessions(feed: DataFrame, gap_minutes: int = 30, chunk: str = "day") -> DataFrame:
    """Activity sessions per shopper: a gap of ``gap_minutes`` or more starts a new one.

    A heavy shopper can own a large share of all events, so sessions are
    not built per shopper in one task. Events are first split into pieces
    per (shopper, day), sessionised there in parallel. Only the first and
    last piece of each (shopper, day) can continue across midnight, so those
    boundary pieces alone (at most two per shopper and day, however many
    events there are) are chained per shopper. Each event then takes its
    session's start and the sessions are counted, with distinct carts
    counted by Spark's distributed distinct aggregation.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    events = distinct_events(feed).where(F.col("userId").isNotNull()).select(
        "userId", "cart_id", "event_time", F.date_trunc(chunk, "event_time").alias("_chunk")
    )
    in_chunk = Window.partitionBy("userId", "_chunk").orderBy("event_time")
    prev = F.lag("event_time").over(in_chunk)
    starts = F.when(prev.isNull() | (F.timestamp_diff("MICROSECOND", prev, F.col("event_time")) >= gap_us), 1).otherwise(0)
    pieces_of_events = events.withColumn("_new", starts).withColumn(
        "_pid", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_new")
    pieces = pieces_of_events.groupBy("userId", "_chunk", "_pid").agg(
        F.min("event_time").alias("_start"), F.max("event_time").alias("_last")
    )
    last_pid = F.max("_pid").over(Window.partitionBy("userId", "_chunk"))
    pieces = pieces.withColumn("_boundary", (F.col("_pid") == 1) | (F.col("_pid") == last_pid))
    boundary = pieces.where("_boundary")
    by_time = Window.partitionBy("userId").orderBy("_start")
    prev_last = F.lag("_last").over(by_time)
    run_starts = F.when(
        prev_last.isNull() | (F.timestamp_diff("MICROSECOND", prev_last, F.col("_start")) >= gap_us), 1
    ).otherwise(0)
    runs = boundary.withColumn("_new", run_starts).withColumn(
        "_run", F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    chained = runs.withColumn("session_start", F.min("_start").over(Window.partitionBy("userId", "_run")))
    starts_of_pieces = chained.select("userId", "_chunk", "_pid", "session_start").unionByName(
        pieces.where(~F.col("_boundary")).select("userId", "_chunk", "_pid", F.col("_start").alias("session_start"))
    )
    tagged = pieces_of_events.join(starts_of_pieces, ["userId", "_chunk", "_pid"])
    sessions = tagged.groupBy("userId", "session_start").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("cart_id").alias("carts"), F.max("event_time").alias("_last")
    )
    return sessions.select(
        F.col("userId").alias("user_id"), "session_start",
        (F.col("_last") + F.make_dt_interval(mins=F.lit(gap_minutes))).alias("session_end"),
        "events", "carts",
    )


def feed_landing_delay_profile(feed: DataFrame) -> DataFrame:
    """How late events land, per landing day."""
    events = distinct_events(feed).select(F.to_date("landed_at").alias("dia"), delay_seconds().alias("_d"))
    return events.groupBy("dia").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("_d").alias("max_delay_seconds"),
        F.count_if(F.col("_d") > 3600).alias("over_1h"),
        F.count_if(F.col("_d") > 86400).alias("over_1d"),
        F.count_if(F.col("_d") > 604800).alias("over_7d"),
        F.count_if(F.col("_d") < 0).alias("negative"),
    )


# Catalogue price changes -------------------------------------------------

UPDATE_ORDER = ["changed_at", "update_id"]


def winning_price_updates(updates: DataFrame) -> DataFrame:
    """Per product id, its change with the latest (changed_at, update_id)."""
    cols = [c for c in updates.columns if c != "product_id"]
    win = updates.groupBy("product_id").agg(F.max_by(F.struct(*cols), F.struct(*UPDATE_ORDER)).alias("w"))
    return win.select("product_id", "w.*")


def latest_product_prices(products: DataFrame, updates: DataFrame) -> DataFrame:
    """The product dimension with the newest price, stock and discount changes merged in.

    One row per product record (repeats kept). Merging is a max over
    changes, so reapplying the same changes gives the same table. Changes of
    unknown products are ignored by the left join.
    """
    w = winning_price_updates(updates).select(
        F.col("product_id").alias("produto_id"),
        lenient_double(F.col("price")).alias("_price"),
        F.col("stock").alias("_stock"),
        F.col("discountPercentage").alias("_disc"),
        F.col("changed_at").alias("updated_at"),
    )
    own = products.select(
        F.col("id").alias("produto_id"),
        lenient_double(F.col("price")).alias("_own_price"),
        F.col("stock").alias("_own_stock"),
        F.col("discountPercentage").alias("_own_disc"),
    )
    preco = F.coalesce(F.col("_price"), F.col("_own_price"))
    return own.join(w, "produto_id", "left").select(
        "produto_id",
        preco.alias("preco"),
        price_band(preco).alias("faixa_preco"),
        F.coalesce(F.col("_stock"), F.col("_own_stock")).alias("estoque"),
        F.coalesce(F.col("_disc"), F.col("_own_disc")).alias("desconto_pct"),
        "updated_at",
    )


def product_price_history(updates: DataFrame, chunk: str = "day") -> DataFrame:
    """Validity-dated versions of each product's price, without gaps or overlaps.

    A version is valid until the next change of the same product. Changes
    are linked inside (product, day) groups in parallel, so a product with a
    large share of all changes is spread over many tasks; only each day's
    last version looks up the first change of the product's next day with
    changes, from a summary with one row per product and day.
    """
    distinct = updates.dropDuplicates(["update_id"]).withColumn("_b", F.date_trunc(chunk, "changed_at"))
    in_chunk = Window.partitionBy("product_id", "_b").orderBy(*UPDATE_ORDER)
    linked = distinct.withColumn("_next", F.lead("changed_at").over(in_chunk))
    firsts = distinct.groupBy("product_id", "_b").agg(F.min("changed_at").alias("_first"))
    following = firsts.withColumn(
        "_next_chunk", F.lead("_first").over(Window.partitionBy("product_id").orderBy("_b"))
    ).select("product_id", "_b", "_next_chunk")
    versions = linked.join(following, ["product_id", "_b"])
    return versions.select(
        F.col("product_id").alias("produto_id"),
        "update_id",
        lenient_double(F.col("price")).alias("preco"),
        F.col("changed_at").alias("valid_from"),
        F.coalesce(F.col("_next"), F.col("_next_chunk")).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def cart_lines_with_price_in_force(feed: DataFrame, updates: DataFrame, bucket: str = "hour") -> DataFrame:
    """Each line of each distinct upsert event with the catalogue price in force.

    An as-of join: for a line of product p at time t, the change of p with
    the latest (changed_at, update_id) whose changed_at is not after t.

    Lines and changes are cut into (product, time bucket) groups so that a
    best-selling product is spread over many tasks. Inside a bucket, changes
    and lines are merged in time order by a window; a line with no change
    earlier in its bucket takes the product's last change before the bucket,
    found by the same kind of window over one row per (product, bucket).
    """
    lines = (
        distinct_events(feed)
        .where(F.col("op") == "upsert")
        .select("event_id", "event_time", F.posexplode("products").alias("position", "line"))
        .select(
            "event_id", "position", F.col("line.id").alias("produto_id"),
            F.col("line.price").alias("preco_unit"), F.col("event_time").alias("_t"),
        )
    )
    changes = updates.dropDuplicates(["update_id"]).select(
        F.col("product_id").alias("produto_id"), "update_id", F.col("changed_at").alias("_t"),
        lenient_double(F.col("price")).alias("_price"),
    )
    keyed_lines = lines.where(F.col("produto_id").isNotNull()).withColumn("_b", F.date_trunc(bucket, "_t"))
    keyed_changes = changes.withColumn("_b", F.date_trunc(bucket, "_t"))

    # Rows of both kinds in one frame. At equal times a change sorts before a
    # line (changed_at may equal event_time); changes at one instant sort by id.
    union = keyed_changes.select(
        "produto_id", "_b", "_t", F.lit(0).alias("_kind"), F.col("update_id").alias("_ord"),
        F.struct("update_id", "_price").alias("_chg"),
        F.lit(None).cast("bigint").alias("event_id"), F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("double").alias("preco_unit"),
    ).unionByName(keyed_lines.select(
        "produto_id", "_b", "_t", F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_ord"),
        F.lit(None).cast("struct<update_id:bigint,_price:double>").alias("_chg"),
        "event_id", "position", "preco_unit",
    ))
    in_bucket = Window.partitionBy("produto_id", "_b").orderBy("_t", "_kind", "_ord").rowsBetween(
        Window.unboundedPreceding, 0
    )
    matched = union.withColumn("_in", F.last("_chg", ignorenulls=True).over(in_bucket)).where(F.col("_kind") == 1)

    # Carry-in: the last change of each product strictly before each bucket.
    last_per_bucket = keyed_changes.groupBy("produto_id", "_b").agg(
        F.max_by(F.struct("update_id", "_price"), F.struct("_t", "update_id")).alias("_last")
    )
    line_buckets = keyed_lines.select("produto_id", "_b").distinct()
    buckets = last_per_bucket.unionByName(line_buckets.withColumn(
        "_last", F.lit(None).cast("struct<update_id:bigint,_price:double>")))
    before = Window.partitionBy("produto_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.groupBy("produto_id", "_b").agg(F.max("_last").alias("_last")).withColumn(
        "_carry", F.last("_last", ignorenulls=True).over(before)
    ).select("produto_id", "_b", "_carry")

    resolved = matched.join(carry, ["produto_id", "_b"], "left").select(
        "event_id", "position", "produto_id", "preco_unit", F.coalesce("_in", "_carry").alias("_m")
    )
    null_product = lines.where(F.col("produto_id").isNull()).select(
        "event_id", "position", "produto_id", "preco_unit",
        F.lit(None).cast("struct<update_id:bigint,_price:double>").alias("_m"),
    )
    return resolved.unionByName(null_product).select(
        "event_id", F.col("position").cast("int").alias("position"), "produto_id", "preco_unit",
        F.col("_m.update_id").alias("update_id"), F.col("_m._price").alias("preco_vigente"),
    )
