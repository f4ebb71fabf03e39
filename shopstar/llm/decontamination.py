"""Find benchmark passages in documents by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words. A document holds
a window only if it holds the window's rarest word, so that word alone is looked
up in the documents. Where it stands fixes where the window would begin; there
the whole window is compared. Built from DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import read
from shopstar.session import ScratchTables

WINDOW = 13
#: Windows up to this number (some 200 bytes each) are broadcast to the documents.
BROADCAST_WINDOWS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column | str) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case; none for null."""
    return F.coalesce(F.filter(F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != ""), F.array().cast("array<string>"))


def benchmark_windows(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """Distinct windows with the items that hold them, their rarest word and its place.

    ``window`` (words), ``items``, ``rare`` and ``offset``. Rarity is counted
    over all of ``docs``, for the benchmark's words only. An item shorter than
    ``width`` is one window; items without words or ``item_id`` give none.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), words("text").alias("w")).where("size(w) > 0")
    windows = items.select("item", F.explode(F.expr(
        f"transform(sequence(1, greatest(size(w) - {width - 1}, 1)), i -> slice(w, i, {width}))")).alias("window"))
    windows = windows.groupBy("window").agg(F.collect_set("item").alias("items"))
    vocabulary = items.select(F.explode("w").alias("word")).distinct()
    counts = docs.select(F.explode(F.array_distinct(words("text"))).alias("word")).join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("n"))
    placed = windows.select("window", "items", F.posexplode("window").alias("offset", "word")).join(counts, "word", "left")
    rarest = placed.groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("r"), F.first("items").alias("items"))
    return rarest.select("window", "items", F.col("r.word").alias("rare"), F.col("r.offset").alias("offset"))


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """How much of each document stands in the benchmark.

    ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurring window),
    ``items`` (sorted ids of the items with occurring windows) and
    ``contaminated`` (a twentieth of the words or more are hit). Every document
    has a row, also without words. ``doc_id`` names one document: rows with
    equal ids, and those without one, are judged together.
    """
    scratch = ScratchTables(docs.sparkSession, "benchmark")
    windows = scratch.put(benchmark_windows(docs, benchmark, width), "windows")
    tokens = docs.select("doc_id", words("text").alias("w"))
    tokens = tokens.select("doc_id", "w", F.size("w").cast("long").alias("n_words"), F.posexplode_outer("w").alias("place", "word"))
    # The words from where the earliest possible window begins to where the
    # latest one ends: a bounded piece of the text.
    start = F.col("place") - F.col("offset")
    if windows.count() <= BROADCAST_WINDOWS:
        found = tokens.join(F.broadcast(windows), F.col("word") == F.col("rare"), "left")
        there = F.expr("place >= offset and slice(w, place - offset + 1, size(window)) = window")
    else:
        near = F.expr(f"slice(w, greatest(place - {width - 2}, 1), {2 * width})")
        tokens = tokens.withColumn("near", near).drop("w")
        found = tokens.join(windows, F.col("word") == F.col("rare"), "left")
        there = F.expr(f"place >= offset and slice(near, place - offset - greatest(place - {width - 2}, 1) + 2, size(window)) = window")
    # A document's first word always passes, so that each document has a row.
    found = found.withColumn("there", F.coalesce(there, F.lit(False))).where("there or place is null or place = 0")
    hits = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("there"), F.struct(start.alias("start"), F.size("window").alias("length")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("there"), F.col("items")))))).alias("items"))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h.start, h.start + h.length - 1))))
    return hits.select(
        "doc_id", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"), F.size(covered).cast("long").alias("n_hit"), "items",
    ).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contamination of every document, with a digest of its items' ids."""
    found = contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
