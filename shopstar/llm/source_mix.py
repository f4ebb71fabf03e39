"""Mix the documents of several sources so that each source has its share of the words.

Every document gets a random key, and a source's documents are taken in the
order of their keys until its budget is spent. Running totals, computed in
parallel over ranges of keys, tell where that is. A source with a budget beyond
its size starts again from the first document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.running_totals import with_totals_before
from shopstar.llm.tables import read
from shopstar.session import ScratchTables

WEIGHTS = (5, 2, 1)
#: No source is repeated more often.
EPOCHS = 3
SEED = 13
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, scratch: ScratchTables, weights: tuple[int, ...] = WEIGHTS, epochs: int = EPOCHS) -> DataFrame:
    """Words that the mix takes of each source.

    ``sizes`` has ``source`` (null is one too) and ``source_size``; this adds
    ``place`` (0, 1 and so on by code point, null last) and ``target``. The
    sources have the ``weights`` in turn and share all words by them. A target
    stops at ``epochs`` times the source's size, and the others share the rest.
    """
    placed = with_totals_before(
        sizes.withColumns({"row": F.lit(1).cast("long"), "all": F.lit(0).cast("long")}),
        [F.col("source").isNull(), F.asc("source")], ["row"], "all", scratch, "places").withColumnRenamed("row_before", "place")
    weighed = placed.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")).cast("long"))
    weighed = weighed.withColumn("most", epochs * F.col("source_size"))
    # From the source that reaches its limit first to the last: each reaches it
    # if what those before leave, shared by weight, is enough.
    ordered = with_totals_before(weighed, [F.col("most") / F.col("weight"), F.asc("place")], ["most", "weight"], "all", scratch, "limits")
    words, weight = ordered.agg(F.sum("source_size"), F.sum("weight")).first()
    share = (F.lit(words) - F.col("most_before")) / (F.lit(weight) - F.col("weight_before"))
    full = F.col("most") <= share * F.col("weight")
    level = ordered.where(~full).agg(F.max(share)).first()[0]
    return ordered.select("source", "source_size", "place", F.when(full, F.col("most").cast("double")).otherwise(
        F.lit(level).cast("double") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """How many words of each document the mix takes.

    ``doc_id``, ``size`` (its words), ``source_size``, ``target`` (of its
    source, see :func:`source_targets`) and ``taken``: a multiple of ``size``,
    but for the document in which the source's budget ends. Order depends on
    ``seed`` and ``doc_id`` alone, so that a rerun takes the same. Every row has
    a result; null, empty and blank texts have size 0.
    """
    scratch = ScratchTables(docs.sparkSession, "mix")
    sized = scratch.put(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = scratch.put(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), scratch, weights, epochs), "targets")
    joined = sized.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "doc_id", "size", "source_size", "target", "place", F.xxhash64(F.lit(seed), "doc_id").alias("key"))
    ordered = with_totals_before(joined, [F.asc("key"), F.asc("doc_id"), F.asc("size")], ["size"], "place", scratch, "ordered")
    budget, whole = F.round("target").cast("long"), F.expr("nullif(source_size, 0)")
    last = F.greatest(F.lit(0), F.least("size", budget % whole - F.col("size_before")))
    times = F.floor(budget / whole)
    return ordered.select("doc_id", "size", "source_size", "target", F.coalesce(times * F.col("size") + last, F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """The mix itself: ``docs`` with each text as often as :func:`mix_sources` takes it, the last time perhaps in part.

    ``doc_id`` names one document here; rows without it are left out.
    """
    first_words = re.compile(_WORD)

    @F.arrow_udf("string")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, counts in batches:
            ends = (max((m.end() for m in islice(first_words.finditer(t), n)), default=0) for t, n in zip(texts.to_pylist(), counts.to_pylist(), strict=True))
            yield pa.array([t[:end] for t, end in zip(texts.to_pylist(), ends, strict=True)], pa.string())

    times = taken.where("taken > 0").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "size", F.explode(F.expr(
        "transform(sequence(1, ceil(taken / size)), k -> least(size, taken - (k - 1) * size))")).alias("words"))
    mixed = docs.select(F.struct(*docs.columns).alias("doc")).join(times, F.col("doc.doc_id") == F.col("id"))
    part = mixed.where("words < size").select(F.col("doc").withField("text", cut("doc.text", "words")).alias("doc"))
    return mixed.where("words = size").select("doc.*").unionByName(part.select("doc.*"))


def mixed_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return mix_sources(read(spark, data_dir, "documents"))
