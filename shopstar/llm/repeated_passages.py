"""Remove passages that an earlier document already holds.

Lines are cut at punctuation, so that a passage is found wherever it stands in
a line. Each unit's normalised text is hashed, and the first occurrence of a
hash in document order keeps it. Later occurrences go where they form a run of
enough words; a short phrase that many documents share stays. Removed spans
keep their offsets in the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import read, unused_name
from shopstar.session import ScratchTables

#: A unit: text up to a line end, or up to punctuation and the white space after it.
UNIT = re.compile(r"[^\n]*?[.,;:!?][ \t]+|[^\n]*\n|[^\n]+")
#: Repeated units go when at least this many words in a row are repeated.
MIN_WORDS = 20


def units(text: str) -> list[tuple[int, int, int, bytes]]:
    """Start, end, number of words and digest of each unit; together they cover the text.

    Digests ignore case and white space. Units without a word have none.
    """
    found = []
    for match in UNIT.finditer(text):
        words = match[0].lower().split()
        digest = hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest() if words else b""
        found.append((match.start(), match.end(), len(words), digest))
    return found


def repeated_spans(text: str, earlier: list[int], min_words: int) -> list[tuple[int, int]]:
    """Offsets of runs of repeated units with ``min_words`` words or more.

    Repeated are the units whose digest stands at one of the places
    ``earlier``, and those that the text itself holds before.
    """
    own = units(text)
    known = {own[place][3] for place in earlier}
    spans, start, end, words = [], None, 0, 0
    for first, last, n, digest in [*own, (len(text), len(text), 1, b"end")]:
        # White space between repeated units belongs to the run.
        if n and digest in known or start is not None and n == 0:
            start, end, words = first if start is None else start, last, words + n
        else:
            if start is not None and words >= min_words:
                spans.append((start, end))
            start, words = None, 0
            known.add(digest)
    return spans


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without the passages that come earlier in the table.

    Earlier means a smaller ``doc_id``, then an earlier place in the text.
    Adds ``removed``, the ``start`` and ``end`` offsets (in characters of the
    original text) of what went; ``text`` holds the rest. Every row and column
    stays, except that a column named ``removed`` is replaced: a document that only repeats others keeps an empty text, null texts
    stay null, and rows with one ``doc_id`` count as one document with equal
    texts. Rows without ``doc_id`` stay whole.
    """
    scratch = ScratchTables(docs.sparkSession, "passages")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                ids, places, digests = [], [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    first = {}
                    for place, (_, _, words, digest) in enumerate(units(text)):
                        if words:
                            first.setdefault(digest, place)
                    ids += [doc_id] * len(first)
                    places += first.values()
                    digests += first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, part.column(0).type), pa.array(places, pa.int32()), pa.array(digests, pa.binary())],
                    ["doc_id", "place", "digest"])

    found = docs.select("doc_id", "text").where("doc_id is not null and text is not null").mapInArrow(
        cut, f"doc_id {kind}, place int, digest binary")
    # One row per distinct unit; most occur in one document and end here.
    shared = scratch.put(found.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id != last_id").drop("last_id"), "shared")
    later = found.join(shared, "digest").where("doc_id != first_id")
    repeated = later.groupBy("doc_id").agg(F.collect_set("place").alias("repeated"))

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def spans(texts: pa.Array, places: pa.Array) -> pa.Array:
        return pa.array(
            [[{"start": a, "end": b} for a, b in repeated_spans(text, of or [], min_words)] if text else []
             for text, of in zip(texts.to_pylist(), places.to_pylist(), strict=True)],
            pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    # What stays lies between the removed spans.
    rest = F.expr("""concat_ws('', transform(sequence(0, size(removed)), i -> substring(text,
        if(i = 0, 0, removed[i - 1].end) + 1,
        if(i = size(removed), length(text), removed[i].start) - if(i = 0, 0, removed[i - 1].end))))""")
    others = docs.drop("removed")
    name = unused_name(docs, "_repeated")
    marked = others.join(repeated.withColumnRenamed("repeated", name), "doc_id", "left")
    return marked.withColumn("removed", spans("text", name)).withColumn(
        "text", F.when(F.size("removed") > 0, rest).otherwise(F.col("text"))).select(*others.columns, "removed")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated passages: ``doc_id``, ``text``, ``removed`` and ``n_removed`` characters."""
    out = drop_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))
    return out.withColumn("n_removed", F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.start)"))
